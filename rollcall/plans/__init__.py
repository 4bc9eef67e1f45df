"""Reports and report queries composed from the operators."""
