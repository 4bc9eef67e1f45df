"""DataFrame -> DataFrame steps: cleaning, key checks, joins and statistics."""
