"""Readers and writers: stored tables, registry CSV, candidate JSON, reports."""
