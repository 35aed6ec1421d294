"""Readers and writers: stored tables, bronze CSV, silver JSON, feeds, pages, star tables."""
