"""Multi-step batch jobs that modify stored tables: loads, backfills and syncs."""
