"""Column expressions: file tags, time buckets, casts, CSV text and trip identity."""
