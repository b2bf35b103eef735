"""Structured Streaming implementations of the load, rollup and CRM sync jobs."""
