"""Data sources and sinks: monthly files, stored tables, CSV dumps and databases."""
