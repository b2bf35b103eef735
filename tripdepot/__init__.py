"""Load monthly taxi trip files with Spark, report on them and sync them to a CRM."""

__version__ = "0.1.0"
