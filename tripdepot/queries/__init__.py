"""Predefined jobs that run on a directory of input tables.

Each job takes a SparkSession and the input directory and returns a DataFrame. Jobs that need stored
tables create them in a new scratch directory, so the inputs are never modified. Each module has a
companion ``*_sql`` module with equivalent reference SQL for the tests.
"""
