"""Encode data values, which may be empty, very long or contain a slash, as safe folder names."""

import hashlib
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# At most 63 characters, so an unhashed name never collides with a 64-character hash.
_SAFE_NAME_PATTERN = "[0-9A-Za-z][0-9A-Za-z._-]{0,62}"


def to_folder_name(value: str | None) -> str:
    """Return ``value`` if it is a safe name on any file system, otherwise its SHA-256 hash."""
    if value is not None and re.fullmatch(_SAFE_NAME_PATTERN, value):
        return value
    return hashlib.sha256(("" if value is None else f"={value}").encode()).hexdigest()


def is_unhashed_name(name_col: str) -> Column:
    """Check whether a folder name column holds the original value rather than its hash."""
    return F.length(name_col) < 2 * hashlib.sha256().digest_size


def folder_name_column(expression: str) -> Column:
    """Return the Column equivalent of :func:`to_folder_name` for a SQL expression."""
    string_expr = f"CAST({expression} AS STRING)"
    hash_expr = f"sha2(coalesce('=' || {string_expr}, ''), 256)"
    return F.expr(
        rf"IF({string_expr} RLIKE r'\A{_SAFE_NAME_PATTERN}\z', {string_expr}, {hash_expr})"
    )
