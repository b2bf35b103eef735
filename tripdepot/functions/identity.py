"""Trip identity hashes. Trips have no source ID, so they are identified by all 19 column values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripdepot.schema import TRIP_SCHEMA


def trip_id() -> Column:
    """Return a deterministic surrogate key: the SHA-256 hex digest of the trip's values.

    Each value is encoded as ``=value`` and null as an empty string, so null and empty values hash
    differently. Only one column is free text, so a delimiter inside it cannot cause a collision.
    """
    fields = ", ".join(
        f"coalesce('=' || CAST({name} AS STRING), '')" for name in TRIP_SCHEMA.names
    )
    return F.expr(f"sha2(concat_ws('|', {fields}), 256)")


def trip_hash() -> Column:
    """Return a 64-bit hash of the trip, suitable for estimates but too collision-prone for a key.

    Spark's hash skips nulls, so a bitmask of the null columns is hashed as well.
    """
    null_mask = " + ".join(
        f"IF({name} IS NULL, {1 << bit}, 0)"
        for bit, name in enumerate(TRIP_SCHEMA.names)
    )
    return F.expr(f"xxhash64({null_mask}, {', '.join(TRIP_SCHEMA.names)})")
