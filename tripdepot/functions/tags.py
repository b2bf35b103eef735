"""Monthly file names, and the tag that identifies each row's source file.

``yellow_tripdata_2022-01.parquet`` has the tag ``22-01``. The tag is the file's month, not the
trip's: every file contains a few trips from other months.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripdepot.schema import PICKUP_COL, TAG_COL

# The publisher's naming convention for monthly files.
FILE_PREFIX = "yellow_tripdata_"
FILE_SUFFIX = ".parquet"

# Unlike "$", "\z" does not match before a trailing line break.
_MONTH_FILE_PATTERN = rf"\A{FILE_PREFIX}[0-9]{{4}}-[0-9]{{2}}{re.escape(FILE_SUFFIX)}\z"

# SQL predicate, never null: true if a trip's tag, parsed as 20YY-MM, matches its pickup month.
PICKUP_IN_TAG_MONTH = f"""coalesce(
    length({TAG_COL}) = 5
    AND try_cast('20' || {TAG_COL} || '-01' AS DATE) = trunc(CAST({PICKUP_COL} AS DATE), 'month'),
    false)"""


def is_month_file(file_name: Column | str) -> Column:
    """Check whether a column exactly matches the monthly file name pattern."""
    return F.rlike(file_name, F.lit(_MONTH_FILE_PATTERN))


def extract_tag(file_name: Column | str) -> Column:
    """Extract the ``YY-MM`` tag from a column of monthly file names."""
    return F.substring(file_name, len(FILE_PREFIX) + 3, 5)
