"""Reader for input tables, each stored as a Parquet file or directory named after the table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripdepot.errors import TableNotFound
from tripdepot.sources import files


def read_input(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read the table ``name`` from ``data_dir``, inferring the schema if none is given."""
    path = f"{data_dir}/{name}.parquet"
    if not files.exists(spark, path):
        raise TableNotFound(path)
    return spark.read.load(path, "parquet", schema)
