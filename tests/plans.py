"""Helpers for inspecting Spark query plans and execution metrics."""

from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def find_plan_line(df: DataFrame, prefix: str) -> str:
    """Return the first line of the query plan that starts with ``prefix``, such as 'PushedFilters'."""
    return next(
        line for line in get_query_plan(df).splitlines() if line.startswith(prefix)
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Run the query and count the rows read by its file scans. The query must not shuffle."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def max_groups_per_task(df: DataFrame) -> float:
    """Run a non-AQE query and return the highest mean groups per task of any hash aggregation."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    max_groups = 0
    for node in nodes:
        children = node.children()
        nodes.extend(children.apply(i) for i in range(children.size()))
        if node.nodeName() == "HashAggregate":
            num_groups = node.metrics().apply("numOutputRows").value()
            max_groups = max(max_groups, num_groups / node.execute().getNumPartitions())
    return max_groups


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)
