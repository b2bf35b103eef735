"""Connected components of a graph of document ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripdepot.llm.tables import MaterializedTable, lookup, store


def canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    """Order each pair so that ``doc_id > other_id``, dropping self-pairs and duplicates."""
    id_cols = ("doc_id", "other_id")
    ordered_pairs = pairs.select(
        F.greatest(*id_cols).alias("doc_id"), F.least(*id_cols).alias("other_id")
    )
    return ordered_pairs.filter("doc_id != other_id").distinct()


def connected_components(pairs: DataFrame) -> MaterializedTable:
    """Return ``doc_id`` and ``component_id`` for each id connected to a smaller id by ``pairs``.

    A component is identified by its smallest id. In each iteration, a node picks its smallest
    neighbour as its parent and is relinked to its grandparent, while its other edges are rewired to
    the parents of their endpoints. The edge count therefore never grows, and path lengths halve.
    Each iteration is materialized to truncate the lineage.
    """
    while True:
        edges = store(canonicalize_pairs(pairs))
        parents = store(
            edges.frame.groupBy("doc_id").agg(F.min("other_id").alias("parent"))
        )
        if edges.rows == parents.rows and _all_parents_are_roots(parents):
            return parents.renamed(parent="component_id")
        other_parents = parents.renamed(doc_id="other_id", parent="other_parent")
        edges_with_parents = lookup(edges.frame, parents, ["doc_id"], spread="other_id")
        degrees = edges.frame.groupBy("other_id").count()
        edges_with_parents = lookup(
            edges_with_parents, other_parents, ["other_id"], "left", "doc_id", degrees
        )
        pairs = edges_with_parents.selectExpr(
            "if(other_id = parent, doc_id, parent) AS doc_id",
            "coalesce(other_parent, other_id) AS other_id",
        )


def _all_parents_are_roots(parents: MaterializedTable) -> bool:
    parent_ids = parents.frame.select(F.col("parent").alias("doc_id")).distinct()
    return lookup(parent_ids, parents, ["doc_id"], "semi").count() == 0


def with_component_id(
    df: DataFrame, components: MaterializedTable, spread: str | None = None
) -> DataFrame:
    """Add the ``component_id`` of each ``doc_id`` to ``df``. See ``lookup`` for ``spread``."""
    joined_df = lookup(df, components, ["doc_id"], "left", spread)
    return joined_df.withColumn("component_id", F.coalesce("component_id", "doc_id"))
