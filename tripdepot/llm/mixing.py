"""Mix sources to target weights with Pareto order sampling (Rosén, 1997), in pure Spark SQL.

A source with a sampling rate of 1.4 contributes one guaranteed copy of every document. The
remaining 0.4 is sampled without replacement: documents are ranked by the odds of a uniform random
draw divided by their inclusion odds, and a predetermined number are taken from the top.

A fixed document count only gives a stable word count when documents have similar lengths. Sampling
is therefore stratified by length band, and each band's rounding error carries over to the next
shorter band. Ranks are bucketed into histogram cells and only the cell containing the cutoff is
sorted, so even a source with a third of all rows is never shuffled to a single task.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripdepot.llm.tables import MaterializedTable, lookup, store, unique_column_name
from tripdepot.llm.words import text_or_empty, words_column

_BANDS_PER_DOUBLING = 4
_RANDOM_BITS = 52
_STRATUM_KEY = ["source", "band"]


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` the next ``weight`` in ``cycle``, in code point order, nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.lit([float(weight) for weight in cycle])[source_index % len(cycle)]
    return docs.select("source").distinct().withColumn("weight", weight)


def type_token_ratio() -> Column:
    """Return the fraction of distinct words, for use as a preference against repetitive texts."""
    words = words_column(text_or_empty())
    return F.try_divide(F.size(F.array_distinct(words)), F.size(words))


def _row_key() -> Column:
    return F.xxhash64("doc_id", "source", text_or_empty())


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float,
    max_copies: int,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute each row's copy count for a mix of ``total_share`` times the total word count.

    ``weights`` has a ``weight`` per ``source``. A source's ``target`` is capped at ``max_copies``
    times its word count, and the excess is redistributed to the other sources by weight. A
    ``preference`` from 0 to 1 adjusts a document's probability of getting the extra, sampled copy
    without changing the target.

    The result has ``doc_id``, ``row_key``, ``source``, ``size``, ``source_size``, ``target``,
    ``inclusion`` and ``copies``, and is deterministic given the rows and the seed. A null source is
    treated like any other, and sources without a positive weight contribute nothing. Texts that are
    null or have no words get zero copies. A null preference counts as 0, and rows with null ids are
    sampled normally. Duplicate rows have the same rank and are selected together. Empty input
    returns no rows.
    """
    if total_share < 0 or max_copies < 1:
        raise ValueError(
            "The share must not be negative, and at least one copy must be allowed."
        )
    preference = F.lit(0) if preference is None else preference
    clamped_preference = F.least(F.greatest(preference, F.lit(0.0)), F.lit(1.0))
    doc_stats = store(
        docs.select(
            "doc_id",
            _row_key().alias("row_key"),
            "source",
            F.size(words_column(text_or_empty())).cast("long").alias("size"),
            # Use integer thousandths so that sums do not depend on row order.
            F.round(1000 * clamped_preference).cast("long").alias("liking"),
        )
    )
    targets = store(
        _compute_source_targets(doc_stats.frame, weights, total_share, max_copies)
    )
    joined = lookup(
        doc_stats.frame, targets, ["source"], spread="row_key", sizes=targets.frame
    )
    # One task processes all cells of a band, and another all rows of its cutoff cell. Using
    # sqrt(n) cells keeps both at about sqrt(n) rows.
    ranked = store(
        _with_pareto_rank(joined, seed, cells=math.isqrt(doc_stats.rows))
    ).frame
    with_cutoffs = lookup(
        ranked, _compute_rank_cutoffs(ranked), _STRATUM_KEY, "left", spread="row_key"
    )
    extra_copy = F.zeroifnull((F.col("rank") <= F.col("last_rank")).cast("int"))
    copies = (
        F.when(F.col("size") > 0, F.col("certain") + extra_copy)
        .otherwise(0)
        .cast("int")
    )
    columns = (
        "doc_id",
        "row_key",
        "source",
        "size",
        "source_size",
        "target",
        "inclusion",
    )
    return with_cutoffs.select(*columns, copies.alias("copies"))


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` by its copy count in ``plan``, preserving all columns."""
    key_col, copies_col, index_col = (
        unique_column_name(docs, name) for name in ("row_key", "copies", "copy")
    )
    copy_counts = (
        plan.filter("copies > 0")
        .groupBy("doc_id", "row_key")
        .agg(F.max("copies").alias(copies_col))
    )
    keyed = docs.withColumn(key_col, _row_key())
    joined = lookup(
        keyed, store(copy_counts).renamed(row_key=key_col), ["doc_id", key_col]
    )
    replicated = joined.withColumn(
        index_col, F.explode(F.sequence(F.lit(1), copies_col))
    )
    return replicated.drop(key_col, copies_col, index_col)


def _compute_source_targets(
    doc_stats: DataFrame, weights: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    The unpartitioned windows run over one row per source, not over the documents.

    Sources reach their cap in ascending order of cap per unit weight. For each source, assuming
    that all earlier ones are capped gives a candidate level in words per unit weight. The largest
    candidate is the true level.
    """
    sources = doc_stats.groupBy("source").agg(
        F.count("*").alias("count"),
        F.sum("size").alias("source_size"),
        F.try_divide(F.sum(F.col("size") * F.col("liking")), F.sum("size")).alias(
            "mean_liking"
        ),
    )
    valid_weights = weights.filter("weight > 0").groupBy(
        F.col("source").alias("weighted")
    )
    valid_weights = valid_weights.agg(F.max("weight").cast("double").alias("weight"))
    sources = sources.join(
        valid_weights, F.col("source").eqNullSafe(F.col("weighted")), "left"
    )

    weight = F.zeroifnull("weight")
    cap = F.col("source_size") * max_copies
    window = Window.orderBy(F.try_divide(cap, weight).asc_nulls_last(), "source")
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    preceding = window.rowsBetween(start, -1)
    all_rows = window.rowsBetween(start, end)
    word_budget = total_share * F.sum("source_size").over(all_rows)
    words_left = word_budget - F.zeroifnull(F.sum(cap).over(preceding))
    weight_left = F.sum(weight).over(all_rows) - F.zeroifnull(
        F.sum(weight).over(preceding)
    )
    levels = sources.withColumn(
        "level", F.when(weight > 0, F.try_divide(words_left, weight_left))
    )
    target = F.least(
        cap.cast("double"), weight * F.zeroifnull(F.max("level").over(all_rows))
    )
    return levels.withColumn("target", target).drop("weighted", "weight", "level")


def _with_pareto_rank(docs: DataFrame, seed: int, cells: int) -> DataFrame:
    """Add each document's guaranteed copies, probability of an extra copy, and Pareto rank."""
    rate = F.zeroifnull(F.try_divide("target", "source_size"))
    fraction = rate - F.floor(rate)
    centered_preference = F.zeroifnull(F.col("liking") - F.col("mean_liking")) / 1000
    random_bits = F.shiftrightunsigned(
        F.xxhash64("row_key", F.lit(seed)), 64 - _RANDOM_BITS
    )
    with_draws = docs.withColumns(
        {
            "certain": F.floor(rate),
            "inclusion": fraction
            + F.least(fraction, 1 - fraction) * centered_preference,
            "draw": (random_bits + 0.5) / (1 << _RANDOM_BITS),
            "band": F.floor(_BANDS_PER_DOUBLING * F.log2("size")),
        }
    )
    # Store the odds ratio q as q / (1 + q), which preserves the ordering and lies in [0, 1].
    rank = F.expr(
        "draw * (1 - inclusion) / (draw * (1 - inclusion) + inclusion * (1 - draw))"
    )
    ranked = with_draws.withColumns({"rank": rank, "cell": F.floor(rank * cells)})
    return ranked.drop("count", "liking", "mean_liking", "draw")


def _compute_sample_sizes(ranked: DataFrame) -> DataFrame:
    """Compute the sample size (``quota``) per source and band, independent of the random draws."""
    expected_words = F.sum(
        (F.col("inclusion") * F.col("size")).cast("decimal(24,6)")
    ).cast("double")
    strata = ranked.groupBy(_STRATUM_KEY).agg(
        F.count("*").alias("documents"),
        F.avg("size").alias("mean"),
        expected_words.alias("wanted"),
    )

    def allocate_quota(acc: Column, band: Column) -> Column:
        word_budget = acc["owed"] + band["wanted"]
        rounded = F.greatest(F.round(word_budget / band["mean"]).cast("long"), F.lit(0))
        quota = F.least(rounded, band["documents"])
        entry = F.struct(band["band"].alias("band"), quota.alias("quota"))
        quotas = F.array_append(acc["quotas"], entry)
        return F.struct(
            (word_budget - quota * band["mean"]).alias("owed"), quotas.alias("quotas")
        )

    bands = F.collect_list(F.struct("band", "documents", "mean", "wanted"))
    empty_quotas = F.array().cast("array<struct<band: long, quota: long>>")
    initial = F.struct(F.lit(0.0).alias("owed"), empty_quotas.alias("quotas"))
    sources = strata.groupBy("source").agg(
        F.sort_array(bands, asc=False).alias("bands")
    )
    return sources.select(
        "source", F.inline(F.aggregate("bands", initial, allocate_quota)["quotas"])
    )


def _compute_rank_cutoffs(ranked: DataFrame) -> MaterializedTable:
    """Return the rank of the last sampled document per source and band, omitting empty samples."""
    ranked = ranked.filter("size > 0")
    quotas = store(_compute_sample_sizes(ranked))
    cells = lookup(ranked.groupBy(*_STRATUM_KEY, "cell").count(), quotas, _STRATUM_KEY)
    rows_before = F.sum("count").over(
        Window.partitionBy(_STRATUM_KEY).orderBy("cell")
    ) - F.col("count")
    cells = cells.withColumn("quota", F.col("quota") - rows_before)
    cutoff_cells = store(cells.filter("quota BETWEEN 1 AND count"))
    row_number = F.row_number().over(
        Window.partitionBy(*_STRATUM_KEY, "cell").orderBy("rank")
    )
    candidates = lookup(
        ranked,
        cutoff_cells,
        [*_STRATUM_KEY, "cell"],
        spread="row_key",
        sizes=cutoff_cells.frame,
    )
    cutoff_rows = candidates.withColumn("place", row_number).filter("place = quota")
    return store(cutoff_rows.select(*_STRATUM_KEY, F.col("rank").alias("last_rank")))
