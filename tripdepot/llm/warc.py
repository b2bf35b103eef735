"""Archive web pages as WARC files and read WARC files into a DataFrame."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripdepot.llm.tables import (
    MaterializedTable,
    lookup,
    lookup_with_bloom_filter,
    store,
)
from tripdepot.llm.warc_source import WarcSource
from tripdepot.llm.workers import ship_package

# WARC extension headers that link a record to its page. Lowercase, as the reader returns them.
PAGE_ID = "page-id"
REFERS_TO_PAGE_ID = "refers-to-page-id"
PAYLOAD_LENGTH = "payload-length"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def register(spark: SparkSession) -> None:
    """Register the ``warc`` format and enable filter pushdown for Python data sources."""
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str | None = None,
    payloads: bool = True,
) -> DataFrame:
    """Read the records that match ``where`` from a WARC file or directory.

    See ``warc_source.RECORD_SCHEMA`` for the columns. Predicates on header columns are pushed down
    and evaluated before a record's content block is read. If ``payloads`` is false, all content
    blocks are skipped and ``payload`` is null. Missing fields are null, a directory without
    archives returns no rows, and a corrupt archive fails the read with an error naming the file.
    """
    register(spark)
    reader = spark.read.format("warc").options(payloads=payloads, pushdown=True)
    records = reader.option(
        "partitionBytes", spark._jconf.filesMaxPartitionBytes()
    ).load(path)
    filtered_df = records if where is None else records.filter(where)
    # Spark 4.1 applies the filters last pushed into a Python source to every scan of that
    # DataFrame. This nondeterministic filter blocks pushdown of any later filter, so the result is
    # safe to reuse.
    return filtered_df.filter(F.spark_partition_id() >= 0)


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    **options,
) -> None:
    """Append one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) to a directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response record, and the others as revisit records that refer to it and have no
    payload. Null html becomes an empty payload, and a null URL becomes ``about:blank``. A page with
    a null id is always a response. Duplicate input rows each produce a record. Empty input produces
    an empty directory.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed_df = pages.select(
        "page_id",
        F.coalesce("url", F.lit("about:blank")).alias("target_uri"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    joined_df = lookup_with_bloom_filter(
        hashed_df,
        _find_revisits(hashed_df, min_revisit_bytes),
        ["page_id", "digest"],
        "left",
    )
    is_revisit = F.col("first_id").isNotNull()
    payload_length = F.octet_length("payload")
    headers = {
        PAGE_ID: F.col("page_id"),
        PAYLOAD_LENGTH: payload_length,
        REFERS_TO_PAGE_ID: F.col("first_id"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
    }
    header_values = F.array([value.cast("string") for value in headers.values()])
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = joined_df.select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page_id", date).alias("record_id"),
        F.lit(date).alias("date"),
        "target_uri",
        F.when(is_revisit, _record_id("first_id", date)).alias("refers_to"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.map_from_arrays(F.lit(list(headers)), header_values).alias("headers"),
        F.format_string(_HTTP_HEADER_TEMPLATE, payload_length)
        .cast("binary")
        .alias("http_head"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
    register(pages.sparkSession)
    records.write.format("warc").options(**options).mode("append").save(path)


def _find_revisits(hashed_df: DataFrame, min_bytes: int) -> MaterializedTable:
    """Return ``page_id`` and ``digest`` of pages that duplicate the payload of page ``first_id``."""
    eligible_df = hashed_df.filter(F.octet_length("payload") >= min_bytes).filter(
        "page_id IS NOT NULL"
    )
    digests = store(eligible_df.select("page_id", "digest")).frame
    groups = digests.groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("count")
    )
    duplicate_groups = store(groups.filter("count > 1"))
    duplicates_df = lookup(
        digests,
        duplicate_groups,
        ["digest"],
        spread="page_id",
        sizes=duplicate_groups.frame,
    )
    return store(duplicates_df.filter("page_id > first_id").drop("count").distinct())


def _record_id(page_id_col: str, date: str) -> Column:
    """Build a deterministic name-based UUID, so a revisit can refer to its response without a join."""
    name_hash = F.md5(
        F.concat_ws(" ", F.lit(date), F.col(page_id_col).cast("string"), "digest")
    )
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
