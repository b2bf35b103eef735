"""Test WARC round trips, input splits, filter pushdown and corrupt files. All pages are synthetic."""

import gzip
import io
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import row_multiset
from tests.faults import fail_first_task_attempt
from tripdepot.errors import SPARK_ERRORS
from tripdepot.frames import from_rows
from tripdepot.llm.warc import archive_pages, read_warc
from tripdepot.llm.warc_index import index_archives
from tripdepot.llm.warc_records import (
    CorruptArchiveError,
    encode_record,
    read_records,
    scan_record_offsets,
)

PAGE_SCHEMA = "page_id long, url string, html string"
NESTED_WARC_RECORD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
)
PAGES = [
    (5, "https://a.example/5", "é" * 50),
    (3, "https://a.example/3", "é" * 50),
    (9, "https://b.example/9", "é" * 50),
    (9, "https://b.example/9", "é" * 50),
    (None, "https://b.example/none", "é" * 50),
    (10, "https://b.example/10", "x" * 99),
    (11, "https://b.example/11", "x" * 99),
    (12, None, None),
    (13, "https://c.example/\r\nWARC-Type: revisit", ""),
    (14, "https://c.example/ü", NESTED_WARC_RECORD),
    (15, "https://c.example/long", random.Random(1).randbytes(1_000_000).hex()),
]


def make_pages_df(spark, rows=PAGES):
    return (
        from_rows(spark, rows, PAGE_SCHEMA)
        .coalesce(2)
        .selectExpr("*", "1 AS payload", "1 AS digest")
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("archive"))
    archive_pages(fail_first_task_attempt(make_pages_df(spark)), archive_dir)
    return archive_dir


def test_pages_round_trip_and_duplicates_become_revisit_records(spark, archive):
    records = read_warc(spark, archive).collect()
    responses = {row.record_id: row for row in records if row.record_type == "response"}
    resolved = [
        (row.headers.get("page-id"), responses[row.refers_to or row.record_id])
        for row in records
    ]
    assert Counter(
        (page_id, bytes(response.payload)) for page_id, response in resolved
    ) == Counter(
        (page_id and str(page_id), (html or "").encode()) for page_id, _, html in PAGES
    )
    revisits = [row for row in records if row.record_type == "revisit"]
    assert sorted(row.headers["page-id"] for row in revisits) == ["5", "9", "9"]
    assert {
        (row.headers["refers-to-page-id"], len(row.payload)) for row in revisits
    } == {("3", 0)}


@pytest.mark.parametrize(
    "condition",
    [
        "record_type = 'revisit' AND target_uri LIKE 'https://b.%'",
        "refers_to != 'x' AND target_uri NOT IN ('https://a.example/5', 'y')",
        "content_length BETWEEN 150 AND 1000 AND refers_to IS NULL",
        "target_uri LIKE '%example/1%' AND headers['page-id'] = '11'",
    ],
)
def test_filter_pushdown_matches_spark_filter(spark, archive, condition):
    expected = row_multiset(read_warc(spark, archive).filter(condition), "record_id")
    assert (
        expected
        and row_multiset(read_warc(spark, archive, condition), "record_id") == expected
    )


def test_filter_does_not_leak_into_other_queries_on_same_dataframe(spark, archive):
    records_df = read_warc(spark, archive)
    assert records_df.filter("record_type = 'revisit'").count() == 3
    assert records_df.count() == len(PAGES)


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_input_splits_read_each_record_exactly_once(
    spark, tmp_path, configure, compression
):
    rows = [
        (n, f"https://a.example/{n}", f"{n}{NESTED_WARC_RECORD}" * (n % 7))
        for n in range(60)
    ]
    archive_pages(
        make_pages_df(spark, rows),
        str(tmp_path),
        compression=compression,
        fileBytes=9000,
    )
    configure("spark.sql.files.maxPartitionBytes", 4000)
    records = (
        read_warc(spark, str(tmp_path))
        .selectExpr("*", "spark_partition_id() task")
        .collect()
    )
    assert sorted(row.target_uri for row in records) == sorted(row[1] for row in rows)
    assert len({row.task for row in records}) > len({row.file for row in records}) > 2


def test_skipped_payloads_are_not_decoded(spark, tmp_path):
    archive_pages(make_pages_df(spark, PAGES[-2:]).coalesce(1), str(tmp_path))
    (file,) = tmp_path.glob("*.warc.gz")
    assert gzip.decompress(file.read_bytes()).startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\n"
    )
    # Deliberately truncate the file well inside the long page's payload.
    file.write_bytes(file.read_bytes()[:100_000])
    small_records_df = read_warc(spark, str(file), "content_length < 1000")
    assert row_multiset(small_records_df, "payload") == {NESTED_WARC_RECORD.encode(): 1}
    assert row_multiset(read_warc(spark, str(file), payloads=False), "payload") == {
        None: 2
    }
    with pytest.raises(SPARK_ERRORS, match=f"{file.name}: The file ends inside"):
        read_warc(spark, str(file)).collect()


def test_reads_third_party_archives(spark, tmp_path):
    record = (
        b"WARC/1.0\nwarc-type: metadata\nNote: one\n two\nCONTENT-LENGTH: 2\n\nhi\n\n"
    )
    (tmp_path / "plain.warc").write_bytes(record * 2)
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(record * 3))
    records_df = read_warc(spark, str(tmp_path)).select(
        "record_type", "headers.note", "payload"
    )
    assert row_multiset(records_df) == {("metadata", "one two", b"hi"): 5}


def test_third_party_archives_are_splittable_after_indexing(spark, tmp_path, configure):
    blocks = [
        random.Random(n).randbytes(40 * n) + NESTED_WARC_RECORD.encode()
        for n in range(30)
    ]
    for name, level in (("plain.warc", None), ("members.warc.gz", 6)):
        (tmp_path / name).write_bytes(
            b"".join(encode_record({}, block, level) for block in blocks)
        )
    configure("spark.sql.files.maxPartitionBytes", 8000)

    def count_tasks_per_file() -> set[int]:
        records_df = read_warc(spark, str(tmp_path)).selectExpr(
            "*", "spark_partition_id() AS task"
        )
        rows = records_df.collect()
        assert Counter(bytes(row.payload) for row in rows) == Counter(blocks * 2)
        return set(
            Counter(file for file, _ in {(row.file, row.task) for row in rows}).values()
        )

    assert count_tasks_per_file() == {1}
    assert row_multiset(index_archives(spark, str(tmp_path)), "records", "problem") == {
        (30, None): 2
    }
    assert count_tasks_per_file() == {3}
    assert index_archives(spark, str(tmp_path)).isEmpty()


def test_reports_archives_that_cannot_be_indexed(spark, tmp_path):
    record = encode_record({}, b"x" * 100, None)
    (tmp_path / "good.warc").write_bytes(record)
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(record * 2))
    # Deliberately truncate the second record.
    (tmp_path / "short.warc").write_bytes(record + record[:60])
    assert row_multiset(index_archives(spark, str(tmp_path)), "records", "problem") == {
        (1, None): 1,
        (None, "Several records share a gzip member."): 1,
        (None, "The file ends inside a record's block."): 1,
    }
    assert [file.name for file in tmp_path.glob("*.idx")] == ["good.warc.idx"]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 9000), max_size=6), st.booleans())
def test_scanned_offsets_locate_every_block(lengths, compressed):
    blocks = [random.Random(length).randbytes(length) for length in lengths]
    content = b"".join(
        encode_record({}, block, 1 if compressed else None) for block in blocks
    )
    offsets = list(
        scan_record_offsets(io.BufferedReader(io.BytesIO(content)), compressed)
    )
    decoded = read_records(
        io.BytesIO(content), compressed, lambda _: True, offsets=offsets
    )
    assert [block for _, block in decoded] == blocks


def test_empty_input_writes_directory_without_records(spark, tmp_path):
    archive_pages(make_pages_df(spark, []), archive_dir := str(tmp_path / "none"))
    assert read_warc(spark, archive_dir).isEmpty()


@settings(deadline=None, database=None)
@given(
    st.lists(st.binary(max_size=30).map(lambda part: part * 90), max_size=6),
    st.booleans(),
)
def test_blocks_round_trip_when_alternate_records_are_skipped(blocks, compressed):
    level = 1 if compressed else None
    records = [
        encode_record({"N": str(n)}, block, level) for n, block in enumerate(blocks)
    ]
    decoded = read_records(
        io.BytesIO(b"".join(records)),
        compressed,
        lambda headers: int(headers["n"]) % 2 == 0,
    )
    assert [block for _, block in decoded] == blocks[::2]


@pytest.mark.parametrize("wanted", [True, False])
@pytest.mark.parametrize("length", [5, 20, 60])
def test_truncated_record_raises(length, wanted):
    content = encode_record({}, b"x" * 100, None)[:length]
    with pytest.raises(CorruptArchiveError):
        list(read_records(io.BytesIO(content), False, lambda _: wanted))
