"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripdepot.frames import from_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABEL_SCHEMA = "doc_id long, quality int, toxic int"

SYLLABLES = {
    "aa": "ka lo mi nu pe ra si to wa ye".split(),
    "bb": "sch ung ber ich keit gen auf zu ö ß".split(),
    "cc": "да не ло ми ст ов ка ру".split(),
    "dd": "θα λο μη νυ πε ρω σι".split(),
}
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    band cell component_id copies copy count digest draw hot_key keep_id kept keys label length node
    other_id place position rank row row_key salt score shard size slot stratum table_doc_id tie
    weight words
""".split()


def extract_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, num_words: int = 80, lang: str = "aa") -> str:
    rng = random.Random(f"{lang} {seed}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, plus conflicting columns."""
    full_rows = [
        (*row, *("aa", "web")[len(row) - 2 :], len(row[1] or "") or None)
        for row in rows
    ]
    extra_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine"))
    return (
        from_rows(spark, full_rows, DOCUMENT_SCHEMA)
        .coalesce(num_partitions)
        .withColumns(extra_columns)
    )


LONG_TEXT = generate_text("long", 250_000)
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, ""),
    (3, " \t\r\n\v\f"),
    (4, "123 456 !!!", "aa", None),
    (5, "ΑΒΓ é́ 😀 \x00 İ", None, ""),
    (6, LONG_TEXT),
    (7, generate_text(7)),
    (7, generate_text(7)),
    (8, generate_text(7), "bb", "books"),
    (9, generate_text(9)),
    (9, generate_text("another text under the same id")),
    (None, generate_text("no id")),
    (None, None, None, None),
    (-(2**63), generate_text("lowest id")),
    (2**63 - 1, generate_text("highest id")),
]
