"""Training mix and sequence format settings shared by the built-in jobs and the pipeline."""

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripdepot.llm.mixing import assign_cyclic_weights, plan_mix, type_token_ratio
from tripdepot.llm.packing import pack_pieces
from tripdepot.llm.tokens import tokenize_to_pieces

SOURCE_WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_COPIES = 2

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SEQUENCE_LENGTH = 4096


def build_mix_plan(docs: DataFrame) -> DataFrame:
    """Plan how many copies of each document go into the training mix.

    Documents with a higher type-token ratio are more likely to be upsampled.
    """
    weights = assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return plan_mix(docs, weights, TOTAL_SHARE, MAX_COPIES, type_token_ratio())


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's position in the packed sequences, with a CRC32 in place of its token ids.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    resolved_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not resolved_dir:
        raise ValueError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}."
        )
    pieces = tokenize_to_pieces(
        docs, os.path.join(resolved_dir, TOKENIZER_FILE), EOS_TOKEN_ID, SEQUENCE_LENGTH
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )
