"""Small test corpora. All text is synthetic."""

import os
import random
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from tokenizers import Tokenizer

from tests.building import make_df

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "key row rank lot name value level width place rows chunk bucket fingerprint component_id"
    " size quality weight target copies score label length start ids offset sequence_id part"
    " n_tokens license directory notices _range _salt a.b"
).split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "  padded   with \n\n runs\tof\r\nspace  ",
    "no\u00a0break\u00a0  and\u3000 wide\u2003\n spaces\u0085 \x1c x",
    "ÉCOLE école e\u0301 \u0301 İstanbul ΟΔΟΣ, ß 日本語。\n😀 👩‍👩‍👧",
    "it's, isn't.'s 3.14,15 a.b,c...d",
    "before <|endoftext|> after<|startoftext|>. <|endoftext|",
    "nul\x00 inside",
)


def make_corpus(
    spark: SparkSession, rows: Sequence[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a corpus with ``doc_id``, ``text``, any ``extra_schema`` columns and all ``CLASHING_COLUMNS``."""
    docs = make_df(
        spark, rows, ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    )
    extra_columns = [
        lit("extra").alias(name)
        for name in CLASHING_COLUMNS
        if name not in docs.columns
    ]
    return docs.select(
        "*", *extra_columns, create_map(lit("k"), lit("v")).alias("metadata")
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering ``EDGE_CASE_TEXTS``, boundary and null ids, and duplicate ids and rows."""
    return [
        *enumerate(EDGE_CASE_TEXTS, start=1000),
        (-(2**63), generate_prose(901, 40)),
        (2**63 - 1, generate_prose(902, 40)),
        (None, generate_prose(903, 40)),
        (None, generate_prose(904, 40)),
        (2000, generate_prose(905, 40)),
        (2000, generate_prose(906, 40)),
        (2001, generate_prose(907, 40)),
        (2001, generate_prose(907, 40)),
    ]


def generate_prose(seed: int, num_words: int) -> str:
    """Generate ``num_words`` synthetic words, some frequent, with punctuation and line breaks."""
    rng = random.Random(seed)
    syllables = "an ble da er fo gi hu in ka lo mé na or pu qui re st ti ux vo".split()
    parts = []
    for _ in range(num_words):
        word = "".join(rng.choices(syllables, k=rng.choice([1, 2, 2, 3, 4])))
        parts.append(word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0])
    return "".join(parts).strip()


def tokenizer_file(name: str) -> str:
    """Return the path to a public tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(name: str, texts: Sequence[str | None]) -> list[list[int]]:
    """Return the expected token ids by encoding each full text directly with the tokenizer."""
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    """Decode little-endian unsigned 32-bit token ids into a list."""
    return np.frombuffer(packed_ids, "<u4").tolist()
