"""A small corpus of edge-case documents. All text is synthetic test data."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.session import create_small_df

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Column names the operators use internally, plus one that looks like a nested field.
CLASHING_COLUMNS = (
    "others",
    "block",
    "start",
    "Fingerprint",
    "kept",
    "n_words",
    "score",
    "ids",
    "shard",
    "slot",
    "row",
    "uri",
    "leaf",
    "tokens",
    "epoch",
    "host",
    "identity",
    "removed_spans",
    "_salt",
    "_metadata",
    "a.b",
)


class Document(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "site"
    n_chars: int | None = None


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int, vocab_size: int = 3000) -> str:
    rng = Random(seed)
    return " ".join(
        f"{rng.choice('wäxy')}{rng.randrange(vocab_size)}" for _ in range(num_words)
    )


def make_documents_df(spark: SparkSession, documents: Iterable[tuple]) -> DataFrame:
    return create_small_df(
        spark, [Document(*doc) for doc in documents], SCHEMA
    ).coalesce(2)


def with_clashing_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.select("*", *[F.lit(name).alias(name) for name in CLASHING_COLUMNS])


PASSAGE = generate_text(100, 60)
EDGE_CASE_DOCUMENTS = [
    Document(1, None, None, None),
    Document(2, ""),
    Document(3, " \t\n\x0b\x0c\r"),
    Document(4, "One"),
    Document(5, "TWO words", "de"),
    Document(
        6, f"{generate_text(1, 30)}\n{PASSAGE}\n\n{generate_text(2, 30)}", "fr", "other"
    ),
    Document(7, f" {PASSAGE}  {generate_text(3, 40)}\n"),
    Document(8, f"{generate_text(4, 25)}\t{PASSAGE} ", None),
    Document(9, generate_text(5, 400)),
    Document(10, generate_text(5, 400), source=None),
    Document(11, generate_text(5, 400) + " more"),
    Document(12, generate_text(6, 50)),
    Document(12, generate_text(6, 50)),
    Document(13, generate_text(7, 45)),
    Document(13, generate_text(8, 45)),
    Document(None, generate_text(9, 45)),
    Document(None, generate_text(7, 45)),
    Document(14, "la " * 90),
    Document(15, "a b c d e f g " * 7),
    Document(
        16,
        f"same line\n \nsame line\n \nsame line \n{generate_text(10, 30)}\nsame line",
    ),
    Document(
        17,
        "ΟΔΟΣ İx É\u0301\u00a0nbsp\u2003wide\x85\x1c 😀😀 it's\x00 <|endoftext|>x #*$%&|<> "
        + "z" * 200,
    ),
    Document(-(2**63), generate_text(11, 34)),
    Document(2**63 - 2, generate_text(11, 34)),
    Document(18, generate_text(12, 30_000) + " " + PASSAGE),
]
