"""Text column expressions and passthrough column handling for document tables."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.columns import column

# A word is a maximal run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into an array of words."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it on every lambda call."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return the indices from 0 to ``count - 1``, or an empty array if ``count`` isn't positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def shingle_hashes(words: Column, length: int) -> Column:
    """Hash each shingle of ``length`` space-joined words using XXH64 with seed 42.

    An array shorter than ``length`` produces one shingle, and an empty array produces none.
    """

    def hash_shingles(word_array: Column) -> Column:
        def hash_at(start: Column) -> Column:
            return F.xxhash64(
                F.concat_ws(
                    " ",
                    *[F.get(word_array, start + offset) for offset in range(length)],
                )
            )

        count = F.greatest(
            F.size(word_array) - (length - 1), F.least(F.size(word_array), F.lit(1))
        )
        return F.transform(index_range(count), hash_at)

    return let(words, hash_shingles)


def nested_literal(value: object, data_type: str) -> Column:
    """Build a single literal from nested lists and dicts, avoiding one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


class PassthroughColumns:
    """Packs the columns an operator doesn't use into a struct, so they pass through without name collisions.

    ``rows`` contains the ``used`` columns, any ``derived`` columns, and the struct, named ``others``.
    """

    def __init__(self, docs: DataFrame, *used: str, **derived: Column):
        self._names = docs.columns
        self._slots = {
            name: f"_{i}"
            for i, name in enumerate(docs.columns)
            if name.lower() not in used
        }
        passthrough_cols = [
            column(name).alias(field) for name, field in self._slots.items()
        ] or [F.lit(0).alias("_")]
        derived_cols = [value.alias(name) for name, value in derived.items()]
        self.rows = docs.select(
            *used, *derived_cols, F.struct(*passthrough_cols).alias("others")
        )

    def restored(self, df: DataFrame, *result_names: str) -> DataFrame:
        """Restore the original columns in order, then append ``result_names``.

        Used columns that are missing from ``df`` are omitted.
        """
        present = {name.lower() for name in df.columns}
        available = [
            name
            for name in self._names
            if name in self._slots or name.lower() in present
        ]
        retained = [name for name in available if name.lower() not in result_names]
        cols = [
            (
                F.col("others")[self._slots[name]]
                if name in self._slots
                else F.col(name.lower())
            )
            for name in retained
        ]
        return df.select(
            *[col.alias(name) for col, name in zip(cols, retained)], *result_names
        )
