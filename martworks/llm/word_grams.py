"""Runs of consecutive words inside texts, found by joins on their hashes.

Everything here is built from Spark expressions.  Words are runs of letters,
digits and non-ASCII characters; A-Z count as a-z.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The lower-cased words of a text as an array; NULL has none."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), BETWEEN_WORDS), "")


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def word_grams(texts: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Every run of ``lengths`` consecutive words in rows that hold an array ``words``.

    Adds ``at`` (position of the first word, from 0), ``length`` and ``gram``, a
    64-bit hash of the run.  Texts with fewer words than a run have none of it.
    """
    spots = texts.withColumn("codes", F.transform("words", lambda w: F.xxhash64(w))).select(
        "*", F.posexplode_outer("codes").alias("at", "code")
    )

    def gram(length: int) -> Column:
        key = F.xxhash64(*(F.get("codes", F.col("at") + k) for k in range(length)))
        return F.struct(F.lit(length).alias("length"), key.alias("gram"))

    if len(lengths) == 1:
        spots = spots.withColumn("found", gram(lengths[0]))
    else:
        spots = spots.withColumn("found", F.explode(F.array(*map(gram, lengths))))
    return spots.where(F.col("at") + F.col("found.length") <= F.size("words")).select(
        *texts.columns, "at", "found.length", "found.gram"
    )


def same_words(left: str, right: str) -> str:
    """SQL that verifies a hash match on the words themselves.

    Written as two bounds, so that a join checks it on matches only; as an equality it
    would become a join key, to be hashed for every row.  It must stay free of lambda
    functions: they end code generation, and then each row would copy its text's arrays.
    """
    return f"{left} <= {right} AND {left} >= {right}"
