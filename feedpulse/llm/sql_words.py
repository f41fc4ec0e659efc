"""Words of a text as SQL expressions, for jobs that run without Python on the executors."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Character classes of what stands between words.
SPACES = r"[\x20\x09-\x0D]+"
NOT_ALNUM = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column, between: str) -> Column:
    """The words of a text; none for null texts and texts without a word."""
    trimmed = F.regexp_replace(text, rf"\A{between}|{between}\z", "")
    return F.when(F.length(trimmed) > 0, F.split(trimmed, between)).otherwise(F.array().cast("array<string>"))


def neighbour_hashes(column: str, distance: int) -> Column:
    """One hash per pair of array elements that stand ``distance`` apart."""
    count = F.greatest(F.size(column) - distance, F.lit(0))
    return F.zip_with(F.slice(column, 1, count), F.slice(column, distance + 1, count), lambda a, b: F.xxhash64(a, b))


def with_run_hashes(worded: DataFrame, doublings: int) -> DataFrame:
    """Replaces ``words`` by ``hashes`` of single words and ``runs_2``, ``runs_4`` and so on.

    ``runs_n`` has one hash per run of n consecutive words, each made from two hashes of
    half the length.
    """
    out = worded.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word))).drop("words")
    for k in range(doublings):
        out = out.withColumn(f"runs_{2 << k}", neighbour_hashes(f"runs_{1 << k}" if k else "hashes", 1 << k))
    return out
