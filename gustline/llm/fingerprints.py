"""Fingerprints of documents: the smallest hashes of a text's five-word shingles.

A fingerprint is a sorted array of at most 128 distinct hashes. Two of them
estimate how much the texts resemble each other and how much of one is contained
in the other; one of them estimates its number of distinct shingles. Fingerprints
of parts merge into that of the whole without the texts. Everything is built from
Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
#: Hashes in a full fingerprint; a resemblance of a half is then off by 0.04 on average.
SIZE = 128


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of a text column; a shorter text is one shingle, a null or blank one has none.

    Words are runs of characters other than the ASCII white-space characters.
    """
    words = F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+"), "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    held = f"_{name}"
    while held in docs.columns:
        held = f"_{held}"
    column = F.col(held)
    shingles = F.transform(F.slice(column, 1, F.greatest(F.size(column) - (SHINGLE_WORDS - 1), F.lit(0))), lambda h, i: F.xxhash64(
        h, *[F.get(column, i + k) for k in range(1, SHINGLE_WORDS)]))
    short = F.when(F.size(column) > 0, F.array(F.xxhash64(column))).otherwise(F.array().cast("array<bigint>"))
    every = F.when(F.size(column) >= SHINGLE_WORDS, shingles).otherwise(short)
    return docs.withColumn(held, hashes).withColumn(name, smallest(every)).drop(held)


def smallest(hashes: Column) -> Column:
    """The fingerprint of a set of shingle hashes."""
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, SIZE)


def merged(a: Column, b: Column) -> Column:
    """The fingerprint of two parts together."""
    return smallest(F.concat(a, b))


def merge_parts(parts: DataFrame, key: str, name: str = "fingerprint") -> DataFrame:
    """One fingerprint for each ``key`` from those of its parts; keeps ``SIZE`` hashes a key and task at most."""
    ranked = parts.select(key, F.explode(name).alias("hash")).distinct().withColumn(
        "rank", F.row_number().over(Window.partitionBy(key).orderBy("hash"))).where(F.col("rank") <= SIZE)
    return ranked.groupBy(key).agg(F.sort_array(F.collect_list("hash")).alias(name))


def resemblance(a: Column, b: Column) -> Column:
    """Estimated share of all shingles of two texts that both have; 1 if neither has any."""
    both = merged(a, b)
    shared = F.size(F.array_intersect(F.array_intersect(both, a), b))
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(shared / F.size(both))


def distinct_shingles(a: Column) -> Column:
    """Estimated number of distinct shingles; exact below ``SIZE``."""
    filled = (F.element_at(a, -1).cast("double") + F.lit(2.0 ** 63)) / F.lit(2.0 ** 64)
    return F.when(F.size(a) < SIZE, F.size(a).cast("double")).otherwise((SIZE - 1) / filled)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second has; 1 if it has none."""
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), resemblance(a, b) * distinct_shingles(merged(a, b)) / distinct_shingles(a)))


def as_text(a: Column) -> Column:
    """A fingerprint as a string of hexadecimal hashes."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")
