"""Audience distributions: counted values per key rendered as sorted
`value|count` pieces joined by `||`, with the modal value.

Counting happens first with a map-side partial aggregate on
(key, facet, value); only then are the pieces of one key gathered.  The
gathered list per key is bounded by the number of distinct facet values
(places, genders, age buckets, hours), never by the key's row count, so a
creator with a third of all followers still yields one short list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def piece_list(pieces: Column) -> Column:
    """Sorted pieces joined by '||' (null when there are none)."""
    arr = F.array_sort(pieces)
    return F.when(F.size(arr) > 0, F.array_join(arr, "||"))


def distributions(counted: DataFrame, keys: Sequence[str], value: str = "value",
                  count: str = "n") -> DataFrame:
    """From (keys, value, count) rows: distribution string, modal value
    (largest count, ties to the largest value) and its count per key."""
    piece = F.concat(F.col(value), F.lit("|"), F.col(count).cast("string"))
    out = counted.groupBy(*keys).agg(
        piece_list(F.collect_list(piece)).alias("distribution"),
        F.max(F.struct(F.col(count), F.col(value))).alias("_mode"))
    return out.select(*keys, "distribution", F.col(f"_mode.{value}").alias("mode_value"),
                      F.col(f"_mode.{count}").cast("long").alias("mode_count"))


def facet_rows(df: DataFrame, keys: Sequence[str], facets: dict[str, Column]) -> DataFrame:
    """One (keys, facet, value) row per non-null facet value of each row."""
    arr = F.array(*[F.struct(F.lit(name).alias("facet"), expr.cast("string").alias("value"))
                    for name, expr in facets.items()])
    return (df.select(*keys, F.explode(arr).alias("_f"))
            .select(*keys, F.col("_f.facet").alias("facet"), F.col("_f.value").alias("value"))
            .where(F.col("value").isNotNull()))


def facet_distributions(df: DataFrame, keys: Sequence[str], facets: dict[str, Column]) -> DataFrame:
    """Distribution and mode per key and facet over the rows of `df`."""
    rows = facet_rows(df, keys, facets)
    counted = rows.groupBy(*keys, "facet", "value").agg(F.count(F.lit(1)).alias("n"))
    return distributions(counted, [*keys, "facet"])


def parse_distribution(text: Column) -> Column:
    """Array of struct(name, num) from 'name|count||name|count'.

    Each piece is split at its first '|'; pieces with an empty name, no '|',
    or a count that is not all digits are dropped.
    """
    pieces = F.split(F.coalesce(text, F.lit("")), r"\|\|")
    parsed = F.transform(pieces, lambda p: F.struct(
        F.regexp_extract(p, r"^([^|]*)\|", 1).alias("name"),
        F.when(p.contains("|"), F.regexp_extract(p, r"^[^|]*\|(.*)$", 1)).alias("num_text")))
    kept = F.filter(parsed, lambda s: (s["name"] != F.lit(""))
                    & s["num_text"].isNotNull() & s["num_text"].rlike("^[0-9]+$"))
    return F.transform(kept, lambda s: F.struct(
        s["name"].alias("name"), s["num_text"].try_cast("long").alias("num")))
