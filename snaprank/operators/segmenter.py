"""Cutting text written without spaces into words.

The segmenter is a table of words with their counts in reference lines.  The
pieces of a text that are words meet their counts in a join, so neither the
table nor the texts need fit into one task; each text is then cut along the most
probable path through its own pieces.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"\p{IsWhite_Space}+"
# What an unknown character counts for, as a share of one occurrence.
UNKNOWN = 0.1
BLOCK = 128  # characters


def words_in(text: Column) -> Column:
    """The runs of a text without white space; none for a missing text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), lambda w: w != "")


def train(lines: DataFrame, text: str = "text") -> DataFrame:
    """The segmenter (word, count) that reference lines teach."""
    return lines.select(F.explode(words_in(F.col(text))).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def most_probable(size: int, arcs: dict[int, list[tuple[int, int]]], total: int) -> list[int]:
    """Ends of the words on the path with the highest product of word shares.

    `arcs` lists (end, count) by start.  The first of equal paths wins, longer
    last words first.
    """
    floor = math.log(max(total, 1))
    best, back = [0.0] + [-math.inf] * size, [0] * (size + 1)
    for start in range(size):
        known = dict(arcs.get(start, ()))
        known.setdefault(start + 1, UNKNOWN)
        for end, count in known.items():
            score = best[start] + math.log(count) - floor
            if score > best[end]:
                best[end], back[end] = score, start
    ends = []
    while size:
        ends.append(size)
        size = back[size]
    return ends[::-1]


def longest_match(size: int, arcs: dict[int, list[tuple[int, int]]], total: int) -> list[int]:
    """Ends of the words found by taking the longest known one from left to right."""
    ends, at = [], 0
    while at < size:
        at = max((end for end, _ in arcs.get(at, ())), default=at + 1)
        ends.append(at)
    return ends


METHODS = {"most_probable": most_probable, "longest_match": longest_match}


def _cut(text: str, pieces: Iterable[dict] | None, own: Iterable[str], total: int, method: str) -> str:
    """`text` with a space between its words; the words `own` are taken off the counts."""
    held, arcs = Counter(own), {}
    for piece in () if pieces is None else pieces:
        start, end = piece["start"], piece["start"] + piece["size"]
        count = piece["count"] - held[text[start:end]]
        if count > 0:
            arcs.setdefault(start, []).append((end, count))
    ends = METHODS[method](len(text), arcs, total - held.total())
    return " ".join(text[a:b] for a, b in zip([0, *ends], ends))


def segment(lines: DataFrame, words: DataFrame, own: Column | None = None, method: str = "most_probable",
            key: str = "line_no", text: str = "text") -> DataFrame:
    """Cut each text into words, joined by one space.

    `words` is a trained segmenter.  White space in a text is removed first; texts
    without anything else are left out.  `own` gives words of each row that the
    segmenter was trained on and must not know for it, so a reference line can be
    cut by what all the others teach.  `key` is unique.
    """
    own = F.array().cast("array<string>") if own is None else own
    bare = lines.select(key, F.regexp_replace(text, WHITE_SPACE, "").alias("bare"), own.alias("own")).where(F.col("bare") != "")
    sizes = words.select(F.array_sort(F.collect_set(F.length("word")))).scalar()
    # Cut into blocks first: reaching each place from the text's start takes time with its square.
    at, length, start = F.col("at"), F.length("bare"), F.col("start")
    blocks = (bare.select(key, "bare", F.explode(F.sequence(F.lit(0), length - 1, F.lit(BLOCK))).alias("at"))
              .select(key, at, length.alias("length"), F.substring("bare", at + 1, BLOCK + F.array_max(sizes)).alias("block")))
    starts = blocks.select(key, at, "block", F.explode(F.sequence(
        F.lit(0), F.least(F.lit(BLOCK), F.col("length") - at) - 1)).alias("start"))
    pieces = (starts.select(key, at, start, "block", F.explode(sizes).alias("size"))
              .where(start + F.col("size") <= F.length("block"))
              .select(key, (at + start).alias("start"), "size", F.substring("block", start + 1, F.col("size")).alias("word")))
    known = pieces.join(words, "word").groupBy(key).agg(F.collect_list(F.struct("start", "size", "count")).alias("pieces"))
    total = words.select(F.sum("count")).scalar()

    @F.pandas_udf("string")
    def cut(texts: pd.Series, pieces: pd.Series, own: pd.Series, totals: pd.Series) -> pd.Series:
        return pd.Series([_cut(*row, method) for row in zip(texts, pieces, own, totals)], dtype=object)

    return bare.join(known, key, "left").select(key, cut("bare", "pieces", "own", F.coalesce(total, F.lit(0))).alias(text))
