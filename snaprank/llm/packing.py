"""Packing documents into sequences by minimum bin slack."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaprank.llm.shared import slices, stored
from snaprank.llm.tokenizing import encoder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, rank long"
SLICE_BYTES = 1 << 20


def fullest(counts: list[int], room: int) -> dict[int, int]:
    """The lengths, and how often each, that fill `room` best.

    The longest length that is left is always in; a subset sum over the
    others, kept as the bits of one integer, fills what remains.
    """
    top = max(length for length in range(1, room + 1) if counts[length])
    chosen, rest = {top: 1}, room - top
    reached, steps = 1, []
    mask = (1 << rest + 1) - 1
    for length in range(rest, 0, -1):
        n = min(counts[length] - (length == top), rest // length)
        times = 1
        while n > 0:
            times = min(times, n)
            steps.append((reached, length, times))
            reached |= reached << length * times & mask
            n, times = n - times, times * 2
        if reached >> rest:
            break
    at = reached.bit_length() - 1
    for before, length, times in reversed(steps):
        if not before >> at & 1:
            chosen[length] = chosen.get(length, 0) + times
            at -= length * times
    return chosen


def plan(counts: list[int], room: int) -> list[tuple[int, dict[int, int]]]:
    """Fill sequences until no piece is left: how many sequences get which
    lengths.  `counts[n]` pieces have length n; a combination is used as often
    as the pieces last, which is what filling one sequence at a time does."""
    counts, made = list(counts), []
    while any(counts[1:]):
        chosen = fullest(counts, room)
        times = min(counts[length] // n for length, n in chosen.items())
        for length, n in chosen.items():
            counts[length] -= n * times
        made.append((times, chosen))
    return made


def cut_pieces(docs: DataFrame, tokenizer: str, room: int, end_id: int) -> DataFrame:
    """Encode whole texts, end each with `end_id`, and cut those longer than
    `room` so that only the first piece may be shorter.  `rank` numbers the
    pieces of one length within `part`."""

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        part, seen = TaskContext.get().partitionId(), np.zeros(room + 1, dtype=np.int64)
        encode, end = encoder(tokenizer).encode, end_id.to_bytes(4, "little")
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            for cut in slices([len(t) for t in texts], SLICE_BYTES):
                rows = []
                for doc_id, ids in zip(batch["doc_id"].iloc[cut], encode(texts[cut]), strict=True):
                    ids += end
                    n, start = len(ids) // 4, 0
                    for piece in range(-(-n // room)):
                        stop = start + (((n - 1) % room + 1) if piece == 0 else room)
                        rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop]), part,
                                     seen[stop - start]))
                        seen[stop - start] += 1
                        start = stop
                found = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "part", "rank"])
                yield found.astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(pieces, PIECES)


def pack_documents(docs: DataFrame, tokenizer: str, room: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack every row of `docs` (doc_id, text) into sequences of at most `room`
    tokens.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset.  A null text is an empty one and still has its end
    token.  Rows that repeat a doc_id are packed one by one.  Only the count of
    each length is gathered, at most `room` numbers at any input size; every
    piece then finds its place by its rank among the pieces of its length.
    """
    pieces = stored(cut_pieces(docs, tokenizer, room, end_id), "pieces")
    tallies = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = [0] * (room + 1)
    for row in tallies.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]

    # Runs of ranks: the pieces of a length from `first` on fill sequences from
    # `sequence` on, `n` in each, the first of them at `offset`.
    runs, taken, sequence = [], [0] * (room + 1), 0
    for times, chosen in plan(counts, room):
        offset = 0
        for length, n in chosen.items():
            runs.append((length, taken[length], sequence, n, offset))
            taken[length] += n * times
            offset += length * n
        sequence += times
    table = np.array(sorted(runs), dtype=np.int64).reshape(-1, 5)
    bounds = [np.searchsorted(table[:, 0], [length, length + 1]) for length in range(room + 1)]

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        found = np.empty((len(length), 2), dtype=np.int64)
        for size, rows in length.groupby(length).indices.items():
            own, at = table[slice(*bounds[size])], rank.to_numpy()[rows]
            run = own[np.searchsorted(own[:, 1], at, side="right") - 1]
            found[rows, 0] = run[:, 2] + (at - run[:, 1]) // run[:, 3]
            found[rows, 1] = run[:, 4] + (at - run[:, 1]) % run[:, 3] * size
        return pd.DataFrame(found, columns=["sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = tallies.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("shift"))
    return (pieces.join(shifts, ["length", "part"])
            .withColumn("at", placed("length", F.col("rank") + F.col("shift")))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset"))
