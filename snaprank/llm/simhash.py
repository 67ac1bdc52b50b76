"""Near-duplicate documents by SimHash fingerprints and pivot distance tables."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaprank.llm.shared import LOWER, block_pairs, components, roots, stored, unused

PIVOTS = 24
MOST_COMPARED = 1000


def fingerprint(text: str | None, width: int = 3) -> int:
    """The SimHash of a text: a bit is 1 if it is set in over half of the XXH64
    hashes (seed 42) of its shingles of `width` words, repeats included.

    A-Z count as a-z; words are separated by blanks.  A text of fewer words is
    one shingle, and one without words has fingerprint zero.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    parts = [words[i:] for i in range(width)] if len(words) >= width else [words[i:i + 1] for i in range(len(words))]
    hashes = np.array([xxh64_intdigest(s, 42) for s in map(b" ".join, zip(*parts))], dtype="<u8")
    held = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)]
        held += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int((held * 2 > len(hashes)) @ (1 << np.arange(64, dtype=np.uint64)).astype(object))


def fingerprints(docs: DataFrame, width: int) -> DataFrame:
    """`docs` (doc_id, text) to doc_id and fingerprint, as a signed 64-bit integer."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([fingerprint(t, width) for t in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "fingerprint": found.view(np.int64)})

    return docs.select("doc_id", "text").mapInPandas(hashed, "doc_id long, fingerprint long")


class PivotTable:
    """Hamming distances to many reference fingerprints, kept by bit range.

    The 64 bits are cut into `most_bits` + 2 ranges.  Two fingerprints that
    differ in `most_bits` bits or fewer agree on two ranges at least, so there
    their distances to every reference are equal: those distances are the keys
    under which candidates meet.  The ranges' distances add to the full ones,
    and no pair whose full distances to any reference differ by more than
    `most_bits` can be within `most_bits` of each other.
    """

    def __init__(self, most_bits: int, pivots: int = PIVOTS):
        self.most_bits = most_bits
        self.references = np.random.default_rng(7).integers(0, 2 ** 63, pivots, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        cuts = np.linspace(0, 64, most_bits + 3).astype(int)
        self.ranges = [np.uint64((1 << int(b)) - (1 << int(a))) for a, b in zip(cuts, cuts[1:])]
        self.pairs = list(combinations(range(len(self.ranges)), 2))

    def by_range(self, prints: np.ndarray) -> np.ndarray:
        """Distances: fingerprint, range, reference."""
        return np.stack([np.bitwise_count((prints[:, None] ^ self.references) & r) for r in self.ranges], axis=1)

    def keys(self, prints: np.ndarray) -> np.ndarray:
        """A 64-bit key for each fingerprint and pair of ranges, from the distances there."""
        factors = np.random.default_rng(8).integers(0, 2 ** 63, (len(self.ranges), len(self.references)), dtype=np.uint64)
        mixed = (self.by_range(prints).astype(np.uint64) * (factors * np.uint64(2) + np.uint64(1))).sum(axis=2, dtype=np.uint64)
        return np.stack([(mixed[:, i] * np.uint64(31) + mixed[:, j]) * np.uint64(2 * n + 3)
                         for n, (i, j) in enumerate(self.pairs)], axis=1)

    def close(self, a: np.ndarray, b: np.ndarray, table: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Which of the pairs a[i], b[j] are within `most_bits` bits."""
        apart = np.zeros(len(i), dtype=bool)
        for column in table.T:
            apart |= np.abs(column[i] - column[j]) > self.most_bits
        left = np.flatnonzero(~apart)
        near = np.zeros(len(i), dtype=bool)
        near[left] = np.bitwise_count(a[i[left]] ^ b[j[left]]) <= self.most_bits
        return near


def linked(candidates: DataFrame, table: PivotTable) -> DataFrame:
    """Links (a, b) that join the same fingerprints as all close pairs do.

    `candidates` (key, left, right, own, fingerprint) is dealt out by key and
    pair of blocks and sorted, so the rows that may match stand side by side.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = pd.concat([rest, batch], ignore_index=True) if rest is not None else batch
            new = (rows[["key", "left", "right"]].diff() != 0).any(axis=1).to_numpy()
            last = np.flatnonzero(new)[-1]  # the last group may go on in the next batch
            yield links(rows.iloc[:last], new[:last])
            rest = rows.iloc[last:].reset_index(drop=True)
        if rest is not None:
            yield links(rest, np.arange(len(rest)) == 0)

    def links(rows: pd.DataFrame, new: np.ndarray) -> pd.DataFrame:
        prints = rows["fingerprint"].to_numpy().view(np.uint64)
        ends = np.append(np.flatnonzero(new), len(rows))[np.cumsum(new)] if len(rows) else np.array([], dtype=int)
        within = (rows["left"] == rows["right"]).to_numpy()
        own = rows["own"].to_numpy()
        distances = table.by_range(prints).sum(axis=1).astype(np.int16)
        a, b = [np.array([], dtype=np.int64)], [np.array([], dtype=np.int64)]
        i, step, held = np.arange(len(rows)), 1, 0
        while len(i := i[i + step < ends[i]]):
            j = i + step
            both = within[i] | (own[i] != own[j])
            near = table.close(prints, prints, distances, i[both], j[both])
            a.append(prints[i[both][near]].view(np.int64))
            b.append(prints[j[both][near]].view(np.int64))
            step, held = step + 1, held + int(near.sum())
            if held > 1 << 20:
                joined = roots(np.concatenate(a), np.concatenate(b))
                a, b, held = [joined[0]], [joined[1]], 0
        nodes, tops = roots(np.concatenate(a), np.concatenate(b))
        return pd.DataFrame({"a": nodes, "b": tops})[nodes != tops]

    dealt = candidates.repartition("key", "left", "right").sortWithinPartitions("key", "left", "right")
    return dealt.select("key", "left", "right", "own", "fingerprint").mapInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 3, most_bits: int = 3) -> DataFrame:
    """Group the rows of `docs` (doc_id, text) whose fingerprints are linked.

    Fingerprints link when they differ in `most_bits` bits or fewer.  Returns
    doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id
    reachable by links.  Texts without words, null ones too, have fingerprint
    zero and link like any other.  Repeated rows are one more member of their
    group; a group in which no row has an id has a null component_id.

    Each distinct fingerprint is compared once, however many documents have it.
    """
    table = PivotTable(most_bits)
    prints = stored(fingerprints(docs, width), "fingerprints")
    classes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "classes")

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["fingerprint"].to_numpy()
            keys = table.keys(own.view(np.uint64))
            yield pd.DataFrame({"key": keys.view(np.int64).ravel(), "fingerprint": np.repeat(own, keys.shape[1])})

    keys = stored(classes.select("fingerprint").mapInPandas(keyed, "key long, fingerprint long"), "pivot-keys")
    shared = keys.groupBy("key").count().where("count > 1").select("key")
    links = linked(block_pairs(stored(keys.join(shared, "key"), "candidates"), "key", "fingerprint", MOST_COMPARED), table)
    groups = components(links)
    rooted = classes.join(groups, F.col("fingerprint") == F.col("node"), "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = stored(rooted.join(lowest, "root").select("fingerprint", "component_id"), "groups")
    return prints.join(found, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, width: int = 3, most_bits: int = 3) -> DataFrame:
    """`docs` (doc_id, text and any other columns) with one row of each group of
    `near_duplicates`: the one with the smallest doc_id.

    A repeated row stays once; different texts of one doc_id stay or go
    together.  Rows without a doc_id stay: nothing tells them apart.
    """
    own = near_duplicates(docs, width, most_bits).where("doc_id = component_id")
    first = unused(docs, "first")
    marks = stored(own.groupBy(F.col("doc_id").alias(first)).agg(F.count("*").alias("copies")), "first-copies")
    single, repeated = (docs.join(marks.where(copies).select(first), F.col("doc_id") == F.col(first), "left_semi")
                        for copies in ("copies = 1", "copies > 1"))
    return single.union(repeated.dropDuplicates(["doc_id", "text"])).union(docs.where(F.col("doc_id").isNull()))
