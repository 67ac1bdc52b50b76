"""Sharding by a consistent-hash ring with virtual nodes and bounded loads."""

from __future__ import annotations

import bisect
import hashlib
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaprank.llm.shared import bucket_count, hash_bucket, stored, sum_before

VIRTUAL_NODES = 128


def ring(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> tuple[list[int], list[int]]:
    """The points of all shards on the ring of signed 64-bit integers, in order,
    and the shard of each."""
    points = sorted((int.from_bytes(hashlib.blake2b(f"{s}/{v}".encode(), digest_size=8).digest(), "big", signed=True), s)
                    for s in range(shards) for v in range(virtual_nodes))
    return [p for p, _ in points], [s for _, s in points]


def settle(keys: dict[int, int], owners: list[int], capacity: list[int]) -> dict[int, list[tuple[int, int, int, int]]]:
    """Where the keys of each arc go.

    `keys` counts the keys of each arc.  They go to the shard that owns the
    arc; what a full shard cannot take moves on clockwise, arc by arc.
    Returns for each arc its runs (first rank, end rank, shard, first slot).
    """
    used, runs = [0] * len(capacity), defaultdict(list)
    waiting = {arc: (0, n) for arc, n in sorted(keys.items()) if n}
    for step in range(len(owners)):
        for arc, (rank, n) in list(waiting.items()):
            shard = owners[(arc + step) % len(owners)]
            taken = min(n, capacity[shard] - used[shard])
            if taken:
                runs[arc].append((rank, rank + taken, shard, used[shard]))
                used[shard] += taken
            if taken == n:
                del waiting[arc]
            else:
                waiting[arc] = (rank + taken, n - taken)
        if not waiting:
            break
    return runs


def capacities(rows: int, shards: int, slack: float) -> list[int]:
    """Rows that each shard may take.  Without slack they add to `rows`, so that
    shard sizes are at most one apart."""
    if slack:
        return [int(-(-rows * (1 + slack) // shards))] * shards
    return [rows // shards + (s < rows % shards) for s in range(shards)]


def shard_rows(docs: DataFrame, shards: int, slack: float = 0.0) -> DataFrame:
    """Give every row of `docs` (doc_id, text) a shard and a gapless slot in it.

    A document's place on the ring is a hash of its doc_id.  No shard takes
    more than (1 + `slack`) times its share of rows; a document whose shard is
    full goes to the next one clockwise.  Returns doc_id, size (UTF-8 bytes
    and one), text_crc32, shard and slot.  A null text is an empty one; null
    and repeated ids are placed like any other, rows of one id side by side.
    """
    points, owners = ring(shards)

    @F.pandas_udf("int")
    def arc_of(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(points, place) % len(points))

    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                              F.crc32(text).alias("text_crc32"), F.xxhash64("doc_id").alias("place"))
                  .withColumn("arc", arc_of("place")).withColumn("one", F.lit(1)), "ring")
    # The ring has a fixed number of arcs, so its counts and runs are small.
    keys = {r["arc"]: r["count"] for r in rows.groupBy("arc").count().collect()}
    total = sum(keys.values())
    runs = settle(keys, owners, capacities(total, shards, slack))
    flat = sorted((arc, first, shard, slot) for arc, own in runs.items() for first, _, shard, slot in own)
    starts = [(arc, first) for arc, first, _, _ in flat]

    @F.pandas_udf("shard int, slot long")
    def placed(arc: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = [bisect.bisect_right(starts, key) - 1 for key in zip(arc, rank, strict=True)]
        found = np.array(flat, dtype=np.int64).reshape(-1, 4)[at]
        return pd.DataFrame({"shard": found[:, 2], "slot": found[:, 3] + rank.to_numpy() - found[:, 1]})

    ranked = sum_before(rows.withColumn("bucket", hash_bucket(F.col("place"), bucket_count(total))),
                        ["arc"], "bucket", ["place", "doc_id", "text_crc32", "size"], "one", "rank")
    return ranked.withColumn("at", placed("arc", "rank")).select("doc_id", "size", "text_crc32", "at.shard", "at.slot")
