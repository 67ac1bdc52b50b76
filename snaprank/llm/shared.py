"""Building blocks that several corpus operators use."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaprank.session import checkpoint_root

# What separates words: a run of the space and the five ASCII control
# characters from tab to carriage return.
BLANKS = r"[\x20\x09-\x0D]+"
# For bytes.translate: A-Z to a-z.
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for a new table below the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once to the shared checkpoint folder and read it from there.

    Cuts the lineage: later steps, and tasks repeated after an executor is
    lost, read the stored rows instead of computing them again.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """`name`, or a longer one if `df` has a column of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def hash_bucket(hashed: Column, buckets: int) -> Column:
    """The part of the signed 64-bit range, cut into `buckets` equal parts, that
    holds `hashed`: buckets follow the order of the hash."""
    return F.floor((F.shiftright(hashed, 32) + F.lit(2 ** 31)) * buckets / F.lit(2 ** 32)).cast("int")


def bucket_count(rows: int, bucket_rows: int = 20_000) -> int:
    """Buckets that hold about `bucket_rows` rows each."""
    return max(1, -(-rows // bucket_rows))


def sum_before(rows: DataFrame, group: Sequence[str], bucket: str, order: Sequence[str], value: str,
               name: str) -> DataFrame:
    """Add column `name`: the sum of `value` over the rows of the same `group`
    that come earlier in (`bucket`, `order`).

    Each bucket is summed on its own and shifted by the totals of the buckets
    before it, so that a group of any size is spread over many tasks.  `rows`
    is read twice and should be stored.  A null group is a group.
    """
    keys = [*group, bucket]
    within = (Window.partitionBy(*keys).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = (Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))).orderBy(bucket)
    totals = (rows.groupBy(*keys).agg(F.sum(value).alias("_total"))
              .withColumn("_shift", F.sum("_total").over(before.rowsBetween(Window.unboundedPreceding, -1)))
              .select(*(F.col(k).alias(f"_{k}") for k in keys), F.coalesce("_shift", F.lit(0)).alias("_shift")))
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return (rows.withColumn("_sum", F.sum(value).over(within)).join(totals, same)
            .withColumn(name, F.col("_sum") - F.col(value) + F.col("_shift"))
            .drop("_sum", "_shift", *(f"_{k}" for k in keys)))


def slices(sizes: Sequence[int], most: int) -> Iterator[slice]:
    """Cut a list of items into slices whose sizes add to at most `most`; an item
    larger than that gets a slice of its own."""
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > most:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the links a[i] - b[i]: their distinct nodes, and for each the smallest
    node that it reaches."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        for end in (left, right):
            np.minimum.at(new, end, low)
            np.minimum.at(new, root[end], low)
        new = new[new]
        if np.array_equal(new, root):
            return nodes, nodes[root]
        root = new


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b) between 64-bit ids.

    Returns (node, root) for every linked node, root being the smallest id it
    reaches.  Large-star and small-star steps (Kiveris et al., 2014) alternate
    until the links no longer change: each node hands its neighbours on to the
    smallest one, so the rounds grow with the logarithm of the longest path.
    """
    def lowest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("low"))

    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = lowest(both).select("a", F.least("a", "low").alias("low"))
        large = (both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = lowest(large)
        small = (large.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(low.select("a", F.col("low").alias("b"))).distinct())
        edges = stored(small, "links")
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    tops = edges.select("b").distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        tops.select(F.col("b").alias("node"), F.col("b").alias("root")))


def block_pairs(rows: DataFrame, key: str, item: str, most: int) -> DataFrame:
    """Cut groups of more than `most` rows into blocks, and deal each row to every
    pair of blocks that its own block is in.

    Returns `rows` with columns `left`, `right` (the pair of blocks) and `own`
    (the row's block).  All rows of a small group get the pair (0, 0).  A task
    that takes one (key, left, right) at a time and compares the rows of block
    `left` with those of block `right` (all with all where they are the same)
    meets every pair of a group once, and never holds more than two blocks.
    `rows` is read twice and should be stored; `item` tells the rows apart.
    """
    large = (rows.groupBy(key).count().where(F.col("count") > most)
             .select(F.col(key).alias("_key"), F.ceil(F.col("count") / most).cast("int").alias("_blocks")))
    dealt = rows.join(large, rows[key] == large["_key"], "left").withColumn(
        "own", F.coalesce(F.pmod(F.xxhash64(item), F.col("_blocks")), F.lit(0)).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.coalesce("_blocks", F.lit(1)) - 1))
    return (dealt.withColumn("_other", other)
            .withColumn("left", F.least("own", "_other")).withColumn("right", F.greatest("own", "_other"))
            .drop("_key", "_blocks", "_other"))
