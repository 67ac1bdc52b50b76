"""Near-duplicate embeddings by a forest of random-projection trees."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaprank.llm.shared import block_pairs, components, roots, stored

TREES = 3
LEAF_ROWS = 32_768
LEAF_BYTES = 1 << 26
SAMPLE_ROWS = 16_384
BAND = 1.5
WORTH = 0.9
TILE = 1024


@dataclass
class Tree:
    """Splits by random directions; node n has the children in `next[n]`, and a
    leaf has none.  Vectors between `low[n]` and `high[n]` go to both sides."""

    directions: np.ndarray
    low: np.ndarray
    high: np.ndarray
    next: np.ndarray

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) for every leaf that each vector reaches."""
        rows, nodes, found = np.arange(len(vectors)), np.zeros(len(vectors), dtype=np.int64), []
        while len(rows):
            ended = self.next[nodes, 0] < 0
            found.append((rows[ended], nodes[ended]))
            rows, nodes = rows[~ended], nodes[~ended]
            at = np.einsum("ij,ij->i", vectors[rows], self.directions[nodes])
            left, right = at <= self.high[nodes], at >= self.low[nodes]
            rows, nodes = (np.concatenate([rows[left], rows[right]]),
                           np.concatenate([self.next[nodes[left], 0], self.next[nodes[right], 1]]))
        return np.concatenate([r for r, _ in found]), np.concatenate([n for _, n in found])


def grow(sample: np.ndarray, leaf_rows: float, seed: int, threshold: float) -> Tree:
    """A tree whose leaves hold about `leaf_rows` of the sample's rows.

    Each node splits along a random direction, where that leaves the fewest
    comparisons.  Rows in a band around that point go to both children.  It is
    `BAND` times as wide as two vectors whose cosine is `threshold` typically
    lie apart along a direction, so few such pairs are parted, however dense
    their group.  Rows stay together where a split would leave more than the
    share `WORTH` of their comparisons, as in a group of near-equal vectors.
    """
    band = BAND * np.sqrt(max(0.0, 2 - 2 * threshold))
    random = np.random.default_rng(seed)
    nodes, waiting = [], [(np.arange(len(sample)), -1, 0)]
    while waiting:
        rows, parent, side = waiting.pop()
        if parent >= 0:
            nodes[parent][3][side] = len(nodes)
        direction = random.normal(size=sample.shape[1])
        node = (direction, 0.0, 0.0, [-1, -1])
        if len(rows) > leaf_rows:
            at = sample[rows] @ direction
            ordered = np.sort(at)
            middles = np.quantile(ordered, np.linspace(0.1, 0.9, 17))
            sizes = (np.searchsorted(ordered, middles + band / 2, "right"), len(rows) - np.searchsorted(ordered, middles - band / 2))
            compared = (sizes[0] / len(rows)) ** 2 + (sizes[1] / len(rows)) ** 2
            best = compared.argmin()
            low, high = middles[best] - band / 2, middles[best] + band / 2
            left, right = rows[at <= high], rows[at >= low]
            if compared[best] < WORTH:
                node = (direction, low, high, [-1, -1])
                waiting += [(left, len(nodes), 0), (right, len(nodes), 1)]
        nodes.append(node)
    return Tree(*(np.array([n[i] for n in nodes]) for i in range(4)))


def units(vectors: pd.Series, width: int) -> np.ndarray:
    """The vectors at length one, in double precision; those without a direction
    (null, of another length, zero, or with null or non-finite parts) as NaN."""
    found = np.full((len(vectors), width), np.nan)
    for i, v in enumerate(vectors):
        if v is not None and len(v) == width:
            found[i] = np.array(v, dtype=float)
    with np.errstate(all="ignore"):
        largest = np.abs(found).max(axis=1, keepdims=True)
        found = found / largest
        found /= np.sqrt((found * found).sum(axis=1, keepdims=True))
    found[~np.isfinite(found).all(axis=1)] = np.nan
    return found


class Block:
    """Rows of a leaf: their classes, unit vectors, and the earlier leaves of each."""

    def __init__(self, rows: pd.DataFrame, leaf: int, width: int):
        self.ids, self.rows, self.units = rows["class_id"].to_numpy(), rows["rows"].to_numpy(), units(rows["embedding"], width)
        lists = [np.asarray(x) for x in rows["leaves"]]
        self.owners = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
        self.leaves = np.concatenate([*lists, np.array([], dtype=np.int64)])
        earlier = self.leaves < leaf
        self.owners, self.leaves = self.owners[earlier], self.leaves[earlier]

    def holds(self, start: int, leaves: np.ndarray) -> np.ndarray:
        """Which of `leaves` each row of the tile at `start` is in, as zeros and ones."""
        own = slice(*np.searchsorted(self.owners, [start, start + TILE]))
        table = np.zeros((len(self.ids[start:start + TILE]), len(leaves)), dtype=np.float32)
        held = np.isin(self.leaves[own], leaves)
        table[self.owners[own][held] - start, np.searchsorted(leaves, self.leaves[own][held])] = 1
        return table


def new_links(first: Block, second: Block, threshold: float) -> pd.DataFrame:
    """Links between two blocks of a leaf, or within one, that no earlier leaf has:
    rows (class_id, links, root), where the roots join the same classes as the
    links do.  One tile of pairs is held at a time."""
    same = first is second
    links = [np.zeros(len(first.ids), dtype=np.int64)]
    links.append(links[0] if same else np.zeros(len(second.ids), dtype=np.int64))
    nodes = tops = np.array([], dtype=np.int64)
    common = np.intersect1d(first.leaves, second.leaves)
    for at in range(0, len(first.ids), TILE):
        held, joined = first.holds(at, common), [(nodes, tops)]
        for to in range(at if same else 0, len(second.ids), TILE):
            near = first.units[at:at + TILE] @ second.units[to:to + TILE].T >= threshold
            if same and at == to:
                near = np.triu(near, 1)
            if len(common) and near.any():
                near &= held @ second.holds(to, common).T == 0
            if not near.any():
                continue
            i, j = np.nonzero(near)
            links[0][at:at + TILE] += near @ second.rows[to:to + TILE]
            links[1][to:to + TILE] += first.rows[at:at + TILE] @ near
            joined.append(roots(first.ids[at + i], second.ids[to + j]))
        if len(joined) > 1:
            nodes, tops = roots(*map(np.concatenate, zip(*joined)))
    counts = pd.Series(links[0], first.ids) if same else pd.concat([pd.Series(links[0], first.ids), pd.Series(links[1], second.ids)])
    return pd.DataFrame({"class_id": nodes, "links": counts.loc[nodes].to_numpy(), "root": tops})


def near_duplicates(embeddings: DataFrame, threshold: float = 0.95, trees: int = TREES, leaf_rows: int = LEAF_ROWS,
                    sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """`linked_vectors` for vectors of any length: each length has trees of its own."""
    settings = threshold, trees, leaf_rows, sample_rows
    length = F.coalesce(F.size("embedding"), F.lit(-1))
    lengths = sorted(r[0] for r in embeddings.select(length).distinct().collect())
    usual = [n for n in lengths if n > 0]
    if len(usual) < 2:
        return linked_vectors(embeddings, *settings)
    first = linked_vectors(embeddings.where(length <= usual[0]), *settings)
    return reduce(DataFrame.union, (linked_vectors(embeddings.where(length == n), *settings) for n in usual[1:]), first)


def linked_vectors(embeddings: DataFrame, threshold: float, trees: int, leaf_rows: int, sample_rows: int) -> DataFrame:
    """Link the rows of `embeddings` (vec_id, embedding) whose cosine is at least
    `threshold`.

    Every vector is put in the leaves of `trees` trees and compared in double
    precision with all others there.  A leaf holds as many vectors as one task
    compares well, so each vector is copied to few of them, and a table of up to
    `leaf_rows` vectors is compared whole.  The trees are grown on a sample of
    about `sample_rows` vectors; leaves that hold more than a task should take
    are compared block by block.  Returns vec_id, n_links (other rows linked
    directly), component_id (smallest vec_id reachable by links, the row's own
    included) and kept.  Vectors without a direction link with nothing, and
    with no vector of another length.  Equal vectors are compared once, as a
    class; repeated rows count as rows of their class.
    """
    spark = embeddings.sparkSession
    # Two hashes that begin differently: 128 bits stand for a vector where it needn't be moved itself.
    digests = {"digest": F.xxhash64("embedding"), "second": F.xxhash64(F.lit(1), "embedding")}
    rows = embeddings.select("vec_id", "embedding").withColumns(digests)
    classes = stored(rows.groupBy(*digests).agg(F.min("vec_id").alias("first_id"), F.count("*").alias("rows"),
                                                F.first("embedding").alias("embedding"))
                     .withColumn("class_id", F.monotonically_increasing_id()), "vector-classes")
    total = classes.count()
    sample = classes.sample(min(1.0, sample_rows / max(total, 1)), seed=3).select("embedding").toArrow().to_pandas()["embedding"]
    widths = pd.Series([len(v) for v in sample if v is not None and len(v)])
    width = int(widths.mode()[0]) if len(widths) else 1
    vectors = units(sample, width)
    vectors = vectors[np.isfinite(vectors[:, 0])]
    leaf_rows = max(TILE, min(leaf_rows, LEAF_BYTES // (8 * width)))
    least = max(16.0, leaf_rows * len(vectors) / max(total, 1))
    forest = [grow(vectors, least, seed, threshold) for seed in range(trees)] if len(vectors) else []
    # A tree that is one leaf compares all with all: nothing is left for the others.
    whole = [tree for tree in forest if len(tree.next) == 1]
    forest = spark.sparkContext.broadcast(whole[:1] or forest)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = units(batch["embedding"], width)
            good = np.isfinite(own[:, 0])
            own, batch = own[good], batch[good]
            reached = [tree.leaves(own) for tree in forest.value] if len(own) else []
            leaves = [[] for _ in range(len(own))]
            for t, (at, leaf) in enumerate(reached):
                for i, n in zip(at.tolist(), leaf.tolist(), strict=True):
                    leaves[i].append(t << 32 | n)
            if len(own):
                yield pd.DataFrame({"class_id": batch["class_id"], "leaves": leaves})

    placed = stored(classes.select("class_id", "embedding").mapInPandas(place, "class_id long, leaves array<long>"), "leaves")
    members = placed.select(F.explode("leaves").alias("leaf"), "class_id", "leaves")
    dealt = (block_pairs(members, "leaf", "class_id", 2 * leaf_rows)
             .join(classes.select("class_id", "rows", "embedding"), "class_id"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        leaf, left, right = group[["leaf", "left", "right"]].iloc[0]
        first = Block(group[group["own"] == left], leaf, width)
        return new_links(first, first if left == right else Block(group[group["own"] == right], leaf, width), threshold)

    found = stored(dealt.groupBy("leaf", "left", "right").applyInPandas(compare, "class_id long, links long, root long"),
                   "leaf-links")
    groups = components(found.select(F.col("class_id").alias("a"), F.col("root").alias("b")))
    linked = (classes.drop("embedding").join(found.groupBy("class_id").agg(F.sum("links").alias("links")), "class_id", "left")
              .join(placed.select("class_id", F.lit(True).alias("good")), "class_id", "left")
              .join(groups, F.col("class_id") == F.col("node"), "left")
              .withColumn("root", F.coalesce("root", "class_id")))
    lowest = linked.groupBy("root").agg(F.min("first_id").alias("lowest_id"))
    answers = stored(linked.join(lowest, "root").select(
        *digests, "lowest_id", F.col("good").isNotNull().alias("good"),
        (F.coalesce("links", F.lit(0)) + F.col("rows") - 1).alias("links")), "vector-groups")
    component = F.when(F.col("good"), F.col("lowest_id")).otherwise(F.col("vec_id"))
    return (rows.drop("embedding").join(answers, list(digests))
            .select("vec_id", F.when(F.col("good"), F.col("links")).otherwise(0).alias("n_links"),
                    component.alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


# Every pair compared: what the forest approximates.  For small tables.
EMBEDDING_LINKS_SQL = """
SELECT a.vec_id, count(*) AS n_links
FROM embeddings a JOIN embeddings b ON a.vec_id <> b.vec_id
  AND list_cosine_similarity(a.embedding::DOUBLE[], b.embedding::DOUBLE[]) >= 0.95
GROUP BY a.vec_id
"""
