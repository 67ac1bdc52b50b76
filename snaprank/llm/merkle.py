"""A Merkle manifest of a table: one digest for all rows, and proofs that a row is among them.

Rows are leaves.  The leaves of each group, in key order, are hashed in runs of
`FAN`, then the digests of the runs, until one is left; the groups' digests are
hashed in the same way up to the root.  The manifest stores which children each
digest stands for, one table per height, so that a row's proof is found by
following the digits of its rank down from the root.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaprank.llm.shared import stored
from snaprank.operators.merge import number_rows

FAN = 16
STEP = "struct<before: string, after: string>"


def leaf_digest(fields: Sequence[str | Column]) -> Column:
    """SHA-256 of a row's fields, each written as its length in bytes, a colon and
    its value; a null is a hyphen, so it differs from every value."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


@dataclass
class Trees:
    """Trees over the leaves of several groups.

    `records[h]` (digest, children) holds the nodes of height h + 1, `tops`
    (tree, size, digest) the root of each tree of `size` leaves.
    """

    records: list[DataFrame]
    tops: DataFrame


def grow(leaves: DataFrame) -> Trees:
    """Hash `leaves` (tree, size, at, digest), `at` numbering each tree's leaves from zero, up to one digest per tree."""
    most = leaves.agg(F.max("size")).first()[0] or 0
    nodes, width, records = leaves.select("tree", "size", "at", "digest"), 1, []
    tops = nodes.where("size = 1")
    while width < most:
        run = F.sort_array(F.collect_list(F.struct("at", "digest")))["digest"]
        level = stored(nodes.where(F.col("size") > width)
                       .groupBy("tree", "size", F.expr(f"at div {FAN}").alias("at")).agg(run.alias("children"))
                       .withColumn("digest", F.sha2(F.concat_ws("", "children"), 256)), "digests")
        records.append(level.select("digest", "children"))
        nodes, width = level.drop("children"), width * FAN
        tops = tops.union(nodes.where(F.col("size") <= width))
    return Trees(records, stored(tops.drop("at"), "tops"))


def descend(trees: Trees, starts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Follow each wanted leaf (tree, at and any other columns) down from its tree's root.

    `starts` (tree, path) has the steps that lead to each root.  Adds column
    `path`: for every node passed, from the top down, the digests before and
    after the child that was taken.  Leaves below one node share its steps, so
    each node is looked up once, however many leaves are wanted, and only the
    last step has a row for each of them.
    """
    roots = trees.tops.join(starts, "tree")
    requests = [wanted]
    for _ in trees.records[1:]:
        requests.append(requests[-1].select("tree", F.expr(f"at div {FAN}").alias("at")).distinct())
    reached = None
    for height in range(len(trees.records), 0, -1):
        top = roots.where((F.col("size") > FAN ** (height - 1)) & (F.col("size") <= FAN ** height)).select(
            "tree", F.lit(0).cast("long").alias("above"), "digest", "path")
        known = trees.records[height - 1].dropDuplicates(["digest"])
        nodes = (top if reached is None else top.union(reached)).join(known, "digest").drop("digest")
        digit = (F.col("at") % FAN).cast("int")
        taken = F.struct(F.concat_ws("", F.slice("children", F.lit(1), digit)).alias("before"),
                         F.concat_ws("", F.slice("children", digit + 2, F.lit(FAN))).alias("after"))
        found = (requests[height - 1].withColumn("above", F.expr(f"at div {FAN}")).join(nodes, ["tree", "above"])
                 .withColumn("path", F.concat("path", F.array(taken))))
        if height > 1:
            reached = found.select("tree", F.col("at").alias("above"), F.element_at("children", digit + 1).alias("digest"), "path")
    alone = wanted.join(roots.where("size = 1").select("tree", "path"), "tree")
    columns = [*wanted.columns, "path"]
    return found.select(columns).union(alone.select(columns)) if trees.records else alone.select(columns)


@dataclass
class Manifest:
    """The root digest of a table, and its rows with their place in the trees."""

    root: str
    leaves: DataFrame
    groups: DataFrame
    lower: Trees
    upper: Trees

    def proofs(self, wanted: DataFrame | None = None) -> DataFrame:
        """The rows of `leaves`, or those of them in `wanted`, with columns subroot,
        root and `proof`: from the leaf up to the root, the digests that are
        hashed before and after the one that comes from below."""
        empty = F.array().cast(f"array<{STEP}>")
        top = self.upper.tops.select("tree", empty.alias("path"))
        starts = descend(self.upper, top, self.groups.select(F.lit(0).cast("long").alias("tree"), "at", "first", "subroot"))
        starts = stored(starts.select(F.col("first").alias("tree"), "subroot", "path"), "paths")
        found = descend(self.lower, starts.drop("subroot"), self.leaves if wanted is None else wanted)
        return (found.join(starts.select("tree", "subroot"), "tree").withColumn("proof", F.reverse("path"))
                .withColumn("root", F.lit(self.root)).drop("tree", "at", "size", "path"))


def build(rows: DataFrame, group: str, key: str, leaf: str = "leaf") -> Manifest:
    """The manifest of `rows`, whose column `leaf` holds their digests.

    Groups are ordered by `group` and the rows of each by `key`, nulls first
    (they are a group, or a key, like any other) and text by its bytes; rows
    that repeat a key are ordered by digest, and each is a leaf of its own.  An
    empty table has an empty root.  Further columns stay with their leaves.
    """
    order = [group, key, leaf]
    numbered = stored(number_rows(rows.repartitionByRange(*order).sortWithinPartitions(*order), 0, "_row"), "leaves")
    found = numbered.groupBy(group).agg(F.min("_row").alias("first"), F.count("*").alias("size"))
    groups = stored(number_rows(found.repartitionByRange("first").sortWithinPartitions("first"), 0, "at"), "groups")
    own = groups.select(F.col(group).alias("_group"), F.col("first").alias("tree"), "size")
    leaves = stored(numbered.join(own, F.col(group).eqNullSafe(F.col("_group"))).drop("_group")
                    .withColumn("at", F.col("_row") - F.col("tree")).drop("_row"), "leaves")
    lower = grow(leaves.withColumnRenamed(leaf, "digest"))
    groups = stored(groups.select("first", "at").join(
        lower.tops.select(F.col("tree").alias("first"), F.col("digest").alias("subroot")), "first"), "groups")
    upper = grow(groups.select(F.lit(0).cast("long").alias("tree"), F.lit(groups.count()).cast("long").alias("size"), "at",
                               F.col("subroot").alias("digest")))
    top = upper.tops.first()
    return Manifest(top["digest"] if top else "", leaves, groups, lower, upper)


def proof_digest(proof: str = "proof") -> Column:
    """SHA-256 of all digests of a proof, from the leaf up and from left to right."""
    return F.sha2(F.concat_ws("", F.transform(proof, lambda s: F.concat(s["before"], s["after"]))), 256)


def folded(leaf: str, proof: str = "proof") -> Column:
    """The root that a leaf digest and a proof lead to: the manifest's, if the row is unchanged."""
    return F.aggregate(proof, F.col(leaf), lambda below, s: F.sha2(F.concat(s["before"], below, s["after"]), 256))
