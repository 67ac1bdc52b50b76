"""How many members each two groups share, without comparing groups that share none."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEW = 32
BLOCK = 512


def shared_members(pairs: DataFrame, group: str, member: str, few: int = FEW, block: int = BLOCK) -> DataFrame:
    """Pairs of groups with a member in common: a, b (a < b) and how many they share.

    `pairs` has one row per group and member, and is read several times.  Members
    of up to `few` groups are first counted by the whole set of their groups, so
    equal sets are paired once.  The groups of all others are cut into blocks of
    about `block`, and each two blocks are paired on their own: a member of very
    many groups is spread over many tasks.
    """
    sizes = pairs.groupBy(member).agg(F.count(F.lit(1)).alias("_n"))
    many = sizes.where(F.col("_n") > few).select(member, F.ceil(F.col("_n") / block).cast("int").alias("_blocks"))

    sets = (pairs.join(many, member, "left_anti").groupBy(member).agg(F.sort_array(F.collect_list(group)).alias("_set"))
            .where(F.size("_set") > 1).groupBy("_set").agg(F.count(F.lit(1)).alias("_times")))

    def after(first: Column, place: Column) -> Column:
        return F.transform(F.slice("_set", place + 2, F.size("_set")), lambda second: F.struct(first.alias("a"), second.alias("b")))

    light = (sets.select("_times", F.explode(F.flatten(F.transform("_set", after))).alias("_pair"))
             .select("_pair.a", "_pair.b", "_times"))

    dealt = pairs.join(many, member).withColumn("_own", F.pmod(F.xxhash64(F.lit(11), group), F.col("_blocks")).cast("int"))
    left = dealt.select(member, F.col(group).alias("_a"), F.col("_own").alias("_left"),
                        F.explode(F.sequence("_own", F.col("_blocks") - 1)).alias("_right"))
    right = dealt.select(member, F.col(group).alias("_b"), F.explode(F.sequence(F.lit(0), "_own")).alias("_left"),
                         F.col("_own").alias("_right"))
    heavy = (left.join(right, [member, "_left", "_right"])
             .where((F.col("_left") < F.col("_right")) | (F.col("_a") < F.col("_b")))
             .select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b"), F.lit(1).cast("long").alias("_times")))
    return light.union(heavy).groupBy("a", "b").agg(F.sum("_times").alias("shared"))
