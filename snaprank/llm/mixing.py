"""Mixing sources to target weights by weighted fair queueing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaprank.llm.shared import BLANKS, bucket_count, hash_bucket, stored, sum_before, unused

SHARE = 1.5
MOST_PASSES = 2
WEIGHTS = (5.0, 2.0, 1.0)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   passes: int = MOST_PASSES) -> DataFrame:
    """The words that the mix should take from each source.

    `sizes` has one row per source: source, source_size.  Sources in code
    point order, null last, get the `weights` in turn and share `share` times
    all words by them.  No target exceeds `passes` times its source; what that
    leaves over is shared by the others in proportion to their weights, until
    no target is too large.  Sources are few, so one task works them out.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))
    # Targets grow evenly with the weights; sources reach their limit in this order.
    limit = F.col("source_size") * float(passes)
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everyone = Window.partitionBy()
    filled = (weighed.withColumn("limit", limit)
              .withColumn("budget", F.sum("source_size").over(everyone) * share)
              .withColumn("full", F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
              .withColumn("open", F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("rate", (F.col("budget") - F.col("full")) / F.col("open"))
              .withColumn("over", F.col("limit") <= F.col("rate") * F.col("weight")))
    first_open = F.min_by("rate", F.when(~F.col("over"), F.col("limit") / F.col("weight"))).over(everyone)
    return filled.withColumn("open_rate", first_open).select(
        "source", "source_size",
        F.when(F.col("over"), F.col("limit")).otherwise(F.col("open_rate") * F.col("weight")).alias("target"))


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, passes: int = MOST_PASSES,
        seed: int = 1) -> DataFrame:
    """How often the mix takes each row of `docs` (doc_id, text, source).

    The documents of a source queue in an order shuffled by `seed`.  Each has a
    virtual finish time: the words of its source up to and with it, divided by
    the source's target.  A source whose target exceeds its words queues again.
    All queues are sorted together by finish time and cut where the words taken
    reach the sum of targets.  Returns doc_id, size (words), source_size,
    target, taken (words taken, repeats counted), passes and finish (of the
    first pass).  A null or blank text has no words and is taken once, at no
    cost; rows that repeat a doc_id queue one by one.
    """
    spark = docs.sparkSession
    text = F.trim(F.regexp_replace("text", BLANKS, " "))
    words = F.when(F.coalesce(text, F.lit("")) == "", 0).otherwise(F.length(text) - F.length(F.replace(text, F.lit(" "))) + 1)
    rows = stored(docs.select("doc_id", "source", words.cast("long").alias("size"),
                              F.xxhash64(F.lit(seed), "doc_id").alias("place")), "sizes")
    counted = stored(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, passes),
                     "targets")
    total, budget = rows.count(), counted.agg(F.sum("target")).first()[0] or 0.0
    queued = sum_before(rows.withColumn("bucket", hash_bucket(F.col("place"), bucket_count(total))),
                        ["source"], "bucket", ["place", "doc_id", "size"], "size", "before")
    goal = F.broadcast(counted.withColumnRenamed("source", "of"))  # one row per source
    queued = stored(queued.join(goal, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "place", "size", "source_size", "target",
        F.coalesce(F.try_divide(F.col("before") + F.col("size"), F.col("target")), F.lit(0.0)).alias("finish"),
        F.coalesce(F.try_divide("source_size", "target"), F.lit(0.0)).alias("lap")), "queues")

    # One row per document and pass, in order of finish time.
    sorted_all = (queued.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))))
                  .select((F.col("finish") + F.col("pass") * F.col("lap")).alias("finish"), "place", "size")
                  .withColumn("bucket", F.floor(F.col("finish") * bucket_count(total)).cast("int")))
    in_order = sum_before(sorted_all, [], "bucket", ["finish", "place"], "size", "before")
    last = in_order.where(F.col("before") + F.col("size") <= budget).agg(F.max("finish")).first()[0]
    times = sum((F.when(F.col("finish") + n * F.col("lap") <= F.lit(last), 1).otherwise(0) for n in range(passes)), F.lit(0))
    times = F.when(F.col("size") == 0, 1).otherwise(times).cast("int")
    return queued.withColumn("passes", times).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("passes")).alias("taken"), "passes", "finish")


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, passes: int = MOST_PASSES,
                    seed: int = 1) -> DataFrame:
    """The rows of `docs` that `mix` takes, each as often as it takes them.

    Rows that share a doc_id, null too, are taken as often as the one of them
    that is taken most.
    """
    of, times = unused(docs, "of"), unused(docs, "times")
    taken = mix(docs, weights, share, passes, seed).where("passes > 0").groupBy(F.col("doc_id").alias(of)).agg(
        F.max("passes").alias(times))
    joined = docs.join(taken, docs["doc_id"].eqNullSafe(F.col(of)))
    return joined.withColumn(times, F.explode(F.array_repeat(F.lit(0), F.col(times)))).select(*(docs[c] for c in docs.columns))
