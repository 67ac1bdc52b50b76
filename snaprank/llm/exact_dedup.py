"""Exact deduplication against a persistent index of text digests."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaprank.llm.shared import BLANKS, stored

BUCKETS = 64


def open_index(spark: SparkSession, path: str, buckets: int = BUCKETS) -> str:
    """The table name of the digest index at `path`, which is made if it is new.

    The index has one row per distinct text: digest, keep_id, group_size and the
    load that brought it.  It is bucketed and sorted by digest, so joins with it
    do not shuffle it.  A new session opens an existing index by the same path
    and bucket count.
    """
    name = f"text_digests_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT, group_size BIGINT, load STRING) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")
    return name


def deduplicate(docs: DataFrame, index: str, load: str, buckets: int = BUCKETS) -> DataFrame:
    """Compare the rows of `docs` (doc_id, text) with the index and with each
    other, and add the texts that are new to the index.

    Texts are equal when they are identical after each run of blanks became
    one space; null is an empty text.  Of equal new texts the row with the
    smallest doc_id stays; a text that the index already had keeps the row it
    came with.  Returns doc_id, keep_id, group_size (rows with the text in the
    load that brought it), kept and text_sha256 for every row.  Of rows that
    repeat a doc_id and its text one stays; a null doc_id stays only if no row
    of its group has an id.

    `load` names the batch.  A load that is run again, because it failed later
    on, finds its own texts in the index and gives the same answer.
    """
    # Single spaces, nearly all blanks, are already what they are replaced by.
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x09-\x0D]" + BLANKS[:-1] + r"*|\x20" + BLANKS, " ")
    rows = stored(docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest"), F.monotonically_increasing_id().alias("row")),
                  "digests")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    groups = stored(rows.groupBy("digest").agg(first.alias("first"), F.count("*").alias("group_size")), "groups")
    spark = docs.sparkSession
    new = stored(groups.join(spark.table(index), "digest", "left_anti").select(
        "digest", F.col("first.doc_id").alias("keep_id"), "group_size", F.lit(load).alias("load")), "new-digests")
    (new.repartition(buckets, "digest").write.mode("append").format("parquet")
     .bucketBy(buckets, "digest").sortBy("digest").saveAsTable(index))
    known = spark.table(index).join(groups.select("digest", F.col("first.row").alias("first")), "digest")
    return rows.join(known, "digest").select(
        "doc_id", "keep_id", "group_size", ((F.col("load") == load) & (F.col("row") == F.col("first"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


# The first load of an index.
EXACT_DEDUP_SQL = r"""
WITH digests AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents),
groups AS (
  SELECT text_sha256, min(doc_id) AS keep_id, count(*) AS group_size FROM digests GROUP BY text_sha256)
SELECT doc_id, keep_id, group_size, doc_id IS NOT DISTINCT FROM keep_id AS kept, text_sha256
FROM digests JOIN groups USING (text_sha256)
"""
