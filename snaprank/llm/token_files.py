"""Token ids on disk, packed into the fewest bits that hold the vocabulary.

A token table is a folder of Parquet files with one row per block of whole
documents: `part` and `block` number the blocks in ascending document order,
`bits` is the width of an id, `doc_ids` names the documents and `ends` their end
offsets within the block, and `packed` holds the ids.  Ids have a fixed
width, so the ids from any offset on are found by arithmetic, and a filter on
`part` and `block` reads only the files and row groups that hold a block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaprank.llm.shared import slices
from snaprank.llm.tokenizing import encoder

BLOCK_BYTES = 1 << 20
BLOCKS = ("part int, block int, bits int, n_tokens long, doc_ids array<long>, ends array<long>, packed binary")


def pack(ids: np.ndarray, bits: int) -> bytes:
    """The ids as consecutive `bits`-wide little-endian fields."""
    if bits == 16:
        return ids.astype("<u2").tobytes()
    spread = (ids.astype(np.uint32)[:, None] >> np.arange(bits, dtype=np.uint32)) & 1
    return np.packbits(spread.astype(np.uint8).ravel(), bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """The ids from `start` up to `stop`, reading only the bytes that hold them."""
    if bits == 16:
        return np.frombuffer(packed, "<u2", stop - start, 2 * start).astype("<u4")
    first = start * bits // 8
    held = np.frombuffer(packed, np.uint8, -(-stop * bits // 8) - first, first)
    fields = np.unpackbits(held, bitorder="little")[start * bits - 8 * first:][:(stop - start) * bits]
    return (fields.reshape(-1, bits).astype("<u4") << np.arange(bits, dtype=np.uint32)).sum(axis=1, dtype="<u4")


def write_tokens(docs: DataFrame, path: str, tokenizer: str, vocabulary: int, end_id: int = 0) -> None:
    """Encode the whole text of every row of `docs` (doc_id, text), end it with
    `end_id`, and write a token table to the new folder `path`.

    Documents are in ascending doc_id order, a null doc_id first; rows that
    repeat a doc_id are ordered by text and each keeps its own ids.  A null
    text is an empty one.  Other columns are ignored.
    """
    bits = max(1, (vocabulary - 1).bit_length())

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        part, block = TaskContext.get().partitionId(), 0
        encode = encoder(tokenizer).encode
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            for cut in slices([len(t) for t in texts], BLOCK_BYTES):
                encoded = [ids + end for ids in encode(texts[cut])]
                ends = np.cumsum([len(ids) // 4 for ids in encoded])
                packed = pack(np.frombuffer(b"".join(encoded), "<u4"), bits)
                doc_ids = [None if pd.isna(i) else int(i) for i in batch["doc_id"].iloc[cut]]
                yield pd.DataFrame({"part": [part], "block": [block], "bits": [bits], "n_tokens": [ends[-1]],
                                    "doc_ids": [doc_ids], "ends": [ends], "packed": [packed]})
                block += 1

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInPandas(blocks, BLOCKS).write.option("compression", "zstd").parquet(path))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the token table at `path`: doc_id, start (ids of
    all documents before it), n_tokens, and ids_crc32 over its ids as
    little-endian unsigned 32-bit integers."""
    table = spark.read.schema(BLOCKS).parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (table.groupBy("part").agg(F.sum("n_tokens").alias("_n"))
             .select("part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("part_start")))
    in_part = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (table.select("part", "block", "n_tokens").join(parts, "part")
              .select("part", "block", (F.col("part_start") + F.coalesce(F.sum("n_tokens").over(in_part), F.lit(0)))
                      .alias("block_start")))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = unpack(row.packed, row.bits, 0, row.n_tokens)
                ends = np.asarray(row.ends)
                begins = np.concatenate([[0], ends[:-1]])
                yield pd.DataFrame({
                    "part": row.part, "block": row.block,
                    "doc_id": pd.array([None if pd.isna(i) else int(i) for i in row.doc_ids], "Int64"),
                    "begin": begins, "n_tokens": ends - begins,
                    "ids_crc32": [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(begins, ends, strict=True)]})

    found = table.mapInPandas(documents, "part int, block int, doc_id long, begin long, n_tokens long, ids_crc32 long")
    return found.join(starts, ["part", "block"]).select(
        "doc_id", (F.col("block_start") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32")


def read_tokens(spark: SparkSession, path: str, part: int, block: int, start: int, stop: int) -> np.ndarray:
    """Random access: the ids from `start` up to `stop` of one block."""
    row = (spark.read.schema(BLOCKS).parquet(path).where((F.col("part") == part) & (F.col("block") == block))
           .select("packed", "bits").first())
    return unpack(bytes(row["packed"]), row["bits"], start, stop)
