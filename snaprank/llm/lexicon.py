"""BPE encoding by a lexicon of frequent words, and decoding.

Frequent words and their token ids are compiled into a minimal acyclic
transducer: an automaton in which words share their beginnings and their ends.
The numbers on the arcs of a word add up to its place among all words, where its
ids stand.  The file with it is shipped to every executor once, where all tasks
map it into memory; words that it doesn't hold are merged one by one.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaprank.llm.shared import new_folder, slices, stored
from snaprank.llm.tokenizing import BYTE_CHARACTERS, PIECE, Encoder, encoder

FREQUENT = 5
LEXICON_WORDS = 100_000
LONGEST = 32
SLICE_CHARACTERS = 1 << 18
MERGED_WORDS = 100_000
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def automaton(words: Iterable[bytes]) -> tuple[dict[tuple[int, int], tuple[int, int]], list[bool], int]:
    """The minimal automaton of `words`, which are distinct and in order.

    Returns its arcs, (state, byte) to (next state, words that come before all
    that go this way), whether a word ends in each state, and the first state.
    A state is made once everything that follows it is known, and two states
    that are followed by the same are one.
    """
    known: dict[tuple, int] = {}
    arcs, ends, sizes = {}, [], []

    def made(final: bool, after: list[tuple[int, int]]) -> int:
        key = (final, *after)
        if key not in known:
            state, before = len(ends), int(final)
            for byte, target in after:
                arcs[state, byte] = target, before
                before += sizes[target]
            known[key] = state
            ends.append(final)
            sizes.append(before)
        return known[key]

    path: list[list] = [[False, []]]
    last = b""
    for word in [*words, None]:
        shared = 0
        if word is not None:
            most = min(len(word), len(last))
            while shared < most and word[shared] == last[shared]:
                shared += 1
        for depth in range(len(last), shared, -1):
            final, after = path.pop()
            path[-1][1].append((last[depth - 1], made(final, after)))
        if word is None:
            return arcs, ends, made(*path[0])
        path += [[False, []] for _ in word[shared:]]
        path[-1][0] = True
        last = word


def compiled(words: Sequence[bytes], ids: Sequence[bytes]) -> bytes:
    """A lexicon file: the arcs in a hash table, the states in which words end, and
    each word's ids (unsigned 32-bit integers)."""
    arcs, ends, first = automaton(words)
    size = 1 << max(4, (2 * len(arcs)).bit_length())
    keys, values = np.full(size, -1, dtype=np.int64), np.zeros((size, 2), dtype=np.int32)
    wanted = np.array([state << 8 | byte for state, byte in arcs], dtype=np.int64)
    found = np.array(list(arcs.values()), dtype=np.int32).reshape(-1, 2)
    at = slots(wanted, size)
    while len(wanted):
        free = np.flatnonzero(keys[at] < 0)
        keys[at[free]] = wanted[free]
        placed = keys[at] == wanted
        values[at[placed]] = found[placed]
        wanted, found, at = wanted[~placed], found[~placed], (at[~placed] + 1) % size
    starts = np.cumsum([0, *(len(i) // 4 for i in ids), 0], dtype=np.int64)  # also without words, place 0 has an end
    parts = [keys, values, np.array(ends, dtype=np.int8), starts, np.frombuffer(b"".join(ids), "<u4")]
    padded = [p.tobytes() + bytes(-p.nbytes % 8) for p in parts]
    return struct.pack("<6q", first, *(p.size for p in parts)) + b"".join(padded)


def slots(keys: np.ndarray, size: int) -> np.ndarray:
    return ((keys.view(np.uint64) * SPREAD) >> np.uint64(65 - size.bit_length())).astype(np.int64)


class Lexicon:
    """A lexicon file mapped into memory."""

    def __init__(self, path: str):
        self.first, *sizes = struct.unpack("<6q", np.memmap(path, np.uint8, "r", shape=(48,)).tobytes())
        at, parts = 48, []
        for size, kind in zip(sizes, ["<i8", "<i4", "i1", "<i8", "<u4"]):
            parts.append(np.memmap(path, kind, "r", at, (size,)) if size else np.array([], dtype=kind))
            at += -(-parts[-1].nbytes // 8) * 8
        self.keys, values, self.ends, self.starts, self.ids = parts
        self.values = values.reshape(-1, 2)

    def places(self, words: Sequence[bytes]) -> np.ndarray:
        """The place of each word, or -1.  All words take their next step together."""
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        flat = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        begins = np.cumsum(lengths) - lengths
        state, place = np.full(len(words), self.first), np.zeros(len(words), dtype=np.int64)
        state[lengths > LONGEST] = -1
        on = np.flatnonzero((lengths > 0) & (state >= 0))
        step = 0
        while len(on):
            key = state[on] << 8 | flat[begins[on] + step]
            at = slots(key, len(self.keys))
            seen = self.keys[at]
            while len(other := np.flatnonzero((seen != key) & (seen >= 0))):
                at[other] = (at[other] + 1) % len(self.keys)
                seen[other] = self.keys[at[other]]
            found = self.values[at]
            state[on] = np.where(seen == key, found[:, 0], -1)
            place[on] += found[:, 1]
            step += 1
            on = on[(seen == key) & (lengths[on] > step)]
        return np.where((state >= 0) & (self.ends[state] > 0), place, -1)

    def encode(self, texts: Sequence[str | None], merge: Encoder) -> list[bytes]:
        """The ids of each text as unsigned 32-bit integers; words that are not in
        the lexicon are merged by `merge`, which keeps about `MERGED_WORDS` of them."""
        if len(merge) > MERGED_WORDS:
            merge.clear()
        cut = [[p for part in merge.special.split(t) for p in PIECE.findall(part)]
               if merge.special and merge.special.search(t) else PIECE.findall(t) for t in (t or "" for t in texts)]
        words = list({w: None for pieces in cut for w in pieces})
        places = self.places([w.encode() for w in words])
        known = np.maximum(places, 0)
        held = memoryview(self.ids).cast("B")
        ids = {w: bytes(held[4 * a:4 * b]) if p >= 0 else merge[w]
               for w, p, a, b in zip(words, places.tolist(), self.starts[known].tolist(), self.starts[known + 1].tolist())}
        return [b"".join([ids[w] for w in pieces]) for pieces in cut]


def frequent_words(docs: DataFrame, most: int = LEXICON_WORDS) -> list[str]:
    """At most `most` of the words of all texts, the most frequent ones, each with one space before it.

    Words are counted in classes of frequency, and whole classes are taken.
    """
    words = docs.select(F.explode(F.split(F.translate("text", "\t\n\r", "   "), " ")).alias("word"))
    counts = stored(words.where(F.octet_length("word").between(1, LONGEST - 1)).groupBy("word").count()
                    .where(F.col("count") >= FREQUENT).select("word", F.floor(4 * F.log2("count")).alias("class")), "words")
    least, held = None, 0
    for row in counts.groupBy("class").count().orderBy(F.desc("class")).collect():
        held += row["count"]
        if held > most:
            break
        least = row["class"]
    return [] if least is None else [f" {r[0]}" for r in counts.where(F.col("class") >= least).select("word").toLocalIterator()]


def ship(docs: DataFrame, tokenizer: str, most: int = LEXICON_WORDS) -> str:
    """Compile the lexicon of `docs` and send it to every executor; returns the name of the file.

    Its size is bounded by `most`, not by the texts.
    """
    spark = docs.sparkSession
    merge = encoder(tokenizer)
    words = sorted((w.encode(), w) for w in frequent_words(docs, most))
    path = new_folder(spark, "lexicon")
    write_file(spark, path, compiled([w for w, _ in words], merge.encode([w for _, w in words])))
    spark.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


def write_file(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a new file to any storage that Spark reaches."""
    java = spark.sparkContext._jvm
    target = java.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target, False)
    out.write(bytearray(data))
    out.close()


_lexicons: dict[str, Lexicon] = {}


def lexicon(name: str) -> Lexicon:
    """The shipped lexicon `name`, mapped once in each process."""
    if name not in _lexicons:
        _lexicons[name] = Lexicon(SparkFiles.get(name))
    return _lexicons[name]


class Decoder:
    """Token bytes by id, joined for whole batches of texts at once."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        vocabulary = Tokenizer.from_file(path).get_vocab(with_added_tokens=True)
        bytes_of = {chr(c): b for b, c in BYTE_CHARACTERS.items()}
        bytes_of |= {chr(b): b for b in range(256) if b not in BYTE_CHARACTERS}
        tokens = [b""] * (max(vocabulary.values(), default=-1) + 1)
        for token, i in vocabulary.items():
            known = [bytes_of.get(c) for c in token]
            tokens[i] = token.encode() if None in known else bytes(known)
        self.lengths = np.array([len(t) for t in tokens], dtype=np.int64)
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.flat = np.frombuffer(b"".join(tokens), np.uint8)

    def decode(self, texts: Sequence[bytes]) -> list[str]:
        """What the ids of each text stand for; bytes that are no UTF-8 become replacement characters."""
        ids = np.frombuffer(b"".join(texts), "<u4")
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        shift = np.repeat(self.begins[ids] - (ends - lengths), lengths)
        whole = self.flat[shift + np.arange(len(shift))].tobytes()
        cuts = np.append(0, ends)[np.cumsum([0, *(len(t) // 4 for t in texts)])].tolist()
        return [whole[a:b].decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])]


_decoders: dict[str, Decoder] = {}


def decoder(tokenizer: str) -> Decoder:
    """This process's decoder for a tokenizer file."""
    if tokenizer not in _decoders:
        _decoders[tokenizer] = Decoder(tokenizer)
    return _decoders[tokenizer]


def encode(docs: DataFrame, tokenizer: str, most: int = LEXICON_WORDS, check: bool = False) -> DataFrame:
    """`docs` (text and any other columns) with `ids`: the token ids of the whole text
    as little-endian unsigned 32-bit integers.

    They equal those of the tokenizers library for a byte-level BPE file without
    special tokens added.  A null text is an empty one.  With `check`, a column
    `decoded` has what the ids stand for, worked out in the same pass.
    """
    name = ship(docs, tokenizer, most)

    @F.pandas_udf("ids binary, decoded string")
    def coded(text: pd.Series) -> pd.DataFrame:
        texts, ids, back = text.tolist(), [], []
        for cut in slices([len(t or "") for t in texts], SLICE_CHARACTERS):
            found = lexicon(name).encode(texts[cut], encoder(tokenizer))
            ids += found
            back += decoder(tokenizer).decode(found) if check else [None] * len(found)
        return pd.DataFrame({"ids": ids, "decoded": back}, dtype=object)

    # Planned as if it could vary, so that it runs once however often its columns are used.
    found = docs.withColumn("ids", coded.asNondeterministic()("text"))
    columns = {"decoded": F.col("ids.decoded")} if check else {}
    return found.withColumns(columns | {"ids": F.col("ids.ids")})


def decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """`docs` with `decoded`, the text of their `ids`, special tokens included; null ids give an empty text."""
    @F.pandas_udf("string")
    def text(ids: pd.Series) -> pd.Series:
        found = [bytes(i) if i is not None else b"" for i in ids]
        return pd.Series([t for cut in slices([len(i) for i in found], 4 * SLICE_CHARACTERS)
                          for t in decoder(tokenizer).decode(found[cut])], dtype=object)

    return docs.withColumn("decoded", text("ids"))
