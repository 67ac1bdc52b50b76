"""Scoring texts by logistic mixing of bit predictors.

A text is scored as the bytes of its words, A-Z as a-z, with one blank between
them and an end mark behind.  Each byte is predicted bit by bit from the last
1 to 4 bytes and from the word so far.  What is known when a byte is predicted
fits into 64 bits, its code: the byte, the four before it, and 24 bits for
what the word had before those.

The codes are kept in a table that grows with the corpus.  Those with the same
three bytes before the last one meet in one task, which then knows all that
was seen in their contexts; what follows one or two bytes is sent to every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaprank.llm.ngrams import Memo
from snaprank.llm.shared import LOWER, bucket_count, slices, stored

WINDOW = 5
HELD_BITS = 8 * (WINDOW - 1)
ORDERS = (1, 2, 3, 4)
PREDICTORS = len(ORDERS) + 1
SHORT = 2
BUCKET_BYTES = 1 << 21
CHUNK_BYTES = 1 << 24
LEVELS = 8
GATES = LEVELS * LEVELS
STEPS = 33
RATES = (0.1, 0.03)
LARGEST = 12.0
PART = 4096
SLICE_BYTES = 1 << 19
TEXT_END = b"\xff"  # no UTF-8 text holds this byte
SPREAD = 0x9E3779B97F4A7C15


def squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -LARGEST, LARGEST)))


def bit(codes: np.ndarray, at: int) -> np.ndarray:
    """Bit `at` of each code's last byte, the highest one first."""
    return codes >> 7 - at & 1


def nodes(codes: np.ndarray, at: int) -> np.ndarray:
    """The bits of the last byte before bit `at`, behind a one."""
    return 1 << at | (codes & 255) >> 8 - at


def totals(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys (a context and the byte behind it), which of them each
    key is, and how often the context had a byte with the same first 0 to 8 bits."""
    found, which = np.unique(keys, return_inverse=True)
    each, same = np.bincount(which, n, len(found)), np.zeros((9, len(found)))
    for depth in range(9 if len(found) else 0):
        prefix = found >> 8 - depth
        starts = np.flatnonzero(np.concatenate([[True], prefix[1:] != prefix[:-1]]))
        same[depth] = np.repeat(np.add.reduceat(each, starts), np.diff([*starts, len(found)]))
    return found, which, same


def last_bytes(codes: np.ndarray, order: int) -> np.ndarray:
    """The last byte of each code and the `order` bytes before it."""
    return codes & (1 << 8 * (order + 1)) - 1


class Sights:
    """What was seen in the contexts of `codes`, of which training had `n`.

    `codes` are distinct and hold every code with the same three bytes before
    the last one; `short` has the `totals` of the shorter contexts.
    """

    def __init__(self, codes: np.ndarray, n: np.ndarray, short: list[tuple[np.ndarray, np.ndarray]]):
        self.codes, self.n = codes, n
        self.tables = [(np.searchsorted(keys, last_bytes(codes, order)), same) for order, (keys, same) in enumerate(short, 1)]
        self.tables += [totals(last_bytes(codes, order), n)[1:] for order in ORDERS[SHORT:]]
        self.tables.append(totals(codes, n)[1:])

    def parts(self, trained: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """`PART` codes at a time, or only those that training had: where they
        are, the codes, and their totals by predictor."""
        # In random order, so that each part has contexts of all kinds to learn from.
        places = np.random.default_rng(0).permutation(np.flatnonzero(self.n)) if trained else np.arange(len(self.codes))
        for start in range(0, len(places), PART):
            at = places[start:start + PART]
            codes, same = self.codes[at], np.stack([table[:, which[at]] for which, table in self.tables])
            # A word that began within the window is what the bytes since its blank are.
            for order in reversed(ORDERS):
                began = codes >> 8 * order & 255 == 32
                same[-1][:, began] = same[order - 1][:, began]
            yield at, codes, same


@dataclass
class Mixer:
    """The weights that combine the bit predictors, and the map that refines the
    outcome.  A predictor's weight is picked by a gate: how often its own context
    was seen, and how often the word so far was."""

    weights: np.ndarray = field(default_factory=lambda: np.full((PREDICTORS, GATES), 0.25))
    refined: np.ndarray | None = None

    def bits(self, codes: np.ndarray, same: np.ndarray, left_out: bool = False) -> Iterator[tuple[np.ndarray, ...]]:
        """For each bit of the last bytes: its value, the node it is at, and what
        each predictor says (as a logit) by which gate.  `left_out` takes back
        one sight of each code: what would be said if it had not been seen."""
        for at in range(8):
            value = bit(codes, at)
            like, other = same[:, at + 1] - left_out, same[:, at] - same[:, at + 1]
            said = (np.log(like + 0.02) - np.log(other + 0.02)) * (2 * value - 1)
            level = np.minimum(np.frexp(like + other + 1)[1] - 1, LEVELS - 1)
            yield value, nodes(codes, at), said, level * LEVELS + level[-1]

    def mixed(self, said: np.ndarray, gate: np.ndarray) -> np.ndarray:
        return squash(sum(self.weights[p, gate[p]] * said[p] for p in range(PREDICTORS)))

    def log10(self, sights: Sights) -> np.ndarray:
        """log10 of the probability of each code's last byte after the others."""
        found = np.zeros(len(sights.codes))
        for places, codes, same in sights.parts():
            for value, node, said, gate in self.bits(codes, same):
                p = self.mixed(said, gate)
                if self.refined is not None:
                    p = (p + self.refined[node, step(p)]) / 2
                found[places] += np.log10(np.where(value == 1, p, 1 - p))
        return found

    def learn(self, sights: Sights, rate: float) -> np.ndarray:
        """Move the weights against the error on each bit, `PART` codes at a time;
        how much each gate has learned from."""
        learned = np.zeros((PREDICTORS, GATES))
        for places, codes, same in sights.parts(trained=True):
            times = sights.n[places].astype(float)
            for value, _, said, gate in self.bits(codes, same, left_out=True):
                error = (value - self.mixed(said, gate)) * times
                for p in range(PREDICTORS):
                    total = np.bincount(gate[p], times, GATES)
                    self.weights[p] += rate * np.bincount(gate[p], error * said[p], GATES) / (total + times.mean())
                    learned[p] += total
        return learned

    def outcomes(self, sights: Sights) -> np.ndarray:
        """How often bits were zero and one, by node and by what the mix said."""
        cells = np.zeros((2, 256 * STEPS))
        for places, codes, same in sights.parts(trained=True):
            for value, node, said, gate in self.bits(codes, same, left_out=True):
                cell = node * STEPS + step(self.mixed(said, gate))
                for b in (0, 1):
                    cells[b] += np.bincount(cell, sights.n[places] * (value == b), 256 * STEPS)
        return cells


def step(p: np.ndarray) -> np.ndarray:
    """The part of the range of logits, cut into `STEPS`, that `p` is in."""
    return np.rint((np.log(p / (1 - p)) / LARGEST + 1) / 2 * (STEPS - 1)).astype(int)


def refinement(cells: np.ndarray) -> np.ndarray:
    """How likely a one is in each cell, which begins with the weight of 20 bits at
    the probability that it stands for."""
    start = np.tile(squash(np.linspace(-LARGEST, LARGEST, STEPS)), 256)
    return ((cells[1] + 20 * start) / (cells.sum(axis=0) + 20)).reshape(256, STEPS)


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(LOWER).split()


class Coder:
    """The codes of whole texts, and hashes of the words of those coded last."""

    def __init__(self):
        inverse, self.words = pow(SPREAD, -1, 1 << 64), np.empty(0, np.uint64)
        self.powers, self.inverses = (np.cumprod(np.full(1 << 20, x, dtype=np.uint64)) for x in (SPREAD, inverse))

    def beginnings(self, flat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A hash of each byte's word up to and with that byte, and the place of
        the blank before it."""
        if len(flat) > len(self.powers):
            self.powers, self.inverses = (np.cumprod(np.full(len(flat), x[0])) for x in (self.powers, self.inverses))
        blank = np.maximum.accumulate(np.where(flat == 32, np.arange(len(flat)), 0))
        total = np.cumsum(flat * self.powers[:len(flat)], dtype=np.uint64)
        own = (total - total[blank]) * self.inverses[:len(flat)]
        return (own ^ own >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9), blank

    def codes(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The codes of all texts, with some of blanks between them, and where
        each text begins and ends."""
        parts = [b" ".join(t) + TEXT_END for t in texts]
        flat = np.frombuffer(b" " * WINDOW + (b" " * WINDOW).join(parts), np.uint8)
        ends = np.cumsum([len(p) + WINDOW for p in parts])
        one = flat.astype(np.int64)
        two = one[:-1] << 8 | one[1:]
        four = two[:-2] << 16 | two[2:]
        found = np.full(len(flat), 0x2020202020)
        found[WINDOW - 1:] = four[:-1] << 8 | one[4:]
        beginning, blank = self.beginnings(flat)
        place = np.flatnonzero(blank[WINDOW - 1:-1] < np.arange(len(flat) - WINDOW))
        earlier = beginning[place]
        found[place + WINDOW] |= ((earlier >> np.uint64(40) | np.uint64(1)) << np.uint64(8 * WINDOW)).view(np.int64)
        apart = (flat == 32) | (flat == TEXT_END[0])
        last = np.flatnonzero(~apart[:-1] & apart[1:])
        # Zero bytes at the start of a word tell only in its length.
        self.words = beginning[last] + (last - blank[last]).astype(np.uint64) * np.uint64(SPREAD)
        self.n_words = np.diff(np.searchsorted(last, ends), prepend=0)
        return found, np.concatenate([[0], ends[:-1]]) + WINDOW, ends


def between(values: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum of `values` from each beginning to its end."""
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[ends] - total[begins]


def packed_chunks(docs: DataFrame) -> DataFrame:
    """The texts of `docs` (doc_id, text, held_out) as compressed words, many texts in
    a row: chunk, doc_ids, held_out, size, texts."""

    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        chunk, waiting, size = TaskContext.get().partitionId() << 32, [], 0

        def row() -> pd.DataFrame:
            docs = pd.concat(waiting)
            texts = b"\n".join(b" ".join(words(t)) for t in docs["text"])  # no word holds a line break
            return pd.DataFrame({"chunk": [chunk], "doc_ids": [docs["doc_id"].tolist()], "held_out": [docs["held_out"].tolist()],
                                 "size": [len(texts)], "texts": [pa.Codec("zstd", 3).compress(texts, asbytes=True)]})

        for batch in batches:
            lengths = [len(t or "") for t in batch["text"]]
            for cut in slices(lengths, SLICE_BYTES):
                if waiting and size + sum(lengths[cut]) > CHUNK_BYTES:
                    yield row()
                    chunk, waiting, size = chunk + 1, [], 0
                waiting.append(batch.iloc[cut])
                size += sum(lengths[cut])
        if waiting:
            yield row()

    return docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text", "held_out").mapInPandas(
        chunks, "chunk long, doc_ids array<string>, held_out array<boolean>, size long, texts binary")


def unpacked_texts(texts: bytes, size: int) -> list[list[bytes]]:
    """The texts of a packed chunk, for a `Coder`."""
    return [[t] for t in pa.Codec("zstd").decompress(texts, size, asbytes=True).split(b"\n")]


def packed(values: np.ndarray) -> bytes:
    """Numbers as bytes, the lowest bytes of all first, so that small ones compress well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.frombuffer(data, np.uint8).reshape(width, len(data) // width).T.ravel().view(kind)


def by_context(codes: np.ndarray) -> np.ndarray:
    """Codes with their bits moved, so that the three bytes before the last one lead."""
    code = codes.view(np.uint64)
    eight, run = np.uint64(8), np.uint64(0xFFFFFF)
    return ((code >> eight & run) << np.uint64(40) | (code >> np.uint64(32) & np.uint64(255)) << np.uint64(32)
            | (code & np.uint64(255)) << np.uint64(24) | code >> np.uint64(40))


def packed_steps(ascending: np.ndarray) -> bytes:
    """Ascending numbers, such as codes `by_context`, as the steps between them."""
    return packed(np.diff(ascending, prepend=ascending.dtype.type(0)))


def unpacked_steps(data: bytes, kind: type = np.uint64) -> np.ndarray:
    return np.cumsum(unpacked(data, kind), dtype=kind)


def unpacked_codes(data: bytes) -> np.ndarray:
    moved = unpacked_steps(data)
    return ((moved & np.uint64(0xFFFFFF)) << np.uint64(40) | (moved >> np.uint64(32) & np.uint64(255)) << np.uint64(32)
            | moved >> np.uint64(40) << np.uint64(8) | moved >> np.uint64(24) & np.uint64(255)).view(np.int64)


def summed(keys: list[np.ndarray], n: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys, the sum of `n` for each, and which of them each key is."""
    found, which = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(which, np.concatenate(n), len(found)).astype(np.int64), which


def merged(keys: list[np.ndarray], n: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys and the sum of `n` for each.  Empties both lists, which may
    fill much of a task's memory."""
    found, times = np.concatenate(keys), np.concatenate(n)
    keys.clear()
    n.clear()
    order = np.argsort(found)
    found, times = found[order], times[order]
    starts = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]])[:len(found)])
    return found[starts], np.add.reduceat(times, starts, dtype=np.int64) if len(starts) else np.empty(0, np.int64)


def chunk_codes(docs: DataFrame, buckets: int) -> DataFrame:
    """The codes and words in each chunk of `docs`, and how often its training texts
    hold them: chunk, bucket, codes, n, words, seen.

    `docs` has one row for each text (chunk, text, held_out) or for each chunk, as
    `packed_chunks` returns them.  A row of the result has all codes of a chunk whose
    contexts are in one of the `buckets`, and all words whose hashes are.
    """

    def by_bucket(keys: np.ndarray, n: np.ndarray, bucket: np.ndarray) -> dict[int, tuple[bytes, bytes]]:
        order = np.argsort(bucket.astype(np.min_scalar_type(buckets)), kind="stable")
        keys, n, bucket = keys[order], n[order], bucket[order]
        starts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]])[:len(bucket)])
        return {int(bucket[a]): (packed_steps(keys[a:b]), packed(n[a:b])) for a, b in zip(starts, [*starts[1:], len(keys)], strict=False)}

    def counted(chunk: int, texts: list[list[bytes]], held_out: list[bool]) -> pd.DataFrame:
        coder, codes, met = Coder(), ([], []), ([], [])
        for held in (False, True):
            own = [t for t, h in zip(texts, held_out, strict=True) if h == held]
            for cut in slices([sum(map(len, t)) for t in own], SLICE_BYTES):
                for (keys, times), values in ((codes, coder.codes(own[cut])[0]), (met, coder.words)):
                    found, n = np.unique(values, return_counts=True)
                    keys.append(found)
                    times.append((n * (not held)).astype(np.int32))
        found, n = merged(*codes)
        within = found & 0xFFFF != 0x2020
        moved, n = by_context(found[within]), n[within]
        order = np.argsort(moved)
        moved, n = moved[order], n[order]
        of_codes = by_bucket(moved, n, ((moved >> np.uint64(40)) * np.uint64(SPREAD) >> np.uint64(32)) % np.uint64(buckets))
        found, n = merged(*met)
        of_words = by_bucket(found, n, found % np.uint64(buckets))
        rows = [(chunk, b, *of_codes.get(b, (b"", b"")), *of_words.get(b, (b"", b""))) for b in sorted({*of_codes, *of_words})]
        return pd.DataFrame(rows, columns=["chunk", "bucket", "codes", "n", "words", "seen"])

    def each_chunk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                yield counted(row.chunk, unpacked_texts(row.texts, row.size), row.held_out)

    kinds = "chunk long, bucket long, codes binary, n binary, words binary, seen binary"
    if "texts" in docs.columns:
        return docs.select("chunk", "held_out", "size", "texts").mapInPandas(each_chunk, kinds)
    return docs.select("chunk", "text", "held_out").groupBy("chunk").applyInPandas(
        lambda key, rows: counted(key[0], [words(t) for t in rows["text"]], rows["held_out"].tolist()), kinds)


def bucket_counts(parts: DataFrame) -> DataFrame:
    """The rows of `chunk_codes` as one for each bucket: its distinct codes and words with
    their counts, and which of them each chunk has.  `n_seen` and `n_known` are the
    training texts' words and distinct words."""

    def whole(rows: pd.DataFrame) -> pd.DataFrame:
        found = {"chunks": [rows["chunk"].tolist()]}
        for keys, n in (("codes", "n"), ("words", "seen")):
            own = [unpacked_steps(x) for x in rows[keys]]
            distinct, total, which = summed(own, [unpacked(x, np.int64) for x in rows[n]])
            places = np.split(which.astype(np.int32), np.cumsum([len(x) for x in own])[:-1])
            found |= {keys: [packed_steps(distinct)], n: [packed(total)], f"own_{keys}": [[packed_steps(x) for x in places]]}
        return pd.DataFrame(found | {"n_seen": [total.sum()], "n_known": [np.count_nonzero(total)]})

    return stored(parts.groupBy("bucket").applyInPandas(
        whole, "chunks array<long>, codes binary, n binary, own_codes array<binary>, words binary, seen binary, "
        "own_words array<binary>, n_seen long, n_known long"), "code-counts")


def code_scores(buckets: DataFrame) -> DataFrame:
    """Learn from the `bucket_counts` of all texts.  Returns for each chunk and bucket: chunk,
    codes and p, log10 of the probability of each code; words and seen, their counts.

    The weights are learned online in every bucket of contexts; their means over
    the buckets start the next pass.  A last pass counts how often a bit was one
    where the mix said so, which refines what the mix says.
    """

    def sorted_codes(row: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The codes of a bucket in ascending order, their counts, and where they were."""
        codes = unpacked_codes(row.codes)
        order = np.argsort(codes)
        return codes[order], unpacked(row.n, np.int64)[order], order

    def each_bucket(work: Callable[[np.ndarray, np.ndarray], pd.DataFrame], kinds: str) -> DataFrame:
        def worked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for row in batch.itertuples():
                    yield work(*sorted_codes(row)[:2])
        return buckets.select("codes", "n").mapInPandas(worked, kinds)

    def ends(codes: np.ndarray, n: np.ndarray) -> pd.DataFrame:
        run, which = np.unique(last_bytes(codes, SHORT), return_inverse=True)
        return pd.DataFrame({"run": run, "n": np.bincount(which, n, len(run)).astype(np.int64)})

    # As many rows as there are runs of three bytes, whatever the size of the corpus.
    runs = each_bucket(ends, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    short = buckets.sparkSession.sparkContext.broadcast(
        [totals(last_bytes(runs["run"].to_numpy(np.int64), order), runs["n"].to_numpy())[::2] for order in ORDERS[:SHORT]])

    def learning(weights: np.ndarray, rate: float) -> Callable[[np.ndarray, np.ndarray], pd.DataFrame]:
        def learn(codes: np.ndarray, n: np.ndarray) -> pd.DataFrame:
            own = Mixer(weights.copy())
            total = own.learn(Sights(codes, n, short.value), rate)
            return pd.DataFrame({"at": range(total.size), "total": total.ravel(), "weight": own.weights.ravel()})
        return learn

    weights = Mixer().weights
    for rate in RATES:
        found = (each_bucket(learning(weights, rate), "at int, total double, weight double").where("total > 0")
                 .groupBy("at").agg((F.sum(F.col("weight") * F.col("total")) / F.sum("total")).alias("weight")).toArrow().to_pandas())
        weights = weights.copy()
        weights.flat[found["at"].to_numpy()] = found["weight"]

    def outcomes(codes: np.ndarray, n: np.ndarray) -> pd.DataFrame:
        cells = Mixer(weights).outcomes(Sights(codes, n, short.value))
        return pd.DataFrame({"cell": range(256 * STEPS), "n0": cells[0], "n1": cells[1]})

    table = (each_bucket(outcomes, "cell int, n0 double, n1 double").where("n0 + n1 > 0")
             .groupBy("cell").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")).toArrow().to_pandas())
    cells = np.zeros((2, 256 * STEPS))
    cells[:, table["cell"]] = table[["n0", "n1"]].to_numpy().T
    refined = refinement(cells)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                codes, n, order = sorted_codes(row)
                p = np.empty(len(codes), np.float32)
                p[order] = Mixer(weights, refined).log10(Sights(codes, n, short.value))
                moved, met, seen = unpacked_steps(row.codes), unpacked_steps(row.words), unpacked(row.seen, np.int64)
                own = [[unpacked_steps(x, np.int32) for x in places] for places in (row.own_codes, row.own_words)]
                yield pd.DataFrame({"chunk": row.chunks, "codes": [packed_steps(moved[at]) for at in own[0]], "p": [packed(p[at]) for at in own[0]],
                                    "words": [packed_steps(met[at]) for at in own[1]], "seen": [packed(seen[at]) for at in own[1]]})

    return buckets.drop("n_seen", "n_known").mapInPandas(scored, "chunk long, codes binary, p binary, words binary, seen binary")


def score_documents(docs: DataFrame, folds: int = 10) -> DataFrame:
    """Score every whole text of `docs` (doc_id, text); null is an empty text.

    The model learns from the rows whose crc32 of the doc_id's digits is not
    divisible by `folds`.  Returns doc_id, held_out, n_tokens, n_known,
    train_tokens, base_score, score and bits_per_byte.  `score` is the log10
    probability of the text's bytes and its end; `base_score` that of its
    words, A-Z as a-z, and one end under their smoothed frequencies.  A null
    doc_id counts as no digits, which is held out; repeated rows are scored one
    by one.

    Texts are packed into chunks; each chunk sends its distinct codes and words to
    buckets and gets their scores and counts back, so the model may be larger than a
    task's memory.
    """
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds == 0
    chunks = stored(packed_chunks(docs.select("doc_id", "text", held_out.alias("held_out"))), "chunks")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ends = chunks.agg(F.sum(F.size(F.filter("held_out", lambda x: ~x)))).first()[0] or 0
    buckets = bucket_counts(chunk_codes(chunks, bucket_count(size, BUCKET_BYTES)))
    n_seen, distinct = buckets.agg(F.coalesce(F.sum("n_seen"), F.lit(0)), F.coalesce(F.sum("n_known"), F.lit(0))).first()
    train_tokens = n_seen + ends
    whole = train_tokens + 0.1 * (distinct + (ends > 0) + 1)

    def table(known: pd.DataFrame, keys: Callable[[bytes], np.ndarray], name: str, value: str, kind: type) -> Memo:
        """The values of a chunk's codes or words."""
        found = np.concatenate([keys(x) for x in known[name]])
        order = np.argsort(found)
        found, values = found[order], np.concatenate([unpacked(x, kind) for x in known[value]])[order]
        return Memo(lambda x: values[np.minimum(np.searchsorted(found, x), len(found) - 1)] if len(found) else np.zeros(len(x)), kind=kind)

    def scored(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        coder, found = Coder(), []
        # Codes between texts have no score and are not summed.
        of_code = table(known, unpacked_codes, "codes", "p", np.float32)
        of_word = table(known, lambda x: unpacked_steps(x).view(np.int64), "words", "seen", np.int64)
        row = next(rows.itertuples())
        texts = unpacked_texts(row.texts, row.size)
        for cut in slices([len(t[0]) for t in texts], SLICE_BYTES):
            codes, begins, ends_at = coder.codes(texts[cut])
            seen, last = of_word(coder.words.view(np.int64)), np.cumsum(coder.n_words)
            first = last - coder.n_words
            found.append(pd.DataFrame({
                "doc_id": row.doc_ids[cut], "held_out": row.held_out[cut], "n_tokens": coder.n_words + 1, "n_bytes": ends_at - begins,
                "n_known": between(seen > 0, first, last).astype(np.int64) + (ends > 0), "score": between(of_code(codes), begins, ends_at),
                "base_score": between(np.log10((seen + 0.1) / whole), first, last) + np.log10((ends + 0.1) / whole)}))
        return pd.concat(found)

    rows = stored(chunks.groupBy("chunk").cogroup(code_scores(buckets).groupBy("chunk")).applyInPandas(
        scored, "doc_id string, held_out boolean, n_tokens long, n_bytes long, n_known long, score double, base_score double"), "scores")
    return rows.select(
        F.col("doc_id").cast("long").alias("doc_id"), "held_out", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score", "score", (-F.col("score") * float(np.log2(10)) / F.col("n_bytes")).alias("bits_per_byte"))
