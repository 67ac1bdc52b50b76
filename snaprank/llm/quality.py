"""A quality classifier: perplexity under a model of trusted text's n-grams of bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaprank.llm.ngrams import Memo, codes, sums
from snaprank.llm.shared import slices, stored

ORDER = 6
TRAIN_DOCS = 1000
LIMITS = (0.002, 0.995)
FIRM_DOCS = 500
LEAST_SPREAD = float(np.log(2))
SYMBOLS = 256
SLICE_BYTES = 1 << 18


def grams_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of bytes that end at each byte of each text, and the number of
    bytes of each.  Each word counts with one blank behind it."""
    return codes([b"".join(w + b" " for w in (t or "").encode().split()) for t in texts], "u1", ORDER)


def lookup(table: tuple[np.ndarray, np.ndarray], wanted: np.ndarray, default: float) -> np.ndarray:
    keys, values = table
    if not len(keys):
        return np.full(len(wanted), default)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], default)


@dataclass
class Model:
    """Discounted shares of the n-grams seen in training in their contexts, and the
    weights that contexts give to shorter n-grams.  Keys have the length of the
    n-gram in the bits above its bytes."""

    shares: tuple[np.ndarray, np.ndarray]
    weights: tuple[np.ndarray, np.ndarray]
    _memo: Memo | None = field(default=None, repr=False)

    def log10(self, wanted: np.ndarray) -> np.ndarray:
        """log10 of the probability of each n-gram's last byte after the others."""
        p = np.full(len(wanted), 1 / SYMBOLS)
        for n in range(1, ORDER + 1):
            gram, length = wanted & (1 << 8 * n) - 1, n << 8 * ORDER
            p = lookup(self.shares, gram | length, 0.0) + lookup(self.weights, gram >> 8 | length, 1.0) * p
        return np.log10(p)

    def perplexity(self, texts: list[str | None]) -> np.ndarray:
        """Per byte of each text; NaN for a text without words."""
        self._memo = self._memo or Memo(self.log10)
        found = []
        for cut in slices([len(t or "") for t in texts], SLICE_BYTES):
            grams, lengths = grams_of(texts[cut])
            with np.errstate(all="ignore"):
                found.append(10 ** (-sums(self._memo(grams), lengths) / lengths))
        return np.concatenate(found) if found else np.array([])


def train(docs: DataFrame) -> Model:
    """Interpolated modified Kneser-Ney estimates from the texts of `docs`.

    Counts are sharded by n-gram.  The longest n-grams count their occurrences,
    shorter ones the distinct bytes seen before them; each count meets the total
    of its context in a join on that context.
    """
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for cut in slices([len(t or "") for t in batch["text"]], SLICE_BYTES):
                seen, n = np.unique(grams_of(batch["text"].iloc[cut].tolist())[0], return_counts=True)
                yield pd.DataFrame({"gram": seen, "n": n})

    def ending(gram: str, length: str) -> Column:
        """The last `length` bytes of an n-gram."""
        return F.expr(f"{gram} & (shiftleft(1L, 8 * ({length})) - 1)")

    longest = stored(docs.select("text").mapInPandas(counted, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")),
                     "ngrams")
    shorter = (longest.select("gram", F.explode(F.sequence(F.lit(1), F.lit(ORDER - 1))).alias("length"))
               .select("length", ending("gram", "length + 1").alias("gram")).distinct()
               .groupBy("length", ending("gram", "length").alias("gram")).agg(F.count("*").alias("n")))
    counts = stored(longest.select(F.lit(ORDER).alias("length"), "gram", "n").union(shorter), "ngrams")

    discount = F.lit(0.5)
    for row in counts.groupBy("length").agg(F.array(*(F.count_if(F.col("n") == i) for i in range(1, 5)))).collect():
        ones = [max(1, x) for x in row[1]]
        base = ones[0] / (ones[0] + 2 * ones[1])
        # Discounts lie between zero and the count itself, also for tiny samples.
        cut = [min(max(i - (i + 1) * base * ones[i] / ones[i - 1], 0.1), i - 0.1) for i in range(1, 4)]
        own = F.when(F.col("n") == 1, cut[0]).when(F.col("n") == 2, cut[1]).otherwise(cut[2])
        discount = F.when(F.col("length") == row[0], own).otherwise(discount)
    rows = counts.withColumn("context", F.shiftright("gram", 8)).withColumn("discount", discount)
    totals = stored(rows.groupBy("length", "context").agg(F.sum("n").alias("total"), (F.sum("discount") / F.sum("n")).alias("weight")),
                    "contexts")
    shares = rows.join(totals, ["length", "context"]).select("length", "gram", (F.col("n") - F.col("discount")) / F.col("total"))

    def local(table: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """As many rows as the bounded training sample has n-grams."""
        length, gram, value = table.columns
        key = F.shiftleft(F.col(length).cast("long"), 8 * ORDER).bitwiseOR(F.col(gram))
        found = table.select(key.alias("key"), F.col(value).cast("float").alias("value")).toArrow().to_pandas().sort_values("key")
        return found["key"].to_numpy(), found["value"].to_numpy()

    return Model(local(shares.toDF("length", "gram", "share")), local(totals.select("length", "context", "weight")))


@dataclass
class Classifier:
    """A trained model and, by language, the perplexities between which a text is kept."""

    perplexity: Column
    limits: dict[str | None, tuple[float, float]]

    def limit(self, side: int) -> Column:
        known = F.lit(float(self.limits[None][side]))
        for lang, found in self.limits.items():
            if lang is not None:
                known = F.when(F.col("lang") == lang, float(found[side])).otherwise(known)
        return known


def widened(own: tuple[float, float], middle: float, spread: tuple[float, float], n: int) -> tuple[float, float]:
    """The limits of a language with `n` scored documents, whose quantiles and
    median are `own` and `middle`.

    Few documents hardly show how far clean texts reach, so the quantiles move
    out towards limits that lie around the median as they do in all languages
    together (`spread`, in logarithms), with room for the error of the median.
    With `FIRM_DOCS` documents they go half the way, with more of them less.
    """
    room = max(spread[1] - spread[0], LEAST_SPREAD) / np.sqrt(n)
    wide = middle * np.exp(spread[0] - room), middle * np.exp(spread[1] + room)
    share = FIRM_DOCS / (FIRM_DOCS + n)
    return float(own[0] - share * max(0.0, own[0] - wide[0])), float(own[1] + share * max(0.0, wide[1] - own[1]))


def fit(docs: DataFrame, labels: DataFrame, train_docs: int = TRAIN_DOCS,
        score_all: bool = True) -> tuple[Classifier, DataFrame]:
    """Train on trusted documents: those of `docs` (doc_id, text, lang) that
    `labels` (doc_id, quality) gives quality 1.

    The model learns from about `train_docs` of them in each language, and from
    half of them at most.  All the others give the limits: the quantiles
    `LIMITS` of their perplexities by language, `widened` where they are few; a
    language without trusted documents, null too, gets the quantiles of all
    languages together, or the limits of a language if those are wider.

    Also returns the perplexities of all documents, or only of those that give
    the limits.
    """
    trusted = stored(docs.select("doc_id", "lang").join(
        labels.where("quality = 1").select("doc_id").distinct(), "doc_id"), "trusted")
    share = F.lit(0.0)
    for lang, n in trusted.groupBy("lang").count().collect():
        share = F.when(F.col("lang").eqNullSafe(F.lit(lang)), min(0.5, train_docs / n)).otherwise(share)
    drawn = F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.lit(1_000_000)) < share * 1_000_000
    sample = trusted.where(drawn).select("doc_id").distinct()
    texts = stored(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), "training-texts")
    model = docs.sparkSession.sparkContext.broadcast(train(texts))

    @F.pandas_udf("double")
    def perplexity(text: pd.Series) -> pd.Series:
        return pd.Series(model.value.perplexity(text.tolist()))

    known = trusted.where(~drawn).select("doc_id").distinct()
    scored = docs if score_all else docs.join(known, "doc_id", "left_semi")
    scores = stored(scored.select("doc_id", "lang", perplexity("text").alias("score")), "perplexities")
    quantiles = F.percentile_approx("score", list(LIMITS), 10_000)
    held = scores.where(~F.isnan("score")).join(known, "doc_id")
    overall = held.agg(quantiles).first()[0] or (0.0, float("inf"))
    by_lang = held.where("lang IS NOT NULL").groupBy("lang").agg(
        quantiles.alias("own"), F.percentile_approx("score", 0.5, 10_000).alias("middle"), F.count("*").alias("n"))
    found = by_lang.collect()
    middle = F.lit(None).cast("double")
    for r in found:
        middle = F.when(F.col("lang") == r["lang"], r["middle"]).otherwise(middle)
    spread = held.select(F.log(F.col("score") / middle).alias("score")).agg(quantiles).first()[0]
    limits = {r["lang"]: widened(r["own"], r["middle"], spread, r["n"]) for r in found}
    overall = min([overall[0], *(x[0] for x in limits.values())]), max([overall[1], *(x[1] for x in limits.values())])
    return Classifier(perplexity("text"), limits | {None: tuple(overall)}), scores


def judged(scores: DataFrame, classifier: Classifier) -> Column:
    return F.col("score").between(classifier.limit(0), classifier.limit(1))


def classify(docs: DataFrame, labels: DataFrame, train_docs: int = TRAIN_DOCS) -> DataFrame:
    """Judge every row of `docs` (doc_id, text, lang): doc_id, lang, perplexity,
    least and most (the limits of its language) and kept.

    A text without words, null ones too, has no perplexity and is not kept.
    """
    classifier, scores = fit(docs, labels, train_docs)
    return scores.select("doc_id", "lang", F.nanvl("score", F.lit(None).cast("double")).alias("perplexity"),
                         classifier.limit(0).alias("least"), classifier.limit(1).alias("most"),
                         F.coalesce(judged(scores, classifier) & ~F.isnan("score"), F.lit(False)).alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame, train_docs: int = TRAIN_DOCS) -> DataFrame:
    """The rows of `docs` that `classify` keeps, with all their columns.

    Texts are scored where they are read, which costs less than a join that
    moves them; before that, only the documents that give the limits are.
    """
    classifier, _ = fit(docs, labels, train_docs, score_all=False)
    score = classifier.perplexity
    return docs.where(~F.isnan(score) & score.between(classifier.limit(0), classifier.limit(1)))
