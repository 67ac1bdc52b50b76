"""Removing passages that documents share, by aligning their lines."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaprank.llm.shared import BLANKS, stored, unused

LEAST_WORDS = 4


def aligned(old: Sequence[int], new: Sequence[int]) -> list[int]:
    """Positions in `new` that a patience diff aligns with `old`.

    Equal lines at either end match.  Between them, lines that occur once on
    each side and keep their order are anchors, and each gap between anchors
    is aligned in the same way.  In a gap without such lines, the first, second
    and later occurrences of a line are told apart and serve as anchors.
    """
    found, waiting = [], [(0, len(old), 0, len(new))]
    while waiting:
        a, a_end, b, b_end = waiting.pop()
        while a < a_end and b < b_end and old[a] == new[b]:
            found.append(b)
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and old[a_end - 1] == new[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            found.append(b_end)
        if a == a_end or b == b_end:
            continue
        counts, others = Counter(old[a:a_end]), Counter(new[b:b_end])
        at = {old[i]: i for i in range(a, a_end) if counts[old[i]] == 1}
        pairs = [(at[new[j]], j) for j in range(b, b_end) if others[new[j]] == 1 and new[j] in at]
        if not pairs:
            places = {line: [] for line in others.keys() & counts.keys()}
            for i in range(a_end - 1, a - 1, -1):
                if old[i] in places:
                    places[old[i]].append(i)
            pairs = [(places[new[j]].pop(), j) for j in range(b, b_end) if places.get(new[j])]
        piles, tops, back = [], [], []
        for n, (i, _) in enumerate(pairs):
            pile = bisect_left(tops, i)
            back.append(piles[pile - 1] if pile else -1)
            if pile == len(tops):
                tops.append(i)
                piles.append(n)
            else:
                tops[pile], piles[pile] = i, n
        chain, n = [], piles[-1] if piles else -1
        while n >= 0:
            chain.append(pairs[n])
            n = back[n]
        if chain:
            anchors = [*reversed(chain), (a_end, b_end)]
            found += [j for _, j in chain]
            waiting.append((a, anchors[0][0], b, anchors[0][1]))
            waiting += [(i + 1, i2, j + 1, j2) for (i, j), (i2, j2) in zip(anchors, anchors[1:])]
    return found


def shared_runs(old: Sequence[int], new: Sequence[int]) -> list[int]:
    """For each line of `new`, the length of the longest run of lines ending
    there that also stands together somewhere in `old`.

    Walks a suffix automaton of `old`, so the time grows with the number of
    lines on both sides, however often they repeat.
    """
    after, shorter, longest, last = [{}], [-1], [0], 0
    for line in old:
        state, at = len(after), last
        after.append({})
        shorter.append(0)
        longest.append(longest[last] + 1)
        while at >= 0 and line not in after[at]:
            after[at][line] = state
            at = shorter[at]
        if at >= 0:
            known = after[at][line]
            if longest[known] > longest[at] + 1:
                split = len(after)
                after.append(dict(after[known]))
                shorter.append(shorter[known])
                longest.append(longest[at] + 1)
                shorter[known] = split
                while at >= 0 and after[at].get(line) == known:
                    after[at][line] = split
                    at = shorter[at]
                known = split
            shorter[state] = known
        last = state
    found, at, length = [], 0, 0
    for line in new:
        while at and line not in after[at]:
            at = shorter[at]
            length = longest[at]
        if line in after[at]:
            at, length = after[at][line], length + 1
        found.append(length)
    return found


def shared_lines(lines: Sequence[int], words: Sequence[int], partners: Sequence[Sequence[int]],
                 least_words: int) -> list[int]:
    """Positions of the lines that belong to a block shared with a partner.

    A block has `least_words` words or more and is either a run of lines aligned
    with the partner or, wherever it stands there, a run that the partner holds
    as it is.  Partners come in order; one that has none of the lines still left
    is passed over.
    """
    left, gone = {line for line, n in zip(lines, words) if n}, set()
    before = [0, *accumulate(words)]
    for partner in partners:
        if left.isdisjoint(partner):
            continue
        run: list[int] = []
        for at in [*sorted(aligned(partner, lines)), len(lines) + 1]:
            if run and at != run[-1] + 1:
                if before[run[-1] + 1] - before[run[0]] >= least_words:
                    gone.update(run)
                run = []
            run.append(at)
        left = {line for i, line in enumerate(lines) if words[i] and i not in gone}
        if left.isdisjoint(partner):
            continue
        done = 0
        for at, length in enumerate(shared_runs(partner, lines)):
            start = at + 1 - length
            if before[at + 1] - before[start] >= least_words:
                gone.update(range(max(start, done), at + 1))
                done = at + 1
        left = {line for i, line in enumerate(lines) if words[i] and i not in gone}
    return sorted(gone)


def short_runs(worded: str, least_words: int) -> Column:
    """Hashes of the shortest runs that reach `least_words` words, of those that
    begin and those that end at each of the lines `worded` (lines, words)."""
    lines = F.col(worded)

    def run(at: Column, step: int) -> Column:
        taken = [F.get(lines, at + step * n) for n in range(least_words)]
        found, words = F.lit(None), F.lit(0)
        reached = []
        for n, line in enumerate(taken, 1):
            words = words + line["words"]
            reached.append((words >= least_words, F.xxhash64(*(x["lines"] for x in taken[:n][::step]))))
        for enough, hashed in reversed(reached):
            found = F.when(enough, hashed).otherwise(found)
        return found

    both = F.flatten(F.transform(lines, lambda _, at: F.array(run(at, 1), run(at, -1))))
    return F.array_distinct(F.filter(both, lambda h: h.isNotNull()))


def repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The lines of `docs` (doc_id, text) that an earlier document has too.

    Returns doc_key, n_lines and `gone`, the positions of the lines to delete,
    for the documents that lose any.  `doc_key` is (doc_id, hash of the text).

    Documents meet by their shortest runs of lines of `least_words` words (see
    `short_runs`): every shared block is made up of such runs.  Each points from
    every document that has it to the first that has it, so a run shared by a
    million documents makes a million pairs, not their square.  A document is
    aligned with those first holders, beginning with the one it shares its
    rarest run with.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.split(text, "\n")
    rows = stored(docs.select(F.struct(F.col("doc_id").alias("id"), F.xxhash64(text).alias("digest")).alias("doc_key"),
                              F.transform(lines, lambda x: F.xxhash64(F.trim(x))).alias("lines"),
                              F.transform(lines, lambda x: F.size(F.filter(F.split(x, BLANKS), lambda w: w != ""))).alias("words"))
                  .dropDuplicates(["doc_key"]), "lines")
    held = (rows.select("doc_key", F.filter(F.arrays_zip("lines", "words"), lambda x: x["words"] > 0).alias("worded"))
            .select("doc_key", F.explode(short_runs("worded", least_words)).alias("line")))
    holders = (held.groupBy("line").agg(F.min("doc_key").alias("first"), F.count("*").alias("holders"))
               .where("holders > 1").withColumnRenamed("line", "shared"))
    pairs = (held.join(holders, F.col("line") == F.col("shared")).where("doc_key != first")
             .groupBy("doc_key", "first").agg(F.min("holders").alias("holders")))
    first_lines = rows.select(F.col("doc_key").alias("first"), F.col("lines").alias("first_lines"))
    partners = (stored(pairs, "pairs").join(first_lines, "first")
                .groupBy("doc_key").agg(F.sort_array(F.collect_list(F.struct("holders", "first", "first_lines"))).alias("partners")))

    @F.pandas_udf("array<int>")
    def gone(lines: pd.Series, words: pd.Series, partners: pd.Series) -> pd.Series:
        return pd.Series([shared_lines(a.tolist(), b.tolist(), [np.asarray(p).tolist() for p in c], least_words)
                          for a, b, c in zip(lines, words, partners, strict=True)])

    # Non-deterministic, so that the filter on the outcome does not align all documents a second time.
    gone = gone.asNondeterministic()
    return (rows.join(partners, "doc_key")
            .select("doc_key", F.size("lines").alias("n_lines"), gone("lines", "words", "partners.first_lines").alias("gone"))
            .where(F.size("gone") > 0))


def drop_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """`docs` (doc_id, text and any other columns) without the blocks of lines
    that an earlier document has too.

    Of two documents the one with the larger doc_id is the later one; between
    rows of one doc_id the hash of the text decides, and rows equal in both
    count as one document.  Every row is returned: a text made up of shared
    blocks becomes empty, and a null text stays null.
    """
    key, gone = unused(docs, "doc_key"), unused(docs, "gone")
    marks = repeated_lines(docs, least_words).select(F.col("doc_key").alias(key), F.col("gone").alias(gone))
    same = (docs["doc_id"].eqNullSafe(F.col(f"{key}.id"))
            & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == F.col(f"{key}.digest")))
    left = F.array_join(F.filter(F.split(docs["text"], "\n"), lambda x, i: ~F.array_contains(gone, i)), "\n")
    text = F.when(F.col(gone).isNull(), docs["text"]).otherwise(left).alias("text")
    return docs.join(marks, same, "left").select(*(text if c == "text" else docs[c] for c in docs.columns))
