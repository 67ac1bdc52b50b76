import itertools
import math
from collections import Counter

import regex

from snaprank.operators import segmenter
from snaprank.sources.tables import read_table


def best_cut(text, counts):
    """The most probable of all ways to cut a short text, tried one by one."""
    total, found = sum(counts.values()), []
    for cuts in itertools.product([False, True], repeat=len(text) - 1):
        ends = [i + 1 for i, cut in enumerate(cuts) if cut] + [len(text)]
        words = [text[a:b] for a, b in zip([0, *ends], ends)]
        if all(w in counts or len(w) == 1 for w in words):
            found.append(sum(math.log(counts.get(w, segmenter.UNKNOWN) / total) for w in words))
    return max(found)


def test_cuts_are_the_most_probable_ones(spark):
    # Made-up words, one of them outside the basic plane, and texts with unknown characters.
    lines = spark.createDataFrame([("ab c ab",), ("a bc 𠮷a",), ("abc　d  a",), ("c c",), (None,), ("  ",)], "text string")
    words = segmenter.train(lines)
    counts = {r.word: r["count"] for r in words.collect()}
    assert counts == {"ab": 2, "c": 3, "a": 2, "bc": 1, "𠮷a": 1, "abc": 1, "d": 1}
    texts = {1: "abcab", 2: "𠮷abcd", 3: "xyab𠮷", 4: "a b", 5: "c", 6: "", 7: None, 8: " 　"}
    cut = segmenter.segment(spark.createDataFrame(list(texts.items()), "line_no long, text string"), words)
    found = {r.line_no: r.text for r in cut.collect()}
    assert set(found) == {1, 2, 3, 4, 5}
    for line, text in found.items():
        bare = texts[line].replace(" ", "")
        assert text.replace(" ", "") == bare
        score = sum(math.log(counts.get(w, segmenter.UNKNOWN) / sum(counts.values())) for w in text.split(" "))
        assert math.isclose(score, best_cut(bare, counts))


def test_long_texts_are_cut_whole(spark):
    words = spark.createDataFrame([("abc", 5), ("de", 5)], "word string, count long")
    text = ["abc", "de", "de"] * 3000
    lines = spark.createDataFrame([(1, "".join(text))], "line_no long, text string")
    assert segmenter.segment(lines, words).first().text == " ".join(text)
    assert segmenter.segment(lines, words.where("false")).first().text == " ".join("".join(text))


def test_a_line_does_not_teach_its_own_words(spark, scratch_dir):
    lines = spark.createDataFrame([(1, "ab cd"), (2, "ab"), (3, "xy")], "line_no long, text string")
    own = segmenter.words_in(lines["text"])
    found = {r.line_no: r.text for r in segmenter.segment(lines, segmenter.train(lines), own).collect()}
    assert found == {1: "ab c d", 2: "ab", 3: "x y"}


def test_longest_match_equals_a_plain_scan(spark, sf_dir):
    rows = [(r.line_no, r.text.split()) for r in read_table(spark, sf_dir, "segment_standard").collect() if (r.text or "").split()]
    counts = Counter(w for _, words in rows for w in words)
    lines = read_table(spark, sf_dir, "segment_standard")
    cut = segmenter.segment(lines, segmenter.train(lines), segmenter.words_in(lines["text"]), "longest_match")
    found = {r.line_no: r.text for r in cut.collect()}
    for line, words in rows:
        text, own, at, want = "".join(words), Counter(words), 0, []
        while at < len(text):
            sizes = [n for n in range(1, len(text) - at + 1) if counts[text[at:at + n]] > own[text[at:at + n]]]
            want.append(text[at:at + max(sizes, default=1)])
            at += len(want[-1])
        assert found[line] == " ".join(want)
