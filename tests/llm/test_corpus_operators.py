"""Corpus operators against brute force, exact round trips and odd rows.

All texts here are made up for the tests.
"""

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from snaprank.llm import (context_mixing, embedding_dedup, exact_dedup, line_dedup, mixing, packing, quality, sharding,
                          simhash, token_files, tokenizing)
from snaprank.llm.queries import tokenizer_path
from snaprank.llm.shared import new_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, size long"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice("the of and to in a river stone light paper window green walk slow very".split()) + rng.choice(["", "s", "ing"])
                    for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    found = [(i, sentence(rng, rng.choice([3, 40, 90])) + "\n" + sentence(rng, 30), "en", f"s{i % 4}", 0, "x", 1) for i in range(60)]
    long_text = sentence(rng, 40_000)
    passage = sentence(rng, 60)
    odd = [None, "", " \n\t", "word", "a b \x1c中文 \U0001f600 <|endoftext|> ok ", long_text, long_text + " end",
           "first\n" + passage, "second\n" + passage + "\nlast"]
    found += [(100 + i, t, None, None, None, None, None) for i, t in enumerate(odd)]
    return [*found, found[3], found[3], (None, "no id", "en", "s1", 1, "x", 2), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def whole_ids(text):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_path()).encode(text or "", add_special_tokens=False).ids


def test_token_files_give_back_every_id(spark, docs, empty, rows):
    path = new_folder(spark, "tokens")
    token_files.write_tokens(docs, path, tokenizer_path(), vocabulary=70_000)
    found = sorted(token_files.read_documents(spark, path).collect(), key=lambda r: r["start"])
    assert [r["start"] for r in found] == [0, *np.cumsum([r["n_tokens"] for r in found])[:-1]]
    ids = [i for i in (r["doc_id"] for r in found) if i is not None]
    assert ids == sorted(ids) and len(found) == len(rows)
    crcs = Counter(zlib.crc32(np.array([*whole_ids(r[1]), 0], "<u4").tobytes()) for r in rows)
    assert Counter(r["ids_crc32"] for r in found) == crcs
    token_files.write_tokens(empty, other := new_folder(spark, "tokens"), tokenizer_path(), vocabulary=70_000)
    assert token_files.read_documents(spark, other).count() == 0


def test_words_of_any_white_space_and_marks_keep_their_ids():
    rng, encoder = random.Random(9), tokenizing.Encoder(tokenizer_path())
    parts = [" ", " ", "\n", "\t", "\u3000", "\x1c", "ab", "é", "don't", "1", ",", "W.", "a$$$", "b-", "_", "can'", "s", '"', "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(9))) for _ in range(5000)]
    assert encoder.encode(texts) == [np.array(ids.ids, "<u4").tobytes() for ids in
                                     encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_encoders_keep_few_rare_words(monkeypatch):
    """However many words a process meets, it keeps a bounded number, frequent ones among them."""
    monkeypatch.setattr(tokenizing, "CACHED_WORDS", 100)
    encoder = tokenizing.Encoder(tokenizer_path())
    for start in range(0, 5000, 20):
        encoder.encode([" ".join(["the", "often", *(f"w{n}" for n in range(start, start + 20))])])
        assert len(encoder) + len(encoder.words) + len(encoder.words.earlier) < 600
        assert "often" in encoder.words


def test_words_of_a_large_vocabulary_are_encoded_once():
    encoder, encoded = tokenizing.Encoder(tokenizer_path()), []
    texts = [" ".join(f"{n:x}" for n in range(start, start + 10_000)) for start in range(1 << 20, (1 << 20) + 300_000, 10_000)]
    for text in texts:
        encoder.encode([text])
    encoder.ids = encoded.append
    for text in texts:
        encoder.encode([text[text.index(" "):]])
    assert not encoded


def test_packed_ids_are_read_from_any_offset():
    for bits in (1, 7, 16, 17):
        ids = np.random.default_rng(bits).integers(0, 2 ** bits, 1000).astype("<u4")
        packed = token_files.pack(ids, bits)
        assert len(packed) == -(-1000 * bits // 8)
        for start, stop in ((0, 1000), (3, 4), (501, 777), (9, 9)):
            assert (token_files.unpack(packed, bits, start, stop) == ids[start:stop]).all()


def test_shards_are_even_and_gapless(docs, empty, rows):
    found = sharding.shard_rows(docs, 8).collect()
    assert len(found) == len(rows)
    slots = {s: sorted(r["slot"] for r in found if r["shard"] == s) for s in range(8)}
    assert all(own == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shard_rows(empty, 8).count() == 0


def test_slack_moves_few_keys():
    """With room to spare, a ninth shard takes keys over and the others change few."""
    rng = np.random.default_rng(1)

    def place(shards):
        points, owners = sharding.ring(shards)
        arcs = np.searchsorted(points, places) % len(points)
        runs = sharding.settle(Counter(arcs.tolist()), owners, sharding.capacities(len(places), shards, 0.25))
        assert sum(b - a for own in runs.values() for a, b, _, _ in own) == len(places)
        return {p: owners[a] for p, a in zip(places.tolist(), arcs.tolist())}

    places = rng.integers(-2 ** 63, 2 ** 63 - 1, 5000)
    before, after = place(8), place(9)
    assert all(after[p] in (before[p], 8) for p in before)


def test_exact_dedup_remembers_earlier_loads(spark, docs, empty, rows):
    index = exact_dedup.open_index(spark, new_folder(spark, "index"))
    assert exact_dedup.deduplicate(empty, index, "none").count() == 0
    first = exact_dedup.deduplicate(docs, index, "first").collect()
    texts = Counter(" ".join((r[1] or "").replace("\x1c", "\0").split(" ")) for r in rows)
    assert len(first) == len(rows) and len({r["text_sha256"] for r in first}) <= len(texts)
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(hashlib.sha256(re.sub("[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest(), []).append(doc_id)
    assert {r["text_sha256"]: (r["keep_id"], r["group_size"]) for r in first} == {
        h: (min((i for i in ids if i is not None), default=None), len(ids)) for h, ids in groups.items()}
    kept = [r for r in first if r["kept"]]
    assert all(r["doc_id"] == r["keep_id"] for r in kept) and len(kept) == len(groups)
    repeated = exact_dedup.deduplicate(docs.repartition(3), index, "first").collect()
    assert sorted(map(str, repeated)) == sorted(map(str, first))
    again = exact_dedup.deduplicate(docs, index, "second").collect()
    assert not any(r["kept"] for r in again)
    assert {r["text_sha256"]: r["keep_id"] for r in again} == {r["text_sha256"]: r["keep_id"] for r in first}


def test_vectors_link_with_those_of_their_length(spark):
    table = [(1, [1.0, 0.0]), (2, [1.0, 0.01]), (3, [1.0, 0.0, 0.0]), (4, [2.0, 0.0, 0.0]), (5, None), (6, []), (7, [3.0]), (8, [0.0, 0.0])]
    found = embedding_dedup.near_duplicates(spark.createDataFrame(table, "vec_id long, embedding array<double>"))
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found.collect()} == {
        1: (1, 1), 2: (1, 1), 3: (1, 3), 4: (1, 3), 5: (0, 5), 6: (0, 6), 7: (0, 7), 8: (0, 8)}


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 16))
    vectors = [*base, *(base[:20] + 0.05 * rng.normal(size=(20, 16))), *[base[0]] * 5]
    table = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table += [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0])]
    found = {r["vec_id"]: r for r in embedding_dedup.near_duplicates(spark.createDataFrame(table, "vec_id long, embedding array<double>")).collect()}
    units = np.array([v / np.linalg.norm(v) for v in vectors])
    links = units @ units.T >= 0.95
    assert len(found) == len(table)
    for i in range(len(vectors)):
        assert found[i]["n_links"] == links[i].sum() - 1
        assert found[i]["component_id"] == np.flatnonzero(links[i]).min()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(900, 905))


def test_links_in_a_large_group_of_near_equal_vectors(spark):
    rng = np.random.default_rng(7)
    vectors = np.concatenate([rng.normal(size=16) + 0.15 * rng.normal(size=(3000, 16)), rng.normal(size=(2000, 16))])
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (units @ units.T >= 0.95).sum(axis=1) - 1
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r["n_links"] for r in embedding_dedup.near_duplicates(table).collect()}
    assert sum(found.values()) >= 0.999 * links.sum() > 1_000_000
    assert all(found[i] <= links[i] for i in found)


def test_vectors_of_a_large_table_are_copied_to_few_leaves():
    sample = np.random.default_rng(4).normal(size=(4096, 64))
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    least = max(16.0, embedding_dedup.LEAF_ROWS * len(sample) / 500_000)
    forest = [embedding_dedup.grow(sample, least, seed, 0.95) for seed in range(embedding_dedup.TREES)]
    assert sum(len(tree.leaves(sample)[0]) for tree in forest) < 12 * len(sample)


def test_links_across_leaves_and_blocks_are_counted_once(spark):
    rng = np.random.default_rng(8)
    vectors = (rng.normal(size=(1500, 1, 24)) + 0.1 * rng.normal(size=(1500, 4, 24))).reshape(-1, 24)
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (units @ units.T >= 0.95).sum(axis=1) - 1
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r["n_links"] for r in embedding_dedup.near_duplicates(table, leaf_rows=1024).collect()}
    assert all(found[i] <= links[i] for i in found) and sum(found.values()) >= 0.99 * links.sum() > 10_000


def test_text_scores_are_probabilities_and_beat_chance(docs, empty, rows):
    found = context_mixing.score_documents(docs).collect()
    assert len(found) == len(rows)
    assert all(r["score"] < 0 and r["held_out"] == (zlib.crc32(str("" if r["doc_id"] is None else r["doc_id"]).encode()) % 10 == 0)
               for r in found)
    counts = Counter(w for r in rows if r[0] is not None and zlib.crc32(str(r[0]).encode()) % 10
                     for w in [*(r[1] or "").encode().lower().split(), b" "])
    total, distinct = sum(counts.values()), len(counts)
    by_id = {r[0]: r[1] for r in rows}
    for r in found[:40]:
        if r["doc_id"] is not None:
            words = [*(by_id[r["doc_id"]] or "").encode().lower().split(), b" "]
            base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
            assert (r["n_tokens"], r["n_known"]) == (len(words), sum(w in counts for w in words))
            assert r["base_score"] == pytest.approx(base)
    held = [r for r in found if r["held_out"] and r["n_tokens"] > 20]
    assert np.mean([r["bits_per_byte"] for r in held]) < 3
    assert context_mixing.score_documents(empty).count() == 0


def test_mixed_bits_sum_to_one():
    codes = np.arange(256) | int.from_bytes(b"rive") << 8
    n = np.random.default_rng(3).integers(0, 9, 256)
    short = [context_mixing.totals(context_mixing.last_bytes(codes, order), n)[::2] for order in (1, 2)]
    assert (10 ** context_mixing.Mixer().log10(context_mixing.Sights(codes, n, short))).sum() == pytest.approx(1)


def test_rare_words_have_contexts_of_their_own():
    """Words that differ only before their last four bytes are told apart, however many there are."""
    texts = [[f"{i:x}".encode() + b"-tion"] for i in range(100_000)]
    codes, _, ends = context_mixing.Coder().codes(texts)
    assert len(set(codes[ends - 1].tolist())) > 99_000


def test_codes_are_moved_in_one_row_for_each_bucket(spark):
    # Texts made up for the test.
    texts = ["The first of two texts", "the second one, of the two", None]
    docs = spark.createDataFrame([(0, t, False) for t in texts], "chunk long, text string, held_out boolean")
    rows = context_mixing.chunk_codes(docs, buckets=3).collect()
    assert len(rows) == len({r["bucket"] for r in rows}) <= 3
    found = Counter()
    for r in rows:
        found.update(dict(zip(context_mixing.unpacked_codes(r["codes"]).tolist(), context_mixing.unpacked(r["n"], np.int64).tolist())))
    codes = context_mixing.Coder().codes([context_mixing.words(t) for t in texts])[0].tolist()
    assert found == Counter(c for c in codes if c & 0xFFFF != 0x2020)


def test_texts_and_words_are_moved_packed(spark):
    # Texts made up for the test.
    texts = ["One word and one more word", None, "a \0a\n A", "held out word"] + [f"word {n} and the others" for n in range(2000)]
    docs = spark.createDataFrame([(n, t, n == 3) for n, t in enumerate(texts)], "doc_id long, text string, held_out boolean").coalesce(1)
    chunks = context_mixing.packed_chunks(docs).collect()
    assert len(chunks) == 1 and chunks[0]["doc_ids"] == [str(n) for n in range(len(texts))]
    assert len(chunks[0]["texts"]) < sum(len(t or "") for t in texts) / 4
    assert context_mixing.unpacked_texts(chunks[0]["texts"], chunks[0]["size"])[:3] == [[b"one word and one more word"], [b""], [b"a \0a a"]]
    rows = context_mixing.chunk_codes(context_mixing.packed_chunks(docs), buckets=3).collect()
    seen = [n for r in rows for n in context_mixing.unpacked(r["seen"], np.int64).tolist()]
    counts = Counter(w for n, t in enumerate(texts) if n != 3 for w in (t or "").lower().split())
    assert sorted(seen) == sorted([*counts.values(), 0, 0])


def test_mix_takes_the_target_of_each_source(docs, empty, rows):
    found = mixing.mix(docs).collect()
    assert len(found) == len(rows) and all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in found)
    assert sum(r["taken"] for r in found) <= 1.5 * sum(r["size"] for r in found)
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix(docs).collect()))
    assert mixing.mix(empty).count() == 0
    taken = mixing.mixed_documents(docs)
    assert taken.columns == docs.columns and taken.count() > 0


def test_simhash_groups_equal_brute_force(docs, empty, rows):
    found = simhash.near_duplicates(docs).collect()
    prints = {r["fingerprint"] for r in found}
    root = {p: p for p in prints}
    for _ in range(len(prints)):
        for a, b in combinations(sorted(prints), 2):
            if (int(a, 16) ^ int(b, 16)).bit_count() <= 3:
                root[a] = root[b] = min(root[a], root[b])
    for r in found:
        ids = [x["doc_id"] for x in found if root[x["fingerprint"]] == root[r["fingerprint"]] and x["doc_id"] is not None]
        assert r["component_id"] == min(ids, default=None)
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert len(ids) == len({r["component_id"] for r in found if r["component_id"] is not None}) + ids.count(None)
    assert simhash.near_duplicates(empty).count() == 0


def test_passages_whose_lines_come_from_different_documents(spark):
    texts = ["red fox\nown one", "blue sky\nown two", "a\nred fox\n\nblue sky\nb", "c\nred fox\nblue sky\nd", "x\nred fox\nblue sky\nd"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert found == {**dict(enumerate(texts)), 3: "c\nd", 4: "x"}


def test_columns_may_have_any_name(spark, docs):
    names = ["gone", "doc_key", "of", "times", "first", "_gone", "_of"]
    more = docs.where("doc_id < 50").withColumns({n: F.lit(1) for n in names})
    for kept in (line_dedup.drop_repeated_lines(more), mixing.mixed_documents(more), simhash.keep_one(more)):
        assert kept.columns == more.columns and kept.where("times = 1 AND gone = 1").count() > 0


def test_shared_passages_stay_in_the_first_document(docs, empty, rows):
    found = line_dedup.drop_repeated_lines(docs)
    texts = {r["doc_id"]: r["text"] for r in found.collect()}
    by_id = {r[0]: r[1] for r in rows}
    assert found.columns == docs.columns and found.count() == len(rows)
    assert texts[107] == by_id[107] and texts[108] == "second\nlast"
    assert texts[100] is None and texts[0] == by_id[0]
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_documents_are_aligned_once(docs):
    plan = line_dedup.drop_repeated_lines(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_patience_alignment():
    assert sorted(line_dedup.aligned([1, 2, 3, 4, 5], [9, 2, 3, 8, 5])) == [1, 2, 4]
    assert line_dedup.aligned([], [1]) == []
    # Lines that either side holds twice, away from the ends.
    assert line_dedup.aligned([1, 5, 2, 5, 3], [8, 5, 9]) == [1]
    assert line_dedup.aligned([1, 5, 2], [8, 5, 7, 5, 9]) == [1]
    assert sorted(line_dedup.aligned([1, 5, 6, 2, 5, 6, 3], [8, 5, 6, 7, 5, 6, 9])) == [1, 2, 4, 5]


def test_passages_in_another_order_are_shared():
    old, new = [1, 2, 3, 4, 5, 6], [8, 4, 5, 9, 1, 2, 7, 4, 5]
    assert line_dedup.shared_lines(new, [2] * len(new), [old], 4) == [1, 2, 4, 5, 7, 8]
    # Single short lines are no passage, in whatever order.
    assert line_dedup.shared_lines([3, 9, 1], [2, 2, 2], [old], 4) == []


def test_shared_runs_equal_brute_force():
    rng = random.Random(6)
    for _ in range(200):
        old, new = ([rng.randrange(3) for _ in range(rng.randrange(12))] for _ in range(2))
        runs = {tuple(old[i:j]) for i in range(len(old)) for j in range(i, len(old) + 1)} | {()}
        assert line_dedup.shared_runs(old, new) == [
            max(n for n in range(at + 2) if tuple(new[at + 1 - n:at + 1]) in runs) for at in range(len(new))]


def test_packing_fills_sequences(docs, empty, rows):
    found = packing.pack_documents(docs, tokenizer_path(), room=128).collect()
    own = {}
    for r in found:
        own.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in own.values():
        ends = [0, *(a + n for a, n in sorted(parts))]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 128
    total = sum(r["length"] for r in found)
    assert total == sum(len(whole_ids(r[1])) + 1 for r in rows)
    assert len(own) <= 1.02 * total / 128 + 2
    assert packing.pack_documents(empty, tokenizer_path()).count() == 0


def test_quality_classifier_tells_noise_from_text(spark, docs, empty):
    rng = random.Random(5)
    noise = ["".join(rng.choice("#$%&*@!0123456789") for _ in range(200)) for _ in range(40)]
    table = [(i, sentence(rng, 60), "en") for i in range(200)] + [(1000 + i, t, "en") for i, t in enumerate(noise)]
    labels = spark.createDataFrame([(i, 1) for i in range(0, 200, 2)], "doc_id long, quality int")
    found = quality.classify(spark.createDataFrame(table, "doc_id long, text string, lang string"), labels).collect()
    assert np.mean([r["kept"] for r in found if r["doc_id"] < 200]) > 0.9
    assert not any(r["kept"] for r in found if r["doc_id"] >= 1000)
    # Without trusted text nothing is known to be bad; texts without words go.
    odd = quality.classify(docs, labels.where(F.lit(False)))
    assert odd.count() == docs.count() and quality.classify(empty, labels).count() == 0


def test_clean_texts_of_a_language_with_few_trusted_ones_are_kept(spark):
    rng = random.Random(8)
    table = [(i, sentence(rng, 60), "en") for i in range(300)] + [(1000 + i, sentence(rng, 60).upper(), "xx") for i in range(100)]
    table += [(2000 + i, "".join(rng.choice("#$%&*@!0123456789") for _ in range(200)), "xx") for i in range(20)]
    labels = spark.createDataFrame([(i, 1) for i in [*range(200), *range(1000, 1006)]], "doc_id long, quality int")
    found = quality.classify(spark.createDataFrame(table, "doc_id long, text string, lang string"), labels).collect()
    assert np.mean([r["kept"] for r in found if 1006 <= r["doc_id"] < 2000]) > 0.95
    assert not any(r["kept"] for r in found if r["doc_id"] >= 2000)
