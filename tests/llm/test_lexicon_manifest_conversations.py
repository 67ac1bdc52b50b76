"""BPE by lexicon, Merkle manifests and conversation repair against plain versions.

All texts and conversations here are made up for the tests.
"""

import functools
import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from snaprank.llm import conversations, lexicon, merkle
from snaprank.llm.queries import tokenizer_path


def test_automaton_places_words_in_order_and_shares_ends(tmp_path):
    rng = random.Random(2)
    words = sorted({"".join(rng.choices("abc", k=rng.randint(1, 7))).encode() for _ in range(400)} | {"été".encode()})
    arcs, ends, _ = lexicon.automaton(words)
    assert len(ends) < 300  # a tree of these words has far more states than that
    path = tmp_path / "words"
    path.write_bytes(lexicon.compiled(words, [bytes(4 * (i % 3)) for i in range(len(words))]))
    own = lexicon.Lexicon(str(path))
    absent = [b"abcabcabcabc", b"", b"d", "ét".encode(), b"a" * 50]
    assert own.places(words + absent).tolist() == [*range(len(words)), *(-1 for _ in absent)]
    assert np.diff(own.starts[:-1]).tolist() == [i % 3 for i in range(len(words))]


@pytest.mark.parametrize("most", [0, 3, 1000])
def test_ids_equal_the_tokenizers_library(spark, most):
    from tokenizers import Tokenizer

    words = "the river's stones, 12 paths and été über\tnight don't".split(" ")
    rng = random.Random(3)
    texts = [" ".join(rng.choices(words, k=30)) for _ in range(40)]
    texts += [None, "", " ", "\n\n a  b ", "x" * 30_000, "<|endoftext|> the end<|endoftext|>", "中文 \U0001f600 \x1c ok", texts[0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("decoded", F.lit(1))
    found = lexicon.encode(docs.drop("decoded"), tokenizer_path(), most, check=True)
    library = Tokenizer.from_file(tokenizer_path())
    for row in lexicon.decode(found.withColumnRenamed("decoded", "checked"), tokenizer_path()).collect():
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["decoded"] == row["checked"] == library.decode(ids, skip_special_tokens=False)
    assert lexicon.encode(docs.where("false"), tokenizer_path()).count() == 0


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][i:i + 16]) for i in range(0, len(found[-1]), 16)])
    return found


def test_merged_words_are_not_kept_without_limit(tmp_path, monkeypatch):
    monkeypatch.setattr(lexicon, "MERGED_WORDS", 50)
    path = tmp_path / "lexicon"
    path.write_bytes(lexicon.compiled([], []))
    merge, held = lexicon.encoder(tokenizer_path()), []
    for start in range(0, 2000, 20):
        lexicon.Lexicon(str(path)).encode([" ".join(f"w{n}" for n in range(start, start + 20))], merge)
        held.append(len(merge))
    assert max(held[1:]) < 200


def test_manifest_and_proofs_equal_a_plain_tree(spark):
    sizes = {None: 3, "a": 1, "b": 16, "é": 17, "z": 300} | {f"s{i:02}": 2 for i in range(20)}
    rows = [(i, s, digest(str(s), str(i))) for s, n in sizes.items() for i in [*range(1, n), None]]
    rows.append(rows[-2])  # a repeated row is a leaf of its own
    manifest = merkle.build(spark.createDataFrame(rows, "doc_id long, source string, leaf string"), "source", "doc_id")
    groups = {}
    for key, source, leaf in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(source, []).append(leaf)
    trees = {s: levels(leaves) for s, leaves in groups.items()}
    upper = levels([t[-1][0] for t in trees.values()])
    assert manifest.root == upper[-1][0]
    want = []
    for place, (source, tree) in enumerate(trees.items()):
        for at in range(len(tree[0])):
            siblings = []
            for nodes, i in [(tree, at), (upper, place)]:
                for level in nodes[:-1]:
                    siblings += level[i // 16 * 16:i] + level[i + 1:i // 16 * 16 + 16]
                    i //= 16
            want.append((source, tree[0][at], tree[-1][0], digest(*siblings)))
    proofs = manifest.proofs().withColumn("proof_sha256", merkle.proof_digest())
    got = [tuple(r) for r in proofs.select("source", "leaf", "subroot", "proof_sha256").collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert proofs.where(merkle.folded("leaf") != F.col("root")).count() == 0
    some = manifest.proofs(manifest.leaves.where("source = 'z' AND doc_id IN (7, 250)"))
    changed = some.withColumn("leaf", F.sha2("leaf", 256))
    assert some.where(merkle.folded("leaf") == F.col("root")).count() == 2
    assert changed.where(merkle.folded("leaf") == F.col("root")).count() == 0


def test_leaf_digests_tell_nulls_and_field_borders_apart(spark):
    rows = spark.createDataFrame([(None, "é"), ("", "é"), ("-", "é"), ("é", None), ("é", "")], "a string, b string")
    found = [r[0] for r in rows.select(merkle.leaf_digest(["a", "b"])).collect()]
    assert found[0] == digest("-2:é") and len(set(found)) == 5


def test_empty_tables_have_an_empty_manifest_and_no_audits(spark):
    manifest = merkle.build(spark.createDataFrame([], "doc_id long, source string, leaf string"), "source", "doc_id")
    assert manifest.root == "" and manifest.proofs().count() == 0
    found, turns = conversations.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert found.count() == turns.count() == 0


def cheapest(turns):
    """Faults, cost, audit and repaired lines of one ordered conversation, by trying all edits."""
    faults, seen = [], set()
    for role, text in turns:
        marks = re.findall("[^\x20\x09-\x0D]", text)
        faults.append("blank" if not marks else "duplicate" if (role, text) in seen else "" if marks[-1] in ".!?" else "truncated")
        seen.add((role, text))
    allowed = {"": "su", "s": "u", "u": "a", "a": "u"}

    @functools.cache
    def best(i, last, added):
        options = [(0, "", ())] if i == len(turns) and last in ("", "a") else []

        def edit(initial, cost, role, text, to, more=0):
            if role[:1] and role[0] in allowed[last]:
                rest = best(to, role[0], more)
                options.append((cost + rest[0], initial + rest[1], (f"{role}:{text}", *rest[2])))

        if i < len(turns):
            rest = best(i + 1, last, 0)
            options.append((4 + rest[0], "D" + rest[1], rest[2]))
            if faults[i] in ("", "truncated"):
                edit("K", 3 * bool(faults[i]), *turns[i], i + 1)
                for role in ("user", "assistant"):
                    edit("R", 3 + 3 * bool(faults[i]), role, turns[i][1], i + 1)
        if added < 3:
            for role in ("user", "assistant"):
                edit("I", 3, role, "", i, added + 1)
        return min(options, default=(10 ** 6, "", ()))

    cost, audit, lines = best(0, "", 0)
    return [*(faults.count(f) for f in ("blank", "duplicate", "truncated")), cost, audit], "\n".join(lines)


def test_repairs_equal_the_cheapest_of_all_edits(spark):
    rng = random.Random(5)
    rows, whole = [], {}
    for conv in [None, *range(300)]:
        turns = [(rng.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]), rng.choice(["Yes.", "No", " \n", "Go!", f"{i}?", f"{i}."]))
                 for i in range(rng.randint(1, 60 if conv == 7 else 9))]
        whole[conv] = turns
        rows += [(conv, 2 * i, role, text, "x") for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    found, turns = conversations.repair(docs)
    digests = {r["conv_id"]: r["sha256"] for r in conversations.transcript_digests(turns).collect()}
    for row in found.collect():
        want, lines = cheapest(whole[row["conv_id"]])
        assert [*row[2:5], row["cost"], row["audit"]] == want
        assert row["gaps"] == len(whole[row["conv_id"]]) - 1
        assert digests.get(row["conv_id"], digest()) == digest(lines)


def test_turns_without_number_role_or_text(spark):
    rows = [(1, None, None, None), (1, 3, "user", "Hi."), (1, 5, "assistant", "Ho."), (2, None, "user", "a."), (1, 3, "user", "Hi.")]
    found = {r["conv_id"]: r for r in conversations.audits(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    one = found[1]
    assert (one["gaps"], one["blank"], one["duplicate"], one["illegal"], one["cost"], one["audit"]) == (1, 1, 1, 2, 8, "DKDK")
    assert (found[2]["gaps"], found[2]["audit"]) == (0, "KI")


def test_one_long_conversation_with_many_batches(spark):
    turns = spark.range(60_000).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"),
                                       F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
                                       F.concat(F.col("id").cast("string"), F.lit(".")).alias("text"))
    found, fixed = conversations.repair(turns.where("turn != 30001"))
    row = found.first()
    assert (row["cost"], row["gaps"], row["illegal"], len(row["audit"])) == (3, 1, 1, 60_000)
    assert fixed.where("edit = 'I'").count() == 1 and fixed.count() == 60_000
