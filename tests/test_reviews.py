import datetime as dt
import math
import os
import re
import xml.etree.ElementTree as ET

import pytest

from snaprank.functions.porter import stem
from snaprank.plans import reviews as rv
from snaprank.plans import vocabulary as vc
from tests.oracle import assert_matches

_JAVA_WS = "[ \t\n\x0b\f\r]"


def _strip(v):
    return re.sub(f"^{_JAVA_WS}+|{_JAVA_WS}+$", "", v)


def brute_parse(file_name, body):
    """Line-by-line reading of one file, written independently of the job."""
    records, cur = [], None
    for line in body.split("\n"):
        m = re.match(r"\$([^.:\s]+)\.:(.*)", line, re.S)
        if m:
            norm = m.group(1).lower().replace("_", "")
            if norm == "reviewerid":
                cur = []
                records.append(cur)
            if cur is not None:
                cur.append([norm, [m.group(2)]])
        elif cur:
            cur[-1][1].append(line)
    out = []
    for no, rec in enumerate(records, 1):
        f = {}
        for norm, vals in rec:
            f.setdefault(norm, _strip("\n".join(vals)))
        hm = re.match(r"^\[\s*([0-9]+)\s*,\s*([0-9]+)\s*\]$", f.get("helpful?") or "")
        try:
            day = dt.datetime.strptime(f.get("reviewdate") or "", "%m %d, %Y").date()
        except ValueError:
            day = None
        out.append((file_name, no, f.get("reviewerid"), f.get("productid"), f.get("reviewername"),
                    int(hm.group(1)) if hm else None, int(hm.group(2)) if hm else None, day,
                    f.get("reviewsummary"), f.get("reviewtext")))
    return out


def brute_clean(t):
    if t is None:
        return None
    t = t.replace("&#27;", "")
    t = re.sub(r"[\x00-\x09\x0b-\x1f\x7f-\x9f]", "", t)
    t = re.sub(f"{_JAVA_WS}*\n{_JAVA_WS}*\n{_JAVA_WS}*", ". ", t)
    t = t.replace("&", "&amp;").replace("'", "&apos;")
    return "NAN" if t == "nan" else t


def _files(spark, d):
    return [(r.file_name, r.body) for r in spark.read.parquet(os.path.join(d, "review_files.parquet")).collect()]


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_parse_matches_line_reading(spark, request, which):
    d = request.getfixturevalue(which)
    want = sorted(r for f, b in _files(spark, d) for r in brute_parse(f, b))
    got = sorted(tuple(r) for r in rv.review_file_parse(spark, d).collect())
    assert len(got) == len(want) and got == want


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_clean_text_matches_rules(spark, request, which):
    d = request.getfixturevalue(which)
    want = sorted((r[0], r[1], brute_clean(r[9])) for f, b in _files(spark, d) for r in brute_parse(f, b))
    got = sorted(tuple(r) for r in rv.review_text_clean(spark, d).collect())
    assert got == want


def test_clean_text_rules_on_made_up_text(spark):
    # Made-up review texts exercising every cleaning rule.
    rows = [("a&b 'c'",), ("one\n\n two",), ("x\x07y&#27;z",), ("nan",), (None,), ("p \n \n\n q\nr",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(rv.clean_text(df.t)).collect()]
    assert got == ["a&amp;b &apos;c&apos;", "one. two", "xyz", "NAN", None, "p. q\nr"]


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_tag_inventory_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_matches(rv.review_tag_inventory(spark, d), d, rv.REVIEW_TAG_INVENTORY_SQL)


def test_reviews_per_user_and_xml(spark, odd_dir, scratch_dir):
    users = rv.reviews_per_user_xml(spark, odd_dir)
    recs = sorted(r for f, b in _files(spark, odd_dir) for r in brute_parse(f, b))
    by_user = {}
    for r in recs:
        by_user.setdefault(r[2], []).append(r)
    got = {u.reviewer_id: u for u in users.collect()}
    assert set(got) == set(by_user)
    for uid, rs in by_user.items():
        u = got[uid]
        names = [r[4] for r in rs if r[4] is not None]
        assert u.reviewer_name == (names[-1] if names else None)
        dates = [r[7] for r in rs if r[7] is not None]
        assert u.latest_review_date == (max(dates) if dates else None)
        assert [(x.product_id, x.clean_text) for x in u.reviews] == [(r[3], brute_clean(r[9])) for r in rs]
    out = os.path.join(scratch_dir, "users_xml")
    rv.write_users_xml(users, out)
    text = "".join(open(os.path.join(out, f), encoding="utf-8").read() for f in sorted(os.listdir(out))
                   if f.startswith("part-"))
    names = set()
    for chunk in re.findall(r"<users>.*?</users>", text, re.S):
        root = ET.fromstring(chunk)
        names |= {el.get("name") for el in root.findall("user")}
    assert names == {k for k in by_user if k is not None}


def test_sheet_union_matches_sql(spark, sf_dir, odd_dir):
    for d in (sf_dir, odd_dir):
        assert_matches(vc.review_sheet_union(spark, d), d, vc.REVIEW_SHEET_UNION_SQL)


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_pmi_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_matches(vc.review_pmi_bigrams(spark, d), d, vc.REVIEW_PMI_BIGRAMS_SQL)


def _brute_texts(spark, d, stops=()):
    rows = [r for r in vc.review_sheet_union(spark, d).collect()]
    out = []
    for r in rows:
        toks = [t.lower() for t in re.findall(vc.TOKEN_PATTERN, r.review_text or "")]
        out.append((r.day, [t for t in toks if t not in stops]))
    return out


def test_vocabulary_index_and_vectors_match_brute_force(spark, sf_dir):
    stops = {"ru", "zer"}
    texts = _brute_texts(spark, sf_dir, stops)
    n_days = len({d for d, _ in texts})
    days = {}
    for d, toks in texts:
        for t in set(toks):
            days.setdefault(t, set()).add(d)
    vocab = {t: (stem(t), len(ds)) for t, ds in days.items()
             if 10 <= len(ds) <= math.ceil(n_days / 2) and len(stem(t)) > 2}
    got = {r.token: (r.stem, r.days) for r in vc.review_vocabulary(spark, sf_dir, stop_words=stops).collect()}
    assert got == vocab

    bigrams = [r.bigram for r in vc.review_pmi_bigrams(spark, sf_dir, stop_words=stops).collect()]
    terms = sorted({s for s, _ in vocab.values()} | set(bigrams))
    index = {r.term: r.term_id for r in vc.review_term_index(spark, sf_dir, stop_words=stops).collect()}
    assert index == {t: i for i, t in enumerate(terms)}

    want = {}
    for d, toks in texts:
        for t in toks:
            if stem(t) in index:
                want[(d, index[stem(t)])] = want.get((d, index[stem(t)]), 0) + 1
        for a, b in zip(toks, toks[1:]):
            k = f"{a} {b}"
            if k in index:
                want[(d, index[k])] = want.get((d, index[k]), 0) + 1
    got_v = {(r.day, r.term_id): r["count"] for r in vc.review_count_vectors(spark, sf_dir, stop_words=stops).collect()}
    assert got_v == want
    line = vc.vector_lines(vc.review_count_vectors(spark, sf_dir, stop_words=stops)).first().line
    assert re.match(r"^\d{4}-\d{2}-\d{2}(,\d+:\d+)+$", line)


def test_porter_examples():
    # Examples from the published description of each step, run through all steps.
    cases = {"caresses": "caress", "ponies": "poni", "cats": "cat", "feed": "feed", "agreed": "agre",
             "plastered": "plaster", "motoring": "motor", "sing": "sing", "hopping": "hop",
             "falling": "fall", "filing": "file", "happy": "happi", "relational": "relat",
             "generalization": "gener", "goodness": "good", "adjustment": "adjust", "adoption": "adopt",
             "controll": "control", "is": "is"}
    assert {w: stem(w) for w in cases} == cases
