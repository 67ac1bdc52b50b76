"""Physical-plan properties the jobs rely on for large inputs."""

import io
from contextlib import redirect_stdout

from snaprank.operators import checks
from snaprank.plans import  audience, vocabulary


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_distributions_gather_counts_not_rows(spark, sf_dir):
    plan = _plan(audience.creator_audience_profile(spark, sf_dir, as_of="20240330"))
    # Rows are counted per (creator, facet, value) before pieces are gathered.
    assert plan.index("collect_list") < plan.index("count(1)") or "partial_count" in plan


def test_stemmer_sees_distinct_tokens_only(spark, sf_dir):
    plan = _plan(vocabulary.review_count_vectors(spark, sf_dir))
    tree = plan.split("\n\n")[0]
    # Every Python stage sits above the aggregate that makes tokens distinct.
    lines = tree.splitlines()
    for i, line in enumerate(lines):
        if "ArrowEvalPython" in line:
            assert "HashAggregate" in lines[i + 1] or "HashAggregate" in lines[i + 2]


def test_keys_of_a_large_parent_are_dealt_to_more_tasks_before_they_are_counted(spark):
    parent = spark.range(1_000_000).withColumnRenamed("id", "parent_id")
    child = spark.range(999_990, 1_000_003).selectExpr("id AS ref", "explode(array(1, 2)) AS copy")
    found = checks.foreign_key_violations(child, parent, "child", "child_fk", ["ref"], ["parent_id"])
    plan = _plan(found)
    assert ", 5), REPARTITION_BY_NUM" in plan and "Join" not in plan
    assert {(r["key_value"], r["row_count"]) for r in found.collect()} == {(str(k), 2) for k in range(1_000_000, 1_000_003)}
