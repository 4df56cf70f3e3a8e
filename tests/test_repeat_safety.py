"""Loads that are safe to repeat, late stream rows, detached cycles and failing gates, on small invented tables."""

import datetime as dt

import pytest

from tidewater.operators.dimensions import dim_load
from tidewater.operators.privacy import protect_tagged_columns, tag_columns
from tidewater.plans.tables import CycleError, tree_leaves
from tidewater.session import work_path
from tidewater.streaming import jobs


def test_reloading_a_dimension_keeps_members_with_null_keys(spark):
    rows = spark.createDataFrame([("a", None, "x"), ("b", "1", "y")], "code string, status string, text string")
    first = dim_load(rows, ["code", "status"], "key")
    again = dim_load(rows, ["code", "status"], "key", existing=first)
    assert sorted(map(tuple, again.select("key", "code").collect())) == sorted(map(tuple, first.select("key", "code").collect()))


def test_cycle_that_no_root_reaches_fails(spark):
    tree = [("r", None), ("a", "r"), ("lost", "missing"), ("below", "lost")]
    assert tree_leaves(spark, spark.createDataFrame(tree, "icd_code string, parent_code string")).count() == 1
    with pytest.raises(CycleError):
        tree_leaves(spark, spark.createDataFrame([*tree, ("x", "y"), ("y", "x")], "icd_code string, parent_code string"))


def test_rows_that_stream_in_years_late_count(spark):
    root, day = work_path(spark, "late_rows"), dt.datetime(2024, 5, 1)
    for late in (0, 900, 30, 900):
        spark.createDataFrame([("u", day - dt.timedelta(days=late), float(late), late)], "k string, ts timestamp, v double, id int") \
            .coalesce(1).write.mode("append").parquet(f"{root}/landing")
    stream = spark.readStream.schema("k string, ts timestamp, v double, id int").option("maxFilesPerTrigger", 1).parquet(f"{root}/landing")
    got = jobs.stream_time_windows(spark, stream, ["k"], "ts", "v", root, "id").collect()
    assert sorted(r["count"] for r in got) == [1, 1, 2]


def test_tag_without_a_rule_hides_the_column(spark):
    df = tag_columns(spark.createDataFrame([("secret", 1)], "a string, b int"), {"a": "unheard-of"})
    groups = spark.createDataFrame([], "principal string, group string")
    assert protect_tagged_columns(df, {}, groups, "someone").first().a is None


def test_rule_without_mask_or_filter_shows_values_to_its_group_only(spark):
    df = tag_columns(spark.createDataFrame([("secret",)], "a string"), {"a": "pii"})
    groups = spark.createDataFrame([("ann", "doctors")], "user_email string, group string")
    seen = [protect_tagged_columns(df, {"pii": {"clear_group": "doctors"}}, groups, who).first().a for who in ("ann", "bob")]
    assert seen == ["secret", None]
