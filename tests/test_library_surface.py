"""Library functions not exercised by a registered job, run on small invented frames."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import dates, nested, udfs
from tidewater.operators import changes, cleaning, joins, sets
from tidewater.sources import io
from tidewater.streaming import jobs


def test_in_not_in_exists(spark):
    a = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    b = spark.createDataFrame([(1,), (3,)], "k int")
    assert [r.k for r in joins.subquery_in(a, b, "k", "k").collect()] == [1]
    assert [r.k for r in joins.subquery_in(a, b, "k", "k", negate=True).collect()] == [2]
    with_null = b.union(spark.createDataFrame([(None,)], "k int"))
    assert joins.subquery_in(a, with_null, "k", "k", negate=True).count() == 0
    ex = joins.exists(a.alias("a"), b.alias("b"), F.col("a.k") == F.col("b.k"), negate=True)
    assert sorted((r.k for r in ex.collect()), key=str) == sorted([2, None], key=str)


def test_missing_tokens_and_first_non_null(spark):
    df = spark.createDataFrame([(" N/A ", None, "x"), ("blank", "y", None), ("ok", None, None)],
                               "a string, b string, c string")
    out = cleaning.standardize_missing(df, ["a"]).select("a", cleaning.first_non_null("b", "c").alias("f")).collect()
    assert [(r.a, r.f) for r in out] == [(None, "x"), (None, "y"), ("ok", None)]


def test_dates_and_nested_helpers(spark):
    df = spark.createDataFrame([(1_700_000_000, dt.date(2024, 2, 29))], "s long, d date")
    r = df.select(dates.epoch_to_timestamp(F.col("s")).alias("ts"), dates.render(F.col("d"), "MMMM").alias("m"),
                  dates.shift(F.col("d"), months=12).alias("next_year")).first()
    assert r.ts == dt.datetime(2023, 11, 14, 22, 13, 20) and r.m == "February" and r.next_year == dt.date(2025, 2, 28)
    arr = spark.createDataFrame([([{"p": 7, "q": 1}],), ([],)], "a array<struct<p:int,q:int>>")
    assert [x.v for x in arr.select(nested.nested_array_extract(F.col("a"), "p").alias("v")).collect()] == [7, None]
    js = spark.createDataFrame([('{"k": 1, "z": 2}',)], "j string")
    assert nested.json_keys(js, "j").first().j_keys == ["k", "z"]
    flat = nested.struct_flatten(spark.createDataFrame([((1, (2,)),)], "s struct<a:int,b:struct<c:int>>"))
    assert flat.columns == ["s_a", "s_b_c"]


def test_sets_and_pages(spark):
    a = spark.createDataFrame([(1,), (1,), (2,)], "v int")
    b = spark.createDataFrame([(1,)], "v int")
    assert sorted(r.v for r in sets.except_all(a, b).collect()) == [1, 2]
    assert [r.v for r in sets.except_distinct(a, b).collect()] == [2]
    page = sets.limit_offset(spark.range(10).toDF("v"), [F.col("v")], 3, 4).collect()
    assert [r.v for r in page] == [4, 5, 6]
    assert [r.v for r in sets.rank_within(a.withColumn("g", F.lit(0)), ["g"], [F.col("v").desc()], 1).collect()] == [2]


def test_sql_table_function_and_python_udf(spark):
    spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int").createOrReplaceTempView("kv_test")
    udfs.register_sql_table_function(spark, "kv_over", "x INT", "k STRING, v INT",
                                     "SELECT k, v FROM kv_test WHERE v > kv_over.x")
    assert [r.k for r in spark.sql("SELECT * FROM kv_over(1)").collect()] == ["b"]
    df = spark.createDataFrame([(1.0,), (None,)], "m double")
    assert [r.km for r in df.select(udfs.miles_to_km("m").alias("km")).collect()] == [1.60934, None]


def test_copy_table_as_of_and_merge_latest(spark):
    h = spark.createDataFrame([("k", "a", dt.date(2024, 1, 1)), ("k", "b", dt.date(2024, 3, 1))],
                              "id string, v string, ModifiedDate date")
    d = tempfile.mkdtemp(prefix="tidewater-copy-") + "/t"
    out = changes.copy_table(spark, h, d, "ModifiedDate", dt.date(2024, 2, 1), ["id"]).collect()
    assert [(r.id, r.v) for r in out] == [("k", "a")]
    merged = changes.merge_latest(h.limit(0), h, ["id"], [F.col("ModifiedDate").desc()]).collect()
    assert [r.v for r in merged] == ["b"]


def test_generic_file_stream_and_sliding_windows(spark):
    root = tempfile.mkdtemp(prefix="tidewater-stream-")
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("ts", T.TimestampType()),
                           T.StructField("v", T.DoubleType())])
    base = dt.datetime(2024, 1, 1)
    rows = [("a", base + dt.timedelta(hours=12 * i), float(i)) for i in range(6)]
    spark.createDataFrame(rows[:3], schema).write.mode("append").parquet(f"{root}/landing")
    jobs.stream_file_ingest(spark, f"{root}/landing", "parquet", schema, f"{root}/ck", f"{root}/sink",
                            glob="*.parquet")
    spark.createDataFrame(rows[3:], schema).write.mode("append").parquet(f"{root}/landing")
    jobs.stream_resume(spark, f"{root}/landing", "parquet", schema, f"{root}/ck", f"{root}/sink", glob="*.parquet")
    sink = spark.read.parquet(f"{root}/sink")
    assert sink.count() == 6 and "source_file" in sink.columns
    batch = spark.createDataFrame(rows, schema)
    w = jobs.window_summaries(batch, ["k"], "ts", "v", size="2 days", slide="1 day").collect()
    assert sum(r["count"] for r in w) == 12


def test_sliding_windows_share_the_summaries_of_their_days(spark):
    root = tempfile.mkdtemp(prefix="tidewater-slide-")
    rows = [("a" if i % 3 else "b", dt.datetime(2024, 1, 1) + dt.timedelta(hours=7 * i), float(i)) for i in range(40)]
    events = spark.createDataFrame(rows, "k string, ts timestamp, v double")
    events.repartition(2).write.parquet(f"{root}/landing")
    stream = spark.readStream.schema(events.schema).parquet(f"{root}/landing")
    got = jobs.stream_time_windows(spark, stream, ["k"], "ts", "v", root, size="7 days", slide="2 days")
    whole = jobs.merged_summaries(jobs.window_summaries(events, ["k"], "ts", "v", None, "7 days", "2 days"), ["k"])
    assert sorted(map(str, got.collect())) == sorted(map(str, whole.collect()))
    assert spark.read.parquet(f"{root}/summaries").count() == events.selectExpr("k", "date(ts)").distinct().count()


def test_summaries_are_merged_in_tasks_of_bounded_size(spark, capsys):
    events = spark.range(600).selectExpr("id % 300 k", "timestamp_seconds(id * 7200) ts", "id v")
    parts = jobs.window_summaries(events, ["k"], "ts", "v").unionByName(jobs.window_summaries(events, ["k"], "ts", "v"))
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounded = jobs.merged_summaries(parts, ["k"], max(1, parts.count() // (3 * usual)))
    bounded.explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
    assert sorted(map(str, bounded.collect())) == sorted(map(str, jobs.merged_summaries(parts, ["k"]).collect()))


def test_summaries_are_dealt_before_they_are_merged(spark, capsys):
    events = spark.range(600).selectExpr("id % 300 k", "timestamp_seconds(id * 7200) ts", "id v")
    root = tempfile.mkdtemp(prefix="tidewater-summaries-")
    for batch in range(2):
        jobs.window_summaries(events, ["k"], "ts", "v").write.parquet(f"{root}/batch={batch}")
    parts = spark.read.parquet(root)
    merged = jobs.merged_summaries(parts, ["k"], parts.count() // 2)  # the usual number of tasks is enough for these
    merged.explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
    assert sorted(map(str, merged.collect())) == sorted(map(str, jobs.merged_summaries(parts, ["k"]).collect()))
