"""Readers and writers: round trips through files and an in-process database."""

import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.sources import io


def _tmp():
    return tempfile.mkdtemp(prefix="tidewater-io-")


def test_parse_modes_and_quarantine(spark):
    d = _tmp()
    # made-up malformed rows: a non-numeric amount, a missing id, an extra field
    with open(os.path.join(d, "x.csv"), "w") as f:
        f.write("custId,amount,address\n1,10.5,Main St\nx,11,Oak\n3,abc,Elm\n,4,\n5,6,Pine,extra\n")
    schema = T.StructType([T.StructField("custId", T.IntegerType()), T.StructField("amount", T.DoubleType()),
                           T.StructField("address", T.StringType())])
    kept = io.scan_parse_modes(spark, d, schema, "DROPMALFORMED", header="true").collect()
    assert 1 in [r.custId for r in kept] and all(r.custId != 3 for r in kept) and len(kept) <= 3
    good, bad = io.scan_quarantine(spark, d, schema)
    assert sorted(r.custId for r in good.collect() if r.custId is not None) == [1]
    assert good.count() + bad.count() == 5


def test_text_fixed_width_and_mixed(spark):
    d = _tmp()
    with open(os.path.join(d, "a.txt"), "w") as f:
        f.write("id|name\n1|ann\nid|name\n2|bob\n")
    t = io.scan_text_table(spark, os.path.join(d, "a.txt"), "|")
    assert sorted((r.id, r.name) for r in t.collect()) == [("1", "ann"), ("2", "bob")]
    with open(os.path.join(d, "b.txt"), "w") as f:
        f.write("ABCDEfirst     last      \n")
    fw = io.scan_fixed_width(spark, os.path.join(d, "b.txt"), [5, 10, 10], ["code", "a", "b"]).first()
    assert (fw.code, fw.a, fw.b) == ("ABCDE", "first", "last")
    with open(os.path.join(d, "c.txt"), "w") as f:
        f.write("1,a;x|9\n")
    m = io.scan_mixed_delimiters(spark, os.path.join(d, "c.txt"), ["n", "s", "t", "u", "v"]).first()
    assert (m.n, m.s, m.t, m.u, m.v) == ("1", "a", "x", "9", None)


def test_convert_and_partitioned_sinks(spark, sf_small):
    d = _tmp()
    src = f"{sf_small}/orders.parquet"
    back = io.convert_format(spark, src, "parquet", f"{d}/tsv", "tsv")
    assert back.count() == spark.read.parquet(src).count()
    li = spark.read.parquet(f"{sf_small}/lineitem.parquet")
    io.sink_partitioned(li, f"{d}/p", ["l_returnflag"])
    io.sink_dynamic_overwrite(li.filter("l_returnflag = 'R'").limit(3), f"{d}/p", ["l_returnflag"])
    out = spark.read.parquet(f"{d}/p")
    assert out.filter("l_returnflag = 'R'").count() == 3
    assert out.filter("l_returnflag <> 'R'").count() == li.filter("l_returnflag <> 'R'").count()


def test_large_keys_get_several_files(spark):
    d = _tmp()
    rows = spark.range(1000).selectExpr("if(id < 900, 'a', null) AS k", "id")
    io.sink_file_count(rows, f"{d}/t", ["k"], file_rows=100)
    assert len([f for f in os.listdir(f"{d}/t/k=a") if f.endswith(".parquet")]) > 3
    assert spark.read.parquet(f"{d}/t").count() == 1000


def test_csv_conversion_keeps_quotes_and_line_breaks(spark):
    d, text = _tmp(), 'She said "no",\nthen left '
    spark.createDataFrame([(1, text), (2, " x")], "id int, t string").write.parquet(f"{d}/p")
    io.convert_format(spark, f"{d}/p", "parquet", f"{d}/c", "csv")
    back = io.convert_format(spark, f"{d}/c", "csv", f"{d}/o", "orc")
    assert {tuple(r) for r in back.collect()} == {(1, text), (2, " x")}


def test_jdbc_staged_load_in_process_database(spark):
    url = "jdbc:derby:memory:tidewater_test;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    io.load_staged(first, url, "T_TARGET", "T_STAGE", ["k"], props)
    batch = spark.createDataFrame([(2, None), (3, "c")], "k int, v string")
    io.load_staged(batch, url, "T_TARGET", "T_STAGE", ["k"], props)
    out = sorted((r.K if hasattr(r, "K") else r.k, r.V if hasattr(r, "V") else r.v)
                 for r in io.scan_jdbc(spark, url, "T_TARGET", properties=props).collect())
    assert out == [(1, "a"), (2, None), (3, "c")]
    part = io.scan_jdbc(spark, url, "T_TARGET", "k", 1, 3, 2, props)
    assert part.rdd.getNumPartitions() == 2 and part.count() == 3


def test_file_inventory_and_lineage(spark, sf_small):
    inv = io.scan_file_inventory(spark, sf_small, "*.parquet", 1)
    assert inv.filter(F.col("path").endswith("orders.parquet")).count() == 1
    lin = io.scan_file_lineage(spark.read.parquet(f"{sf_small}/nation.parquet"))
    assert {r.source_file for r in lin.collect()} == {"nation.parquet"}


def test_every_file_of_a_large_key_has_a_task_of_its_own(spark):
    d = _tmp()
    rows = spark.range(3000).selectExpr("if(id < 2900, 'a', null) AS k", "id")
    io.sink_file_count(rows, f"{d}/t", ["k"], file_rows=100)
    tasks = {f[:10] for _, _, names in os.walk(f"{d}/t") for f in names if f.startswith("part-")}
    assert len(tasks) == 30
    assert sorted(map(tuple, spark.read.parquet(f"{d}/t").select("k", "id").collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)
