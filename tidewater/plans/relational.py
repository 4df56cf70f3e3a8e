"""Relational building blocks applied to the order, customer, part, event and document
tables: joins, subqueries, aggregates, windows, sets, sorts, scalar and nested
functions, file round trips and two small end-to-end flows (a sales fact and an
event curation). Each query reads the landing tables, so its work grows with them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import dates, nested
from tidewater.functions.text import parse_scaled_amount
from tidewater.functions.udfs import miles_to_km, register_python_udfs, register_sql_functions
from tidewater.operators import aggregates as A
from tidewater.operators import cleaning as C
from tidewater.operators import joins as J
from tidewater.operators import sets as S
from tidewater.operators import windows as W
from tidewater.operators.changes import latest_per_key
from tidewater.operators.dimensions import dense_number
from tidewater.plans.claim_files import ingest_claim_lines
from tidewater.plans.landing import Landing
from tidewater.session import work_path
from tidewater.sources import io
from tidewater.sources.claim_lines import CLAIM_FILE_COLUMNS, OPTIONAL_COLUMNS, data_lines, with_headers

PROVIDER_ID_PATTERN = r"^H[12]-PROV[0-9]{4}$"


def _L(spark, sf_dir) -> Landing:
    return Landing(spark, sf_dir)


def _orders(spark, sf_dir) -> DataFrame:
    return _L(spark, sf_dir).orders.withColumn("o_orderdate", F.col("o_orderdate").cast("timestamp"))


# ------------------------------------------------------------------ joins and subqueries

def join_inner(spark: SparkSession, sf_dir: str) -> DataFrame:
    L = _L(spark, sf_dir)
    return J.join(L.orders.select("o_orderkey", "o_custkey", "o_totalprice"),
                  L.customer.select(F.col("c_custkey").alias("o_custkey"), "c_name", "c_mktsegment"), "o_custkey")


def join_left(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customers with their order count; customers without orders labelled 'no orders'."""
    L = _L(spark, sf_dir)
    per = L.orders.groupBy(F.col("o_custkey").alias("c_custkey")).agg(F.count(F.lit(1)).alias("orders"))
    out = L.customer.select("c_custkey", "c_name").join(per, "c_custkey", "left")
    return out.withColumn("status", F.when(F.col("orders").isNull(), F.lit("no orders")).otherwise(F.lit("active")))


def join_right(spark: SparkSession, sf_dir: str) -> DataFrame:
    L = _L(spark, sf_dir)
    return L.supplier.select("s_suppkey", "s_nationkey").join(
        L.nation.select(F.col("n_nationkey").alias("s_nationkey"), "n_name"), "s_nationkey", "right")


def join_full(spark: SparkSession, sf_dir: str) -> DataFrame:
    L = _L(spark, sf_dir)
    c = L.customer.groupBy(F.col("c_nationkey").alias("nation")).agg(F.count(F.lit(1)).alias("customers"))
    s = L.supplier.groupBy(F.col("s_nationkey").alias("nation")).agg(F.count(F.lit(1)).alias("suppliers"))
    return c.join(s, "nation", "full")


def join_semi(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders that have at least one returned line (semi join; keys never collected)."""
    L = _L(spark, sf_dir)
    returned = L.lineitem.filter(F.col("l_returnflag") == "R").select(F.col("l_orderkey").alias("o_orderkey"))
    return L.orders.join(returned, "o_orderkey", "left_semi")


def join_anti(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customers who never ordered."""
    L = _L(spark, sf_dir)
    return L.customer.join(L.orders.select(F.col("o_custkey").alias("c_custkey")), "c_custkey", "left_anti")


def join_self(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customers whose balance exceeds their account manager's (manager = key div 10)."""
    c = _L(spark, sf_dir).customer.select("c_custkey", "c_name", "c_acctbal").withColumn(
        "manager", (F.col("c_custkey") / 10).cast("long"))
    return J.join_self(c, "c_custkey", "manager",
                       lambda col, parent: col("c.c_acctbal") > parent("c_acctbal"))


def join_broadcast(spark: SparkSession, sf_dir: str) -> DataFrame:
    L = _L(spark, sf_dir)
    return J.join_broadcast(L.supplier.select("s_suppkey", "s_nationkey"),
                            L.nation.select(F.col("n_nationkey").alias("s_nationkey"), "n_name"), "s_nationkey")


def join_large(spark: SparkSession, sf_dir: str) -> DataFrame:
    L = _L(spark, sf_dir)
    li = L.lineitem.select(F.col("l_orderkey").alias("o_orderkey"), "l_extendedprice")
    return J.join_large(L.orders.select("o_orderkey", "o_orderstatus"), li, "o_orderkey", "inner", "merge")


def join_salted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Line items joined to their part, hot parts spread over salt buckets."""
    L = _L(spark, sf_dir)
    return J.join_salted(L.lineitem.select(F.col("l_partkey").alias("p_partkey"), "l_orderkey", "l_quantity"),
                         L.part.select("p_partkey", "p_name"), "p_partkey")


def join_nearest_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each customer balance, the nearest supplier balance in the same nation."""
    L = _L(spark, sf_dir)
    left = L.customer.select(F.col("c_nationkey").alias("nation"), F.col("c_acctbal").alias("bal"))
    right = L.supplier.select(F.col("s_nationkey").alias("nation"), F.col("s_acctbal").alias("bal"))
    return J.join_nearest_value(left, right, "bal", key="nation")


def subquery_in_exists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customers of nations 1-3 without a finished order (IN list and correlated NOT EXISTS)."""
    L = _L(spark, sf_dir)
    return spark.sql("""
        SELECT c_custkey, c_name FROM {customer} c
        WHERE c_nationkey IN (SELECT n FROM VALUES (1), (2), (3) AS t(n))
          AND NOT EXISTS (SELECT 1 FROM {orders} o WHERE o.o_custkey = c.c_custkey AND o.o_orderstatus = 'F')""",
                     customer=L.customer, orders=L.orders)


def subquery_scalar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customers whose balance is above the average of their nation (correlated scalar)."""
    c = _L(spark, sf_dir).customer
    return spark.sql("""
        SELECT c_custkey, c_nationkey, c_acctbal FROM {customer} c
        WHERE c_acctbal > (SELECT avg(c2.c_acctbal) FROM {customer} c2 WHERE c2.c_nationkey = c.c_nationkey)""",
                     customer=c)


def hierarchy_leaves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Region > nation > customer tree walked from the regions."""
    from tidewater.plans.tables import tree_leaves

    L = _L(spark, sf_dir)
    nodes = (L.region.select(F.concat(F.lit("R"), "r_regionkey").alias("icd_code"), F.lit(None).cast("string")
                             .alias("parent_code"))
             .union(L.nation.select(F.concat(F.lit("N"), "n_nationkey"), F.concat(F.lit("R"), "n_regionkey")))
             .union(L.customer.select(F.concat(F.lit("C"), "c_custkey"), F.concat(F.lit("N"), "c_nationkey"))))
    return tree_leaves(spark, nodes).withColumnRenamed("icd_code", "node")


# ------------------------------------------------------------------ aggregates

def agg_global(spark, sf_dir):
    return A.agg_global(_L(spark, sf_dir).lineitem, "l_extendedprice")


def agg_metrics(spark, sf_dir):
    return A.agg_metrics(_L(spark, sf_dir).lineitem, ["l_returnflag", "l_linestatus"], "l_quantity")


def agg_spread(spark, sf_dir):
    return A.agg_spread(_L(spark, sf_dir).orders, ["o_orderpriority"], "o_totalprice")


def agg_conditional_ratio(spark, sf_dir):
    """Per user: clicks / (clicks + views) over the event stream."""
    return A.conditional_ratio(_L(spark, sf_dir).events, "user_id", "event_type", "click", "view")


def agg_having(spark, sf_dir):
    return A.agg_having(_L(spark, sf_dir).orders, ["o_custkey"], 20)


def agg_count_distinct(spark, sf_dir):
    return A.count_distinct(_L(spark, sf_dir).lineitem, ["l_suppkey"], "l_partkey")


def agg_value_counts(spark, sf_dir):
    return A.value_counts(_L(spark, sf_dir).events, "event_type")


def agg_histogram(spark, sf_dir):
    return A.histogram(_L(spark, sf_dir).orders, "o_custkey", "orders")


def agg_collect(spark, sf_dir):
    return A.collect_values(_L(spark, sf_dir).lineitem, ["l_orderkey"], "l_linenumber")


def agg_listagg(spark, sf_dir):
    return A.listagg(_L(spark, sf_dir).nation, ["n_regionkey"], "n_name")


def agg_top_quantile(spark, sf_dir):
    return A.top_quantile(_L(spark, sf_dir).orders.select("o_orderkey", "o_totalprice"), "o_totalprice", 0.9)


def agg_max_unique(spark, sf_dir):
    return A.max_unique(_L(spark, sf_dir).lineitem, "l_quantity")


def agg_word_count(spark, sf_dir):
    return A.word_count(_L(spark, sf_dir).documents, "text")


def agg_ohlc(spark, sf_dir):
    ev = _L(spark, sf_dir).events.withColumn("ts", F.col("ts").cast("timestamp"))
    return A.ohlc(ev, ["user_id"], "ts", "value", tie="event_id")


def agg_named_measures(spark, sf_dir):
    return A.named_measures(_L(spark, sf_dir).lineitem, ["l_returnflag"], {
        "revenue": F.sum(F.col("l_extendedprice") * (1 - F.col("l_discount"))),
        "avg_discount": F.avg("l_discount"), "lines": F.count(F.lit(1))})


def pivot(spark, sf_dir):
    o = _orders(spark, sf_dir)
    return A.pivot(o.withColumn("year", F.year("o_orderdate")), ["year"], "o_orderstatus", ["F", "O", "P"],
                   F.sum("o_totalprice"))


def unpivot(spark, sf_dir):
    return A.unpivot(_L(spark, sf_dir).lineitem.select("l_orderkey", "l_linenumber", "l_discount", "l_tax"),
                     ["l_orderkey", "l_linenumber"], ["l_discount", "l_tax"], "rate_type", "rate")


def unpivot_distinct(spark, sf_dir):
    return A.unpivot_distinct(_L(spark, sf_dir).lineitem, ["l_orderkey"], ["l_returnflag", "l_linestatus"], "flag")


# ------------------------------------------------------------------ windows

def _order_win(spark, sf_dir):
    return _orders(spark, sf_dir).select("o_orderkey", "o_custkey", "o_orderdate", "o_totalprice")


def win_ranking(spark, sf_dir):
    return W.ranking(_order_win(spark, sf_dir), ["o_custkey"], [F.col("o_totalprice").desc()])


def win_ntile(spark, sf_dir):
    return W.ntile_global(_order_win(spark, sf_dir), [F.col("o_totalprice").desc(), F.col("o_orderkey")], 10,
                          "decile")


def win_first_per_key(spark, sf_dir):
    return W.first_per_key(_order_win(spark, sf_dir), ["o_custkey"], "o_orderdate")


def win_latest_per_key(spark, sf_dir):
    return latest_per_key(_order_win(spark, sf_dir), ["o_custkey"],
                          [F.col("o_orderdate").desc(), F.col("o_orderkey").desc()])


def win_nth_per_group(spark, sf_dir):
    return W.nth_per_group(_order_win(spark, sf_dir), ["o_custkey"], "o_totalprice", 2)


def win_lag_lead(spark, sf_dir):
    return W.lag_lead(_order_win(spark, sf_dir), ["o_custkey"], [F.col("o_orderdate"), F.col("o_orderkey")],
                      "o_totalprice")


def win_running_total(spark, sf_dir):
    return W.running_total(_order_win(spark, sf_dir), ["o_custkey"], [F.col("o_orderdate"), F.col("o_orderkey")],
                           "o_totalprice")


def win_prior_total(spark, sf_dir):
    return W.prior_total(_order_win(spark, sf_dir), ["o_custkey"], [F.col("o_orderdate"), F.col("o_orderkey")],
                         "o_totalprice")


def win_moving_avg(spark, sf_dir):
    return W.moving_avg(_order_win(spark, sf_dir), ["o_custkey"], [F.col("o_orderdate"), F.col("o_orderkey")],
                        "o_totalprice", 3)


def win_peer_frame(spark, sf_dir):
    return W.running_total(_order_win(spark, sf_dir), ["o_custkey"], [F.col("o_orderdate")], "o_totalprice",
                           peers=True)


def win_time_range(spark, sf_dir):
    return W.time_range(_order_win(spark, sf_dir), ["o_custkey"], "o_orderdate", "o_totalprice", 30)


def win_group_total(spark, sf_dir):
    return W.group_total(_order_win(spark, sf_dir), ["o_custkey"], "o_totalprice")


def win_streaks(spark, sf_dir):
    """Runs of 3+ consecutive active days per user in the event stream."""
    ev = _L(spark, sf_dir).events.withColumn("ts", F.col("ts").cast("timestamp"))
    return W.streaks(ev, ["user_id"], "ts", 3)


def win_repeated_values(spark, sf_dir):
    ev = _L(spark, sf_dir).events
    return W.repeated_values(ev.select("user_id", "ts", "event_id", "event_type"), ["user_id"],
                             [F.col("ts"), F.col("event_id")], "event_type", 3)


def win_merge_intervals(spark, sf_dir):
    """Per customer, merge each order's [order date, last ship date] service windows."""
    L = _L(spark, sf_dir)
    ship = L.lineitem.groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(F.max("l_shipdate").alias("shipped"))
    o = L.orders.join(ship, "o_orderkey").select(
        "o_custkey", F.to_date("o_orderdate").alias("s"), F.to_date("shipped").alias("e"),
        F.col("o_orderkey").cast("string").alias("order_id")).filter(F.col("e") >= F.col("s"))
    return W.merge_intervals(o, ["o_custkey"], "s", "e", "order_id")


def win_forward_fill(spark, sf_dir):
    ev = _L(spark, sf_dir).events.withColumn("v", F.when(F.col("event_type") == "purchase", F.col("value")))
    return W.forward_fill(ev.select("user_id", "ts", "event_id", "v"), ["user_id"],
                          [F.col("ts"), F.col("event_id")], "v")


def win_every_nth(spark, sf_dir):
    return W.every_nth(_order_win(spark, sf_dir), ["o_custkey"], [F.col("o_orderdate"), F.col("o_orderkey")], 2)


# ------------------------------------------------------------------ sorts and sets

def sort_rows(spark, sf_dir):
    return S.sort_rows(_order_win(spark, sf_dir), [F.col("o_totalprice").desc(), F.col("o_orderkey").asc()])


def sort_within_partitions(spark, sf_dir):
    return S.sort_within_partitions(_order_win(spark, sf_dir), ["o_custkey"], ["o_custkey", "o_orderdate"])


def top_k(spark, sf_dir):
    """The ten customers with the largest order totals."""
    per = _L(spark, sf_dir).orders.groupBy("o_custkey").agg(F.sum("o_totalprice").alias("total"))
    return S.top_k(per, [F.col("total").desc(), F.col("o_custkey")], 10)


def limit_offset(spark, sf_dir):
    return S.limit_offset(_order_win(spark, sf_dir), [F.col("o_orderkey")], 20, 40)


def nth_highest(spark, sf_dir):
    return S.nth_highest(_L(spark, sf_dir).orders, "o_totalprice", 3)


def top_k_members(spark, sf_dir):
    """Customers who bought any of the five best-selling parts of the last full year, in that year."""
    L = _L(spark, sf_dir)
    year = L.orders.agg((F.year(F.max("o_orderdate")) - 1).alias("year")).scalar()
    orders = L.orders.filter(F.year("o_orderdate") == year).select(F.col("o_orderkey").alias("l_orderkey"), "o_custkey")
    sold = L.lineitem.select("l_orderkey", "l_partkey", "l_quantity").join(orders, "l_orderkey")
    return S.top_k_members(sold, "o_custkey", "l_partkey", "l_quantity", 5)


def _nation_bands(spark, sf_dir):
    """Nation and balance in thousands, of all customers and of all suppliers."""
    L = _L(spark, sf_dir)
    return [df.select(F.col(f"{p}_nationkey").alias("nation"), F.floor(F.col(f"{p}_acctbal") / 1000).alias("band"))
            for df, p in ((L.customer, "c"), (L.supplier, "s"))]


def union_all(spark, sf_dir):
    return S.union_all(*_nation_bands(spark, sf_dir))


def union_by_name(spark, sf_dir):
    L = _L(spark, sf_dir)
    return S.union_by_name(L.customer.select(F.col("c_name").alias("name"), F.col("c_acctbal").alias("balance")),
                           L.supplier.select(F.col("s_name").alias("name"), F.col("s_acctbal").alias("balance"),
                                             F.lit("supplier").alias("kind")))


def except_distinct(spark, sf_dir):
    return S.except_distinct(*_nation_bands(spark, sf_dir))


def except_all(spark, sf_dir):
    return S.except_all(*_nation_bands(spark, sf_dir))


def intersect(spark, sf_dir):
    return S.intersect(*_nation_bands(spark, sf_dir))


# ------------------------------------------------------------------ scalar and nested functions

def str_case_trim_pad(spark, sf_dir):
    p = _L(spark, sf_dir).part
    return p.select("p_partkey", F.upper("p_name").alias("upper"), F.lower("p_brand").alias("lower"),
                    F.trim("p_type").alias("trimmed"), F.lpad(F.col("p_partkey").cast("string"), 19, "0").alias("code"),
                    F.length("p_name").alias("name_length"))


def str_concat(spark, sf_dir):
    c = _L(spark, sf_dir).customer
    return c.select("c_custkey", F.concat_ws(" - ", "c_name", "c_mktsegment").alias("label"),
                    F.format_string("C%06d-N%02d", "c_custkey", "c_nationkey").alias("code"))


def str_substring_locate(spark, sf_dir):
    p = _L(spark, sf_dir).part
    return p.select("p_partkey", "p_type", F.substring_index("p_type", " ", 1).alias("first_word"),
                    F.locate(" ", "p_type").alias("first_space"),
                    F.substring("p_brand", 7, 2).alias("brand_no"))


def str_split_columns(spark, sf_dir):
    p = _L(spark, sf_dir).part
    parts = F.split("p_type", " ")
    return p.select("p_partkey", *[F.get(parts, i).alias(f"type_{i}") for i in range(3)])


def str_regex_replace(spark, sf_dir):
    c = _L(spark, sf_dir).customer
    return c.select("c_custkey", F.regexp_extract("c_name", r"(\d+)$", 1).alias("number"),
                    F.regexp_replace("c_name", r"#0*", " ").alias("renamed"),
                    F.replace(F.col("c_mktsegment"), F.lit("HOLD"), F.lit("hold")).alias("segment"))


def str_to_amount(spark, sf_dir):
    """Amount strings in several spellings ($, k, M) back to numbers."""
    o = _L(spark, sf_dir).orders
    text = F.when(F.col("o_totalprice") > 100000, F.format_string("%.1fk", F.col("o_totalprice") / 1000)).otherwise(
        F.format_string("$%,.2f", "o_totalprice"))
    return o.select("o_orderkey", text.alias("as_text")).withColumn("amount", parse_scaled_amount(F.col("as_text")))


def date_parse(spark, sf_dir):
    o = _orders(spark, sf_dir).select("o_orderkey", F.date_format("o_orderdate", "MM/dd/yyyy").alias("txt"))
    return o.withColumn("parsed", dates.parse_date(F.col("txt"), "MM/dd/yyyy"))


def date_parse_multi(spark, sf_dir):
    """Order dates in mixed spellings read back as dates."""
    spellings = ["yyyy-MM-dd", "yyyy/MM/dd", "dd/MMM/yyyy", "MMMM dd, yyyy", "dd MMMM yyyy", "dd MMM yyyy", "dd-MMM-yyyy", "yyyyMMdd"]
    turn = F.pmod("o_orderkey", F.lit(len(spellings)))
    txt = F.coalesce(*(F.when(turn == i, F.date_format("o_orderdate", f)) for i, f in enumerate(spellings)))
    return _orders(spark, sf_dir).select("o_orderkey", txt.alias("txt")).withColumn("parsed", dates.parse_date_multi(F.col("txt")))


def date_format(spark, sf_dir):
    o = _orders(spark, sf_dir)
    return o.select("o_orderkey", dates.render(F.col("o_orderdate"), "MMMM").alias("month_name"),
                    dates.render(F.col("o_orderdate"), "EEEE").alias("day_name"),
                    dates.render(F.col("o_orderdate"), "yyyy-MM").alias("period"))


def date_parts(spark, sf_dir):
    o = _orders(spark, sf_dir)
    return o.select("o_orderkey", *[v.alias(k) for k, v in dates.date_parts(F.col("o_orderdate")).items()])


def date_arithmetic(spark, sf_dir):
    L = _L(spark, sf_dir)
    li = L.lineitem.join(L.orders.select(F.col("o_orderkey").alias("l_orderkey"), "o_orderdate"), "l_orderkey")
    return li.select("l_orderkey", "l_linenumber",
                     dates.days_between(F.to_date("l_shipdate"), F.to_date("o_orderdate")).alias("days_to_ship"),
                     F.round(dates.months_between(F.to_date("l_shipdate"), F.to_date("o_orderdate")), 2).alias("months"),
                     dates.shift(F.to_date("o_orderdate"), days=30).alias("due"))


def date_truncate(spark, sf_dir):
    o = _orders(spark, sf_dir)
    return o.select("o_orderkey", dates.start_of(F.to_date("o_orderdate"), "month").alias("month_start"),
                    dates.start_of(F.to_date("o_orderdate"), "year").alias("year_start"),
                    dates.next_weekday(F.to_date("o_orderdate"), "Mon").alias("next_monday"))


def date_age_tenure(spark, sf_dir):
    """Tenure in whole years of each customer at the last order date of the data."""
    L = _L(spark, sf_dir)
    first = L.orders.groupBy("o_custkey").agg(F.min("o_orderdate").alias("first_order"))
    as_of = L.orders.select(F.max("o_orderdate")).scalar()
    return first.select("o_custkey", dates.age_years(F.to_date("first_order"), F.to_date(as_of)).alias("tenure_years"))


def math_arithmetic(spark, sf_dir):
    li = _L(spark, sf_dir).lineitem
    net = F.col("l_extendedprice") * (1 - F.col("l_discount"))
    return li.select("l_orderkey", "l_linenumber", net.alias("net"), (net * (1 + F.col("l_tax"))).alias("gross"),
                     F.try_divide(F.col("l_extendedprice"), F.col("l_quantity")).alias("unit_price"),
                     F.round(F.try_divide(net - F.col("l_extendedprice") * 0.9, net) * 100, 2).alias("margin_pct"),
                     F.pmod(F.col("l_linenumber"), F.lit(2)).alias("odd_line"))


def math_functions(spark, sf_dir):
    o = _L(spark, sf_dir).orders
    return o.select("o_orderkey", F.round("o_totalprice", -2).alias("rounded"), F.ceil("o_totalprice").alias("ceil"),
                    F.floor("o_totalprice").alias("floor"), F.sqrt("o_totalprice").alias("sqrt"),
                    F.pow("o_totalprice", 2).alias("squared"), F.log10("o_totalprice").alias("log10"))


def hash_row(spark, sf_dir):
    c = _L(spark, sf_dir).customer
    return c.select("c_custkey", nested.hash_row(["c_name", "c_acctbal", "c_mktsegment"]).alias("fingerprint"))


def array_build(spark, sf_dir):
    c = _L(spark, sf_dir).customer
    arr = F.array("c_mktsegment", F.col("c_nationkey").cast("string"))
    return c.select("c_custkey", arr.alias("tags"), F.size(arr).alias("n"), F.get(arr, 0).alias("first"))


def array_to_columns(spark, sf_dir):
    return nested.array_to_columns(_L(spark, sf_dir).part.select("p_partkey", F.split("p_name", " ").alias("w")),
                                   "w", 6, "word_")


def array_higher_order(spark, sf_dir):
    p = _L(spark, sf_dir).part.select("p_partkey", F.split("p_name", " ").alias("w"))
    return p.select("p_partkey", F.filter("w", lambda x: F.length(x) > 5).alias("long_words"),
                    F.transform("w", lambda x: F.upper(x)).alias("upper_words"),
                    F.aggregate("w", F.lit(0), lambda acc, x: acc + F.length(x)).alias("letters"))


def explode_array(spark, sf_dir):
    p = _L(spark, sf_dir).part.select("p_partkey", F.split("p_name", " ").alias("w"))
    return nested.explode_array(p, "w", "word")


def explode_delimited(spark, sf_dir):
    return nested.explode_delimited(_L(spark, sf_dir).part.select("p_partkey", "p_type"), "p_type", " ", "type_word")


def explode_outer_positional(spark, sf_dir):
    c = _L(spark, sf_dir).customer.select(
        "c_custkey", F.when(F.col("c_acctbal") > 0, F.split("c_name", "#")).alias("parts"))
    return nested.explode_array(c, "parts", "part", outer=True, positions=True)


def explode_sequence(spark, sf_dir):
    li = _L(spark, sf_dir).lineitem.select("l_orderkey", "l_linenumber", F.col("l_quantity").cast("int").alias("n"))
    return nested.explode_sequence(li, n_col="n", name="unit")


def _props(spark, sf_dir):
    ev = _L(spark, sf_dir).events
    return ev.select("event_id", "props", F.from_json("props", T.MapType(T.StringType(), T.StringType())).alias("m"))


def map_to_columns(spark, sf_dir):
    return nested.map_to_columns(_props(spark, sf_dir), "m", ["k", "missing_key"]).drop("m")


def map_to_rows(spark, sf_dir):
    return nested.map_to_rows(_props(spark, sf_dir).drop("props"), "m").drop("m")


def struct_flatten(spark, sf_dir):
    c = _L(spark, sf_dir).customer.select(
        "c_custkey", F.struct("c_name", F.struct("c_nationkey", "c_mktsegment").alias("where")).alias("details"))
    return nested.struct_flatten(c)


def nested_array_extract(spark, sf_dir):
    """Fields of the first element of each order's array of line structs."""
    li = _L(spark, sf_dir).lineitem.groupBy("l_orderkey").agg(
        F.array_sort(F.collect_list(F.struct("l_linenumber", "l_partkey", "l_quantity"))).alias("lines"))
    return li.select("l_orderkey", nested.nested_array_extract(F.col("lines"), "l_partkey").alias("first_part"))


def json_keys(spark, sf_dir):
    return nested.json_keys(_L(spark, sf_dir).events.select("event_id", "props"), "props")


# ------------------------------------------------------------------ functions callable from SQL

def udf_python(spark, sf_dir):
    """Vectorized Python conversion of line quantities (taken as miles) to kilometres."""
    return _L(spark, sf_dir).lineitem.select("l_orderkey", "l_linenumber", miles_to_km("l_quantity").alias("km"))


def udf_registered(spark, sf_dir):
    register_python_udfs(spark)
    return spark.sql("SELECT c_custkey, tidy_name(c_name) AS name FROM {customer}",
                     customer=_L(spark, sf_dir).customer)


def udf_sql_scalar(spark, sf_dir):
    register_sql_functions(spark)
    return spark.sql("SELECT o_orderkey, o_totalprice, tax(o_totalprice) AS tax FROM {orders}",
                     orders=_L(spark, sf_dir).orders)


# ------------------------------------------------------------------ cleaning

def project(spark, sf_dir):
    c = _L(spark, sf_dir).customer
    return C.project(c, ["c_custkey", "c_name", "c_acctbal"], add={"source": F.lit("landing"),
                                                                  "balance_k": F.col("c_acctbal") / 1000})


def normalize_column_names(spark, sf_dir):
    c = _L(spark, sf_dir).customer.toDF("Cust Key", "Customer Name", "Nation-Key", "Acct Bal", "Mkt Segment")
    return C.normalize_column_names(c, "lower")


def conform_schema(spark, sf_dir):
    schema = T.StructType([T.StructField("c_custkey", T.LongType()), T.StructField("c_name", T.StringType()),
                           T.StructField("c_phone", T.StringType()), T.StructField("c_acctbal", T.DoubleType())])
    return C.conform_schema(_L(spark, sf_dir).customer, schema)


def cast_columns(spark, sf_dir):
    p = _L(spark, sf_dir).part.select("p_partkey", F.substring("p_brand", 7, 2).alias("brand_no"), "p_type")
    return C.cast_columns(p, {"brand_no": "int", "p_type": "int"}, safe=True)


def filter_predicates(spark, sf_dir):
    o = _L(spark, sf_dir).orders
    return C.filter_predicates(o, ((F.col("o_totalprice") > 100000) & (F.col("o_orderstatus") != "F"))
                               | (F.pmod("o_orderkey", F.lit(97)) == 0))


def filter_in_between(spark, sf_dir):
    return C.filter_in_between(_L(spark, sf_dir).lineitem, "l_quantity", bounds=(10, 20))


def filter_null_aware(spark, sf_dir):
    ev = _L(spark, sf_dir).events
    return C.filter_null_aware(ev, "event_type", "view")


def filter_patterns(spark, sf_dir):
    return C.filter_patterns(_L(spark, sf_dir).part, "p_type", prefix="STANDARD", regex=r"(BRASS|TIN)$")


def case_when(spark, sf_dir):
    o = _L(spark, sf_dir).orders
    band = C.case_when([(F.col("o_totalprice") < 50000, "small"), (F.col("o_totalprice") < 200000, "medium")], "large")
    return o.select("o_orderkey", "o_totalprice", band.alias("band"))


def replace_values(spark, sf_dir):
    return C.replace_values(_L(spark, sf_dir).orders.select("o_orderkey", "o_orderstatus"), {"F": "O", "O": "F"},
                            ["o_orderstatus"])


def fill_nulls(spark, sf_dir):
    ev = _L(spark, sf_dir).events
    return C.fill_nulls(ev, {"event_type": "unknown", "value": 0.0})


def drop_nulls(spark, sf_dir):
    return C.drop_nulls(_L(spark, sf_dir).events, "any", ["value", "props"])


def split_incomplete_rows(spark, sf_dir):
    complete, incomplete = C.split_incomplete_rows(_L(spark, sf_dir).events)
    return incomplete


def clean_strings(spark, sf_dir):
    return C.clean_strings(_L(spark, sf_dir).departments, ["Name"])


def strip_characters(spark, sf_dir):
    return C.strip_characters(_L(spark, sf_dir).customer.select("c_custkey", "c_name"), ["c_name"])


def dedup_rows(spark, sf_dir):
    return C.dedup_rows(_L(spark, sf_dir).lineitem.select("l_orderkey", "l_returnflag"), ["l_orderkey",
                                                                                          "l_returnflag"])


def sample_rows(spark, sf_dir):
    return C.sample_rows(_L(spark, sf_dir).orders, 0.05, 7, key="o_orderkey")


def sql_parameterized(spark, sf_dir):
    return C.sql_parameterized(spark, "SELECT o_orderkey, o_totalprice FROM {o} WHERE o_totalprice > :floor",
                               {"o": _L(spark, sf_dir).orders}, {"floor": 250000})


# ------------------------------------------------------------------ files

def convert_format(spark, sf_dir):
    """Orders converted Parquet -> CSV -> ORC and read back."""
    root = work_path(spark, "convert_format")
    io.convert_format(spark, f"{sf_dir}/orders.parquet", "parquet", f"{root}/csv", "csv")
    return io.convert_format(spark, f"{root}/csv", "csv", f"{root}/orc", "orc")


def sink_partitioned(spark, sf_dir):
    root = work_path(spark, "sink_partitioned")
    io.sink_partitioned(_L(spark, sf_dir).lineitem, root, ["l_returnflag", "l_linestatus"])
    return spark.read.parquet(root)


def sink_dynamic_overwrite(spark, sf_dir):
    """Rewrite only the 'R' return-flag partition; the others stay."""
    root = work_path(spark, "sink_dynamic")
    li = _L(spark, sf_dir).lineitem
    io.sink_partitioned(li, root, ["l_returnflag"])
    io.sink_dynamic_overwrite(li.filter("l_returnflag = 'R'").withColumn("l_tax", F.lit(0.0)), root,
                              ["l_returnflag"])
    return spark.read.parquet(root)


def sink_csv_compressed(spark, sf_dir):
    root = work_path(spark, "sink_csv") + "/out"
    io.sink_csv_compressed(_L(spark, sf_dir).customer, root, sep="|")
    return spark.read.options(**io.EXACT_CSV, header=True, sep="|").csv(root)


def scan_file_inventory(spark, sf_dir):
    return io.scan_file_inventory(spark, sf_dir, "*.parquet", 0).select(
        F.regexp_extract("path", r"([^/]+)$", 1).alias("file"), "length")


def scan_file_lineage(spark, sf_dir):
    return io.scan_file_lineage(spark.read.parquet(f"{sf_dir}/supplier.parquet", f"{sf_dir}/nation.parquet"
                                                   ).select(F.lit(1).alias("one")))


def scan_path_sql(spark, sf_dir):
    return io.scan_path_sql(spark, "parquet", f"{sf_dir}/orders.parquet", "o_orderstatus = 'F'")


def scan_text(spark, sf_dir):
    """Documents written as text files and read back one row per line."""
    root = work_path(spark, "scan_text") + "/docs"
    _L(spark, sf_dir).documents.select("text").write.text(root)
    return io.scan_text(spark, root)


def accounts_from_customers(spark, sf_dir):
    """An account for each customer: its number from the key, its kind from the market segment, its limit from the balance."""
    c = _L(spark, sf_dir).customer
    kind = F.when(F.col("c_mktsegment").isin("BUILDING", "MACHINERY"), "credit").otherwise("checking")
    return c.select(F.format_string("ACC%010d", "c_custkey").alias("account_id"), "c_custkey", kind.alias("kind"),
                    F.greatest(F.round(F.col("c_acctbal") * 2, -2), F.lit(500.0)).alias("credit_limit"))


# ------------------------------------------------------------------ small flows

def fact_sales(spark, sf_dir):
    """Sales fact from line items, orders, customers and suppliers with a dense key."""
    L = _L(spark, sf_dir)
    f = (L.lineitem.join(L.orders, F.col("l_orderkey") == F.col("o_orderkey"))
         .join(L.customer, F.col("o_custkey") == F.col("c_custkey"))
         .join(L.supplier, F.col("l_suppkey") == F.col("s_suppkey"))
         .select("l_orderkey", "l_linenumber", "l_partkey", "c_custkey", "s_suppkey", "o_orderdate",
                 (F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("revenue")))
    return dense_number(f, ["l_orderkey", "l_linenumber", "l_partkey", "s_suppkey"], "sales_key")


def curate_events(spark, sf_dir):
    """Typed events with cleaned text, the latest row per event id, written by day with
    dynamic partition overwrite and read back."""
    ev = _L(spark, sf_dir).events
    typed = ev.select(F.col("event_id").cast("long"), F.col("ts").cast("timestamp").alias("ts"),
                      F.col("user_id").cast("long"), F.nullif(F.lower(F.trim("event_type")), F.lit("")).alias(
                          "event_type"), F.col("value").cast("double"), "props")
    latest = latest_per_key(typed, ["event_id"], [F.col("ts").desc_nulls_last(), F.col("value").desc_nulls_last(),
                                                  F.col("props").desc_nulls_last()])
    root = work_path(spark, "curate_events")
    io.sink_dynamic_overwrite(latest.withColumn("day", F.to_date("ts")), root, ["day"])
    return spark.read.parquet(root)


def business_kpis(spark, sf_dir):
    """Order KPIs by priority above a price threshold: orders, revenue, average and share."""
    o = _L(spark, sf_dir).orders.filter(F.col("o_totalprice") > 1000)
    return o.groupBy("o_orderpriority").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("o_totalprice").alias("revenue"),
        F.avg("o_totalprice").alias("avg_order"),
        F.try_divide(F.count_if(F.col("o_orderstatus") == "F"), F.count(F.lit(1))).alias("fulfilled_share"))


def monthly_retention(spark, sf_dir):
    """Share of one month's ordering customers who order again the next month."""
    o = _orders(spark, sf_dir)
    return A.monthly_retention(o, "o_custkey", "o_orderdate")


def trip_fares_by_zone(spark, sf_dir):
    """Distance in km and total per zone, with line items standing in for trips (quantity as
    miles, extended price as fare, ship mode region of the supplier's nation as zone)."""
    L = _L(spark, sf_dir)
    zones = L.supplier.join(L.nation, F.col("s_nationkey") == F.col("n_nationkey")).select(
        F.col("s_suppkey").alias("l_suppkey"), F.col("n_name").alias("zone"))
    trips = L.lineitem.join(zones, "l_suppkey").withColumn(
        "km", F.col("l_quantity") * F.lit(1.60934))
    return trips.groupBy("zone").agg(F.round(F.sum("km"), 2).alias("km"),
                                     F.round(F.sum("l_extendedprice"), 2).alias("fare"))


# ------------------------------------------------------------------ quality checks on the claims tables

def dq_nulls(spark, sf_dir):
    from tidewater.operators.quality import dq_nulls as check

    return check(_L(spark, sf_dir).claims, ["ClaimID", "PatientID", "ProviderID", "ServiceDate", "ClaimAmount"])


def dq_duplicates(spark, sf_dir):
    from tidewater.operators.quality import dq_duplicates as check

    return check(_L(spark, sf_dir).claims, ["ClaimID", "ModifiedDate"])


def dq_ranges(spark, sf_dir):
    from tidewater.operators.quality import dq_ranges as check

    return check(_L(spark, sf_dir).claims, {"ClaimAmount": (0, 1_000_000), "PaidAmount": (0, 1_000_000)})


def dq_orphans(spark, sf_dir):
    from tidewater.operators.quality import dq_orphans as check

    L = _L(spark, sf_dir)
    return check(L.billing_txns, L.claims, "ClaimID", "ClaimID")


def dq_suite(spark, sf_dir):
    from tidewater.operators.quality import dq_suite as check

    return check(_L(spark, sf_dir).billing_txns, {"null": ["TransactionID", "PaidDate", "ClaimID"],
                                                  "duplicate": ["TransactionID"],
                                                  "range": {"Amount": (0, 100_000), "PaidAmount": (0, 100_000)}})


def dq_schema(spark, sf_dir):
    from tidewater.operators.quality import dq_schema as check
    from tidewater.plans.warehouse import CLAIM_COLUMNS

    return check(_L(spark, sf_dir).claims, CLAIM_COLUMNS[:-1] + ["ReferralID", "ModifiedDate"])


def dq_date_order(spark, sf_dir):
    from tidewater.operators.quality import dq_date_order as check

    b = _L(spark, sf_dir).billing_txns.filter(F.col("PaidDate").isNotNull())
    return check(b.select("TransactionID", "ServiceDate", "PaidDate"), "ServiceDate", "PaidDate")


def dq_identifiers(spark, sf_dir):
    from tidewater.operators.quality import dq_identifiers as check

    return check(_L(spark, sf_dir).providers, "ProviderID", PROVIDER_ID_PATTERN)


def identifier_summary(spark, sf_dir):
    """How many provider ids are missing, repeated, valid and invalid."""
    from tidewater.operators.quality import identifier_summary as summary

    return summary(_L(spark, sf_dir).providers, "ProviderID", PROVIDER_ID_PATTERN)


def dq_contacts(spark, sf_dir):
    from tidewater.operators.quality import dq_contacts as check

    return check(_L(spark, sf_dir).patients.select("PatientID", "PhoneNumber"), phone="PhoneNumber")


def dq_skew(spark, sf_dir):
    from tidewater.operators.quality import dq_skew as check

    return check(_L(spark, sf_dir).claims, "ProviderID", 3.0)


def dq_reconcile_counts(spark, sf_dir):
    from tidewater.operators.quality import dq_reconcile_counts as check

    L = _L(spark, sf_dir)
    return check({n: L.table(n) for n in ("claims", "patients", "encounters", "billing_txns", "bank_txns")},
                 "table", "row_count")


def dq_log_errors(spark, sf_dir):
    """Claim file lines flagged by the text NULL (a data-entry error marker)."""
    from tidewater.operators.quality import dq_log_errors as check

    return check(_L(spark, sf_dir).claim_files, "NULL", "line")


# ------------------------------------------------------------------ file formats and sinks

def _round_trip_dir(spark, name):
    return work_path(spark, name) + "/data"


def scan_csv(spark, sf_dir):
    """Customers written as CSV with a header and read back with inferred types."""
    d = _round_trip_dir(spark, "scan_csv")
    _L(spark, sf_dir).customer.write.option("header", True).csv(d)
    return io.scan_csv(spark, d)


def scan_csv_schema(spark, sf_dir):
    c = _L(spark, sf_dir).customer
    d = _round_trip_dir(spark, "scan_csv_schema")
    c.write.option("header", True).option("sep", ";").csv(d)
    return io.scan_csv_schema(spark, d, c.schema, delimiter=";")


def scan_csv_options(spark, sf_dir):
    o = _L(spark, sf_dir).orders.select("o_orderkey", F.date_format("o_orderdate", "dd/MM/yyyy").alias("d"),
                                        F.when(F.col("o_orderstatus") != "P", F.col("o_orderstatus")).alias("s"))
    d = _round_trip_dir(spark, "scan_csv_options")
    o.write.option("nullValue", "NA").csv(d)
    schema = "o_orderkey BIGINT, d DATE, s STRING"
    return io.scan_csv_options(spark, d, schema, nullValue="NA", dateFormat="dd/MM/yyyy")


def scan_csv_multichar(spark, sf_dir):
    c = _L(spark, sf_dir).customer
    d = _round_trip_dir(spark, "scan_csv_multichar")
    c.write.option("header", True).option("sep", "||").csv(d)
    return io.scan_csv_multichar(spark, d, "||", c.schema)


def scan_mixed_delimiters(spark, sf_dir):
    c = _L(spark, sf_dir).customer.select(F.concat_ws("", F.col("c_custkey").cast("string"), F.lit(","), "c_name",
                                                      F.lit(";"), "c_mktsegment", F.lit("|"),
                                                      F.col("c_nationkey").cast("string")).alias("value"))
    d = _round_trip_dir(spark, "scan_mixed")
    c.write.text(d)
    return io.scan_mixed_delimiters(spark, d, ["custkey", "name", "segment", "nation"])


def scan_text_table(spark, sf_dir):
    n = _L(spark, sf_dir).nation
    lines = n.select(F.concat_ws("|", F.col("n_nationkey").cast("string"), "n_name",
                                 F.col("n_regionkey").cast("string")).alias("value"))
    header = spark.range(1).select(F.lit("nation key|nation name|region key").alias("value"))
    d = _round_trip_dir(spark, "scan_text_table")
    header.union(lines).coalesce(1).write.text(d)
    return io.scan_text_table(spark, d, "|")


def scan_fixed_width(spark, sf_dir):
    c = _L(spark, sf_dir).customer.select(F.concat(F.lpad(F.col("c_custkey").cast("string"), 19, "0"),
                                                   F.rpad("c_name", 20, " "), F.rpad("c_mktsegment", 10, " ")
                                                   ).alias("value"))
    d = _round_trip_dir(spark, "scan_fixed_width")
    c.write.text(d)
    return io.scan_fixed_width(spark, d, [19, 20, 10], ["custkey", "name", "segment"])


def scan_parse_modes(spark, sf_dir):
    """Landed claim lines, each read by the columns its own file's header names; malformed rows dropped."""
    lines = data_lines(with_headers(_L(spark, sf_dir).claim_files)).select(F.trim("header").alias("header"), "line")
    lines = lines.withColumn("layout", F.md5("header"))
    d = _round_trip_dir(spark, "scan_parse_modes")
    lines.select("layout", "line").write.partitionBy("layout").text(d)
    rows = spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType())
                                                   for c in CLAIM_FILE_COLUMNS + OPTIONAL_COLUMNS]))
    for layout in lines.select("layout", "header").distinct().collect():  # a handful of file layouts
        schema = T.StructType([T.StructField(c, T.StringType()) for c in layout["header"].split(",")])
        rows = rows.unionByName(io.scan_parse_modes(
            spark, f"{d}/layout={layout['layout']}", schema, "DROPMALFORMED", columnPruning="false"), True)
    return rows


def scan_quarantine(spark, sf_dir):
    """Landed claim lines that break a rule of the claim layout, with their file and line number."""
    return ingest_claim_lines(_L(spark, sf_dir).claim_files)[1]


def _table_name(path):
    return path.rsplit("/", 1)[1].replace("-", "_")


def sink_table(spark, sf_dir):
    """Billing transactions published by name, with procedure codes as text.

    The name first holds a managed table with other columns, which the publication replaces as a whole. The same rows
    are also published at a location of their own, where they outlast the name.
    """
    billing = _L(spark, sf_dir).billing_txns
    published = billing.withColumn("ProcedureCode", F.col("ProcedureCode").cast("string"))
    name, location = _table_name(work_path(spark, "billing")), work_path(spark, "billing_at_location")
    io.sink_table(billing.groupBy("VisitType").count(), name)
    io.sink_table(published, name)
    io.sink_table(published, _table_name(location), location)
    return spark.table(name)


def sink_bucketed(spark, sf_dir, buckets=32):
    """Claims divided by year and bucketed by patient, so that joins and lookups by patient need no shuffle."""
    path = work_path(spark, "claims_by_patient")
    claims = _L(spark, sf_dir).claims.withColumn("claim_year", F.year("ClaimDate"))
    io.sink_bucketed(claims, _table_name(path), buckets, ["PatientID"], path, ["claim_year"])
    return spark.table(_table_name(path))


def scan_json(spark, sf_dir):
    d = _round_trip_dir(spark, "scan_json")
    o = _L(spark, sf_dir).orders
    o.write.json(d)
    return io.scan_json(spark, d, o.schema)


def scan_json_multiline(spark, sf_dir):
    """Nested documents (customer with an address struct) as pretty JSON and back."""
    c = _L(spark, sf_dir).customer.select("c_custkey", F.struct("c_name", F.struct(
        "c_nationkey", "c_mktsegment").alias("where")).alias("details"))
    d = _round_trip_dir(spark, "scan_json_multiline")
    c.select(F.to_json(F.struct("*"), {"pretty": "true"}).alias("value")).write.text(d)
    return io.scan_json_multiline(spark, d, c.schema)


def scan_parquet(spark, sf_dir):
    return io.scan_parquet(spark, f"{sf_dir}/lineitem.parquet")


def scan_orc(spark, sf_dir):
    d = _round_trip_dir(spark, "scan_orc")
    _L(spark, sf_dir).part.write.orc(d)
    return io.scan_orc(spark, d)


def scan_xml(spark, sf_dir):
    d = _round_trip_dir(spark, "scan_xml")
    s = _L(spark, sf_dir).supplier
    s.write.format("xml").option("rowTag", "supplier").option("rootTag", "suppliers").save(d)
    return io.scan_xml(spark, d, "supplier", s.schema)


def scan_table(spark, sf_dir):
    return io.scan_table(spark, f"{sf_dir}/region.parquet")


def scan_many_files(spark, sf_dir):
    """Every landing file whose name starts with 'claim', read together as one table
    of row counts per source file."""
    df = io.scan_many_files(spark, sf_dir, "parquet", glob="claim*.parquet", schema="ClaimID STRING")
    return io.scan_file_lineage(df).groupBy("source_file").count()


def ingest_api_payloads(spark, sf_dir):
    """Registry responses as typed rows, one per result element."""
    from tidewater.plans.registry import REGISTRY_BODY

    p = _L(spark, sf_dir).registry_payloads.filter(F.col("http_status") == 200).select("request_id", "body")
    return io.ingest_api_payloads(p, "body", REGISTRY_BODY, "results").select(
        "request_id", "number", "enumeration_type", F.col("basic.last_name").alias("last_name"))


def ingest_from_config(spark, sf_dir):
    """Every configured source loaded into bronze, with its row count."""
    root = _round_trip_dir(spark, "ingest_from_config")
    names = ["departments", "providers", "procedure_codes", "icd_codes", "registry_payloads", "loans", "customer"]
    loaded = io.ingest_from_config(spark, [{"name": n, "path": f"{sf_dir}/{n}.parquet", "format": "parquet"} for n in names], root)
    counts = [spark.read.parquet(path).agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count")) for name, path in loaded.items()]
    return reduce(DataFrame.union, counts)


def sink_save_modes(spark, sf_dir):
    """Append twice, ignore once: the target holds the rows twice."""
    d = _round_trip_dir(spark, "sink_save_modes") + "/t"
    n = _L(spark, sf_dir).nation
    io.sink_save_modes(n, d, "errorifexists")
    io.sink_save_modes(n, d, "append")
    io.sink_save_modes(n, d, "ignore")
    return spark.read.parquet(d)


def sink_file_count(spark, sf_dir):
    d = _round_trip_dir(spark, "sink_file_count") + "/t"
    io.sink_file_count(_L(spark, sf_dir).lineitem, d, ["l_linestatus"])
    return spark.read.parquet(d)


def compact_files(spark, sf_dir):
    from tidewater.plans.tables import compact_files as compact

    li = _L(spark, sf_dir).lineitem.withColumn("ship_year", F.year("l_shipdate"))
    return compact(spark, li, _round_trip_dir(spark, "compact_lineitem") + "/t", "ship_year", 20)


def agg_standings(spark, sf_dir):
    """Nations as teams: each order is a match between the customer's and the supplier's
    nation of its first line, scored by line count."""
    L = _L(spark, sf_dir)
    line = F.struct("l_linenumber", "l_suppkey", "l_quantity")
    first = L.lineitem.groupBy("l_orderkey").agg(F.min(line).alias("line")).select("l_orderkey", "line.l_suppkey", "line.l_quantity")
    m = (first.join(L.orders.select(F.col("o_orderkey").alias("l_orderkey"), "o_custkey"), "l_orderkey")
         .join(L.customer.select(F.col("c_custkey").alias("o_custkey"), F.col("c_nationkey").alias("home")), "o_custkey")
         .join(L.supplier.select(F.col("s_suppkey").alias("l_suppkey"), F.col("s_nationkey").alias("away")), "l_suppkey")
         .select("home", "away", F.pmod("l_orderkey", F.lit(5)).alias("hs"), F.pmod("l_quantity", F.lit(5)).alias("as")))
    return A.agg_standings(m, "home", "away", "hs", "as")


def stream_running_ohlc(spark, sf_dir):
    """Per user and day, running open, high, low, close and count of event values over the
    event table landed as files and read as a stream, in whatever order the files land."""
    from tidewater.streaming import jobs

    root = work_path(spark, "stream_running_ohlc")
    ev = _L(spark, sf_dir).events.withColumn("ts", F.col("ts").cast("timestamp")).filter(F.col("value").isNotNull())
    ev.write.parquet(f"{root}/landing")
    stream = spark.readStream.schema(ev.schema).option("maxFilesPerTrigger", 4).parquet(f"{root}/landing")
    return jobs.stream_time_windows(spark, stream, ["user_id"], "ts", "value", root, "event_id").drop("total")
