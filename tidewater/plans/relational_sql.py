"""Reference SQL (DuckDB) for the relational building-block queries over the order,
customer, part, supplier, nation and event tables. Used by the tests only."""

JOIN_INNER_SQL = """
SELECT o.o_custkey, o.o_orderkey, o.o_totalprice, c.c_name, c.c_mktsegment
FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey
"""

JOIN_LEFT_SQL = """
SELECT c.c_custkey, c.c_name, p.orders,
       CASE WHEN p.orders IS NULL THEN 'no orders' ELSE 'active' END AS status
FROM customer c LEFT JOIN (SELECT o_custkey, count(*) AS orders FROM orders GROUP BY 1) p
  ON c.c_custkey = p.o_custkey
"""

JOIN_RIGHT_SQL = """
SELECT n.n_nationkey AS s_nationkey, s.s_suppkey, n.n_name
FROM supplier s RIGHT JOIN nation n ON s.s_nationkey = n.n_nationkey
"""

JOIN_FULL_SQL = """
SELECT coalesce(c.nation, s.nation) AS nation, c.customers, s.suppliers
FROM (SELECT c_nationkey AS nation, count(*) AS customers FROM customer GROUP BY 1) c
FULL JOIN (SELECT s_nationkey AS nation, count(*) AS suppliers FROM supplier GROUP BY 1) s ON c.nation = s.nation
"""

JOIN_SEMI_SQL = """
SELECT * FROM orders o WHERE EXISTS (SELECT 1 FROM lineitem l WHERE l.l_orderkey = o.o_orderkey
                                     AND l.l_returnflag = 'R')
"""

JOIN_ANTI_SQL = """
SELECT * FROM customer c WHERE NOT EXISTS (SELECT 1 FROM orders o WHERE o.o_custkey = c.c_custkey)
"""

SUBQUERY_SCALAR_SQL = """
SELECT c_custkey, c_nationkey, c_acctbal FROM customer c
WHERE c_acctbal > (SELECT avg(c2.c_acctbal) FROM customer c2 WHERE c2.c_nationkey = c.c_nationkey)
"""

AGG_METRICS_SQL = """
SELECT l_returnflag, l_linestatus, count(*) AS count, sum(l_quantity) AS sum, avg(l_quantity) AS mean
FROM lineitem GROUP BY 1, 2
"""

AGG_SPREAD_SQL = """
SELECT o_orderpriority, avg(o_totalprice) AS mean, min(o_totalprice) AS min, max(o_totalprice) AS max,
       count(o_totalprice) AS count, stddev_samp(o_totalprice) AS stddev
FROM orders GROUP BY 1
"""

AGG_CONDITIONAL_RATIO_SQL = """
SELECT user_id, round(CASE WHEN count(*) FILTER (WHERE event_type IN ('click', 'view')) = 0 THEN NULL
  ELSE count(*) FILTER (WHERE event_type = 'click') / count(*) FILTER (WHERE event_type IN ('click', 'view')) END, 2)
  AS ctr
FROM events GROUP BY 1
"""

AGG_HAVING_SQL = "SELECT o_custkey, count(*) AS count FROM orders GROUP BY 1 HAVING count(*) >= 20"

AGG_COUNT_DISTINCT_SQL = """
SELECT l_suppkey, count(DISTINCT l_partkey) AS distinct_l_partkey FROM lineitem GROUP BY 1
"""

AGG_HISTOGRAM_SQL = """
SELECT orders, count(*) AS entities FROM (SELECT o_custkey, count(*) AS orders FROM orders GROUP BY 1) GROUP BY 1
"""

AGG_LISTAGG_SQL = """
SELECT n_regionkey, string_agg(n_name, ',' ORDER BY n_name) AS n_name_list FROM nation GROUP BY 1
"""

AGG_MAX_UNIQUE_SQL = """
SELECT max(l_quantity) AS max_unique_l_quantity
FROM (SELECT l_quantity FROM lineitem GROUP BY 1 HAVING count(*) = 1)
"""

PIVOT_SQL = """
SELECT CAST(year(o_orderdate) AS INTEGER) AS year,
  sum(o_totalprice) FILTER (WHERE o_orderstatus = 'F') AS F,
  sum(o_totalprice) FILTER (WHERE o_orderstatus = 'O') AS O,
  sum(o_totalprice) FILTER (WHERE o_orderstatus = 'P') AS P
FROM orders GROUP BY 1
"""

UNPIVOT_SQL = """
SELECT l_orderkey, l_linenumber, 'l_discount' AS rate_type, l_discount AS rate FROM lineitem
UNION ALL SELECT l_orderkey, l_linenumber, 'l_tax', l_tax FROM lineitem
"""

WIN_NTILE_SQL = """
SELECT o_orderkey, o_custkey, o_orderdate, o_totalprice,
  CAST(ntile(10) OVER (ORDER BY o_totalprice DESC, o_orderkey) AS INTEGER) AS decile
FROM orders
"""

WIN_FIRST_PER_KEY_SQL = """
SELECT o_orderkey, o_custkey, o_orderdate, o_totalprice FROM (
  SELECT *, min(o_orderdate) OVER (PARTITION BY o_custkey) AS m FROM orders) WHERE o_orderdate = m
"""

WIN_RUNNING_TOTAL_SQL = """
SELECT o_orderkey, o_custkey, o_orderdate, o_totalprice,
  sum(o_totalprice) OVER (PARTITION BY o_custkey ORDER BY o_orderdate NULLS FIRST, o_orderkey NULLS FIRST
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_o_totalprice
FROM orders
"""

WIN_PEER_FRAME_SQL = """
SELECT o_orderkey, o_custkey, o_orderdate, o_totalprice,
  sum(o_totalprice) OVER (PARTITION BY o_custkey ORDER BY o_orderdate NULLS FIRST
                          RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_o_totalprice
FROM orders
"""

WIN_GROUP_TOTAL_SQL = """
SELECT o_orderkey, o_custkey, o_orderdate, o_totalprice,
  sum(o_totalprice) OVER (PARTITION BY o_custkey) AS group_total_o_totalprice
FROM orders
"""

EXCEPT_ALL_SQL = """
SELECT c_nationkey AS nation, floor(c_acctbal / 1000) AS band FROM customer
EXCEPT ALL SELECT s_nationkey, floor(s_acctbal / 1000) FROM supplier
"""

INTERSECT_SQL = """
SELECT c_nationkey AS nation, floor(c_acctbal / 1000) AS band FROM customer
INTERSECT SELECT s_nationkey, floor(s_acctbal / 1000) FROM supplier
"""

TOP_K_SQL = """
SELECT o_custkey, sum(o_totalprice) AS total FROM orders GROUP BY 1 ORDER BY total DESC, o_custkey LIMIT 10
"""

NTH_HIGHEST_SQL = """
SELECT o_totalprice AS nth_highest_o_totalprice FROM (SELECT DISTINCT o_totalprice FROM orders
  WHERE o_totalprice IS NOT NULL ORDER BY o_totalprice DESC LIMIT 3) ORDER BY o_totalprice LIMIT 1
"""

FACT_SALES_COUNT_SQL = """
SELECT count(*) FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
JOIN customer c ON o.o_custkey = c.c_custkey JOIN supplier s ON l.l_suppkey = s.s_suppkey
"""
