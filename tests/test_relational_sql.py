"""Relational building-block queries against DuckDB statements of their results."""

import pytest

from tests.compare import assert_same, duck
from tidewater.plans import relational, relational_sql

NAMES = sorted(n[:-4].lower() for n in dir(relational_sql) if n.endswith("_SQL") and n != "FACT_SALES_COUNT_SQL")


@pytest.mark.parametrize("name", NAMES)
def test_relational_matches_sql(spark, sf_small, name):
    assert_same(getattr(relational, name)(spark, sf_small), duck(sf_small),
                getattr(relational_sql, name.upper() + "_SQL"))


def test_fact_sales_keys_are_dense(spark, sf_small):
    out = relational.fact_sales(spark, sf_small)
    n = duck(sf_small).execute(relational_sql.FACT_SALES_COUNT_SQL).fetchone()[0]
    keys = sorted(r.sales_key for r in out.select("sales_key").collect())
    assert keys == list(range(1, n + 1))
