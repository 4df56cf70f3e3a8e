"""The whole warehouse load agrees with its single steps, and failed rules stop it before the facts."""

import pytest

from tidewater.operators.quality import RuleFailure
from tidewater.plans import registry, reports, warehouse, warehouse_load
from tidewater.plans.history import path_exists
from tidewater.plans.landing import Landing
from tidewater.session import work_path


def test_counts_agree_with_the_single_steps(spark, sf_small):
    rows = {(r.layer, r.table_name): r.row_count for r in warehouse_load.warehouse_load_query(spark, sf_small).collect()}
    assert len(rows) == 17
    for fact, bronze in (("fact_claims", "claims"), ("fact_encounters", "encounters"), ("fact_billing", "transactions")):
        assert rows["silver", fact] == rows["bronze", bronze]
    assert rows["silver", "dim_patients"] == rows["bronze", "patients"] + 1
    steps = {("silver", "dim_registry"): registry.dim_registry_query, ("silver", "dim_procedures"): warehouse.dim_procedures_query,
             ("bronze", "claims"): warehouse.claims_bronze_upsert_query}
    steps |= {("gold", name): getattr(reports, f"{name}_query") for _, name in rows if _ == "gold"}
    assert {k: rows[k] for k in steps} == {k: q(spark, sf_small).count() for k, q in steps.items()}


def test_a_failed_rule_stops_the_load(spark, sf_small):
    root = work_path(spark, "stopped")
    with pytest.raises(RuleFailure):
        warehouse_load.load_warehouse(Landing(spark, sf_small), root)
    assert path_exists(spark, f"{root}/rule_results") and not path_exists(spark, f"{root}/silver/fact_claims")
