"""Physical plans of the jobs: no cartesian products and no Python evaluation."""

import pytest

from tidewater.plans import banking, claim_files, history, layered, patients, registry, reports, tables, warehouse

JOBS = {
    "txn_anomalies": banking.txn_anomalies_query, "txn_fill_location": banking.txn_fill_location_query,
    "account_spend_deciles": banking.account_spend_deciles_query, "fact_claims": warehouse.fact_claims_query,
    "claims_bronze_upsert": warehouse.claims_bronze_upsert_query, "claims_validation": reports.claims_validation_query,
    "claims_with_providers": reports.claims_with_providers_query, "provider_top_procedures":
    reports.provider_top_procedures_query, "claims_profile": reports.claims_profile_query,
    "patient_ssn_check": patients.patient_ssn_check_query, "patients_scd2": patients.patients_scd2_query,
    "claims_file_ingest": claim_files.claims_file_ingest_query, "registry_ingest": registry.registry_ingest_query,
    "claims_restore": history.claims_restore_query, "orders_by_segment": layered.orders_by_segment,
    "claims_for_payor": tables.claims_for_payor_query,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_cartesian_product_or_python(spark, sf_small, name):
    plan = JOBS[name](spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
        assert bad not in plan, f"{name} plan contains {bad}"


def test_scan_prunes_columns_and_pushes_filters(spark, sf_small):
    df = history.claims_as_of_query(spark, sf_small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "LessThanOrEqual(ModifiedDate,2024-06-30)" in plan
    li = spark.read.parquet(f"{sf_small}/lineitem.parquet").filter("l_quantity > 10").select("l_orderkey")
    p2 = li._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<l_orderkey:bigint,l_quantity:double>" in p2 and "GreaterThan(l_quantity" in p2
