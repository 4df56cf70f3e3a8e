"""Each query against an independent DuckDB statement of its result."""

import pytest

from tests.compare import assert_same, duck
from tidewater.plans import banking, claim_files, history, layered, patients, reference_sql as R, registry, reports, tables
from tidewater.plans import warehouse

CASES = {
    "orders_by_segment": (layered.orders_by_segment, R.ORDERS_BY_SEGMENT_SQL),
    "claims_by_payor_type": (layered.claims_by_payor_type, R.CLAIMS_BY_PAYOR_TYPE_SQL),
    "txn_clean": (banking.txn_clean_query, R.TXN_CLEAN_SQL),
    "txn_enrich": (banking.txn_enrich_query, R.TXN_ENRICH_SQL),
    "txn_daily_ohlc": (banking.txn_daily_ohlc_query, R.TXN_DAILY_OHLC_SQL),
    "txn_metrics": (banking.txn_metrics_query, R.TXN_METRICS_SQL),
    "txn_anomalies": (banking.txn_anomalies_query, R.TXN_ANOMALIES_SQL),
    "txn_fill_location": (banking.txn_fill_location_query, R.TXN_FILL_LOCATION_SQL),
    "txn_repeated_amounts": (banking.txn_repeated_amounts_query, R.TXN_REPEATED_AMOUNTS_SQL),
    "account_streaks": (banking.account_streaks_query, R.ACCOUNT_STREAKS_SQL),
    "account_retention": (banking.account_retention_query, R.ACCOUNT_RETENTION_SQL),
    "loan_kpis": (banking.loan_kpis_query, R.LOAN_KPIS_SQL),
    "merchant_word_counts": (banking.merchant_word_counts_query, R.MERCHANT_WORD_COUNTS_SQL),
    "claims_by_payor": (reports.claims_by_payor_query, R.CLAIMS_BY_PAYOR_SQL),
    "claims_pivot_payor": (reports.claims_pivot_payor_query, R.CLAIMS_PIVOT_PAYOR_SQL),
    "claim_cost_shares": (reports.claim_cost_shares_query, R.CLAIM_COST_SHARES_SQL),
    "encounter_histogram": (reports.encounter_histogram_query, R.ENCOUNTER_HISTOGRAM_SQL),
    "patient_procedure_list": (reports.patient_procedure_list_query, R.PATIENT_PROCEDURE_LIST_SQL),
    "claims_without_billing": (reports.claims_without_billing_query, R.CLAIMS_WITHOUT_BILLING_SQL),
    "billing_orphans": (reports.billing_orphans_query, R.BILLING_ORPHANS_SQL),
    "billing_payment_lag": (reports.billing_payment_lag_query, R.BILLING_PAYMENT_LAG_SQL),
    "patient_encounter_gaps": (reports.patient_encounter_gaps_query, R.PATIENT_ENCOUNTER_GAPS_SQL),
    "patient_first_encounters": (reports.patient_first_encounters_query, R.PATIENT_FIRST_ENCOUNTERS_SQL),
    "patients_of_top_procedures": (reports.patients_of_top_procedures_query, R.PATIENTS_OF_TOP_PROCEDURES_SQL),
    "claims_pending_alert": (reports.claims_pending_alert_query, R.CLAIMS_PENDING_ALERT_SQL),
    "claims_with_providers": (reports.claims_with_providers_query, R.CLAIMS_WITH_PROVIDERS_SQL),
    "claims_completeness": (reports.claims_completeness_query, R.CLAIMS_COMPLETENESS_SQL),
    "claims_as_of": (history.claims_as_of_query, R.CLAIMS_AS_OF_SQL),
    "claims_history_summary": (history.claims_history_summary_query, R.CLAIMS_HISTORY_SUMMARY_SQL),
    "claims_history_prune": (history.claims_history_prune_query, R.CLAIMS_HISTORY_PRUNE_SQL),
    "provider_payor_mix": (reports.provider_payor_mix_query, R.PROVIDER_PAYOR_MIX_SQL),
    "claims_by_age": (reports.claims_by_age_query, R.CLAIMS_BY_AGE_SQL),
    "claims_vs_paid_monthly": (reports.claims_vs_paid_monthly_query, R.CLAIMS_VS_PAID_MONTHLY_SQL),
    "top_providers_paid": (reports.top_providers_paid_query, R.TOP_PROVIDERS_PAID_SQL),
    "claims_bronze_upsert": (warehouse.claims_bronze_upsert_query, R.CLAIMS_BRONZE_UPSERT_SQL),
    "patients_bronze_upsert": (warehouse.patients_bronze_upsert_query, R.PATIENTS_BRONZE_UPSERT_SQL),
    "encounters_bronze_upsert": (warehouse.encounters_bronze_upsert_query, R.ENCOUNTERS_BRONZE_UPSERT_SQL),
    "patient_contact_check": (patients.patient_contact_check_query, R.PATIENT_CONTACT_CHECK_SQL),
    "patient_ssn_check": (patients.patient_ssn_check_query, R.PATIENT_SSN_CHECK_SQL),
    "patients_masked": (patients.patients_masked_query, R.PATIENTS_MASKED_SQL),
    "claims_for_payor": (tables.claims_for_payor_query, R.CLAIMS_FOR_PAYOR_SQL),
    "claims_by_status": (reports.claims_by_status_query, R.CLAIMS_BY_STATUS_SQL),
    "provider_top_procedures": (reports.provider_top_procedures_query, R.PROVIDER_TOP_PROCEDURES_SQL),
    "txn_quality_suite": (banking.txn_quality_suite_query, R.TXN_QUALITY_SUITE_WITH_PASSED_SQL),
    "account_spend_deciles": (banking.account_spend_deciles_query, R.ACCOUNT_SPEND_DECILES_SQL),
    "billing_bronze_upsert": (warehouse.billing_bronze_upsert_query, R.BILLING_BRONZE_UPSERT_SQL),
    "billing_export_csv": (tables.billing_export_csv_query, R.BILLING_EXPORT_CSV_SQL),
    "claims_compact": (tables.claims_compact_query, R.CLAIMS_COMPACT_SQL),
    "patient_care_episodes": (reports.patient_care_episodes_query, R.PATIENT_CARE_EPISODES_SQL),
    "claims_validation": (reports.claims_validation_query, R.CLAIMS_VALIDATION_SQL),
    "patients_scd2": (patients.patients_scd2_query, R.PATIENTS_SCD2_SQL),
    "patient_changes": (patients.patient_changes_query, R.PATIENT_CHANGES_SQL),
    "claims_rules_gate": (reports.claims_rules_gate_query, R.CLAIMS_RULES_GATE_SQL),
    "claims_restore": (history.claims_restore_query, R.CLAIMS_RESTORE_SQL),
    "dim_diagnoses": (warehouse.dim_diagnoses_query, R.DIM_DIAGNOSES_SQL),
    "icd_leaves": (tables.icd_leaves_query, R.ICD_LEAVES_SQL),
    "registry_ingest": (registry.registry_ingest_query, R.REGISTRY_INGEST_SQL),
    "layer_row_counts": (reports.layer_row_counts_query, R.LAYER_ROW_COUNTS_SQL),
    "claims_profile": (reports.claims_profile_query, R.CLAIMS_PROFILE_SQL),
    "dim_departments": (warehouse.dim_departments_query, R.DIM_DEPARTMENTS_SQL),
    "dim_providers": (warehouse.dim_providers_query, R.DIM_PROVIDERS_SQL),
    "dim_patients": (warehouse.dim_patients_query, R.DIM_PATIENTS_SQL),
    "fact_claims": (warehouse.fact_claims_query, R.FACT_CLAIMS_SQL),
    "fact_encounters": (warehouse.fact_encounters_query, R.FACT_ENCOUNTERS_SQL),
    "fact_billing": (warehouse.fact_billing_query, R.FACT_BILLING_SQL),
    "registry_taxonomies": (registry.registry_taxonomies_query, R.REGISTRY_TAXONOMIES_SQL),
    "claim_lines_redelivered": (claim_files.claim_lines_redelivered_query, R.CLAIM_LINES_REDELIVERED_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf_small, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, sf_small), duck(sf_small), sql)


@pytest.mark.parametrize("name", ["txn_daily_ohlc", "txn_metrics", "txn_anomalies", "claims_bronze_upsert", "claims_as_of", "claims_by_payor",
                                  "patient_ssn_check", "claims_with_providers"])
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    import os

    odd = os.path.join(data_root, "odd")
    fn, sql = CASES[name]
    assert_same(fn(spark, odd), duck(odd), sql)
