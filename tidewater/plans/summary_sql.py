"""Reference SQL (DuckDB dialect) stating what the business summaries return, used by the tests only."""

from __future__ import annotations

from tidewater.plans.reference_sql import (
    CURRENT_BILLING_SQL,
    CURRENT_CLAIMS_SQL,
    CURRENT_ENCOUNTERS_SQL,
    CURRENT_PATIENTS_SQL,
    DIM_DIAGNOSES_SQL,
    MONEY_CLAIMS_SQL,
    PATIENTS_SCD2_SQL,
    TXN_METRICS_SQL,
)

LOAN_PROFIT_MONTHLY_SQL = """
SELECT month, revenue, expenses, revenue - expenses AS profit,
       CASE WHEN revenue <> 0 THEN round((revenue - expenses) * 100.0::DOUBLE / revenue::DOUBLE, 2) END AS profit_margin,
       revenue - expenses >= 50000 AS high_profit
FROM (SELECT date_trunc('month', issue_date)::DATE AS month,
             sum(coalesce(round(total_payment, 2), 0)::DECIMAL(18,2)) AS revenue, sum(round(loan_amount, 2)::DECIMAL(18,2)) AS expenses
      FROM (SELECT DISTINCT * FROM loans) WHERE loan_status IN ('Fully Paid', 'Charged Off') GROUP BY 1)"""

INCOME_PEERS_SQL = """
WITH l AS (SELECT DISTINCT id, lower(trim(emp_title)) AS job, annual_income AS pay FROM loans)
SELECT a.id, count(b.id) FILTER (b.pay = a.pay) AS same_pay, count(b.id) FILTER (b.pay > a.pay) AS higher_pay
FROM l a LEFT JOIN l b ON a.job = b.job AND a.id <> b.id GROUP BY a.id"""

ACCOUNT_STATEMENTS_SQL = f"""
WITH m AS (SELECT account_id, date_trunc('month', transaction_date)::DATE AS month, amount_signed AS v FROM ({TXN_METRICS_SQL})),
     s AS (SELECT account_id, month, coalesce(sum(v) FILTER (v > 0), 0) AS credits, coalesce(-sum(v) FILTER (v < 0), 0) AS debits,
                  count(*) AS txn_count FROM m WHERE month IS NOT NULL GROUP BY ALL),
     o AS (SELECT s.account_id, s.month, coalesce(sum(m.v), 0) AS opening
           FROM s LEFT JOIN m ON m.account_id = s.account_id AND (m.month IS NULL OR m.month < s.month) GROUP BY ALL)
SELECT account_id, month, opening AS opening_balance, credits, debits, opening + credits - debits AS closing_balance, txn_count
FROM s JOIN o USING (account_id, month)"""

PROVIDER_SCORECARD_SQL = f"""
WITH p AS (SELECT DISTINCT ProviderID FROM providers UNION ALL SELECT 'Unknown'),
     e AS (SELECT coalesce(p.ProviderID, 'Unknown') AS ProviderID, count(*) AS n
           FROM ({CURRENT_ENCOUNTERS_SQL}) c LEFT JOIN (SELECT DISTINCT ProviderID FROM providers) p USING (ProviderID) GROUP BY 1),
     c AS (SELECT coalesce(p.ProviderID, 'Unknown') AS ProviderID, count(*) AS n,
                  count(*) FILTER (upper(trim(ClaimStatus)) IN ('APPROVED', 'PAID', 'REJECTED', 'DENIED')) AS decided,
                  count(*) FILTER (upper(trim(ClaimStatus)) IN ('APPROVED', 'PAID')) AS accepted
           FROM ({CURRENT_CLAIMS_SQL}) c LEFT JOIN (SELECT DISTINCT ProviderID FROM providers) p USING (ProviderID) GROUP BY 1)
SELECT p.ProviderID, coalesce(e.n, 0) AS encounter_count, coalesce(c.n, 0) AS claim_count, coalesce(decided, 0) AS decided_count,
       CASE WHEN decided > 0 THEN round(accepted * 100.0 / decided, 2) END AS accepted_pct
FROM p LEFT JOIN e USING (ProviderID) LEFT JOIN c USING (ProviderID)"""

PATIENT_SUMMARY_SQL = f"""
WITH known AS (SELECT PatientID FROM ({CURRENT_PATIENTS_SQL})),
     p AS (FROM known UNION ALL SELECT 'Unknown'),
     e AS (SELECT coalesce(k.PatientID, 'Unknown') AS PatientID, count(*) AS n, max(EncounterDate) AS last
           FROM ({CURRENT_ENCOUNTERS_SQL}) f LEFT JOIN known k USING (PatientID) GROUP BY 1),
     c AS (SELECT coalesce(k.PatientID, 'Unknown') AS PatientID, count(*) AS n, sum(ClaimAmount) AS claimed, sum(PaidAmount) AS paid
           FROM ({MONEY_CLAIMS_SQL}) f LEFT JOIN known k USING (PatientID) GROUP BY 1),
     t AS (SELECT coalesce(k.PatientID, 'Unknown') AS PatientID, count(*) AS n, sum(round(Amount, 2)::DECIMAL(10,2)) AS billed
           FROM ({CURRENT_BILLING_SQL}) f LEFT JOIN known k USING (PatientID) GROUP BY 1)
SELECT p.PatientID, coalesce(e.n, 0) AS encounter_count, e.last AS last_encounter_date, coalesce(c.n, 0) AS claim_count,
       claimed AS claimed_amount, paid AS paid_amount, coalesce(t.n, 0) AS transaction_count, billed AS billed_amount
FROM p LEFT JOIN e USING (PatientID) LEFT JOIN c USING (PatientID) LEFT JOIN t USING (PatientID)"""

BILLING_BY_DIAGNOSIS_SQL = f"""
WITH RECURSIVE d AS MATERIALIZED ({DIM_DIAGNOSES_SQL}),
     up AS (SELECT icd_code, icd_code AS chapter FROM d WHERE parent_code IS NULL
            UNION ALL SELECT d.icd_code, up.chapter FROM d JOIN up ON d.parent_code = up.icd_code)
SELECT chapter AS chapter_code, any_value(n.code_description) AS chapter_name, count(*) AS transaction_count,
       sum(round(Amount, 2)::DECIMAL(10,2)) AS billed_amount, sum(round(PaidAmount, 2)::DECIMAL(10,2)) AS paid_amount
FROM ({CURRENT_BILLING_SQL}) b LEFT JOIN up ON upper(trim(b.ICDCode)) = up.icd_code LEFT JOIN d n ON n.icd_code = up.chapter
GROUP BY chapter"""

CONSISTENT_CLAIMS_SQL = """
SELECT DISTINCT * FROM claims WHERE ClaimID NOT IN (
  SELECT ClaimID FROM (SELECT DISTINCT * FROM claims) GROUP BY ClaimID, ModifiedDate HAVING count(*) > 1)"""

CLAIM_TURNAROUND_SQL = f"""
WITH r AS (SELECT ClaimID, lower(trim(ClaimStatus)) AS s, min(ModifiedDate) AS day FROM ({CONSISTENT_CLAIMS_SQL})
           WHERE s IN ('pending', 'approved', 'rejected', 'paid', 'denied') GROUP BY ALL)
SELECT upper(a.s[1]) || a.s[2:] AS from_status, upper(b.s[1]) || b.s[2:] AS to_status, count(*) AS claim_count,
       avg(b.day - a.day) AS mean_days, min(b.day - a.day)::INT AS min_days, max(b.day - a.day)::INT AS max_days
FROM r a JOIN r b ON a.ClaimID = b.ClaimID AND a.day < b.day GROUP BY ALL"""

CLAIMS_SCD1_MERGE_SQL = f"""
WITH c AS ({CONSISTENT_CLAIMS_SQL}),
     t AS (SELECT * FROM c WHERE ModifiedDate <= DATE '2025-06-30' QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY ModifiedDate DESC) = 1),
     e AS (SELECT * FROM c WHERE ModifiedDate >= DATE '2025-06-01' QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY ModifiedDate) = 1)
SELECT * FROM (SELECT * FROM t UNION SELECT * FROM e) QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY ModifiedDate DESC) = 1"""

CLAIMS_PATIENT_AS_SERVED_SQL = f"""
SELECT c.ClaimID, c.PatientID, c.ServiceDate, h.start_date, h.LastName, h.PhoneNumber, h.Address
FROM ({CURRENT_CLAIMS_SQL}) c LEFT JOIN ({PATIENTS_SCD2_SQL}) h
  ON h.PatientID = c.PatientID AND h.start_date <= c.ServiceDate AND c.ServiceDate < h.end_date"""

WEB_TRAFFIC_DAILY_SQL = """
SELECT ts::DATE AS day, count(DISTINCT user_id) AS visitors, count(*) AS page_views,
       count(*) / count(DISTINCT user_id) AS views_per_visitor, count(DISTINCT user_id) >= 5000 AS busy_day
FROM (SELECT DISTINCT * FROM events) WHERE event_type = 'view' AND ts IS NOT NULL AND user_id IS NOT NULL GROUP BY 1"""

ORDER_COMPLETION_SQL = """
SELECT o_orderkey, any_value(o_orderstatus) AS status, count(l_orderkey) AS task_count,
       count(*) FILTER (l_linestatus = 'F') AS completed_tasks,
       count(*) FILTER (l_linestatus = 'F') / nullif(count(l_orderkey), 0) AS completion_rate
FROM orders LEFT JOIN lineitem ON l_orderkey = o_orderkey GROUP BY o_orderkey"""

SECRETS_IN_DOCUMENTS_SQL = """
SELECT doc_id, expression_type, regexp_extract(text, expression_value) AS matched_string
FROM documents, (VALUES ('Slack', '[xolb][a-b][0-9]'), ('JDBC Pwd', '[a-zA-Z][24]')) r(expression_type, expression_value)
WHERE regexp_matches(text, expression_value)"""
