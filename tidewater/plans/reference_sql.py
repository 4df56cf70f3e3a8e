"""Reference SQL (DuckDB dialect) stating what several queries return.

Each constant is an independent, straightforward statement of a query's result over
the landing tables registered as views under their own names. The tests compare the
Spark jobs with these statements on small data; they are not used by the jobs.
"""

from __future__ import annotations


def current_rows_sql(table: str, key: str, version: str = "ModifiedDate", where: str = "TRUE") -> str:
    """Latest row per key; exact repeats once; keys whose latest version holds two
    different rows are left out."""
    return f"""
    SELECT * EXCLUDE (_mx, _n) FROM (
      SELECT *, count(*) OVER (PARTITION BY {key}) AS _n FROM (
        SELECT *, max({version}) OVER (PARTITION BY {key}) AS _mx
        FROM (SELECT DISTINCT * FROM {table} WHERE {key} IS NOT NULL AND {where})
      ) WHERE {version} = _mx
    ) WHERE _n = 1"""


CURRENT_CLAIMS_SQL = current_rows_sql("claims", "ClaimID")
CURRENT_ENCOUNTERS_SQL = current_rows_sql("encounters", "EncounterID")
CURRENT_BILLING_SQL = current_rows_sql("billing_txns", "TransactionID")
CURRENT_PATIENTS_SQL = current_rows_sql("patients", "PatientID")

MONEY_CLAIMS_SQL = f"""
SELECT * REPLACE (
  CAST(round(ClaimAmount, 2) AS DECIMAL(10,2)) AS ClaimAmount,
  CAST(round(PaidAmount, 2) AS DECIMAL(10,2)) AS PaidAmount,
  CAST(round(Deductible, 2) AS DECIMAL(10,2)) AS Deductible,
  CAST(round(Coinsurance, 2) AS DECIMAL(10,2)) AS Coinsurance,
  CAST(round(Copay, 2) AS DECIMAL(10,2)) AS Copay)
FROM ({CURRENT_CLAIMS_SQL})"""

TXN_CLEAN_SQL = """
SELECT transaction_id, account_id,
  try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') AS transaction_date,
  CASE WHEN transaction_type IN ('deposit','DEPOSIT','Deposit','withdrawal','WITHDRAWAL','Withdrawal',
                                 'transfer','TRANSFER','Transfer','payment','PAYMENT','Payment')
       THEN lower(transaction_type) ELSE transaction_type END AS transaction_type,
  amount, currency,
  coalesce(description, 'Unknown') AS description,
  coalesce(merchant_name, 'Unknown') AS merchant_name,
  coalesce(merchant_category, 'Unknown') AS merchant_category,
  transaction_status, channel, location, is_international
FROM bank_txns
WHERE NOT coalesce(lower(transaction_type) = 'deposit'
                   AND transaction_type IN ('deposit','DEPOSIT','Deposit') AND amount < 0, false)
"""

TXN_ENRICH_SQL = f"""
SELECT transaction_id, account_id, transaction_date,
  CAST(year(transaction_date) AS INTEGER) AS transaction_year,
  CAST(month(transaction_date) AS INTEGER) AS transaction_month,
  CAST(day(transaction_date) AS INTEGER) AS transaction_day,
  CAST(hour(transaction_date) AS INTEGER) AS transaction_hour,
  CAST(dayofweek(transaction_date) + 1 AS INTEGER) AS transaction_dayofweek,
  coalesce(dayofweek(transaction_date) IN (0, 6), false) AS is_weekend,
  CAST(CASE WHEN currency = 'EUR' THEN amount * 1.1 WHEN currency = 'GBP' THEN amount * 1.3 ELSE amount END
       AS DECIMAL(21,3)) AS amount_usd,
  CASE WHEN merchant_category IN ('grocery','supermarket') THEN 'Groceries'
       WHEN merchant_category IN ('restaurant','fast food') THEN 'Dining'
       WHEN merchant_category IN ('gas','fuel') THEN 'Transportation'
       WHEN merchant_category IN ('utility','electricity','water') THEN 'Utilities'
       ELSE 'Other' END AS transaction_category
FROM ({TXN_CLEAN_SQL})
"""

TXN_DAILY_OHLC_SQL = f"""
SELECT account_id, CAST(transaction_date AS DATE) AS day,
  arg_min(amount, (transaction_date, transaction_id)) AS open, max(amount) AS high, min(amount) AS low,
  arg_max(amount, (transaction_date, transaction_id)) AS close, count(*) AS txn_count
FROM ({TXN_CLEAN_SQL}) WHERE transaction_date IS NOT NULL AND amount IS NOT NULL
GROUP BY 1, 2
"""

ACCOUNT_STREAKS_SQL = f"""
WITH d AS (SELECT DISTINCT account_id, CAST(transaction_date AS DATE) AS day
           FROM ({TXN_CLEAN_SQL}) WHERE transaction_date IS NOT NULL),
g AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY account_id ORDER BY day) AS INTEGER) AS grp FROM d)
SELECT account_id, min(day) AS streak_start, max(day) AS streak_end,
       CAST(max(day) - min(day) + 1 AS INTEGER) AS days
FROM g GROUP BY account_id, grp HAVING max(day) - min(day) + 1 >= 5
"""

ACCOUNT_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT account_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month
           FROM ({TXN_CLEAN_SQL}) WHERE transaction_date IS NOT NULL),
months AS (SELECT CAST(m AS DATE) AS month FROM (
             SELECT unnest(generate_series(min(month) + INTERVAL 1 MONTH, max(month), INTERVAL 1 MONTH)) AS m
             FROM a)),
per AS (SELECT m.month,
          (SELECT count(*) FROM a WHERE a.month = m.month - INTERVAL 1 MONTH) AS active_prev,
          (SELECT count(*) FROM a p JOIN a c ON p.account_id = c.account_id
             AND c.month = m.month AND p.month = m.month - INTERVAL 1 MONTH) AS retained
        FROM months m)
SELECT month, active_prev, retained,
       CASE WHEN active_prev > 0 THEN round(100.0 * retained / active_prev, 2) END AS retention_pct
FROM per
"""

LOAN_KPIS_SQL = """
WITH b AS (SELECT DISTINCT * FROM loans),
m AS (SELECT CAST(date_trunc('month', max(issue_date)) AS DATE) AS lm FROM b)
SELECT count(DISTINCT id) AS total_applications, (SELECT lm FROM m) AS latest_month,
  count(DISTINCT CASE WHEN date_trunc('month', issue_date) = (SELECT lm FROM m) THEN id END) AS mtd_applications,
  sum(total_payment) AS total_amount_received, avg(int_rate) * 100 AS avg_interest_rate_pct,
  count(DISTINCT CASE WHEN loan_status = 'Fully Paid' THEN id END) AS fully_paid_loans
FROM b
"""

MERCHANT_WORD_COUNTS_SQL = r"""
SELECT lower(w) AS word, count(*) AS occurrences
FROM (SELECT unnest(regexp_split_to_array(description, '[^\p{L}\p{Nd}]+')) AS w FROM bank_txns)
WHERE w <> '' GROUP BY 1
"""

TXN_QUALITY_SUITE_SQL = f"""
WITH c AS ({TXN_CLEAN_SQL})
SELECT 'null' AS "check", 'transaction_id' AS "column", count(*) FILTER (WHERE transaction_id IS NULL) AS failing FROM c
UNION ALL SELECT 'null', 'account_id', count(*) FILTER (WHERE account_id IS NULL) FROM c
UNION ALL SELECT 'null', 'transaction_date', count(*) FILTER (WHERE transaction_date IS NULL) FROM c
UNION ALL SELECT 'null', 'amount', count(*) FILTER (WHERE amount IS NULL) FROM c
UNION ALL SELECT 'duplicate', 'transaction_id', count(transaction_id) - count(DISTINCT transaction_id) FROM c
UNION ALL SELECT 'range', 'amount', count(*) FILTER (WHERE amount < 0 OR amount > 1000000) FROM c
"""

CLAIMS_BY_PAYOR_SQL = f"""
SELECT upper(trim(PayorID)) AS payor, count(*) AS claim_count, avg(CAST(ClaimAmount AS DOUBLE)) AS avg_claim_amount,
       CAST(sum(PaidAmount) AS DECIMAL(20,2)) AS total_paid
FROM ({MONEY_CLAIMS_SQL}) GROUP BY 1
"""

CLAIMS_PIVOT_PAYOR_SQL = f"""
WITH t AS (SELECT *, upper(trim(PayorType)) AS pt FROM ({MONEY_CLAIMS_SQL}) WHERE ServiceDate IS NOT NULL)
SELECT CAST(year(ServiceDate) AS INTEGER) AS service_year,
  CAST(sum(ClaimAmount) FILTER (WHERE pt = 'GOVERNMENT') AS DECIMAL(20,2)) AS Government,
  CAST(sum(ClaimAmount) FILTER (WHERE pt = 'PRIVATE') AS DECIMAL(20,2)) AS Private,
  CAST(sum(ClaimAmount) FILTER (WHERE pt = 'SELF-PAY') AS DECIMAL(20,2)) AS Self_pay
FROM t WHERE pt IN ('GOVERNMENT', 'PRIVATE', 'SELF-PAY') GROUP BY 1
"""

CLAIM_COST_SHARES_SQL = f"""
WITH c AS ({MONEY_CLAIMS_SQL})
SELECT ClaimID, 'Deductible' AS share_type, Deductible AS amount FROM c
UNION ALL SELECT ClaimID, 'Coinsurance', Coinsurance FROM c
UNION ALL SELECT ClaimID, 'Copay', Copay FROM c
"""

ENCOUNTER_HISTOGRAM_SQL = f"""
SELECT year, encounters, count(*) AS patients FROM (
  SELECT CAST(year(EncounterDate) AS INTEGER) AS year, PatientID, count(*) AS encounters
  FROM ({CURRENT_ENCOUNTERS_SQL}) WHERE EncounterDate IS NOT NULL GROUP BY 1, 2)
GROUP BY 1, 2
"""

PATIENT_PROCEDURE_LIST_SQL = f"""
SELECT PatientID, array_to_string(list_sort(list(DISTINCT ProcedureCode)), ',') AS procedures,
       count(DISTINCT ProcedureCode) AS procedure_count
FROM ({CURRENT_ENCOUNTERS_SQL}) WHERE ProcedureCode IS NOT NULL GROUP BY 1
"""

CLAIMS_WITHOUT_BILLING_SQL = f"""
SELECT c.ClaimID, c.TransactionID FROM ({CURRENT_CLAIMS_SQL}) c
WHERE c.TransactionID IS NULL
   OR NOT EXISTS (SELECT 1 FROM ({CURRENT_BILLING_SQL}) b WHERE b.TransactionID = c.TransactionID)
"""

BILLING_ORPHANS_SQL = f"""
SELECT ClaimID, count(*) AS txn_count FROM ({CURRENT_BILLING_SQL}) b
WHERE ClaimID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM claims c WHERE c.ClaimID = b.ClaimID)
GROUP BY 1
"""

BILLING_PAYMENT_LAG_SQL = f"""
SELECT TransactionID,
  CAST(CAST(timezone('UTC', PaidDate) AS DATE) - CAST(timezone('UTC', ServiceDate) AS DATE) AS INTEGER) AS days_to_pay,
  CAST(timezone('UTC', PaidDate) AS DATE) >= CAST(timezone('UTC', ServiceDate) AS DATE) AS is_valid
FROM ({CURRENT_BILLING_SQL}) WHERE ServiceDate IS NOT NULL AND PaidDate IS NOT NULL
"""

PATIENT_ENCOUNTER_GAPS_SQL = f"""
SELECT EncounterID, PatientID, EncounterDate,
  CAST(EncounterDate - lag(EncounterDate) OVER w AS INTEGER) AS days_since_prev,
  CAST(lead(EncounterDate) OVER w - EncounterDate AS INTEGER) AS days_until_next
FROM ({CURRENT_ENCOUNTERS_SQL}) WHERE EncounterDate IS NOT NULL
WINDOW w AS (PARTITION BY PatientID ORDER BY EncounterDate, EncounterID)
"""

PATIENT_FIRST_ENCOUNTERS_SQL = f"""
SELECT EncounterID, PatientID, EncounterDate, EncounterType FROM (
  SELECT *, min(EncounterDate) OVER (PARTITION BY PatientID) AS f
  FROM ({CURRENT_ENCOUNTERS_SQL}) WHERE EncounterDate IS NOT NULL) WHERE EncounterDate = f
"""

PATIENTS_OF_TOP_PROCEDURES_SQL = f"""
WITH e AS (SELECT * FROM ({CURRENT_ENCOUNTERS_SQL}) WHERE year(EncounterDate) = 2024 AND ProcedureCode IS NOT NULL),
top AS (SELECT ProcedureCode FROM e GROUP BY 1 ORDER BY count(*) DESC, ProcedureCode LIMIT 5)
SELECT PatientID, count(*) AS top_encounters FROM e WHERE ProcedureCode IN (SELECT ProcedureCode FROM top) GROUP BY 1
"""

CLAIMS_PENDING_ALERT_SQL = f"""
SELECT count(*) FILTER (WHERE upper(trim(ClaimStatus)) = 'PENDING') AS pending_count,
       CAST(10000 AS BIGINT) AS threshold,
       count(*) FILTER (WHERE upper(trim(ClaimStatus)) = 'PENDING') > 10000 AS alert
FROM ({CURRENT_CLAIMS_SQL})
"""

CLAIMS_WITH_PROVIDERS_SQL = """
SELECT c.ClaimID, c.ProviderID, p.Specialization, p.DeptID, c.ClaimAmount
FROM claims c JOIN (SELECT DISTINCT * FROM providers) p ON c.ProviderID = p.ProviderID
"""

CLAIMS_COMPLETENESS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count,
      count(*) FILTER (WHERE trim({c}) = '') AS blank_count,
      count(*) - count(*) FILTER (WHERE {c} IS NULL) - count(*) FILTER (WHERE trim({c}) = '') AS filled_count,
      count(*) AS total,
      round(100.0 * (count(*) FILTER (WHERE {c} IS NULL) + count(*) FILTER (WHERE trim({c}) = '')) / count(*), 2)
        AS pct_missing FROM claims"""
    for c in ["ClaimID", "TransactionID", "PatientID", "EncounterID", "ProviderID", "DeptID", "PayorID",
              "ClaimStatus", "PayorType"])

CLAIMS_AS_OF_SQL = f"""
SELECT ClaimID, ClaimStatus, ClaimAmount, PaidAmount, ModifiedDate
FROM ({current_rows_sql('claims', 'ClaimID', where="ModifiedDate <= DATE '2024-06-30'")})
"""

CLAIMS_HISTORY_SUMMARY_SQL = """
WITH p AS (SELECT DISTINCT ClaimID, ModifiedDate FROM claims WHERE ClaimID IS NOT NULL),
f AS (SELECT ClaimID, min(ModifiedDate) AS first FROM p GROUP BY 1),
b AS (SELECT p.ModifiedDate AS batch_date,
             count(*) FILTER (WHERE p.ModifiedDate = f.first) AS inserted,
             count(*) FILTER (WHERE p.ModifiedDate > f.first) AS updated
      FROM p JOIN f USING (ClaimID) GROUP BY 1),
l AS (SELECT ModifiedDate AS batch_date, count(*) AS rows_landed FROM claims GROUP BY 1)
SELECT l.batch_date, l.rows_landed, coalesce(b.inserted, 0) AS inserted, coalesce(b.updated, 0) AS updated,
       CAST(0 AS BIGINT) AS deleted
FROM l LEFT JOIN b USING (batch_date)
"""

CLAIMS_HISTORY_PRUNE_SQL = """
WITH d AS (SELECT DISTINCT * FROM claims),
k AS (SELECT *, max(CASE WHEN ModifiedDate < DATE '2025-01-01' THEN ModifiedDate END)
                  OVER (PARTITION BY ClaimID) AS keep_v FROM d)
SELECT ClaimID, ClaimStatus, PaidAmount, ModifiedDate FROM k
WHERE ModifiedDate >= DATE '2025-01-01' OR ModifiedDate = keep_v
"""

PROVIDER_PAYOR_MIX_SQL = f"""
WITH dimp AS (SELECT DISTINCT * FROM providers),
c AS (SELECT coalesce(p.ProviderID, 'Unknown') AS ProviderID,
             CASE upper(trim(c.PayorID)) WHEN 'MEDICARE' THEN 'Medicare' WHEN 'MEDICAID' THEN 'Medicaid' END
               AS payor_type
      FROM ({CURRENT_CLAIMS_SQL}) c LEFT JOIN dimp p ON c.ProviderID = p.ProviderID)
SELECT ProviderID, payor_type, count(*) AS claim_count FROM c WHERE payor_type IS NOT NULL GROUP BY 1, 2
"""

CLAIMS_BY_AGE_SQL = f"""
WITH p AS ({CURRENT_PATIENTS_SQL}),
j AS (SELECT c.ClaimAmount,
        CAST(2025 - year(p.DOB) - CASE WHEN (12, 31) < (month(p.DOB), day(p.DOB)) THEN 1 ELSE 0 END AS INTEGER) AS age
      FROM ({MONEY_CLAIMS_SQL}) c JOIN p ON c.PatientID = p.PatientID WHERE p.DOB IS NOT NULL)
SELECT age, CAST(floor(avg(ClaimAmount)) AS BIGINT) AS claimamt FROM j WHERE age BETWEEN 18 AND 40 GROUP BY 1
"""

CLAIMS_VS_PAID_MONTHLY_SQL = f"""
WITH j AS (SELECT c.ClaimAmount, c.PaidAmount, b.PaidDate
           FROM ({MONEY_CLAIMS_SQL}) c LEFT JOIN ({CURRENT_BILLING_SQL}) b ON c.TransactionID = b.TransactionID)
SELECT CAST(year(timezone('UTC', PaidDate)) AS INTEGER) AS paid_year,
       CAST(month(timezone('UTC', PaidDate)) AS INTEGER) AS paid_month,
       CAST(sum(ClaimAmount) AS DECIMAL(20,2)) AS claimamt, CAST(sum(PaidAmount) AS DECIMAL(20,2)) AS paidamt,
       CAST(sum(ClaimAmount) - sum(PaidAmount) AS DECIMAL(21,2)) AS amount_to_be_collected
FROM j GROUP BY 1, 2
"""

TOP_PROVIDERS_PAID_SQL = f"""
WITH t AS (SELECT p.ProviderID, CAST(sum(c.PaidAmount) AS DECIMAL(20,2)) AS total_paid
           FROM ({MONEY_CLAIMS_SQL}) c JOIN (SELECT DISTINCT * FROM providers) p ON c.ProviderID = p.ProviderID
           GROUP BY 1 HAVING sum(c.PaidAmount) IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY total_paid DESC, ProviderID) AS INTEGER) AS position, ProviderID, total_paid
FROM t ORDER BY total_paid DESC, ProviderID LIMIT 10
"""

CLAIMS_BRONZE_UPSERT_SQL = """
WITH d AS (SELECT DISTINCT * FROM claims WHERE ClaimID IS NOT NULL),
bad AS (SELECT ClaimID FROM d GROUP BY ClaimID, ModifiedDate HAVING count(*) > 1),
ok AS (SELECT *, min(ModifiedDate) OVER (PARTITION BY ClaimID) AS inserted_at,
              max(ModifiedDate) OVER (PARTITION BY ClaimID) AS updated_at
       FROM d WHERE ClaimID NOT IN (SELECT ClaimID FROM bad))
SELECT * FROM ok WHERE ModifiedDate = updated_at
"""

PATIENTS_BRONZE_UPSERT_SQL = CLAIMS_BRONZE_UPSERT_SQL.replace("claims", "patients").replace("ClaimID", "PatientID")
ENCOUNTERS_BRONZE_UPSERT_SQL = CLAIMS_BRONZE_UPSERT_SQL.replace("claims", "encounters").replace(
    "ClaimID", "EncounterID")

PATIENT_CONTACT_CHECK_SQL = f"""
WITH p AS (SELECT PatientID, PhoneNumber, regexp_replace(PhoneNumber, '[^0-9]', '', 'g') AS d
           FROM ({PATIENTS_BRONZE_UPSERT_SQL})),
t AS (SELECT *, CASE WHEN length(d) = 10 THEN d WHEN length(d) = 11 AND d LIKE '1%' THEN substr(d, 2) END AS ten
      FROM p)
SELECT PatientID, PhoneNumber,
  CASE WHEN ten IS NOT NULL AND substr(ten, 1, 1) NOT IN ('0', '1')
       THEN substr(ten, 1, 3) || '-' || substr(ten, 4, 3) || '-' || substr(ten, 7, 4) END AS phone_clean,
  coalesce(ten IS NOT NULL AND substr(ten, 1, 1) NOT IN ('0', '1'), false) AS phone_valid
FROM t
"""

PATIENT_SSN_CHECK_SQL = f"""
WITH p AS (SELECT PatientID, upper(trim(SSN)) AS s FROM ({PATIENTS_BRONZE_UPSERT_SQL})),
t AS (SELECT PatientID, s,
        CASE WHEN s IS NULL OR s IN ('', 'N/A', 'BLANK') THEN 'missing'
             WHEN (regexp_full_match(s, '[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}') OR regexp_full_match(s, '[0-9]{{9}}'))
                  AND substr(replace(s, '-', ''), 1, 3) <> '000' AND substr(replace(s, '-', ''), 4, 2) <> '00'
                  AND substr(replace(s, '-', ''), 6, 4) <> '0000' THEN 'valid'
             ELSE 'invalid' END AS st FROM p)
SELECT count(*) AS total_patients, count(*) FILTER (WHERE st = 'valid') AS valid,
  count(*) FILTER (WHERE st = 'invalid') AS invalid, count(*) FILTER (WHERE st = 'missing') AS missing,
  (SELECT count(*) FROM (SELECT replace(s, '-', '') FROM t WHERE st = 'valid' GROUP BY 1
                         HAVING count(DISTINCT PatientID) >= 2)) AS shared_values
FROM t
"""

PATIENTS_MASKED_SQL = f"""
SELECT PatientID, sha256(FirstName) AS FirstName_hash, sha256(LastName) AS LastName_hash,
  CASE WHEN length(regexp_replace(SSN, '[^0-9]', '', 'g')) >= 4
       THEN 'XXX-XX-' || right(regexp_replace(SSN, '[^0-9]', '', 'g'), 4) END AS SSN_masked,
  CASE WHEN PhoneNumber IS NOT NULL THEN
    coalesce((SELECT string_agg(CASE WHEN ch BETWEEN '0' AND '9'
                              AND length(regexp_replace(substr(PhoneNumber, i + 1), '[^0-9]', '', 'g')) >= 4
                            THEN 'X' ELSE ch END, '' ORDER BY i)
     FROM (SELECT i, substr(PhoneNumber, i, 1) AS ch FROM range(1, length(PhoneNumber) + 1) r(i))), '') END
    AS Phone_masked,
  DOB
FROM ({PATIENTS_BRONZE_UPSERT_SQL})
"""

ORDERS_BY_SEGMENT_SQL = """
SELECT c.c_mktsegment, count(o.o_orderkey) AS total_orders
FROM orders o LEFT JOIN customer c ON o.o_custkey = c.c_custkey
GROUP BY c.c_mktsegment
"""

CLAIMS_BY_PAYOR_TYPE_SQL = f"""
SELECT CASE upper(trim(PayorType)) WHEN 'GOVERNMENT' THEN 'Government' WHEN 'PRIVATE' THEN 'Private'
            WHEN 'SELF-PAY' THEN 'Self-pay' ELSE trim(PayorType) END AS payor_type, count(*) AS claim_count
FROM ({CURRENT_CLAIMS_SQL}) GROUP BY 1
"""

CLAIMS_FOR_PAYOR_SQL = f"""
SELECT ClaimID, PayorID, ClaimAmount, ClaimStatus FROM ({MONEY_CLAIMS_SQL})
WHERE upper(trim(PayorID)) = upper(trim('medicaid'))
"""

CLAIMS_BY_STATUS_SQL = f"""
SELECT CASE upper(trim(ClaimStatus)) WHEN 'PENDING' THEN 'Pending' WHEN 'APPROVED' THEN 'Approved'
            WHEN 'REJECTED' THEN 'Rejected' WHEN 'PAID' THEN 'Paid' WHEN 'DENIED' THEN 'Denied'
            ELSE trim(ClaimStatus) END AS status,
       count(*) AS claim_count, CAST(sum(ClaimAmount) AS DECIMAL(20,2)) AS total_claim_amount
FROM ({MONEY_CLAIMS_SQL}) s WHERE ClaimID IN (SELECT ClaimID FROM ({CLAIMS_BRONZE_UPSERT_SQL}))
GROUP BY 1
"""

CLAIM_LINES_REDELIVERED_SQL = """
WITH h AS (SELECT file_name, line AS header FROM claim_files WHERE line_no = 1),
d AS (SELECT f.* FROM claim_files f JOIN h USING (file_name)
      WHERE NOT (trim(f.line) = trim(h.header) OR trim(f.line) = '' OR starts_with(f.line, 'TRAILER,')))
SELECT line, arg_min(file_name, (file_modified, file_name)) AS first_file,
       count(DISTINCT file_name) AS file_count, count(*) AS occurrences
FROM d GROUP BY line HAVING count(DISTINCT file_name) >= 2
"""

TXN_SIGNED_SQL = f"""
SELECT *,
  CAST(CASE WHEN transaction_type IN ('deposit', 'transfer_in') THEN amount_usd ELSE -amount_usd END
       AS DECIMAL(21,3)) AS amount_signed,
  CASE WHEN transaction_type IN ('withdrawal', 'payment') THEN amount_usd ELSE 0 END AS spend,
  epoch_us(transaction_date) AS us
FROM (SELECT *, CAST(CASE WHEN currency = 'EUR' THEN amount * 1.1 WHEN currency = 'GBP' THEN amount * 1.3
                          ELSE amount END AS DECIMAL(21,3)) AS amount_usd
      FROM ({TXN_CLEAN_SQL}))
"""

TXN_METRICS_FULL_SQL = f"""
SELECT *,
  CAST(sum(amount_signed) OVER (PARTITION BY account_id ORDER BY us NULLS FIRST
       RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(31,3)) AS running_balance,
  lag(transaction_date) OVER w AS prev_transaction_date,
  lag(1) OVER w IS NOT NULL AS has_prev,
  CAST(CASE WHEN lag(1) OVER w IS NULL THEN 0
            ELSE date_diff('day', CAST(lag(transaction_date) OVER w AS DATE), CAST(transaction_date AS DATE))
       END AS INTEGER) AS days_since_last_transaction,
  CASE WHEN transaction_date IS NOT NULL THEN count(*) OVER r END AS transaction_count_30d,
  CAST(CASE WHEN transaction_date IS NOT NULL THEN sum(spend) OVER r END AS DECIMAL(31,3)) AS total_spend_30d
FROM ({TXN_SIGNED_SQL})
WINDOW w AS (PARTITION BY account_id ORDER BY transaction_date NULLS FIRST, transaction_id NULLS FIRST),
       r AS (PARTITION BY account_id ORDER BY us RANGE BETWEEN 2592000000000 PRECEDING AND CURRENT ROW)
"""

TXN_METRICS_SQL = f"""
SELECT transaction_id, account_id, transaction_date, amount_signed, running_balance, prev_transaction_date,
       days_since_last_transaction, transaction_count_30d, total_spend_30d
FROM ({TXN_METRICS_FULL_SQL})
"""

TXN_ANOMALIES_SQL = f"""
WITH m AS ({TXN_METRICS_FULL_SQL}),
s AS (SELECT account_id, avg(amount_usd) AS mean, stddev_samp(amount_usd) AS sd FROM m GROUP BY 1)
SELECT transaction_id, account_id, transaction_date, amount_usd,
  coalesce(amount_usd > mean + 3 * sd AND amount_usd > 1000, false) AS is_large_transaction,
  coalesce(is_international AND location NOT IN ('Canada', 'Mexico', 'United Kingdom', 'France', 'Germany'), false)
    AS is_unusual_location,
  coalesce(transaction_count_30d > 100, false) AS is_high_frequency,
  coalesce(has_prev AND epoch_us(transaction_date) - epoch_us(prev_transaction_date) < 864000000, false)
    AS is_rapid_repeat,
  coalesce(amount_usd > mean + 3 * sd AND amount_usd > 1000, false)
    OR coalesce(is_international AND location NOT IN ('Canada', 'Mexico', 'United Kingdom', 'France', 'Germany'), false)
    OR coalesce(has_prev AND epoch_us(transaction_date) - epoch_us(prev_transaction_date) < 864000000, false)
    AS potential_fraud
FROM m JOIN s USING (account_id)
"""

TXN_FILL_LOCATION_SQL = f"""
SELECT transaction_id, account_id, transaction_date, location,
  last_value(location IGNORE NULLS) OVER (PARTITION BY account_id
    ORDER BY transaction_date NULLS FIRST, transaction_id NULLS FIRST
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS location_filled
FROM ({TXN_CLEAN_SQL})
"""

TXN_REPEATED_AMOUNTS_SQL = f"""
SELECT transaction_id, account_id, transaction_date, amount FROM (
  SELECT *, lag(amount, 1) OVER w AS a1, lag(amount, 2) OVER w AS a2 FROM ({TXN_CLEAN_SQL})
  WINDOW w AS (PARTITION BY account_id ORDER BY transaction_date NULLS FIRST, transaction_id NULLS FIRST))
WHERE amount IS NOT NULL AND a1 = amount AND a2 = amount
"""

PROVIDER_TOP_PROCEDURES_SQL = f"""
WITH dimp AS (SELECT DISTINCT * FROM providers),
b AS (SELECT ProviderID, CAST(round(Amount, 2) AS DECIMAL(10,2)) AS Amount FROM ({CURRENT_BILLING_SQL})
      WHERE Amount IS NOT NULL AND ProviderID IN (SELECT ProviderID FROM dimp)),
top AS (SELECT ProviderID, Amount FROM (SELECT *, max(Amount) OVER (PARTITION BY ProviderID) AS mx FROM b)
        WHERE Amount = mx),
e AS (SELECT ProviderID, ProcedureCode FROM ({CURRENT_ENCOUNTERS_SQL})
      WHERE ProviderID IN (SELECT ProviderID FROM dimp))
SELECT p.ProviderID, p.FirstName, p.Specialization, e.ProcedureCode, t.Amount
FROM e JOIN top t USING (ProviderID) JOIN dimp p USING (ProviderID)
"""

TXN_QUALITY_SUITE_WITH_PASSED_SQL = f"""
SELECT "check", "column", failing, failing = 0 AS passed FROM ({TXN_QUALITY_SUITE_SQL})
"""

ACCOUNT_SPEND_DECILES_SQL = f"""
WITH e AS (SELECT *, CAST(CASE WHEN currency = 'EUR' THEN amount * 1.1 WHEN currency = 'GBP' THEN amount * 1.3
                               ELSE amount END AS DECIMAL(21,3)) AS amount_usd FROM ({TXN_CLEAN_SQL})),
t AS (SELECT account_id,
        CAST(coalesce(sum(amount_usd) FILTER (WHERE transaction_type IN ('withdrawal', 'payment')), 0)
             AS DECIMAL(31,3)) AS total_spend
      FROM e GROUP BY 1)
SELECT account_id, total_spend,
       CAST(ntile(10) OVER (ORDER BY total_spend DESC, account_id) AS INTEGER) AS decile
FROM t
"""

BILLING_BRONZE_UPSERT_SQL = CLAIMS_BRONZE_UPSERT_SQL.replace("claims", "billing_txns").replace(
    "ClaimID", "TransactionID")

BILLING_EXPORT_CSV_SQL = f"""
SELECT TransactionID, PatientID, PaidDate, Amount, PaidAmount, ICDCode, ModifiedDate
FROM ({BILLING_BRONZE_UPSERT_SQL})
"""

CLAIMS_COMPACT_SQL = """
SELECT ClaimID, ClaimStatus, ClaimAmount, ModifiedDate, CAST(date_trunc('month', ClaimDate) AS DATE) AS claim_month
FROM claims
"""

CANONICAL_STATUS_SQL = """CASE upper(trim(ClaimStatus)) WHEN 'PENDING' THEN 'Pending' WHEN 'APPROVED' THEN 'Approved'
  WHEN 'REJECTED' THEN 'Rejected' WHEN 'PAID' THEN 'Paid' WHEN 'DENIED' THEN 'Denied' ELSE trim(ClaimStatus) END"""

CANONICAL_PAYOR_TYPE_SQL = """CASE upper(trim(PayorType)) WHEN 'GOVERNMENT' THEN 'Government'
  WHEN 'PRIVATE' THEN 'Private' WHEN 'SELF-PAY' THEN 'Self-pay' ELSE trim(PayorType) END"""

PATIENT_CARE_EPISODES_SQL = f"""
WITH c AS (SELECT PatientID, ServiceDate AS s, ClaimDate AS e, ClaimID FROM ({CURRENT_CLAIMS_SQL})
           WHERE PatientID IS NOT NULL AND ServiceDate IS NOT NULL AND ClaimDate IS NOT NULL
             AND ClaimDate >= ServiceDate),
m AS (SELECT *, max(e) OVER (PARTITION BY PatientID ORDER BY s, e, ClaimID
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM c),
g AS (SELECT *, sum(CASE WHEN prev_end IS NULL OR s > prev_end + 1 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY PatientID ORDER BY s, e, ClaimID ROWS UNBOUNDED PRECEDING) AS grp FROM m)
SELECT PatientID, min(s) AS episode_start, max(e) AS episode_end, count(*) AS claim_count,
       list_sort(list(ClaimID)) AS claim_ids
FROM g GROUP BY PatientID, grp
"""

CLAIMS_VALIDATION_SQL = f"""
WITH c AS ({CURRENT_CLAIMS_SQL}),
enc AS (SELECT EncounterID, ProcedureCode FROM ({CURRENT_ENCOUNTERS_SQL})),
codes AS (SELECT DISTINCT TRY_CAST(CPT_Codes AS INTEGER) AS code FROM procedure_codes
          WHERE TRY_CAST(CPT_Codes AS INTEGER) IS NOT NULL),
prov AS (SELECT DISTINCT ProviderID FROM providers),
f AS (SELECT c.ClaimID,
        c.PatientID IS NULL OR c.ProviderID IS NULL OR c.ServiceDate IS NULL OR c.ClaimAmount IS NULL AS r1,
        coalesce(c.ClaimAmount <= 0, false) AS r2,
        c.EncounterID IS NOT NULL AND (e.EncounterID IS NULL OR e.ProcedureCode IS NULL
                                       OR e.ProcedureCode NOT IN (SELECT code FROM codes)) AS r3,
        c.ProviderID IS NOT NULL AND trim(c.ProviderID) NOT IN (SELECT ProviderID FROM prov) AS r4,
        coalesce(c.ServiceDate > DATE '2025-12-31', false) AS r5,
        coalesce(c.ClaimDate < c.ServiceDate, false) AS r6
      FROM c LEFT JOIN enc e ON c.EncounterID = e.EncounterID)
SELECT ClaimID,
  list_filter([CASE WHEN r1 THEN 'required' END, CASE WHEN r2 THEN 'amount_positive' END,
               CASE WHEN r3 THEN 'known_code' END, CASE WHEN r4 THEN 'known_provider' END,
               CASE WHEN r5 THEN 'no_future_date' END, CASE WHEN r6 THEN 'date_order' END], lambda x: x IS NOT NULL)
    AS failed_rules,
  NOT (r1 OR r2 OR r3 OR r4 OR r5 OR r6) AS is_valid
FROM f
"""

PATIENTS_SCD2_SQL = """
WITH d AS (SELECT DISTINCT * FROM patients),
bad AS (SELECT PatientID FROM d GROUP BY PatientID, ModifiedDate HAVING count(*) > 1),
f AS (SELECT * FROM d WHERE PatientID NOT IN (SELECT PatientID FROM bad)),
l AS (SELECT *, lag(struct_pack(FirstName, LastName, MiddleName, SSN, PhoneNumber, Gender, DOB, Address))
                  OVER (PARTITION BY PatientID ORDER BY ModifiedDate) AS prev
      FROM f),
v AS (SELECT * FROM l WHERE prev IS NULL OR prev IS DISTINCT FROM
        struct_pack(FirstName, LastName, MiddleName, SSN, PhoneNumber, Gender, DOB, Address))
SELECT PatientID, FirstName, LastName, MiddleName, SSN, PhoneNumber, Gender, DOB, Address,
       ModifiedDate AS start_date,
       coalesce(lead(ModifiedDate) OVER (PARTITION BY PatientID ORDER BY ModifiedDate), DATE '9999-12-31')
         AS end_date,
       lead(ModifiedDate) OVER (PARTITION BY PatientID ORDER BY ModifiedDate) IS NULL AS is_current
FROM v
"""

PATIENT_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT * FROM patients),
bad AS (SELECT PatientID FROM d GROUP BY PatientID, ModifiedDate HAVING count(*) > 1),
f AS (SELECT * FROM d WHERE PatientID NOT IN (SELECT PatientID FROM bad)),
dim AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY PatientID ORDER BY ModifiedDate DESC) AS rn
                       FROM f WHERE ModifiedDate < DATE '2025-01-01') WHERE rn = 1),
bat AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY PatientID ORDER BY ModifiedDate DESC) AS rn
                       FROM f WHERE ModifiedDate >= DATE '2025-01-01') WHERE rn = 1)
SELECT b.PatientID,
  CASE WHEN d.PatientID IS NULL THEN 'INSERT' ELSE 'UPDATE' END AS change_type,
  b.LastName, b.Address, b.PhoneNumber, b.ModifiedDate
FROM bat b LEFT JOIN dim d USING (PatientID)
WHERE d.PatientID IS NULL
   OR b.FirstName IS DISTINCT FROM d.FirstName OR b.LastName IS DISTINCT FROM d.LastName
   OR b.MiddleName IS DISTINCT FROM d.MiddleName OR b.SSN IS DISTINCT FROM d.SSN
   OR b.PhoneNumber IS DISTINCT FROM d.PhoneNumber OR b.Gender IS DISTINCT FROM d.Gender
   OR b.DOB IS DISTINCT FROM d.DOB OR b.Address IS DISTINCT FROM d.Address
"""

CLAIMS_RULES_GATE_SQL = """
WITH d AS (SELECT DISTINCT * FROM claims),
s AS (SELECT * FROM (SELECT *, max(ModifiedDate) OVER (PARTITION BY ClaimID) AS mx FROM d) WHERE ModifiedDate = mx)
SELECT 'row_count' AS rule, CAST(count(*) AS DOUBLE) AS value, count(*) > 0 AS passed FROM s
UNION ALL SELECT 'missing_ClaimID', CAST(count(*) FILTER (WHERE ClaimID IS NULL) AS DOUBLE),
  count(*) FILTER (WHERE ClaimID IS NULL) = 0 FROM s
UNION ALL SELECT 'duplicate_ClaimID', CAST(count(ClaimID) - count(DISTINCT ClaimID) AS DOUBLE),
  count(ClaimID) - count(DISTINCT ClaimID) = 0 FROM s
UNION ALL SELECT 'min_ClaimAmount', min(ClaimAmount), coalesce(min(ClaimAmount) >= 0, true) FROM s
UNION ALL SELECT 'min_PaidAmount', min(PaidAmount), coalesce(min(PaidAmount) >= 0, true) FROM s
UNION ALL SELECT 'invalid_ClaimStatus',
  CAST(count(*) FILTER (WHERE ClaimStatus NOT IN ('Paid', 'Pending', 'Denied', 'Rejected', 'Approved')) AS DOUBLE),
  count(*) FILTER (WHERE ClaimStatus NOT IN ('Paid', 'Pending', 'Denied', 'Rejected', 'Approved')) = 0 FROM s
"""

CLAIMS_RESTORE_SQL = """
WITH d AS (SELECT DISTINCT * FROM claims WHERE ClaimID IS NOT NULL),
o AS (SELECT *, count(*) OVER (PARTITION BY ClaimID) AS n FROM (
        SELECT *, max(ModifiedDate) OVER (PARTITION BY ClaimID) AS mx FROM d WHERE ModifiedDate <= DATE '2024-06-30')
      WHERE ModifiedDate = mx),
c AS (SELECT *, count(*) OVER (PARTITION BY ClaimID) AS n FROM (
        SELECT *, max(ModifiedDate) OVER (PARTITION BY ClaimID) AS mx FROM d) WHERE ModifiedDate = mx),
ok_o AS (SELECT DISTINCT ClaimID, ClaimStatus, ClaimAmount, PaidAmount, ModifiedDate FROM o
         WHERE ClaimID NOT IN (SELECT ClaimID FROM o WHERE n > 1) AND ClaimID NOT IN (SELECT ClaimID FROM c WHERE n > 1)),
ok_c AS (SELECT DISTINCT ClaimID, ClaimStatus, ClaimAmount, PaidAmount, ModifiedDate FROM c
         WHERE ClaimID NOT IN (SELECT ClaimID FROM c WHERE n > 1) AND ClaimID NOT IN (SELECT ClaimID FROM o WHERE n > 1))
SELECT coalesce(ok_o.ClaimID, ok_c.ClaimID) AS ClaimID,
  CASE WHEN ok_o.ClaimID IS NULL THEN 'DELETE' WHEN ok_c.ClaimID IS NULL THEN 'INSERT' ELSE 'UPDATE' END AS action,
  ok_o.ClaimStatus, ok_o.ClaimAmount, ok_o.PaidAmount, ok_o.ModifiedDate
FROM ok_o FULL JOIN ok_c ON ok_o.ClaimID = ok_c.ClaimID
WHERE ok_o.ClaimID IS NULL OR ok_c.ClaimID IS NULL
   OR ok_o.ClaimStatus IS DISTINCT FROM ok_c.ClaimStatus OR ok_o.ClaimAmount IS DISTINCT FROM ok_c.ClaimAmount
   OR ok_o.PaidAmount IS DISTINCT FROM ok_c.PaidAmount OR ok_o.ModifiedDate IS DISTINCT FROM ok_c.ModifiedDate
"""

DIM_DIAGNOSES_SQL = """
WITH n AS (SELECT * REPLACE (upper(trim(icd_code)) AS icd_code, upper(trim(parent_code)) AS parent_code)
           FROM icd_codes),
r AS (SELECT *, row_number() OVER (PARTITION BY icd_code ORDER BY updated_date DESC, is_current_flag DESC,
                                   code_description DESC NULLS LAST, icd_code_type DESC NULLS LAST,
                                   parent_code DESC NULLS LAST) AS rn,
             min(inserted_date) OVER (PARTITION BY icd_code) AS first_ins FROM n)
SELECT icd_code, icd_code_type, code_description, parent_code, first_ins AS inserted_date, updated_date,
       true AS is_current_flag
FROM r WHERE rn = 1
"""

ICD_LEAVES_SQL = f"""
WITH RECURSIVE nodes AS (SELECT icd_code, parent_code FROM ({DIM_DIAGNOSES_SQL})),
walk AS (
  SELECT icd_code, icd_code AS root_code, 0 AS depth, icd_code AS path FROM nodes WHERE parent_code IS NULL
  UNION ALL
  SELECT n.icd_code, w.root_code, w.depth + 1, w.path || '/' || n.icd_code
  FROM walk w JOIN nodes n ON n.parent_code = w.icd_code)
SELECT icd_code, root_code, CAST(depth AS INTEGER) AS depth, path FROM walk
WHERE icd_code NOT IN (SELECT parent_code FROM nodes WHERE parent_code IS NOT NULL)
"""

REGISTRY_CANDIDATES_SQL = """
WITH ok AS (SELECT request_id, fetched_at, body FROM registry_payloads
            WHERE http_status = 200 AND json_valid(body)
              AND coalesce(json_array_length(body, '$.results'), 0) > 0),
c AS (SELECT request_id, fetched_at, unnest(json_extract(body, '$.results[*]')) AS r FROM ok),
k AS (SELECT *, CAST(json_extract_string(r, '$.number') AS BIGINT) AS npi_id FROM c),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY npi_id ORDER BY fetched_at DESC, request_id DESC)
                        AS rn FROM k WHERE npi_id IS NOT NULL) WHERE rn = 1)
SELECT * FROM best
"""

REGISTRY_INGEST_SQL = f"""
SELECT npi_id,
  json_extract_string(r, '$.basic.first_name') AS first_name,
  json_extract_string(r, '$.basic.last_name') AS last_name,
  json_extract_string(r, '$.basic.credential') AS credential,
  json_extract_string(r, '$.basic.position') AS position,
  json_extract_string(r, '$.basic.organisation_name') AS organisation_name,
  TRY_CAST(json_extract_string(r, '$.basic.last_updated') AS DATE) AS last_updated,
  json_extract_string(list_filter(json_extract(r, '$.taxonomies[*]'),
                                  lambda t: coalesce(CAST(json_extract_string(t, '$.primary') AS BOOLEAN), false))[1],
                      '$.desc') AS primary_taxonomy,
  fetched_at, request_id
FROM ({REGISTRY_CANDIDATES_SQL})
"""

REGISTRY_TAXONOMIES_SQL = f"""
SELECT npi_id, CAST(pos - 1 AS INTEGER) AS position, json_extract_string(t, '$.code') AS code,
       json_extract_string(t, '$.desc') AS "desc", CAST(json_extract_string(t, '$.primary') AS BOOLEAN) AS is_primary
FROM (SELECT npi_id, unnest(json_extract(r, '$.taxonomies[*]')) AS t,
             unnest(range(1, len(json_extract(r, '$.taxonomies[*]')) + 1)) AS pos
      FROM ({REGISTRY_CANDIDATES_SQL}))
"""

LAYER_ROW_COUNTS_SQL = f"""
SELECT 'landed' AS layer, count(*) AS row_count FROM claims
UNION ALL SELECT 'bronze', count(*) FROM ({CLAIMS_BRONZE_UPSERT_SQL})
UNION ALL SELECT 'rejected', count(DISTINCT ClaimID) FROM (SELECT ClaimID FROM (SELECT DISTINCT * FROM claims
  WHERE ClaimID IS NOT NULL) GROUP BY ClaimID, ModifiedDate HAVING count(*) > 1)
UNION ALL SELECT 'silver', count(*) FROM ({CURRENT_CLAIMS_SQL})
UNION ALL SELECT 'gold', count(*) FROM ({CURRENT_CLAIMS_SQL})
"""


CLAIMS_PROFILE_SQL = """
SELECT 'ClaimID' AS column_name, count(*) FILTER (WHERE ClaimID IS NULL) AS null_count, count(DISTINCT ClaimID) AS distinct_count, min(ClaimID) AS min_value, max(ClaimID) AS max_value FROM claims
UNION ALL
SELECT 'TransactionID' AS column_name, count(*) FILTER (WHERE TransactionID IS NULL) AS null_count, count(DISTINCT TransactionID) AS distinct_count, min(TransactionID) AS min_value, max(TransactionID) AS max_value FROM claims
UNION ALL
SELECT 'PatientID' AS column_name, count(*) FILTER (WHERE PatientID IS NULL) AS null_count, count(DISTINCT PatientID) AS distinct_count, min(PatientID) AS min_value, max(PatientID) AS max_value FROM claims
UNION ALL
SELECT 'EncounterID' AS column_name, count(*) FILTER (WHERE EncounterID IS NULL) AS null_count, count(DISTINCT EncounterID) AS distinct_count, min(EncounterID) AS min_value, max(EncounterID) AS max_value FROM claims
UNION ALL
SELECT 'ProviderID' AS column_name, count(*) FILTER (WHERE ProviderID IS NULL) AS null_count, count(DISTINCT ProviderID) AS distinct_count, min(ProviderID) AS min_value, max(ProviderID) AS max_value FROM claims
UNION ALL
SELECT 'DeptID' AS column_name, count(*) FILTER (WHERE DeptID IS NULL) AS null_count, count(DISTINCT DeptID) AS distinct_count, min(DeptID) AS min_value, max(DeptID) AS max_value FROM claims
UNION ALL
SELECT 'ServiceDate' AS column_name, count(*) FILTER (WHERE ServiceDate IS NULL) AS null_count, count(DISTINCT ServiceDate) AS distinct_count, strftime(min(ServiceDate), '%Y-%m-%d') AS min_value, strftime(max(ServiceDate), '%Y-%m-%d') AS max_value FROM claims
UNION ALL
SELECT 'ClaimDate' AS column_name, count(*) FILTER (WHERE ClaimDate IS NULL) AS null_count, count(DISTINCT ClaimDate) AS distinct_count, strftime(min(ClaimDate), '%Y-%m-%d') AS min_value, strftime(max(ClaimDate), '%Y-%m-%d') AS max_value FROM claims
UNION ALL
SELECT 'PayorID' AS column_name, count(*) FILTER (WHERE PayorID IS NULL) AS null_count, count(DISTINCT PayorID) AS distinct_count, min(PayorID) AS min_value, max(PayorID) AS max_value FROM claims
UNION ALL
SELECT 'ClaimAmount' AS column_name, count(*) FILTER (WHERE ClaimAmount IS NULL) AS null_count, count(DISTINCT ClaimAmount) AS distinct_count, printf('%.2f', min(ClaimAmount)) AS min_value, printf('%.2f', max(ClaimAmount)) AS max_value FROM claims
UNION ALL
SELECT 'PaidAmount' AS column_name, count(*) FILTER (WHERE PaidAmount IS NULL) AS null_count, count(DISTINCT PaidAmount) AS distinct_count, printf('%.2f', min(PaidAmount)) AS min_value, printf('%.2f', max(PaidAmount)) AS max_value FROM claims
UNION ALL
SELECT 'ClaimStatus' AS column_name, count(*) FILTER (WHERE ClaimStatus IS NULL) AS null_count, count(DISTINCT ClaimStatus) AS distinct_count, min(ClaimStatus) AS min_value, max(ClaimStatus) AS max_value FROM claims
UNION ALL
SELECT 'PayorType' AS column_name, count(*) FILTER (WHERE PayorType IS NULL) AS null_count, count(DISTINCT PayorType) AS distinct_count, min(PayorType) AS min_value, max(PayorType) AS max_value FROM claims
UNION ALL
SELECT 'Deductible' AS column_name, count(*) FILTER (WHERE Deductible IS NULL) AS null_count, count(DISTINCT Deductible) AS distinct_count, printf('%.2f', min(Deductible)) AS min_value, printf('%.2f', max(Deductible)) AS max_value FROM claims
UNION ALL
SELECT 'Coinsurance' AS column_name, count(*) FILTER (WHERE Coinsurance IS NULL) AS null_count, count(DISTINCT Coinsurance) AS distinct_count, printf('%.2f', min(Coinsurance)) AS min_value, printf('%.2f', max(Coinsurance)) AS max_value FROM claims
UNION ALL
SELECT 'Copay' AS column_name, count(*) FILTER (WHERE Copay IS NULL) AS null_count, count(DISTINCT Copay) AS distinct_count, printf('%.2f', min(Copay)) AS min_value, printf('%.2f', max(Copay)) AS max_value FROM claims
UNION ALL
SELECT 'InsertDate' AS column_name, count(*) FILTER (WHERE InsertDate IS NULL) AS null_count, count(DISTINCT InsertDate) AS distinct_count, strftime(min(InsertDate), '%Y-%m-%d') AS min_value, strftime(max(InsertDate), '%Y-%m-%d') AS max_value FROM claims
UNION ALL
SELECT 'ModifiedDate' AS column_name, count(*) FILTER (WHERE ModifiedDate IS NULL) AS null_count, count(DISTINCT ModifiedDate) AS distinct_count, strftime(min(ModifiedDate), '%Y-%m-%d') AS min_value, strftime(max(ModifiedDate), '%Y-%m-%d') AS max_value FROM claims
"""

DIM_DEPARTMENTS_SQL = """
SELECT row_number() OVER (ORDER BY DeptID) AS Dept_Dim_Key, DeptID, trim(Name) AS Name
FROM (SELECT DISTINCT ON (DeptID) DeptID, Name FROM departments ORDER BY DeptID)
UNION ALL SELECT 0, 'Unknown', NULL
"""

DIM_PROVIDERS_SQL = """
SELECT row_number() OVER (ORDER BY ProviderID) AS Provider_Dim_Key, *
FROM (SELECT DISTINCT * FROM providers)
UNION ALL SELECT 0, 'Unknown', NULL, NULL, NULL, NULL, NULL
"""

DIM_PATIENTS_SQL = f"""
SELECT row_number() OVER (ORDER BY PatientID) AS Patient_Dim_Key, PatientID, FirstName, LastName, SSN, PhoneNumber,
       Gender, DOB, Address, ModifiedDate
FROM ({CURRENT_PATIENTS_SQL})
UNION ALL SELECT 0, 'Unknown', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
"""

FACT_CLAIMS_SQL = f"""
SELECT c.ClaimID, c.TransactionID, coalesce(p.Patient_Dim_Key, 0) AS Patient_Dim_Key, c.EncounterID,
       coalesce(pr.Provider_Dim_Key, 0) AS Provider_Dim_Key, coalesce(d.Dept_Dim_Key, 0) AS Dept_Dim_Key,
       c.ServiceDate, c.ClaimDate, c.PayorID, c.ClaimAmount, c.PaidAmount, c.ClaimStatus, c.PayorType,
       c.Deductible, c.Coinsurance, c.Copay, c.InsertDate, c.ModifiedDate
FROM ({MONEY_CLAIMS_SQL}) c
LEFT JOIN ({DIM_PATIENTS_SQL}) p ON c.PatientID = p.PatientID AND p.Patient_Dim_Key <> 0
LEFT JOIN ({DIM_PROVIDERS_SQL}) pr ON c.ProviderID = pr.ProviderID AND pr.Provider_Dim_Key <> 0
LEFT JOIN ({DIM_DEPARTMENTS_SQL}) d ON c.DeptID = d.DeptID AND d.Dept_Dim_Key <> 0
"""

FACT_ENCOUNTERS_SQL = f"""
SELECT e.EncounterID, coalesce(p.Patient_Dim_Key, 0) AS Patient_Dim_Key, e.EncounterDate, e.EncounterType,
       coalesce(pr.Provider_Dim_Key, 0) AS Provider_Dim_Key, coalesce(d.Dept_Dim_Key, 0) AS Dept_Dim_Key,
       e.ProcedureCode, e.InsertedDate, e.ModifiedDate
FROM ({CURRENT_ENCOUNTERS_SQL}) e
LEFT JOIN ({DIM_PATIENTS_SQL}) p ON e.PatientID = p.PatientID AND p.Patient_Dim_Key <> 0
LEFT JOIN ({DIM_PROVIDERS_SQL}) pr ON e.ProviderID = pr.ProviderID AND pr.Provider_Dim_Key <> 0
LEFT JOIN ({DIM_DEPARTMENTS_SQL}) d ON e.DepartmentID = d.DeptID AND d.Dept_Dim_Key <> 0
"""

FACT_BILLING_SQL = f"""
SELECT b.TransactionID, b.EncounterID, coalesce(p.Patient_Dim_Key, 0) AS Patient_Dim_Key,
       coalesce(pr.Provider_Dim_Key, 0) AS Provider_Dim_Key, coalesce(d.Dept_Dim_Key, 0) AS Dept_Dim_Key,
       b.VisitDate, b.ServiceDate, b.PaidDate, b.VisitType, CAST(round(b.Amount, 2) AS DECIMAL(10,2)) AS Amount,
       b.AmountType, CAST(round(b.PaidAmount, 2) AS DECIMAL(10,2)) AS PaidAmount, b.ClaimID, b.PayorID,
       b.ProcedureCode, b.ICDCode, b.LineOfBusiness, b.ModifiedDate
FROM ({CURRENT_BILLING_SQL}) b
LEFT JOIN ({DIM_PATIENTS_SQL}) p ON b.PatientID = p.PatientID AND p.Patient_Dim_Key <> 0
LEFT JOIN ({DIM_PROVIDERS_SQL}) pr ON b.ProviderID = pr.ProviderID AND pr.Provider_Dim_Key <> 0
LEFT JOIN ({DIM_DEPARTMENTS_SQL}) d ON b.DeptID = d.DeptID AND d.Dept_Dim_Key <> 0
"""
