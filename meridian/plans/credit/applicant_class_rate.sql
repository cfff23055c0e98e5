-- Delinquency rate on each side of the split.
WITH dedup AS (
    SELECT min(row_id) AS row_id, serious_dlq_2yrs, revolving_utilization, age, times_30_59_late, debt_ratio,
           monthly_income, open_credit_lines, times_90_late, real_estate_loans, times_60_89_late, dependents
    FROM applicants
    GROUP BY serious_dlq_2yrs, revolving_utilization, age, times_30_59_late, debt_ratio, monthly_income,
             open_credit_lines, times_90_late, real_estate_loans, times_60_89_late, dependents
), split AS (
    SELECT *, CASE WHEN ('0x' || substr(md5('42:' || CAST(row_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.6
                   THEN 'train' ELSE 'test' END AS split
    FROM dedup
)
SELECT split, count(*)::BIGINT AS n, sum(CASE WHEN serious_dlq_2yrs = 1 THEN 1 ELSE 0 END)::BIGINT AS positives,
       sum(CASE WHEN serious_dlq_2yrs = 1 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS rate
FROM split GROUP BY split
