-- Applicants equal in every column but row_id keep the smallest row_id.
WITH dedup AS (
    SELECT min(row_id) AS row_id, serious_dlq_2yrs, revolving_utilization, age, times_30_59_late, debt_ratio,
           monthly_income, open_credit_lines, times_90_late, real_estate_loans, times_60_89_late, dependents
    FROM applicants
    GROUP BY serious_dlq_2yrs, revolving_utilization, age, times_30_59_late, debt_ratio, monthly_income,
             open_credit_lines, times_90_late, real_estate_loans, times_60_89_late, dependents
)
SELECT * FROM dedup
