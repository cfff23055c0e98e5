-- Label, ten double features, income and dependents imputed with training medians.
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
), medians AS (
    SELECT quantile_cont(monthly_income, 0.5) AS m_income, quantile_cont(dependents, 0.5) AS m_dep
    FROM split WHERE split = 'train'
)
SELECT row_id, split, CASE WHEN serious_dlq_2yrs = 1 THEN 1.0 ELSE 0.0 END::DOUBLE AS label,
       revolving_utilization::DOUBLE AS revolving_utilization, age::DOUBLE AS age,
       times_30_59_late::DOUBLE AS times_30_59_late, debt_ratio::DOUBLE AS debt_ratio,
       coalesce(monthly_income::DOUBLE, m_income) AS monthly_income, open_credit_lines::DOUBLE AS open_credit_lines,
       times_90_late::DOUBLE AS times_90_late, real_estate_loans::DOUBLE AS real_estate_loans,
       times_60_89_late::DOUBLE AS times_60_89_late, coalesce(dependents::DOUBLE, m_dep) AS dependents
FROM split, medians
