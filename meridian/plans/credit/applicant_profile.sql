-- Count, mean, sample deviation, min, interpolated quartiles and max of every applicant column.
WITH dedup AS (
    SELECT min(row_id) AS row_id, serious_dlq_2yrs, revolving_utilization, age, times_30_59_late, debt_ratio,
           monthly_income, open_credit_lines, times_90_late, real_estate_loans, times_60_89_late, dependents
    FROM applicants
    GROUP BY serious_dlq_2yrs, revolving_utilization, age, times_30_59_late, debt_ratio, monthly_income,
             open_credit_lines, times_90_late, real_estate_loans, times_60_89_late, dependents
), long AS (
    UNPIVOT (SELECT serious_dlq_2yrs::DOUBLE AS serious_dlq_2yrs, revolving_utilization::DOUBLE AS revolving_utilization,
                    age::DOUBLE AS age, times_30_59_late::DOUBLE AS times_30_59_late, debt_ratio::DOUBLE AS debt_ratio,
                    monthly_income::DOUBLE AS monthly_income, open_credit_lines::DOUBLE AS open_credit_lines,
                    times_90_late::DOUBLE AS times_90_late, real_estate_loans::DOUBLE AS real_estate_loans,
                    times_60_89_late::DOUBLE AS times_60_89_late, dependents::DOUBLE AS dependents
             FROM dedup)
    ON serious_dlq_2yrs, revolving_utilization, age, times_30_59_late, debt_ratio, monthly_income, open_credit_lines,
       times_90_late, real_estate_loans, times_60_89_late, dependents
    INTO NAME "column" VALUE value
)
SELECT "column", count(value)::BIGINT AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q75,
       max(value) AS max FROM long GROUP BY "column"
