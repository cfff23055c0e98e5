-- Expected cost per applicant at each threshold (costs 0, 100, 1000, 550); cheapest marked.
WITH per AS (
    SELECT revolving_utilization AS score,
           sum(CASE WHEN serious_dlq_2yrs = 1 THEN 1 ELSE 0 END) AS pos,
           sum(CASE WHEN serious_dlq_2yrs = 1 THEN 0 ELSE 1 END) AS neg
    FROM applicants WHERE revolving_utilization IS NOT NULL GROUP BY revolving_utilization
), tot AS (SELECT sum(pos) AS p, sum(neg) AS n FROM per
), cum AS (
    SELECT score, pos, neg,
           sum(pos) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
           sum(neg) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp
    FROM per
), curve AS (
    SELECT score AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, tp::DOUBLE / p AS tpr, fp::DOUBLE / n AS fpr
    FROM cum, tot
    UNION ALL SELECT NULL, 0, 0, 0.0, 0.0
), costed AS (
    SELECT threshold, 100.0 * (tp + fp) / (p + n) AS pct_flagged,
           (0.0 * (n - fp) + 100.0 * fp + 1000.0 * (p - tp) + 550.0 * tp) / (p + n) AS avg_cost
    FROM curve, tot
)
SELECT threshold, pct_flagged, avg_cost,
       row_number() OVER (ORDER BY avg_cost ASC, pct_flagged ASC) = 1 AS is_min
FROM costed
