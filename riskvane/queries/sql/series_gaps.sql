-- Runs of missing months inside each series.
SELECT
    indicator_id,
    (month + INTERVAL 1 MONTH)::DATE AS gap_start,
    (resumes - INTERVAL 1 MONTH)::DATE AS gap_end,
    date_diff('month', gap_start, resumes)::INT AS missing_months
FROM (SELECT *, lead(month) OVER (PARTITION BY indicator_id ORDER BY month) AS resumes FROM ${monthly_history})
WHERE missing_months > 0
