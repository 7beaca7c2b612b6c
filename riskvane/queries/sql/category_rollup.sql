-- Scores by period and category, with subtotals.
SELECT
    grain,
    CASE WHEN grain != 'all' THEN date_trunc(grain, month)::DATE END AS period_start,
    grouping(category) = 1 AS all_categories,
    category,
    count(*) AS score_count,
    count(DISTINCT indicator_id) AS series_count,
    avg(risk_score) AS mean_score,
    avg((risk_score < 0)::INT) AS adverse_share
FROM (SELECT *, unnest(['month', 'quarter', 'year', 'all']) AS grain FROM ${risk_scores})
GROUP BY GROUPING SETS ((grain, period_start, category), (grain, period_start))
