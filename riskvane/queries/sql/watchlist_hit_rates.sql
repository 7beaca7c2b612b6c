-- Each watchlist's risk-off months against the labelled downturns, over the whole history.
WITH decided AS (
    SELECT watchlist_id, month, ${mean_risk_score} AS avg_risk_score, count(yoy_change_pct) > 0 AS judged
    FROM (SELECT DISTINCT * FROM watchlist_members) JOIN ${score_history} USING (indicator_id)
    GROUP BY ALL
)
SELECT
    watchlist_id,
    count(*) FILTER (judged) AS month_count,
    count(*) FILTER (NOT judged) AS unjudged_months,
    count(*) FILTER (judged AND downturn = 1) AS downturn_months,
    count(*) FILTER (regime = 'RISK_OFF') AS risk_off_months,
    count(*) FILTER (regime = 'RISK_OFF' AND downturn = 1) AS hits,
    hits / nullif(risk_off_months, 0) AS precision,
    hits / nullif(downturn_months, 0) AS recall
FROM (SELECT *, ${regime_of_score} AS regime FROM decided)
JOIN downturn_labels ON label_month = month
GROUP BY watchlist_id
