-- The decisions under each lag and band.
WITH settings AS (
    SELECT *, CASE lag_rows WHEN 1 THEN mom_change_pct WHEN 3 THEN qoq_change_pct ELSE yoy_change_pct END AS change
    FROM (
        SELECT *, unnest([2, 5, 10, 15, 20]) AS band
        FROM (SELECT * EXCLUDE (risk_score), unnest([1, 3, 12]) AS lag_rows FROM ${score_history})
    )
    WHERE month >= DATE '2022-07-01'
), means AS (
    SELECT lag_rows, band, month, ${mean_risk_score} AS avg_risk_score
    FROM (SELECT *, ${score_of_change} AS risk_score FROM settings)
    GROUP BY ALL
), labelled AS (
    SELECT *, ${regime_of_score} AS regime, ${confidence_of_score} AS confidence FROM means
)
SELECT labelled.*, labelled.regime != standard.regime AS differs
FROM labelled JOIN ${monthly_decisions} AS standard USING (month)
