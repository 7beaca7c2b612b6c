-- Every signal with each of its active config rows and its score, over the whole history.
SELECT * EXCLUDE (change, band), ${score_of_change} AS risk_score
FROM (
    SELECT signals.*, category, interpretation, yoy_change_pct AS change, 10 AS band
    FROM ${signal_history} AS signals
    JOIN config_indicators USING (indicator_id)
    WHERE is_active
)
