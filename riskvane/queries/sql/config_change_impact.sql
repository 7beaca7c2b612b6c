-- The decisions under the stored and the edited indicator list.
WITH before AS ${risk_scores},
after AS (WITH config_indicators AS ${load_indicator_config} FROM ${risk_scores}),
editions AS (SELECT false AS edited, * FROM before UNION ALL SELECT true, * FROM after),
decided AS (
    SELECT *, ${regime_of_score} AS regime
    FROM (
        SELECT edited, month, count(DISTINCT indicator_id) AS series, ${mean_risk_score} AS avg_risk_score
        FROM editions
        GROUP BY ALL
    )
), score_sets AS (
    SELECT
        month,
        list(DISTINCT risk_score ORDER BY risk_score) FILTER (NOT edited) AS old_set,
        list(DISTINCT risk_score ORDER BY risk_score) FILTER (edited) AS new_set
    FROM editions
    GROUP BY month, indicator_id
)
SELECT
    month,
    stored.series AS old_count,
    changed.series AS new_count,
    stored.avg_risk_score AS old_score,
    changed.avg_risk_score AS new_score,
    stored.regime AS old_regime,
    changed.regime AS new_regime,
    count(*) FILTER (old_set IS NULL) AS series_added,
    count(*) FILTER (new_set IS NULL) AS series_removed,
    count(*) FILTER (old_set != new_set) AS series_rescored
FROM score_sets
LEFT JOIN (FROM decided WHERE NOT edited) AS stored USING (month)
LEFT JOIN (FROM decided WHERE edited) AS changed USING (month)
GROUP BY ALL
