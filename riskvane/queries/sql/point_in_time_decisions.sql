-- Each decision rebuilt from only the rows loaded before three successive cutoffs.
WITH asked AS (
    SELECT *, (month + to_months(age_months) + INTERVAL 14 DAY) AS cutoff
    FROM (
        SELECT month, unnest([0, 1, 2]) AS age_months, avg_risk_score AS final_score, regime AS final_regime
        FROM ${monthly_decisions}
    )
), means AS (
    SELECT cutoff, indicator_id, month, ${exact_mean} AS known_value
    FROM ${measurements}
    JOIN (SELECT DISTINCT cutoff FROM asked) ON epoch_us(loaded_at) < epoch_us(cutoff)
    GROUP BY ALL
), changes AS (
    SELECT
        *,
        lag(known_value, 12) OVER (PARTITION BY cutoff, indicator_id ORDER BY month) AS base,
        (known_value - base) / nullif(base, 0) * 100 AS change,
        10 AS band
    FROM means
), known AS (
    SELECT cutoff, month, count(DISTINCT indicator_id) AS series, ${mean_risk_score} AS avg_risk_score
    FROM (
        SELECT *, ${score_of_change} AS risk_score
        FROM changes JOIN config_indicators USING (indicator_id)
        WHERE is_active
    )
    GROUP BY ALL
)
SELECT
    month,
    age_months,
    ifnull(series, 0) AS known_count,
    avg_risk_score AS known_score,
    ${regime_of_score} AS known_regime,
    ${confidence_of_score} AS known_confidence,
    final_score,
    final_regime,
    ifnull(known_regime != final_regime, false) AS overturned
FROM asked LEFT JOIN known USING (cutoff, month)
