-- The decisions before and after a full refresh a month later.
WITH refreshed AS ${refreshed_observations},
before AS ${monthly_decisions},
after AS (WITH observations AS (FROM refreshed) FROM ${decision_history} WHERE month >= DATE '2022-08-01')
SELECT
    month,
    before.regime AS old_regime,
    before.avg_risk_score AS old_score,
    after.regime AS new_regime,
    after.confidence AS new_confidence,
    after.avg_risk_score AS new_score,
    after.rationale AS new_rationale,
    CASE
        WHEN old_regime = new_regime THEN 'same'
        WHEN old_regime != new_regime THEN 'restated'
        WHEN old_regime IS NULL THEN 'added'
        ELSE 'dropped'
    END AS change
FROM before FULL JOIN after USING (month)
