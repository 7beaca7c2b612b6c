-- Observations more than six robust standard deviations from their series' median.
WITH centred AS (
    SELECT indicator_id, observation_date, value, median_value
    FROM ${measurements}
    JOIN (SELECT indicator_id, quantile_disc(value, 0.5) AS median_value FROM ${measurements} GROUP BY ALL)
        USING (indicator_id)
), spreads AS (
    SELECT indicator_id, quantile_disc(abs(value - median_value), 0.5) AS median_deviation FROM centred GROUP BY ALL
)
SELECT *, (value - median_value) / (1.4826::DOUBLE * nullif(median_deviation, 0)) AS robust_z
FROM centred JOIN spreads USING (indicator_id)
WHERE abs(robust_z) > 6
