-- Days from the start of a month to the UTC day of its first load, summed up by series.
SELECT
    indicator_id,
    count(*) AS month_count,
    quantile_disc(lag, 0.5) AS usual_lag_days,
    quantile_disc(lag, 0.9) AS slow_lag_days,
    max(lag) AS worst_lag_days
FROM (
    SELECT indicator_id, (make_timestamp(epoch_us(min(loaded_at)))::DATE - month)::INT AS lag
    FROM ${measurements}
    WHERE loaded_at IS NOT NULL
    GROUP BY indicator_id, month
)
GROUP BY ALL
