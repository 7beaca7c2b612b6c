-- Deliveries, distinct revisions and delays by UTC day of release.
SELECT
    make_timestamp(epoch_us(released_at))::DATE AS release_day,
    count(*) AS delivery_count,
    count(DISTINCT revision_id) AS revision_count,
    count(DISTINCT revision_id) FILTER (delay > 3600) AS late_count,
    max(delay) AS max_delay_seconds
FROM (SELECT *, (epoch_us(received_at) - epoch_us(released_at)) / 1e6 AS delay FROM revisions)
GROUP BY ALL
