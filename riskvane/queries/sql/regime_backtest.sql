-- Each watchlist's wealth when every month follows the call for two months earlier, as known at its start.
WITH earned AS (
    SELECT
        month AS held,
        ifnull(avg(return_pct) FILTER (asset_class = 'STOCKS'), 0) AS stocks,
        ifnull(avg(return_pct) FILTER (asset_class = 'BONDS'), 0) AS bonds,
        ifnull(avg(return_pct) FILTER (asset_class = 'METALS'), 0) AS metals
    FROM ${class_returns}
    WHERE month >= DATE '2020-07-01' AND asset_class IN ('STOCKS', 'BONDS', 'METALS')
    GROUP BY ALL
), means AS (
    SELECT held, indicator_id, month, ${exact_mean} AS known_value
    FROM ${measurements} JOIN earned ON epoch_us(loaded_at) < epoch_us(held::TIMESTAMP)
    GROUP BY ALL
), changes AS (
    SELECT
        *,
        lag(known_value, 12) OVER (PARTITION BY held, indicator_id ORDER BY month) AS base,
        (known_value - base) / nullif(base, 0) * 100 AS change,
        10 AS band
    FROM means
    QUALIFY month + INTERVAL 2 MONTH = held
), scored AS (
    SELECT *, ${score_of_change} AS risk_score
    FROM changes JOIN config_indicators USING (indicator_id)
    WHERE is_active
), calls AS (
    SELECT watchlist_id, held, ${mean_risk_score} AS avg_risk_score
    FROM (SELECT DISTINCT * FROM watchlist_members) JOIN scored USING (indicator_id)
    GROUP BY ALL
), steered AS (
    SELECT
        *,
        (stocks + bonds + metals) / 3 AS thirds,
        CASE regime WHEN 'RISK_ON' THEN stocks WHEN 'RISK_OFF' THEN (bonds + metals) / 2 ELSE thirds END AS return_pct
    FROM (FROM (SELECT DISTINCT watchlist_id FROM watchlist_members), earned)
    LEFT JOIN (SELECT *, ${regime_of_score} AS regime FROM calls) USING (watchlist_id, held)
), grown AS (
    SELECT
        watchlist_id, held AS month, regime, return_pct,
        product(1 + return_pct / 100) OVER so_far AS wealth,
        product(1 + thirds / 100) OVER so_far AS benchmark_wealth
    FROM steered
    WINDOW so_far AS (PARTITION BY watchlist_id ORDER BY held)
)
SELECT *, (wealth / greatest(max(wealth) OVER (PARTITION BY watchlist_id ORDER BY month), 1) - 1) * 100 AS drawdown_pct
FROM grown
