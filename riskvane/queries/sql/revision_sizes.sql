-- Last less first value of each figure, summed up by series.
WITH figures AS (
    SELECT
        indicator_id,
        last(value ORDER BY released_at, revision_id) - first(value ORDER BY released_at, revision_id) AS correction
    FROM ${revision_feed}
    WHERE value IS NOT NULL
    GROUP BY indicator_id, observation_date
)
SELECT
    indicator_id,
    count(*) AS figure_count,
    count(*) FILTER (correction > 0) AS revised_up,
    count(*) FILTER (correction < 0) AS revised_down,
    avg(abs(correction)) AS mean_abs_correction,
    max(abs(correction)) AS max_abs_correction
FROM figures
GROUP BY ALL
