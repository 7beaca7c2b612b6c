-- Series connected by a shared, non-constant calendar year.
WITH RECURSIVE years AS (
    SELECT indicator_id, year(month) AS year, list(current_value ORDER BY month) AS path
    FROM ${monthly_history}
    GROUP BY ALL
    HAVING count(*) = 12 AND min(current_value) < max(current_value)
), links AS MATERIALIZED (
    SELECT DISTINCT one.indicator_id, other.indicator_id AS linked
    FROM years AS one JOIN years AS other USING (year, path)
), reached AS (
    FROM links
    UNION
    SELECT reached.indicator_id, links.linked FROM reached JOIN links ON links.indicator_id = reached.linked
)
SELECT indicator_id, min(linked) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL HAVING group_size > 1
