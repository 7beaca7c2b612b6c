-- The signals rebuilt in full from the merged observations.
WITH merged AS ${merge_revisions}
FROM (WITH observations AS (FROM merged) FROM ${monthly_signals})
