-- A stream ends in the same decisions as a full build, but for the run's timestamp.
FROM ${monthly_decisions}
