-- The last three years of the scorecard, but for the run's timestamp.
FROM ${scorecard_history} WHERE month >= DATE '2022-07-01'
