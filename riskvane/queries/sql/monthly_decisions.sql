-- The last three years of decisions, but for the run's timestamp.
FROM ${decision_history} WHERE month >= DATE '2022-07-01'
