-- The last five years of decisions, but for the run's timestamp.
FROM ${decision_history} WHERE month >= DATE '2020-07-01'
