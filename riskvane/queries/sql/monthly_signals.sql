-- The last three years of signals.
FROM ${signal_history} WHERE month >= DATE '2022-07-01'
