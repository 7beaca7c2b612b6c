-- The decisions from the CSV lines and the replies alone, but for the run's timestamp.
WITH config_indicators AS ${load_indicator_config},
observations AS ${reloaded_observations}
FROM ${decision_history} WHERE month >= DATE '2022-08-01'
