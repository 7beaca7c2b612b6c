-- Aggregate: the mean of `risk_score` to two decimals.
round(avg(risk_score)::DECIMAL(38, 8), 2)::DOUBLE
