-- Aggregate: the mean of `value`, summed exactly at six decimals.
sum(value::DECIMAL(38, 6))::VARCHAR::DOUBLE / count(*)
