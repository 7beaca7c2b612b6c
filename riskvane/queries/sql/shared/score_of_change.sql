-- Expression: the score of `change` under `interpretation` and `band`. Each limit passed costs a point.
CASE interpretation
    WHEN 'HIGHER_IS_RISKIER' THEN coalesce(1 - (change > -band)::INT - (change > 0)::INT - (change > band)::INT, 1)
    WHEN 'LOWER_IS_RISKIER' THEN coalesce(1 - (change < band)::INT - (change < 0)::INT - (change < -band)::INT, 1)
    ELSE 0
END
