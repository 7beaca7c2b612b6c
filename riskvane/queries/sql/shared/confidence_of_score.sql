-- Expression: the confidence level of `avg_risk_score`.
['LOW', 'MEDIUM', 'HIGH'][1 + (abs(avg_risk_score) >= 0.75)::INT + (abs(avg_risk_score) >= 1.5)::INT]
