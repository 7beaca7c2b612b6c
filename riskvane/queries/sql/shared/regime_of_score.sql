-- Expression: the regime of `avg_risk_score`.
['RISK_OFF', 'NEUTRAL', 'RISK_ON'][1 + (avg_risk_score > -1)::INT + (avg_risk_score >= 0.5)::INT]
