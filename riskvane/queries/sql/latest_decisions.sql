-- The three newest decisions.
SELECT month, regime, confidence, rationale FROM ${monthly_decisions} ORDER BY month DESC LIMIT 3
