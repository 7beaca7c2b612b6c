"""Constants and tunable parameters for the scoring method."""

from dataclasses import dataclass

# Interpretation of a configured series: which direction of change indicates higher risk.
HIGHER_IS_RISKIER = "HIGHER_IS_RISKIER"
LOWER_IS_RISKIER = "LOWER_IS_RISKIER"
INTERPRETATIONS = (HIGHER_IS_RISKIER, LOWER_IS_RISKIER)

# Categories with a dedicated scorecard column.
CATEGORIES = ("GROWTH", "INFLATION", "RATES", "CREDIT")

# Decision labels.
REGIMES = ("RISK_ON", "NEUTRAL", "RISK_OFF")
CONFIDENCE_LEVELS = ("HIGH", "MEDIUM", "LOW")

# Values of the `source` column for observations from the data provider and the revision feed.
PROVIDER_SOURCE = "FRED_API"
REVISION_SOURCE = "REVISION"


@dataclass(frozen=True)
class Rules:
    """Scoring thresholds, lookback windows and headline series. The defaults define the standard method.

    Attributes:
        band: Year-over-year change, in percent, beyond which a move counts as strong.
        risk_on_from: Minimum mean score for a risk-on month.
        risk_off_up_to: Maximum mean score for a risk-off month.
        high_confidence_from: Minimum absolute mean score for high confidence.
        medium_confidence_from: Minimum absolute mean score for medium confidence.
        fetch_days: Days of history requested from the provider.
        signal_months: Months of signals retained before the run date; None retains all.
        decision_months: Months of decisions retained before the run date.
        fail_on_zero_base: Whether a percent change with a zero denominator fails the run. Otherwise
            the change is null and is scored like any other missing change.
        unemployment_id: Series whose level is reported as the unemployment rate.
        consumer_prices_id: Series whose year-over-year change is reported as inflation.
        credit_spread_id: Series whose level is reported as the credit spread.
    """

    band: float = 10.0
    risk_on_from: float = 0.5
    risk_off_up_to: float = -1.0
    high_confidence_from: float = 1.5
    medium_confidence_from: float = 0.75
    fetch_days: int = 1825
    signal_months: int | None = 36
    decision_months: int = 60
    fail_on_zero_base: bool = False
    unemployment_id: str = "JOBLESS_RATE"
    consumer_prices_id: str = "PRICE_LEVEL"
    credit_spread_id: str = "RISK_SPREAD"


DEFAULT_RULES = Rules()
