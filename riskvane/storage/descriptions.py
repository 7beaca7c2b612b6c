"""Descriptions of the published models and their columns, stored as catalog comments."""

from riskvane.storage import relations

_LOAD_DESCRIPTIONS = {
    "loaded_at": "When the row reached the raw layer.",
    "source": "The feed, desk or venue that delivered the row.",
}
_MONTH_DESCRIPTION = {"month": "The first day of the calendar month."}
_SERIES_DESCRIPTION = {
    "indicator_id": "The series, in upper case and without outer spaces."
}
_METRIC_DESCRIPTIONS = {
    "avg_risk_score": "Mean score of all active listings, from -2 (adverse) to 1 (favourable).",
    "growth_score": "Mean score of the growth listings; null without any.",
    "inflation_score": "Mean score of the inflation listings; null without any.",
    "credit_score": "Mean score of the credit listings; null without any.",
    "unemployment_rate": "The month's mean of the headline unemployment series.",
    "credit_spread": "The month's mean of the headline credit spread series.",
}

# Maps each model to a description of its grain and its column descriptions.
DESCRIPTIONS = {
    relations.CLEAN_OBSERVATIONS: (
        "One raw observation that has a date and a value. Repeats and restatements are all kept.",
        {
            **_SERIES_DESCRIPTION,
            "observation_date": "The day, month or quarter measured.",
            "value": "The figure.",
            **_LOAD_DESCRIPTIONS,
        },
    ),
    relations.CLEAN_PRICES: (
        "One dated quote with a close above zero. A day may have several.",
        {
            "ticker": "The asset, in upper case and without outer spaces.",
            "price_date": "The trading day.",
            "close_price": "The closing price of that day.",
            **_LOAD_DESCRIPTIONS,
        },
    ),
    relations.MONTHLY_SIGNALS: (
        "One recent month in which a series was observed.",
        {
            **_SERIES_DESCRIPTION,
            **_MONTH_DESCRIPTION,
            "current_value": "Mean of the month's finite observations.",
            "mom_change_pct": "Percent change on the previous observed month.",
            "qoq_change_pct": "Percent change on three observed months earlier.",
            "yoy_change_pct": "Percent change on twelve observed months earlier; the signal that is scored.",
            "rolling_3month_avg": "Mean of this and the two previous monthly means.",
        },
    ),
    relations.MONTHLY_SCORECARD: (
        "One month's scores, summed up over all active series.",
        {
            **_MONTH_DESCRIPTION,
            **_METRIC_DESCRIPTIONS,
            "indicator_count": "How many distinct series were scored.",
            "rates_score": "Mean score of the interest rate listings; null without any.",
            "cpi_yoy_change": "Yearly percent change of the headline consumer price series.",
            "calculated_at": "When the run that wrote the scorecard began.",
        },
    ),
    relations.MONTHLY_DECISIONS: (
        "The call for one month.",
        {
            **_MONTH_DESCRIPTION,
            **_METRIC_DESCRIPTIONS,
            "regime": "RISK_ON, NEUTRAL or RISK_OFF, by the mean score.",
            "confidence": "HIGH, MEDIUM or LOW, by how far the mean score is from zero.",
            "rationale": "The figures behind the call as text; null if a headline level is missing.",
            "decision_timestamp": "When the run that made the call began.",
        },
    ),
}
