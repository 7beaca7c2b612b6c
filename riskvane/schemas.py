"""Explicit schemas for the input tables. Schema inference is never used."""

OBSERVATIONS = "indicator_id string, observation_date date, value double, loaded_at timestamp, source string"
MARKET_PRICES = "ticker string, price_date date, close_price double, loaded_at timestamp, source string"
CONFIG_INDICATORS = (
    "indicator_id string, indicator_name string, category string, fred_series_id string, "
    "interpretation string, is_active boolean, notes string"
)
CONFIG_TICKERS = (
    "ticker string, asset_name string, asset_class string, is_active boolean"
)
CONFIG_LINES = "file_name string, file_kind string, line_no int, line_text string"
PROVIDER_RESPONSES = "response_id bigint, fred_series_id string, requested_at timestamp, http_status int, body string"
REVISIONS = (
    "revision_id bigint, indicator_id string, observation_date date, value double, "
    "released_at timestamp, received_at timestamp"
)
WATCHLIST_MEMBERS = "watchlist_id bigint, indicator_id string"
DOWNTURN_LABELS = "label_month date, downturn int"

INPUT_TABLES = {
    "observations": OBSERVATIONS,
    "market_prices": MARKET_PRICES,
    "config_indicators": CONFIG_INDICATORS,
    "config_tickers": CONFIG_TICKERS,
    "config_lines": CONFIG_LINES,
    "provider_responses": PROVIDER_RESPONSES,
    "revisions": REVISIONS,
    "watchlist_members": WATCHLIST_MEMBERS,
    "downturn_labels": DOWNTURN_LABELS,
}


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema, in order."""
    return [field.split()[0] for field in schema.split(",")]
