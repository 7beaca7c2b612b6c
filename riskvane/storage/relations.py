"""Layer and schema definitions for every table and view that the jobs maintain."""

from dataclasses import dataclass
from enum import StrEnum, auto

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskvane import schemas


class RelationKind(StrEnum):
    """Materialization strategy: full overwrite, view, upsert by key, or streaming append."""

    TABLE = auto()
    VIEW = auto()
    KEYED = auto()
    APPENDED = auto()


@dataclass(frozen=True)
class Relation:
    """A named table or view. Setting `key` forces `kind` to `KEYED`."""

    layer: str
    name: str
    schema: str
    key: tuple[str, ...] = ()
    kind: RelationKind = RelationKind.TABLE

    def __post_init__(self):
        if self.key:
            object.__setattr__(self, "kind", RelationKind.KEYED)

    @property
    def columns(self) -> list[str]:
        """The column names in schema order."""
        return schemas.column_names(self.schema)

    def conform(self, df: DataFrame) -> DataFrame:
        """Conform `df` to the declared schema, raising on missing columns or incompatible types."""
        return df.select(self.columns).to(StructType.fromDDL(self.schema))

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the declared schema."""
        fields = StructType.fromDDL(self.schema)
        return (
            spark.range(0)
            .select([F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
            .limit(0)
        )


_REJECTED_LINES_SCHEMA = (
    "file_name string, line_no int, reason string, line_text string"
)
_SIGNALS_SCHEMA = (
    "indicator_id string, month date, current_value double, mom_change_pct double, "
    "qoq_change_pct double, yoy_change_pct double, rolling_3month_avg double"
)

# Monthly build.
OBSERVATIONS = Relation("raw", "observations", schemas.OBSERVATIONS)
MARKET_PRICES = Relation("raw", "market_prices", schemas.MARKET_PRICES)
CONFIG_INDICATORS = Relation("raw", "config_indicators", schemas.CONFIG_INDICATORS)
CONFIG_TICKERS = Relation("raw", "config_tickers", schemas.CONFIG_TICKERS)
REJECTED_INDICATOR_LINES = Relation(
    "raw", "rejected_indicator_lines", _REJECTED_LINES_SCHEMA
)
REJECTED_TICKER_LINES = Relation("raw", "rejected_ticker_lines", _REJECTED_LINES_SCHEMA)
PROVIDER_RESPONSES = Relation("raw", "provider_responses", schemas.PROVIDER_RESPONSES)
LANDED_REPLIES = Relation(
    "raw",
    "landed_replies",
    f"{schemas.PROVIDER_RESPONSES}, first_day date, last_day date",
    key=("fred_series_id",),
)
LOAD_AUDIT = Relation(
    "raw",
    "load_audit",
    "indicator_id string, fred_series_id string, status string, calls bigint, fetched bigint, "
    "kept bigint, error string",
)
CLEAN_OBSERVATIONS = Relation(
    "bronze", "clean_observations", schemas.OBSERVATIONS, kind=RelationKind.VIEW
)
CLEAN_PRICES = Relation(
    "bronze", "clean_prices", schemas.MARKET_PRICES, kind=RelationKind.VIEW
)
MONTHLY_SIGNALS = Relation(
    "silver", "monthly_signals", _SIGNALS_SCHEMA, kind=RelationKind.VIEW
)
MONTHLY_SCORECARD = Relation(
    "gold",
    "monthly_scorecard",
    "month date, indicator_count bigint, avg_risk_score double, growth_score double, "
    "inflation_score double, rates_score double, credit_score double, unemployment_rate double, "
    "cpi_yoy_change double, credit_spread double, calculated_at timestamp",
)
MONTHLY_DECISIONS = Relation(
    "decisions",
    "monthly_decisions",
    "month date, regime string, confidence string, avg_risk_score double, growth_score double, "
    "inflation_score double, credit_score double, unemployment_rate double, credit_spread double, "
    "rationale string, decision_timestamp timestamp",
)
QUALITY_REPORT = Relation(
    "gold",
    "quality_report",
    "relation string, column_name string, check_name string, failures bigint, passed boolean",
)

# Watchlists.
WATCHLIST_DECISIONS = Relation(
    "decisions",
    "watchlist_decisions",
    "watchlist_id bigint, month date, indicator_count bigint, avg_risk_score double, regime string, "
    "confidence string",
)
REGIME_ALERTS = Relation(
    "decisions",
    "regime_alerts",
    "watchlist_id bigint, month date, previous_month date, previous_regime string, regime string, "
    "confidence string, avg_risk_score double",
    key=("watchlist_id", "month"),
)

# Restatements and the revision feed.
COMPACT_OBSERVATIONS = Relation(
    "bronze", "compact_observations", f"{schemas.OBSERVATIONS}, row_count bigint"
)
OBSERVATION_VERSIONS = Relation(
    "bronze",
    "observation_versions",
    "indicator_id string, observation_date date, version int, revision_id bigint, value double, "
    "valid_from timestamp, valid_to timestamp",
)
REVISED_OBSERVATIONS = Relation(
    "bronze",
    "revised_observations",
    f"{schemas.OBSERVATIONS}, released_at timestamp, revision_id bigint",
    key=("indicator_id", "observation_date"),
)
FIGURE_TOTALS = Relation(
    "silver",
    "figure_totals",
    "indicator_id string, observation_date date, observation_count bigint, sum_slabs double, sum_blocks bigint, "
    "sum_units bigint, sum_millionths bigint, released_at timestamp, revision_id bigint",
    key=("indicator_id", "observation_date"),
)
REVISED_SIGNALS = Relation(
    "silver", "revised_signals", _SIGNALS_SCHEMA, key=("indicator_id",)
)

# Streaming jobs.
STREAMED_OBSERVATIONS = Relation(
    "bronze", "streamed_observations", schemas.OBSERVATIONS, kind=RelationKind.APPENDED
)
REJECTED_OBSERVATIONS = Relation(
    "bronze",
    "rejected_observations",
    f"{schemas.OBSERVATIONS}, reason string",
    kind=RelationKind.APPENDED,
)
LIVE_OBSERVATIONS = Relation(
    "bronze",
    "live_observations",
    "indicator_id string, observation_date date, value double, source string, response_id bigint",
    key=("indicator_id",),
)
APPLIED_REPLIES = Relation(
    "raw",
    "applied_replies",
    "indicator_id string, response_id bigint",
    key=("indicator_id",),
)
FAILED_REPLIES = Relation(
    "raw",
    "failed_replies",
    "response_id bigint, fred_series_id string, requested_at timestamp, error string",
    key=("response_id",),
)
LIVE_MONTHLY_MEANS = Relation(
    "silver",
    "live_monthly_means",
    "indicator_id string, month date, observation_count bigint, current_value double, "
    "last_loaded_at timestamp",
    key=("indicator_id", "month"),
)
LIVE_SCORING_MEANS = Relation(
    "silver",
    "live_scoring_means",
    "indicator_id string, month date, current_value double",
    key=("indicator_id", "month"),
)
LIVE_SCORES = Relation(
    "gold",
    "live_scores",
    "score_group int, indicator_id string, month date, category string, weight bigint, first_listing boolean, "
    "current_value double, yoy_change_pct double, risk_score int",
    key=("score_group", "indicator_id"),
)
LIVE_SUBTOTALS = Relation(
    "gold",
    "live_subtotals",
    "score_group int, month date, category string, risk_score int, indicator_id string, weight bigint, "
    "series_count bigint, current_value double, yoy_change_pct double",
    key=("score_group",),
)
LIVE_PRICE_BARS = Relation(
    "silver",
    "live_price_bars",
    "ticker string, month date, open_price double, high_price double, low_price double, "
    "close_price double, quote_count bigint",
    key=("ticker", "month"),
)
LAST_REVISIONS = Relation(
    "bronze",
    "last_revisions",
    schemas.REVISIONS,
    key=("indicator_id", "observation_date"),
)
CURRENT_VALUES = Relation(
    "silver",
    "current_values",
    "indicator_id string, observation_date date, value double, revision_id bigint, released_at timestamp",
    key=("indicator_id",),
)
RELEASES = Relation(
    "bronze",
    "releases",
    schemas.REVISIONS,
    key=("indicator_id", "observation_date", "revision_id"),
)
REVISION_ALERTS = Relation(
    "gold",
    "revision_alerts",
    "revision_id bigint, previous_revision_id bigint, indicator_id string, observation_date date, "
    "old_value double, new_value double, change_pct double",
    key=("revision_id",),
)
RELEASE_DELAYS = Relation(
    "gold",
    "release_delays",
    "release_day date, delivery_count bigint, revision_count bigint, late_count bigint, "
    "max_delay_seconds double",
    key=("release_day",),
)
