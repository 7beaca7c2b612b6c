"""Bronze layer: normalise keys and drop invalid rows. Duplicates are kept."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskvane.functions.expressions import is_finite, normalize_key

_OBSERVATION_COLUMNS = (
    f"{normalize_key('indicator_id')} AS indicator_id",
    "observation_date",
    "value",
    "loaded_at",
    "source",
)
_VALID_OBSERVATION_FILTER = "observation_date IS NOT NULL AND value IS NOT NULL"

_PRICE_COLUMNS = (
    f"{normalize_key('ticker')} AS ticker",
    "price_date",
    "close_price",
    "loaded_at",
    "source",
)
# NaN > 0 in Spark, but Parquet statistics omit NaN, so check it explicitly or predicate pushdown could drop it.
_VALID_PRICE_FILTER = (
    "price_date IS NOT NULL AND (close_price > 0 OR isnan(close_price))"
)

CLEAN_OBSERVATIONS_VIEW = f"SELECT {', '.join(_OBSERVATION_COLUMNS)} FROM {{source}} WHERE {_VALID_OBSERVATION_FILTER}"
CLEAN_PRICES_VIEW = (
    f"SELECT {', '.join(_PRICE_COLUMNS)} FROM {{source}} WHERE {_VALID_PRICE_FILTER}"
)


def clean_observations(observations: DataFrame) -> DataFrame:
    """Drop observations with a null date or value and normalise series ids."""
    return observations.filter(_VALID_OBSERVATION_FILTER).selectExpr(
        *_OBSERVATION_COLUMNS
    )


def get_rejected_observations(observations: DataFrame) -> DataFrame:
    """The rows that `clean_observations` drops, unchanged, with a `reason`."""
    reason = F.concat_ws(
        ", ",
        F.when(F.isnull("observation_date"), "missing date"),
        F.when(F.isnull("value"), "missing value"),
    )
    return observations.filter(f"NOT ({_VALID_OBSERVATION_FILTER})").withColumn(
        "reason", reason
    )


def measurements(observations: DataFrame) -> DataFrame:
    """Return cleaned observations with a non-null series id and a finite value, the input to all statistics."""
    return clean_observations(
        observations.filter(f"indicator_id IS NOT NULL AND {is_finite('value')}")
    )


def clean_prices(prices: DataFrame) -> DataFrame:
    """Keep prices with a non-null date and a positive or NaN close, and normalise tickers."""
    return prices.filter(_VALID_PRICE_FILTER).selectExpr(*_PRICE_COLUMNS)


def filter_finite_prices(prices: DataFrame) -> DataFrame:
    """Return cleaned prices with a finite close."""
    return clean_prices(prices).filter(is_finite("close_price"))
