"""Parse the data provider's JSON responses."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskvane.rules import DEFAULT_RULES, Rules

_ENTRY_SCHEMA = "struct<date: string, value: string>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ISO_DATE = r"\A\d{4}-\d{2}-\d{2}\z"
_DECIMAL_NUMBER = r"\A[+-]?(?:\d++\.?\d*+|\.\d+)(?:[eE][+-]?\d+)?\z"


def get_fetch_window(as_of: date, rules: Rules = DEFAULT_RULES) -> tuple[date, date]:
    """Return the inclusive start and end dates of a load."""
    return as_of - timedelta(days=rules.fetch_days), as_of


def _body_checksum() -> Column:
    return F.xxhash64("body").cast("string")


def _parse_envelope(entry_type: str) -> Column:
    """Parse the body as the first element of a JSON array, followed by a checksum sentinel (`seal`).

    Spark's JSON parser ignores trailing content after a valid value. The sentinel is the second element only
    if the body is exactly one JSON value, and a body cannot forge it because it is the hash of that body.
    """
    wrapped = F.concat(
        F.lit("["), "body", F.lit(',{"seal":"'), _body_checksum(), F.lit('"}]')
    )
    return F.from_json(
        wrapped,
        f"array<struct<observations: array<{entry_type}>, seal: string>>",
        _STRICT_JSON_OPTIONS,
    )


def _extract_observations(envelope: Column) -> Column:
    return F.when(
        F.get(envelope, 1)["seal"] == _body_checksum(),
        F.get(envelope, 0)["observations"],
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response into either an array of `entries` with string fields or an `error`.

    A response is valid if its status is 200 and its body is a complete JSON object with an
    observations array, which may be empty.
    """
    status = F.col("http_status")
    # A single non-object element fails the typed parse, so fall back to parsing each element separately.
    raw_entries = _extract_observations(_parse_envelope("string"))
    fallback_entries = F.transform(
        raw_entries,
        lambda entry: F.from_json(entry, _ENTRY_SCHEMA, _STRICT_JSON_OPTIONS),
    )
    entries = F.when(
        status == 200,
        F.coalesce(_extract_observations(F.col("envelope")), fallback_entries),
    )
    error = (
        F.when(status.isNull(), "no answer")
        .when(status != 200, F.format_string("HTTP status %d", status))
        .when(F.isnull("entries"), "body is not a complete list of observations")
    )
    return (
        responses.withColumn(
            "envelope", F.when(status == 200, _parse_envelope(_ENTRY_SCHEMA))
        )
        .withColumn("entries", entries)
        .select(
            "response_id",
            "fred_series_id",
            "requested_at",
            "entries",
            error.alias("error"),
        )
    )


def cast_entries(entries: Column, as_of: date, rules: Rules = DEFAULT_RULES) -> Column:
    """Cast entries and keep those with a valid date in the fetch window. Non-numeric or infinite values become null."""

    def cast_entry(entry: Column) -> Column:
        raw_date = entry["date"]
        raw_value = entry["value"]
        numeric_value = F.when(
            raw_value.rlike(_DECIMAL_NUMBER), raw_value.try_cast("double")
        )
        return F.struct(
            F.when(raw_date.rlike(_ISO_DATE), raw_date.try_cast("date")).alias(
                "observation_date"
            ),
            F.when(
                F.abs(raw_value.try_cast("double")) < float("inf"), numeric_value
            ).alias("value"),
        )

    start, end = get_fetch_window(as_of, rules)
    return F.filter(
        F.transform(entries, cast_entry),
        lambda entry: entry["observation_date"].between(start, end),
    )


def drop_null_entries(entries: Column) -> Column:
    """Drop entries with a null value from the output of `cast_entries`."""
    return F.filter(entries, lambda entry: entry["value"].isNotNull())
