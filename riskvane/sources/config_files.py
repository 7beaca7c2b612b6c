"""Read and validate the manually maintained CSV config files for indicators and tickers."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskvane import schemas

_CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE"}
# Match a complete quoted field and a field's opening quote. Possessive quantifiers prevent
# a stack overflow in the regex engine on very long fields.
_QUOTED_FIELD = r'(?<![^,])"(?:[^"]++|"")*+"(?![^,])'
_OPENING_QUOTE = r'(?<![^,])"'
# Match any well-formed fields followed by a quoted field with text after its closing quote.
_TEXT_AFTER_QUOTE = rf'\A(?:(?:{_QUOTED_FIELD}|[^",][^,]*+|),)*+"(?:[^"]++|"")*+"[^,]'


@dataclass(frozen=True)
class ConfigFormat:
    """Schema and maximum key length for one kind of config file. The first column is the key."""

    kind: str
    schema: str
    max_key_length: int


INDICATOR_FORMAT = ConfigFormat(
    "indicators", schemas.CONFIG_INDICATORS, max_key_length=50
)
TICKER_FORMAT = ConfigFormat("tickers", schemas.CONFIG_TICKERS, max_key_length=20)


def read_lines(
    spark: SparkSession, path: str, config_format: ConfigFormat
) -> DataFrame:
    """Read a CSV file, directory or glob as numbered lines for `parse_lines`.

    Lines are numbered within each file split and then offset by the line count of the preceding
    splits, so that no task has to hold a whole file.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line_text"),
    )
    split_keys = ["file_name", "split"]
    running_count = F.sum("count").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets = (
        lines.groupBy(split_keys)
        .count()
        .select(*split_keys, (running_count - F.col("count")).alias("offset"))
    )
    line_no = F.col("offset") + F.row_number().over(
        Window.partitionBy(split_keys).orderBy("position")
    )
    return lines.join(offsets, split_keys).select(
        "file_name",
        F.lit(config_format.kind).alias("file_kind"),
        line_no.cast("int").alias("line_no"),
        "line_text",
    )


def _structure_error(config_format: ConfigFormat) -> Column:
    """Return an error message for malformed quoting or a wrong field count, or null for a well-formed line."""
    expected_count = len(schemas.column_names(config_format.schema))
    unquoted = F.regexp_replace("line_text", _QUOTED_FIELD, "")
    field_count = F.size(F.split(unquoted, ","))
    quote_error = F.when(
        F.col("line_text").rlike(_TEXT_AFTER_QUOTE), "text after a closing quote"
    )
    return F.when(
        unquoted.rlike(_OPENING_QUOTE), quote_error.otherwise("unclosed quote")
    ).when(
        field_count != expected_count,
        F.format_string(f"%d fields, not {expected_count}", field_count),
    )


def _field_error(config_format: ConfigFormat) -> Column:
    key_col = schemas.column_names(config_format.schema)[0]
    max_length = config_format.max_key_length
    return F.when(
        ~F.lower("is_active").isin("true", "false"), "is_active is not true or false"
    ).when(
        F.length(key_col) > max_length,
        f"{key_col} is longer than {max_length} characters",
    )


def parse_lines(lines: DataFrame, config_format: ConfigFormat) -> DataFrame:
    """Parse the lines of one config format into typed columns, with a `reason` for each rejected line.

    Headers and empty lines are skipped. Fields are not trimmed, and empty fields become null.
    """
    columns = schemas.column_names(config_format.schema)
    # Prepend an empty field so the parser does not treat a leading U+FEFF as a byte order mark.
    schema = ", ".join(f"{column} string" for column in ["lead", *columns])
    fields = F.when(
        F.isnull("reason"),
        F.from_csv(F.concat(F.lit(","), "line_text"), schema, _CSV_OPTIONS),
    )
    reason = F.coalesce("reason", _field_error(config_format))
    # explode(array(...)) stops downstream filters from re-evaluating the expression for each predicate.
    return (
        lines.filter(
            (F.col("file_kind") == config_format.kind)
            & F.expr("line_no != 1 AND line_text != ''")
        )
        .select(
            "file_name",
            "line_no",
            "line_text",
            F.explode(F.array(_structure_error(config_format))).alias("reason"),
        )
        .withColumn("fields", F.explode(F.array(fields)))
        .withColumns(
            {column: F.nullif(F.col("fields")[column], F.lit("")) for column in columns}
        )
        .withColumns({"reason": reason, "is_active": F.lower("is_active") == "true"})
        .drop("fields")
    )


def get_accepted_rows(parsed: DataFrame, config_format: ConfigFormat) -> DataFrame:
    """Return the valid config rows, including duplicate and inactive rows."""
    return parsed.filter("reason IS NULL").select(
        schemas.column_names(config_format.schema)
    )


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their file name, line number and rejection reason."""
    return parsed.filter("reason IS NOT NULL").select(
        "file_name", "line_no", "reason", "line_text"
    )
