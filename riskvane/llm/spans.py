"""Merge byte ranges and remove them from documents."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskvane.llm.documents import KEY, join_results, unwrap_rows, utf8_bytes


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent `[start, end)` spans within each document."""
    doc_window = Window.partitionBy(KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("opens").over(doc_window))
        .groupBy(*KEY, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def collect_spans(spans: DataFrame) -> DataFrame:
    """Collect each document's spans into a sorted `spans` array, whose size is bounded by the document length."""
    return spans.groupBy(KEY).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def _slices_outside_spans(data: pa.Scalar, spans: pa.Scalar) -> list[bytes]:
    content = data.as_py()
    boundaries = [
        0,
        *(span[field] for span in spans.as_py() for field in ("start", "end")),
        len(content),
    ]
    return [content[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]


def _remove_spans_as_bytes(data: pa.Array, spans: pa.Array) -> pa.Array:
    cleaned = (
        b"".join(_slices_outside_spans(*row)) if row[0].is_valid else None
        for row in zip(data, spans)
    )
    return pa.array(cleaned, pa.binary(), size=len(data))


def _remove_spans_as_text(data: pa.Array, spans: pa.Array) -> pa.Array:
    cleaned = (
        (
            "".join(
                part.decode(errors="ignore") for part in _slices_outside_spans(*row)
            )
            if row[0].is_valid
            else None
        )
        for row in zip(data, spans)
    )
    return pa.array(cleaned, pa.string(), size=len(data))


def remove_spans(
    docs: DataFrame, spans_by_doc: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Remove disjoint spans, as grouped by `collect_spans`. Only affected texts are sent to the Python UDFs.

    The text column is replaced with the remaining text, dropping any character split by a span boundary.
    Adds the columns `n_bytes` (original size), `n_removed`, `spans` (end-exclusive byte offsets) and
    `kept_bytes` (the exact remaining bytes).
    """
    text = F.col("row")[text_col]
    has_spans = F.col("spans").isNotNull()
    udf_args = F.when(has_spans, utf8_bytes(text)), F.col("spans")
    spans = F.coalesce("spans", F.array())
    output_cols = {
        text_col: F.coalesce(
            F.arrow_udf(_remove_spans_as_text, "string")(*udf_args), text
        ),
        "n_bytes": F.octet_length(utf8_bytes(text)).cast("long"),
        "n_removed": F.aggregate(
            spans,
            F.lit(0).cast("long"),
            lambda total, span: total + span.end - span.start,
        ),
        "spans": spans,
        "kept_bytes": F.coalesce(
            F.arrow_udf(_remove_spans_as_bytes, "binary")(*udf_args), utf8_bytes(text)
        ),
    }
    return unwrap_rows(join_results(docs, spans_by_doc, id_col, text_col), output_cols)
