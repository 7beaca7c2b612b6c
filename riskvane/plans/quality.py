"""Data quality checks for the published layers."""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskvane.operators.checks import Check, union_by_relation, build_check_report
from riskvane.plans.layers import MODEL_DATE_COLUMNS, Publication, describe_layers
from riskvane.rules import CONFIDENCE_LEVELS, REGIMES
from riskvane.storage import relations
from riskvane.storage.relations import Relation
from riskvane.storage.store import Store

log = logging.getLogger(__name__)

CHECKS = {
    relations.CLEAN_OBSERVATIONS: (
        Check("indicator_id", "not_null"),
        Check("observation_date", "not_null"),
        Check("value", "not_null"),
    ),
    relations.MONTHLY_SIGNALS: (
        Check("indicator_id", "not_null"),
        Check("month", "not_null"),
    ),
    relations.MONTHLY_SCORECARD: (Check("month", "not_null"), Check("month", "unique")),
    relations.MONTHLY_DECISIONS: (
        Check("month", "not_null"),
        Check("month", "unique"),
        Check("regime", "not_null"),
        Check("regime", "accepted_values", REGIMES),
        Check("confidence", "accepted_values", CONFIDENCE_LEVELS),
    ),
}


class QualityResult(NamedTuple):
    """The stored report, one row per check, and whether all checks passed."""

    report: DataFrame
    passed: bool


def _build_report(
    store: Store, checks: Mapping[Relation, Sequence[Check]]
) -> DataFrame:
    return build_check_report(
        {
            relation.name: (store.read(relation), relation_checks)
            for relation, relation_checks in checks.items()
        }
    )


def check_layers(
    store: Store, checks: Mapping[Relation, Sequence[Check]] = CHECKS
) -> QualityResult:
    """Run the checks on the published relations without modifying them, then store and log each result."""
    report = store.replace(relations.QUALITY_REPORT, _build_report(store, checks))
    results = report.collect()
    for relation, column, check, failures, passed in results:
        level = logging.INFO if passed else logging.WARNING
        log.log(
            level, "Check %s on %s.%s: %d failures", check, relation, column, failures
        )
    return QualityResult(report, all(result.passed for result in results))


def audit_publication(
    publication: Publication, checks: Mapping[Relation, Sequence[Check]] = CHECKS
) -> DataFrame:
    """Return the row count, date range and check failures of each published model. Nothing is written."""
    results_by_relation = _build_report(publication.store, checks).groupBy("relation")
    return (
        describe_layers(publication.store)
        .join(
            results_by_relation.agg(
                F.count("*").alias("checks"), F.sum("failures").alias("failures")
            ),
            "relation",
            "left",
        )
        .select(
            *("relation", "layer", "kind", F.lit(publication.as_of).alias("as_of")),
            *("row_count", "first_date", "last_date"),
            F.coalesce("checks", F.lit(0)).cast("int").alias("check_count"),
            F.coalesce("failures", F.lit(0)).alias("failures"),
        )
    )


def _build_dictionary_entries(
    store: Store, relation: Relation, checks: Sequence[Check]
) -> DataFrame:
    catalog = store.spark.catalog
    table_name = store.name(relation)
    relation_description = catalog.getTable(table_name).description
    entries = []
    for position, column in enumerate(catalog.listColumns(table_name), 1):
        check_names = ",".join(
            sorted(check.name for check in checks if check.column == column.name)
        )
        fields = {
            "layer": F.lit(relation.layer),
            "column_name": F.lit(column.name),
            "position": F.lit(position),
            "data_type": F.lit(column.dataType),
            "relation_description": F.lit(relation_description),
            "column_description": F.lit(column.description),
            "checks": F.lit(check_names or None).cast("string"),
            "row_count": F.count("*"),
            "null_count": F.count_if(F.isnull(column.name)),
        }
        entries.append(
            F.struct(*(value.alias(field) for field, value in fields.items()))
        )
    return (
        store.read(relation)
        .agg(F.array(*entries).alias("entries"))
        .select(F.inline("entries"))
    )


def data_dictionary(
    store: Store, checks: Mapping[Relation, Sequence[Check]] = CHECKS
) -> DataFrame:
    """List each column of the published models with its catalog type and description, checks and null count."""
    published_models = [
        relation for relation in MODEL_DATE_COLUMNS if store.has(relation)
    ]
    return union_by_relation(
        {
            model.name: _build_dictionary_entries(store, model, checks.get(model, ()))
            for model in published_models
        }
    )
