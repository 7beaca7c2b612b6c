"""End-to-end pipelines for the initial build and the monthly update."""

from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from riskvane.functions.dates import resolve_run_timestamp
from riskvane.operators.decisions import diff_decisions
from riskvane.plans.config import load_indicator_config, load_ticker_config
from riskvane.plans.ingest import run_full_refresh
from riskvane.plans.layers import publish_layers
from riskvane.plans.quality import QualityResult, check_layers
from riskvane.rules import DEFAULT_RULES, Rules
from riskvane.storage import relations
from riskvane.storage.store import Store


class BuildResult(NamedTuple):
    """The stored decisions and the data quality results for all layers."""

    decisions: DataFrame
    quality: QualityResult


def initial_build(
    store: Store,
    config_lines: DataFrame,
    responses: DataFrame,
    as_of: date,
    *,
    run_at: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
) -> BuildResult:
    """Populate an empty store: load both configs, ingest the responses, then publish and validate all layers.

    Every step overwrites entire tables, so an interrupted build can be completed by rerunning it.
    """
    run_at = resolve_run_timestamp(run_at)
    load_indicator_config(store, config_lines)
    load_ticker_config(store, config_lines)
    run_full_refresh(store, responses, as_of, run_at=run_at, rules=rules)
    decisions = publish_layers(store, as_of, run_at=run_at, rules=rules)
    return BuildResult(decisions, check_layers(store))


def monthly_update(
    store: Store,
    responses: DataFrame,
    as_of: date,
    *,
    run_at: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Reload the raw data of a published store, rebuild its layers and return a diff of the decisions.

    The decisions table is overwritten last, so an update retried after an interruption still
    compares against the previous month's decisions.
    """
    run_at = resolve_run_timestamp(run_at)
    previous_decisions = store.read(relations.MONTHLY_DECISIONS)
    run_full_refresh(store, responses, as_of, run_at=run_at, rules=rules)
    return diff_decisions(
        previous_decisions, publish_layers(store, as_of, run_at=run_at, rules=rules)
    )
