"""Load the indicator and ticker configs into the raw layer."""

import logging

from pyspark.sql import DataFrame

from riskvane.sources.config_files import (
    INDICATOR_FORMAT,
    TICKER_FORMAT,
    ConfigFormat,
    get_accepted_rows,
    parse_lines,
    get_rejected_lines,
)
from riskvane.storage import relations
from riskvane.storage.relations import Relation
from riskvane.storage.store import Store

log = logging.getLogger(__name__)


def _load_config(
    store: Store,
    lines: DataFrame,
    config_format: ConfigFormat,
    target_table: Relation,
    rejects_table: Relation,
) -> DataFrame:
    parsed = parse_lines(lines, config_format)
    if rejected_count := store.replace(
        rejects_table, get_rejected_lines(parsed)
    ).count():
        log.warning(
            "%d lines of the %s list were rejected; see %s",
            rejected_count,
            config_format.kind,
            store.name(rejects_table),
        )
    return store.replace(target_table, get_accepted_rows(parsed, config_format))


def load_indicator_config(store: Store, lines: DataFrame) -> DataFrame:
    """Overwrite the indicator config table with the valid CSV lines and quarantine the invalid ones."""
    return _load_config(
        store,
        lines,
        INDICATOR_FORMAT,
        relations.CONFIG_INDICATORS,
        relations.REJECTED_INDICATOR_LINES,
    )


def load_ticker_config(store: Store, lines: DataFrame) -> DataFrame:
    """Overwrite the ticker config table with the valid CSV lines and quarantine the invalid ones."""
    return _load_config(
        store,
        lines,
        TICKER_FORMAT,
        relations.CONFIG_TICKERS,
        relations.REJECTED_TICKER_LINES,
    )
