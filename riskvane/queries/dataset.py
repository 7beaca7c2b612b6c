"""Input table access and the transformations shared by most queries."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskvane.operators import clean, decisions, markets, scoring, signals
from riskvane.rules import DEFAULT_RULES, Rules
from riskvane.sources.tables import read_table, table_path
from riskvane.storage.relations import Relation
from riskvane.storage.sizing import repartition_if_large
from riskvane.storage.store import Store
from riskvane.streaming.runner import replay

# Default as-of dates: one for the stored tables, and one a month later for the provider responses.
AS_OF = date(2025, 6, 15)
REFRESH_AS_OF = date(2025, 7, 15)


@dataclass(frozen=True)
class Dataset:
    """The input tables in `folder`."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read an input table as stored."""
        return read_table(self.spark, self.folder, name)

    def stream(self, name: str, store: Store) -> DataFrame:
        """Replay an input table as a stream into the given store."""
        return replay(store, name, table_path(self.folder, name))

    def open(self, store: Store | None, *raw_tables: Relation) -> Store:
        """Return `store`, or a temporary store if None, with the given inputs as its initial raw tables."""
        store = store or Store.scratch(self.spark)
        for relation in raw_tables:
            store.adopt(relation, table_path(self.folder, relation.name))
        return store

    def cleaned(self) -> DataFrame:
        """Return the cleaned observations."""
        return clean.clean_observations(self.table("observations"))

    def measurements(self) -> DataFrame:
        """Return the cleaned observations that have an id and a finite value."""
        return clean.measurements(self.table("observations"))

    def means(self) -> DataFrame:
        """Compute the monthly means of the measurements."""
        return signals.compute_monthly_means(self.measurements())

    def history(self) -> DataFrame:
        """Compute the full signal history of every series that has an id."""
        return signals.compute_signal_history(
            repartition_if_large(self.means(), "indicator_id")
        )

    def signals(self, as_of: date, rules: Rules = DEFAULT_RULES) -> DataFrame:
        """Compute the signals in the lookback window of `as_of` for every series that has an id."""
        return signals.monthly_signals(
            repartition_if_large(self.means(), "indicator_id"), as_of, rules
        )

    def scores(self, as_of: date, rules: Rules = DEFAULT_RULES) -> DataFrame:
        """Compute the weighted scores of the active series."""
        return scoring.compute_weighted_scores(
            self.signals(as_of, rules), self.table("config_indicators"), rules
        )

    def decisions(self, as_of: date, rules: Rules = DEFAULT_RULES) -> DataFrame:
        """Build the monthly decisions as a single query plan, without writing any tables."""
        scorecard = scoring.monthly_scorecard(self.scores(as_of, rules), rules=rules)
        return decisions.monthly_decisions(scorecard, as_of, rules=rules)

    def returns(self) -> DataFrame:
        """Compute the monthly returns of the active tickers."""
        prices = clean.filter_finite_prices(self.table("market_prices"))
        return markets.monthly_returns(prices, self.table("config_tickers"))
