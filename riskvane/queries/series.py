"""Univariate time series queries."""

from pyspark.sql import DataFrame, SparkSession

from riskvane.models import regression, segmentation, smoothing
from riskvane.operators import series_statistics, signals
from riskvane.queries.dataset import Dataset


def month_end_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to its last observation of the month instead of the mean."""
    return signals.month_end_values(Dataset(spark, data_dir).measurements())


def calendar_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align quarterly and sparse series to a full monthly calendar and compute changes over calendar periods."""
    return signals.calendar_signals(Dataset(spark, data_dir).means())


def standardized_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's z-score and rank over a trailing three-year window."""
    return series_statistics.standardize_signals(Dataset(spark, data_dir).means())


def seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove annual seasonality from each monthly series."""
    return series_statistics.seasonal_adjustment(Dataset(spark, data_dir).means())


def smoothed_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the level and slope of each series by recursive smoothing."""
    return smoothing.smooth_levels(Dataset(spark, data_dir).means())


def trend_cycle_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each series with enough history into trend and business cycle components."""
    return smoothing.decompose_trend_cycle(Dataset(spark, data_dir).means())


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each series at level shifts, such as rebasings, that cause a year of spurious extreme changes."""
    return segmentation.detect_level_shifts(Dataset(spark, data_dir).means())


def series_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next three monthly values with an AR(1) model fitted per series."""
    return regression.series_forecasts(Dataset(spark, data_dir).means())
