"""Queries that profile the columns of the sales table."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import profiling, sketches
from tillscope.queries import dataset
from tillscope.schema import NUMBER_COLUMNS, PRICE


def _load_numeric_value_counts(spark: SparkSession, data_dir: str) -> profiling.Values:
    return profiling.compute_value_counts(
        dataset.sales(spark, data_dir).select(*NUMBER_COLUMNS, PRICE)
    ).saved()


def profile_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the size and completeness of the sales table."""
    return profiling.compute_overview(dataset.sales(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type, null count and exact distinct count of each column."""
    return profiling.compute_column_summary(
        profiling.compute_value_counts(dataset.sales(spark, data_dir))
    )


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact moments and quantiles for each numeric column."""
    return profiling.compute_numeric_statistics(
        _load_numeric_value_counts(spark, data_dir)
    )


def profile_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 50 equal-width bins for each numeric column."""
    return profiling.compute_histogram(_load_numeric_value_counts(spark, data_dir))


def profile_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent values of each column."""
    return profiling.get_top_values(
        profiling.compute_value_counts(dataset.sales(spark, data_dir))
    )


def profile_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute length statistics for each text column to detect empty and overlong values."""
    return profiling.compute_text_lengths(dataset.sales(spark, data_dir))


def profile_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag columns that are constant, unique, often null, often zero or heavily skewed."""
    value_counts = profiling.compute_value_counts(
        dataset.sales(spark, data_dir)
    ).saved()
    return profiling.build_column_alerts(
        profiling.compute_column_summary(value_counts),
        profiling.compute_numeric_moments(value_counts),
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each column without shuffling its values."""
    return sketches.estimate_distinct_counts(dataset.sales(spark, data_dir))


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles of each numeric column without sorting it."""
    return sketches.estimate_quantiles(dataset.sales(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stores, items, suppliers and other text values that occur in about 1% or more of rows."""
    return sketches.estimate_frequent_values(dataset.sales(spark, data_dir))
