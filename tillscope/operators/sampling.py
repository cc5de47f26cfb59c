"""Stratified sampling of lines with data quality issues for manual review."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    when,
    xxhash64,
)

from tillscope.functions.lines import null_safe_hash
from tillscope.functions.numbers import exponential_from_hash
from tillscope.operators.frames import aggregate, filter_not_null
from tillscope.operators.health import FLAG_COLUMNS
from tillscope.operators.joins import lookup_join
from tillscope.schema import SALES_COLUMNS
from tillscope.workspace import checkpoint

_STRATUM_KEY = ("store_name", "issue")


def sample_issue_lines(
    flagged: DataFrame, sample_size: int = 5, seed: int = 0
) -> DataFrame:
    """Sample up to `sample_size` lines per store and flag from the output of `flag_lines`.

    Each line gets an exponentially distributed sort key, and the smallest keys are selected. Keys come
    from hashing the line, so the sample depends on the data and the seed but not on partitioning or
    retries. Exact duplicates are counted first and assigned the `sample_size` smallest of that many
    independent keys, so each duplicate has the same selection probability as any other line.
    """
    issue_lines = filter_not_null(flagged, ["store_name"]).filter(
        greatest(*FLAG_COLUMNS)
    )
    deduplicated = checkpoint(
        aggregate(issue_lines, [*SALES_COLUMNS, *FLAG_COLUMNS], _copies="count(*)")
    )
    issues = array(*(when(col(flag), flag) for flag in FLAG_COLUMNS))
    by_issue = filter_not_null(
        deduplicated.withColumn("issue", explode(issues)), ["issue"]
    )

    candidates = (
        by_issue.withColumn("_hash", null_safe_hash(["issue", *SALES_COLUMNS], seed))
        .withColumn(
            "_copy", explode(sequence(lit(1), least("_copies", lit(sample_size))))
        )
        .withColumn(
            "_wait",
            _exponential_order_statistic(col("_copy"), col("_copies"), col("_hash")),
        )
    )
    # Filtering on the row number lets each task keep only its local top rows per group.
    stratum_window = Window.partitionBy(*_STRATUM_KEY).orderBy("_wait", "_hash")
    sampled = candidates.withColumn("_no", row_number().over(stratum_window)).filter(
        col("_no") <= sample_size
    )
    totals = aggregate(by_issue, _STRATUM_KEY, n_flagged="sum(_copies)")
    return lookup_join(sampled, totals, _STRATUM_KEY).select(
        *_STRATUM_KEY,
        col("_no").cast("long").alias("sample_no"),
        "n_flagged",
        *(name for name in SALES_COLUMNS if name not in _STRATUM_KEY),
    )


def _exponential_order_statistic(rank: Column, n_draws: Column, seed: Column) -> Column:
    """Generate the `rank`-th smallest of `n_draws` independent exponential variates.

    The spacings between sorted variates are exponential, with a rate equal to the number remaining.
    """

    def add_spacing(acc: Column, i: Column) -> Column:
        return acc + exponential_from_hash(xxhash64(seed, i)) / (n_draws - i)

    return F.aggregate(sequence(lit(0), rank - 1), lit(0.0), add_spacing)
