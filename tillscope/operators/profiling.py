"""Exact column statistics for any flat table of text, numbers and dates.

The table is first reduced to *value counts*: rows of column name, value and number of occurrences.
These are computed once and every statistic can be derived from them. They are compact because each
distinct value takes a single row, however often it occurs.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, desc, row_number
from pyspark.sql.types import DataType, NumericType

from tillscope.functions.numbers import double_literal, weighted_mean
from tillscope.functions.text import quoted_name, quoted_text
from tillscope.operators.frames import (
    aggregate,
    with_columns,
    filter_not_null,
    create_literal_df,
    stack_rows,
)
from tillscope.operators.ranking import compute_exact_quantiles
from tillscope.schema import DATE, TEXT, build_schema
from tillscope.workspace import checkpoint

QUANTILE_PCTS = (5, 25, 50, 75, 95)

_HAS_VALUE = "(text IS NOT NULL OR number IS NOT NULL)"
_LENGTH_MEASURES = {
    "n_values": "coalesce(sum({n_rows}) FILTER (WHERE {value} IS NOT NULL), 0)",
    "n_empty": "coalesce(sum({n_rows}) FILTER (WHERE string({value}) = ''), 0)",
    "min_length": "bigint(min(length({value})))",
    "mean_length": "try_divide(sum(length({value}) * {n_rows}), sum(if({value} IS NULL, 0, {n_rows})))",
    "max_length": "bigint(max(length({value})))",
}


def get_column_kind(data_type: DataType) -> str:
    """Classify a data type for profiling as 'number', 'date' or, by default, 'text'."""
    if isinstance(data_type, NumericType):
        return "number"
    return "date" if data_type == DATE else "text"


def get_columns_by_kind(table: DataFrame, kind: str) -> list[str]:
    """Return the names of the columns of the given kind."""
    return [
        field.name for field in table.schema if get_column_kind(field.dataType) == kind
    ]


@dataclass(frozen=True)
class Values:
    """Per-column value counts of a table.

    Attributes:
        rows: `column_name`, the value as `text` or `number` (dates as days since the epoch), and `n_rows`.
        kinds: The kind of each column, including columns without any value.
    """

    rows: DataFrame
    kinds: dict[str, str]

    def only(self, kind: str) -> "Values":
        """Filter the value counts to columns of the given kind."""
        kinds = {
            name: column_kind
            for name, column_kind in self.kinds.items()
            if column_kind == kind
        }
        if kinds == self.kinds:
            return self
        return Values(self.rows.filter(col("column_name").isin(list(kinds))), kinds)

    def saved(self) -> "Values":
        """Return a checkpointed copy for reuse across several statistics."""
        return replace(self, rows=checkpoint(self.rows))

    def for_every_column(
        self, statistics: DataFrame, count_cols: Sequence[str]
    ) -> DataFrame:
        """Add a row for each profiled column missing from `statistics`, filling `count_cols` with 0."""
        schema = build_schema(column_name=TEXT, kind=TEXT)
        columns_df = create_literal_df(
            self.rows.sparkSession, schema, self.kinds.items()
        )
        return _join_column_stats(columns_df, statistics, "left").fillna(
            0, subset=list(count_cols)
        )


def _join_column_stats(
    df: DataFrame, statistics: DataFrame, how: str = "inner"
) -> DataFrame:
    """Broadcast-join `statistics`, which is small because it has one row per profiled column."""
    return df.join(broadcast(statistics), "column_name", how)


def aggregate_columns(
    table: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str] = (),
    /,
    **measures: str,
) -> DataFrame:
    """Compute `measures` in a single aggregation, returning one row per column and group.

    Measures are SQL templates: {value} is the column and {n_rows} is the row weight, always 1 here.
    """

    def build_row_exprs(name: str) -> dict[str, str]:
        measure_exprs = {
            key: sql.format(value=quoted_name(name), n_rows=1)
            for key, sql in measures.items()
        }
        return {"column_name": quoted_text(name), **measure_exprs}

    return table.groupBy(*group_cols).agg(stack_rows(map(build_row_exprs, columns)))


def compute_value_counts(table: DataFrame) -> Values:
    """Compute value counts for every column in one pass. Numeric values must be finite or null."""
    kinds = {field.name: get_column_kind(field.dataType) for field in table.schema}

    def build_unpivot_exprs(index: int, name: str) -> dict[str, str]:
        quoted_col = quoted_name(name)
        numeric_exprs = {
            "number": f"double({quoted_col})",
            "date": f"double(unix_date({quoted_col}))",
        }
        return {
            "index": str(index),
            "text": f"string({quoted_col if kinds[name] == 'text' else 'NULL'})",
            "number": numeric_exprs.get(kinds[name], "double(NULL)"),
        }

    # Identify columns by index until after the aggregation to avoid hashing a column name per cell.
    unpivoted_df = table.select(
        stack_rows(build_unpivot_exprs(*column) for column in enumerate(kinds))
    )
    counts = aggregate(unpivoted_df, unpivoted_df.columns, n_rows="count(*)")
    column_name = f"array({', '.join(map(quoted_text, kinds))})[index]"
    return Values(with_columns(counts, column_name=column_name).drop("index"), kinds)


def compute_overview(table: DataFrame) -> DataFrame:
    """Return a single row with the table's dimensions and its count and share of missing cells."""
    cell_count_expr = f"count(*) * {len(table.columns)}"
    missing_count_expr = " - ".join(
        [cell_count_expr, *(f"count({quoted_name(name)})" for name in table.columns)]
    )
    return aggregate(
        table,
        [],
        n_rows="count(*)",
        n_columns=f"{len(table.columns)}L",
        missing_cells=missing_count_expr,
        missing_share=f"try_divide({missing_count_expr}, {cell_count_expr})",
    )


def compute_overview_from_summary(summary: DataFrame) -> DataFrame:
    """Derive the `compute_overview` result from `compute_column_summary` output, without rescanning the table."""
    return aggregate(
        summary,
        [],
        n_rows="max(n_rows)",
        n_columns="count(*)",
        missing_cells="sum(n_missing)",
        missing_share="try_divide(sum(n_missing), sum(n_rows))",
    )


def compute_column_summary(value_counts: Values) -> DataFrame:
    """Return each column's kind, missing and distinct counts, and date range where applicable."""
    counts = aggregate(
        value_counts.rows,
        ["column_name"],
        n_rows="sum(n_rows)",
        n_missing=f"sum(if({_HAS_VALUE}, 0, n_rows))",
        n_distinct=f"count_if({_HAS_VALUE})",
        low="min(number)",
        high="max(number)",
    )
    return value_counts.for_every_column(
        counts, ["n_rows", "n_missing", "n_distinct"]
    ).selectExpr(
        "column_name",
        "kind",
        "n_rows",
        "n_missing",
        "try_divide(n_missing, n_rows) AS missing_share",
        "n_distinct",
        "date_from_unix_date(int(if(kind = 'date', low, NULL))) AS first_date",
        "date_from_unix_date(int(if(kind = 'date', high, NULL))) AS last_date",
    )


def compute_numeric_moments(value_counts: Values) -> DataFrame:
    """Compute counts, range, mean, sample standard deviation, skewness and excess kurtosis per numeric column.

    Central moments are computed in a second pass and scaled by the range to avoid precision loss
    and overflow.
    """
    numeric_counts = value_counts.only("number")
    non_null_df = filter_not_null(numeric_counts.rows, ["number"])
    base_stats = aggregate(
        non_null_df,
        ["column_name"],
        n_values="sum(n_rows)",
        n_zeros="sum(if(number = 0, n_rows, 0))",
        n_negative="sum(if(number < 0, n_rows, 0))",
        min_value="min(number)",
        max_value="max(number)",
        total="sum(number * n_rows)",
        mean=weighted_mean("number", "n_rows"),
    )
    centred_df = with_columns(
        _join_column_stats(non_null_df, base_stats),
        gap="try_divide(number - mean, max_value - min_value)",
    )
    moment_exprs = {
        f"m{power}": weighted_mean(f"pow(gap, {power})", "n_rows")
        for power in (2, 3, 4)
    }
    statistics = aggregate(centred_df, base_stats.columns, **moment_exprs).selectExpr(
        *base_stats.columns,
        "(max_value - min_value) * sqrt(try_divide(coalesce(m2, 0) * n_values, n_values - 1)) AS std",
        "try_divide(m3, pow(m2, 1.5)) AS skewness",
        "try_divide(m4, m2 * m2) - 3 AS kurtosis",
    )
    return numeric_counts.for_every_column(
        statistics, ["n_values", "n_zeros", "n_negative"]
    ).drop("kind")


def compute_numeric_statistics(
    value_counts: Values, moments: DataFrame | None = None
) -> DataFrame:
    """Combine `compute_numeric_moments` output with exact quantiles, reusing `moments` if provided."""
    probabilities = {f"p{pct:02}": pct / 100 for pct in QUANTILE_PCTS}
    quantiles = compute_exact_quantiles(
        value_counts.only("number").rows,
        ["column_name"],
        "number",
        probabilities,
        "n_rows",
    )
    moments = compute_numeric_moments(value_counts) if moments is None else moments
    shape_cols = ["skewness", "kurtosis"]
    leading_cols = [name for name in moments.columns if name not in shape_cols]
    return _join_column_stats(moments, quantiles, "left").select(
        *leading_cols, *probabilities, *shape_cols
    )


def compute_histogram(value_counts: Values, bins: int = 50) -> DataFrame:
    """Compute an equal-width histogram per numeric column. A constant column has one bin."""
    if bins < 1:
        raise ValueError("A histogram needs at least one bin")
    non_null_df = filter_not_null(value_counts.only("number").rows, ["number"])
    ranges = aggregate(
        non_null_df,
        ["column_name"],
        low="min(number)",
        span="max(number) - min(number)",
        last_bin=f"if(min(number) < max(number), {bins - 1}L, 0L)",
    )
    bin_expr = f"least(floor(try_divide(number - low, span) * {bins}), last_bin)"
    bin_keys = ["column_name", "bin"]
    counts = aggregate(
        with_columns(_join_column_stats(non_null_df, ranges), bin=bin_expr),
        bin_keys,
        n_values="sum(n_rows)",
    )
    all_bins = with_columns(ranges, bin="explode(sequence(0L, last_bin))")
    return all_bins.join(counts, bin_keys, "left").selectExpr(
        *bin_keys,
        f"low + span * bin / {bins} AS lower_bound",
        f"low + span * (bin + 1) / {bins} AS upper_bound",
        "coalesce(n_values, 0) AS n_values",
    )


def get_top_values(value_counts: Values, limit: int = 10) -> DataFrame:
    """Return the most frequent values per column, breaking ties by ascending value."""
    window = Window.partitionBy("column_name").orderBy(desc("n_rows"), "text", "number")
    ranked_df = value_counts.rows.filter(_HAS_VALUE).withColumn(
        "position", row_number().over(window)
    )
    # Filtering on the row number lets each task keep only its local top rows per column.
    top_df = ranked_df.filter(col("position") <= limit)
    return top_df.withColumn(
        "is_date", col("column_name").isin(list(value_counts.only("date").kinds))
    ).selectExpr(
        "column_name",
        "bigint(position) AS position",
        "coalesce(text, string(date_from_unix_date(int(if(is_date, number, NULL))))) AS text_value",
        "if(is_date, NULL, number) AS number_value",
        "n_rows",
    )


def compute_text_lengths(table: DataFrame) -> DataFrame:
    """Compute length statistics per text column, measured in code points."""
    return aggregate_columns(
        table, get_columns_by_kind(table, "text"), **_LENGTH_MEASURES
    )


def compute_text_lengths_from_counts(value_counts: Values) -> DataFrame:
    """Derive the `compute_text_lengths` result from value counts, without rescanning the table."""
    text_counts = value_counts.only("text")
    measures = {
        name: sql.format(value="text", n_rows="n_rows")
        for name, sql in _LENGTH_MEASURES.items()
    }
    statistics = aggregate(text_counts.rows, ["column_name"], **measures)
    return text_counts.for_every_column(statistics, ["n_values", "n_empty"]).drop(
        "kind"
    )


def build_column_alerts(
    summary: DataFrame,
    moments: DataFrame,
    max_missing_share: float = 0.01,
    max_zero_share: float = 0.01,
    max_skewness: float = 20.0,
) -> DataFrame:
    """Return one row per column and triggered alert, from `compute_column_summary` and `compute_numeric_moments`."""
    rules = {
        "constant": "n_distinct = 1",
        "unique": "n_distinct > 1 AND n_distinct = n_rows - n_missing",
        "missing": f"missing_share > {double_literal(max_missing_share)}",
        "zeros": f"try_divide(n_zeros, n_rows) > {double_literal(max_zero_share)}",
        "skewed": f"abs(skewness) > {double_literal(max_skewness)}",
    }
    rule_results = stack_rows(
        {"alert": quoted_text(name), "applies": rule} for name, rule in rules.items()
    )
    return (
        _join_column_stats(summary, moments, "left")
        .select("column_name", rule_results)
        .filter("applies")
        .drop("applies")
    )
