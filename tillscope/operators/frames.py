"""General-purpose DataFrame helpers. An expression is a Column or a Spark SQL string."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType

from tillscope.functions.lines import any_null

Expression = Column | str


def alias_columns(expressions: Mapping[str, Expression]) -> list[Column]:
    """Convert a mapping of names to expressions into aliased columns."""
    return [
        (
            expr(f"{expression} AS `{name}`")
            if isinstance(expression, str)
            else expression.alias(name)
        )
        for name, expression in expressions.items()
    ]


def named_struct(**fields: Expression) -> Column:
    """Build a struct column from the named fields."""
    return struct(*alias_columns(fields))


def stack_rows(rows: Iterable[Mapping[str, str]]) -> Column:
    """Return a generator column that expands one row into several, each a mapping of column names to SQL."""
    structs = (
        ", ".join(f"{sql} AS `{name}`" for name, sql in row.items()) for row in rows
    )
    return expr(
        f"inline(array({', '.join(f'struct({fields})' for fields in structs)}))"
    )


def with_columns(rows: DataFrame, /, **columns: Expression) -> DataFrame:
    """Add or replace the named columns."""
    return rows.withColumns(
        {
            name: expr(value) if isinstance(value, str) else value
            for name, value in columns.items()
        }
    )


def aggregate(
    rows: DataFrame, by: Sequence[str | Column], /, **measures: Expression
) -> DataFrame:
    """Compute the named measures per group, or as a single global row if `by` is empty."""
    return rows.groupBy(*by).agg(*alias_columns(measures))


def sum_exprs(column_names: Iterable[str]) -> dict[str, str]:
    """Return aggregate expressions that sum each column and keep its name."""
    return {name: f"sum({name})" for name in column_names}


def filter_not_null(rows: DataFrame, column_names: Iterable[str]) -> DataFrame:
    """Keep rows where all the given columns are non-null. Unlike `dropna`, this supports predicate pushdown."""
    return rows.filter(~any_null(column_names))


def create_literal_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small or empty DataFrame of literals. Unlike `createDataFrame`, this starts no Python workers."""
    records = [dict(zip(schema.names, row)) for row in rows]
    df = spark.sql("SELECT 1").select(
        inline(from_json(lit(json.dumps(records)), ArrayType(schema)))
    )
    return df if records else df.limit(0)


def append_null_row(rows: DataFrame) -> DataFrame:
    """Append an all-null row so that an aggregation produces a group even for empty input."""
    return rows.union(create_literal_df(rows.sparkSession, rows.schema, [()]))
