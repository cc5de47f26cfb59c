"""Arithmetic on SQL expressions that gives the same answer with and without ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, log, shiftrightunsigned
from pyspark.sql.types import DecimalType, StructType

from tillscope.schema import NUMBER, build_schema


def double_literal(number: float) -> str:
    """A number as SQL text. A bare 0.1 would be a decimal."""
    return f"double('{float(number)!r}')"


def finite_or_null(number: str) -> Column:
    """The number, or null for NaN and infinity, so that null is the only kind of missing value.

    The remainder by infinity is the number itself, or NaN if it is not finite. Unlike a CASE it names
    the number once, which keeps the generated code small enough for the JVM to compile.
    """
    return expr(f"nanvl(({number}) % double('inf'), NULL)")


def round_half_even(number: str, places: int) -> Column:
    """Scale, round to the nearest whole number with ties to even, and scale back, all in doubles."""
    return expr(
        f"rint(({number}) * {double_literal(10**places)}) / {double_literal(10**places)}"
    )


def round_for_comparison(number: str) -> Column:
    """A measure to nine decimals, so that the order of summation cannot decide a comparison."""
    return round_half_even(number, 9)


def sum_or_zero(number: str) -> Column:
    """Aggregate: the sum of the non-null values, 0 if there is none."""
    return expr(f"coalesce(sum({number}), 0)")


def ratio_of_sums(numerator: str, denominator: str) -> Column:
    """Aggregate: one total over another, null if that one is 0."""
    return expr(f"try_divide(sum({numerator}), sum({denominator}))")


def weighted_mean(value: str, weight: str) -> Column:
    """Aggregate: the weighted mean of the non-null values, null if their weights add up to 0."""
    return ratio_of_sums(
        f"({value}) * ({weight})", f"CASE WHEN ({value}) IS NOT NULL THEN {weight} END"
    )


def split_exact_parts(**numbers: str) -> dict[str, str]:
    """Each number as two columns, in which it can be added to a total and taken out again without a trace.

    Doubles cannot do that. One column is a decimal with twelve places; the other takes what is too large.
    """
    parts = {}
    for name, number in numbers.items():
        fits = f"abs({number}) < 1e15"
        parts[f"{name}_fixed"] = f"CAST(if({fits}, {number}, 0) AS decimal(28, 12))"
        parts[f"{name}_huge"] = f"if(NOT {fits}, {number}, 0D)"
    return parts


def exact_schema(*names: str) -> StructType:
    """The columns that hold sums of `exact_parts`."""
    kinds = {"fixed": DecimalType(38, 12), "huge": NUMBER}
    return build_schema(
        **{f"{name}_{part}": kind for name in names for part, kind in kinds.items()}
    )


def combine_exact_parts(name: str) -> str:
    """Summed `exact_parts` as one double. What is left in the last places of a cancelled total is zero."""
    return f"(if(abs({name}_fixed) < 1e-10, 0, double({name}_fixed)) + {name}_huge)"


def exponential_from_hash(hashed: Column) -> Column:
    """A standard exponential variate from a 64-bit hash: random, yet the same on every retry."""
    uniform = (shiftrightunsigned(hashed, 12) + 0.5) / 2.0**52
    return -log(uniform)
