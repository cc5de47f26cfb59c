"""Infer the format of date strings from the other values in their group.

On its own, 01/02/2024 could be January or February. If the same file contains 13/02/2024, it is February.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillscope.functions.parsing import parse_date_with_format
from tillscope.functions.text import quoted_text
from tillscope.operators.frames import with_columns
from tillscope.operators.joins import with_group_totals


def resolve_dates(
    df: DataFrame,
    text_column: str,
    date_formats: Sequence[str],
    within: Sequence[str],
    weight: str = "1",
) -> DataFrame:
    """Parse `text_column`, adding the inferred format (`spelling`), the date (`reading`) and an `ambiguous` flag.

    A format's support is the total `weight` of the rows it parses in the `within` group. Each value uses the
    matching format with the highest support, breaking ties by list order. It is ambiguous if a tied format
    gives a different date. If no format matches, `spelling` and `reading` are null. `df` is scanned twice.
    """
    format_indices = range(len(date_formats))
    parsed = df.withColumns(
        {
            f"_date{n}": parse_date_with_format(text_column, date_formats[n])
            for n in format_indices
        }
    )
    support_exprs = {
        f"_support{n}": f"sum(if(_date{n} IS NULL, 0, {weight}))"
        for n in format_indices
    }
    candidates_sql = ", ".join(
        f"struct(-_support{n} AS doubt, {n} AS turn, {quoted_text(date_formats[n])} AS spelling, _date{n} AS date)"
        for n in format_indices
    )
    ranked = with_columns(
        with_group_totals(parsed, within, **support_exprs),
        _fits=f"sort_array(filter(array({candidates_sql}), it -> it.date IS NOT NULL))",
    )
    resolved = with_columns(
        ranked,
        spelling="get(_fits, 0).spelling",
        reading="get(_fits, 0).date",
        ambiguous="exists(_fits, it -> it.doubt = get(_fits, 0).doubt AND it.date != get(_fits, 0).date)",
    )
    return resolved.select(*df.columns, "spelling", "reading", "ambiguous")
