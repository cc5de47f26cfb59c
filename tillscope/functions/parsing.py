"""Parse numbers and dates from point-of-sale exports. Malformed values become null instead of raising."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tillscope.functions.text import quoted_text

# Strings that represent a missing value in CSV files and workbooks.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
)

_DECIMAL = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"

_YEAR = r"(?!0000)[0-9]{4}"
_TIME_SUFFIX = r"(?:[ T](?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?)?"
_ISO_DATE = rf"\A *({_YEAR}-[0-9][0-9]?-[0-9][0-9]?){_TIME_SUFFIX} *\z"
_MONTH_FIRST_DATE = rf"\A *(0?[1-9]|1[0-2])/([0-9][0-9]?)/({_YEAR}){_TIME_SUFFIX} *\z"
_DAY_FIRST_DATE = rf"\A *([0-9][0-9])/([0-9][0-9]?)/({_YEAR}){_TIME_SUFFIX} *\z"

_MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
_DATE_FIELDS = {
    "y": _YEAR,
    "m": "[0-9][0-9]?",
    "mon": f"(?i:{'|'.join(_MONTH_NAMES)})",
    "d": "[0-9][0-9]?",
}


def null_if_token(name: str, condition: str = "true") -> Column:
    """Replace exact `NULL_TOKENS` matches in a string column with null where `condition` is true."""
    tokens = ", ".join(f"'{token}'" for token in NULL_TOKENS)
    return expr(
        f"CASE WHEN {name} IN ({tokens}) AND ({condition}) THEN NULL ELSE {name} END"
    )


def parse_number(name: str) -> Column:
    """Parse a column of decimal strings as doubles. A plain cast would also accept `12d`, `0x1p3` and `inf`."""
    return expr(
        f"CASE WHEN {name} RLIKE r'{_DECIMAL}' THEN try_cast({name} AS double) END"
    )


def parse_date(name: str) -> Column:
    """Parse a column of year-month-day, month/day/year or day/month/year dates, ignoring any time part.

    Ambiguous dates are parsed month-first. If the first number is a valid month and the second is not a
    valid day of it, the second cannot be a month either, so one parse attempt per value is enough.
    """
    return expr(f"""
        try_cast(CASE
            WHEN contains({name}, '-') THEN regexp_extract({name}, r'{_ISO_DATE}', 1)
            WHEN {name} RLIKE r'{_MONTH_FIRST_DATE}' THEN regexp_replace({name}, r'{_MONTH_FIRST_DATE}', '$3-$1-$2')
            WHEN {name} RLIKE r'{_DAY_FIRST_DATE}' THEN regexp_replace({name}, r'{_DAY_FIRST_DATE}', '$3-$2-$1')
        END AS date)
    """)


def parse_date_with_format(name: str, date_format: str) -> Column:
    """Parse a column of dates in a format such as 'd/m/y' or 'd mon y', ignoring outer spaces and any time part.

    `y` is four digits, `m` and `d` are one or two, and `mon` is a three-letter English month abbreviation.

    Raises:
        ValueError: If the format does not have exactly one year, month and day, with separators between them.
    """
    parts = re.split("([A-Za-z]+)", date_format)
    fields = [field.removesuffix("on") for field in parts[1::2]]
    if sorted(fields) != ["d", "m", "y"] or not set(parts[1::2]) <= set(_DATE_FIELDS):
        raise ValueError(
            f"The date spelling {date_format!r} must have y, d, and m or mon, once each"
        )
    date_regex = "".join(
        f"({_DATE_FIELDS[part]})" if part in _DATE_FIELDS else re.escape(part)
        for part in parts
    )
    pattern = quoted_text(rf"\A *{date_regex}{_TIME_SUFFIX} *\z")
    year, month, day = (
        f"regexp_extract({name}, {pattern}, {fields.index(field) + 1})"
        for field in "ymd"
    )
    if "mon" in parts:
        month = f"find_in_set(lower({month}), '{','.join(_MONTH_NAMES)}')"
    date = f"try_cast(concat_ws('-', {year}, {month}, {day}) AS date)"
    return expr(f"CASE WHEN {name} RLIKE {pattern} THEN {date} END")
