"""Remove boilerplate: lines that appear on too large a fraction of a host's pages.

Only built-in Spark functions are used. Lines are counted as 64-bit hashes and pre-aggregated within each
task, so a very large host or a very common line contributes only a few rows to the shuffle. Texts are
joined by page, never by host.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    col,
    explode,
    lit,
    lower,
    posexplode_outer,
    split,
    transform,
    try_parse_url,
    when,
    xxhash64,
    zip_with,
)

from tillscope.llm.columns import enrich_from_lookup
from tillscope.operators.frames import aggregate, with_columns, alias_columns
from tillscope.operators.joins import lookup_join, materialize_with_join_hint

BOILERPLATE_RATIO = 0.02
MIN_PAGES = 5


def url_host(url: Column | str) -> Column:
    """Return the lower-cased host of a URL, or null if the URL has no host or is malformed."""
    return lower(try_parse_url(url, lit("HOST")))


def drop_boilerplate(
    pages: DataFrame,
    host: Column,
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
    text: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Remove boilerplate lines from the text of every row of `pages` and add `n_lines_dropped`.

    A line is removed everywhere on a host if more than `ratio` of that host's pages, and at least
    `min_pages` of them, contain it. The minimum keeps small sites from losing all their content. Lines are
    split on line feeds and compared after trimming spaces, tabs and carriage returns.

    Blank lines and lines at exactly the ratio are kept. Null and empty texts are unchanged and count as
    pages, and each duplicate row counts too. A page of only boilerplate becomes empty. Null hosts are treated
    as one host, ids may be null or duplicated, texts may be of any length, and empty input gives empty
    output. Other columns pass through; an existing `n_lines_dropped` column is overwritten.
    """
    page_key = {"id": col(id_column), "variant": xxhash64(host, text)}
    hashed_pages = pages.select(
        *alias_columns({**page_key, "host": host, "lines": _hash_lines(text)})
    )
    boilerplate = materialize_with_join_hint(
        _find_frequent_lines(hashed_pages, ratio, min_pages)
    )
    lines = hashed_pages.select(
        *page_key, "host", posexplode_outer("lines").alias("position", "line")
    )
    drop_flags = aggregate(
        lookup_join(lines, boilerplate, ["host", "line"]),
        list(page_key),
        is_dropped="sort_array(collect_set(struct(position, n_pages IS NOT NULL AS dropped))).dropped",
    )
    affected_pages = with_columns(
        drop_flags, n_dropped="size(filter(is_dropped, it -> it))"
    ).filter("n_dropped > 0")

    def build_cleaned_columns(match: Column) -> dict[str, Column]:
        return {
            text: when(match.isNull(), col(text)).otherwise(
                _remove_lines(text, match["is_dropped"])
            ),
            "n_lines_dropped": coalesce(match["n_dropped"], lit(0)).cast("long"),
        }

    return enrich_from_lookup(pages, page_key, affected_pages, build_cleaned_columns)


def _hash_lines(text: str) -> Column:
    """Return one hash per trimmed line, with null for blank lines."""
    trimmed = transform(split(text, "\n"), lambda line: btrim(line, lit(" \t\r")))
    return transform(trimmed, lambda line: when(line != "", xxhash64(line)))


def _find_frequent_lines(pages: DataFrame, ratio: float, min_pages: int) -> DataFrame:
    page_lines = pages.select(
        "host", explode(array_distinct(array_compact("lines"))).alias("line")
    )
    line_counts = aggregate(page_lines, ["host", "line"], n_pages="count(*)").filter(
        col("n_pages") >= min_pages
    )
    host_totals = aggregate(pages, ["host"], host_pages="count(*)")
    line_stats = lookup_join(line_counts, host_totals, ["host"], "inner")
    return line_stats.filter(col("n_pages") / col("host_pages") > ratio).drop(
        "host_pages"
    )


def _remove_lines(text: str, is_dropped: Column) -> Column:
    retained_lines = zip_with(
        split(text, "\n"), is_dropped, lambda line, dropped: when(~dropped, line)
    )
    return array_join(retained_lines, "\n")
