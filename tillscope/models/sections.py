"""Predict an item's section from its description.

Lines without a section are excluded from the price index. Each unigram and bigram in a description is
weighted by how concentrated it is in a section, so a specific term like "YOGHURT" dominates and a generic
one like "500G" is negligible. The weights are a table, fitted by counting and applied with a join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_union, coalesce, col, explode, isnull, lit, sha1

from tillscope.functions.text import word_bigrams, extract_words
from tillscope.operators.frames import aggregate, with_columns, filter_not_null
from tillscope.operators.joins import lookup_join, with_group_totals
from tillscope.workspace import checkpoint

# Weights are integers so that sums and ties do not depend on aggregation order.
_FULL_VOTE_WEIGHT = 1_000_000


def _explode_terms(df: DataFrame, *keep_columns: str) -> DataFrame:
    words = col("_words")
    terms = array_union(words, word_bigrams(words))
    return df.withColumn("_words", extract_words("description")).select(
        *keep_columns, explode(terms).alias("term")
    )


def _top_scoring_section(score_column: str) -> str:
    """Return a SQL aggregate for the highest-scoring section, breaking ties by section name."""
    return f"min(struct(-{score_column}, section)).section"


def fit_term_weights(examples: DataFrame, min_share: float = 0.0) -> DataFrame:
    """Compute the weight (`vote`) of each `term` per section from `description` and `section` examples.

    Args:
        min_share: Minimum share of a term's examples that a section needs to receive a weight. The default
            keeps all weights. With thousands of sections, a value such as 0.1 keeps the scoring join small.
    """
    term_counts = checkpoint(
        aggregate(
            _explode_terms(examples, "section"), ["term", "section"], n="count(*)"
        )
    )
    # Smooth the denominator by 1 so that a term seen only once does not get full confidence.
    shares = with_columns(
        with_group_totals(term_counts, ["term"], total="sum(n) + 1"), share="n / total"
    )
    informative_terms = shares.filter(col("share") >= min_share)
    return informative_terms.selectExpr(
        "term", "section", f"ceil(pow(share, 4) * {_FULL_VOTE_WEIGHT}) AS vote"
    )


def predict_sections(
    items: DataFrame, examples: DataFrame, min_share: float = 0.0
) -> DataFrame:
    """Add `predicted_section` to rows with a `description`.

    Descriptions with no known terms fall back to the most frequent section in the examples.
    """
    hashed_items = items.withColumn("_text", sha1("description"))
    terms = _explode_terms(
        hashed_items.select("_text", "description").distinct(), "_text"
    )
    weighted_terms = lookup_join(
        terms, fit_term_weights(examples, min_share), ["term"], "inner"
    )
    section_scores = aggregate(weighted_terms, ["_text", "section"], votes="sum(vote)")
    predictions = aggregate(
        section_scores, ["_text"], _elected=_top_scoring_section("votes")
    )
    fallback_section = (
        aggregate(examples, ["section"], n="count(*)")
        .selectExpr(_top_scoring_section("n"))
        .scalar()
    )
    return lookup_join(hashed_items, predictions, ["_text"]).select(
        *items.columns,
        coalesce("_elected", fallback_section).alias("predicted_section"),
    )


def propose_sections(
    sales: DataFrame, held_out: Column | None = None, min_share: float = 0.0
) -> DataFrame:
    """Predict a section for each description of every item that has a line with a null section.

    Items whose code matches `held_out` are excluded from training and also predicted, so that the
    predictions can be validated against their known sections. For `min_share`, see `fit_term_weights`.
    """
    held_out = lit(False) if held_out is None else held_out
    items = checkpoint(
        filter_not_null(sales, ["item_code"])
        .select("item_code", "description", "section")
        .distinct()
    )
    target_codes = (
        items.filter(held_out | isnull("section")).select("item_code").distinct()
    )
    descriptions = (
        filter_not_null(items, ["description"])
        .select("item_code", "description")
        .distinct()
    )
    return predict_sections(
        checkpoint(lookup_join(descriptions, target_codes, ["item_code"], "left_semi")),
        filter_not_null(items, ["description", "section"]).filter(~held_out),
        min_share,
    )
