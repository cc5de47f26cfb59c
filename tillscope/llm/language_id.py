"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent letter n-grams of a text, or of all texts in a language.
A document is assigned the language whose profile has the smallest out-of-place distance to its own.

N-grams are one to three characters of a lower-cased word padded with spaces. Three code points fit
in one 64-bit integer, so n-grams are counted exactly, without hashing.
"""

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import arrow_udf, col, desc, row_number

from tillscope.llm.batches import split_batches
from tillscope.llm.columns import text_or_empty
from tillscope.operators.frames import aggregate, filter_not_null

PROFILE_SIZE = 1000
MAX_LANGUAGES = 500
UNDETERMINED = "und"

Profiles = dict[str, list[int]]

_CODE_POINT_BITS = 21


def learn_profiles(
    docs: DataFrame,
    size: int = PROFILE_SIZE,
    text: str = "text",
    language_column: str = "lang",
) -> Profiles:
    """Return each language's top `size` n-grams across all its texts, in descending order of frequency.

    Rows with a null language or text, or without letters, are ignored; duplicate rows each count.
    Ties are broken by n-gram length, then by code points. Counts are pre-aggregated in each task before
    the shuffle, and only `size` rows per language are collected.

    Raises:
        ValueError: If there are over `MAX_LANGUAGES` languages, too many for the profiles to be broadcast.
    """
    examples = filter_not_null(
        docs.select(col(language_column).alias("lang"), col(text).alias("text")),
        ["lang", "text"],
    )
    partial_counts = examples.mapInArrow(
        _count_ngrams, "lang string, ngram long, uses long"
    )
    counts = aggregate(partial_counts, ["lang", "ngram"], uses="sum(uses)")
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("uses"), "ngram"))
    top_ngrams = counts.withColumn("rank", rank).filter(col("rank") <= size)
    sorted_ngrams = aggregate(
        top_ngrams,
        ["lang"],
        ngrams="sort_array(collect_list(struct(rank, ngram))).ngram",
    )
    profiles = dict(sorted_ngrams.limit(MAX_LANGUAGES + 1).collect())
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(
            f"The column {language_column} has over {MAX_LANGUAGES} different values"
        )
    return profiles


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    is_letter = _build_letter_table()
    for batch in split_batches(batches):
        texts_by_language = defaultdict(list)
        for language, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            texts_by_language[language].append(text)
        for language, texts in texts_by_language.items():
            ngrams, counts = _count_text_ngrams(" ".join(texts), is_letter)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(ngrams)),
                    "ngram": ngrams,
                    "uses": counts,
                }
            )


def _build_letter_table() -> np.ndarray:
    return np.char.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


def _count_text_ngrams(
    text: str, is_letter: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct n-grams in ascending order, and their counts."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4").astype(
        np.int64
    )
    letter_mask = is_letter[code_points]
    unigrams = np.where(letter_mask, code_points, ord(" "))
    bigrams = unigrams[:-1] << _CODE_POINT_BITS | unigrams[1:]
    trigrams = bigrams[:-1] << _CODE_POINT_BITS | unigrams[2:]
    in_word_ngrams = [
        unigrams[letter_mask],
        bigrams[letter_mask[:-1] | letter_mask[1:]],
        trigrams[letter_mask[1:-1]],
    ]
    return np.unique(np.concatenate(in_word_ngrams), return_counts=True)


def identify_language(
    docs: DataFrame, profiles: Profiles, size: int = PROFILE_SIZE, text: str = "text"
) -> DataFrame:
    """Add the predicted language, `lang_pred`, and a `score` from 0 to 1 to every row of `docs`.

    Each of the top `size` n-grams of the whole text adds its rank difference to the distance, or `size`
    if it is missing from the language profile. The score is 1 - distance / maximum possible distance.

    Null texts, texts without letters, and all texts when there are no profiles get `und` with score 0.
    Ties are broken alphabetically by language. Duplicate rows get identical results, and empty input gives
    empty output. Other columns pass through; existing `lang_pred` and `score` columns are overwritten.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)

    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        rank_table = _RankTable(broadcast_profiles.value, size)
        result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        for texts in batches:
            yield pa.array(
                [rank_table.nearest(text.as_py()) for text in texts], result_type
            )

    prediction = arrow_udf(predict_language, "lang_pred string, score double")(
        text_or_empty(text)
    )
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


class _RankTable:
    """Lookup table of each profiled n-gram's rank per language. The last row is a sentinel for unknown n-grams."""

    def __init__(self, profiles: Profiles, size: int) -> None:
        self.size = size
        self.is_letter = _build_letter_table()
        self.languages = sorted(profiles)
        self.ngrams = np.array(
            sorted({np.iinfo(np.int64).max}.union(*profiles.values()))
        )
        self.ranks = np.full(
            (len(self.ngrams), len(profiles)), 2 * size, np.min_scalar_type(2 * size)
        )
        for column, language in enumerate(self.languages):
            profile = profiles[language][:size]
            self.ranks[np.searchsorted(self.ngrams, profile), column] = np.arange(
                len(profile)
            )

    def nearest(self, text: str) -> tuple[str, float]:
        ngrams, counts = _count_text_ngrams(text, self.is_letter)
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        rows = np.searchsorted(self.ngrams, ngrams)
        rows[self.ngrams[rows] != ngrams] = -1
        profile = rows[np.argsort(-counts, kind="stable")[: self.size]]
        rank_diffs = np.abs(self.ranks[profile].T - np.arange(len(profile)))
        distances = np.minimum(rank_diffs, self.size).sum(axis=1)
        return self.languages[distances.argmin()], 1 - distances.min() / (
            len(profile) * self.size
        )
