"""SQL quoting helpers and text expressions for matching names and descriptions."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    translate,
    zip_with,
)


def quoted_name(name: str) -> str:
    """Quote and escape a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quoted_text(text: str) -> str:
    """Quote and escape text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ascii_upper(text: Column | str) -> Column:
    """Uppercase only ASCII letters, regardless of locale."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def normalize_name(name: Column | str) -> Column:
    """Remove everything except ASCII letters and digits, then uppercase the result."""
    return ascii_upper(regexp_replace(name, "[^A-Za-z0-9]", ""))


def extract_words(text: Column | str) -> Column:
    """Split text into Unicode alphanumeric words, with ASCII letters uppercased."""
    return regexp_extract_all(ascii_upper(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def word_bigrams(words: Column) -> Column:
    """Return the bigrams of a word array, followed by the last word as a unigram."""
    next_words = F.slice(words, 2, size(words))
    return zip_with(
        words, next_words, lambda word, next_word: concat_ws(" ", word, next_word)
    )
