"""Detect and redact PII with regex patterns and a character-level BiLSTM-CRF.

The patterns match email addresses, IP addresses, card numbers and phone numbers in standard formats.
The model is trained on labelled spans augmented with alternative formats, so it catches what the patterns
miss, such as a phone number without its country code. Inference covers every character of every text,
using overlapping windows whose tags are merged into one sequence per text.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import batched
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col
from pyspark.sql.pandas.types import from_arrow_type

from tillscope.llm import tagger
from tillscope.llm.batches import split_batches, slice_texts
from tillscope.llm.columns import sample_per_group, text_or_empty
from tillscope.llm.pii_patterns import (
    KINDS,
    Span,
    sort_spans,
    is_valid,
    find_pattern_spans,
)
from tillscope.llm.tagger import Parameters, predict_tags
from tillscope.operators.frames import with_columns

EXCERPTS_PER_KIND = 500
TRAINING_STEPS = 600

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)

# The vocabulary is lowercased ASCII with every digit mapped to 0, plus one symbol for non-ASCII
# characters and one for padding. Tags use the BIO scheme: kind k has tag 2k + 1 on its first character
# and 2k + 2 on the rest.
_OTHER, _PADDING = 128, 129
_SYMBOLS = np.frombuffer(
    re.sub(rb"\d", b"0", bytes(range(_OTHER + 1)).lower()), np.uint8
)
_NETWORK_WIDTH = 6

# Windows overlap by two margins, so each character is tagged with at least a margin of context on each side.
_WINDOW, _MARGIN = 512, 32
_WINDOWS_PER_BATCH = 1024
_BYTES_PER_BATCH = 8 << 20

_TRAINING_WINDOW, _TRAINING_BATCH = 80, 48

# (pattern, replacement) pairs that produce alternative formats of each PII kind.
_AUGMENTATION_RULES = {
    "email": [
        ("@", " [at] "),
        ("@", "(at)"),
        (r"@(.*)\.", r" [at] \1 [dot] "),
        (r"[0-9]|\.(?=.*@)", ""),
        (r"@[^.]*\.(?=.*\.)", "@"),
    ],
    "ip": [(r"\.", "[.]")],
    "card": [
        (r"(\d{4})(?=\d)", r"\1 "),
        (r"(\d{4})(?=\d)", r"\1-"),
        (r"(\d{4})(?=\d)", r"\1."),
    ],
    "phone": [
        (r"^\+\d+ ", ""),
        (r"^.*(\d{3})\D*(\d{3})\D*(\d{4})$", r"\1-\2-\3"),
        (r"^.*(\d{3})\D*(\d{3})\D*(\d{4})$", r"\1.\2.\3"),
        (r"[ ().-]+", " "),
    ],
}


def train(
    docs: DataFrame,
    spans: str | None = None,
    excerpts_per_kind: int = EXCERPTS_PER_KIND,
    steps: int = TRAINING_STEPS,
    text: str = "text",
) -> Parameters:
    """Train the model on texts and their labelled `spans` (`kind`, `start`, `end`).

    If no spans column is given, the regex patterns supply the labels. Spark extracts a short excerpt around
    every span and up to two background excerpts per text. At most `excerpts_per_kind` distinct excerpts per
    category are sampled by hash and collected to the driver, so training is deterministic.

    Null texts and span lists are treated as empty. Spans with a null field, an unknown kind or out-of-range
    offsets are dropped. Other columns are ignored. With no spans at all, the model learns to predict none.
    """
    label_cols = [col(spans).alias("spans")] if spans else []
    examples = docs.select(text_or_empty(text).alias("text"), *label_cols)
    if spans:
        is_valid_span = f"span.kind IN {KINDS} AND span.start BETWEEN 0 AND span.end - 1 AND span.end <= length(text)"
        examples = with_columns(
            examples, spans=f"filter(spans, span -> {is_valid_span})"
        )
    excerpts = examples.mapInArrow(
        _extract_excerpts, "sort string, text string, tags binary"
    )
    excerpts_by_category = defaultdict(list)
    for category, text, tags in sorted(
        sample_per_group(excerpts, "sort", excerpts_per_kind).collect()
    ):
        excerpts_by_category[category].append((text, bytes(tags)))

    rng = np.random.default_rng(0)
    model = tagger.init_parameters(
        _PADDING + 1, 2 * len(KINDS) + 1, _NETWORK_WIDTH, rng
    )
    batches = _generate_training_batches(
        list(excerpts_by_category.values()) or [[("", b"")]], rng
    )
    tagger.fit(model, batches, np.linspace(0.06, 0.002, steps))
    return model


def _extract_excerpts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield excerpts around each text's spans, its midpoint and its first untagged digit (a hard negative)."""
    for batch in split_batches(batches):
        excerpts = []
        for example in batch.to_pylist():
            text = example["text"]
            spans = (
                [Span(**span) for span in example["spans"] or []]
                if "spans" in example
                else find_pattern_spans(text)
            )
            tags, centres = bytearray(len(text)), [("prose", len(text) // 2)]
            for kind, start, end in spans:
                tags[start:end] = _encode_span_tags(kind, end - start)
                centres.append((kind, (start + end) // 2))
            if digit := next(
                (
                    match
                    for match in re.finditer("[0-9]", text)
                    if not tags[match.start()]
                ),
                None,
            ):
                centres.append(("number", digit.start()))
            for category, centre in centres:
                window = slice(
                    max(centre - _TRAINING_WINDOW, 0), centre + _TRAINING_WINDOW
                )
                excerpts.append(
                    {
                        "sort": category,
                        "text": text[window],
                        "tags": bytes(tags[window]),
                    }
                )
        yield pa.RecordBatch.from_pylist(excerpts)


def _encode_span_tags(kind: str, length: int) -> bytes:
    begin_tag = 2 * KINDS.index(kind) + 1
    return bytes([begin_tag]).ljust(length, bytes([begin_tag + 1]))[:length]


def _generate_training_batches(
    excerpt_groups: list[list[tuple[str, bytes]]], rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield category-balanced batches of random crops indefinitely, augmenting half the excerpts with spans."""
    while True:
        symbols = np.full((_TRAINING_WINDOW, _TRAINING_BATCH), _PADDING)
        tags = np.zeros_like(symbols)
        for column in range(_TRAINING_BATCH):
            excerpts = excerpt_groups[column % len(excerpt_groups)]
            text, excerpt_tags = excerpts[rng.integers(len(excerpts))]
            if any(excerpt_tags) and rng.random() < 0.5:
                text, excerpt_tags = _augment_spans(text, excerpt_tags, rng)
            start = max((len(text) - _TRAINING_WINDOW) // 2 + rng.integers(-24, 25), 0)
            window = slice(start, start + _TRAINING_WINDOW)
            symbols[: len(text[window]), column] = _encode_symbols(text[window])
            tags[: len(text[window]), column] = list(excerpt_tags[window])
        yield symbols, tags


def _augment_spans(
    text: str, tags: bytes, rng: np.random.Generator
) -> tuple[str, bytes]:
    """Randomize each span's lowercase letters and format, so the model learns structure, not specific values."""
    for kind, start, end in reversed(_tags_to_spans(np.frombuffer(tags, np.int8))):
        value = re.sub(
            "[a-z]", lambda _: ascii_lowercase[rng.integers(26)], text[start:end]
        )
        value = re.sub(
            *_AUGMENTATION_RULES[kind][rng.integers(len(_AUGMENTATION_RULES[kind]))],
            value,
        )
        text = text[:start] + value + text[end:]
        tags = tags[:start] + _encode_span_tags(kind, len(value)) + tags[end:]
    return text, tags


def _encode_symbols(text: str) -> np.ndarray:
    return _SYMBOLS.take(np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip")


def _tags_to_spans(tags: np.ndarray) -> list[Span]:
    """Decode BIO tags into spans. Any entity tag that does not continue the previous span starts a new one."""
    spans = []
    for pos in np.flatnonzero(tags).tolist():
        kind_idx, is_inside_tag = divmod(int(tags[pos]) - 1, 2)
        extends_previous = (
            is_inside_tag
            and spans
            and (spans[-1].kind, spans[-1].end) == (KINDS[kind_idx], pos)
        )
        spans.append(
            Span(
                KINDS[kind_idx], spans.pop().start if extends_previous else pos, pos + 1
            )
        )
    return spans


def tag_texts(model: Parameters, texts: list[str]) -> list[list[Span]]:
    """Return the spans that the model predicts for each text.

    Windows are decoded independently, and each character takes its tag from the window in which it is
    furthest from a boundary. Spans are extracted from the merged tags, so they may cross windows.
    """
    symbols = list(map(_encode_symbols, texts))
    windows_by_size = defaultdict(list)
    for row, text_symbols in enumerate(symbols):
        for start in range(
            0, max(len(text_symbols) - 2 * _MARGIN, 1), _WINDOW - 2 * _MARGIN
        ):
            padded_size = (len(text_symbols) - start) // _MARGIN * _MARGIN + _MARGIN
            windows_by_size[min(padded_size, _WINDOW)].append((row, start))

    tags = [np.zeros(len(text_symbols), np.int8) for text_symbols in symbols]
    for size, all_windows in windows_by_size.items():
        for windows in batched(all_windows, _WINDOWS_PER_BATCH):
            inputs = np.full((len(windows), size), _PADDING, np.uint8)
            for input_row, (row, start) in zip(inputs, windows):
                input_row[: len(symbols[row]) - start] = symbols[row][
                    start : start + size
                ]
            predicted_tags = predict_tags(model, inputs.T).T
            for window_idx in np.flatnonzero(predicted_tags.any(axis=1)):
                row, start = windows[window_idx]
                tail = tags[row][start:]
                interior = slice(
                    _MARGIN if start else 0,
                    _WINDOW - _MARGIN if len(tail) > _WINDOW else len(tail),
                )
                tail[interior] = predicted_tags[window_idx, interior]
    return list(map(_tags_to_spans, tags))


def find_spans(docs: DataFrame, model: Parameters, text: str = "text") -> DataFrame:
    """Add `base_spans` (regex matches) and `spans` (regex matches plus model predictions) to `docs`.

    Spans are sorted by start and then by kind. A predicted span is included if it passes validation for
    its kind, such as the Luhn check for cards, and overlaps no base span.

    Null and empty texts have no spans, texts may be of any length, and identical texts get identical spans.
    Empty input gives empty output. Existing columns with these two names are replaced; others pass through.
    """
    return_type = pa.struct({"base_spans": _SPANS_TYPE, "spans": _SPANS_TYPE})
    spans_struct = _apply_tagger(docs, model, text, _merge_spans, return_type)
    return docs.withColumns({name: spans_struct[name] for name in return_type.names})


def redact(docs: DataFrame, model: Parameters, text: str = "text") -> DataFrame:
    """Replace each span that `find_spans` detects with a placeholder such as `<EMAIL>`.

    Overlapping spans share the first span's placeholder. Null texts stay null, and other columns pass through.
    """
    return docs.withColumn(
        text,
        coalesce(_apply_tagger(docs, model, text, _redact_text, pa.string()), text),
    )


def _apply_tagger(
    docs: DataFrame,
    model: Parameters,
    text: str,
    postprocess: Callable[[str, list[Span]], object],
    dtype: pa.DataType,
) -> Column:
    """Return an Arrow UDF column that applies `postprocess` to each text and its predicted spans."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def process_slice(texts: list[str]) -> pa.Array:
        return pa.array(
            map(postprocess, texts, tag_texts(broadcast_model.value, texts)), dtype
        )

    def process_batch(batch: pa.Array) -> pa.Array:
        chunks = [
            process_slice(batch[rows].to_pylist())
            for rows in slice_texts(batch, _BYTES_PER_BATCH)
        ]
        return pa.chunked_array(chunks, dtype).combine_chunks()

    return arrow_udf(process_batch, from_arrow_type(dtype))(text_or_empty(text))


def _merge_spans(text: str, tagged: list[Span]) -> tuple[list[Span], list[Span]]:
    base = find_pattern_spans(text)
    covered = np.zeros(len(text), bool)
    for _, start, end in base:
        covered[start:end] = True
    disjoint = (span for span in tagged if not covered[span.start : span.end].any())
    return base, sort_spans(
        [
            *base,
            *(
                span
                for span in disjoint
                if is_valid(span.kind, text[span.start : span.end])
            ),
        ]
    )


def _redact_text(text: str, tagged: list[Span]) -> str | None:
    """Return the redacted text, or None if it has no spans, to avoid sending unchanged text back to the JVM."""
    parts, cursor = [], 0
    for kind, start, end in _merge_spans(text, tagged)[1]:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if parts else None
