"""Split files that are too large for one task into byte ranges that can be decoded independently.

Spark's CSV reader can either split a file or parse multiline quoted fields, but not both: a task cannot tell
whether its split begins inside a quoted field. Each split is therefore first scanned from every possible
initial parser state. Chaining those state transitions from the start of the file gives the actual record
boundaries. Parquet needs no probing, as each split reads the row groups that start within it.
"""

import io
import re
import sys
from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tillscope.operators.frames import with_columns
from tillscope.schema import TEXT, build_schema

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIECE_BYTES = 32 << 20
UNCLOSED_QUOTE = "a quote is never closed"

# A split begins at the start of a field, in unquoted text or inside quotes. Each state is encoded as a prefix
# that puts the parser in that state. A quote opens only at the start of a field or right after a closing quote.
_PARSER_STATES = _AT_START, _IN_PLAIN, _IN_QUOTES = b"", b"x", b'"'
_QUOTE_OR_QUOTED = rb'(?<=[^,\n])"|"(?:[^"]++|"")*+"'
_BALANCED_QUOTES = re.compile(rb'(?:[^"]++|%b)*+' % _QUOTE_OR_QUOTED)
_RECORD = re.compile(rb'(?:[^"\n]++|%b)*+\n' % _QUOTE_OR_QUOTED)
_HEADER = re.compile(rb"(?:\r?\n)*+%b" % _RECORD.pattern)
_HEADER_GUESS_BYTES = 1 << 16


class StorageError(Exception):
    """An I/O failure while reading a file. It does not mean the file is corrupt, so the task must fail."""


class StoredFile(io.RawIOBase):
    """A seekable file that a task opens by Hadoop path, on any filesystem that Arrow supports."""

    def __init__(self, path: str) -> None:
        fs, fs_path = FileSystem.from_uri(
            quote(re.sub("^s3[an]:", "s3:", path), safe="/:@")
        )
        self._file = fs.open_input_file(fs_path)

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def read(self, size: int = -1) -> bytes:
        try:
            return self._file.read(size if size >= 0 else None)
        except OSError as error:
            raise StorageError(str(error)) from error

    def between(self, start: int, stop: int) -> bytes:
        self.seek(start)
        return self.read(max(stop - start, 0))


def read_csv_split(file: StoredFile, start: int, stop: int) -> bytes:
    """Return the records of a split as a standalone CSV, with the file's header prepended."""
    size = _HEADER_GUESS_BYTES
    while True:
        head = file.between(0, size)
        header_match = _HEADER.match(text := head.removeprefix(BOM_UTF8))
        if header_match or len(head) < size:
            header = (
                head[: len(head) - len(text) + header_match.end()]
                if header_match
                else head
            )
            return header + file.between(max(start, len(header)), stop)
        size *= 2


def cut(files_df: DataFrame, n_tasks: int) -> DataFrame:
    """Expand files (`path`, `length`, `format`) into splits covering the byte range [`start`, `stop`).

    A workbook is a single split, which the format limits to about a million rows. A CSV file with an unclosed
    quote is also a single split, with the error recorded as its rejection `reason`.
    """
    split_size = f"if(format IN ('csv', 'parquet'), {PIECE_BYTES}, length + 1)"
    offsets_df = with_columns(
        files_df, start=f"explode(sequence(0L, greatest(length - 1, 0), {split_size}))"
    )
    splits_df = with_columns(offsets_df, stop=f"least(start + {split_size}, length)")
    needs_probe = "format <=> 'csv' AND stop - start < length"
    csv_splits_df = splits_df.filter(needs_probe).repartition(n_tasks, "path", "start")
    probed_df = csv_splits_df.mapInArrow(
        _probe_splits,
        with_columns(splits_df, outcomes="array(array(0L))").schema.toNullable(),
    )
    schema = build_schema(splits_df.schema.toNullable(), reason=TEXT)
    aligned_df = probed_df.groupBy("path").applyInArrow(
        lambda splits: _align_split_boundaries(splits), schema
    )
    return aligned_df.unionByName(
        splits_df.filter(f"NOT ({needs_probe})"), allowMissingColumns=True
    )


def _probe_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        outcomes = [
            _probe_split(row["path"], row["start"], row["stop"])
            for row in batch.to_pylist()
        ]
        yield batch.append_column(
            "outcomes", pa.array(outcomes, pa.list_(pa.list_(pa.int64())))
        )


def _probe_split(path: str, start: int, stop: int) -> list[tuple[int | None, int]]:
    """Return the split's first record boundary and final parser state for each possible initial state."""
    with StoredFile(path) as file:
        if start < len(BOM_UTF8) and file.between(0, len(BOM_UTF8)) == BOM_UTF8:
            start = len(BOM_UTF8)
        content = file.between(start, stop)
    return list(map(partial(_scan_from_state, content, stop), _PARSER_STATES))


def _scan_from_state(content: bytes, stop: int, state: bytes) -> tuple[int | None, int]:
    text = state + content
    record = _RECORD.match(text)
    if not _BALANCED_QUOTES.fullmatch(text):
        end_state = _IN_QUOTES
    else:
        end_state = _IN_PLAIN if _BALANCED_QUOTES.fullmatch(text + b'"') else _AT_START
    return stop - len(text) + record.end() if record else None, _PARSER_STATES.index(
        end_state
    )


def _align_split_boundaries(splits: pa.Table) -> pa.Table:
    """Advance each split boundary of one file to the next record boundary."""
    sorted_splits = splits.sort_by("start")
    length = splits["length"][0].as_py()
    record_ends = []
    state = _PARSER_STATES.index(_AT_START)
    for outcomes in sorted_splits["outcomes"].to_pylist():
        record_end, state = outcomes[state]
        record_ends.append(record_end)
    reason = UNCLOSED_QUOTE if _PARSER_STATES[state] == _IN_QUOTES else None
    offsets = [] if reason else list(filter(None, record_ends[1:]))
    metadata = sorted_splits.drop_columns("outcomes").slice(0, len(offsets) + 1)
    bounds = {
        "start": [0, *offsets],
        "stop": [*offsets, length],
        "reason": pa.array([reason] * len(metadata), pa.string()),
    }
    return pa.table(dict(zip(metadata.column_names, metadata.columns)) | bounds)
