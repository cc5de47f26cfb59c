"""Decode files or file splits into the standard columns as strings.

Spark's built-in readers apply one header and schema to every file in a scan, cannot reject a file as a whole,
and do not support Excel workbooks. Loading is therefore the only step of the sales jobs that runs Python
on executors. Tasks only parse the files; Spark expressions cast the values afterwards.
"""

import csv
import io
import re
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from decimal import Decimal
from functools import partial
from itertools import batched, chain, islice, pairwise
from operator import itemgetter
from typing import BinaryIO, NamedTuple
from xml.etree.ElementTree import ParseError

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tillscope.operators import normalize
from tillscope.schema import FLAG, STANDARD_COLUMNS, TEXT, TEXT_COLUMNS, build_schema
from tillscope.sources import workbook
from tillscope.sources.pieces import UNCLOSED_QUOTE, StoredFile, read_csv_split
from tillscope.sources.workbook import Cell, Workbook

# Pickle the decoders by value so that executors do not need this package installed.
for _module in (sys.modules[__name__], normalize, workbook):
    cloudpickle.register_pickle_by_value(_module)

Record = tuple[str | bool | None, ...]
HeaderMatcher = Callable[[Sequence[str]], list[int | None]]

_RECORDS_PER_BATCH = 8192
_BATCHES_HELD = 64
_RECORD_TYPE = pa.struct(
    dict.fromkeys(STANDARD_COLUMNS, pa.string()) | {"date_was_typed": pa.bool_()}
)
_TEXT_TYPES = (pa.string(), pa.large_string(), pa.string_view(), pa.binary())

# The csv module treats a bare carriage return as a record terminator, so mask it during parsing with a
# surrogate, which valid UTF-8 cannot contain.
_BARE_CR = re.compile(r"\r(?!\n)")
_CR_PLACEHOLDER = chr(0xD800)

# Exceptions raised when parsing a corrupt file.
_CORRUPT_FILE_ERRORS = (
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    ParseError,
    RuntimeError,
    ValueError,
    csv.Error,
    pa.ArrowException,
    zipfile.BadZipFile,
    zlib.error,
)


def _batch_records(records: Iterable[Record]) -> Iterator[pa.StructArray]:
    return (
        pa.array(chunk, _RECORD_TYPE) for chunk in batched(records, _RECORDS_PER_BATCH)
    )


def _format_numeric_code(number: Decimal) -> str:
    """Format a numeric code as a string, with no decimal point or exponent for integers."""
    return (
        str(int(number))
        if number == number.to_integral_value()
        else repr(float(number))
    )


def _parse_csv_rows(content: bytes) -> Iterator[list[str]]:
    text, n_bare_crs = _BARE_CR.subn(_CR_PLACEHOLDER, content.decode("utf-8-sig"))
    csv.field_size_limit(sys.maxsize)
    # Append a blank line as a sentinel: it parses as an empty row unless a quote was left unclosed.
    rows = csv.reader(chain(io.StringIO(text), ["\n"]))
    for row, next_row in pairwise(chain(rows, [None])):
        if row and next_row is None:
            raise ValueError(UNCLOSED_QUOTE)
        if row:
            yield (
                [field.replace(_CR_PLACEHOLDER, "\r") for field in row]
                if n_bare_crs
                else row
            )


def _read_csv_records(content: bytes, match: HeaderMatcher) -> Iterator[Record]:
    rows = _parse_csv_rows(content)
    headers = next(rows, None)
    if headers is None:
        raise ValueError("the file has no header")
    padding = [*[None] * len(headers), False]
    select_fields = itemgetter(
        *(-2 if index is None else index for index in match(headers)), -1
    )
    for row in chain([headers], rows):
        if len(row) > len(headers):
            raise ValueError("a record has more fields than the header")
        yield select_fields(row + padding)


def _read_workbook_records(stream: BinaryIO, match: HeaderMatcher) -> Iterator[Record]:
    book = Workbook(stream)
    rows = book.rows()
    header_row = next(rows, None)
    if header_row is None:
        raise ValueError("the first sheet has no header")
    positions = match(
        [str(header_row.get(index)) for index in range(max(header_row, default=-1) + 1)]
    )

    def format_cell(cell: Cell, column: str) -> str | None:
        if not isinstance(cell, Decimal):
            return cell and str(cell)
        if column != "date_of_sale":
            return _format_numeric_code(cell)
        date = book.date_of(cell)
        return date and date.isoformat()

    for row in chain([header_row], rows):
        cells = list(map(row.get, positions))
        yield *map(format_cell, cells, STANDARD_COLUMNS), not isinstance(cells[-1], str)


def _read_parquet_batches(
    stream: BinaryIO, match: HeaderMatcher, byte_range: range
) -> Iterator[pa.StructArray]:
    """Yield the header record, then batches from the row groups that start within `byte_range`."""
    file = pq.ParquetFile(stream)
    headers = file.schema_arrow.names
    footer = file.metadata
    positions = match(headers)
    yield from _batch_records(
        [(*(None if index is None else headers[index] for index in positions), False)]
    )
    row_groups = [
        n
        for n in range(footer.num_row_groups)
        if footer.row_group(n).column(0).data_page_offset in byte_range
    ]
    for batch in file.iter_batches(_RECORDS_PER_BATCH, row_groups, use_threads=False):
        arrays = [
            pa.nulls(len(batch), pa.string()) if index is None else batch.column(index)
            for index in positions
        ]
        date_type = getattr(arrays[-1].type, "value_type", arrays[-1].type)
        date_was_typed = pa.repeat(date_type not in _TEXT_TYPES, len(batch))
        records = pa.StructArray.from_arrays(
            [*map(_cast_to_string, arrays, STANDARD_COLUMNS), date_was_typed],
            type=_RECORD_TYPE,
        )
        records.validate(full=True)
        yield records


def _cast_to_string(values: pa.Array, column: str) -> pa.Array:
    """Cast values to strings that round-trip to the same double or date."""
    if pa.types.is_timestamp(values.type) and column == "date_of_sale":
        values = values.cast(pa.date32())
    elif pa.types.is_floating(values.type):
        values = values.cast(pa.float64())
        if column in TEXT_COLUMNS:
            numbers = (
                Decimal("NaN" if value is None else value)
                for value in values.to_pylist()
            )
            values = pa.array(
                [
                    _format_numeric_code(number) if number.is_finite() else None
                    for number in numbers
                ]
            )
    return values if values.type == pa.string() else values.cast(pa.string())


def _read(
    file: dict, stream: BinaryIO, match: HeaderMatcher
) -> Iterator[pa.StructArray]:
    """Read a file or split in batches: the matched headers first, then the data records."""
    is_split = isinstance(stream, StoredFile)
    if file["format"] is None or file.get("reason"):
        raise ValueError(file.get("reason") or "the extension is not supported")
    if file["format"] == "parquet":
        return _read_parquet_batches(
            stream,
            match,
            range(file["start"], file["stop"]) if is_split else range(sys.maxsize),
        )
    if file["format"] == "xlsx":
        return _batch_records(_read_workbook_records(stream, match))
    content = (
        read_csv_split(stream, file["start"], file["stop"])
        if is_split
        else file["content"]
    )
    return _batch_records(_read_csv_records(content, match))


class _DecodedChunk(NamedTuple):
    """A chunk of records from the file at index `row` of an input batch, with the rejection reason, if any."""

    row: int
    records: pa.StructArray
    has_header: bool
    reason: str | None = None


def _decode_file(
    row: int, file: dict, match: HeaderMatcher, with_lines: bool
) -> Iterator[_DecodedChunk]:
    """Decode a file, validating all of it before yielding any records so that the load is all-or-nothing.

    Files too large to buffer are read a second time.
    """
    with (
        StoredFile(file["path"])
        if file.get("content") is None
        else io.BytesIO(file["content"])
    ) as stream:
        try:
            batches = _read(file, stream, match)
            first_batch, *buffered_batches = islice(batches, _BATCHES_HELD)
            has_more = sum(1 for _ in batches)
        except MemoryError:
            # Running out of memory does not mean the file is corrupt, so fail the task and let Spark retry it.
            raise
        except _CORRUPT_FILE_ERRORS as error:
            yield _DecodedChunk(
                row,
                pa.array([{}], _RECORD_TYPE),
                True,
                str(error) or type(error).__name__,
            )
            return
        yield _DecodedChunk(
            row, first_batch if with_lines else first_batch.take([0]), True
        )
        if with_lines:
            remaining_batches = (
                islice(_read(file, stream, match), _BATCHES_HELD, None)
                if has_more
                else ()
            )
            yield from (
                _DecodedChunk(row, records, False)
                for records in chain(buffered_batches, remaining_batches)
            )


def _build_record_batch(
    file_metadata: pa.RecordBatch, parts: list[_DecodedChunk]
) -> pa.RecordBatch:
    """Combine decoded chunks into one Arrow batch, attaching the file metadata to each record."""
    rows, records, has_header, reasons = zip(*parts)
    chunk_ids = np.repeat(range(len(parts)), list(map(len, records)))
    status_cols = [
        pa.array(reasons, pa.string()).take(chunk_ids),
        (np.diff(chunk_ids, prepend=-1) > 0) & np.take(has_header, chunk_ids),
    ]
    return pa.record_batch(
        [
            *file_metadata.take(np.take(rows, chunk_ids)).columns,
            *status_cols,
            *pa.concat_arrays(records).flatten(),
        ],
        [*file_metadata.schema.names, "reason", "is_header", *_RECORD_TYPE.names],
    )


def _decode_partition(
    keep: list[str],
    match: HeaderMatcher,
    with_lines: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        files = (
            _decode_file(row, batch.slice(row, 1).to_pylist()[0], match, with_lines)
            for row in range(len(batch))
        )
        chunks, n_records = [], 0
        for chunk in chain.from_iterable(files):
            chunks.append(chunk)
            n_records += len(chunk.records)
            if n_records >= _RECORDS_PER_BATCH:
                yield _build_record_batch(batch.select(keep), chunks)
                chunks, n_records = [], 0
        if chunks:
            yield _build_record_batch(batch.select(keep), chunks)


def decode_files(
    files_df: DataFrame,
    keep: Sequence[str],
    match: HeaderMatcher,
    with_lines: bool = True,
) -> DataFrame:
    """Decode each row of `files_df` into a header record and, if `with_lines` is set, its data records.

    Each input row has a `format` and either binary `content` or the `path`, `start` and `stop` of a split.
    The `keep` columns are passed through to every output record.
    """
    string_fields = dict.fromkeys(STANDARD_COLUMNS, TEXT)
    schema = build_schema(
        files_df.select(*keep).schema,
        reason=TEXT,
        is_header=FLAG,
        **string_fields,
        date_was_typed=FLAG,
    )
    return files_df.mapInArrow(
        partial(_decode_partition, list(keep), match, with_lines), schema
    )
