"""Tests for store export ingestion. All corrupt files and malformed text here are synthetic."""

import io
import random
import re
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import plain_readers
from tests.builders import (
    make_export_files_df,
    make_parquet_bytes,
    text_cell,
    make_workbook_bytes,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tillscope.operators.normalize import normalize_sales
from tillscope.queries import dataset, incremental, jobs, jobs_sql, loading
from tillscope.schema import SALES_COLUMNS, STANDARD_COLUMNS
from tillscope.sources import decoding, exports, pieces
from tillscope.sources.formats import FORMAT_BY_EXTENSION


def decode_records(spark, files):
    return normalize_sales(exports.decode([make_export_files_df(spark, files)]))


def decode_sales_lines(spark, files, *columns):
    return exports.select_sales_lines(decode_records(spark, files)).select(*columns)


@pytest.fixture(scope="module")
def sample_files(medium_dir):
    """Return (table, file_id, file_name, grid) for each sample export, parsed by the reference readers."""
    return [
        (
            table,
            file["file_id"],
            file["file_name"],
            plain_readers.read_grid(file["file_name"], file["content"]),
        )
        for table in dataset.EXPORT_TABLES
        for file in pq.read_table(dataset.path(medium_dir, table)).to_pylist()
    ]


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (loading.load_csv_exports, "csv_exports"),
        (loading.load_xlsx_exports, "xlsx_exports"),
        (loading.load_parquet_exports, "parquet_exports"),
        (incremental.stream_export_ingest, "csv_exports"),
    ],
)
def test_loaded_sample_lines_match_reference_readers(
    spark, medium_dir, sample_files, query, table
):
    expected = [
        (file_id, *line)
        for source, file_id, _, grid in sample_files
        if source == table
        for line in plain_readers.parse_sales_lines(grid)
    ]
    assert_same_rows(query(spark, medium_dir), expected, tolerance=0)


def test_ingestion_report_covers_every_sample_file(spark, medium_dir, sample_files):
    def build_expected_row(source, file_id, name, grid):
        file_format = FORMAT_BY_EXTENSION.get(name.lower().split(".")[-1])
        status = "loaded" if grid else "unreadable" if file_format else "unsupported"
        lines = plain_readers.parse_sales_lines(grid)
        return (
            source,
            file_id,
            name,
            file_format,
            status,
            len(lines),
            sum(None in line for line in lines),
        )

    report_df = loading.ingest_export_folder(spark, medium_dir)
    assert_same_rows(report_df, [build_expected_row(*file) for file in sample_files])


def test_header_mapping_matches_reference_readers(spark, medium_dir, sample_files):
    expected = [
        (source, file_id, column, None if index is None else grid[0][index])
        for source, file_id, _, grid in sample_files
        if grid
        for column, index in zip(
            STANDARD_COLUMNS, plain_readers.find_header_positions(grid[0])
        )
    ]
    assert_same_rows(loading.export_header_mapping(spark, medium_dir), expected)


def test_control_totals_from_exports_match_sql_on_parsed_lines(
    spark, medium_dir, sample_files, tmp_path
):
    lines = [
        line
        for *_, grid in sample_files
        for line in plain_readers.parse_sales_lines(grid)
    ]
    reference_dir = write_tables(
        tmp_path, pos_lines=[dict(zip(STANDARD_COLUMNS, line)) for line in lines]
    )
    assert_matches_sql(
        jobs.run_all_from_exports(spark, medium_dir),
        jobs_sql.CONTROL_TOTALS,
        reference_dir,
    )


def test_no_input_files_returns_no_rows(spark, empty_dir, tmp_path):
    assert exports.decode([exports.scan_folders(spark, tmp_path)]).isEmpty()
    assert loading.resolve_export_dates(spark, empty_dir).isEmpty()
    assert loading.ingest_export_folder(spark, empty_dir).isEmpty()


def make_random_csv_texts(count):
    rng = random.Random(0)
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\n",
        "\r\n",
        "\r",
        "a",
        "NA",
        " ",
        "\\",
        "é",
        "\0",
        "$1",
    ]
    prefixes = ["", "\n", "\N{BYTE ORDER MARK}", "\N{BYTE ORDER MARK}\r\n"]
    headers = ['Store,"Vendor", SKU \n', "Vendor,x,Vendor,Segment\r\n", "Store\n", ""]
    return [
        rng.choice(prefixes)
        + rng.choice(headers)
        + "".join(rng.choices(tokens, k=rng.randrange(14)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("piece_bytes", [2, 7])
def test_random_csv_parsing_is_independent_of_split_size(
    spark, tmp_path, monkeypatch, piece_bytes
):
    monkeypatch.setattr(pieces, "PIECE_BYTES", piece_bytes)
    grids = {}
    for index, text in enumerate(make_random_csv_texts(500)):
        (tmp_path / f"{index}.csv").write_bytes(text.encode())
        grids[f"{index}.csv"] = plain_readers.csv_grid(text)
    records_df = normalize_sales(
        exports.decode([exports.scan_folders(spark, tmp_path)])
    )

    expected = [
        (name, *line)
        for name, grid in grids.items()
        for line in plain_readers.parse_sales_lines(grid)
    ]
    assert_same_rows(
        records_df.filter("NOT is_header").select("file_name", *SALES_COLUMNS), expected
    )
    file_status_df = records_df.filter("is_header").selectExpr(
        "file_name", "reason IS NULL"
    )
    assert_same_rows(
        file_status_df, [(name, grid is not None) for name, grid in grids.items()]
    )


def test_random_csv_parsing_matches_reference_reader(spark):
    texts = make_random_csv_texts(3000)
    grids = dict(enumerate(map(plain_readers.csv_grid, texts)))
    records_df = decode_records(
        spark, {f"{file_id}.csv": text.encode() for file_id, text in enumerate(texts)}
    )

    expected = [
        (file_id, *line)
        for file_id, grid in grids.items()
        for line in plain_readers.parse_sales_lines(grid)
    ]
    assert_same_rows(exports.select_sales_lines(records_df), expected)
    unreadable_ids = [[file_id] for file_id, grid in grids.items() if grid is None]
    assert_same_rows(
        exports.refused_files(records_df).select("file_id"), unreadable_ids
    )


@pytest.mark.parametrize("batches_held", [2, 64])
def test_large_files_and_long_fields_are_not_truncated(
    spark, monkeypatch, batches_held
):
    monkeypatch.setattr(decoding, "_BATCHES_HELD", batches_held)
    long_text = 'a "long", long\n' * 100_000
    escaped_text = long_text.replace('"', '""')
    files = {
        "bulk.csv": f'Qty,Description\n{"1,x\n" * 100_000}1,"{escaped_text}"'.encode(),
        "bulk.pq": make_parquet_bytes(pa.table({"Qty": [1] * 20_000})),
        "bulk.xlsx": make_workbook_bytes(
            f"<row>{text_cell('Qty')}</row>" + "<row><c><v>1</v></c></row>" * 20_000
        ),
    }
    totals_df = (
        decode_sales_lines(spark, files, "quantity", "description")
        .groupBy("description")
        .sum("quantity")
    )
    assert_same_rows(totals_df, [("x", 100_000.0), (long_text, 1.0), (None, 40_000.0)])


def test_rejected_files_report_reason_without_affecting_valid_files(spark):
    header = f"<row>{text_cell('Store')}</row>"
    files = {
        "good.v2.TXT": b"Store\nA\n",
        "header only.csv": b"Store\n",
        "empty.csv": b"\r\n\n",
        "open.csv": b'Store\nA\n"B',
        "wide.csv": b"Store\nA\nB,C\n",
        "latin.csv": b"Store\ncaf\xe9\n",
        "cut.xlsx": make_workbook_bytes(header)[:-40],
        "bad late row.xlsx": make_workbook_bytes(
            header * 9000 + '<row><c t="s"><v>5</v></c></row>'
        ),
        "cut.parquet": make_parquet_bytes(pa.table({"Store": ["A"]}))[:-4],
        "sales.csv.bak": b"Store\nA\n",
        "csv": b"Store\nA\n",
    }
    records_df = decode_records(spark, files)
    rejected_files = {
        row.file_name: (row.status, re.split("[.:]", row.reason)[0])
        for row in exports.refused_files(records_df).collect()
    }
    assert rejected_files == {
        "empty.csv": ("unreadable", "the file has no header"),
        "open.csv": ("unreadable", "a quote is never closed"),
        "wide.csv": ("unreadable", "a record has more fields than the header"),
        "latin.csv": (
            "unreadable",
            "'utf-8' codec can't decode byte 0xe9 in position 9",
        ),
        "cut.xlsx": ("unreadable", "File is not a zip file"),
        "bad late row.xlsx": ("unreadable", "list index out of range"),
        "cut.parquet": ("unreadable", "Parquet magic bytes not found in footer"),
        "sales.csv.bak": ("unsupported", "the extension is not supported"),
        "csv": ("unsupported", "the extension is not supported"),
    }
    assert_same_rows(
        exports.select_sales_lines(records_df).select("file_id", "store_name"),
        [(0, "A")],
    )


def test_folder_scan_reports_every_file_regardless_of_size_or_name(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(pieces, "PIECE_BYTES", 200)
    pq.write_table(
        pa.table({"Qty": range(500)}), parquet_buffer := io.BytesIO(), row_group_size=30
    )
    files = {
        "week 1/100% [small].csv": (b"Store\nA\n", "loaded", 1),
        "_north.csv": (b"Store\nA\n", "loaded", 1),
        ".late/.south #2%41.csv": (b"Store\nA\n", "loaded", 1),
        "bulk.csv": (b"Store\n" + b"B\n" * 500, "loaded", 500),
        "bulk.pq": (parquet_buffer.getvalue(), "loaded", 500),
        "bulk.xlsx": (
            make_workbook_bytes(f"<row>{text_cell('Store')}</row>" * 501),
            "loaded",
            500,
        ),
        "wide at the end.csv": (b"Store\n" + b"B\n" * 500 + b"B,C\n", "unreadable", 0),
        "cut.pq": (parquet_buffer.getvalue()[:-4], "unreadable", 0),
        **{
            f"empty.{extension}": (b"", "unreadable", 0)
            for extension in ("csv", "xlsx", "pq")
        },
        "_SUCCESS": (b"", "unsupported", 0),
    }
    for name, (content, _, _) in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    report_df = exports.build_file_report(
        normalize_sales(exports.decode([exports.scan_folders(spark, tmp_path)]))
    )
    expected = [
        (name.rpartition("/")[2], status, n_lines)
        for name, (_, status, n_lines) in files.items()
    ]
    assert_same_rows(report_df.select("file_name", "status", "n_lines"), expected)


def test_date_format_is_inferred_per_file(spark):
    serial_date_xml = f"<row>{text_cell('Date')}</row><row><c><v>45292</v></c></row>"
    files = {
        "day first.csv": b"Date\n01/02/2024\n01/02/2024\n13/02/2024 9:30\n",
        "unsure.csv": b"Date\n01/02/2024\n3/3/2024\n 01 fEB 2024\n2024/2/30\nN/A\n",
        "typed.xlsx": make_workbook_bytes(serial_date_xml),
    }
    date_formats = ["m/d/y", "d/m/y", "y/m/d", "d mon y"]
    records_df = exports.decode([make_export_files_df(spark, files)])
    expected = [
        (0, "01/02/2024", 2, "d/m/y", date(2024, 2, 1), False),
        (0, "13/02/2024 9:30", 1, "d/m/y", date(2024, 2, 13), False),
        (1, "01/02/2024", 1, "m/d/y", date(2024, 1, 2), True),
        (1, "3/3/2024", 1, "m/d/y", date(2024, 3, 3), False),
        (1, " 01 fEB 2024", 1, "d mon y", date(2024, 2, 1), False),
        (1, "2024/2/30", 1, None, None, False),
    ]
    assert_same_rows(
        exports.build_date_parsing_report(records_df, date_formats).drop("source"),
        expected,
    )
    dates_df = exports.select_sales_lines(
        exports.cast_records(records_df, date_formats)
    ).select("file_id", "date_of_sale")
    expected_dates = [
        (file_id, parsed_date)
        for file_id, _, n_lines, _, parsed_date, _ in expected
        for _ in range(n_lines)
    ]
    assert_same_rows(dates_df, [*expected_dates, (1, None), (2, date(2024, 1, 1))])


def test_date_parsing_report_matches_reference_on_sample_files(
    spark, medium_dir, sample_files
):
    patterns = dict(
        zip(
            loading.DATE_FORMATS,
            ["%Y-%m-%d", "%m/%d/%Y", "%d/%m/%Y", "%Y/%m/%d", "%d %b %Y"],
        )
    )
    expected = []
    for source, file_id, _, grid in sample_files:
        if (
            not grid
            or (index := plain_readers.find_header_positions(grid[0])[-1]) is None
        ):
            continue
        text_counts = Counter(
            value
            for record in grid[1:]
            for value in record[index : index + 1]
            if isinstance(value, str)
        )
        candidates = {
            text: {
                fmt: parsed
                for fmt, pattern in patterns.items()
                if (parsed := plain_readers.date_of(text, [pattern]))
            }
            for text in text_counts
        }
        format_counts = Counter(
            fmt for text in text_counts.elements() for fmt in candidates[text]
        )
        for text, dates_by_format in candidates.items():
            best_fmt = max(dates_by_format, key=format_counts.get, default=None)
            tied_dates = {
                parsed
                for fmt, parsed in dates_by_format.items()
                if format_counts[fmt] == format_counts[best_fmt]
            }
            expected.append(
                (
                    source,
                    file_id,
                    text,
                    text_counts[text],
                    best_fmt,
                    dates_by_format.get(best_fmt),
                    len(tied_dates) > 1,
                )
            )
    assert_same_rows(loading.resolve_export_dates(spark, medium_dir), expected)


def test_decodes_xlsx_cell_types(spark):
    headers = "".join(map(text_cell, ["Store", "SKU", "Qty", "Date"]))
    shared_strings = "<si><r><t>NORTH </t></r><r><t>&amp; CO_x000D_</t></r><rPh><t>hint</t></rPh></si>"
    rows = f"""
        <row>{headers}</row>
        <row><c t="s"><v>0</v></c><c><v>6.001234567891E12</v></c><c><f>1+1</f><v>2</v></c>
            <c><v>45292.99</v></c></row>
        <row r="4">{text_cell("N/A", "A4")}<c r="C4" t="e"><v>#DIV/0!</v></c>{text_cell("13/02/2024")}</row>
        <row r="5"><c r="B5"><v>1.5</v></c><c r="C5" t="str"><v> 3 </v></c><c r="D5"><v>60</v></c></row>
        <row r="6">{text_cell("only a remark", "AB6")}</row>
        <row r="7"><c r="A7" s="1"/></row>
    """
    date1904_rows = f'<row>{headers}</row><row><c r="D2"><v>43830</v></c></row>'
    files = {
        "a.xlsx": make_workbook_bytes(rows, shared_strings),
        "b.XLSX": make_workbook_bytes(date1904_rows, date1904=True),
    }
    expected = [
        ("NORTH & CO\r", "6001234567891", 2.0, date(2024, 1, 1)),
        (None, None, None, None),
        (None, None, None, date(2024, 2, 13)),
        (None, "1.5", 3.0, None),
        (None, None, None, None),
        (None, None, None, date(2024, 1, 1)),
    ]
    assert_same_rows(
        decode_sales_lines(
            spark, files, "store_name", "item_code", "quantity", "date_of_sale"
        ),
        expected,
    )


def test_decodes_parquet_column_types(spark):
    columns_a = {
        "Store": pa.array(["N/A", ""]).dictionary_encode(),
        "Barcode": [9_007_199_254_740_993, None],
        "Qty": [Decimal("1.10"), None],
        "Date": [datetime(2024, 1, 1, 23, 59), datetime(1969, 12, 31, 12)],
    }
    columns_b = {
        "Barcode": [6.0e12, float("nan")],
        "Qty": [0.1 + 0.2, float("inf")],
        "Date": ["1/2/2024", "soon"],
    }
    files = {
        "a.parquet": make_parquet_bytes(pa.table(columns_a)),
        "b.pq": make_parquet_bytes(pa.table(columns_b)),
    }
    expected = [
        ("N/A", "9007199254740993", 1.1, date(2024, 1, 1)),
        ("", None, None, date(1969, 12, 31)),
        (None, "6000000000000", 0.1 + 0.2, date(2024, 1, 2)),
        (None, None, None, None),
    ]
    actual_df = decode_sales_lines(
        spark, files, "store_name", "item_barcode", "quantity", "date_of_sale"
    )
    assert_same_rows(actual_df, expected, tolerance=0)
