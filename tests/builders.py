"""Builders for small test inputs. All names, figures and malformed text are synthetic."""

import io
import math
import random
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillscope.operators.normalize import normalize_sales
from tillscope.queries.dataset import TABLE_SCHEMAS
from tillscope.schema import STANDARD_SCHEMA
from tillscope.sources.exports import scan_archive_table

CLEAN_LINE = {
    "store_name": "A",
    "item_code": "X",
    "item_barcode": "0001",
    "description": "OIL 1L",
    "category": "FOOD",
    "department": "PANTRY",
    "sub_department": "FATS",
    "section": "OIL",
    "quantity": 1.0,
    "total_sales": 100.0,
    "rrp": 100.0,
    "supplier": "V1",
    "date_of_sale": date(2024, 1, 1),
}

NUMBER_PARSING_CASES = {
    "12": 12.0,
    " -3.50 ": -3.5,
    "+.5": 0.5,
    "7.": 7.0,
    "1.2E+3": 1200.0,
    "0": 0.0,
    **dict.fromkeys(
        ["1,200", "12d", "inf", "NaN", "", " ", "(45.00)", "0x1F", "1_0", "1e999", "."]
    ),
    **dict.fromkeys(["1e", "--1", "١٢", "1 2", "5\n", "\t5", "N/A"]),
}
DATE_PARSING_CASES = {
    "2024-01-02": date(2024, 1, 2),
    " 2024-1-2 ": date(2024, 1, 2),
    "2024-01-02T23:59:59": date(2024, 1, 2),
    "1/2/2024": date(2024, 1, 2),
    "1/2/2024 7:05": date(2024, 1, 2),
    "13/02/2024": date(2024, 2, 13),
    "02/29/2024 10:11:12": date(2024, 2, 29),
    **dict.fromkeys(
        [
            "2024-02-30",
            "02/29/2023",
            "31/9/2023",
            "13/13/2024",
            "00/00/0000",
            "0000-01-01",
        ]
    ),
    **dict.fromkeys(
        ["2024", "2024-01", "1/2/24", "2024/01/02", "2024-01-02 10", "2024-01-02x", ""]
    ),
    **dict.fromkeys(
        ["2024-01-02 25:00", "2024-01-02T10:11:12Z", "2024-01-02\n", "pending"]
    ),
}


def day(day_of_year: int) -> date:
    """Return the date of the given 1-based day of 2024."""
    return date(2024, 1, 1) + timedelta(days=day_of_year - 1)


def make_lines(columns: str, *rows: Sequence) -> list[dict]:
    """Build one sales line per row, overriding the named columns of `CLEAN_LINE` with its values."""
    return [CLEAN_LINE | dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_delivery(
    delivery_id: int, offset_hours: int, lines: Iterable[Mapping]
) -> list[dict]:
    """Build a delivery of `lines`, sent `offset_hours` after 2024-07-01 00:00 UTC."""
    sent_at = datetime(2024, 7, 1, tzinfo=UTC) + timedelta(hours=offset_hours)
    return [
        {**line, "delivery_id": delivery_id, "line_no": 40 * index, "sent_at": sent_at}
        for index, line in enumerate(lines)
    ]


def make_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType = STANDARD_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_sales_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return normalize_sales(make_df(spark, rows))


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every table to `data_dir` as Parquet and return its path. Unspecified tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_edge_case_lines(count: int, seed: int) -> list[dict]:
    """Generate random low-cardinality sales lines to force key collisions, duplicates and missing values."""
    rng = random.Random(seed)
    edge_case_numbers = [0.0, -0.0, -4.0, math.nan, math.inf, -math.inf]
    stores = ["A", "a", "A ", "", 'B, "THE" YARD', "Ａ", "\U0001f3ea"]
    suppliers = [
        "Zomvaro Ltd",
        "ZOMVARO LTD.",
        "Zomvar Ltd",
        "V1",
        "V2",
        "v 1",
        "",
        "&",
    ]

    def make_random_line() -> dict:
        item = rng.randrange(8)
        rrp = rng.choice([80.0, 100.0, 100.0, 100.0]) * (1 + item)
        price_ratio = rng.choice(
            [1, 1, 1, 1, 1.25, 0.9, 0.75, 0.5] if item else [0.1, 0.0625, 10, 16, 1]
        )
        quantity = rng.choice([1.0, 2.0, 0.5, 4.0]) * (
            2 if price_ratio < 1 and item % 2 else 1
        )
        line = CLEAN_LINE | {
            "store_name": rng.choice(stores),
            "item_code": ["", "007", "7", "x1", "X1", "10", "é", "#5"][item],
            "item_barcode": rng.choice([f"0{item}"] * 30 + ["", f"shared{item // 3}"]),
            "description": rng.choice(
                [f"ITEM {item}"] * 60 + ["", "NULL", ' a\\"b,\r\nc ']
            ),
            "sub_department": "FATS" if item < 5 else "",
            "section": ["OIL", "SOAP"][item % 2],
            "quantity": quantity,
            "total_sales": quantity * price_ratio * rrp,
            "rrp": rrp,
            "supplier": (
                suppliers[item] if rng.random() < 0.97 else rng.choice(suppliers)
            ),
            "date_of_sale": day(
                rng.choice([1, 2, 7, 8, 9, 22, 31, 32, 33, 60, 152, 153, 160])
            ),
        }
        for column in line:
            if rng.random() < 0.02:
                line[column] = None
            elif isinstance(line[column], float) and rng.random() < 0.04:
                line[column] = rng.choice(edge_case_numbers)
        return line

    base_lines = [make_random_line() for _ in range(count * 9 // 10)]
    return base_lines + rng.choices(base_lines, k=count - len(base_lines))


def make_edge_case_deliveries(count: int, seed: int) -> list[dict]:
    """Generate shuffled deliveries with restatements, `sent_at` ties and replays."""
    rng = random.Random(seed)
    rows = []
    for delivery_id in range(count):
        store_day = {
            "store_name": rng.choice(["A", "a", "", "NEW"]),
            "date_of_sale": day(rng.choice([2, 33, 160, 183, 184, 190])),
        }
        lines = [
            line | store_day
            for line in make_edge_case_lines(rng.randint(2, 9), rng.randrange(10**6))
        ]
        rows += make_delivery(
            delivery_id, rng.choice([0, 23, 24, 200]), lines
        ) * rng.choice([1, 1, 2])
    rng.shuffle(rows)
    return rows


def make_edge_case_text_lines(count: int, seed: int) -> list[dict]:
    rng = random.Random(seed)
    numbers = [*NUMBER_PARSING_CASES, None]
    dates = [*DATE_PARSING_CASES, None]
    return [
        line
        | {column: rng.choice(numbers) for column in ("quantity", "total_sales", "rrp")}
        | {"line_id": line_id, "date_of_sale": rng.choice(dates)}
        for line_id, line in enumerate(make_edge_case_lines(count, seed))
    ]


def make_export_files_df(spark: SparkSession, files: Mapping[str, bytes]) -> DataFrame:
    """Build and scan an archive table from a mapping of file names to contents. File IDs start at 0."""
    rows = [
        {"file_id": file_id, "file_name": name, "content": content}
        for file_id, (name, content) in enumerate(files.items())
    ]
    return scan_archive_table(
        make_df(spark, rows, TABLE_SCHEMAS["xlsx_exports"]), "test"
    )


def make_parquet_bytes(table: pa.Table) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(table, buffer)
    return buffer.getvalue()


def text_cell(text: str, address: str = "") -> str:
    ref_attr = f' r="{address}"' if address else ""
    return f'<c{ref_attr} t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def make_workbook_bytes(
    sheet_rows: str, shared_strings: str = "", date1904: bool = False
) -> bytes:
    """Build an XLSX workbook with the rows in its first sheet, which the ZIP stores after a dummy second sheet."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

    def make_relationships_xml(*targets: tuple[str, str]) -> str:
        entries = "".join(
            f'<Relationship Id="rId{index}" Type="{rel_ns}/{rel_type}" Target="{target}"/>'
            for index, (rel_type, target) in enumerate(targets)
        )
        return f"<Relationships>{entries}</Relationships>"

    def make_sheet_xml(rows: str) -> str:
        return f"<worksheet {main_xmlns}><sheetData>{rows}</sheetData></worksheet>"

    parts = {
        "_rels/.rels": make_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook {main_xmlns} xmlns:r="{rel_ns}"><workbookPr date1904="{int(date1904)}"/>'
            '<sheets><sheet name="Lines" r:id="rId1"/><sheet name="Notes" r:id="rId0"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": make_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": make_sheet_xml(
            f"<row>{text_cell('Store')}</row>" * 9
        ),
        "xl/worksheets/sheet2.xml": make_sheet_xml(sheet_rows),
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{shared_strings}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()
