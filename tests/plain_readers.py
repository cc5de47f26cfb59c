"""Simple, unoptimised reference readers for export files, implemented independently to verify the library's readers."""

import html
import io
import math
import re
import zipfile
from collections.abc import Sequence
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tillscope.functions.parsing import NULL_TOKENS
from tillscope.schema import NUMBER_COLUMNS, STANDARD_COLUMNS

Grid = list[list]

# Header aliases for each standard column, in priority order.
ALIASES = """
    Store StoreName Store_Name
    Item_Code ItemCode SKU Sku_Code
    Item_Barcode Barcode ItemBarcode
    Description Item_Description ItemDesc
    Category
    Department
    Sub_Department SubDepartment Sub_Dept
    Section Segment
    Quantity Qty Units
    Total_Sales Sales_Value Sales
    RRP Price_RRP
    Supplier Vendor Manufacturer
    Date_Of_Sale Sale_Date Transaction_Date Date
"""


def find_header_positions(headers: list) -> list[int | None]:
    normalised = [
        str(header).strip().replace(" ", "_").replace("-", "_") for header in headers
    ]
    return [
        next(
            (
                index
                for alias in aliases.split()
                for index, header in enumerate(normalised)
                if header == alias
            ),
            None,
        )
        for aliases in ALIASES.strip().splitlines()
    ]


def csv_grid(text: str) -> Grid | None:
    text = text.removeprefix("\N{BYTE ORDER MARK}")
    records, fields, field, in_quotes, field_started, pos = [], [], "", False, "", 0
    while pos <= len(text):
        char = text[pos : pos + 1]
        char_pair = text[pos : pos + 2]
        if in_quotes:
            if not char:
                return None
            in_quotes = char != '"' or char_pair == '""'
            field += char if in_quotes else ""
            pos += char_pair == '""'
        elif char == '"' and not field_started:
            in_quotes, field_started = True, char
        elif char == ",":
            fields = [*fields, field]
            field = ""
            field_started = ""
        elif char in ("\n", ""):
            records += [[*fields, field]] if fields or field_started else []
            fields, field, field_started = [], "", ""
        elif char_pair != "\r\n":
            field, field_started = field + char, char
        pos += 1
    if not records or any(len(record) > len(records[0]) for record in records):
        return None
    return [
        [None if value in NULL_TOKENS else value for value in record]
        for record in records
    ]


def parquet_grid(content: bytes) -> Grid | None:
    try:
        table = pq.ParquetFile(io.BytesIO(content)).read()
    except pa.ArrowException:
        return None
    return [
        table.column_names,
        *map(list, zip(*(column.to_pylist() for column in table.columns))),
    ]


class ExcelSerial(float):
    """A numeric cell value together with its workbook's date epoch."""

    epoch: date


def workbook_grid(content: bytes) -> Grid | None:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            parts = {name: archive.read(name).decode() for name in archive.namelist()}
    except zipfile.BadZipFile:
        return None

    def extract_text(xml: str) -> str | None:
        text = html.unescape("".join(re.findall(r"<t\b[^>]*>([^<]*)</t>", xml)))
        return None if text in NULL_TOKENS else text

    workbook_xml = parts["xl/workbook.xml"]
    relationship_id = re.search(r'<sheet [^>]*r:id="(\w+)"', workbook_xml)[1]
    sheet_path = re.search(
        f'Id="{relationship_id}"[^>]*Target="([^"]+)"',
        parts["xl/_rels/workbook.xml.rels"],
    )[1]
    shared_strings = re.findall(
        r"(?s)<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", "")
    )
    cells = {}
    cell_pattern = r'(?s)<c r="([A-Z])(\d+)"([^>]*)>(.*?)</c>'
    for column_letter, row, attributes, inner_xml in re.findall(
        cell_pattern, parts[f"xl/{sheet_path}"]
    ):
        value_match = re.search("<v>(.*)</v>", inner_xml)
        if 't="s"' in attributes:
            value = extract_text(shared_strings[int(value_match[1])])
        elif 't="e"' in attributes or not value_match:
            value = extract_text(inner_xml)
        else:
            value = ExcelSerial(value_match[1])
            value.epoch = (
                date(1904, 1, 1)
                if 'date1904="1"' in workbook_xml
                else date(1899, 12, 30)
            )
        if inner_xml:
            cells[int(row) - 1, ord(column_letter) - ord("A")] = value
    return [
        [cells.get((row, column)) for column in range(26)]
        for row in range(max(cells)[0] + 1)
    ]


def _parse_number(value: object) -> float | None:
    if isinstance(value, str) and not set(value.strip(" ")) <= set("0123456789+-.eE"):
        return None
    try:
        return float(value) if math.isfinite(float(value)) else None
    except ValueError:
        return None


def date_of(
    value: object, date_formats: Sequence[str] = ("%Y-%m-%d", "%m/%d/%Y", "%d/%m/%Y")
) -> date | None:
    if isinstance(value, ExcelSerial):
        return value.epoch + timedelta(days=int(value))
    if isinstance(value, date):
        return date(value.year, value.month, value.day)
    for date_format in date_formats:
        for time_format in ("", " %H:%M", " %H:%M:%S", "T%H:%M", "T%H:%M:%S"):
            try:
                return datetime.strptime(
                    value.strip(" "), date_format + time_format
                ).date()
            except ValueError:
                continue
    return None


def read_grid(file_name: str, content: str | bytes) -> Grid | None:
    """Return the file's header and records, or None if it is unreadable or unsupported."""
    extension = file_name.lower().split(".")[-1]
    if extension in ("csv", "txt"):
        return csv_grid(content if isinstance(content, str) else content.decode())
    readers = {"xlsx": workbook_grid, "parquet": parquet_grid, "pq": parquet_grid}
    return readers[extension](content) if extension in readers else None


def parse_sales_lines(grid: Grid | None) -> list[tuple]:
    """Parse each record after the header into the 13 standard columns plus the derived unit price."""
    if grid is None:
        return []
    positions = find_header_positions(grid[0])
    parsed_lines = []
    for record in grid[1:]:
        line = {}
        for name, index in zip(STANDARD_COLUMNS, positions):
            value = record[index] if index is not None and index < len(record) else None
            if value is None:
                line[name] = None
            elif name in NUMBER_COLUMNS:
                line[name] = _parse_number(value)
            elif name == "date_of_sale":
                line[name] = date_of(value)
            else:
                line[name] = value if isinstance(value, str) else str(int(value))
        has_unit_price = (line["quantity"] or 0) > 0 and line["total_sales"] is not None
        parsed_lines.append(
            (
                *line.values(),
                line["total_sales"] / line["quantity"] if has_unit_price else None,
            )
        )
    return parsed_lines
