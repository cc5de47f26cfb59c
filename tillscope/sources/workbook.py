"""Read the cells of a workbook's first sheet. Spark has no reader for the `.xlsx` format."""

import datetime
import math
import posixpath
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from typing import BinaryIO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

Cell = str | Decimal | datetime.date | None

_MAX_SHEET_ROWS = 1_048_576
_MAX_SHEET_COLUMNS = 16_384
_CHUNK_BYTES = 1 << 16
# XML cannot contain control characters, so workbooks escape them, and a literal "_x", as _xHHHH_.
_ESCAPED_CHARACTER = re.compile("_x(00[01][0-9A-F]|005F)_")


class Workbook:
    """A streaming reader for an Office Open XML workbook."""

    def __init__(self, stream: BinaryIO) -> None:
        self._archive = zipfile.ZipFile(stream)
        workbook_part = self._related_parts("")["officeDocument"]
        workbook = ElementTree.fromstring(self._archive.read(workbook_part))
        parts = self._related_parts(workbook_part)
        first_sheet = workbook.findall("{*}sheets/{*}sheet")[0]
        [relationship_id] = (
            value for name, value in first_sheet.items() if name.endswith("}id")
        )
        self._sheet_part = parts[relationship_id]
        self._counts_from_1904 = any(
            properties.get("date1904") in ("1", "true")
            for properties in workbook.findall("{*}workbookPr")
        )
        string_elements = (
            self._children(parts["sharedStrings"], "{*}sst")
            if "sharedStrings" in parts
            else ()
        )
        self._shared_strings = list(map(_extract_rich_text, string_elements))

    def rows(self) -> Iterator[dict[int, Cell]]:
        """Yield each row's non-empty cells keyed by column index, up to the last non-empty row."""
        row_number = last_yielded_row = 0
        for row in self._children(self._sheet_part, "*/{*}sheetData"):
            row_number = int(row.get("r", row_number + 1))
            if row_number > _MAX_SHEET_ROWS:
                raise ValueError(f"row {row_number} lies outside the sheet")
            cells, column_index = {}, -1
            for cell in row:
                address = cell.get("r")
                column_index = (
                    _column_letters_to_index(address.rstrip("0123456789"))
                    if address
                    else column_index + 1
                )
                if (value := self._value(cell)) != "":
                    cells[column_index] = value
            if cells:
                yield from ({} for _ in range(last_yielded_row + 1, row_number))
                yield cells
                last_yielded_row = row_number

    def date_of(self, serial: Decimal) -> datetime.date | None:
        """Convert an Excel serial number to a date. The 1900 date system includes the nonexistent 29 February 1900."""
        if self._counts_from_1904:
            epoch, min_serial = datetime.date(1904, 1, 1), 0
        elif serial < 60:
            epoch, min_serial = datetime.date(1899, 12, 31), 1
        else:
            epoch = datetime.date(1899, 12, 30)
            min_serial = 61
        if min_serial <= serial < (datetime.date.max - epoch).days + 1:
            return epoch + datetime.timedelta(days=int(serial))
        return None

    def _value(self, cell: Element) -> Cell:
        """Return a cell's value or cached formula result: an empty string if there is none, None for an error."""
        cell_type = cell.get("t", "n")
        namespace = cell.tag[:-1]
        if cell_type == "inlineStr":
            return "".join(map(_extract_rich_text, cell.findall(f"{namespace}is")))
        raw_value = cell.findtext(f"{namespace}v")
        if not raw_value:
            return ""
        if cell_type == "s":
            return self._shared_strings[int(raw_value)]
        if cell_type == "n":
            return Decimal(raw_value) if math.isfinite(float(raw_value)) else None
        if cell_type == "b":
            return "TRUE" if raw_value == "1" else "FALSE"
        if cell_type == "d":
            date_text = raw_value.partition("T")[0]
            return datetime.date.fromisoformat(date_text) if "-" in date_text else None
        return None if cell_type == "e" else raw_value

    def _related_parts(self, part: str) -> dict[str, str]:
        """Return a part's relationship targets, keyed by both relationship ID and type."""
        folder, name = posixpath.split(part)
        relationships_xml = self._archive.read(
            posixpath.join(folder, "_rels", f"{name}.rels")
        )
        targets = {}
        for relationship in ElementTree.fromstring(relationships_xml):
            target = posixpath.normpath(
                posixpath.join(folder, relationship.attrib["Target"])
            ).lstrip("/")
            targets[relationship.attrib["Id"]] = targets[
                posixpath.basename(relationship.attrib["Type"])
            ] = target
        return targets

    def _children(self, part: str, parent_path: str) -> Iterator[Element]:
        """Stream an element's children without loading the part's whole XML tree into memory."""
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)
        with self._archive.open(part) as stream:
            while chunk := stream.read(_CHUNK_BYTES):
                parser.feed(chunk)
                for parent in document.findall(parent_path):
                    yield from parent[:-1]
                    del parent[:-1]
        parser.close()
        for parent in document.findall(parent_path):
            yield from parent


def _extract_rich_text(holder: Element) -> str:
    """Return a string element's plain text, concatenating rich text runs and skipping phonetic hints."""
    text = ""
    for child in holder:
        if child.tag.endswith("}t"):
            text += child.text or ""
        elif child.tag.endswith("}r"):
            text += child.findtext(f"{child.tag[:-1]}t", "")
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _column_letters_to_index(letters: str) -> int:
    """Convert column letters to a zero-based index: A is 0, Z is 25, AA is 26."""
    column_number = 0
    for letter in letters:
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    if not 0 < column_number <= _MAX_SHEET_COLUMNS:
        raise ValueError(f"column {letters} lies outside the sheet")
    return column_number - 1
