"""Infer file formats from file extensions."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Supported file extensions (lowercase) and their formats.
FORMAT_BY_EXTENSION = {
    "csv": "csv",
    "txt": "csv",
    "xlsx": "xlsx",
    "parquet": "parquet",
    "pq": "parquet",
}


def infer_format_from_path(path: str) -> str:
    """Infer the file format from a path's extension, ignoring case."""
    _, dot, extension = str(path).rstrip("/").rpartition("/")[2].rpartition(".")
    if not dot or extension.lower() not in FORMAT_BY_EXTENSION:
        supported = ", ".join(f".{name}" for name in FORMAT_BY_EXTENSION)
        raise ValueError(f"Cannot load {path}: its name must end in one of {supported}")
    return FORMAT_BY_EXTENSION[extension.lower()]


def infer_format_from_name(column: str) -> Column:
    """Infer the format of each file name in a column, returning null if it has no supported extension."""
    cases = " ".join(
        f"WHEN '{extension}' THEN '{name}'"
        for extension, name in FORMAT_BY_EXTENSION.items()
    )
    return expr(rf"CASE lower(regexp_extract({column}, r'\.([^.]*)\z', 1)) {cases} END")
