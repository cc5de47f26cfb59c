"""Tests for loading sales files and for table save/read round trips. Malformed inputs are synthetic."""

import csv
import random
from datetime import UTC, date, datetime

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, spark_partition_id

from tests import plain_readers
from tests.builders import (
    make_edge_case_lines,
    make_df,
    make_parquet_bytes,
    make_sales_df,
    text_cell,
    make_workbook_bytes,
)
from tests.comparing import assert_same_rows
from tillscope.schema import COUNT, NUMBER, TEXT, build_schema
from tillscope.sources import pieces
from tillscope.sources.sales import load_sales
from tillscope.sources.tables import csv_path, parquet_path, read_table, save_table

HEADERS = [
    "Store Name",
    "Store",
    " Sku-Code ",
    "qty",
    "Qty",
    "Sales",
    "Vendor",
    "Date",
    "Till.No",
]
VALUES = ["ignored", 'A "1",\nB\\', "007", "9", "2", "5.0", None, "13/02/2024", "T1"]
EXPECTED_ROW = (
    'A "1",\nB\\',
    "007",
    *[None] * 6,
    2.0,
    5.0,
    None,
    None,
    date(2024, 2, 13),
    2.5,
)
NOTES_SCHEMA = build_schema(text=TEXT, n=COUNT, amount=NUMBER)


def write_csv(path):
    with path.open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows([HEADERS, [value or "N/A" for value in VALUES]])


def write_parquet(path):
    path.write_bytes(
        make_parquet_bytes(
            pa.table([pa.array([value], pa.string()) for value in VALUES], HEADERS)
        )
    )


def write_workbook(path):
    rows = (
        "".join(text_cell(value or "N/A") for value in row) for row in (HEADERS, VALUES)
    )
    path.write_bytes(
        make_workbook_bytes("".join(f"<row>{cells}</row>" for cells in rows))
    )


@pytest.mark.parametrize(
    ("name", "write"),
    [("a b.CSV", write_csv), ("a.v2.pq", write_parquet), ("a.Xlsx", write_workbook)],
)
def test_all_formats_load_same_rows(spark, tmp_path, name, write):
    write(tmp_path / name)
    assert_same_rows(load_sales(spark, tmp_path / name), [EXPECTED_ROW])


def test_large_multiline_csv_with_stray_quotes_loads_fully_in_parallel(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(pieces, "PIECE_BYTES", 500)
    rng = random.Random(0)
    fields = [
        "plain",
        '"a ""b"", c"',
        '5" nail',
        '"a\r\n\r\nb,""c"""',
        '"a\n""\nb,1\n"',
    ]
    records = [
        f"{rng.choice(fields)},{quantity},{rng.choice(fields)}"
        for quantity in range(1000)
    ]
    text = "\r\n".join(["Store,Qty,Vendor", f'"{"a,\n" * 900}"', *records, "", ""])
    (tmp_path / "bulk.csv").write_bytes(text.encode("utf-8-sig"))
    loaded_df = load_sales(spark, tmp_path / "bulk.csv")

    assert_same_rows(
        loaded_df, plain_readers.parse_sales_lines(plain_readers.csv_grid(text))
    )
    assert loaded_df.select(spark_partition_id()).distinct().count() > 1


@pytest.mark.parametrize("piece_bytes", [3, pieces.PIECE_BYTES])
def test_csv_parts_parse_consistently_with_per_file_headers_at_any_split_size(
    spark, tmp_path, monkeypatch, piece_bytes
):
    monkeypatch.setattr(pieces, "PIECE_BYTES", piece_bytes)
    part_files = {
        "mixed ends.csv": "Store,Qty\r\nA,1\nB,2\nC,3\r\n",
        "other ends.csv": "Store,Qty\nD,4\r\nE,5\r\n",
        "lone return.csv": "Store,Qty\nF\rG,6\n  \n",
        "indexed.csv": ",Units,StoreName\n0,7,H\n",
        "_standard.csv": "quantity,store_name\n8,I",
        "_SUCCESS": "{}",
        "_temporary/abandoned.csv": "Store\nJ\n",
    }
    (tmp_path / "sales.csv" / "_temporary").mkdir(parents=True)
    for name, text in part_files.items():
        (tmp_path / "sales.csv" / name).write_bytes(text.encode())
    expected = [*zip([*"ABCDE", "F\rG", *"HI"], map(float, range(1, 9))), ("  ", None)]
    assert_same_rows(
        load_sales(spark, tmp_path / "sales.csv").select("store_name", "quantity"),
        expected,
    )


@pytest.mark.parametrize("piece_bytes", [20, pieces.PIECE_BYTES])
@pytest.mark.parametrize(
    ("text", "reason"),
    [
        ('Store,Qty\nA,1\n"B,2\n' + "C,3\n" * 30, "a quote is never closed"),
        ("Store,Qty\n" + "C,3\n" * 30 + "A, 5,2\n", "a record has more fields"),
        ("Store;Qty\nA;1\n", "none of the headers"),
    ],
    ids=["unclosed quote", "overlong record", "unknown headers"],
)
def test_malformed_csv_raises_instead_of_losing_data(
    spark, tmp_path, monkeypatch, piece_bytes, text, reason
):
    monkeypatch.setattr(pieces, "PIECE_BYTES", piece_bytes)
    (tmp_path / "a.csv").write_text(text)
    with pytest.raises(PySparkException, match=f"Cannot load a.csv: {reason}"):
        load_sales(spark, tmp_path / "a.csv").count()


def test_missing_column_loads_as_null_and_preserves_other_columns(spark, tmp_path):
    sales_df = make_sales_df(spark, make_edge_case_lines(50, seed=4))
    sales_df.drop("category").write.parquet(path := str(tmp_path / "sales.parquet"))
    assert_same_rows(
        load_sales(spark, path), sales_df.withColumn("category", lit(None))
    )


@pytest.mark.parametrize(
    "other",
    [
        {"StoreName": ["B"], "Units": [2]},
        {"Store": ["B"], "Qty": ["2"]},
        {"Store": ["B"], "Units": [2]},
    ],
    ids=["other names", "other types", "only the second-best name"],
)
def test_parquet_parts_are_read_with_per_file_schemas(spark, tmp_path, other):
    (tmp_path / "a.parquet").write_bytes(
        make_parquet_bytes(pa.table({"Store": ["A"], "Qty": [1], "Units": [9]}))
    )
    (tmp_path / "b.parquet").write_bytes(make_parquet_bytes(pa.table(other)))
    loaded_df = load_sales(spark, tmp_path / "*.parquet")
    assert_same_rows(
        loaded_df.select("store_name", "quantity"), [("A", 1.0), ("B", 2.0)]
    )


def test_partition_column_is_loaded_for_parquet_and_rejected_for_csv(spark, tmp_path):
    writer = make_df(spark, [{"store_name": "A", "quantity": 1.0}]).write.partitionBy(
        "store_name"
    )
    writer.parquet(str(tmp_path / "sales.parquet"))
    writer.csv(str(tmp_path / "sales.csv"), header=True)
    assert_same_rows(
        load_sales(spark, tmp_path / "sales.parquet").select("store_name", "quantity"),
        [("A", 1.0)],
    )
    with pytest.raises(ValueError, match="partitioned by a column"):
        load_sales(spark, tmp_path / "sales.csv")


def test_non_default_date_formats_are_opt_in(spark, tmp_path):
    (tmp_path / "a.pq").write_bytes(
        make_parquet_bytes(pa.table({"Date": ["01 Feb 2024", "1.2.2024", "1/2/2024"]}))
    )

    def load_dates(*date_formats):
        return load_sales(spark, tmp_path / "a.pq", date_formats).select("date_of_sale")

    assert_same_rows(load_dates(), [[None], [None], [date(2024, 1, 2)]])
    assert_same_rows(load_dates("d mon y", "d.m.y", "d/m/y"), [[date(2024, 2, 1)]] * 3)
    with pytest.raises(ValueError, match="date spelling"):
        load_dates("dd/mm/yyyy")


def test_typed_parquet_columns_are_converted(spark, tmp_path):
    table = pa.table(
        {"Barcode": [6.0e12], "Qty": [3], "Date": [datetime(2024, 1, 2, 1, tzinfo=UTC)]}
    )
    (tmp_path / "a.parquet").write_bytes(make_parquet_bytes(table))
    loaded_df = load_sales(spark, tmp_path / "a.parquet").select(
        "item_barcode", "quantity", "date_of_sale"
    )
    assert_same_rows(loaded_df, [("6000000000000", 3.0, date(2024, 1, 2))])


@pytest.mark.parametrize("name", ["sales.json", "sales.xls", "csv", "sales.csv/part"])
def test_unsupported_extensions_are_rejected(spark, name):
    with pytest.raises(ValueError, match="must end in"):
        load_sales(spark, name)


def test_corrupt_workbook_fails_to_load(spark, tmp_path):
    (tmp_path / "a.xlsx").write_bytes(b"not a workbook")
    with pytest.raises(PySparkException, match="Cannot load a.xlsx"):
        load_sales(spark, tmp_path / "a.xlsx").collect()


def test_saved_csv_round_trips_through_spark_and_stdlib_reader(spark, tmp_path):
    texts = [" padded ", "a,b", '"', '""', 'a\\"b', "\\", "a\r\nb", "\r", "\n\n"]
    texts += ["#x", "NULL", "007", "\0", "若"]
    rows = [{"text": text, "n": n, "amount": n / 3e9} for n, text in enumerate(texts)]
    save_table(
        make_df(spark, [*rows, {"text": ""}, {}], NOTES_SCHEMA).repartition(3),
        tmp_path,
        "notes",
    )

    expected = [tuple(row.values()) for row in rows] + [(None, None, None)] * 2
    assert_same_rows(
        read_table(spark, tmp_path, "notes", NOTES_SCHEMA), expected, tolerance=0
    )
    actual_texts = []
    for part_file in (tmp_path / "notes.csv").glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as file:
            actual_texts += [record["text"] for record in csv.DictReader(file)]
    assert sorted(actual_texts) == sorted([*texts, "", ""])


def test_sales_table_round_trips_exactly_through_parquet(spark, tmp_path):
    sales_df = make_sales_df(spark, make_edge_case_lines(300, seed=4))
    save_table(sales_df, tmp_path, "sales", parquet=True)
    assert_same_rows(
        load_sales(spark, parquet_path(tmp_path, "sales")), sales_df, tolerance=0
    )
    non_string_columns = ["quantity", "total_sales", "rrp", "date_of_sale"]
    csv_df = load_sales(spark, csv_path(tmp_path, "sales"))
    assert_same_rows(
        csv_df.select(*non_string_columns),
        sales_df.select(*non_string_columns),
        tolerance=0,
    )


def test_save_overwrites_both_csv_and_parquet(spark, tmp_path):
    save_table(
        make_df(spark, [{"n": 1}, {"n": 2}], NOTES_SCHEMA),
        tmp_path,
        "notes",
        parquet=True,
    )
    save_table(make_df(spark, [{"n": 3}], NOTES_SCHEMA), tmp_path, "notes")
    assert_same_rows(
        read_table(spark, tmp_path, "notes", NOTES_SCHEMA), [(None, 3, None)]
    )
    assert_same_rows(
        spark.read.parquet(parquet_path(tmp_path, "notes")), [(None, 3, None)]
    )


def test_partially_written_table_is_treated_as_missing(spark, tmp_path):
    (tmp_path / "notes.csv").mkdir()
    (tmp_path / "notes.csv" / "part-0.csv").write_text("text,n,amount\na,1,2\n")
    df = read_table(spark, tmp_path, "notes", NOTES_SCHEMA, required=False)
    assert (df.schema, df.count()) == (NOTES_SCHEMA, 0)
    with pytest.raises(FileNotFoundError):
        read_table(spark, tmp_path, "notes", NOTES_SCHEMA)
