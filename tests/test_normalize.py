import pytest

from tests.builders import DATE_PARSING_CASES, NUMBER_PARSING_CASES, make_df
from tillscope.operators.normalize import coerce_types, match_headers
from tillscope.queries.dataset import TABLE_SCHEMAS
from tillscope.schema import STANDARD_COLUMNS


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("column", "spellings"),
    [("rrp", NUMBER_PARSING_CASES), ("date_of_sale", DATE_PARSING_CASES)],
)
def test_coerce_types_parses_strings_or_returns_null(
    spark, set_conf, ansi, column, spellings
):
    set_conf({"spark.sql.ansi.enabled": ansi})
    rows = [{"description": text, column: text} for text in spellings]
    typed_df = coerce_types(
        make_df(spark, rows, TABLE_SCHEMAS["pos_text_lines"]).repartition(2)
    )
    assert dict(typed_df.select("description", column).collect()) == spellings


def test_header_matching_follows_alias_priority_and_is_case_sensitive():
    headers = [
        "Store Name",
        " Sub-Dept ",
        "quantity",
        "Store",
        None,
        "Vendor",
        "Vendor\t",
    ]
    positions = {
        name: index
        for name, index in zip(STANDARD_COLUMNS, match_headers(headers))
        if index is not None
    }
    assert positions == {"store_name": 3, "sub_department": 1, "supplier": 5}
