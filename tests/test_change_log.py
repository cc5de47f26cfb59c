from tests.comparing import assert_same_rows
from tillscope.functions.numbers import (
    split_exact_parts,
    exact_schema,
    combine_exact_parts,
)
from tillscope.operators.frames import create_literal_df, alias_columns
from tillscope.operators.joins import KeySet
from tillscope.schema import COUNT, NUMBER, TEXT, build_schema
from tillscope.sources import change_log
from tillscope.sources.change_log import UpsertChangeLog, RunningTotalsChangeLog

SCHEMA = build_schema(name=TEXT, n=COUNT)


def test_compaction_preserves_rows_and_previous_version(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(change_log, "_FEWEST_TO_COMPACT", 1)
    monkeypatch.setattr(change_log, "_MOST_CHANGES", 1)
    table = UpsertChangeLog(spark, tmp_path, SCHEMA, ["name"])
    for version, name in enumerate(["a", None, "b", "c"]):
        table.write(
            create_literal_df(spark, SCHEMA, [(name, version), ("always", version)]),
            version,
        )

    assert table.versions() == [2, 3]
    assert_same_rows(
        table.read(), [("a", 0), (None, 1), ("b", 2), ("c", 3), ("always", 3)]
    )
    lookup_keys = KeySet(
        create_literal_df(spark, build_schema(name=TEXT), [["always"], [None], ["c"]])
    )
    assert_same_rows(table.matching(lookup_keys, before=3), [("always", 2), (None, 1)])


def test_changes_are_visible_only_after_commit(spark, tmp_path):
    table = RunningTotalsChangeLog(spark, tmp_path, SCHEMA, ["name"])
    table.write(create_literal_df(spark, SCHEMA, [("a", 1), ("b", 1)]), 0)
    table.prepare(create_literal_df(spark, SCHEMA, [("a", 5)]), 1)
    assert_same_rows(table.read(), [("a", 1), ("b", 1)])
    table.write(create_literal_df(spark, SCHEMA, [("a", 2), ("b", -1)]), 1)
    assert_same_rows(table.read(), [("a", 3)])


def test_retracting_large_values_leaves_no_rounding_error(spark, tmp_path):
    def make_parts_df(*values):
        return create_literal_df(spark, build_schema(x=NUMBER), zip(values)).select(
            *alias_columns(split_exact_parts(x="x"))
        )

    table = RunningTotalsChangeLog(spark, tmp_path, exact_schema("x"), [])
    table.write(
        table.difference(make_parts_df(0.1, 1e14, 1e300, None), make_parts_df()), 0
    )
    table.write(table.difference(make_parts_df(0.2), make_parts_df(1e14, 1e300)), 1)
    assert_same_rows(
        table.read().selectExpr(combine_exact_parts("x")), [[0.3]], tolerance=0
    )
