"""Test that a merge shuffles and writes full rows only when necessary."""

from unittest.mock import patch

from pyspark.sql import DataFrameWriter

from cratemill.functions import keys
from cratemill.operators.changes import diff_rows
from cratemill.plans import maintenance
from cratemill.sources.literals import create_small_dataframe
from cratemill.sources.tables import open_keyed_table
from tests.support import assert_same_rows, collect_tuples

UUID = "0123abcd-0000-4fff-8000-00000000ef01"


def test_full_song_rows_are_written_once_each_for_cleaning_copy_and_changes(
    spark, awkward_dir, out_dir
):
    original_write = DataFrameWriter.parquet
    full_row_paths = []

    def spy_write(writer, path):
        if "tempo" in writer._df.columns:
            full_row_paths.append(path)
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", spy_write):
        maintenance.merge_catalog(spark, awkward_dir, out_dir)
    assert len(full_row_paths) == 3


def test_key_packing_compacts_uuids_and_round_trips_all_strings(spark):
    raw_keys = [
        UUID,
        UUID.upper(),
        f"{UUID}\n",
        UUID.replace("-", ""),
        "sixteen letters!",
        "é",
        "",
    ]
    rows = [(key, key) for key in [*raw_keys, None]]
    packed_df = keys.pack_keys(
        create_small_dataframe(spark, "text string, id string", rows), "id"
    )

    packed_by_text = dict(collect_tuples(packed_df))
    assert len(packed_by_text[UUID]) == 16 and len(set(packed_by_text.values())) == len(
        rows
    )
    assert_same_rows(keys.unpack_keys(packed_df, "id"), rows)


def test_diff_compares_values_numerically_and_nulls_per_column(spark):
    schema = "id string, a double, b double"
    nan = float("nan")
    stored = [
        ("zero", 0.0, nan),
        ("nulls", None, None),
        ("moved", 1.0, None),
        ("near", 0.3, 1.0),
    ]
    crawled = [
        ("zero", -0.0, nan),
        stored[1],
        ("moved", None, 1.0),
        ("near", 0.1 + 0.2, 1.0),
    ]
    changes_df = diff_rows(
        create_small_dataframe(spark, schema, stored),
        create_small_dataframe(spark, schema, crawled),
    )
    assert_same_rows(
        changes_df.select("id", "outcome"), [("moved", "updated"), ("near", "updated")]
    )


def test_links_are_removed_in_either_direction_with_and_without_new_snapshot(
    spark, out_dir
):
    links_table = open_keyed_table(spark, out_dir, "db_artists_artists")
    links_table.max_changes = 1
    links_table.seed(
        lambda: create_small_dataframe(
            spark, links_table.schema, [("b", "a"), ("c", "a"), ("d", "a")]
        )
    )
    for removed_id, added_id in ("bx", "cy"):
        rows = [("a", removed_id, "removed"), ("a", added_id, "added")]
        changes_df = create_small_dataframe(
            spark, "source string, target string, outcome string", rows
        )
        assert_same_rows(maintenance._apply_changes(links_table, changes_df), rows)
        assert links_table.packed_keys().count() == 3
    assert list(links_table.commits().values()) == ["snapshot", "changes", "snapshot"]
    assert_same_rows(links_table.read(), [("d", "a"), ("a", "x"), ("a", "y")])
