"""Test that physical plans avoid unnecessary scans, parsing and shuffles."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from cratemill.operators import cleaning, crawl_state
from cratemill.operators.flatten import identified_rows, parse_nested_rows
from cratemill.plans import catalog
from cratemill.sources.csv_files import load_records
from cratemill.sources.tables import read_table, read_tables
from tests.support import assert_scalable_plan, get_physical_plan, settings


@pytest.fixture(autouse=True)
def as_on_a_cluster(spark):
    large_input_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.files.maxPartitionBytes": "1024",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.debug.maxToStringFields": "1000",
    }
    with settings(spark, large_input_conf):
        yield


def count_shuffles(df):
    return get_physical_plan(df).count("Exchange ")


@pytest.mark.parametrize(
    ("kind", "endpoints"), [("albums", 1), ("songs", 2), ("features", 1)]
)
def test_flattening_parses_each_body_once_and_does_not_shuffle(
    spark, sample_dir, kind, endpoints
):
    flattened_df = identified_rows(
        parse_nested_rows(read_table(spark, sample_dir, "responses"), [kind]), kind
    )
    assert count_shuffles(flattened_df) == 0
    assert get_physical_plan(flattened_df).count("from_json(") == endpoints
    assert re.search(
        r"PushedFilters: .*EqualTo\(status,200\).*endpoint",
        get_physical_plan(flattened_df),
    )


def test_loading_csv_does_not_shuffle(spark, sample_dir):
    records_df = load_records(read_table(spark, sample_dir, "crawl_files"), "songs")
    assert count_shuffles(records_df) == 0
    assert "EqualTo(kind,songs)" in get_physical_plan(records_df)


def test_feature_merge_deduplicates_map_side_and_shuffles_each_input_once(
    spark, sample_dir
):
    merged_df = cleaning.merge_raw_songs(
        *read_tables(spark, sample_dir, "raw_songs", "raw_features")
    )
    assert count_shuffles(merged_df) == 2
    assert (
        len(
            re.findall(
                r"Exchange .*\n.*WindowGroupLimit .* Partial",
                get_physical_plan(merged_df),
            )
        )
        == 2
    )


def test_selecting_album_ids_prunes_unused_columns_before_shuffle(spark, sample_dir):
    album_ids_df = cleaning.clean_raw_albums(
        read_table(spark, sample_dir, "raw_albums")
    ).select("id")
    post_shuffle_plan, _, scan_plan = get_physical_plan(album_ids_df).rpartition(
        "Exchange "
    )
    assert not re.search("markets#|name#|artists#", post_shuffle_plan)
    assert "release_date" not in scan_plan


@pytest.mark.parametrize("job", [catalog.song_entities, catalog.genre_dimension])
def test_catalog_job_scans_each_raw_table_once_across_all_writes(spark, tiny_dir, job):
    scanned_tables = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        scanned_tables.extend(
            re.findall(r"FileScan .*/(raw_\w+)", get_physical_plan(writer._df))
        )
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", spy_write):
        job(spark, tiny_dir)
    assert scanned_tables and len(scanned_tables) == len(set(scanned_tables))


@pytest.mark.parametrize(
    "operator",
    [
        crawl_state.next_pages,
        crawl_state.pending_artists,
        crawl_state.failed_requests,
        crawl_state.unavailable_ids,
    ],
)
def test_crawl_planning_uses_one_scan_and_one_shuffle(spark, sample_dir, operator):
    result_df = operator(read_table(spark, sample_dir, "responses"))
    assert (
        get_physical_plan(result_df).count("FileScan"),
        count_shuffles(result_df),
    ) == (1, 1)


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT * FROM range(9) CROSS JOIN range(9)",
        "SELECT sum(id) OVER (ORDER BY id DESC) FROM range(9)",
        "SELECT row_number() OVER (PARTITION BY id % 2 ORDER BY id) FROM range(9)",
    ],
)
def test_assert_scalable_plan_rejects_unscalable_queries(spark, statement):
    with pytest.raises(AssertionError):
        assert_scalable_plan(spark.sql(statement))
