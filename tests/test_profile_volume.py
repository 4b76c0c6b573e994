"""Test that profiles shuffle only numeric values and compact keys."""

import re

from cratemill.operators import profiles
from cratemill.plans.profiles import GENRE_CREDIT_TABLES
from cratemill.sources.scratch import materialize
from cratemill.sources.tables import read_table, read_tables
from tests.support import get_physical_plan, settings


def test_small_groups_are_aggregated_after_shuffle(spark, awkward_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            profiles.album_profile(read_table(spark, awkward_dir, "db_songs"))
        )
    plan_nodes = re.findall("ObjectHashAggregate|Exchange", plan)
    assert plan_nodes == ["ObjectHashAggregate", "ObjectHashAggregate", "Exchange"]


def test_materialized_intermediates_have_no_string_keys(
    spark, awkward_dir, monkeypatch
):
    materialized_dtypes = set()

    def spy_materialize(df):
        materialized_dtypes.update(dtype for _, dtype in df.dtypes)
        return materialize(df)

    monkeypatch.setattr(profiles, "materialize", spy_materialize)
    songs_df, artists_df, credits_df, tags_df = read_tables(
        spark, awkward_dir, *GENRE_CREDIT_TABLES
    )
    assert profiles.artist_profile(artists_df, credits_df, songs_df).dtypes[0] == (
        "id",
        "string",
    )
    assert profiles.genre_profile(songs_df, artists_df, credits_df, tags_df).dtypes[
        0
    ] == ("genre", "string")
    assert materialized_dtypes == {"binary", "bigint", "double"}
