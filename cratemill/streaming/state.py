"""Stateful streaming transformations."""

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from cratemill.operators.cleaning import fetch_rows_by_key
from cratemill.operators.moments import (
    stddev_from_moments,
    measure_name,
    unpivot_measures,
    compute_partial_moments,
    merge_moments,
)
from cratemill.operators.profiles import select_song_columns
from cratemill.operators.skew import skew_join
from cratemill.schemas import FEATURES_SCHEMA, MEASURES, RECORD_SCHEMAS

_MICROS_PER_HOUR = 3_600_000_000

# Time bucket width as a multiple of the join's maximum gap, so one row in four is near a boundary.
# Hot ids use narrower buckets to reduce the number of comparisons.
_GAPS_PER_TIME_BUCKET = 8

# An id is hot if it has more than _HOT_ID_MIN_ROWS rows and is in the top _MAX_HOT_IDS by row count.
_HOT_ID_MIN_ROWS = 100
_MAX_HOT_IDS = 1000


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit the first row for each ``id`` once. Requires the update output mode.

    ``dropDuplicates`` would keep an arbitrary row per id within a batch and shuffle all of that
    id's rows to one task. An aggregation picks the lowest ``seq`` and combines duplicates before
    the shuffle. Tagging rows with the batch id distinguishes first occurrences from later duplicates.
    """
    first_records_df = (
        _pack_with_sort_key(stream_df, "first")
        .groupBy("id")
        .agg(F.min("first").alias("first"), F.max("batch").alias("this_batch"))
    )
    return (
        first_records_df.filter("first.batch = this_batch")
        .select("id", "first.*")
        .select(*stream_df.columns)
    )


def join_first_records(songs_df: DataFrame, features_df: DataFrame) -> DataFrame:
    """Join each id's first song and feature rows, emitting in the batch that completes the pair.

    One state row per id replaces two deduplications and a join. Requires the update output mode.
    """
    combined_df = _pack_with_sort_key(songs_df.drop("fetched_at"), "song").unionByName(
        _pack_with_sort_key(features_df.drop("fetched_at"), "features"),
        allowMissingColumns=True,
    )
    first_records_df = combined_df.groupBy("id").agg(
        F.min("song").alias("song"),
        F.min("features").alias("features"),
        F.max("batch").alias("this_batch"),
    )
    newly_matched_df = first_records_df.dropna().filter(
        "this_batch IN (song.batch, features.batch)"
    )
    merged_df = newly_matched_df.select("id", "song.*", "features.*")
    return merged_df.select(*RECORD_SCHEMAS["songs"].names, *FEATURES_SCHEMA.names)


def describe_backlog(songs_df: DataFrame, features_df: DataFrame) -> DataFrame:
    """Summarize the data that arrived before the stream started, in a single row.

    ``end`` is the latest feature fetch time in microseconds and ``hot`` lists the hashes of hot ids.
    """
    ids_df = songs_df.select("id").union(features_df.select("id"))
    id_counts_df = ids_df.groupBy(F.xxhash64("id").alias("hash")).count()
    hot_ids_df = (
        id_counts_df.filter(F.col("count") > _HOT_ID_MIN_ROWS)
        .orderBy(F.desc("count"))
        .limit(_MAX_HOT_IDS)
    )
    combined_df = hot_ids_df.unionByName(
        features_df.select("fetched_at"), allowMissingColumns=True
    )
    return combined_df.selectExpr(
        "unix_micros(max(fetched_at)) AS end", "collect_list(hash) AS hot"
    )


def interval_join(
    songs_df: DataFrame,
    features_df: DataFrame,
    hours: float,
    lateness_hours: float,
    num_salts: int,
    backlog: Row | None = None,
) -> DataFrame:
    """Join song and feature rows that share an id and were fetched at most ``hours`` apart.

    A row is evicted from the state once any match would be more than ``lateness_hours`` late. The
    join key includes a time bucket (``slot``), which spreads a hot id across tasks and avoids
    comparing rows far apart in time. Only songs near a bucket boundary are stored in two buckets.

    Songs in a bucket are salted across ``num_salts`` values (``cell``), and features are replicated
    to each. Storing the replicas dominates the run time, so features in the ``backlog`` are joined
    on a single reserved salt value unless their id is hot. The result does not depend on
    ``backlog``, provided it stays the same between runs.
    """
    if num_salts < 1:
        raise ValueError("splits must be at least 1")
    gap_micros = int(hours * _MICROS_PER_HOUR)
    bucket_width = F.lit(max(2 * gap_micros, 1))

    def with_watermark(stream_df: DataFrame) -> DataFrame:
        return stream_df.withWatermark(
            "fetched_at", f"{int(lateness_hours * 3600) + 1} seconds"
        )

    song_salts = F.expr(f"array(pmod(hash(seq), {num_salts}))")
    feature_salts = F.expr(f"sequence(0, {num_salts - 1})")
    if backlog and backlog.end is not None:
        is_hot = F.xxhash64("id").isin(backlog.hot)
        reserved_salt = F.array(F.lit(-1))
        bucket_width = F.when(is_hot, bucket_width).otherwise(
            max(_GAPS_PER_TIME_BUCKET * gap_micros, 1)
        )
        micros_after_backlog = F.unix_micros("fetched_at") - backlog.end
        feature_salts = F.when(
            is_hot | (micros_after_backlog > 0), feature_salts
        ).otherwise(reserved_salt)
        song_salts = (
            F.when(is_hot | (micros_after_backlog > gap_micros), song_salts)
            .when(
                micros_after_backlog > -gap_micros, F.concat(reserved_salt, song_salts)
            )
            .otherwise(reserved_salt)
        )

    first_bucket, last_bucket = (
        _time_bucket_sql(f"unix_micros(fetched_at) {sign} {gap_micros}", "width")
        for sign in "-+"
    )
    songs_df = songs_df.withColumns({"width": bucket_width, "cells": song_salts})
    features_df = features_df.withColumns(
        {"width": bucket_width, "cells": feature_salts}
    )
    left_df = with_watermark(songs_df).selectExpr(
        "seq AS song_seq",
        "fetched_at AS song_at",
        "id",
        "album",
        "duration_ms",
        f"explode(sequence({first_bucket}, {last_bucket})) AS slot",
        "explode(cells) AS cell",
    )
    right_df = with_watermark(features_df).selectExpr(
        "seq AS features_seq",
        "fetched_at AS features_at",
        "id AS features_id",
        *FEATURES_SCHEMA.names,
        f"{_time_bucket_sql('unix_micros(fetched_at)', 'width')} AS features_slot",
        "explode(cells) AS features_cell",
    )
    join_condition = F.expr(
        f"""id = features_id AND slot = features_slot AND cell = features_cell
        AND features_at >= song_at - INTERVAL {gap_micros} MICROSECONDS
        AND features_at <= song_at + INTERVAL {gap_micros} MICROSECONDS"""
    )
    output_columns = [
        "song_seq",
        "features_seq",
        "id",
        "album",
        "duration_ms",
        *FEATURES_SCHEMA.names,
    ]
    return left_df.join(right_df, join_condition).select(*output_columns)


def filter_after_inactivity_gap(
    batch_df: DataFrame, recent_ids_df: DataFrame, hours: float
) -> DataFrame:
    """Return the rows of a batch whose id was not fetched in the preceding ``hours``.

    ``recent_ids_df`` holds ids from earlier batches with their latest ``fetched_at``. Rows are
    grouped into time buckets of ``hours``. Only an id's first row in a bucket can qualify, so each
    id is aggregated to one row per bucket before any rows are compared.
    """
    gap_micros = int(hours * _MICROS_PER_HOUR)
    fetches_df = batch_df.select("id", "fetched_at", "seq").unionByName(
        recent_ids_df, allowMissingColumns=True
    )
    time_bucket = F.expr(
        _time_bucket_sql("unix_micros(fetched_at)", gap_micros + 1)
    ).alias("slot")
    buckets_df = fetches_df.groupBy("id", time_bucket).agg(
        F.min(F.struct("fetched_at", "seq")).alias("first"),
        F.max("fetched_at").alias("last_at"),
    )
    previous_fetched_at = F.lag("last_at").over(
        Window.partitionBy("id").orderBy("slot")
    )
    after_gap_df = buckets_df.withColumn("previous", previous_fetched_at).filter(
        f"previous IS NULL OR unix_micros(first.fetched_at) - unix_micros(previous) > {gap_micros}"
    )
    return fetch_rows_by_key(batch_df, after_gap_df.select("first.seq"), "seq")


def update_recent_ids(
    batch_df: DataFrame, recent_ids_df: DataFrame, hours: float
) -> DataFrame:
    """Return the ids still in the deduplication window after this batch, with their latest ``fetched_at``."""
    fetches_df = batch_df.select("id", "fetched_at").unionByName(recent_ids_df)
    (latest_micros,) = fetches_df.selectExpr(
        "coalesce(unix_micros(max(fetched_at)), 0)"
    ).first()
    unexpired_df = fetches_df.filter(
        f"unix_micros(fetched_at) >= {latest_micros - int(hours * _MICROS_PER_HOUR)}"
    )
    return unexpired_df.groupBy("id").agg(F.max("fetched_at").alias("fetched_at"))


def select_best_editions(albums_df: DataFrame) -> DataFrame:
    """Return each album's best edition and edition count. Requires the update output mode."""
    best_edition = F.min_by(
        F.struct(*albums_df.columns), F.struct(-F.col("market_count"), "seq")
    )
    best_editions_df = albums_df.groupBy("edition").agg(
        best_edition.alias("best"), F.count("*").alias("editions")
    )
    return best_editions_df.select("best.*", "editions")


def update_moments(
    stored_df: DataFrame, songs_df: DataFrame, song_genres_df: DataFrame
) -> DataFrame:
    """Merge new songs into the stored statistics per genre and measure, using song-genre weights."""
    group_keys = ["genre", "measure"]
    joined_df = skew_join(
        song_genres_df, select_song_columns(songs_df, *MEASURES), "song"
    )
    partial_moments_df = compute_partial_moments(
        unpivot_measures(joined_df, ["genre", "weight"], MEASURES), group_keys
    )
    new_moments_df = partial_moments_df.withColumn("measure", measure_name(MEASURES))
    return merge_moments(
        new_moments_df.unionByName(stored_df.drop("std")), group_keys
    ).withColumn("std", stddev_from_moments())


def _pack_with_sort_key(stream_df: DataFrame, struct_name: str) -> DataFrame:
    """Pack each row into a struct column that sorts by batch id and then by ``seq``."""
    value_columns = [
        column for column in stream_df.columns if column not in ("id", "seq")
    ]
    with_batch_id_df = stream_df.withColumn("batch", _current_batch_id())
    return with_batch_id_df.select(
        "id", "batch", F.struct("batch", "seq", *value_columns).alias(struct_name)
    )


def _current_batch_id() -> Column:
    """Return the current micro-batch id, which is independent of the clock and stable on replay.

    Spark exposes it as a task-local property but has no SQL function for it, so it is read by a UDF
    applied to a constant column.
    """

    def get_batch_id(values: pa.Array) -> pa.Array:
        batch_id = TaskContext.get().getLocalProperty("streaming.sql.batchId")
        return pa.repeat(int(batch_id), len(values))

    return F.arrow_udf(get_batch_id, "bigint")(F.lit(True))


def _time_bucket_sql(micros_expr: str, bucket_width: int | str) -> str:
    return (
        f"((({micros_expr}) - pmod({micros_expr}, {bucket_width})) div {bucket_width})"
    )
