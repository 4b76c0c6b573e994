"""Data quality reports on malformed, missing or inconsistent records at each catalog stage."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cratemill.functions.keys import id_to_uuid
from cratemill.operators.cleaning import MIN_FOLLOWERS, with_edition_columns
from cratemill.operators.dedup import top_n_per_key
from cratemill.operators.skew import skew_join
from cratemill.schemas import FEATURES_SCHEMA, RECORD_SCHEMAS
from cratemill.sources.csv_files import (
    get_header_cells,
    split_records,
    detect_structure_error,
)
from cratemill.sources.literals import create_small_dataframe
from cratemill.sources.responses import HTTP_OK
from cratemill.sources.scratch import materialize

# Inclusive valid range of each audio feature. A key of -1 means that no key was detected; loudness
# is in decibels and tempo in beats per minute.
FEATURE_RANGES = {
    **dict.fromkeys(FEATURES_SCHEMA.names, (0, 1)),
    "key": (-1, 11),
    "loudness": (-60, 0),
    "tempo": (0, 300),
    "time_signature": (3, 7),
}


def union_reports(reports: Iterable[DataFrame]) -> DataFrame:
    """Union reports that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, reports)


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table."""
    return union_reports(
        table.selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")
        for name, table in tables.items()
    )


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute ``row_count``, ``nulls``, exact ``distinct_values`` and ``total`` for each column.

    ``total`` sums booleans as 1 or 0, dates as days since the Unix epoch, and strings by length.
    All tables are unpivoted and grouped by value in one aggregation, because per-column distinct
    counts would replicate every row once per column.
    """
    numeric_converters = {"string": "length", "date": "unix_date"}

    def unpivot(name: str, table: DataFrame) -> DataFrame:
        stack_args = ", ".join(
            # Adding zero normalizes -0.0 to 0.0.
            f"'{column}', string(`{column}`{' + 0D' if dtype == 'double' else ''}),"
            f" double({numeric_converters.get(dtype, '')}(`{column}`))"
            for column, dtype in table.dtypes
        )
        stack_expr = (
            f"stack({len(table.columns)}, {stack_args}) AS (column_name, value, amount)"
        )
        return table.selectExpr(f"'{name}' AS table_name", stack_expr, "1L AS rows")

    unpivoted = union_reports(unpivot(*item) for item in tables.items())
    placeholders = [
        (name, c, None, None, 0)
        for name, table in tables.items()
        for c in table.columns
    ]
    with_placeholders = unpivoted.union(
        create_small_dataframe(unpivoted.sparkSession, unpivoted.schema, placeholders)
    )
    value_counts = with_placeholders.groupBy("table_name", "column_name", "value").agg(
        F.sum("rows").alias("rows"), F.sum("amount").alias("amount")
    )
    return value_counts.groupBy("table_name", "column_name").agg(
        F.sum("rows").alias("row_count"),
        F.expr("sum(if(value IS NULL, rows, 0)) AS nulls"),
        F.count("value").alias("distinct_values"),
        F.sum("amount").alias("total"),
    )


def count_response_outcomes(responses: DataFrame) -> DataFrame:
    """Count validated responses and their distinct requests by endpoint, status and outcome."""
    outcome = f"if(usable, 'usable', if(status = {HTTP_OK}, 'unreadable', 'failed'))"
    return responses.groupBy(
        "endpoint", "status", F.expr(outcome).alias("outcome")
    ).agg(
        F.count("*").alias("responses"),
        F.count_distinct(F.struct("request_id", "page_offset")).alias("requests"),
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
    )


def summarize_file_structure(crawl_files: DataFrame) -> DataFrame:
    """Count header, wrong-width, empty-id and data records in each CSV file."""
    kind = F.col("kind")
    header = F.coalesce(
        *(
            F.when(kind == name, get_header_cells(RECORD_SCHEMAS[name]))
            for name in RECORD_SCHEMAS
        )
    )
    category = F.coalesce(detect_structure_error(F.col("cells"), header), F.lit("data"))
    records = split_records(crawl_files).select(
        "file_id", "kind", category.alias("verdict")
    )
    all_files = crawl_files.select("file_id", "kind")
    return (
        records.unionByName(all_files, allowMissingColumns=True)
        .groupBy("file_id", "kind")
        .agg(
            F.expr("count_if(verdict = 'header') AS headers"),
            F.expr("count_if(verdict = 'wrong_width') AS wrong_width"),
            F.expr("count_if(verdict = 'empty_id') AS empty_id"),
            F.expr("count_if(verdict = 'data') AS data_records"),
        )
    )


def find_invalid_keys(df: DataFrame, kind: str) -> DataFrame:
    """Return the distinct ids that are malformed or whose UUID collides with another id's.

    Each malformed id gets its own window partition, so no partition exceeds the 16 ids that can
    map to one UUID.
    """
    with_uuid = df.select("id").distinct().withColumn("uuid", id_to_uuid("id"))
    uuid_window = Window.partitionBy("uuid", F.expr("if(uuid IS NULL, id, NULL)"))
    with_counts = with_uuid.withColumn("sharers", F.count("*").over(uuid_window))
    return with_counts.filter("uuid IS NULL OR sharers > 1").selectExpr(
        f"'{kind}' AS kind",
        "id",
        "if(uuid IS NULL, 'malformed', 'collision') AS problem",
        "uuid",
    )


def find_conflicting_duplicates(df: DataFrame, kind: str) -> DataFrame:
    """Return ids with conflicting records, with the ``seq`` of the first fetch and first change.

    Most ids are fetched only once. An id-only pass filters those out, so full rows are compared
    only for duplicate ids.
    """
    duplicate_ids = df.groupBy("id").count().filter("count > 1").select("id")
    versions = materialize(
        skew_join(df, duplicate_ids, "id", "left_semi")
        .groupBy(*RECORD_SCHEMAS[kind].names)
        .agg(F.count("*").alias("copies"), F.min("seq").alias("seq"))
        .select("id", "copies", "seq")
    )
    totals = versions.groupBy("id").agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        F.min("seq").alias("first_seq"),
    )
    second_versions = top_n_per_key(versions, ["id"], ["seq"], 2, "version").filter(
        "version > 1"
    )
    conflicts = totals.join(
        second_versions.selectExpr("id", "seq AS changed_seq"), "id"
    )
    return conflicts.select(F.lit(kind).alias("kind"), "*")


def compute_cleaning_funnel(
    raw_artists: DataFrame,
    raw_albums: DataFrame,
    raw_songs: DataFrame,
    raw_features: DataFrame,
    min_followers: int = MIN_FOLLOWERS,
) -> DataFrame:
    """Count the rows remaining after each cleaning step, in a single pass over each table."""
    row_count = F.count("*").alias("copies")
    artists = raw_artists.groupBy("id").agg(
        row_count, F.expr("min_by(followers, seq) AS followers")
    )

    first_edition = F.expr(
        "min_by(if(market_count > 0, edition, NULL), seq) AS edition"
    )
    albums = (
        with_edition_columns(raw_albums).groupBy("id").agg(row_count, first_edition)
    )
    editions = albums.groupBy("edition").agg(
        F.sum("copies").alias("copies"), F.count("*").alias("ids")
    )

    combined_ids = raw_songs.selectExpr("id", "true AS song").union(
        raw_features.selectExpr("id", "false")
    )
    songs = combined_ids.groupBy("id").agg(
        F.expr("count_if(song) copies"), F.expr("any(NOT song) merged")
    )

    return union_reports(
        [
            _count_funnel_steps(
                artists,
                "artists",
                deduplicated="count(*)",
                popular=f"count_if(followers >= {min_followers:d})",
            ),
            _count_funnel_steps(
                editions,
                "albums",
                deduplicated="sum(ids)",
                available="sum(ids) FILTER (WHERE edition IS NOT NULL)",
                one_edition="count(edition)",
            ),
            _count_funnel_steps(
                songs.filter("copies > 0"),
                "songs",
                deduplicated="count(*)",
                with_features="count_if(merged)",
            ),
        ]
    )


def find_unmatched_ids(raw_songs: DataFrame, raw_features: DataFrame) -> DataFrame:
    """Return ids found only in songs or only in features, and which side is ``missing``."""
    songs = raw_songs.groupBy("id").agg(
        F.count("*").alias("songs"), F.min_by("album", "seq").alias("album")
    )
    features = raw_features.groupBy("id").agg(F.count("*").alias("features"))
    unmatched = songs.join(features, "id", "full").filter(
        "songs IS NULL OR features IS NULL"
    )
    return unmatched.selectExpr(
        "id",
        "if(features IS NULL, 'features', 'song') AS missing",
        "coalesce(songs, features) AS copies",
        "album",
    )


def check_feature_ranges(features: DataFrame) -> DataFrame:
    """Report each audio feature's null, zero and out-of-range counts, and its min and max."""
    struct_exprs = ", ".join(
        f"""struct('{name}' AS feature, count({name}) AS present,
        count_if({name} IS NULL) AS missing, count_if({name} = 0) AS zeros,
        count_if({name} < {low}) AS too_low, count_if({name} > {high}) AS too_high,
        double(min({name})) AS minimum, double(max({name})) AS maximum)"""
        for name, (low, high) in FEATURE_RANGES.items()
    )
    return features.selectExpr(f"array({struct_exprs}) AS rows").select(
        F.inline("rows")
    )


def find_incomplete_albums(albums: DataFrame, songs: DataFrame) -> DataFrame:
    """Return albums whose ``total_tracks`` differs from their count in deduplicated ``songs``."""
    actual_counts = songs.groupBy("album").agg(F.count("*").alias("songs"))
    expected_counts = albums.selectExpr("id AS album", "total_tracks")
    joined = expected_counts.join(actual_counts, "album", "left").fillna(0, "songs")
    problem = """CASE WHEN songs = 0 THEN 'no_songs' WHEN songs < total_tracks THEN 'too_few'
        ELSE 'too_many' END"""
    return joined.filter("songs != total_tracks").withColumn("problem", F.expr(problem))


def check_referential_integrity(
    relation: str, child_df: DataFrame, foreign_key: str, parent_df: DataFrame
) -> DataFrame:
    """Return one row counting orphan rows, missing parent keys and unreferenced parent keys."""
    references = child_df.selectExpr(f"{foreign_key} AS id", "true AS link")
    combined_keys = references.union(parent_df.selectExpr("id", "false AS link"))
    key_usage = combined_keys.groupBy("id").agg(
        F.expr("count_if(link) links"), F.expr("any(NOT link) stored")
    )
    return key_usage.selectExpr(
        f"'{relation}' AS relation",
        "coalesce(sum(links), 0) AS row_count",
        "coalesce(sum(links) FILTER (WHERE NOT stored), 0) AS dangling_rows",
        "count_if(NOT stored) AS missing_keys",
        "count_if(links = 0) AS unused_keys",
    )


def find_orphan_rows(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame
) -> DataFrame:
    """Return the rows of ``child_df`` whose ``foreign_key`` matches no ``id`` in ``parent_df``."""
    orphans = skew_join(
        child_df, parent_df.selectExpr(f"id AS {foreign_key}"), foreign_key, "left_anti"
    )
    return orphans.select(*child_df.columns)


def _count_funnel_steps(groups: DataFrame, kind: str, **steps: str) -> DataFrame:
    count_exprs = {"raw": "sum(copies)", **steps}
    totals = groups.selectExpr(
        *(f"coalesce({sql}, 0) AS {step}" for step, sql in count_exprs.items())
    )
    struct_exprs = ", ".join(
        f"struct('{step}' AS step, {step} AS row_count, {prev_step} - {step} AS dropped)"
        for prev_step, step in zip(["raw", *count_exprs], count_exprs)
    )
    return totals.selectExpr(f"'{kind}' AS kind", f"inline(array({struct_exprs}))")
