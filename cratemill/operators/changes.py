"""Change detection and upserts for merging a new crawl into the stored catalog."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratemill.functions.keys import null_safe_hash_key, pack_keys, unpack_keys
from cratemill.operators.normalize import (
    CATALOG_BUILDERS,
    REQUIRED_IDS,
    colliding_ids,
    extract_genre_tags,
    normalize_release_dates,
    convert_ids_to_uuids,
)
from cratemill.operators.skew import skew_join
from cratemill.sources.scratch import materialize


def prepare_incoming_rows(cleaned: DataFrame, kind: str) -> DataFrame:
    """Convert the ids of cleaned rows to UUID keys, keeping the earliest source id on collision.

    The few ids to drop are found in an id-only pass, which avoids shuffling full rows by key.
    """
    ids_to_drop = materialize(colliding_ids(cleaned, kind).select("id"))
    return convert_ids_to_uuids(
        cleaned.join(ids_to_drop, "id", "left_anti"), REQUIRED_IDS[kind]
    )


def diff_rows(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return new or changed incoming rows, with ``outcome`` set to inserted or updated."""
    row_hash = _non_key_digest(stored)
    stored_hashes = pack_keys(stored.select("id", row_hash.alias("before")), "id")
    joined = pack_keys(incoming.select(*stored.columns), "id").join(
        stored_hashes, "id", "left"
    )
    changed = unpack_keys(joined.filter(~row_hash.eqNullSafe(F.col("before"))), "id")
    outcome = "if(before IS NULL, 'inserted', 'updated') AS outcome"
    return changed.selectExpr(*stored.columns, outcome)


def upsert_rows(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` into ``stored`` by ``id`` and return the merged rows."""
    unmatched = stored.join(incoming.select("id"), "id", "left_anti")
    return incoming.select(*stored.columns).unionByName(unmatched)


def diff_tags(
    stored_tags: DataFrame, genres: DataFrame, artists: DataFrame
) -> DataFrame:
    """Return the tags added or removed for re-crawled ``artists``, with their genre names."""
    changed = _diff_links(stored_tags, extract_genre_tags(artists), artists, "artist")
    with_names = skew_join(
        changed, genres.toDF("genre", "stored_name"), "genre", "left"
    )
    return with_names.selectExpr(
        "artist", "genre", "coalesce(name, stored_name) AS name", "outcome"
    )


def diff_credits(stored_credits: DataFrame, works: DataFrame) -> DataFrame:
    """Return the credits added or removed for re-crawled ``works`` (songs or albums)."""
    _, work_key = stored_credits.columns
    incoming_credits = convert_ids_to_uuids(
        works.selectExpr("explode(artists) AS artist", f"id AS {work_key}"), ["artist"]
    )
    return _diff_links(stored_credits, incoming_credits, works, work_key)


def diff_relations(stored_links: DataFrame, artists: DataFrame) -> DataFrame:
    """Return the undirected links added or removed for re-crawled ``artists``.

    A link is removed only if both endpoints were re-crawled, since either artist may list it.
    """
    incoming_links = artists.selectExpr(
        "id AS source", "explode(related_artists) AS target"
    )
    new_links = canonicalize_links(
        convert_ids_to_uuids(incoming_links, ["target"])
    ).withColumn("listed", F.lit(True))
    old_links = canonicalize_links(stored_links).withColumn("listed", F.lit(False))
    by_link = pack_keys(new_links.union(old_links), "source", "target").groupBy(
        "source", "target"
    )
    link_flags = by_link.agg(
        F.every("listed").alias("added"), F.some("listed").alias("listed")
    )
    candidates = materialize(link_flags.filter("added OR NOT listed"))
    removed = candidates.filter("NOT listed")
    for endpoint in ("source", "target"):
        crawled_keys = pack_keys(artists.select(F.col("id").alias(endpoint)), endpoint)
        removed = skew_join(
            removed, crawled_keys, endpoint, "left_semi", keys_like=candidates
        )
    changed = unpack_keys(
        candidates.filter("added").unionByName(removed), "source", "target"
    )
    return changed.selectExpr(
        "source", "target", "if(added, 'added', 'removed') AS outcome"
    )


def canonicalize_links(links: DataFrame) -> DataFrame:
    """Orient each link so that ``source`` is the smaller endpoint."""
    return links.selectExpr(
        "least(source, target) AS source", "greatest(source, target) AS target"
    )


def find_missing_genres(genres: DataFrame, artists: DataFrame) -> DataFrame:
    """Return the genres referenced by the tags of ``artists`` but missing from ``genres``."""
    referenced = (
        extract_genre_tags(artists).selectExpr("genre AS id", "name").distinct()
    )
    return referenced.join(genres.select("id"), "id", "left_anti")


def compute_table_changes(
    table_name: str, stored: Mapping[str, DataFrame], incoming: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute the changes to one ``stored`` table from ``incoming`` artists, albums and songs."""
    stored_df = stored[table_name]
    incoming_df = incoming[CATALOG_BUILDERS[table_name][0]]
    match table_name:
        case "artists" | "songs":
            return diff_rows(stored_df, incoming_df)
        case "albums":
            return diff_rows(stored_df, normalize_release_dates(incoming_df))
        case "genres":
            return find_missing_genres(stored_df, incoming_df).withColumn(
                "outcome", F.lit("inserted")
            )
        case "artists_genres":
            return _diff_links(
                stored_df,
                extract_genre_tags(incoming_df).drop("name"),
                incoming_df,
                "artist",
            )
        case "artists_artists":
            return diff_relations(stored_df, incoming_df)
    return diff_credits(stored_df, incoming_df)


def summarize_merge(
    table_name: str, before: DataFrame, changes: DataFrame, after: DataFrame
) -> DataFrame:
    """Return one row with a table's key counts before and after a merge, and its change counts.

    ``before`` and ``after`` must have unique keys, which may be packed or unpacked.
    """

    def label_keys(df: DataFrame, outcome: str) -> DataFrame:
        deduped = (
            canonicalize_links(df).distinct() if table_name == "artists_artists" else df
        )
        return deduped.select(F.lit(outcome).alias("outcome"))

    outcomes = (
        label_keys(before, "stored")
        .union(changes.select("outcome"))
        .union(label_keys(after, "total"))
    )
    return outcomes.selectExpr(
        f"'{table_name}' AS table_name",
        "count_if(outcome = 'stored') AS stored",
        "count_if(outcome IN ('added', 'inserted')) AS added",
        *(
            f"count_if(outcome = '{outcome}') AS {outcome}"
            for outcome in ("updated", "removed", "total")
        ),
    )


def find_affected_albums(stored_songs: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return each distinct ``album`` that an incoming song belongs to or previously belonged to."""
    replaced = stored_songs.join(incoming.select("id"), "id", "left_semi")
    return incoming.select("album").union(replaced.select("album")).distinct()


def _diff_links(
    stored: DataFrame, incoming: DataFrame, parents: DataFrame, parent_column: str
) -> DataFrame:
    """Return the distinct links added or removed for ``parents``, labelled by ``outcome``."""
    key_columns = stored.columns
    parent_keys = pack_keys(
        parents.select(F.col("id").alias(parent_column)), parent_column
    )
    matched_links = skew_join(
        pack_keys(stored, *key_columns), parent_keys, parent_column, "left_semi"
    )
    old_links = matched_links.selectExpr("*", "true AS was_stored")
    new_links = pack_keys(incoming, *key_columns).selectExpr("*", "false AS was_stored")
    by_link = new_links.unionByName(old_links, allowMissingColumns=True).groupBy(
        *key_columns
    )
    link_flags = by_link.agg(
        F.expr("every(was_stored) AS lost"),
        F.expr("some(was_stored) AS known"),
        *(
            F.max(name).alias(name)
            for name in incoming.columns
            if name not in key_columns
        ),
    )
    changed = unpack_keys(link_flags.filter("lost OR NOT known"), *key_columns)
    return changed.selectExpr(
        *incoming.columns, "if(lost, 'removed', 'added') AS outcome"
    )


def _non_key_digest(df: DataFrame) -> Column:
    """Hash all columns of ``df`` except ``id``. Adding zero normalizes -0.0 to 0.0."""
    value_columns = (
        (F.col(name) + 0.0).alias(name) if dtype in ("float", "double") else name
        for name, dtype in df.drop("id").dtypes
    )
    return null_safe_hash_key(*value_columns)
