"""Reference DuckDB query for each job whose result can be expressed in SQL."""

from cratemill.plans import (
    analysis,
    analysis_sql,
    audits,
    audits_sql,
    catalog,
    catalog_sql,
    cleaning,
    cleaning_sql,
    crawl_planning,
    crawl_planning_sql,
    end_to_end,
    end_to_end_sql,
    exchange,
    exchange_sql,
    imports,
    imports_sql,
    ingest,
    ingest_sql,
    maintenance,
    maintenance_sql,
    network,
    network_sql,
    profiles,
    profiles_sql,
    sound,
    sound_sql,
)
from cratemill.streaming import jobs as streams
from cratemill.streaming import jobs_sql as streams_sql

SQL_BY_JOB = {
    ingest.ingest_artists: ingest_sql.INGESTED_ARTISTS,
    ingest.ingest_albums: ingest_sql.INGESTED_ALBUMS,
    ingest.ingest_songs: ingest_sql.INGESTED_SONGS,
    ingest.ingest_features: ingest_sql.INGESTED_FEATURES,
    exchange.load_artists_csv: exchange_sql.LOADED_ARTISTS,
    exchange.load_albums_csv: exchange_sql.LOADED_ALBUMS,
    exchange.load_songs_csv: exchange_sql.LOADED_SONGS,
    exchange.load_features_csv: exchange_sql.LOADED_FEATURES,
    exchange.csv_id_lists: exchange_sql.ID_LISTS,
    exchange.export_songs_csv: exchange_sql.EXPORTED_SONG_CELLS,
    exchange.merge_features_csv: exchange_sql.MERGED_CSV_SONGS,
    exchange.combine_runs: exchange_sql.COMBINED_RUNS,
    imports.import_responses: imports_sql.IMPORTED_RESPONSE_ROWS,
    cleaning.clean_artists: cleaning_sql.CLEAN_ARTISTS,
    cleaning.clean_albums: cleaning_sql.CLEAN_ALBUMS,
    cleaning.clean_songs: cleaning_sql.CLEAN_SONGS,
    cleaning.album_song_lists: cleaning_sql.ALBUM_SONG_LISTS,
    cleaning.album_song_pages: cleaning_sql.ALBUM_SONG_PAGES,
    cleaning.merge_features: cleaning_sql.SONGS_WITH_FEATURES,
    cleaning.album_editions: cleaning_sql.ALBUM_EDITIONS,
    cleaning.albums_by_reach: cleaning_sql.ALBUMS_BY_MARKET_COUNT,
    cleaning.albums_in_scope: cleaning_sql.ALBUMS_IN_SCOPE,
    cleaning.songs_in_scope: cleaning_sql.SONGS_IN_SCOPE,
    catalog.artist_entities: catalog_sql.ARTIST_ENTITIES,
    catalog.album_entities: catalog_sql.ALBUM_ENTITIES,
    catalog.song_entities: catalog_sql.SONG_ENTITIES,
    catalog.genre_dimension: catalog_sql.GENRE_DIMENSION,
    catalog.artist_album_bridge: catalog_sql.ARTIST_ALBUM_BRIDGE,
    catalog.artist_song_bridge: catalog_sql.ARTIST_SONG_BRIDGE,
    catalog.artist_genre_bridge: catalog_sql.ARTIST_GENRE_BRIDGE,
    catalog.undirected_edges: catalog_sql.UNDIRECTED_EDGES,
    profiles.album_profile: profiles_sql.ALBUM_PROFILE,
    profiles.artist_profile: profiles_sql.ARTIST_PROFILE,
    profiles.genre_profile: profiles_sql.GENRE_PROFILE,
    profiles.song_genres: profiles_sql.SONG_GENRES,
    profiles.genre_profile_by_song: profiles_sql.GENRE_PROFILE_BY_SONG,
    profiles.release_year_profile: profiles_sql.RELEASE_YEAR_PROFILE,
    end_to_end.write_catalog: end_to_end_sql.CATALOG_ROW_COUNTS,
    end_to_end.raw_to_genre_profile: end_to_end_sql.CRAWLED_GENRE_PROFILE,
    end_to_end.responses_to_album_profile: end_to_end_sql.LANDED_ALBUM_PROFILE,
    crawl_planning.next_pages: crawl_planning_sql.NEXT_PAGES,
    crawl_planning.pending_artists: crawl_planning_sql.PENDING_ARTISTS,
    crawl_planning.failed_requests: crawl_planning_sql.FAILED_REQUESTS,
    crawl_planning.unavailable_ids: crawl_planning_sql.UNAVAILABLE_IDS,
    crawl_planning.album_list_requests: crawl_planning_sql.ALBUM_LIST_REQUESTS,
    crawl_planning.album_lookup_batches: crawl_planning_sql.ALBUM_LOOKUP_BATCHES,
    crawl_planning.feature_lookup_batches: crawl_planning_sql.FEATURE_LOOKUP_BATCHES,
    crawl_planning.album_batches: crawl_planning_sql.ALBUM_BATCHES,
    crawl_planning.capped_album_batches: crawl_planning_sql.CAPPED_ALBUM_BATCHES,
    crawl_planning.export_work_lists: crawl_planning_sql.WORK_LISTS,
    crawl_planning.ingest_progress: crawl_planning_sql.INGEST_PROGRESS,
    audits.response_audit: audits_sql.RESPONSE_OUTCOMES,
    audits.csv_file_audit: audits_sql.FILE_STRUCTURE,
    audits.id_key_audit: audits_sql.INVALID_KEYS,
    audits.conflicting_repeats: audits_sql.CONFLICTING_DUPLICATES,
    audits.cleaning_funnel: audits_sql.CLEANING_FUNNEL,
    audits.merge_leftovers: audits_sql.UNMATCHED_MERGE_ROWS,
    audits.feature_range_audit: audits_sql.FEATURE_RANGE_COUNTS,
    audits.incomplete_albums: audits_sql.INCOMPLETE_ALBUMS,
    audits.dangling_links: audits_sql.DANGLING_LINKS,
    audits.catalog_integrity: audits_sql.CATALOG_INTEGRITY,
    maintenance.upsert_artists: maintenance_sql.UPSERTED_ARTISTS,
    maintenance.upsert_albums: maintenance_sql.UPSERTED_ALBUMS,
    maintenance.upsert_songs: maintenance_sql.UPSERTED_SONGS,
    maintenance.sync_artist_genres: maintenance_sql.CHANGED_TAGS,
    maintenance.sync_artist_songs: maintenance_sql.CHANGED_CREDITS,
    maintenance.sync_artist_albums: maintenance_sql.CHANGED_ALBUM_CREDITS,
    maintenance.sync_related_artists: maintenance_sql.CHANGED_RELATIONS,
    maintenance.merge_catalog: maintenance_sql.MERGE_COUNTS,
    maintenance.refresh_album_profiles: maintenance_sql.REFRESHED_ALBUM_PROFILES,
    analysis.song_details: analysis_sql.SONG_DETAILS,
    analysis.artist_collaborations: analysis_sql.ARTIST_COLLABORATIONS,
    analysis.artist_discography: analysis_sql.ARTIST_DISCOGRAPHY,
    analysis.related_artist_affinity: analysis_sql.LINK_AFFINITY,
    analysis.repeated_recordings: analysis_sql.REPEATED_RECORDINGS,
    analysis.genre_category_shares: analysis_sql.GENRE_CATEGORY_SHARES,
    analysis.genre_measure_correlation: analysis_sql.GENRE_MEASURE_CORRELATION,
    analysis.genre_outlier_songs: analysis_sql.GENRE_OUTLIER_SONGS,
    analysis.similar_genres: analysis_sql.SIMILAR_GENRES,
    analysis.genre_cooccurrence: analysis_sql.GENRE_COOCCURRENCE,
    analysis.top_artists_per_genre: analysis_sql.TOP_ARTISTS_PER_GENRE,
    network.related_edges: network_sql.RELATED_EDGES,
    network.reachable_artists: network_sql.REACHABLE_ARTISTS,
    network.artist_components: network_sql.ARTIST_COMPONENTS,
    network.artist_pagerank: network_sql.ARTIST_PAGERANK,
    sound.measure_correlations: sound_sql.MEASURE_CORRELATIONS,
    streams.stream_ingest: streams_sql.APPENDED_ROWS,
    streams.stream_responses_to_songs: streams_sql.MERGED_LANDED_SONGS,
    streams.stream_dedup_songs: streams_sql.FIRST_SEEN_SONGS,
    streams.stream_dedup_albums_within: streams_sql.ALBUMS_AFTER_ONE_DAY_GAP,
    streams.stream_merge_features: cleaning_sql.SONGS_WITH_FEATURES,
    streams.stream_merge_features_within: streams_sql.PAIRS_WITHIN_A_DAY,
    streams.stream_canonical_albums: streams_sql.BEST_EDITIONS,
    streams.stream_artist_frontier: streams_sql.ARTIST_FRONTIER,
    streams.stream_crawl_progress: streams_sql.HOURLY_OUTCOMES,
    streams.stream_genre_moments: streams_sql.GENRE_MOMENTS,
}
