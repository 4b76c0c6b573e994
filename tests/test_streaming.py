"""Streams give their batch result however they are cut, also across a stop in mid-batch."""

import os
import re
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cratemill.plans import cleaning, imports
from cratemill.sources.tables import InputError
from cratemill.streaming import jobs
from cratemill.streaming.feeds import LateRowsError
from tests.statements import SQL_BY_JOB
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    hours_after_start,
    read_rows,
    response,
    crash_before_commit_marker,
    collect_tuples,
    write_tables,
)

ARRIVAL_ORDER_COLUMNS = ["seq"]
EVENT_TIME_ORDER_COLUMNS = ["fetched_at", "seq"]

# Each job's feeds, and the order in which their rows land.
INPUTS_BY_JOB = {
    jobs.stream_ingest: (["responses"], EVENT_TIME_ORDER_COLUMNS),
    jobs.stream_responses_to_songs: (["responses"], ARRIVAL_ORDER_COLUMNS),
    jobs.stream_dedup_songs: (["raw_songs"], ARRIVAL_ORDER_COLUMNS),
    jobs.stream_dedup_albums_within: (["raw_albums"], EVENT_TIME_ORDER_COLUMNS),
    jobs.stream_merge_features: (["raw_songs", "raw_features"], ARRIVAL_ORDER_COLUMNS),
    jobs.stream_merge_features_within: (
        ["raw_features", "raw_songs"],
        EVENT_TIME_ORDER_COLUMNS,
    ),
    jobs.stream_canonical_albums: (["raw_albums"], ARRIVAL_ORDER_COLUMNS),
    jobs.stream_artist_frontier: (["responses"], EVENT_TIME_ORDER_COLUMNS),
    jobs.stream_crawl_progress: (["responses"], ARRIVAL_ORDER_COLUMNS),
    jobs.stream_genre_moments: (["db_songs"], ["id"]),
}
NUM_BATCHES = 3


def write_landing_file(data_dir, table, rows):
    """Add a file to a landing folder, with its rows backwards and a later time than the others."""
    folder = Path(data_dir, f"{table}.parquet")
    folder.mkdir(parents=True, exist_ok=True)
    number = len(list(folder.iterdir()))
    pq.write_table(rows[::-1], folder / f"{number}.parquet")
    os.utime(folder / f"{number}.parquet", (1e9 + number, 1e9 + number))


def delete_last_checkpoint_commit(out_dir):
    """Leave the checkpoint as a stop would that came just after the sink had taken a batch."""
    logs = list(Path(out_dir).glob("checkpoints/*/commits"))
    assert logs
    for commits in logs:
        last = max(int(path.name) for path in commits.glob("[0-9]*"))
        for path in (commits / str(last), commits / f".{last}.crc"):
            path.unlink(missing_ok=True)


def simulate_clock_rollback(out_dir):
    """Make the first batch look as if it had run a day from now."""
    logs = list(Path(out_dir).glob("checkpoints/*/offsets"))
    stamp = f'"batchTimestampMs":{int(time.time() + 86_400) * 1000}'
    assert logs
    for offsets in logs:
        logged, found = re.subn(
            r'"batchTimestampMs":\d+', stamp, (offsets / "0").read_text()
        )
        assert found
        (offsets / "0").write_text(logged)
        (offsets / ".0.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", INPUTS_BY_JOB, ids=lambda job: job.__name__)
def test_batches_and_stops_do_not_change_the_result(
    spark, awkward_dir, data_dir, out_dir, job
):
    (first_feed, *other_feeds), order = INPUTS_BY_JOB[job]

    def land_piece(table, piece):
        rows = pq.read_table(Path(awkward_dir, f"{table}.parquet"))
        rows = rows.sort_by([(column, "ascending") for column in order])
        write_landing_file(
            data_dir,
            table,
            rows[
                piece
                * len(rows)
                // NUM_BATCHES : (piece + 1)
                * len(rows)
                // NUM_BATCHES
            ],
        )

    land_piece(first_feed, 0)
    for table in other_feeds:
        Path(data_dir, f"{table}.parquet").mkdir()
    for table in ("db_artists", "db_artists_songs", "db_artists_genres"):
        write_landing_file(
            data_dir, table, pq.read_table(Path(awkward_dir, f"{table}.parquet"))
        )
    job(spark, data_dir, out_dir)
    delete_last_checkpoint_commit(out_dir)

    for piece in range(1, NUM_BATCHES):
        land_piece(first_feed, piece)
    for table in other_feeds:
        for piece in range(NUM_BATCHES):
            land_piece(table, piece)
    if job is not jobs.stream_merge_features_within:
        with crash_before_commit_marker("_commits/1."), pytest.raises(
            StreamingQueryException
        ):
            job(spark, data_dir, out_dir, files_per_batch=1)

    assert_matches_sql(
        job(spark, data_dir, out_dir, files_per_batch=1), SQL_BY_JOB[job], awkward_dir
    )


def test_a_suppressed_album_restarts_the_wait_and_quiet_ids_are_forgotten(
    spark, data_dir, out_dir
):
    batches = [
        [("a", 0), ("old", 0)],
        [("a", 24)],
        [("a", 48), ("b", 49)],
        [("a", 72.001)],
    ]
    for number, batch in enumerate(batches):
        rows = [
            {
                "seq": 10 * number + place,
                "id": album,
                "fetched_at": hours_after_start(hours),
            }
            for place, (album, hours) in enumerate(batch)
        ]
        write_landing_file(data_dir, "raw_albums", make_arrow_table("raw_albums", rows))
    emitted = jobs.stream_dedup_albums_within(
        spark, data_dir, out_dir, files_per_batch=1
    )

    assert_same_rows(
        emitted.select("seq", "id"), [(0, "a"), (1, "old"), (21, "b"), (30, "a")]
    )
    remembered = pq.read_table(max(Path(out_dir, "recent_albums").glob("batch=*")))
    assert sorted(remembered["id"].to_pylist()) == ["a", "b"]


def test_rows_that_can_find_no_partner_leave_the_state(spark, data_dir, out_dir):
    for seq, hours in enumerate([0, 240]):
        for table in ("raw_songs", "raw_features"):
            row = {"seq": seq, "id": "s", "fetched_at": hours_after_start(hours)}
            write_landing_file(data_dir, table, make_arrow_table(table, [row]))
    pairs = jobs.stream_merge_features_within(
        spark, data_dir, out_dir, files_per_batch=1
    )

    assert_same_rows(pairs.select("song_seq", "features_seq"), [(0, 0), (1, 1)])
    for side, column in (("left", "song_seq"), ("right", "features_seq")):
        reader = spark.read.format("statestore").option("joinSide", side)
        state = reader.load(f"{out_dir}/checkpoints/song_feature_pairs")
        assert set(collect_tuples(state.select(f"value.{column}"))) == {(1,)}


def test_a_missing_landing_folder_is_an_error_but_an_empty_one_is_not(
    spark, data_dir, out_dir
):
    with pytest.raises(InputError, match="is missing"):
        jobs.stream_dedup_songs(spark, data_dir, out_dir)
    Path(data_dir, "raw_songs.parquet").mkdir(parents=True)
    assert jobs.stream_dedup_songs(spark, data_dir, out_dir).count() == 0


@pytest.mark.parametrize(
    "job",
    [jobs.stream_dedup_songs, jobs.stream_merge_features, jobs.stream_canonical_albums],
)
def test_a_clock_that_goes_backwards_lets_no_repeat_through(
    spark, data_dir, out_dir, job
):
    def land_and_run(seq, name):
        row = {"seq": seq, "id": "x", "name": name, "markets": ["US"]}
        for table in INPUTS_BY_JOB[job][0]:
            write_landing_file(data_dir, table, make_arrow_table(table, [row]))
        return job(spark, data_dir, out_dir)

    land_and_run(1, "first")
    simulate_clock_rollback(out_dir)
    assert collect_tuples(land_and_run(2, "repeat").select("id", "name")) == [
        ("x", "first")
    ]


def test_rows_too_late_to_pair_fail_every_run_until_someone_takes_note(
    spark, data_dir, out_dir
):
    for seq, hours in enumerate([100, 101, 40]):
        for table in ("raw_songs", "raw_features"):
            row = {"seq": seq, "id": str(seq), "fetched_at": hours_after_start(hours)}
            write_landing_file(data_dir, table, make_arrow_table(table, [row]))
    for _ in range(2):
        with pytest.raises(LateRowsError):
            jobs.stream_merge_features_within(
                spark, data_dir, out_dir, files_per_batch=1
            )
    Path(out_dir, "_LATE_ROWS").unlink()
    assert jobs.stream_merge_features_within(spark, data_dir, out_dir).count() == 2


def test_the_pairs_of_a_hot_id_come_from_several_tasks(spark, data_dir, out_dir):
    write_tables(
        data_dir, raw_songs=[{"id": "hot"}] * 200, raw_features=[{"id": "hot"}] * 2
    )
    pairs = jobs.stream_merge_features_within(spark, data_dir, out_dir, splits=16)
    by_file = [
        count
        for _, count in collect_tuples(pairs.groupBy("_metadata.file_name").count())
    ]
    assert sum(by_file) == 400 and max(by_file) <= 250


def test_waiting_rows_are_kept_in_few_copies(spark, data_dir, out_dir):
    rows = [{"id": str(n), "fetched_at": hours_after_start(6 * n)} for n in range(64)]
    write_tables(data_dir, raw_songs=rows, raw_features=rows)
    pairs = jobs.stream_merge_features_within(
        spark, data_dir, out_dir, lateness_hours=1000
    )

    assert pairs.count() == len(rows)
    reader = spark.read.format("statestore")
    path = f"{out_dir}/checkpoints/song_feature_pairs"
    waiting = sum(
        reader.load(path, joinSide=side).count() for side in ("left", "right")
    )
    assert 2 * len(rows) <= waiting <= 2.5 * len(rows)


def test_pairs_across_the_ends_of_slots_and_of_the_backlog_come_once(
    spark, data_dir, out_dir
):
    rows = [
        {"seq": n, "id": "s", "fetched_at": hours_after_start(12 * n)}
        for n in range(40)
    ]
    for landing in (rows[:20], rows[20:]):
        for table in ("raw_songs", "raw_features"):
            write_landing_file(data_dir, table, make_arrow_table(table, landing))
        pairs = jobs.stream_merge_features_within(spark, data_dir, out_dir)
    near = [(a, b) for a in range(40) for b in range(40) if abs(a - b) <= 2]
    assert_same_rows(pairs.select("song_seq", "features_seq"), near)

    Path(out_dir, "backlog/_commits/0.rows").unlink()
    with pytest.raises(ValueError, match="cannot be resumed"):
        jobs.stream_merge_features_within(spark, data_dir, out_dir)


def test_streamed_raw_tables_are_cleaned_like_imported_ones(
    spark, awkward_dir, tmp_path
):
    landing, streamed, imported, fresh = (str(tmp_path / name) for name in "abcd")
    responses = pq.read_table(Path(awkward_dir, "responses.parquet")).sort_by("seq")
    for half in (responses[: len(responses) // 2], responses[len(responses) // 2 :]):
        write_landing_file(landing, "responses", half)
        jobs.stream_ingest(spark, landing, streamed)
        passed_on = jobs.stream_dedup_songs(spark, streamed, fresh, files_per_batch=1)
    imports.import_responses(spark, awkward_dir, imported)

    assert_same_rows(passed_on.drop("seq"), cleaning.clean_songs(spark, imported))
    for job in (cleaning.clean_songs, cleaning.clean_albums, cleaning.merge_features):
        assert_same_rows(job(spark, streamed), job(spark, imported))


def test_a_song_without_features_is_passed_on_and_waits(spark, data_dir, out_dir):
    def land_and_run(*rows):
        Path(data_dir, "responses.parquet").mkdir(parents=True, exist_ok=True)
        for row in rows:
            write_landing_file(
                data_dir, "responses", make_arrow_table("responses", [row])
            )
        return collect_tuples(
            jobs.stream_responses_to_songs(spark, data_dir, out_dir).select("id", "key")
        )

    tracks = {"items": [{"id": "a"}, {"id": None}, {"id": "b"}, {"id": "a"}]}
    features = {"audio_features": [{"id": "b", "key": 3}, {"id": "b", "key": 4}]}
    assert land_and_run() == []
    assert land_and_run(response("album_tracks", "x", tracks)) == []
    assert land_and_run({**response("audio_features", "b", features), "seq": 2}) == [
        ("b", 3)
    ]
    assert sorted(pq.read_table(Path(out_dir, "new_songs"))["id"].to_pylist()) == [
        "a",
        "b",
    ]
    assert len({row["seq"] for row in read_rows(out_dir, "raw_songs")}) == 3
