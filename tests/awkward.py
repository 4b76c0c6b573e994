"""Generator for a small random catalog dense with edge cases, malformed data and key skew.

All names, ids, malformed responses and corrupt files here are synthetic test data.
"""

import csv
import hashlib
import io
import json
import random
import uuid
from base64 import urlsafe_b64decode
from datetime import date, timedelta

from cratemill.schemas import CATEGORICAL_FEATURES, FEATURES_SCHEMA, RECORD_SCHEMAS
from tests.support import CRAWL_START, make_source_id

EDGE_CASE_NAMES = [
    *(
        "Blue",
        "BLUE",
        " Blue ",
        "Straße",
        "STRASSE",
        "café",
        "cafe\u0301",
        "Ωδός",
        "🎸",
    ),
    *(
        'say "hi", twice',
        '"',
        "two\nlines",
        "tab\t",
        "back\\slash\\",
        "#1",
        "NA",
        "null",
        "",
        None,
    ),
]
EDGE_CASE_GENRES = ["rock", "Rock", "rock ", "children's", "a,b", "ｚ", "𝄞", ""]
EDGE_CASE_DATES = [
    *(
        "1999",
        "1999-07",
        "1999-07-04",
        "1677-09-21",
        "1677-09-22",
        "2262-04-11",
        "2262-04-12",
    ),
    *(
        "0000",
        "9999",
        "2001-02-30",
        "1999-7",
        " 1999",
        "1999\n",
        "1999-07-04T00",
        "unknown",
        None,
    ),
]
MALFORMED_IDS = ["short", "x" * 23, "y" * 22 + "\n", "+" * 22]


def key_of(identifier):
    """Return the UUID for a well-formed source id."""
    return str(uuid.UUID(urlsafe_b64decode(identifier + "AA")[:16].hex()))


def genre_key(name):
    """Return the UUID for a genre name."""
    return str(uuid.UUID(hashlib.md5(name.encode()).hexdigest()))


class EdgeCaseCatalogGenerator:
    """Generates all input tables. The first id of each kind is a hot key with a third of all references."""

    def __init__(self, seed):
        self.random = random.Random(seed)
        id_specs = {"artists": ("R", 24), "albums": ("L", 60), "songs": ("-", 110)}
        self.good_ids = {
            kind: [make_source_id(prefix, n) for n in range(count)]
            for kind, (prefix, count) in id_specs.items()
        }
        self.ids = {
            kind: ids + [source_id[:-1] + "P" for source_id in ids[:4]] + MALFORMED_IDS
            for kind, ids in self.good_ids.items()
        }
        self.ids["features"] = self.ids["songs"]

    def tables(self):
        row_counts = {"artists": 90, "albums": 160, "songs": 300, "features": 300}
        raw_tables = {
            f"raw_{kind}": self.arrivals([self.record(kind) for _ in range(count)])
            for kind, count in row_counts.items()
        }
        kinds = [*RECORD_SCHEMAS] * 4
        crawl_files = [
            {"file_id": 3 * i, "kind": kind, "content": self.file(kind)}
            for i, kind in enumerate(kinds)
        ]
        self.random.shuffle(crawl_files)
        responses = self.arrivals([self.response() for _ in range(400)])
        return {
            **raw_tables,
            **self.database(),
            "crawl_files": crawl_files,
            "responses": responses,
        }

    def pick(self, values):
        return values[0] if self.random.random() < 1 / 3 else self.random.choice(values)

    def maybe(self, value):
        return None if self.random.random() < 0.08 else value

    def some(self, make_item, max_length):
        return self.maybe(
            [self.maybe(make_item()) for _ in range(self.random.randint(0, max_length))]
        )

    def arrivals(self, rows):
        for i, row in enumerate(rows):
            row["seq"] = 3 * i + 1
            row["fetched_at"] = CRAWL_START + timedelta(
                hours=12 * self.random.randint(0, 20)
            )
        self.random.shuffle(rows)
        return rows

    def features(self):
        return {
            name: (
                self.random.choice([-1, 0, 1, 4, None])
                if name in CATEGORICAL_FEATURES
                else self.random.choice(
                    [0.0, -7.25, 1e-6, *[self.random.random()] * 30, None]
                )
            )
            for name in FEATURES_SCHEMA.names
        }

    def record(self, kind):
        choice = self.random.choice
        values = {
            "id": self.pick(self.ids[kind]),
            "name": self.pick(EDGE_CASE_NAMES),
            "followers": choice([0, 999, 1000, 1000, 5000, 5000, 2**40, None]),
            "genres": self.some(lambda: self.pick(EDGE_CASE_GENRES), 3),
            "related_artists": self.some(
                lambda: self.pick([*self.ids["artists"], "z" * 22]), 4
            ),
            "artists": self.pick(
                [self.ids["artists"][:1], self.credit_list(), self.credit_list()]
            ),
            "type": choice(["album", "album", "single", "ALBUM", "compilation", None]),
            "release_date": choice(EDGE_CASE_DATES),
            "total_tracks": self.pick([2, 1, 0, None]),
            "markets": self.some(lambda: choice(["US", "DE"]), 4),
            "album": self.maybe(self.pick(self.ids["albums"])),
            "duration_ms": choice([0, 100, 100, 200_000, 3_600_000, None]),
            "explicit": choice([True, False, None]),
            "disc_number": self.maybe(1),
            "track_number": choice([-1, 1, 2, None]),
            **self.features(),
        }
        return {name: values[name] for name in RECORD_SCHEMAS[kind].names}

    def credit_list(self):
        return self.some(lambda: self.pick(self.ids["artists"]), 3)

    def file(self, kind):
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator="\n")
        header = RECORD_SCHEMAS[kind].names
        writer.writerow(header)
        for _ in range(self.random.choice([0, 30, 60, 60])):
            cells = [
                self.cell(name, value) for name, value in self.record(kind).items()
            ]
            invalid_value = self.random.choice(
                ["n/a", "1.5", "1e999", " 1", "[1]", '["a"', '["a"] x', "true"]
            )
            corrupt_cells = [
                invalid_value if i == 1 + len(invalid_value) % 4 else cell
                for i, cell in enumerate(cells)
            ]
            malformed_rows = [
                header,
                [],
                cells[:-1],
                [*cells, ""],
                ["", *cells[1:]],
                corrupt_cells,
                corrupt_cells,
            ]
            writer.writerow(
                self.random.choice(malformed_rows)
                if self.random.random() < 0.3
                else cells
            )
        return buffer.getvalue()

    def cell(self, name, value):
        if isinstance(value, list):
            use_single_quotes = None not in value and self.random.random() < 0.3
            return repr(value) if use_single_quotes else json.dumps(value)
        if name == "followers" and value is not None:
            return self.random.choice([f"{value}", f"{value}.9", f"{value}0e-1"])
        return int(value) if isinstance(value, bool) else value

    def document(self, kind):
        """Generate a record in the API response format, randomly omitting null fields."""
        record = self.record(kind)
        record["id"] = self.maybe(record["id"])
        if record.get("artists"):
            record["artists"] = [
                artist and {"id": artist} for artist in record["artists"]
            ]
        if kind == "artists":
            record["followers"] = self.maybe({"total": record["followers"]})
        if kind == "albums":
            record.update(
                album_type=record.pop("type"), available_markets=record.pop("markets")
            )
        included_fields = {
            k: v
            for k, v in record.items()
            if v is not None or self.random.random() < 0.5
        }
        return {**included_fields, "extra": {"id": [1, {}]}}

    def page(self, kind):
        next_link = self.random.choice(["more", "more", "", None])
        return {"next": next_link, "items": self.some(lambda: self.document(kind), 5)}

    def lookup(self, kind, make_result):
        ids = [self.pick(self.ids[kind]) for _ in range(self.random.randint(1, 6))]
        results = [
            None if self.random.random() < 0.2 else make_result(source_id)
            for source_id in ids
        ]
        return ",".join(ids), self.maybe(results[self.random.random() < 0.1 :])

    def response(self):
        artist_id = self.pick(self.ids["artists"])
        album_id = self.pick(self.ids["albums"])
        album_ids, albums = self.lookup(
            "albums",
            lambda source_id: {
                "id": self.maybe(source_id),
                "tracks": self.maybe(self.page("songs")),
            },
        )
        song_ids, features = self.lookup(
            "songs", lambda source_id: {"id": self.maybe(source_id), **self.features()}
        )
        offset = self.random.choice([0, 0, 50, 100, None])
        related_artists = {"artists": self.some(lambda: self.document("artists"), 4)}
        endpoint, request_id, page_offset, document = self.random.choices(
            [
                ("artist", artist_id, None, self.document("artists")),
                ("related_artists", artist_id, None, related_artists),
                ("artist_albums", artist_id, offset, self.page("albums")),
                ("albums", album_ids, None, {"albums": albums}),
                ("album_tracks", album_id, offset, self.page("songs")),
                ("audio_features", song_ids, None, {"audio_features": features}),
            ],
            weights=[1, 12, 20, 12, 8, 12],
        )[0]
        body = json.dumps(
            document, indent=self.pick([None, 1]), ensure_ascii=self.pick([True, False])
        )
        if self.random.random() < 0.1:
            truncated_body = body[: self.random.randrange(len(body))]
            body = self.random.choice(
                [
                    truncated_body,
                    truncated_body,
                    body + " x",
                    body + body,
                    f"[{body}]",
                    "null",
                    "",
                    None,
                ]
            )
        status = self.random.choice([200] * 15 + [429, 500])
        values = (endpoint, request_id, page_offset, status, body)
        return dict(
            zip(("endpoint", "request_id", "page_offset", "status", "body"), values)
        )

    def database(self):
        artist_keys, album_keys, song_keys = (
            [*map(key_of, ids)] for ids in self.good_ids.values()
        )
        genre_keys = [*map(genre_key, EDGE_CASE_GENRES)]
        release_dates = [date(1999, 7, 4), date(1999, 1, 1), date(2020, 12, 31), None]
        artist_song_pairs = [
            (self.pick(artist_keys), self.pick(song_keys)) for _ in range(450)
        ]
        artist_genre_pairs = [
            (self.pick(artist_keys), self.pick(genre_keys)) for _ in range(70)
        ]
        return {
            "db_artists": [
                {
                    "id": key,
                    "name": self.pick(EDGE_CASE_NAMES),
                    "followers": self.pick([1000, 5000, 2**40]),
                }
                for key in artist_keys[:-4]
            ],
            "db_albums": [
                {
                    **self.record("albums"),
                    "id": key,
                    "release_date": self.pick(release_dates),
                }
                for key in album_keys[:-8]
            ],
            "db_songs": [
                {
                    **self.record("songs"),
                    **self.features(),
                    "id": key,
                    "album": self.pick(album_keys),
                }
                for key in song_keys[:-12]
            ],
            "db_genres": [
                {"id": genre_key(name), "name": name}
                for name in [*EDGE_CASE_GENRES[:-1], "unused"]
            ],
            "db_artists_songs": [
                {"artist": artist, "song": song} for artist, song in artist_song_pairs
            ],
            "db_artists_genres": [
                {"artist": artist, "genre": genre}
                for artist, genre in artist_genre_pairs
            ],
            "db_artists_albums": [
                {"artist": self.pick(artist_keys), "album": self.pick(album_keys)}
                for _ in range(200)
            ],
            "db_artists_artists": [
                {"source": self.pick(artist_keys), "target": self.pick(artist_keys)}
                for _ in range(300)
            ],
        }
