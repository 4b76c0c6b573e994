"""Explicit schemas for every table and API response. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()


def build_struct(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of ``base_schemas``, followed by the named ``fields``."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


# The twelve audio features of a song, in the column order of the crawl files.
FEATURES_SCHEMA = build_struct(
    danceability=DOUBLE,
    energy=DOUBLE,
    key=INT,
    loudness=DOUBLE,
    mode=INT,
    speechiness=DOUBLE,
    acousticness=DOUBLE,
    instrumentalness=DOUBLE,
    liveness=DOUBLE,
    valence=DOUBLE,
    tempo=DOUBLE,
    time_signature=INT,
)

# Categorical features, and the ten numeric measures that profiles summarize.
CATEGORICAL_FEATURES = ("key", "mode", "time_signature")
MEASURES = (
    "duration_ms",
    *(name for name in FEATURES_SCHEMA.names if name not in CATEGORICAL_FEATURES),
)

_ID_SCHEMA = build_struct(id=STRING)
_INGEST_METADATA_SCHEMA = build_struct(seq=LONG, fetched_at=TIMESTAMP)
_TRACK_ATTRIBUTES_SCHEMA = build_struct(
    duration_ms=LONG, explicit=BOOLEAN, disc_number=INT, track_number=INT
)

# Record schema for each crawled entity type. The field names are also the crawl's CSV headers.
RECORD_SCHEMAS = {
    "artists": build_struct(
        id=STRING,
        name=STRING,
        followers=LONG,
        genres=STRING_ARRAY,
        related_artists=STRING_ARRAY,
    ),
    "albums": build_struct(
        id=STRING,
        name=STRING,
        artists=STRING_ARRAY,
        type=STRING,
        release_date=STRING,
        total_tracks=INT,
        markets=STRING_ARRAY,
    ),
    "songs": build_struct(
        build_struct(id=STRING, name=STRING, album=STRING, artists=STRING_ARRAY),
        _TRACK_ATTRIBUTES_SCHEMA,
    ),
    "features": build_struct(_ID_SCHEMA, FEATURES_SCHEMA),
}

# The eight tables of the normalized catalog. All keys are UUID strings.
CATALOG_SCHEMAS = {
    "artists": build_struct(id=STRING, name=STRING, followers=LONG),
    "albums": build_struct(
        id=STRING, name=STRING, type=STRING, release_date=DateType(), total_tracks=INT
    ),
    "songs": build_struct(
        build_struct(id=STRING, name=STRING, album=STRING),
        _TRACK_ATTRIBUTES_SCHEMA,
        FEATURES_SCHEMA,
    ),
    "genres": build_struct(id=STRING, name=STRING),
    "artists_albums": build_struct(artist=STRING, album=STRING),
    "artists_songs": build_struct(artist=STRING, song=STRING),
    "artists_genres": build_struct(artist=STRING, genre=STRING),
    "artists_artists": build_struct(source=STRING, target=STRING),
}

# Schemas of all job input tables, keyed by file or directory name.
TABLE_SCHEMAS = {
    "responses": build_struct(
        _INGEST_METADATA_SCHEMA,
        endpoint=STRING,
        request_id=STRING,
        page_offset=INT,
        status=INT,
        body=STRING,
    ),
    "crawl_files": build_struct(file_id=LONG, kind=STRING, content=STRING),
    **{
        f"raw_{kind}": build_struct(_INGEST_METADATA_SCHEMA, schema)
        for kind, schema in RECORD_SCHEMAS.items()
    },
    **{f"db_{name}": schema for name, schema in CATALOG_SCHEMAS.items()},
}
RAW_TABLES = tuple(f"raw_{kind}" for kind in RECORD_SCHEMAS)

_ARTIST_SCHEMA = build_struct(
    id=STRING, name=STRING, followers=build_struct(total=LONG), genres=STRING_ARRAY
)
_CREDITED_ITEM_SCHEMA = build_struct(
    id=STRING, name=STRING, artists=ArrayType(_ID_SCHEMA)
)
_ALBUM_SCHEMA = build_struct(
    _CREDITED_ITEM_SCHEMA,
    album_type=STRING,
    release_date=STRING,
    total_tracks=INT,
    available_markets=STRING_ARRAY,
)
_TRACK_PAGE_SCHEMA = build_struct(
    next=STRING,
    items=ArrayType(build_struct(_CREDITED_ITEM_SCHEMA, _TRACK_ATTRIBUTES_SCHEMA)),
)

# JSON body schema of a successful response, keyed by endpoint. Other fields are ignored on read.
RESPONSE_BODY_SCHEMAS = {
    "artist": _ARTIST_SCHEMA,
    "related_artists": build_struct(artists=ArrayType(_ARTIST_SCHEMA)),
    "artist_albums": build_struct(next=STRING, items=ArrayType(_ALBUM_SCHEMA)),
    "albums": build_struct(
        albums=ArrayType(build_struct(id=STRING, tracks=_TRACK_PAGE_SCHEMA))
    ),
    "album_tracks": _TRACK_PAGE_SCHEMA,
    "audio_features": build_struct(
        audio_features=ArrayType(RECORD_SCHEMAS["features"])
    ),
}
