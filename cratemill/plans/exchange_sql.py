"""DuckDB reference queries for the CSV jobs."""

from pyspark.sql.types import StructField

from cratemill.plans.common_sql import FEATURE_COLUMNS, SONG_COLUMNS, deduplicate_sql
from cratemill.schemas import RECORD_SCHEMAS

CSV_RECORDS = r"""(
    SELECT file_id, kind, position,
        [if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
         FOR cell IN regexp_extract_all(record || ',', '((?:"[^"]*")+|[^,]*),', 1)] AS cells
    FROM (
        SELECT file_id, kind, unnest(records) AS record, generate_subscripts(records, 1) AS position
        FROM (SELECT *, regexp_extract_all(content, '(?:"[^"]*"|[^"\n])+') AS records
              FROM crawl_files)))"""

_DECIMAL_PATTERN = r"[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?"
_LIST_ENTRY_PATTERN = r"""(?:null|"(?:[^"\\]|\\.)*"|''(?:[^''\\]|\\.)*'')"""
_LIST_PATTERN = (
    rf"\s*\[\s*(?:{_LIST_ENTRY_PATTERN}\s*(?:,\s*{_LIST_ENTRY_PATTERN}\s*)*)?\]\s*"
)
_DOUBLE_QUOTED_ENTRY_EXPR = (
    r"""'"' || replace(replace(entry[2:-2], '\''', ''''), '"', '\"') || '"'"""
)


def _cast_cell_sql(cell: str, field: StructField) -> str:
    """Build SQL that casts a cell to the field's type, yielding null if it cannot be parsed."""
    type_name = field.dataType.simpleString()
    double_expr = f"try_cast({cell} AS DOUBLE)"
    entries_expr = f"regexp_extract_all({cell}, '{_LIST_ENTRY_PATTERN}')"
    pattern, value_expr = {
        "string": ("(?s).+", cell),
        "followers": (_DECIMAL_PATTERN, f"try_cast(trunc({double_expr}) AS BIGINT)"),
        "int": (r"-?\d+", f"try_cast({cell} AS INT)"),
        "bigint": (r"-?\d+", f"try_cast({cell} AS BIGINT)"),
        "double": (
            _DECIMAL_PATTERN,
            f"if(isfinite({double_expr}), {double_expr}, NULL)",
        ),
        "boolean": ("[01]", f"{cell} = '1'"),
        "array<string>": (
            _LIST_PATTERN,
            f"[(if(entry LIKE '''%', {_DOUBLE_QUOTED_ENTRY_EXPR}, entry)->>'$') FOR entry IN {entries_expr}]",
        ),
    }["followers" if field.name == "followers" else type_name]
    return f"CASE WHEN regexp_full_match({cell}, '{pattern}') THEN {value_expr} END"


def valid_records_sql(kind: str) -> str:
    schema = RECORD_SCHEMAS[kind]
    fields_by_cell = {f"cells[{i}]": field for i, field in enumerate(schema, 1)}
    select_list = ", ".join(
        f'{_cast_cell_sql(cell, field)} AS "{field.name}"'
        for cell, field in fields_by_cell.items()
    )
    type_checks = " AND ".join(
        f"""({c} = '' OR "{f.name}" IS NOT NULL)""" for c, f in fields_by_cell.items()
    )
    return f"""(SELECT * EXCLUDE (cells) FROM (
            SELECT file_id, position, cells, {select_list} FROM {CSV_RECORDS}
            WHERE kind = '{kind}' AND len(cells) = {len(schema)} AND cells <> {schema.names})
        WHERE id IS NOT NULL AND {type_checks})"""


LOADED_ARTISTS = f"SELECT * EXCLUDE (position) FROM {valid_records_sql('artists')}"
LOADED_ALBUMS = f"SELECT * EXCLUDE (position) FROM {valid_records_sql('albums')}"
LOADED_SONGS = f"SELECT * EXCLUDE (position) FROM {valid_records_sql('songs')}"
LOADED_FEATURES = f"SELECT * EXCLUDE (position) FROM {valid_records_sql('features')}"

ID_LISTS = f"""
SELECT kind, cells[1] AS id, count(*) AS records FROM {CSV_RECORDS}
WHERE cells[1] NOT IN ('', 'id') GROUP BY ALL"""

EXPORTED_SONG_CELLS = """
SELECT nullif(id, '') AS id, nullif(name, '') AS name, nullif(album, '') AS album,
    to_json(artists)::VARCHAR AS artists, duration_ms::VARCHAR AS duration_ms,
    explicit::INT::VARCHAR AS explicit, disc_number::VARCHAR AS disc_number,
    track_number::VARCHAR AS track_number
FROM raw_songs"""

MERGED_CSV_SONGS = f"""
SELECT {SONG_COLUMNS}, {FEATURE_COLUMNS}
FROM {deduplicate_sql(valid_records_sql("songs"), "file_id, position")}
JOIN {deduplicate_sql(valid_records_sql("features"), "file_id, position")} USING (id)"""

COMBINED_RUNS = f"""
SELECT {SONG_COLUMNS}, file_id, count(*) OVER (PARTITION BY id) AS copies
FROM (FROM raw_songs UNION ALL BY NAME FROM {valid_records_sql("songs")})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq NULLS LAST, file_id, position) = 1"""
