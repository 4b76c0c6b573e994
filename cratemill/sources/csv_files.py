"""Read and write the CSV format shared by crawls, cleaning steps and databases.

A file starts with a header, which is repeated each time a crawl appends to it. Cells containing a
comma, quote or line break are enclosed in double quotes, with inner quotes doubled. Backslash is
not an escape character. Empty cells are null, booleans are 1 or 0, and arrays are JSON-encoded.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from cratemill.functions import cells
from cratemill.schemas import (
    DOUBLE,
    BOOLEAN,
    INT,
    LONG,
    RECORD_SCHEMAS,
    STRING,
    STRING_ARRAY,
    build_struct,
)
from cratemill.sources.sizes import repartition_small_input

# By default Spark treats a NUL before a quote as an escape. Use U+FFFF, which never occurs in text.
_DIALECT = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": "\uffff"}
_WRITE_OPTIONS = {
    **_DIALECT,
    "header": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A quote opens a quoted section only at the start of a cell. All quantifiers are possessive, so
# matching takes linear time and constant stack space regardless of file size.
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\z)({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)(?:\r?\n|\z)"

# Integer columns that other tools may coerce to float and write back as "1000.0".
_COUNT_COLUMNS = ("followers",)


def write_csv(df: DataFrame, path: str, *, append: bool = False) -> None:
    """Write ``df`` to a directory of CSV files with headers, in overwrite or append mode.

    Empty strings are quoted so that a database load can distinguish them from null.
    """
    encoded_cols = {
        field.name: cells.encode_cell(F.col(field.name), field.dataType)
        for field in df.schema
        if field.dataType.typeName() in ("array", "boolean")
    }
    mode = "append" if append else "overwrite"
    df.withColumns(encoded_cols).write.mode(mode).options(**_WRITE_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a directory written by ``write_csv``, with all columns as strings."""
    schema = build_struct(**dict.fromkeys(columns, STRING))
    return spark.read.options(**_DIALECT).csv(
        path, schema, header=True, enforceSchema=False, multiLine=True, lineSep="\n"
    )


def read_csv_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file or directory tree and apply ``decode_records``. Raises on a missing path.

    ``file_id`` is the file path and ``written_at`` is its modification time. Files are streamed, so
    they can be any size, but multiline cells prevent a file from being split across tasks.
    """
    string_schema = build_struct(**dict.fromkeys([*schema.names, "_torn"], STRING))
    raw_df = spark.read.options(**_DIALECT, recursiveFileLookup=True).csv(
        path, string_schema, multiLine=True, columnNameOfCorruptRecord="_torn"
    )
    cell_values = F.array(*(F.coalesce(name, F.lit("")) for name in schema.names))
    records = raw_df.select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_modification_time").alias("written_at"),
        F.monotonically_increasing_id().alias("position"),
        F.coalesce("_torn", F.to_csv(F.struct(*schema.names), _DIALECT)).alias(
            "record"
        ),
        F.when(F.col("_torn").isNull(), cell_values)
        .otherwise(F.array())
        .alias("cells"),
    )
    return decode_records(records, schema)


def split_records(crawl_files: DataFrame) -> DataFrame:
    """Split crawl files into records: ``file_id``, ``kind``, ``position``, ``record``, ``cells``.

    ``record`` is the raw text and ``cells`` holds its unquoted values. ``position`` increases
    monotonically within a file. Empty lines are skipped.
    """
    record_matches = F.regexp_extract_all("content", F.lit(_RECORD_PATTERN))
    records = crawl_files.select(
        "file_id", "kind", F.posexplode(record_matches).alias("position", "record")
    )
    records = repartition_small_input(
        records.filter(F.col("record") != ""), "file_id", "position"
    )
    raw_cells = F.regexp_extract_all(
        F.concat(F.lit(","), "record"), F.lit(f",({_CELL_PATTERN})")
    )
    return records.withColumn("cells", F.transform(raw_cells, _unquote))


def extract_first_cell(record: Column) -> Column:
    """Extract the first cell of a record without parsing the rest."""
    return _unquote(F.regexp_extract(record, rf"\A{_CELL_PATTERN}", 0))


def detect_structure_error(record_cells: Column, header: Column) -> Column:
    """Return the first of ``header``, ``wrong_width`` or ``empty_id`` that applies, else null."""
    return (
        F.when(record_cells == header, "header")
        .when(F.size(record_cells) != F.size(header), "wrong_width")
        .when(F.get(record_cells, 0) == "", "empty_id")
    )


def get_header_cells(schema: StructType) -> Column:
    """Return the expected header for ``schema`` as an array column."""
    return F.split(F.lit(",".join(schema.names)), ",")


def decode_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Replace ``cells`` with typed columns and a ``problem`` column that is null for valid records.

    ``problem`` is either a structural error or ``bad_<column>`` for the first cell that fails to
    parse as its declared type. The raw ``record`` text is retained only where ``problem`` is set.
    """
    text_cols = {name: f"{name}_text" for name in schema.names}
    text_df = records.selectExpr(
        "*",
        *(
            f"nullif(get(cells, {i}), '') AS {text_col}"
            for i, text_col in enumerate(text_cols.values())
        ),
    )
    typed_df = text_df.withColumns(
        {f.name: _decode_cell(F.col(text_cols[f.name]), f) for f in schema}
    )
    parse_error_cases = " ".join(
        f"WHEN `{name}` IS NULL AND {text_col} IS NOT NULL THEN 'bad_{name}'"
        for name, text_col in text_cols.items()
    )
    error_code = F.coalesce(
        detect_structure_error(F.col("cells"), get_header_cells(schema)),
        F.expr(f"CASE {parse_error_cases} END"),
    )
    validated_df = typed_df.withColumn("problem", error_code).drop(
        "cells", *text_cols.values()
    )
    return validated_df.withColumn(
        "record", F.expr("if(problem IS NULL, NULL, record)")
    )


def load_records(crawl_files: DataFrame, kind: str) -> DataFrame:
    """Split and decode all crawl files of the given ``kind``."""
    records = split_records(crawl_files.filter(F.col("kind") == kind))
    return decode_records(records.drop("kind"), RECORD_SCHEMAS[kind])


def get_valid_records(decoded_df: DataFrame) -> DataFrame:
    """Return the successfully decoded records as typed rows."""
    return decoded_df.filter("problem IS NULL").drop("problem", "record")


def get_invalid_records(decoded_df: DataFrame) -> DataFrame:
    """Return the records to quarantine, with their file, position, error code and raw text."""
    return decoded_df.filter("problem != 'header'").select(
        "file_id", "position", "problem", "record"
    )


def _unquote(cell: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(cell, r'\A"|"\z', ""), F.lit('""'), F.lit('"')
    )
    return F.when(cell.startswith('"'), unquoted).otherwise(cell)


def _decode_cell(text: Column, field: StructField) -> Column:
    if field.name in _COUNT_COLUMNS:
        return cells.decode_count(text)
    if field.dataType in (INT, LONG):
        return cells.decode_integer(text, field.dataType)
    if field.dataType == DOUBLE:
        return cells.decode_double(text)
    if field.dataType == BOOLEAN:
        return cells.decode_flag(text)
    if field.dataType == STRING_ARRAY:
        return cells.decode_list(text)
    if field.dataType == DateType():
        return text.try_cast("date")
    return text
