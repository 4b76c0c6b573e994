"""Jobs that build the input tables for all other jobs from crawl output or database CSV files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cratemill.operators.audits import (
    compute_control_totals,
    count_table_rows,
    union_reports,
)
from cratemill.operators.dedup import arrival_order
from cratemill.operators.flatten import (
    identified_rows,
    parse_nested_artists,
    parse_nested_rows,
)
from cratemill.operators.ranking import with_global_row_number
from cratemill.schemas import CATALOG_SCHEMAS, RECORD_SCHEMAS, TABLE_SCHEMAS
from cratemill.sources import csv_files, files
from cratemill.sources.responses import get_malformed_responses
from cratemill.sources.scratch import materialize
from cratemill.sources.tables import InputError
from cratemill.sources.workspace import Workspace, map_concurrently, run_concurrently


def import_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten landed responses into the four ``raw_<kind>`` tables and return the row ids.

    The new ``seq`` numbers rows by response order, then by position within each response.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    responses = workspace.read("responses")
    artist_responses, other_responses = run_concurrently(
        spark,
        lambda: materialize(parse_nested_artists(responses)),
        lambda: materialize(parse_nested_rows(responses)),
    )
    workspace.write(
        "quarantine/responses",
        get_malformed_responses(artist_responses).union(
            get_malformed_responses(other_responses)
        ),
    )
    return _write_raw_tables(
        workspace,
        lambda kind: identified_rows(
            artist_responses if kind == "artists" else other_responses, kind
        ),
    )


def import_crawl_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import a crawl's CSV files into the four ``raw_<kind>`` tables and return the row ids.

    ``data_dir`` contains ``<kind>.csv`` for each kind, as a file or a directory of files. ``seq``
    numbers records by file path, then by position within each file. ``fetched_at`` is the file's
    timestamp.
    """
    workspace = Workspace(spark, data_dir, out_dir)

    def read_records(kind: str) -> DataFrame:
        return _read_csv(workspace, kind, RECORD_SCHEMAS[kind]).withColumnRenamed(
            "written_at", "fetched_at"
        )

    return _write_raw_tables(workspace, read_records)


def import_catalog_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import the eight catalog ``<name>.csv`` files into ``db_<name>`` and return row counts."""
    return count_table_rows(_load_catalog(Workspace(spark, data_dir, out_dir)))


def load_catalog_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Import the catalog like ``import_catalog_csv`` and return control totals for every column.

    Records that do not match their table's schema are quarantined. With ``strict``, they fail the
    job before any catalog table is written.
    """
    return compute_control_totals(
        _load_catalog(Workspace(spark, data_dir, out_dir), strict)
    )


def _load_catalog(workspace: Workspace, strict: bool = False) -> dict[str, DataFrame]:
    valid_dfs = map_concurrently(
        workspace.spark,
        CATALOG_SCHEMAS,
        lambda name: _read_csv(workspace, name, CATALOG_SCHEMAS[name], strict),
    )
    tables = {
        f"db_{name}": valid_dfs[name].select(*schema.names)
        for name, schema in CATALOG_SCHEMAS.items()
    }
    return dict(zip(CATALOG_SCHEMAS, workspace.write_all(tables)))


def _read_csv(
    workspace: Workspace, name: str, schema: StructType, strict: bool = False
) -> DataFrame:
    path = files.join_path(workspace.data_dir, f"{name}.csv")
    parsed_df = materialize(csv_files.read_csv_files(workspace.spark, path, schema))
    invalid_df = workspace.write(
        f"quarantine/{name}_records", csv_files.get_invalid_records(parsed_df)
    )
    for invalid_row in invalid_df.take(1) if strict else []:
        raise InputError(
            f"{path} has a record with {invalid_row.problem}: {invalid_row.record!r}"
        )
    return csv_files.get_valid_records(parsed_df)


def _write_raw_tables(
    workspace: Workspace, load_rows: Callable[[str], DataFrame]
) -> DataFrame:
    def write_raw_table(kind: str) -> DataFrame:
        df = load_rows(kind)
        numbered_df = with_global_row_number(df, arrival_order(df), "seq")
        written_df = workspace.write(
            f"raw_{kind}", numbered_df.select(*TABLE_SCHEMAS[f"raw_{kind}"].names)
        )
        return written_df.selectExpr(f"'{kind}' AS kind", "seq", "id")

    return union_reports(
        map_concurrently(workspace.spark, RECORD_SCHEMAS, write_raw_table).values()
    )
