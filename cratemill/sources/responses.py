"""Parse and validate the JSON bodies of raw API responses.

A response is *usable* if its status is 200 and its body is exactly one complete JSON object. A
status-200 response with any other body is *malformed*, even if a prefix of it can be parsed.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from cratemill.schemas import BOOLEAN, TABLE_SCHEMAS, STRING, build_struct
from cratemill.sources.sizes import repartition_small_input

HTTP_OK = 200
HTTP_RATE_LIMITED = 429

# Chosen so that it does not collide with any field in a real response.
_SENTINEL_FIELD = "cratemill_end_of_body"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def parse_bodies(responses: DataFrame, schemas: Mapping[str, StructType]) -> DataFrame:
    """Parse the status-200 responses for the endpoints in ``schemas``, each with its own schema.

    Adds a ``usable`` flag and one ``<endpoint>_body`` struct per endpoint, which is null for
    malformed responses and for other endpoints. Only malformed responses retain the raw ``body``.
    """
    endpoint = F.col("endpoint")
    successful_df = responses.filter(
        (F.col("status") == HTTP_OK) & endpoint.isin(*schemas)
    )
    envelopes = [
        F.when(endpoint == name, _parse_with_sentinel(schema)).alias(f"{name}_body")
        for name, schema in schemas.items()
    ]
    parsed_df = _evaluate_once(repartition_small_input(successful_df, "seq"), envelopes)
    validity_checks = {
        f"{name}_body": _is_well_formed_sql(f"{name}_body") for name in schemas
    }
    validated_df = _with_usable_flag(parsed_df, " OR ".join(validity_checks.values()))
    bodies = {
        name: F.col(name)["entries"][0].dropFields(_SENTINEL_FIELD)
        for name in validity_checks
    }
    return validated_df.withColumns(
        {
            name: F.when(F.expr(validity_checks[name]), bodies[name])
            for name in validity_checks
        }
    )


def check_bodies(responses: DataFrame) -> DataFrame:
    """Add a ``usable`` flag to all responses, validating JSON syntax without extracting fields.

    Only malformed responses retain the raw ``body``.
    """
    envelope = F.when(
        F.col("status") == HTTP_OK, _parse_with_sentinel(build_struct())
    ).alias("envelope")
    parsed_df = _evaluate_once(repartition_small_input(responses, "seq"), [envelope])
    return _with_usable_flag(parsed_df, _is_well_formed_sql("envelope")).drop(
        "envelope"
    )


def get_malformed_responses(validated_df: DataFrame) -> DataFrame:
    """Return the parsed or checked responses to quarantine, in their original raw form."""
    return validated_df.filter(f"status = {HTTP_OK} AND NOT usable").select(
        *TABLE_SCHEMAS["responses"].names
    )


def _parse_with_sentinel(schema: StructType) -> Column:
    """Parse the body as the first element of a JSON array whose second element is a sentinel.

    ``from_json`` stops at the end of the first value. If the record is not corrupt and the sentinel
    is the second and last element, the body is exactly one complete value with no trailing content.
    """
    wrapped_json = F.concat(
        F.lit('{"entries":['), "body", F.lit(f',{{"{_SENTINEL_FIELD}":true}}]}}')
    )
    entries_type = ArrayType(build_struct(schema, **{_SENTINEL_FIELD: BOOLEAN}))
    return F.from_json(
        wrapped_json,
        build_struct(entries=entries_type, damage=STRING),
        _STRICT_JSON_OPTIONS,
    )


def _is_well_formed_sql(envelope: str) -> str:
    return (
        f"({envelope}.damage IS NULL AND get({envelope}.entries, 0) IS NOT NULL"
        f" AND {envelope}.entries.{_SENTINEL_FIELD} <=> array(NULL, true))"
    )


def _with_usable_flag(parsed_df: DataFrame, condition: str) -> DataFrame:
    return parsed_df.withColumn("usable", F.expr(condition)).withColumn(
        "body", F.expr(f"if(status = {HTTP_OK} AND NOT usable, body, NULL)")
    )


def _evaluate_once(df: DataFrame, columns: list[Column]) -> DataFrame:
    """Add columns via a single-row generator so that filter pushdown cannot repeat the parsing."""
    return df.select("*", F.inline_outer(F.array(F.struct(*columns))))
