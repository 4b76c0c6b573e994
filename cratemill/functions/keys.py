"""Keys derived from source ids, genre names and matching rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A source id is 22 characters of URL-safe base64. Unlike "$", "\z" rejects a trailing newline.
SOURCE_ID_PATTERN = r"\A[A-Za-z0-9_-]{22}\z"

_UUID_PATTERN = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
_UUID_BYTES = 16


def is_source_id(column: str) -> Column:
    """Check whether a column holds a well-formed source id; false for null."""
    return F.expr(f"{column} IS NOT NULL AND {column} RLIKE r'{SOURCE_ID_PATTERN}'")


def id_to_uuid(column: str) -> Column:
    """Decode a source id and format its 16 bytes as a UUID; null if the id is null or malformed.

    The 22 characters encode four more bits than a UUID holds, so up to sixteen ids that differ only
    in their last character map to the same key.
    """
    decoded = f"unbase64(replace(replace({column}, '-', '+'), '_', '/'))"
    return F.when(is_source_id(column), _format_uuid(decoded))


def name_to_uuid(column: str) -> Column:
    """Format the MD5 of a name's UTF-8 bytes as a UUID, without setting version bits."""
    return _hyphenate_uuid(f"md5({column})")


def null_safe_hash_key(*columns: Column | str) -> Column:
    """Hash the named ``columns`` into a key that matches exactly when they are null-safe equal.

    The key is never null and always 32 bytes long, so it is cheap to group, sort and join on.
    """
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))


def pack_keys(df: DataFrame, *key_columns: str) -> DataFrame:
    """Encode string keys as binary, preserving equality and nulls.

    Shuffle compression cannot shrink a 36-character UUID, so it is encoded as its 16 bytes. Any
    other string is padded to more than 16 bytes. Sort order is not necessarily preserved.
    """
    padding = f"X'{'00' * (_UUID_BYTES + 1)}'"
    packed = {
        name: F.expr(
            f"if({name} RLIKE r'{_UUID_PATTERN}', unhex(replace({name}, '-', '')),"
            f" concat({padding}, binary({name})))"
        )
        for name in key_columns
    }
    return df.withColumns(packed)


def unpack_keys(df: DataFrame, *key_columns: str) -> DataFrame:
    """Decode the binary keys produced by ``pack_keys`` back to strings."""
    unpacked = {
        name: F.when(F.length(name) == _UUID_BYTES, _format_uuid(name)).otherwise(
            F.expr(f"string(substring({name}, {_UUID_BYTES + 2}))")
        )
        for name in key_columns
    }
    return df.withColumns(unpacked)


def _format_uuid(binary_expr: str) -> Column:
    hex_expr = f"hex({binary_expr})"
    # Six byte-level replaces are faster than ``translate`` and, unlike ``lower``, do not make the
    # JVM load its Unicode tables.
    for letter in "ABCDEF":
        hex_expr = f"replace({hex_expr}, '{letter}', '{letter.lower()}')"
    return _hyphenate_uuid(hex_expr)


def _hyphenate_uuid(hex_expr: str) -> Column:
    """Format 32 hex digits as hyphenated 8-4-4-4-12 groups."""
    hyphenated = f"binary({hex_expr})"
    for position in (9, 14, 19, 24):
        hyphenated = f"overlay({hyphenated}, binary('-'), {position}, 0)"
    return F.expr(f"string({hyphenated})")
