"""Test column expressions against Python reference implementations and known values."""

import random
import string
import sys
from datetime import date

import pytest
from pyspark.sql import functions as F

from cratemill.functions import cells
from cratemill.functions.dates import parse_release_date
from cratemill.functions.keys import id_to_uuid, null_safe_hash_key, name_to_uuid
from cratemill.functions.text import fold_case
from cratemill.schemas import INT
from cratemill.sources.literals import create_small_dataframe
from tests.awkward import genre_key, key_of
from tests.support import settings, collect_tuples


def evaluate_expression(spark, expression, texts):
    return dict(
        collect_tuples(
            create_small_dataframe(spark, "text string", zip(texts)).select(
                "text", expression
            )
        )
    )


def test_id_to_uuid_matches_python_reference(spark):
    rng = random.Random(0)
    ids = [
        "".join(rng.choices(string.ascii_letters + string.digits + "-_", k=22))
        for _ in range(500)
    ]
    assert evaluate_expression(spark, id_to_uuid("text"), ids) == {
        source_id: key_of(source_id) for source_id in ids
    }


def test_id_to_uuid_ignores_padding_bits_and_returns_null_for_malformed_ids(spark):
    expected = {
        "0123456789abcdefghijkA": "d35db7e3-9ebb-f3d6-9b71-d79f8218a390",
        "0123456789abcdefghijkP": "d35db7e3-9ebb-f3d6-9b71-d79f8218a390",
        "0123456789abcdefghijkQ": "d35db7e3-9ebb-f3d6-9b71-d79f8218a391",
        "0123456789abcdefghijkA\n": None,
        "0123456789abcdefghijk+": None,
        "0123456789abcdefghijké": None,
        "short": None,
        None: None,
    }
    assert evaluate_expression(spark, id_to_uuid("text"), expected) == expected


def test_name_to_uuid_hashes_name_without_normalization(spark):
    names = ["rock", "Rock", "rock ", "", "café", "cafe\u0301"]
    keys = evaluate_expression(spark, name_to_uuid("text"), names)
    assert keys == {name: genre_key(name) for name in names}
    assert keys["rock"] == "9a1f3094-3126-9740-75db-d4d13c8018ac"


def test_hash_key_distinguishes_null_from_empty_and_respects_array_order(spark):
    names = [None, "", "null", "a"]
    arrays = [
        None,
        [],
        [None],
        [""],
        ["null"],
        ["a", "b"],
        ["b", "a"],
        ["a,b"],
        ['a","b'],
    ]
    rows = [(name, entries) for name in names for entries in arrays]
    df = create_small_dataframe(spark, "name string, entries array<string>", rows * 2)
    assert df.select(
        null_safe_hash_key("name", "entries")
    ).dropna().distinct().count() == len(rows)


def test_fold_case_matches_python_casefold_for_every_character(spark):
    all_chars = "".join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    )
    texts = [all_chars[start : start + 64] for start in range(0, len(all_chars), 64)]
    texts += ["Straße", "STRASSE", "İstanbul", "ı", "ΟΔΟΣ", "Plain ASCII", ""]
    assert evaluate_expression(spark, fold_case(F.col("text")), texts) == {
        text: text.casefold() for text in texts
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("decode", "accepted", "rejected"),
    [
        (
            parse_release_date,
            {
                "1999": date(1999, 1, 1),
                "1999-07": date(1999, 7, 1),
                "1677-09-22": date(1677, 9, 22),
                "2262-04-11": date(2262, 4, 11),
            },
            ["1677", "2262-04-12", "0000", "2001-02-30", "2001-00"]
            + ["1999-7", "1999 ", "1999\n", ""],
        ),
        (
            lambda cell: cells.decode_integer(cell, INT),
            {"0": 0, "-7": -7, "007": 7},
            ["1.0", "1e3", " 1", "+1", "n/a", "2147483648", "١"],
        ),
        (
            cells.decode_count,
            {
                "1000.0": 1000,
                "999.9": 999,
                "-1.9": -1,
                "1.5e3": 1500,
                str(2**62 + 1): 2**62 + 1,
            },
            ["n/a", "1e30", "1,000", "NaN", "1 "],
        ),
        (
            cells.decode_double,
            {"0": 0.0, "-6.5": -6.5, "8.31e-05": 8.31e-05, ".5": 0.5, "1E2": 100.0},
            ["NaN", "Infinity", "1e999", "1d", "0x1p3", " 1"],
        ),
        (cells.decode_flag, {"1": True, "0": False}, ["true", "2", "01"]),
        (
            cells.decode_list,
            {
                "[]": [],
                '["a",null,"a"]': ["a", None, "a"],
                "['a', \"children's\"]": ["a", "children's"],
                r'["é\"\\"]': ['é"\\'],
                '["",",","]"]': ["", ",", "]"],
                '["a", "b"]': ["a", "b"],
            },
            [
                '["a"',
                "[1]",
                '[["a"]]',
                '["a"] x',
                '["a",]',
                '"a"',
                "null",
                "[None]",
                '["\t"]',
            ],
        ),
    ],
    ids=["date", "integer", "count", "double", "flag", "list"],
)
def test_parses_strictly_and_returns_null_for_invalid_input(
    spark, decode, accepted, rejected, ansi
):
    expected = {**accepted, **dict.fromkeys([*rejected, None])}
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate_expression(spark, decode(F.col("text")), expected) == expected
