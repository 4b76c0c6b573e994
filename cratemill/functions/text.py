"""Case-insensitive name matching."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# All cased letters are in the first two Unicode planes.
_CASED_CODE_POINTS = range(0x20000)


@cache
def _build_case_fold_maps() -> tuple[dict[str, str], dict[str, str]]:
    """Build the single-character and multi-character case folding maps."""
    single, multi = {}, {}
    for char in map(chr, _CASED_CODE_POINTS):
        folded = char.casefold()
        if folded != char:
            (single if len(folded) == 1 else multi)[char] = folded
    return single, multi


def fold_case(text: Column) -> Column:
    """Apply full Unicode case folding, under which ``Straße`` and ``STRASSE`` are equal.

    Neither ``lower`` nor Spark's case-insensitive collations do this. The result matches
    ``str.casefold`` but needs no Python worker: one ``translate`` covers most characters, and only
    names containing one of the few characters that expand take the slower ``replace`` path.
    """
    single, multi = _build_case_fold_maps()
    folded = F.translate(text, "".join(single), "".join(single.values()))
    multi_pattern = f"[^\\p{{ASCII}}](?<=[{''.join(multi)}])"
    entries = ", ".join(f"'{char}', '{expansion}'" for char, expansion in multi.items())
    expansion_map = F.expr(f"map({entries})")
    expanded = F.aggregate(
        F.array_distinct(F.regexp_extract_all(text, F.lit(multi_pattern), 0)),
        folded,
        lambda acc, char: F.replace(acc, char, expansion_map[char]),
    )
    return F.when(text.rlike(multi_pattern), expanded).otherwise(folded)
