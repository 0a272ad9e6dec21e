"""Text comparison that ignores case, accents and trailing spaces.

Text is stored as entered and compared in *normalized form*. The normalized form is an ordinary
binary string, so unlike a collated column it can be hash-aggregated, written to Parquet and used
for data skipping with file statistics. It has no meaningful order for punctuation or scripts, so
user-facing output is sorted by `collation_key`.
"""

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode block "Combining Diacritical Marks": the accents of Latin, Greek and Cyrillic.
_ACCENTS = "".join(map(chr, range(0x0300, 0x0370)))
# All cased scripts are in the first two Unicode planes.
_CASED_CODE_POINTS = range(0x20000)
_CASED_CATEGORIES = {"Lu", "Ll", "Lt"}


@cache
def _build_fold_mapping() -> tuple[str, str]:
    """Return all uppercase or accented letters and their folded forms as parallel strings."""
    mapping = {}
    for letter in map(chr, _CASED_CODE_POINTS):
        if unicodedata.category(letter) in _CASED_CATEGORIES:
            folded = (
                unicodedata.normalize("NFD", letter.lower())
                .rstrip(_ACCENTS)
                .replace("ς", "σ")
            )
            if len(folded) == 1 and folded != letter:
                mapping[letter] = folded
    return "".join(mapping), "".join(mapping.values())


def _fold_value(value: str) -> str:
    return value.translate(str.maketrans(*_build_fold_mapping(), _ACCENTS))


def _fold_sql(expr: str) -> str:
    """Fold case and accents in SQL, with an ASCII fast path. `translate` drops unmapped accents."""
    letters, folded_letters = _build_fold_mapping()
    return (
        f"CASE WHEN octet_length({expr}) = length({expr}) THEN lower({expr})"
        f" ELSE translate({expr}, '{letters}{_ACCENTS}', '{folded_letters}') END"
    )


def plain_value(value: str) -> str:
    """Lowercase a Python string and strip its accents (composed or not) and trailing spaces."""
    return _fold_value(value).rstrip(" ")


def normalize_sql(expr: str) -> str:
    """Return SQL that normalizes the SQL expression `expr`."""
    return f"rtrim({_fold_sql(expr)})"


def plain(column: str) -> Column:
    """Return the normalized form of a column."""
    return F.expr(normalize_sql(f"`{column}`"))


def matches(column: str, value: str) -> Column:
    """Check whether a column equals `value` after normalization. `value` is always a literal."""
    return (F.col(column) == value) | (plain(column) == plain_value(value))


def starts_with(column: str, prefix: str) -> Column:
    """Check whether a column starts with `prefix` (no wildcards), ignoring case and accents."""
    return F.expr(_fold_sql(f"`{column}`")).startswith(_fold_value(prefix))


def normalized_prefix_range(normalized_column: str, prefix: str) -> Column:
    """Build a range predicate on a normalized column that covers every `starts_with` match."""
    normalized = F.col(normalized_column)
    lower_bound = plain_value(prefix)
    if not (stem := lower_bound.rstrip(chr(sys.maxunicode))):
        return normalized >= lower_bound
    # Skip the surrogate code points D800 to DFFF, which are not valid characters.
    next_char = "\ue000" if stem[-1] == "\ud7ff" else chr(ord(stem[-1]) + 1)
    return (normalized >= lower_bound) & (normalized < stem[:-1] + next_char)


def collation_key(column: str) -> Column:
    """Return a sort key in default Unicode order, ignoring case, accents and trailing spaces."""
    return F.collate(F.rtrim(column), "UNICODE_CI_AI")


def match_choice(column: str, choices: tuple[str, ...]) -> Column:
    """Return the entry of `choices` that matches a column after normalization, or null."""
    lookup = F.map_from_arrays(
        F.lit(list(map(plain_value, choices))), F.lit(list(choices))
    )
    return F.try_element_at(lookup, plain(column))


def initial(column: str) -> Column:
    """Return the first character, uppercased and unaccented, or an empty string for a space."""
    return F.upper(F.expr(normalize_sql(f"left(`{column}`, 1)")))
