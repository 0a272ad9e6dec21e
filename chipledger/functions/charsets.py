"""Simulate lossy conversion of text to a narrower character set.

Spark's `encode` fails on unencodable characters and supports only a few charsets. Here a charset
is a regex character class of its code points, so one pattern simulates encoding and decoding.
"""

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F

# The maximum code point of each Unicode charset, keyed by the name databases use for it.
_MAX_CODE_POINTS = {"utf8mb3": 0xFFFF, "utf8mb4": 0x10FFFF}


def _charset_char_class(charset: str) -> str:
    """Return the body of a regex character class for a Unicode or single-byte charset."""
    if max_code_point := _MAX_CODE_POINTS.get(charset.lower()):
        return f"\\x{{0}}-\\x{{{max_code_point:X}}}"
    try:
        "".encode(charset)
    except LookupError as exc:
        raise ValueError(f"there is no character set {charset}") from exc
    decoder = codecs.getincrementaldecoder(charset)
    characters = [decoder("replace").decode(bytes([byte])) for byte in range(256)]
    if "" in characters:
        raise ValueError(
            f"{charset} is neither a one-byte set nor {' or '.join(_MAX_CODE_POINTS)}"
        )
    encodable = {ord(character) for character in characters} - {0xFFFD}
    starts, ends = (
        sorted(cp for cp in encodable if cp + step not in encodable) for step in (-1, 1)
    )
    return "".join(
        f"\\x{{{start:X}}}-\\x{{{end:X}}}" for start, end in zip(starts, ends)
    )


def round_trip_charset(column: str, charset: str) -> Column:
    """Simulate a round trip through `charset`, replacing each unencodable code point with `?`."""
    return F.regexp_replace(column, f"[^{_charset_char_class(charset)}]", "?")


def count_unencodable_chars(column: str, charset: str) -> Column:
    """Count the code points that `round_trip_charset` replaces. An existing `?` is not counted."""
    return F.regexp_count(column, F.lit(f"[^{_charset_char_class(charset)}]"))
