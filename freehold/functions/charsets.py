"""Decode binary content in the two character sets used by source systems.

Spark only decodes windows-1252 under a legacy setting. It differs from Latin-1 only at bytes
0x80 to 0x9F, so content is decoded as Latin-1 and those characters are then translated.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    decode,
    make_valid_utf8,
    translate,
    try_validate_utf8,
    when,
)

UTF_8 = "utf-8"
WINDOWS_1252 = "windows-1252"
CHARSETS = (UTF_8, WINDOWS_1252)

_DIFFERING_BYTES = bytes(range(0x80, 0xA0))
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}"


def decode_leniently(content: Column, charset: str) -> Column:
    """Decode ``content``, substituting the replacement character for bytes that are invalid in ``charset``."""
    if charset.lower() == UTF_8:
        return make_valid_utf8(content.cast("string"))
    if charset.lower() == WINDOWS_1252:
        return translate(
            decode(content, "ISO-8859-1"),
            _DIFFERING_BYTES.decode("latin-1"),
            _DIFFERING_BYTES.decode(WINDOWS_1252, errors="replace"),
        )
    raise ValueError(
        f"Unknown character set {charset!r}; use one of {', '.join(CHARSETS)}."
    )


def decode_strictly(content: Column, charset: Column) -> Column:
    """Decode each row using its lowercase ``charset``. Return null for an unknown charset or invalid bytes."""
    cp1252_text = decode_leniently(content, WINDOWS_1252)
    return when(charset == UTF_8, try_validate_utf8(content.cast("string"))).when(
        (charset == WINDOWS_1252) & ~cp1252_text.contains(_REPLACEMENT), cp1252_text
    )
