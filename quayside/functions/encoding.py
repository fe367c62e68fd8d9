"""Text encoding and decoding for single-byte code pages and UTF-8."""

from __future__ import annotations

import codecs
from itertools import groupby

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

WINDOWS_1251 = "windows-1251"
# The only undefined byte in Windows-1251, and the character that undefined bytes decode to.
BAD_BYTE = b"\x98"
REPLACEMENT_CHAR = "\ufffd"

_HIGH_BYTES = bytes(range(0x80, 0x100))


def enable_java_charsets(spark: SparkSession) -> None:
    """Enable all JVM charsets for the session; Spark 4 accepts only a few by default."""
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")


def decode_latin1(data: Column) -> Column:
    """Decode bytes as U+0000 to U+00FF so that string functions can search them."""
    return F.decode(data, "ISO-8859-1")


def decode_text(data: Column, encoding: str = WINDOWS_1251) -> Column:
    """Decode bytes, replacing invalid ones with U+FFFD. Requires :func:`enable_java_charsets`."""
    if codecs.lookup(encoding).name == "utf-8":
        return F.make_valid_utf8(data.cast("string"))
    characters = _HIGH_BYTES.decode(encoding, "replace")
    if len(characters) != len(_HIGH_BYTES):
        raise ValueError(f"{encoding} is neither UTF-8 nor a single-byte code page")

    # The JVM decoder raises on undefined bytes. Files that contain one fall back to per-character
    # translation, which is ten times slower.
    translated = F.translate(
        decode_latin1(data), _HIGH_BYTES.decode("latin-1"), characters
    )
    text = F.decode(data, encoding)
    for byte, character in zip(_HIGH_BYTES, characters):
        if character == REPLACEMENT_CHAR:
            text = F.when(F.contains(data, F.lit(bytes([byte]))), translated).otherwise(
                text
            )
    return text


def encode_text(text: Column) -> Column:
    """Encode text as Windows-1251, restoring the exact bytes that :func:`decode_text` decoded."""
    characters = _HIGH_BYTES.decode(WINDOWS_1251, "replace")
    translated = F.encode(
        F.translate(text, characters, _HIGH_BYTES.decode("latin-1")), "ISO-8859-1"
    )
    return F.when(text.contains(REPLACEMENT_CHAR), translated).otherwise(
        F.encode(text, WINDOWS_1251)
    )


def code_page_characters(encoding: str = WINDOWS_1251) -> str:
    """Return all characters defined in a single-byte code page."""
    return bytes(range(0x100)).decode(encoding, "ignore")


def unencodable_pattern(encoding: str = WINDOWS_1251) -> str:
    """Return a regex matching one code point that a single-byte code page cannot encode."""
    # Large character classes are slow, so first exclude the two ranges that cover most text.
    ranges = sorted(
        _code_point_ranges(code_page_characters(encoding)), key=len, reverse=True
    )
    range_patterns = [
        rf"\u{ord(chars[0]):04x}-\u{ord(chars[-1]):04x}" for chars in ranges
    ]
    return f"[^{''.join(range_patterns[:2])}](?<![{''.join(range_patterns)}])"


def _code_point_ranges(characters: str) -> list[str]:
    """Group characters into ranges of consecutive code points."""
    groups = groupby(enumerate(sorted(characters)), lambda pair: ord(pair[1]) - pair[0])
    return ["".join(character for _, character in group) for _, group in groups]


def fold_case(text: Column) -> Column:
    """Lowercase the Latin and Cyrillic letters of Windows-1251, regardless of the JVM locale."""
    uppercase = "".join(filter(str.isupper, code_page_characters()))
    return F.translate(text, uppercase, uppercase.lower())
