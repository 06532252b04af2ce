"""Reading text in encodings that Spark refuses, such as windows-1252.

A single-byte encoding is read as ISO-8859-1, which keeps every byte, and the few characters in
which the two differ are translated afterwards. The session's settings stay as they are.
"""

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F


class TextEncoding:
    """Decoder for UTF-8 or a single-byte extension of ASCII."""

    def __init__(self, name: str) -> None:
        self._is_utf_8 = codecs.lookup(name).name == "utf-8"
        self._corrections = {} if self._is_utf_8 else _differences_from_latin_1(name)

    def decode(self, data: Column) -> Column:
        """Decode a binary column to strings. For UTF-8, invalid byte sequences are replaced."""
        if self._is_utf_8:
            return F.make_valid_utf8(data.cast("string"))
        source_chars = "".join(self._corrections)
        target_chars = "".join(self._corrections.values())
        raw_text = data.cast("string")
        is_ascii = F.is_valid_utf8(raw_text) & (F.length(raw_text) == F.length(data))
        translated = F.translate(
            F.decode(data, "iso-8859-1"), source_chars, target_chars
        )
        return F.when(is_ascii, raw_text).otherwise(translated)


def _differences_from_latin_1(encoding: str) -> dict[str, str]:
    """Map ISO-8859-1 characters to those of `encoding` for bytes that decode differently.

    Unassigned bytes keep their ISO-8859-1 value.
    """
    differences = {}
    for byte in range(256):
        character = codecs.getincrementaldecoder(encoding)("replace").decode(
            bytes([byte])
        )
        if len(character) != 1 or (byte < 128 and character != chr(byte)):
            raise ValueError(
                f"{encoding} is neither UTF-8 nor a single-byte extension of ASCII."
            )
        if character not in (chr(byte), "\N{REPLACEMENT CHARACTER}"):
            differences[chr(byte)] = character
    return differences
