"""Words of raw texts: runs of anything but ASCII white space."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space between words, as a Java regular expression and as characters.
GAP = r"[\x20\x09-\x0D]+"
GAP_CHARS = " \t\n\x0b\x0c\r"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def fold_ascii(text: Column) -> Column:
    """The text with A-Z, and no other letters, in lower case. lower() is many
    times faster than translate() and does the same unless the text holds other
    characters that have a lower case."""
    others = r"[\x{80}-\x{10FFFF}&&[\p{Lu}\p{Lt}\p{Nl}\p{So}]]"
    return F.when(text.rlike(others), F.translate(text, UPPER, LOWER)).otherwise(F.lower(text))


def folded_words(text: str | None) -> list[bytes]:
    """UTF-8 words of a text with A-Z in lower case. bytes.split() and
    bytes.lower() know ASCII only, which is just what is wanted here."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
