"""Text helpers shared by the Arrow-batched operators.

Texts are handled as UTF-8 bytes: ``bytes.split()`` parts words at exactly the ASCII
white space ``\\x20 \\x09-\\x0D`` and ``bytes.lower()`` changes A-Z only, so both agree
with the SQL pattern ``WORD``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = b" \t\n\x0b\x0c\r"


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as bytes; null is empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of a key, as text, leaves this remainder; false for a null key."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == fold, F.lit(False))
