"""Words of many texts at once, each distinct word listed once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def letter_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct lower-cased runs of letters; the number and the text of every occurrence."""
    parts = pc.split_pattern_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\p{L}]+")
    coded = parts.flatten().dictionary_encode()
    distinct, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy().astype(np.int64)
    rows = np.repeat(np.arange(len(parts)), np.diff(parts.offsets.to_numpy()))
    if "" in distinct:  # before or after the letters of a text
        filled = codes != distinct.index("")
        codes, rows = codes[filled], rows[filled]
    return distinct, codes, rows


def held_out(id_col: str) -> Column:
    """Whether a document is kept from training: a third of all, by the checksum of its id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def sample_share(id_col: str, rows: int, most: int) -> Column:
    """A condition that keeps all of ``rows`` rows, or about ``most`` spread by a hash of the id."""
    return F.pmod(F.xxhash64(F.col(id_col)), F.lit(1 << 30)) < int((1 << 30) * min(1.0, most / max(rows, 1)))
