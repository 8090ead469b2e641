"""Removal of lines that many documents repeat."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .names import free_name
from .storage import store

WHITE_SPACE = b" \t\n\x0b\x0c\r"


def _line_key(line: bytes, min_chars: int) -> bytes | None:
    """128-bit hash of the normalised line; None if it is too short to count."""
    line = line.strip(WHITE_SPACE).lower()
    if len(line) < min_chars or len(line) < 4 * min_chars and len(line.decode("utf-8", "replace")) < min_chars:
        return None
    return xxhash.xxh3_128_digest(line)


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Keep a line that at least ``min_docs`` documents hold only in the last of them.

    Texts are split at ``\\n``. Lines are compared without ASCII white space at
    their ends and with A-Z in lower case; those shorter than ``min_chars`` code
    points then always stay. The last document is the one with the largest id.

    Returns ``docs`` with the remaining lines in ``text_col`` and with ``n_lines``
    (before) and ``n_dropped``, which replace columns of these names. A null text
    counts as one empty line and becomes an empty text. Rows that share an id
    count as one document; rows without an id keep all their lines.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def line_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(*batch.columns):
                lines = (text.as_py() or b"").split(b"\n")
                keys = list({_line_key(line, min_chars) for line in lines} - {None})
                yield pa.record_batch([pa.array([doc_id.as_py()] * len(keys), batch.schema.field(0).type),
                                       pa.array(keys, pa.binary())], ["id", "key"])

    id_type = source.schema["id"].dataType.simpleString()
    held = store(source.where("id is not null").mapInArrow(line_keys, f"id {id_type}, key binary").distinct(), "lines")
    repeated = held.groupBy("key").agg(F.count("*").alias("n"), F.max("id").alias("last")).where(F.col("n") >= min_docs)
    dropped = held.join(repeated, "key").where("id < last").groupBy("id").agg(F.collect_list("key").alias("keys"))

    def without_dropped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, losses = [], [], []
            for text, gone_keys in zip(batch.column(text_col), batch.column(keys_col)):
                lines = (text.as_py() or "").split("\n")
                gone = set(gone_keys.as_py() or ())
                kept = [x for x in lines if _line_key(x.encode(), min_chars) not in gone] if gone else lines
                texts.append("\n".join(kept))
                counts.append(len(lines))
                losses.append(len(lines) - len(kept))
            new = {text_col: pa.array(texts, pa.string()), "n_lines": pa.array(counts, pa.int64()),
                   "n_dropped": pa.array(losses, pa.int64())}
            yield pa.record_batch([new[c] if c in new else batch.column(c) for c in columns], columns)

    rest = docs.drop("n_lines", "n_dropped")
    result = rest.withColumns({"n_lines": F.lit(0).cast("bigint"), "n_dropped": F.lit(0).cast("bigint")})
    columns = result.columns
    loser, keys_col = free_name(rest, "loser"), free_name(rest, "keys")
    marked = rest.join(dropped.toDF(loser, keys_col), F.col(id_col) == F.col(loser), "left")
    return marked.drop(loser).mapInArrow(without_dropped, result.schema)


def repeated_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What line deduplication leaves of each of the ``documents``, as counts and a hash of its text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return dedup_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
