"""Turn raw documents into packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, what the step before
it kept, and the folder with the other tables, and all but the last return the
columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm.contamination import find_contamination
from shoplytics.llm.lines import dedup_lines
from shoplytics.llm.packing import pack_documents
from shoplytics.llm.simhash import near_duplicates
from shoplytics.llm.storage import discard, store_once
from shoplytics.llm.toxicity import TOXIC_SCORE, fit_toxicity, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the labelled ones teach to be toxic."""
    model = fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_toxicity(docs, model).where(F.col("toxicity") < TOXIC_SCORE).drop("toxicity")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines that many documents repeat out of all but one, and count the characters anew."""
    return dedup_lines(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Rows that repeat an id are one document. Documents without an id all stay.
    """
    kept = near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    return (docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
            .union(docs.where("doc_id is null")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold an item of the benchmark, whatever their id."""
    keyed = docs.withColumn("text_key", F.md5("text"))
    found = find_contamination(keyed, spark.read.parquet(f"{data_dir}/benchmark.parquet"), id_col="text_key")
    return keyed.join(found.select("text_key").distinct(), "text_key", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document its place in sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder, each result written before the next begins."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    before = None
    for name, stage in STAGES:
        docs = store_once(stage(spark, docs, data_dir), f"corpus-{name}")
        if before is not None:
            discard(before)
        before = docs
    return docs
