"""Prepares a corpus of documents for training a language model, stage by stage.

Each stage reads what the one before it kept.  Documents that are toxic, that
nearly copy another one or that contain benchmark items go; secrets are
blanked out; what is left is cut into the pieces of a tokenizer.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, pieces, secret_scan, simhash, toxicity
from tidemark.llm.storage import stored

TOXIC = 0.7
MODEL_FILE = "piece_bpe_32k.model"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below ``TOXIC``; the model learns from the labelled ones."""
    model = toxicity.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.score(docs, model, "_score").where(F.col("_score") < TOXIC).drop("_score")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group of SimHash near copies.

    Where that id is stored more than once, one of its rows stays.  Rows
    without an id all stay: nothing could name them.
    """
    groups = stored(simhash.near_copies(docs, words=3, radius=3), "copies")
    copies = groups.where("doc_id != component_id").select("doc_id")
    again = groups.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").select("doc_id")
    once = docs.join(again, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"])
    return docs.join(copies.union(again), "doc_id", "left_anti").select(*docs.columns).union(once)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = decontamination.benchmark_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), into="_leaks")
    return leaks.where(F.size("_leaks") == 0).drop("_leaks")


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark and ``n_chars`` counted anew where that happened."""
    scanned = secret_scan.scan(docs, secret_scan.fit(secret_scan.starter_findings()), "_found")
    changed = F.exists("_found", lambda c: c.score >= 0.5)
    clean = secret_scan.redacted(scanned.withColumn("_changed", changed), found="_found")
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(F.col("_changed"), F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return clean.select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's piece numbers, for the model file in the folder that TOKENIZER_DIR names.

    ``restored`` tells whether decoding the numbers gives the text back.
    """
    model = pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    coded = pieces.decode(pieces.encode(docs.select("doc_id", "text"), model), model)
    return coded.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), F.coalesce("text", F.lit("")).eqNullSafe(F.col("decoded")).alias("restored"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", blank_secrets),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``, each stored before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
