"""Jobs over a folder of stored text tables, one function of ``(spark, folder)`` each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import chat, decontamination, html_text, pieces, quality, repeats, secret_scan, simhash, toxicity, vectors


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> Column:
    """A fixed third of the documents whose labels no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, one row for each pair, with the item's covered share."""
    found = decontamination.benchmark_leaks(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score; the model learns from labelled documents that are not held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, _table(spark, folder, "labels").where(~held_out()))
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's piece numbers, for the tokenizer in the folder that TOKENIZER_DIR names, and whether they decode to the text."""
    model = pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    coded = pieces.decode(pieces.encode(_table(spark, folder, "documents").select("doc_id", "text"), model), model)
    same = F.coalesce("text", F.lit("")).eqNullSafe(F.col("decoded"))
    return coded.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), same.alias("restored"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every key-like string in the documents, by place and length, and whether the forest takes it for a secret."""
    forest = secret_scan.fit(secret_scan.starter_findings())
    found = secret_scan.scan(_table(spark, folder, "documents").select("doc_id", "text"), forest)
    return found.select("doc_id", F.inline("candidates")).withColumn("secret", F.col("score") >= 0.5)


def simhash_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint (three-word shingles) and its group of near copies (3 bits)."""
    found = simhash.near_copies(_table(spark, folder, "documents"), words=3, radius=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's number of near vectors under its label, its group, and whether it stands for the group."""
    found = vectors.near_vectors(_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once all 200-byte strings that occur elsewhere too are cut out, as sizes and a digest."""
    found = repeats.without_repeats(_table(spark, folder, "documents").select("doc_id", "text"), length=200)
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return found.select("doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    return html_text.extract(_table(spark, folder, "pages").select("page_id", "html")).select("page_id", "text")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score and whether to keep it; held-out documents' labels are not learned from."""
    scored = quality.judged(_table(spark, folder, "documents"), _table(spark, folder, "labels").where(~held_out()))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).alias("keep"))


def chat_digests(records: DataFrame) -> DataFrame:
    """Sizes and digests of formatted chats ``(conv_id, record)``, taken from what the training text and its loss mask hold."""
    parts = chat.canonical_turns(records).select("conv_id", chat.segments(F.col("turns")).alias("parts"))
    read = parts.select("conv_id", "parts", chat.whole_text(F.col("parts")).alias("formatted"))
    read = read.withColumn("turns", chat.turns_of(F.col("formatted")))
    learned = F.array_join(F.transform(F.filter("parts", lambda p: p.loss), lambda p: chat.unescaped(p.text)), "")
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                       F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
