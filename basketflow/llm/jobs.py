"""Jobs that apply the corpus operators to the stored tables of a data folder."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.byte_bpe import decode_ids, encode_texts, read_ranks
from basketflow.llm.contamination import mark_contaminated
from basketflow.llm.conversations import conversation_digests, plan_repairs, repaired_turns
from basketflow.llm.html_text import extract_text
from basketflow.llm.language import identify_language, language_profiles
from basketflow.llm.licenses import known_licenses, scan_licenses
from basketflow.llm.near_duplicates import near_duplicates
from basketflow.llm.near_vectors import near_vectors
from basketflow.llm.packing import pack
from basketflow.llm.quality import fit_quality, score_quality
from basketflow.llm.tokens import count_tokens, read_vocabulary
from basketflow.llm.toxicity import fit_toxicity, score_toxicity


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's near-duplicate component, by 3-word shingles at a similarity of 0.85."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicates(docs, shingle_words=3, percent=85)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte and token counts of each document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return count_tokens(docs, byte_bpe_vocabulary(tokenizer_dir))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into training sequences of 1,024 ids, one row per piece."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack(docs, byte_bpe_vocabulary(tokenizer_dir), with_ids=False).drop("ids")


def byte_bpe_vocabulary(tokenizer_dir: str | None = None) -> str:
    """The byte-level BPE vocabulary in ``tokenizer_dir``, by default the folder TOKENIZER_DIR names."""
    return read_vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages of ten words, and in whose."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    marked = mark_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    ids = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "hit_spans",
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's links and component at a cosine of 0.95."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, from profiles learned on two thirds of the documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", held_out(3, 1))
    found = identify_language(docs.drop("lang"), language_profiles(docs.where("not held_out")))
    return found.drop("text")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept out of the learning; one without an id is."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(True))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity, learned from the labels of three quarters of the documents."""
    return _scored(spark, data_dir, held_out(4, 2), fit_toxicity, score_toxicity)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality, learned from the labels of four fifths of the documents."""
    return _scored(spark, data_dir, held_out(5, 0), fit_quality, score_quality)


def _scored(spark: SparkSession, data_dir: str, unseen: Column, fit: Callable, score: Callable) -> DataFrame:
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit(docs.where(~unseen), labels.where(~unseen))
    return score(docs.select("doc_id", "text", unseen.alias("held_out")), model).drop("text")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence that each document is, and those whose notices it holds."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"), known_licenses(spark))


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """Each conversation's faults, its cheapest repair, and the SHA-256 of the repaired conversation."""
    plans = plan_repairs(turns)
    digests = conversation_digests(repaired_turns(turns, plans)).withColumnRenamed("conv_id", "repaired")
    return (
        plans.join(digests, F.col("conv_id").eqNullSafe(F.col("repaired")), "left")
        .withColumn("repaired_sha256", F.coalesce("sha256", F.sha2(F.lit(""), 256)))
        .drop("repaired", "sha256")
    )


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Each document's ids under the vocabulary for many languages, and what they decode to, as SHA-256."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return decode_ids(encode_texts(docs, ranks), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
