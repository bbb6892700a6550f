"""Turns a raw document table into packed training sequences.

Five stages, each stored before the next one reads it: drop toxic documents, drop documents
without a known language, keep one document of each group of near-duplicates, drop documents
that hold benchmark passages, and pack what is left.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.components import stored
from basketflow.llm.contamination import mark_contaminated
from basketflow.llm.jobs import byte_bpe_vocabulary
from basketflow.llm.language import UNKNOWN, identify_language, language_profiles
from basketflow.llm.near_duplicates import near_duplicates
from basketflow.llm.packing import pack
from basketflow.llm.toxicity import fit_toxicity, score_toxicity
from basketflow.workspace import run_folder

#: Texts that rank their n-grams less like any language's profile than this are in none of them.
LEAST_LANGUAGE_SCORE = 0.15
#: Shared words in a row that make a document contaminated.
PASSAGE_WORDS = 10


def _kept(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], condition: Column) -> DataFrame:
    """The rows of ``docs``, unchanged, whose ids and texts ``judge`` finds to meet the condition.

    Their other columns ride along in one, so that none has the name of a column that ``judge`` adds.
    """
    others = F.struct(F.lit(1).alias("_"), *[F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")])
    found = judge(docs.select("doc_id", "text", others.alias("others"))).where(condition)
    return found.select(*[F.col(c) if c in ("doc_id", "text") else F.col("others").getField(c).alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier fitted on the labelled ones doesn't call toxic.

    NULL and empty texts stay. Repeated rows are judged alike.
    """
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _kept(docs, lambda texts: score_toxicity(texts, model), F.col("predicted") == 0)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the documents themselves are labelled with.

    Drops texts without letters, and those unlike every language's profile.
    """
    profiles = language_profiles(docs)
    known = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return _kept(docs, lambda texts: identify_language(texts, profiles), known)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by 5-word shingles at a similarity of 0.8: that of the smallest doc_id.

    Documents without words stay. Rows with equal doc_id and text are one document.
    """
    found = near_duplicates(docs.select("doc_id", "text")).where("kept").select(F.col("doc_id").alias("id"), "component", "text_key")
    # Several rows of a group can have its smallest doc_id.
    one = found.where("component is not null").groupBy("id", "component").agg(F.min("text_key").alias("text_key"))
    stay = one.select("id", "text_key").unionByName(found.where("component is null").select("id", "text_key"))
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))
    kept = keyed.join(stay, keyed.doc_id.eqNullSafe(stay.id) & (keyed._text_key == stay.text_key), "left_semi")
    return kept.dropDuplicates(["doc_id", "_text_key"]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of ten words from the benchmark.

    Items of fewer words have no such passage: a short answer such as 'Yes' stands in any text.
    """
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    words = F.regexp_count("text", F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"))
    passages = benchmark.where(words >= PASSAGE_WORDS)
    return _kept(docs, lambda texts: mark_contaminated(texts, passages, window=PASSAGE_WORDS), F.col("n_hit") == 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents in sequences of 1,024 ids, one row per piece with its ids.

    NULL and empty texts are the end id alone. Repeated rows are packed as often as they come.
    """
    return pack(docs, byte_bpe_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; each result is stored before it is read on."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
