"""Learned operators: accuracy on documents kept out of the learning, and odd rows."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from basketflow.llm import jobs, language, textscan, toxicity
from basketflow.llm.language import identify_language, language_profiles
from basketflow.llm.quality import fit_quality, score_quality
from basketflow.llm.toxicity import fit_toxicity, score_toxicity

ODD = [(1, None, "en", "x"), (2, "", None, "x"), (2, "12 + 3", "en", "x"), (None, "the " * 50_000, "de", "x")]


@pytest.mark.parametrize(
    ("job", "label", "least"), [(jobs.document_toxicity, "toxic", 0.9), (jobs.document_quality, "quality", 0.95)]
)
def test_held_out_documents_are_scored_well(spark, sf001, job, label, least):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", F.col(label).alias("truth"))
    scored = job(spark, sf001)
    assert scored.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
    held_out = scored.where("held_out").join(labels, "doc_id")
    assert held_out.agg(F.avg((F.col("predicted") == F.col("truth")).cast("int"))).first()[0] >= least


def test_held_out_languages_are_found(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    held_out = jobs.document_languages(spark, sf001).where("held_out").join(truth, "doc_id")
    assert held_out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] >= 0.97


def test_odd_rows_and_empty_tables(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string, lang string, score string")
    labels = spark.createDataFrame([(1, 1, 0), (2, 0, 1), (2, None, 0)], "doc_id long, quality int, toxic int")
    for known in (docs, docs.limit(0)):
        for scored in (
            score_toxicity(docs, fit_toxicity(known, labels)),
            score_quality(docs, fit_quality(known, labels)),
        ):
            assert scored.where("score between 0 and 1 and predicted in (0, 1)").count() == len(ODD)
        found = identify_language(docs, language_profiles(known)).orderBy("doc_id").collect()
        assert [r.lang_pred for r in found] == (["de"] if known is docs else ["und"]) + ["und"] * 3


@pytest.mark.parametrize(
    ("fit", "score", "label", "common"), [(fit_toxicity, score_toxicity, "toxic", 0), (fit_quality, score_quality, "quality", 1)]
)
def test_thresholds_suit_all_labelled_documents(spark, sf001, fit, score, label, common):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", label)
    # Labels turned over at random make the classes overlap, as in real data.
    labels = labels.withColumn(label, F.when(F.crc32(F.col("doc_id").cast("string")) % 4 == 0, common).otherwise(F.col(label)))
    scored = score(docs, fit(docs, labels, per_class=15)).join(labels, "doc_id").select("score", "predicted", label).toPandas()
    truth = scored[label] == 1

    def f1(found):
        return 2 * (found & truth).sum() / (found.sum() + truth.sum())

    assert f1(scored["predicted"] == 1) >= max(f1(scored["score"] >= cut) for cut in scored["score"].unique()) - 0.005


def test_very_long_texts_rank_their_ngrams_by_frequency(spark):
    texts = [(n, "e " * (9 * n) + "c " * (8 * n) + "a " * (7 * n), "xx") for n in (10, 10_000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    short, long = (r.score for r in identify_language(docs, language_profiles(docs)).orderBy("doc_id").collect())
    assert long == pytest.approx(short, abs=1e-3)


def test_blocks_of_long_texts_change_nothing(monkeypatch):
    draw = random.Random(2)
    texts = ["".join(draw.choices("aÉß中😀 .", k=n)) for n in (3, 500, 501, 2000)] + ["中" * 900, " . " * 300]
    rng = np.random.default_rng(1)
    model = toxicity.ToxicityModel(
        rng.normal(size=(toxicity.BUCKETS, toxicity.DIMENSIONS)),
        {w: rng.normal(size=(w, toxicity.DIMENSIONS, toxicity.FILTERS)) for w in toxicity.WIDTHS},
        rng.normal(size=24), rng.normal(size=24), 0.5,
    )

    def results():
        for text in texts:
            (_, one), = textscan.slices(pa.array([text]))
            letters, = language._letters(one)
            counted = language._counted([letters]) if len(letters) else ((), ())
            yield toxicity._logits(model, *toxicity._features(one)), toxicity._letter_shares(one), *counted

    whole = list(results())
    for module in (toxicity, language):
        monkeypatch.setattr(module, "BLOCK", 7)
    monkeypatch.setattr(textscan, "SLICE_BYTES", 50)
    for before, after in zip(whole, results(), strict=True):
        for a, b in zip(before, after, strict=True):
            np.testing.assert_allclose(a, b)
