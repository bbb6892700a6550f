"""Stages of the corpus pipeline, on documents invented for these tests."""

import random

import pytest

import corpus_pipeline

WORDS = {
    "en": "the of and to in is that it was for on are with as his they be at one have this from".split(),
    "de": "der die und in den von zu das mit sich des auf ist im dem nicht ein eine als auch es an".split(),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """300 documents in two languages, every fifth with a swear word; odd rows; columns whose names operators use."""
    draw, rows = random.Random(2), []
    for k in range(300):
        lang = draw.choice(["en", "de"])
        words = [draw.choice(WORDS[lang]) + draw.choice(["", "", "er", "ly"]) for _ in range(60)]
        if k % 5 == 0:
            words[draw.randrange(60)] = "zounds"
        rows.append((k, " ".join(words), lang))
    passage = " ".join(f"answer{k}" for k in range(12))
    rows += [(400, None, None), (401, "", None), (402, f"{rows[1][1]} {passage} {rows[2][1]}", "en"), (403, "12 345 6", "en")]
    rows += [(404, rows[3][1], rows[3][2]), rows[4]]
    rows = [(*row, "a label", 0.5, [1, 2], 7) for row in rows]
    path = str(tmp_path_factory.mktemp("corpus"))
    columns = "doc_id long, text string, lang string, label string, score double, items array<int>, n_hit int"
    spark.createDataFrame(rows, columns).write.parquet(f"{path}/documents.parquet")
    labels = [(k, int(k % 5 == 0), 1) for k in range(0, 300, 2)]
    spark.createDataFrame(labels, "doc_id long, toxic int, score int").write.parquet(f"{path}/labels.parquet")
    benchmark = [(1, passage, 3), (2, "the", 3), (3, None, 3)]
    spark.createDataFrame(benchmark, "item_id long, text string, n_hit int").write.parquet(f"{path}/benchmark.parquet")
    return path


#: The ids that each stage drops from the documents above.
DROPPED = {
    "toxicity": set(range(0, 300, 5)),
    "language": {400, 401, 403},
    "near_duplicates": {404},
    "decontamination": {402},
}


@pytest.mark.parametrize("name", DROPPED)
def test_filters_return_their_rows_unchanged(spark, folder, name):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert found.schema == docs.schema
    expected = [row for row in docs.collect() if row.doc_id not in DROPPED[name]]
    if name == "near_duplicates":
        expected.remove(next(row for row in expected if row.doc_id == 4))  # it comes twice
    assert sorted(found.collect(), key=lambda row: row.doc_id) == sorted(expected, key=lambda row: row.doc_id)
    assert dict(corpus_pipeline.STAGES)[name](spark, docs.limit(0), folder).collect() == []


def test_all_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    gone = set().union(*DROPPED.values())
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {row.doc_id for row in packed} == {row.doc_id for row in docs.collect()} - gone
