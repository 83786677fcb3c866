"""The corpus pipeline, stage by stage and as a whole, on small documents made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

WORDS = {"en": "the river and stone of winter garden paper engine with every thing that was there".split(),
         "de": "der Fluss und Stein vom Garten nicht ein Papier zwischen Winter durch jede Sache dort".split()}
ITEM = "benchmark question about seven purple tractors crossing an old bridge before midnight in heavy rain"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(1)
    texts = [(" ".join(rng.choices(WORDS[lang], k=60)), lang) for lang in ("en", "de") for _ in range(60)]
    same, other = texts[0][0], texts[1][0]
    rows = [(i, text, lang) for i, (text, lang) in enumerate(texts)]
    rows += [(200, same, "en"), (200, same, "en"), (None, same, None), (201, None, None), (202, "", "en"),
             (203, "1234 5678 !!", None), (204, "Река течет медленно через старый зимний сад и город", None),
             (205, f"{other[:200]} {ITEM} {texts[2][0][:200]}", "en"),
             (206, f"{texts[3][0]} write to someone.made.up@example.org now", "en")]
    path = tmp_path_factory.mktemp("corpus")
    (spark.createDataFrame([(i, text, lang, "made up", len(text or "")) for i, text, lang in rows],
                           "doc_id long, text string, lang string, source string, n_chars long")
     .write.parquet(f"{path}/documents.parquet"))
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_keeps_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = [stage for _, stage in corpus_pipeline.STAGES]

    def ids(rows):
        return sorted((row["doc_id"] for row in rows.select("doc_id").collect()), key=lambda i: (i is None, i))

    everything = ids(docs)
    assert ids(stages[0](spark, docs, folder)) == [i for i in everything if i not in (201, 202, 203, 204)]
    kept = stages[1](spark, docs, folder)
    # One of the four copies stays, and one of the two rows without text.
    assert ids(kept) == [i for i in everything if i not in (200, 202, None)]
    assert kept.columns == docs.columns
    assert ids(stages[2](spark, docs, folder)) == [i for i in everything if i != 205]
    masked = {row["doc_id"]: row for row in stages[3](spark, docs, folder).where("doc_id > 200").collect()}
    assert masked[206]["text"].endswith("write to [email] now")
    assert masked[206]["n_chars"] == len(masked[206]["text"]) and masked[201]["text"] is None
    assert stages[3](spark, docs.drop("n_chars"), folder).columns == ["doc_id", "text", "lang", "source"]
    encoded = {row["doc_id"]: row["n_tokens"] for row in stages[4](spark, docs, folder).collect()}
    assert encoded[201] == encoded[202] == 0 < encoded[0]


def test_whole_run(spark, folder):
    found = {row["doc_id"]: row for row in corpus_pipeline.run(spark, folder).collect()}
    assert set(found) == {*range(120), 206}
    assert all(len(row["token_ids"]) == row["n_tokens"] > 0 for row in found.values())


def test_a_table_without_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).collect() == []
