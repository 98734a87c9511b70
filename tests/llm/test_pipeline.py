"""All stages of the corpus pipeline on small folders of made-up documents."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SHARED, OTHER = [f"shared{i}" for i in range(60)], [f"other{i}" for i in range(40)]
PASSAGE = " ".join(SHARED)


def _texts():
    clean = {i: " ".join(f"plain{i * 7 % 53}x{j % 19 * (i + j) % 97}" for j in range(20 + i % 5 * 30)) for i in range(80)}
    # Made-up insults: invented words that only toxic documents have.
    toxic = {i: f"{clean[i - 100]} zorgblat snarfix zorgblat" for i in range(100, 150)}
    shuffled = {500 + i: " ".join(random.Random(i).sample(SHARED + OTHER, 80)) for i in range(20)}
    return clean | toxic | shuffled | {
        200: clean[5] + " ending",
        201: clean[5] + " ending",
        300: "begin " + PASSAGE + " one",
        301: " ".join(OTHER) + " " + PASSAGE,
        400: None,
        401: "",
    }


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    def write(name, docs, labels):
        at = str(tmp_path_factory.mktemp(name))
        docs.write.parquet(f"{at}/documents.parquet")
        labels.write.parquet(f"{at}/labels.parquet")
        return at

    docs = spark.createDataFrame(list(_texts().items()), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(100 <= i < 150)) for i in (*range(150), *range(500, 520))], "doc_id long, toxic int")
    clashing = docs
    for name in ("score", "component_id", "count", "n_removed", "word", "document", "toxic"):
        clashing = clashing.withColumn(name, F.lit("kept"))
    return {
        "small": write("small", docs, labels),
        "clashing": write("clashing", clashing.withColumn("n_chars", F.length("text")), labels),
        "empty": write("empty", docs.limit(0), labels.limit(0)),
    }


@pytest.mark.parametrize("name", ["small", "clashing"])
def test_stages_drop_what_they_should(spark, folder, name):
    docs = given = spark.read.parquet(f"{folder[name]}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder[name]), "test")
        assert docs.schema == given.schema
        kept.append({r["doc_id"]: r["text"] for r in docs.collect()})
    texts = _texts()
    without_toxic = {i for i in texts if not 100 <= i < 150}
    assert set(kept[0]) == without_toxic
    assert set(kept[1]) == without_toxic - {200, 201}
    assert kept[2][300] == texts[300]
    assert "shared" not in kept[2][301] and kept[2][301].startswith("other0 other1")
    packed = corpus_pipeline.run(spark, folder[name])
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == set(kept[2])


def test_an_empty_folder_gives_no_sequences(spark, folder):
    assert corpus_pipeline.run(spark, folder["empty"]).count() == 0
