"""Classifiers on held-out rows, and the whole pipeline, over documents made up for the tests (mild insults included)."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from riskloom.llm import quality, toxicity
from riskloom.session import scratch_path

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(draw, n=120):
    words = [f"{draw.choice('bcdfg')}{draw.choice('aeiou')}{draw.choice('lmnrst')}{draw.randrange(40)}x" for _ in range(n)]
    return " ".join(words).replace("0", "o").replace("1", "i") + "."


def toxic(draw):
    words = prose(draw).split()
    for _ in range(6):
        words.insert(draw.randrange(len(words)), draw.choice(["you idiot!", "you moron", "Fool", "stupid"]))
    return " ".join(words)


@pytest.fixture(scope="module")
def folder(spark):
    draw = random.Random(8)
    kinds = [("clean", prose), ("toxic", toxic), ("junk", lambda d: "CLICK | HERE!! " * d.randrange(30, 90))]
    rows, labels = [], []
    for i in range(500):
        kind, make = kinds[0 if i % 5 < 3 else i % 5 - 2]
        rows.append((i, make(draw), "en", f"s{i % 3}", 1))
        labels.append((i, int(kind != "junk"), int(kind == "toxic")))
    rows += [(1000 + i, rows[0][1].replace("x ", "x  ", 1), "en", "s0", 1) for i in range(30)]
    rows += [(2000, None, None, None, None), (None, rows[5][1], "en", "s1", 1), (2001, "", "en", "s1", 0), rows[6], rows[6]]
    labels += [(None, None, None), (2000, None, None), (2001, 1, 0)]
    path = scratch_path(spark, "corpus")
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.mark.parametrize("job, label", [(quality.document_quality_scores, "quality"), (toxicity.document_toxicity, "toxic")])
def test_held_out_documents_are_classified(spark, folder, job, label):
    scored = job(spark, folder)
    assert scored.count() == 535
    assert scored.where("score is null or score < 0 or score > 1 or predicted <> cast(score >= 0.3 as int)").count() == 0
    truth = spark.read.parquet(f"{folder}/labels.parquet").where("doc_id < 500")
    right = scored.where("held_out").join(truth, "doc_id").agg(F.avg((F.col("predicted") == F.col(label)).cast("int")), F.count("*")).head()
    assert right[0] >= 0.97 and right[1] > 50


def test_classifiers_without_two_labels(spark):
    none = spark.createDataFrame([], "doc_id long, text string, row int, label int")
    one = spark.createDataFrame([(1, "a b", 2, 1), (2, None, 2, None)], none.schema)
    for labelled, score in ((none, 0.0), (one, 1.0)):
        model = toxicity.fit(labelled, "doc_id", "text", "label")
        assert [r.score for r in model.score(one).select("row.row", "score").collect()] == [score] * 2
    weights = quality.fit(none, "doc_id", "text", "label")
    assert [r[0] for r in one.select(quality.quality_score(F.col("text"), weights)).collect()] == [0.5, 0.5]


def test_disguised_insults_count():
    marks = toxicity._Marks({b"idiot": 3.0})
    for text in (b"you idiot", b"you 1d1ot", b"you i*d*i*o*t", b"YOU IDIOT!"):
        assert toxicity.features(text, marks)[:3] == pytest.approx([0.5, 0.693, 0.693], abs=1e-3), text
    assert toxicity.features(b"see www.idio.org a.b@c.de", marks)[0] == 0
    assert toxicity.features(b"", marks) == [0.0] * 11


def test_pipeline_keeps_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        path = scratch_path(spark, "stage")
        docs.write.parquet(path)
        docs = spark.read.parquet(path)
        kept.append(sorted(r.doc_id if r.doc_id is not None else -1 for r in docs.collect()))
    clean, toxic_ids = [i for i in range(500) if i % 5 < 3], [i for i in range(500) if i % 5 == 3]
    assert set(clean + toxic_ids) <= set(kept[0]) and not set(kept[0]) & {i for i in range(500) if i % 5 == 4}
    assert len(set(clean) - set(kept[1])) <= 3 and len(set(toxic_ids) & set(kept[1])) <= 3
    assert len(kept[2]) == len(set(kept[2])) == len(set(kept[1]) - set(range(1000, 1030)) - {-1})
    assert len(set(kept[3])) > 0.8 * len(kept[2])
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() > 0.8 * len(kept[2])
