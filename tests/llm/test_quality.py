"""The quality model on held-out labels and on odd rows."""

import os
import re

import numpy as np

from aulametrics.llm import quality, queries
from aulametrics.llm.quality import features, fit_pairs, learn, score
from pyspark.sql import functions as F


def test_accuracy_on_held_out_labels(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = queries.quality_scores(spark, root).where("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    rows = found.select("predicted", "quality").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) >= 0.95
    assert np.mean([r.predicted for r in rows if r.quality == 1]) >= 0.97


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "A fine text.", 1.5), (2, None, None), (None, " \n", 0.0), (1, "A fine text.", 1.5)],
                                 "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (None, 1), (9, None)], "doc_id long, quality int")
    model = learn(docs, labels, F.lit(True))
    found = score(docs, model, "rating").collect()
    assert len(found) == 4 and all(0 <= r.rating <= 1 for r in found) and found[0].score == 1.5
    assert found[0].rating > found[1].rating
    assert score(docs.limit(0), learn(docs, labels.limit(0), F.lit(True)), "rating").count() == 0


def test_pairs_order_documents():
    rows = np.array([features(t) for t in [b"plain words in a row.", b"LOUD!! LOUD!! WORDS!!", b"other plain words.", b"SO!! LOUD!!"]])
    scores = fit_pairs(rows, np.array([True, False, True, False])).score(rows)
    assert min(scores[0], scores[2]) > 0.7 > max(scores[1], scores[3]) - 0.2


def test_learns_from_every_pair_of_labelled_documents(spark):
    texts = [f"{'LOUD!! ' * (i % 5)}word{i} and {'more ' * (i % 7)}words." for i in range(60)]
    good = np.array([i % 5 < 2 or i % 11 == 0 for i in range(60)])
    rows = np.array([features(t.encode()) for t in texts]).astype(np.float32).astype(float)
    model = fit_pairs(rows, good)
    # at the best weights, the pull of all pairs, formed one by one here, equals that of the penalty
    x, weights = (rows - model.mean) / model.scale, model.weights / 2
    gaps = (x[good][:, None] - x[~good]).reshape(-1, x.shape[1])
    pull = np.exp(-gaps @ weights) @ gaps / len(gaps)
    assert np.abs(pull - 1e-3 * weights).max() < 1e-3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good)], "doc_id long, quality int")
    learned = learn(docs, labels, F.lit(True))
    assert np.allclose(learned.score(rows), model.score(rows), atol=1e-6)


def test_texts_are_not_shuffled_to_their_labels(spark, monkeypatch, capsys):
    save = quality.saved
    monkeypatch.setattr(quality, "saved", lambda df, label: df.explain("formatted") or save(df, label))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        docs = spark.createDataFrame([(1, "A fine text."), (2, "BAD!!"), (3, "Another.")], "doc_id int, text string")
        learn(docs, spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int"), F.lit(True))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    exchanged = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert any("features#" in columns for columns in exchanged) and not any("text#" in columns for columns in exchanged)
