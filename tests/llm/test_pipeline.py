"""The stages of the pipeline on made-up rows, in a folder that the test writes."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from aulametrics.llm import source_mix


def test_each_stage_takes_effect(spark, tmp_path):
    words = [f"word{i}" for i in range(500)]

    def text(i):
        rng = np.random.default_rng(i)
        return " ".join(rng.choice(words, 80)) + "."

    rows = [(i, text(i), "en", f"s{i % 3}", 7, "x") for i in range(60)]
    rows += [(100 + i, text(i) + " ", "en", "s0", 7, "x") for i in range(5)]
    rows += [(200 + i, text(10 + i) + " more", "en", "s0", 7, "x") for i in range(5)]
    rows += [(300 + i, text(20 + i).upper().replace(" ", "!! "), "en", "s0", 7, "x") for i in range(20)]
    rows += [rows[1], (400, None, None, None, None, None), (None, text(999), "en", "s0", 7, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, _copies string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    (docs.where("doc_id is not null").select("doc_id", (~F.col("doc_id").between(300, 399)).cast("int").alias("quality"))
     .write.parquet(str(tmp_path / "labels.parquet")))

    kept = {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        after = stage(spark, docs, str(tmp_path))
        assert after.schema.names == docs.schema.names
        docs = spark.createDataFrame(after.collect(), docs.schema)
        kept[name] = sorted(r.doc_id or 0 for r in docs.collect())
    assert not [i for i in kept["quality filter"] if 300 <= i < 400]
    assert [i for i in kept["exact duplicates"] if i < 5 or 100 <= i < 200] == [0, 100, 101, 102, 103, 104]
    assert len(kept["near duplicates"]) == len(set(kept["near duplicates"]))
    assert not [i for i in kept["near duplicates"] if 200 <= i < 300]

    mixed = corpus_pipeline.mix(spark, docs, str(tmp_path))
    taken = source_mix.mix_sources(docs).agg(F.sum("copies")).first()[0]
    assert mixed.count() == taken and mixed.schema.names == docs.schema.names
    assert corpus_pipeline.encode(spark, mixed, str(tmp_path)).count() == taken
