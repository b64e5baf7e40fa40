"""The curve's defining property, and the laws that the shards keep."""

import zlib

from pyspark.sql import functions as F

from aulametrics.llm.sharding import assign_shards, hilbert_index, write_shards


def test_curve_visits_every_cell_in_single_steps(spark):
    grid = spark.range(16 ** 3).select((F.col("id") % 16).alias("x"), (F.col("id").cast("int") / 16 % 16).cast("int").alias("y"),
                                       (F.col("id") / 256).cast("int").alias("z"))
    cells = [(r.x, r.y, r.z) for r in grid.withColumn("at", hilbert_index(["x", "y", "z"])).orderBy("at").collect()]
    assert len(set(cells)) == 4096
    assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for p, q in zip(cells, cells[1:]))


def test_even_gapless_shards(spark):
    rows = [(i, "é" * (i * 37 % 90), ["en", "de", None][i % 3], f"src{i % 7}" if i % 5 else "src0", "x") for i in range(1001)]
    rows += [(7, "again", "en", "src1", "x")] * 3 + [(5000, None, None, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, shard string")
    found = assign_shards(docs).collect()
    slots = {s: sorted(r.slot for r in found if r.shard == s) for s in range(8)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in found) == sorted(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in rows)


def test_few_or_no_rows(spark):
    docs = spark.createDataFrame([(1, "a", "en", "s"), (2, "b", "en", "s")], "doc_id long, text string, lang string, source string")
    assert sorted((r.slot) for r in assign_shards(docs).collect()) == [0, 0]
    assert assign_shards(docs.limit(0)).count() == 0


def test_files_can_be_skipped_in_every_dimension(spark, tmp_path):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") * 7 % 100).cast("int")).alias("text"),
                                    F.lit("en").alias("lang"), F.format_string("src%02d", F.col("id") % 20).alias("source"))
    write_shards(docs, str(tmp_path / "out"))
    out = spark.read.parquet(str(tmp_path / "out"))
    spans = out.groupBy("shard").agg(F.count("*").alias("n"), F.min("source").alias("a"), F.max("source").alias("b"),
                                     (F.max(F.length("text")) - F.min(F.length("text"))).alias("chars")).collect()
    assert sum(r.n for r in spans) == 4000
    assert sum(r.a <= "src03" <= r.b for r in spans) <= 4 and sum(r.chars < 60 for r in spans) >= 4
