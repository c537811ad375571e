"""All stages in a row, from documents to training sequences."""

import corpus_pipeline
from pyspark.sql import functions as F

from hashtally.llm import decontamination
from tests.conftest import data_dir


def test_run_packs_what_the_stages_keep(spark, scratch):
    """The documents get columns with names that stages might use for their own, and every text
    a made-up credential."""
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    named = docs.select("*", *[F.lit(i).alias(n) for i, n in enumerate(("found", "_secrets", "_id", "_rules", "_text", "fingerprint"))])
    named = named.withColumn("text", F.concat("text", F.lit(" token=abcdefgh1234")))
    named.write.parquet(f"{scratch}/documents.parquet")
    kept = named
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, scratch).cache()
        assert kept.columns == named.columns and 0 < kept.count() <= before.count()
        assert kept.join(before, "doc_id", "left_anti").count() == 0
    assert kept.where("found <> 0 or fingerprint <> 5").count() == 0
    texts = [r["text"] for r in kept.collect()]
    assert all(t is None or ("[secret]" in t and "abcdefgh1234" not in t) for t in texts)
    left = decontamination.benchmark_matches(kept, spark.read.parquet(f"{scratch}/benchmark.parquet"))
    assert left.where(decontamination.is_contaminated()).count() == 0

    pieces = corpus_pipeline.run(spark, scratch).collect()
    assert {p["doc_id"] for p in pieces} == {r["doc_id"] for r in kept.collect()}
    ends = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == ends.get(p["sequence_id"], 0)
        ends[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(ends.values()) <= 2048
