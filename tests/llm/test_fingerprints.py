"""A fingerprint's hashes do not depend on where in the text they stand."""

from pyspark.sql import functions as F

from payrisk.llm.fingerprints import hashes, likeness, with_fingerprint


def test_moved_passage_keeps_its_hashes(spark):
    passage = " ".join(f"word{i}" for i in range(400))
    rows = spark.createDataFrame([(passage, "some other words first " + passage)], "text string, moved string")
    marked = with_fingerprint(with_fingerprint(rows, "text", "marks"), "moved", "moved_marks")
    got = marked.select("marks", hashes(F.col("marks")).alias("found"),
                        likeness(hashes(F.col("marks")), hashes(F.col("moved_marks"))).alias("near")).first()
    assert got.found == list(dict.fromkeys(mark >> 32 for mark in got.marks))
    assert got.near > 0.95
