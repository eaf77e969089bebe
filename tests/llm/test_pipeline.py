"""All stages of the corpus pipeline, one after the other, on documents with odd rows."""

from pyspark.sql import functions as F

from corpus_pipeline import STAGES


def test_stages(spark, scratch, data_root):
    given = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    odd = given.limit(5).unionByName(given.limit(3)).unionByName(  # copies, and rows of nulls
        given.limit(3).select(*[F.lit(None).cast(t).alias(c) for c, t in given.dtypes]))
    # A passage of some 60 words, made up for the test, that two documents share.
    passage = " ".join(f"shared{i} word" for i in range(30))
    texts = given.orderBy(F.length("text").desc()).limit(2).withColumns({
        "doc_id": F.col("doc_id") + 1_000_000, "text": F.concat(F.expr("left(text, int(length(text) / 2))"), F.lit(f"\n{passage}\n"), F.md5(F.col("doc_id").cast("string")))})
    docs = given.unionByName(odd).unionByName(texts).withColumns({"row": F.lit("x"), "rank": F.lit(1), "name": F.lit(None).cast("string")})
    docs.write.parquet(f"{scratch}/documents")
    docs = spark.read.parquet(f"{scratch}/documents")
    counts = {}
    for name, stage in STAGES:
        result = stage(spark, docs, scratch)
        if name != STAGES[-1][0]:
            assert result.columns == docs.columns
        result.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        counts[name] = docs.count()
        if name == "near_duplicates":
            assert docs.where(F.col("text").contains("shared29")).count() == 2
            assert docs.groupBy("text").count().where("count > 1").count() == 0
        if name == "repeated_strings":
            assert counts[name] == counts["near_duplicates"]
            # Their first parts are in other documents too, so only the ends are left.
            cut = docs.where("doc_id >= 1000000").selectExpr("text", "md5(string(doc_id - 1000000)) AS own").collect()
            assert len(cut) == 2 and all(len(r.text) > 20 and r.own.endswith(r.text) for r in cut)
    assert 0 < counts["near_duplicates"] <= counts["language_id"] and counts["packing"] > 0
