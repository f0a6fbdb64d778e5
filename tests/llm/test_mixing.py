import math

import pytest
from pyspark.sql import functions as F

from panelscope.llm.mixing import measured, mixed, mixed_documents, source_targets
from panelscope.llm.quality_model import train
from tests.llm.conftest import DOCUMENTS


def targets(spark, sizes):
    rows = source_targets(spark.createDataFrame(sizes, "source string, size long")).collect()
    return {r.source: r.target for r in rows}


def test_targets_share_the_total_by_weight(spark):
    assert targets(spark, [("a", 60), ("b", 40), ("c", 20)]) == pytest.approx({"a": 20, "b": 40, "c": 60})


def test_excess_over_the_limit_is_shared_again(spark):
    # Weights: A 1, a 2, b 3, null 1.  b stops at 30, and A, a and null share 570.
    got = targets(spark, [("a", 300), ("A", 200), ("b", 10), (None, 90)])
    assert got == pytest.approx({"b": 30, "A": 142.5, "a": 285, None: 142.5})
    assert targets(spark, [("a", 0), ("b", 5)]) == pytest.approx({"a": 0, "b": 5})


def documents(spark, n):
    rows = [(i, "w " * (i % 40), "src%d" % min(i % 9, 3), 1.0, i) for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, weight double, draw long").selectExpr(
        "doc_id", "source", "cast(length(text) / 2 as long) size", "weight", "draw"
    )


def test_sources_come_near_their_targets_and_reruns_agree(spark):
    docs = documents(spark, 4000)
    mix = mixed(docs)
    taken = {r.source: r for r in mix.groupBy("source", "target").sum("taken").collect()}
    for r in taken.values():
        assert abs(r["sum(taken)"] - r.target) <= 40
    assert mix.where("taken > 3 * size").count() == 0
    assert sorted(mix.collect()) == sorted(mixed(docs.repartition(5)).collect())


def test_sample_equals_a_plain_one(spark):
    """Sorts all keys of a source and adds up their sizes."""
    docs = documents(spark, 3000).withColumn("weight", F.expr("0.2D + doc_id % 7"))
    mix = mixed(docs, seed=3).withColumn("u", (F.pmod(F.xxhash64("draw", F.lit(3)), F.lit(1 << 52)) + 0.5) / float(1 << 52))
    sources = {}
    for r in mix.collect():
        sources.setdefault(r.source, []).append((-math.log(r.u) / r.weight, r))
    for rows in sources.values():
        size, target, before = sum(r["size"] for _, r in rows), rows[0][1].target, 0
        for _, r in sorted(rows, key=lambda row: row[0]):
            assert r.copies == target // size + (before + r["size"] / 2 < target % size)
            before += r["size"]


def test_quality_steers_the_sample(spark):
    """Made-up texts: a third of them are bad, and the labels say so."""
    rows = [(i, ("@@~ %# " if i % 3 == 0 else "some plain words ") * (5 + i % 50), None, "abcd"[i % 4], None) for i in range(900)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    labels = spark.createDataFrame([(i, int(i % 3 != 0), 0) for i in range(900)], "doc_id long, quality int, toxic int")
    sizes = measured(docs, train(docs, labels))
    assert sizes.select("weight").distinct().count() > 50
    bad = F.avg(F.when(F.col("doc_id") % 3 == 0, F.col("weight"))) < 0.5 * F.avg(F.when(F.col("doc_id") % 3 > 0, F.col("weight")))
    assert sizes.agg(bad).first()[0]


def test_heavier_weights_are_taken_more_often(spark):
    docs = documents(spark, 4000).selectExpr("doc_id", "source", "10L size", "if(doc_id % 2 = 0, 4.0, 0.5) weight", "draw")
    counts = {r.even: r.n for r in mixed(docs).where("source = 'src3' and copies > 0").groupBy((docs.doc_id % 2 == 0).alias("even")).agg({"*": "count"}).toDF("even", "n").collect()}
    assert counts[True] > 1.5 * counts[False]


def test_odd_and_empty_tables(odd_documents, no_documents):
    assert mixed(measured(odd_documents)).count() == odd_documents.count()
    assert mixed(measured(no_documents)).count() == 0
    assert mixed_documents(no_documents).count() == 0
    taken = {(r.doc_id, r.text): r.copies for r in odd_documents.join(mixed(measured(odd_documents)).drop("source"), "doc_id").collect()}
    mix = mixed_documents(odd_documents)
    assert mix.columns == odd_documents.columns and all((r.doc_id, r.text) in taken for r in mix.collect() if r.doc_id)
