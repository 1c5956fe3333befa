"""The corpus pipeline keeps clean documents and acts on the others."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reglens.llm import rows
from tests.llm.conftest import prose


#: Columns of the documents whose names operators also use.
OWN = ("score", "lang_pred", "copy", "row_key", "place", "component_id")


def test_pipeline(spark, docs_of, tmp_path):
    """The address and the benchmark passage are made up for the test."""
    passage = prose(77, 30)
    texts = [prose(s, 120) for s in range(40)]
    texts += [texts[0], f"{prose(90, 50)} {passage}", f"{prose(91, 50)} me@mail.example", "123", None]
    named = docs_of(texts).withColumns({c: F.concat(F.lit(f"{c} "), "doc_id") for c in OWN})
    named.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path))
        assert after.columns == docs.columns
        after.write.parquet(f"{tmp_path}/{stage.__name__}")
        docs = spark.read.parquet(f"{tmp_path}/{stage.__name__}")
        kept.append({r.doc_id: r.text for r in docs.collect()})
    assert [sorted(set(range(45)) - set(k)) for k in kept] == [[43, 44], [40, 43, 44], [40, 41, 43, 44], [40, 41, 43, 44]]
    assert kept[-1][42].endswith("[EMAIL]") and kept[-1][1] == texts[1]
    mixed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert mixed and set(r.doc_id for r in mixed) <= set(kept[-1])
    assert all(r[c] == f"{c} {r.doc_id}" for r in mixed for c in OWN)


def test_empty_table(spark, docs_of, tmp_path):
    docs_of(["a"]).limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "a b")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("most", [65_536, 2])
def test_dropping_rows_by_their_place(spark, tmp_path, monkeypatch, most):
    """Several files, runs of rows and rounds of marks; no join shuffles the rows."""
    monkeypatch.setattr(rows, "MOST_RUNS", most)
    spark.range(30_000).withColumn("place", F.lit("own")).repartition(3).write.parquet(f"{tmp_path}/t")
    table = spark.read.parquet(f"{tmp_path}/t")
    gone = table.where("id % 7 = 0 OR id BETWEEN 900 AND 9000").select(rows.row_place().alias("at")).select("at.*")
    left = rows.without_rows(table, gone)
    assert sorted(r.id for r in left.collect()) == [i for i in range(30_000) if i % 7 and not 900 <= i <= 9000]
    assert left.columns == table.columns and "hashpartitioning" not in left._jdf.queryExecution().executedPlan().toString()


def test_repeated_and_missing_ids(spark, tmp_path):
    """One row of each group stays, and passages go, whatever the ids are."""
    passage, texts = prose(77, 30), [prose(s, 120) for s in range(4)]
    given = [(1, texts[0]), (1, texts[0]), (None, texts[0]), (None, texts[1]), (None, texts[1]), (2, texts[2]), (2, texts[3]),
            (None, f"{prose(90, 50)} {passage}"), (2, f"{prose(91, 50)} {passage}")]
    docs = spark.createDataFrame(given, "doc_id long, text string")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    single = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, str(tmp_path))
    assert sorted(map(str, map(tuple, single.collect()))) == sorted(map(str, [given[0], given[3], *given[5:]]))
    clean = corpus_pipeline.drop_benchmark_passages(spark, single, str(tmp_path))
    assert sorted(map(str, map(tuple, clean.collect()))) == sorted(map(str, [given[0], given[3], *given[5:7]]))
