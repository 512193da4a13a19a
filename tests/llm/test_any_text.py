"""All corpus jobs on texts of unusual size and on tables whose columns have names that the jobs use inside."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from vitals.llm import decontamination, disclosure, fill_in_middle, importance, length_buckets, licences, near_duplicates, packed_matrices, quality_votes, secret_scan, toxicity
from vitals.llm.columns import located

INNER = ["_quality", "_text_key", "_private", "_personal", "_revealing", "row", "id", "n", "kept"]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up prose, a text of spaces, and one of many lines with an address."""
    words = random.Random(4)
    prose = lambda: " ".join("".join(words.choices("aeiounrst", k=words.randint(2, 9))) for _ in range(60)) + "."
    plain = [prose() for _ in range(30)]
    texts = [*plain, plain[3], " " * 2_000_000, "\n".join(f"line {i} of it" for i in range(200_000)) + "\nann@example.org", plain[5] + " Write to bob@example.org.", None, ""]
    rows = [(i, t, *[f"{name} {i}" for name in INNER]) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *(f"{name} string" for name in INNER)])).repartition(4).cache()


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, "which river is the longest one in the whole country")], "item_id long, text string")


def test_every_operator_takes_every_text(spark, docs, benchmark):
    n = docs.count()
    wanted = docs.where("doc_id < 10")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic")).where("doc_id < 20")
    whole = [near_duplicates.near_duplicates(docs), disclosure.disclosure_report(docs), quality_votes.quality_report(docs), importance.importance_sampled(docs, wanted), secret_scan.secrets_found(docs), toxicity.toxicity_scored(docs, toxicity.trained(docs, labels)), fill_in_middle.fill_in_middle(docs)]
    assert [found.count() for found in whole] == [n] * len(whole)
    assert licences.licence_notices(docs).count() == 0
    assert decontamination.contamination_report(docs, benchmark).count() == 0
    assert length_buckets.length_bucketed(docs).select("doc_id").distinct().count() == n
    assert packed_matrices.packed_rows(docs).select(F.explode("doc_ids")).distinct().count() == n


def test_stages_keep_columns_of_any_name(spark, docs, benchmark, scratch):
    benchmark.write.parquet(f"{scratch}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, scratch)
        assert kept.columns == docs.columns, name
        assert kept.where(F.col("doc_id") == 4).select(*INNER).first() == tuple(f"{column} 4" for column in INNER), name
    rows = {r.doc_id: r.text for r in near_duplicates.without_near_duplicates(docs).select("doc_id", "text").collect()}
    assert 3 in rows and 30 not in rows and len(rows) == docs.count() - 2
    hidden = {r.doc_id: r.text for r in disclosure.sanitised(docs).select("doc_id", "text").collect()}
    assert hidden[32].endswith("[email]") and "[email]" in hidden[33] and hidden[4] == docs.where("doc_id = 4").first().text


def test_places_of_many_matches(spark):
    text = "".join(f"{'é' * (i % 3)}{i} " for i in range(5000))
    found = spark.createDataFrame([(text,)], "text string").select(F.inline(located(F.col("text"), "[0-9]+"))).collect()
    assert [text[r.start : r.end] for r in found] == [r.value for r in found] == [str(i) for i in range(5000)]
