"""Every operator on a table without rows, on repeated ids and on extra columns with its own names; and the
whole pipeline on small tables. All texts are made up for the tests."""

import random

import pytest

import corpus_pipeline
from windfill.llm import compression_quality, curriculum, decontaminate, near_copies, personal_data, repeated_passages, secret_scan, toxicity

SCHEMA = "doc_id long, text string, source string, _id long, _hit_id long, _position double, score double"
LABELS = "doc_id long, quality int, toxic int"
WORDS = ["".join(random.Random(k).choices("abcdefghij", k=6)) for k in range(3000)]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, f"s{k % 2}", k, k, 0.5, 0.5) for k, (i, t) in enumerate(rows)], SCHEMA)


def test_classifiers_without_labels(spark):
    docs, labels = table(spark, [(1, "some text"), (2, None)]), spark.createDataFrame([], LABELS)
    for module in (compression_quality, toxicity):
        for rows in (docs, docs.where("doc_id < 0")):
            model = module.train(rows, labels)
            assert module.score(rows, model).count() == rows.count()
    assert {r.score for r in compression_quality.score(docs, compression_quality.train(docs, labels)).collect()} == {0.5}
    assert compression_quality.keep_good(docs, compression_quality.train(docs, labels)).count() == 2


@pytest.mark.parametrize("change", [near_copies.keep_one, secret_scan.redact, repeated_passages.remove_repeats, curriculum.mix])
def test_clashing_names_and_repeated_ids(spark, change):
    rows = [(1, prose(1, 60)), (2, "token = abcdefgh1234"), (2, "other words here"), (3, None)]
    docs = table(spark, rows)
    out = change(docs)
    assert out.columns[: len(docs.columns)] == docs.columns and out.count() >= 2
    assert change(docs.where("doc_id < 0")).count() == 0


def test_introduced_identifiers_in_rounds(spark):
    """Mail addresses make "write to" known, its numbers make "ticket number" known."""
    texts = [f"please write to {n}@mail.example.com now" for n in ("ann", "bob", "cid")]
    numbers = [f"A{k}5512{k}45" for k in range(3)]
    texts += [f"please write to {n} now" for n in numbers] + [f"your ticket number {n} is open" for n in (*numbers, "B77889900")]
    texts += [f"the part number {k}0099887 fits" for k in range(1, 6)]
    found = personal_data.find_personal_data(table(spark, enumerate(texts))).collect()
    assert {s.value for r in found for s in r.context} == {*numbers, "B77889900"}


def test_pipeline_end_to_end(spark, tmp_path):
    secret, item = "password = hunter2hunter2", prose(5, 30)
    docs = [prose(100 + k, 80) for k in range(40)]
    docs += [docs[0], f"{prose(7, 40)} {item} {prose(8, 40)}", f"{docs[1]} {secret}"]
    table(spark, enumerate(docs)).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], LABELS).write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path))
    kept = {r.doc_id: r.text for r in out.collect()}
    assert 41 not in kept and 40 not in kept and not any("hunter2" in t for t in kept.values())
    empty = tmp_path / "empty"
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(str(tmp_path / f"{name}.parquet")).where("1 = 0").write.parquet(str(empty / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(empty)).count() == 0
