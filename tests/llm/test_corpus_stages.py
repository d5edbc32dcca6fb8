"""Every stage of the corpus pipeline on odd tables. All texts are made up."""

from __future__ import annotations

import pytest

import corpus_pipeline as pipeline
from feedmetrics.llm import line_templates, mixing
from tests.llm.conftest import DOCUMENTS, prose

NUMBERS = [" ".join(str(number * 100 + at) for at in range(6)) for number in range(5)]


@pytest.fixture(scope="module")
def documents(spark):
    common = prose(90, 70)
    rows = [(at, f"{prose(at, 60)}\n{common}\n{NUMBERS[at]}") for at in range(5)]
    rows += [(10, prose(10, 80)), (10, prose(11, 80)), (10, prose(10, 80))]  # a shared id and a repeated row
    rows += [(20, prose(10, 80)), (21, None), (22, ""), (23, None), (23, None)]
    return spark.createDataFrame([(doc, text, "en", "web", None) for doc, text in rows], DOCUMENTS)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("labels"))
    spark.createDataFrame([(at, 1, 0) for at in range(5)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def bag(frame):
    return sorted(((row.doc_id, row.text) for row in frame.collect()), key=str)


def test_clean_documents_stay(spark, documents, folder):
    assert bag(pipeline.without_toxic(spark, documents, folder)) == bag(documents)


def test_only_recurring_lines_go(spark, documents, folder):
    texts = {row.doc_id: row.text for row in pipeline.without_recurring_lines(spark, documents, folder).collect() if row.doc_id < 5}
    assert [text.split("\n")[-1] for _, text in sorted(texts.items())] == NUMBERS
    assert [text.count(prose(90, 70)) for _, text in sorted(texts.items())] == [1, 0, 0, 0, 0]


def test_rows_that_share_an_id_lose_their_own_lines_only(spark):
    common, own, x, y = (prose(seed, 40) for seed in range(1, 5))
    rows = [(1, f"{common}\n{x}"), (2, f"{common}\n{y}"), (2, f"{own}\nz")]
    found = line_templates.drop_recurring_lines(spark.createDataFrame([(*row, "", "", None) for row in rows], DOCUMENTS))
    assert bag(found) == sorted([(1, f"{common}\n{x}"), (2, y), (2, f"{own}\nz")], key=str)


def test_one_of_each_group_and_of_repeated_rows_stays(spark, documents, folder):
    kept = bag(pipeline.without_near_duplicates(spark, documents, folder))
    texts = [text for _, text in kept]
    assert texts.count(prose(10, 80)) == 1 and texts.count(prose(11, 80)) == 1
    assert [doc for doc, text in kept if not text] == [21, 22, 23]
    assert {doc for doc, _ in kept} >= set(range(5))


@pytest.mark.parametrize("name, stage", pipeline.STAGES, ids=[name for name, _ in pipeline.STAGES])
def test_an_empty_table_stays_empty(spark, documents, folder, name, stage):
    assert stage(spark, documents.limit(0), folder).count() == 0


def test_a_weight_of_zero_leaves_a_name_out(spark, documents):
    levels = {"kind": pipeline.F.when(pipeline.F.col("doc_id") < 5, "first").otherwise("second")}
    rows = documents.withColumn("end", pipeline.F.lit("mine"))  # a column that mixing uses itself
    found = mixing.mix_documents(rows, levels, {"kind": {"first": 0.0}}, budget_share=1.0)
    assert {row.doc_id for row in found.collect()} == {10, 20, 21, 22, 23}
    assert mixing.mix_documents(rows, levels, {"kind": {"first": 0.0, "second": 0.0}}, budget_share=1.0).count() == 0
