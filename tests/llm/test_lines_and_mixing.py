"""Recurring lines and mixing of sources."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedmetrics.llm import line_templates, mixing
from tests.llm.conftest import DOCUMENTS, prose


def test_recurring_templates_go_and_own_lines_stay(spark):
    passage = prose(99, 55)

    def text(number):
        lines = [prose(1000 + 10 * number + i, 30) for i in range(4)]
        if number < 6:
            lines.insert(number % 4, passage)
        if 3 <= number < 9:
            lines.append(f"Posted by the editors on 2024-03-{number:02d} at page {number}")
        return "\n".join(lines)

    rows = [(number, text(number), None, None, None) for number in range(12)]
    copies = [(number, prose(7, 50) + "\n" + prose(8, 50), None, None, None) for number in range(20, 26)]
    found = line_templates.drop_recurring_lines(spark.createDataFrame([*rows, *copies], DOCUMENTS)).collect()
    texts = {row.doc_id: row.text for row in found}
    assert [number for number in range(12) if passage in texts[number]] == [0]
    assert [number for number in range(12) if "Posted by" in texts[number]] == [3]
    assert all(prose(1000 + 10 * number + i, 30) in texts[number] for number in range(12) for i in range(4))
    assert all(texts[number] == text for number, text, *_ in copies)
    assert texts[11] == rows[11][1]


def test_passages_go_from_documents_that_hold_little_else(spark):
    passage = prose(99, 60)
    rows = [(number, f"{passage}\n{prose(500 + number, 40)}", None, None, None) for number in range(5)]
    found = line_templates.drop_recurring_lines(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert {row.doc_id for row in found if passage in row.text} == {0}
    assert all(prose(500 + row.doc_id, 40) in row.text for row in found)


def test_long_lines_recur_from_two_documents_on(spark):
    passage, short = prose(98, 60), prose(97, 8)
    rows = [(n, "\n".join([prose(600 + n, 90), passage, short, prose(700 + n, 90)]), None, None, None) for n in range(2)]
    texts = {row.doc_id: row.text for row in line_templates.drop_recurring_lines(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert passage in texts[0] and passage not in texts[1]
    assert short in texts[0] and short in texts[1]


def test_short_lines_recur_in_many_documents(spark):
    def text(n):
        return "\n".join([prose(800 + n, 40), "All rights reserved.", "", str(n), *["See below"] * (n < 9)])

    rows = [(n, text(n), None, None, None) for n in range(30)]
    texts = {row.doc_id: row.text for row in line_templates.drop_recurring_lines(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert texts == {n: text(n).replace("All rights reserved.\n", "" if n else "All rights reserved.\n") for n in range(30)}


def test_lines_of_odd_rows(odd_documents, no_documents):
    found = line_templates.drop_recurring_lines(odd_documents)
    assert sorted(found.columns) == sorted(odd_documents.columns)
    assert {(row.doc_id, row.text) for row in found.collect()} == {(row.doc_id, row.text) for row in odd_documents.collect()}
    assert line_templates.drop_recurring_lines(no_documents).count() == 0


def filled(capacities, weights, budget):
    """Siblings' budgets by handing out what is left again and again, as a plain loop."""
    given, left = dict.fromkeys(capacities, 0.0), budget
    while left > 1e-6 and (open_ := [k for k in capacities if given[k] < capacities[k] - 1e-9]):
        total, handed = sum(weights.get(k, 1.0) for k in open_), left
        for k in open_:
            more = min(capacities[k] - given[k], handed * weights.get(k, 1.0) / total)
            given[k] += more
            left -= more
    return given


@pytest.mark.parametrize("budget", [50, 400, 1000, 5000])
def test_shortages_go_to_siblings_first(spark, budget):
    leaves = {("a", "x"): 100, ("a", "y"): 300, ("a", "z"): 20, ("b", "x"): 900, ("b", "y"): 10, ("c", "x"): 40}
    weights = {"top": {"a": 2.0, "b": 1.0}, "low": {"x": 3.0}}
    table = spark.createDataFrame([(*k, float(v)) for k, v in leaves.items()], "top string, low string, capacity double")
    found = {(r.top, r.low): r.budget for r in mixing.divide_budget(table, ["top", "low"], budget, weights).collect()}
    tops = filled({t: sum(v for k, v in leaves.items() if k[0] == t) for t in "abc"}, weights["top"], budget)
    for top, share in tops.items():
        below = filled({k: v for k, v in leaves.items() if k[0] == top}, {(top, "x"): 3.0}, share)
        assert {k: found[k] for k in below} == pytest.approx(below, abs=1e-3)


def test_documents_follow_the_weights_and_no_leaf_exceeds_its_budget(spark):
    rows = [(n, prose(n, 40), "en" if n % 4 else "fr", None, None) for n in range(3000)]
    table = spark.createDataFrame(rows, DOCUMENTS).withColumn("epoch", F.lit("mine"))
    size = mixing.estimated_tokens(F.col("text"))
    total = table.agg(F.sum(size)).first()[0]
    chosen = mixing.mix_documents(table, {"lang": F.col("lang")}, {}, budget_share=0.8, epochs=2, seed=5)
    tokens = {r.lang: r.t for r in chosen.groupBy("lang").agg(F.sum(size).alias("t")).collect()}
    assert tokens["en"] == pytest.approx(0.4 * total, rel=0.01) and tokens["en"] <= 0.4 * total
    assert tokens["fr"] == pytest.approx(0.4 * total, rel=0.01)
    epochs = {(r.lang, r.epoch): r["count"] for r in chosen.groupBy("lang", "epoch").count().collect()}
    assert epochs[("fr", 0)] == 750 and 0 < epochs[("fr", 1)] < 750 and ("en", 1) not in epochs
    again = mixing.mix_documents(table, {"lang": F.col("lang")}, {}, budget_share=0.8, epochs=2, seed=5)
    assert sorted(chosen.select("doc_id", "epoch").collect()) == sorted(again.select("doc_id", "epoch").collect())


def test_mixing_odd_rows(odd_documents, no_documents):
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    everything = mixing.mix_documents(odd_documents, levels, {}, budget_share=1.0)
    assert everything.count() == odd_documents.count()
    assert sorted(everything.columns) == sorted(odd_documents.columns)
    assert mixing.mix_documents(no_documents, levels, {}, budget_share=0.5).count() == 0
