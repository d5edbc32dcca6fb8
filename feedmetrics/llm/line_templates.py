"""Removal of lines whose template recurs across documents.

Lines are parsed by a tree: the number of words, then the leading words, up to three quarters of the
line, or all of a long one, whose end is prose rather than a field. Words with a digit are variable wherever
they stand, unless most words have one: rows of numbers differ by them. Lines that end at the same leaf have
the same template; one that many documents hold is boilerplate or a copied passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmetrics.llm.near_duplicates import near_duplicates
from feedmetrics.llm.shared import look_up, repeated_ids, stored, with_row_ids

SHORT_BELOW = 5  # lines of fewer words often recur by chance
WHOLE_BELOW = 8  # lines of fewer words have no variable end
PROSE_FROM = 16  # and so have lines of at least so many
LONG_FROM = 12  # as many leading words without a digit never recur by chance
RECURRING_FROM = 3  # documents that must hold a line
LONG_RECURRING_FROM = 2  # and a long one
SHORT_RECURRING_FROM = 20  # and a short one
COPY_FROM = 0.5  # a document with this share of its words in recurring lines may be a copy

VARIABLE = re.compile(r"\S*[0-9]\S*")
LINES = "id {id}, template long, needed int, share double, lines array<int>"


def template(words: list[str]) -> tuple[int, int]:
    """The leaf of a line, a hash of its number of words and its leading words, and how many
    documents must hold it."""
    has_end = WHOLE_BELOW <= len(words) < PROSE_FROM
    leading = words[: -(-3 * len(words) // 4)] if has_end else words
    path = ["*" if VARIABLE.fullmatch(word) else word for word in leading]
    if 2 * path.count("*") > len(path):
        path = words
    if len(words) < SHORT_BELOW:
        needed = SHORT_RECURRING_FROM
    else:
        needed = LONG_RECURRING_FROM if len(path) - path.count("*") >= LONG_FROM else RECURRING_FROM
    return xxhash.xxh3_64_intdigest(f"{len(words)} {' '.join(path)}") - 2**63, needed


def document_templates(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    """The templates of each document's lines, how many documents must hold them, the lines that
    have them, and their share of the document's words."""

    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for one, body in zip(batch["id"], batch["text"], strict=True):
                lines: dict[tuple[int, int], list[int]] = {}
                weight: dict[tuple[int, int], int] = {}
                total = 0
                for number, line in enumerate(body.split("\n")):
                    words = line.split()
                    total += len(words)
                    if len(words) >= SHORT_BELOW or not all(map(VARIABLE.fullmatch, words)):  # short numbers say nothing
                        leaf = template(words)
                        lines.setdefault(leaf, []).append(number)
                        weight[leaf] = weight.get(leaf, 0) + len(words)
                rows += [(one, *leaf, weight[leaf] / total, numbers) for leaf, numbers in lines.items()]
            if rows:
                yield pd.DataFrame(rows, columns=["id", "template", "needed", "share", "lines"])

    rows = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).dropna()
    return rows.mapInPandas(parsed, LINES.format(id=rows.schema["id"].dataType.simpleString()))


def recurring_lines(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document with recurring lines to drop: id and ``dropped_lines``, their numbers from 0.

    The document of the smallest id keeps a recurring line, all others lose it. Of the documents made
    up mostly of recurring lines, near duplicates of one another stay whole, for a comparison of
    whole documents to judge, which couldn't recognise their remains.
    """
    found = stored(document_templates(documents, doc_id, text), "line-templates")
    recurring = found.groupBy("template", "needed").agg(F.count("*").alias("documents"), F.min("id").alias("keeper"))
    recurring = recurring.where("documents >= needed").drop("documents", "needed")
    lost = F.when(F.col("id") != F.col("keeper"), F.col("lines"))
    lines = found.join(recurring, "template").groupBy("id")
    lines = stored(lines.agg(F.sum("share").alias("share"), F.flatten(F.collect_list(lost)).alias("dropped_lines")), "recurring-lines")
    rows = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    suspects = lines.where(F.col("share") >= COPY_FROM).select("id", F.lit(True).alias("suspect"))
    suspects = stored(look_up(rows, suspects, "id").where("suspect").select("id", "text"), "compared-texts")
    compared = near_duplicates(suspects, doc_id="id", text="text")
    compared = stored(compared.select("id", "component"), "compared")
    groups = compared.groupBy("component").agg(F.count("*").alias("members")).where("members > 1")
    copies = compared.join(groups, "component").select("id")
    return lines.where(F.size("dropped_lines") > 0).drop("share").join(copies, "id", "left_anti")


def drop_recurring_lines(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents without the lines whose template recurs: in two or more of them for long lines, in 20 for those
    of fewer than five words, in three for others.

    All rows and columns stay; ``dropped_lines`` is added (or replaced): the numbers, from 0, of
    the lines taken out, null where there are none. Null texts and rows without an id stay as
    they are. Rows that share an id but not the text are documents of their own; exact copies of a row lose the same lines.
    """
    rows = with_row_ids(documents.drop("dropped_lines"), repeated_ids(documents, doc_id), doc_id, text, "line_owner_row")
    dropped = recurring_lines(rows, "line_owner_row", text).withColumnRenamed("id", "line_owner_row")
    rows = look_up(rows, dropped, "line_owner_row").drop("line_owner_row")
    kept = F.filter(F.split(text, "\n", -1), lambda line, number: ~F.array_contains("dropped_lines", number))
    return rows.withColumn(text, F.when(F.col("dropped_lines").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n")))
