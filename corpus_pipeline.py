"""From raw documents to token ids: the stages a training corpus goes through.

``run(spark, folder)`` applies them in order to the ``documents`` table of a folder. Each stage
takes (spark, documents, folder) and gets what the one before kept; its result is written to
shared storage and read again, so that a lost executor never costs an earlier stage.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmetrics.llm import line_templates, mixing, near_duplicates, queries, tokens, toxicity
from feedmetrics.llm.shared import look_up, noting_stored, remove_stored, repeated_ids, stored, with_row_ids
from feedmetrics.sources.tables import read_table


_left_over: list[str] = []


def _stage(work: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """A stage that first deletes what the stage before stored for its own use; that one's result has been written by now."""

    @functools.wraps(work)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        remove_stored(spark, _left_over)
        with noting_stored(_left_over):
            return work(spark, docs, sf_dir)

    return run_stage


@_stage
def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't read as toxic, judged by the labelled ones; those without text stay, and so do repeated rows."""
    rows = docs.withColumn("toxicity_row", F.xxhash64("doc_id", "text"))  # rows may repeat an id with another text
    labelled = queries.labelled_toxicity(docs.select("doc_id", "text"), read_table(spark, sf_dir, "labels"))
    scored = toxicity.score_toxicity(rows.select("toxicity_row", "text"), labelled, row_id="toxicity_row")
    toxic = scored.where(F.col("score") >= toxicity.TOXIC_FROM).select("toxicity_row").distinct()
    toxic = stored(toxic.withColumn("found_toxic", F.lit(True)), "toxic-rows")
    return look_up(rows, toxic, "toxicity_row").where("found_toxic IS NULL").select(docs.columns)


@_stage
def without_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that recur across them; n_chars follows the shorter text."""
    shortened = line_templates.drop_recurring_lines(docs)
    n_chars = F.when(F.col("dropped_lines").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast("long")
    return shortened.withColumn("n_chars", n_chars).select(docs.columns)


@_stage
def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group of near duplicates, and one of each set of repeated rows.

    Documents that share an id but not the text are told apart. Those without text stay.
    """
    repeated = repeated_ids(docs, "doc_id")
    rows = with_row_ids(docs, repeated, "doc_id", "text", "duplicate_row")
    found = near_duplicates.near_duplicates(rows.select("duplicate_row", "text"), doc_id="duplicate_row").where("id != component")
    found = stored(found.select(F.col("id").alias("duplicate_row"), F.lit(True).alias("is_duplicate")).distinct(), "duplicates")
    kept = look_up(rows, found, "duplicate_row").where("is_duplicate IS NULL").select(docs.columns)
    if repeated is None:
        return kept
    marked = look_up(kept, repeated.withColumn("id_repeats", F.lit(True)), "doc_id")
    once = marked.where("id_repeats").dropDuplicates(docs.columns)
    return once.union(marked.where("id_repeats IS NULL")).select(docs.columns)


@_stage
def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose tokens follow the weights of domains, languages and sources; none comes twice."""
    chosen = mixing.mix_documents(docs, queries.mixing_levels(), queries.MIX_WEIGHTS, budget_share=0.8)
    return chosen.select(docs.columns)


@_stage
def tokenised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = tokens.encode_documents(docs.select("doc_id", "lang", "source", "text"), vocabulary)
    return encoded.select("doc_id", "lang", "source", "encoded.n_tokens", "encoded.token_ids", F.col("encoded.decoded").alias("text"))


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_recurring_lines),
    ("near duplicates", without_near_duplicates),
    ("mixing", mixed),
    ("tokens", tokenised),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
