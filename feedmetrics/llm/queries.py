"""The operations over a folder of Parquet tables, one function of (spark, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmetrics.llm import nearest_vectors as nearest
from feedmetrics.llm import language, line_templates, mixing, near_duplicates, resampling, secrets, sharding, tokens, top_products, toxicity
from feedmetrics.llm.shared import look_up, shared_folder
from feedmetrics.sources.tables import read_table


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard, 0 to 7, of near-equal bytes, and its place in that shard."""
    documents = read_table(spark, folder, "documents")
    placed = sharding.shard_documents(documents, 8, shared_folder(spark, "slot-maps"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "map_version",
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings, by inner product, of every embedding whose id 20 divides."""
    return nearest.nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def top_embedding_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 largest integer products of every embedding whose id 50 divides."""
    return top_products.top_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and digests of its token ids and of the text they decode to."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = tokens.encode_documents(read_table(spark, folder, "documents").select("doc_id", "text"), vocabulary)
    return encoded.select(
        "doc_id", "encoded.n_tokens",
        F.sha2("encoded.token_ids", 256).alias("ids_sha256"), F.sha2("encoded.decoded", 256).alias("decoded_sha256"),
    )


def _held_out() -> Column:
    """The third of the documents that no model may learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def labelled_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled documents that may be learned from; no other text is moved."""
    return look_up(documents.where(~_held_out()), labels.select("doc_id", "toxic"), "doc_id").where("toxic IS NOT NULL")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones that aren't held out."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(documents, labelled_toxicity(documents, read_table(spark, folder, "labels")))
    predicted = (F.col("score") >= toxicity.TOXIC_FROM).cast("int").alias("predicted")
    return scored.select("doc_id", _held_out().alias("held_out"), "score", predicted)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that aren't held out."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    identified = language.fit_language_identifier(documents.where(~_held_out()))
    found = documents.select("doc_id", _held_out().alias("held_out"), identified(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def _count_of(kind: str) -> Column:
    return F.size(F.filter("spans", lambda span: span.kind == kind)).cast("long").alias(f"n_{kind}")


def _listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the known forms, and all spans."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    find = secrets.fit_secret_finder(secrets.sample_tokens(documents))
    found = documents.select("doc_id", find(F.col("text")).alias("spans"))
    known = F.filter("spans", lambda s: s.kind != secrets.RANDOM)
    return found.select(
        "doc_id", _count_of("assign"), _count_of("access"), _count_of("hex"),
        F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
    )


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that recur across documents."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_templates.drop_recurring_lines(documents)


MIX_WEIGHTS = {"domain": {"note": 1.0, "article": 3.0, "book": 2.0}, "lang": {"en": 3.0}}


def mixing_levels() -> dict[str, Column]:
    """The tree that sources are mixed by; documents of similar length form a domain."""
    length = F.length("text")
    domain = F.when(length >= 10_000, "book").when(length >= 1_000, "article").otherwise("note")
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents chosen so that domains, languages and sources reach their weights, in up to two epochs."""
    documents = read_table(spark, folder, "documents")
    chosen = mixing.mix_documents(documents, mixing_levels(), MIX_WEIGHTS, budget_share=0.8, epochs=2)
    return chosen.select("doc_id", *[value.alias(name) for name, value in mixing_levels().items()],
                         mixing.estimated_tokens(F.col("text")).alias("tokens"), "epoch")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's component of near duplicates by two-word shingles, and whether it stays."""
    found = near_duplicates.near_duplicates(read_table(spark, folder, "documents"), words=2)
    return found.select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"),
    )


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight towards the benchmark texts, and the rank of the tenth that is drawn."""
    documents, target = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    scored = resampling.score_documents(documents, target, seed=2024)
    return scored.select("doc_id", "n_features", "weight", "score", "rank")
