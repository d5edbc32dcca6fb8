"""Mixing sources to target weights through a tree of domains, languages and sources.

The token budget flows down the tree: siblings share their parent's budget by weight, and what
one of them can't supply goes to its siblings first. Only when a whole family falls short does
the rest reach the parent's siblings. Each leaf then fills its budget from epochs, seeded
orders of its documents: whole ones, and the first tokens of one more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmetrics.llm.shared import stored

PARTS = 12  # bits of a document's place in an epoch that are summed up before single documents


def estimated_tokens(text: Column) -> Column:
    """A quarter of the UTF-8 bytes, and at least one token for any document."""
    return F.greatest(F.lit(1), F.ceil(F.octet_length(F.coalesce(text, F.lit(""))) / 4)).cast("long")


def divide_budget(leaves: DataFrame, levels: list[str], budget: float, weights: dict[str, dict[str, float]]) -> DataFrame:
    """Add each leaf's ``budget`` to a table of leaves: the ``levels`` and a ``capacity`` in tokens.

    Weights are given by level and name; a missing one is 1, and 0 leaves a name out. Among siblings in order of
    capacity for their weight, ``share`` is what a unit of weight gets if all before are used up;
    its greatest value is the share at which the parent's budget is spent.
    """
    family: list[str] = []
    parents = None
    for level in levels:
        given = F.create_map(*[F.lit(x) for pair in weights[level].items() for x in pair]) if weights.get(level) else None
        weight = F.coalesce(given[F.col(level)], F.lit(1.0)) if given is not None else F.lit(1.0)
        nodes = leaves.groupBy(*family, level).agg(F.sum("capacity").alias("capacity")).withColumn("weight", weight)
        nodes = nodes.join(parents, family) if parents is not None else nodes.withColumn("parent_budget", F.lit(float(budget)))
        siblings = Window.partitionBy(*family)
        by_supply = siblings.orderBy(F.try_divide("capacity", "weight").asc_nulls_last(), level)
        used = F.sum("capacity").over(by_supply.rowsBetween(Window.unboundedPreceding, 0)) - F.col("capacity")
        weight_left = F.sum("weight").over(by_supply.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("share", F.try_divide(F.col("parent_budget") - used, weight_left))
        filled = F.least(F.col("capacity"), F.col("weight") * F.coalesce(F.max("share").over(siblings), F.lit(0.0)))
        family = [*family, level]
        parents = nodes.withColumn("budget", F.greatest(filled, F.lit(0.0))).select(*family, F.col("budget").alias("parent_budget"))
    return leaves.join(parents.withColumnRenamed("parent_budget", "budget"), levels)


def _place(seed: int) -> Column:
    """A document's place in the order of its leaf's last epoch."""
    return F.xxhash64(F.lit(seed), "whole_epochs", "id")


def epoch_ends(sizes: DataFrame, plan: DataFrame, levels: list[str], seed: int) -> DataFrame:
    """For each leaf, the place at which its last, partial epoch ends.

    Tokens are first summed by the leading bits of the place. Only the documents of the part in
    which the budget runs out are then added up one by one, so no task sees a whole leaf.
    """
    placed = sizes.join(plan, levels).withColumn("place", _place(seed)).withColumn("part", F.shiftright("place", 64 - PARTS))
    parts = placed.groupBy(*levels, "part").agg(F.sum("tokens").alias("tokens"), F.first("rest").alias("rest"))
    before = F.sum("tokens").over(Window.partitionBy(*levels).orderBy("part")) - F.col("tokens")
    parts = parts.withColumn("before", before)
    last = parts.where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("tokens") > F.col("rest")))
    within = F.sum("tokens").over(Window.partitionBy(*levels).orderBy("place"))
    single = placed.join(last.select(*levels, "part", "before"), [*levels, "part"]).withColumn("within", within)
    return single.where(F.col("before") + F.col("within") > F.col("rest")).groupBy(*levels).agg(F.min("place").alias("end"))


def mix_documents(
    documents: DataFrame,
    levels: dict[str, Column],
    weights: dict[str, dict[str, float]],
    budget_share: float,
    epochs: int = 1,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Choose documents so that tokens follow ``weights``, within ``budget_share`` of all tokens.

    ``levels`` names the tree's levels from the top and says how a document gets its value; a
    null value counts as "unknown". Returns the chosen documents with their columns and
    ``epoch`` (from 0; an older column of that name is replaced). A document comes up to
    ``epochs`` times. A leaf stops before the first document that would exceed its budget.
    Rows of equal id are taken or left together, as are all rows without an id. A null text
    counts as one token. An empty table gives no rows.
    """
    names = [f"mix_{name}" for name in levels]
    leaf = {f"mix_{name}": F.coalesce(value.cast("string"), F.lit("unknown")) for name, value in levels.items()}
    sizes = stored(
        documents.select(F.col(doc_id).alias("id"), estimated_tokens(F.col(text)).alias("tokens"), *[v.alias(k) for k, v in leaf.items()]),
        "document-sizes",
    )
    leaves = stored(sizes.groupBy(*names).agg(F.sum("tokens").alias("supply")), "leaves")
    total = leaves.agg(F.sum("supply")).first()[0] or 0
    divided = divide_budget(
        leaves.withColumn("capacity", F.col("supply") * float(epochs)), names, total * budget_share,
        {f"mix_{name}": given for name, given in weights.items()},
    )
    # Sums of fractions may miss a whole epoch by a hair.
    whole = F.floor(F.col("budget") / F.col("supply") + 1e-9)
    plan = divided.select(*names, whole.alias("whole_epochs"), (F.col("budget") - whole * F.col("supply")).alias("rest"))
    plan = stored(plan, "leaf-budgets")
    ends = stored(plan.join(epoch_ends(sizes, plan, names, seed), names, "left").drop("rest"), "epoch-ends")
    ends = ends.withColumnsRenamed({"whole_epochs": "mix_whole_epochs", "end": "mix_end"})
    chosen = documents.withColumns(leaf).join(ends, names)
    in_last = F.xxhash64(F.lit(seed), "mix_whole_epochs", F.col(doc_id)) < F.col("mix_end")
    times = F.col("mix_whole_epochs") + F.when(in_last, 1).otherwise(0)
    chosen = chosen.withColumn("mix_times", times.cast("int")).where(F.col("mix_times") > 0)
    kept = [column for column in documents.columns if column != "epoch"]
    return chosen.select(*kept, F.explode(F.sequence(F.lit(0), F.col("mix_times") - 1)).alias("epoch"))
