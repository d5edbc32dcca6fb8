"""Retail invoice lines: identifiers, line totals, discounts and country totals.

Input lines carry every field as text (``_c0`` is the header-less client id
column). All derived values are lenient: text that is not a number gives NULL,
never an error.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmetrics.functions.columns import (
    integer_divide,
    lenient_double,
    lenient_int,
    round_half_up,
    timestamp_literal,
)
from feedmetrics.operators.ranking import count_lower

# Discount rules: amounts, not percentages.
FLAT_DISCOUNT = 3  # taken off totals above FLAT_THRESHOLD
FLAT_THRESHOLD = 15.0
TIER_LOW, TIER_HIGH = 15.0, 20.0  # 0 below LOW, 3 from LOW to HIGH inclusive, 4 above
CONSTANT_VALUE = 50
UNDISCOUNTED_COUNTRIES: tuple[str, ...] = ("United Kingdom", "France", "USA")


def retail_identifiers(lines: DataFrame) -> DataFrame:
    """Client, stock code and invoice number as 32-bit integers; non-numbers give NULL."""
    return lines.select(
        lenient_int("_c0").alias("client_id"),
        lenient_int("StockCode").alias("stock_code"),
        lenient_int("InvoiceNo").alias("invoice_no"),
    )


def retail_enrich(lines: DataFrame, now=None, keep: Sequence[str] = ()) -> DataFrame:
    """Pass the line through and add order key, line total, audit time and discounts.

    ``_c0`` becomes ``client_id`` and StockCode an integer (codes with letters
    become NULL). line_total rounds Quantity x UnitPrice half up to 2 places;
    flat_discount is 3 above 15 (0 for NULL); net_total subtracts only the flat
    discount; tier_discount is 0 below 15, 3 for 15..20, 4 above 20, NULL for NULL.
    ``keep`` names further input columns carried unchanged, after the others.
    """
    line_total = round_half_up(lenient_double("Quantity") * lenient_double("UnitPrice"), 2)
    enriched = lines.select(
        F.col("_c0").alias("client_id"),
        "InvoiceNo",
        lenient_int("StockCode").alias("StockCode"),
        "Description",
        "Quantity",
        "InvoiceDate",
        "UnitPrice",
        "Country",
        F.lit(CONSTANT_VALUE).alias("constant_value"),
        F.concat_ws("|", F.col("InvoiceNo"), F.col("_c0")).alias("order_key"),
        line_total.alias("line_total"),
        timestamp_literal(now).alias("created_at"),
        *keep,
    )
    total = F.col("line_total")
    flat = F.when(total > FLAT_THRESHOLD, F.lit(FLAT_DISCOUNT)).otherwise(F.lit(0))
    tier = F.when(total < TIER_LOW, F.lit(0)).when(total <= TIER_HIGH, F.lit(3)).when(total > TIER_HIGH, F.lit(4))
    added = enriched.withColumn("flat_discount", flat).withColumns(
        {"net_total": total - F.col("flat_discount"), "tier_discount": tier}
    )
    return added.select(*[c for c in added.columns if c not in keep], *keep)


def retail_undiscounted(enriched: DataFrame, countries: Iterable[str] = UNDISCOUNTED_COUNTRIES) -> DataFrame:
    """Enriched lines with tier discount 0 in the listed countries (exact names)."""
    return enriched.where((F.col("tier_discount") == 0) & F.col("Country").isin(list(countries)))


def country_totals(enriched: DataFrame) -> DataFrame:
    """Lines and summed net totals per Country as stored; NULL country is one group."""
    return enriched.groupBy("Country").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("net_total").alias("net_sum"),
    )


def invoice_totals(enriched: DataFrame) -> DataFrame:
    """Lines and summed net totals per invoice number, cancellations flagged.

    A 'C' prefix marks a cancellation, whose quantities are negative; keeping the
    flag lets reports separate sales from returns. NULL invoice numbers form one group.
    """
    return enriched.groupBy("InvoiceNo").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("net_total").alias("net_sum"),
        F.coalesce(F.col("InvoiceNo").startswith("C"), F.lit(False)).alias("is_cancellation"),
    )


def full_packs(lines: DataFrame, pack_size: int = 12) -> DataFrame:
    """Quantity as an integer and the whole packs it fills, truncated toward zero.

    A zero pack size fails the query.
    """
    quantity = lenient_int("Quantity")
    return lines.select(quantity.alias("quantity"), integer_divide(quantity, pack_size).alias("full_packs"))


def retail_stock_check(lines: DataFrame, stock_items: DataFrame, now=None) -> DataFrame:
    """Enriched lines with their stock code as text, whether the item list has it, and the item's
    name and category.

    Codes match exactly, case and spaces included. A NULL code gives NULL in all four columns.
    """
    enriched = retail_enrich(lines.withColumn("stock_text", F.col("StockCode")), now, keep=["stock_text"])
    items = stock_items.select("stock_code", "item_name", "category")
    checked = enriched.join(items, F.col("stock_text") == F.col("stock_code"), "left")
    known = F.when(F.col("stock_text").isNotNull(), F.col("stock_code").isNotNull()).alias("known_code")
    return checked.select(*enriched.columns, known, "item_name", "category")


def unknown_codes(checked: DataFrame) -> DataFrame:
    """Stock codes that the item list lacks, with their number of lines."""
    return checked.where("NOT known_code").groupBy("stock_text").agg(F.count(F.lit(1)).alias("line_count"))


def _is_purchase() -> Column:
    """Whether a line belongs to an invoice that isn't a cancellation."""
    return F.col("InvoiceNo").isNotNull() & ~F.col("InvoiceNo").startswith("C")


def basket_rules(lines: DataFrame, least_support: float = 0.01) -> DataFrame:
    """For each pair of stock codes bought together: how much buying one raises the chance of the other.

    A basket is the set of codes on one invoice, cancellations left out. A row is an ordered pair found in at least
    ``least_support`` of all baskets. A pair is no more frequent than either of its codes, so rare codes go before
    pairs are formed: at most (average basket / ``least_support``) codes are left, however long an invoice is.
    """
    items = lines.where(_is_purchase() & F.col("StockCode").isNotNull()).select("InvoiceNo", F.col("StockCode").alias("code")).distinct()
    baskets = items.agg(F.count_distinct("InvoiceNo")).first()[0]

    def share(count: str) -> Column:
        return F.col(count) / F.lit(max(baskets, 1))

    codes = items.groupBy("code").agg(F.count(F.lit(1)).alias("code_count")).where(share("code_count") >= least_support)
    kept = items.join(codes, "code").groupBy("InvoiceNo").agg(F.sort_array(F.collect_list("code")).alias("codes"))
    first = kept.select("codes", F.posexplode("codes").alias("place", "bought"))
    both = first.select("bought", F.explode(F.slice("codes", F.col("place") + 2, F.size("codes"))).alias("also_bought"))
    pairs = both.groupBy("bought", "also_bought").agg(F.count(F.lit(1)).alias("pair_count")).where(share("pair_count") >= least_support)
    both_ways = F.explode(F.array(F.array("bought", "also_bought"), F.array("also_bought", "bought"))).alias("pair")
    pairs = pairs.select(both_ways, "pair_count").select(F.col("pair")[0].alias("bought"), F.col("pair")[1].alias("also_bought"), "pair_count")
    pairs = pairs.join(codes.toDF("bought", "bought_count"), "bought").join(codes.toDF("also_bought", "also_count"), "also_bought")
    confidence = F.col("pair_count") / F.col("bought_count")
    return pairs.select(
        "bought", "also_bought", "pair_count", share("pair_count").alias("support"), confidence.alias("confidence"),
        (confidence / share("also_count")).alias("lift"),
    )


def suggestions(lines: DataFrame, rules: DataFrame, top: int = 5) -> DataFrame:
    """For each client, up to ``top`` goods that they haven't bought, by what buyers of their goods also buy.

    ``rules`` are those of ``basket_rules``. A code counts with the most confident rule that leads to it from one of the
    client's goods; ``because_of`` is that rule's ``bought``. Equal confidence ranks the smaller code first.
    Cancellations and lines without a client or a code suggest nothing.
    """
    goods = lines.where(_is_purchase()).select(lenient_int("_c0").alias("client_id"), F.col("StockCode").alias("bought")).dropna().distinct()
    found = goods.join(rules.select("bought", "also_bought", "confidence"), "bought")
    found = found.select("client_id", F.col("also_bought").alias("suggested"), F.col("bought").alias("because_of"), "confidence")
    # A client's own goods come first among the reasons for a code, and so rule it out.
    owned = goods.select("client_id", F.col("bought").alias("suggested"), F.lit(None).cast("string").alias("because_of"), F.lit(float("inf")).alias("confidence"))
    reason = F.row_number().over(Window.partitionBy("client_id", "suggested").orderBy(F.desc("confidence"), "because_of"))
    best = found.union(owned).withColumn("reason", reason).where("reason = 1").where("because_of IS NOT NULL")
    rank = F.row_number().over(Window.partitionBy("client_id").orderBy(F.desc("confidence"), "suggested"))
    return best.withColumn("rank", rank).where(F.col("rank") <= top).select("client_id", "rank", "suggested", "because_of", "confidence")


def client_value(lines: DataFrame) -> DataFrame:
    """Every client with a purchase: their last day, number of invoices and spend, each with a score from 1 to 5.

    A score is the fifth of all clients that the value falls into, counted by how many have a lower one; equal values
    score equally. Spend counts cancellations too. ``lines`` holds the day of each line in its ``file_name``.
    """
    total = round_half_up(lenient_double("Quantity") * lenient_double("UnitPrice"), 2).try_cast("decimal(28,2)")
    day = F.regexp_extract("file_name", r"(\d{4}-\d{2}-\d{2})", 1).try_cast("date")
    known = lines.select(lenient_int("_c0").alias("client_id"), F.when(_is_purchase(), F.col("InvoiceNo")).alias("invoice"), day.alias("day"), total.alias("total"))
    clients = known.where("client_id IS NOT NULL").groupBy("client_id").agg(
        F.max(F.when(F.col("invoice").isNotNull(), F.col("day"))).alias("last_day"),
        F.count_distinct("invoice").alias("invoice_count"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("double").alias("spend"),
    )
    clients = clients.where("invoice_count > 0").checkpoint()
    scored, all_clients = clients, clients.count()
    for value, score in (("last_day", "recency_score"), ("invoice_count", "frequency_score"), ("spend", "spend_score")):
        fifth = F.floor(5 * F.col("lower") / F.lit(max(all_clients, 1))).cast("int") + 1
        scored = scored.join(count_lower(clients, value).select(value, fifth.alias(score)), value)
    return scored.select("client_id", "last_day", "invoice_count", "spend", "recency_score", "frequency_score", "spend_score")
