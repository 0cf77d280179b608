"""Final reports: both commission methods side by side, and views built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import month_start, null_safe_total, sum_or_null
from ledgerline.operators.copies import expand_copies
from ledgerline.plans.counters import counter_commission_by_operator, counter_commission_by_source
from ledgerline.plans.tracked import KEYS, reported_commission_by_operator, reported_commission_by_source
from ledgerline.sources.tables import RawTables


def reconcile(left: DataFrame, right: DataFrame, keys: list[str], copies: str | None = None) -> DataFrame:
    """Full outer join of two commission tables on ``keys``.

    ``left`` and ``right`` each hold the keys and a ``commission`` column.
    Rows pair when every key is equal and non-NULL (so NULL keys appear once
    per side, unpaired); the key columns are coalesced from both sides. When
    ``right`` carries a ``copies`` column (identical rows collapsed), the join
    runs on the collapsed rows and each result row is repeated afterwards.
    """
    l = left.select(*keys, F.col("commission").alias("sol_1_commission"))
    extra = [F.col(copies).alias("_copies")] if copies else []
    r = right.select(*keys, F.col("commission").alias("sol_2_commission"), *extra)
    joined = l.join(r, keys, "full")
    out = joined.select(
        *keys, "sol_1_commission", "sol_2_commission",
        null_safe_total(F.col("sol_1_commission"), F.col("sol_2_commission"))
        .cast("bigint").alias("total_commission"), *([F.col("_copies")] if copies else []))
    return expand_copies(out, "_copies") if copies else out


def total_commission_by_source(tables: RawTables) -> DataFrame:
    """Daily report per (date, source): method 1, method 2 and their total."""
    return tables.memo("total_by_source", lambda: reconcile(
        reported_commission_by_source(tables).select(*KEYS, "commission"),
        counter_commission_by_source(tables, collapsed=True).select(*KEYS, "commission", "copies"),
        KEYS, copies="copies"))


def total_commission_by_operator(tables: RawTables) -> DataFrame:
    """Monthly report per (month, standard operator): both methods and their total."""
    return reconcile(reported_commission_by_operator(tables),
                     counter_commission_by_operator(tables), ["month", "operator"])


def commission_by_source_month(tables: RawTables) -> DataFrame:
    """The daily report summed per (month, source)."""
    return (total_commission_by_source(tables)
            .groupBy(month_start(F.col("date")).alias("month"), "marketing_source")
            .agg(sum_or_null("sol_1_commission").alias("sol_1_commission"),
                 sum_or_null("sol_2_commission").alias("sol_2_commission"),
                 sum_or_null("total_commission").alias("total_commission"),
                 F.countDistinct("date").alias("days")))


def top_sources_monthly(tables: RawTables, top: int = 10) -> DataFrame:
    """The ``top`` sources by total commission in each month, with their share.

    Ranked within each month partition; the month total for the share comes
    from the same partition, so no extra shuffle is needed.
    """
    monthly = commission_by_source_month(tables).where(F.col("marketing_source").isNotNull())
    by_month = Window.partitionBy("month")
    ranked = Window.partitionBy("month").orderBy(F.col("total_commission").desc_nulls_last(),
                                                 F.col("marketing_source").asc())
    month_total = F.sum("total_commission").over(by_month)
    return (monthly
            .withColumn("rank", F.row_number().over(ranked))
            .withColumn("share", F.when(month_total != 0,
                                        F.col("total_commission") / month_total))
            .where(F.col("rank") <= top)
            .select("month", F.col("rank").cast("int").alias("rank"), "marketing_source",
                    "total_commission", F.col("share").cast("double").alias("share")))


def method_comparison(tables: RawTables) -> DataFrame:
    """Per (month, source): both methods' sums, their difference, one-sided days."""
    report = total_commission_by_source(tables).where(F.col("marketing_source").isNotNull())
    only_1 = F.col("sol_1_commission").isNotNull() & F.col("sol_2_commission").isNull()
    only_2 = F.col("sol_2_commission").isNotNull() & F.col("sol_1_commission").isNull()
    sums = (report.groupBy(month_start(F.col("date")).alias("month"), "marketing_source")
            .agg(F.coalesce(F.sum("sol_1_commission"), F.lit(0)).cast("bigint").alias("sol_1"),
                 F.coalesce(F.sum("sol_2_commission"), F.lit(0)).cast("bigint").alias("sol_2"),
                 F.countDistinct(F.when(only_1, F.col("date"))).alias("only_1_days"),
                 F.countDistinct(F.when(only_2, F.col("date"))).alias("only_2_days")))
    return sums.select("month", "marketing_source", "sol_1", "sol_2",
                       (F.col("sol_2") - F.col("sol_1")).alias("difference"),
                       "only_1_days", "only_2_days")


def idle_day_fees(tables: RawTables) -> DataFrame:
    """Fixed fees paid under method 2 on days a source earned nothing."""
    idle = counter_commission_by_source(tables).where(
        (F.col("raw_earnings") == 0) & (F.col("commission") > 0))
    return (idle.groupBy(month_start(F.col("date")).alias("month"), "marketing_source")
            .agg(F.countDistinct("date").alias("idle_days"),
                 F.count(F.lit(1)).alias("idle_rows"),
                 F.sum("commission").cast("bigint").alias("fees")))


def commission_guard_hits(tables: RawTables) -> DataFrame:
    """Per method and source: rows whose formula value was negative or NULL."""
    def hits(priced: DataFrame, method: int) -> DataFrame:
        negative = F.col("formula_value") < 0
        return (priced.where(negative | F.col("formula_value").isNull())
                .groupBy("marketing_source")
                .agg(F.count(F.when(negative, 1)).alias("negative_days"),
                     F.count(F.when(F.col("formula_value").isNull(), 1)).alias("null_days"),
                     F.sum(F.when(negative, F.col("formula_value"))).cast("bigint")
                     .alias("lost_amount"))
                .select(F.lit(method).cast("int").alias("method"), "marketing_source",
                        "negative_days", "null_days", "lost_amount"))
    return hits(reported_commission_by_source(tables, keep_value=True), 1).unionByName(
        hits(counter_commission_by_source(tables, keep_value=True), 2))
