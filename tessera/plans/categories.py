"""Sales of categories together with all that lies below them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.bronze import bronze_set
from tessera.plans.staging import stage_order_items
from tessera.sources import outputs
from tessera.sources.tables import read_raw, read_table


def reachable(links: DataFrame, folder: str) -> DataFrame:
    """All pairs ``above, below`` joined by links in any number of steps.

    Each round joins the pairs with themselves and so doubles the steps covered: a chain
    of a thousand links takes ten rounds. Cycles end it too, as no new pairs appear.
    """
    pairs = outputs.saved(links.select(F.col("parent_category_id").alias("above"), F.col("child_category_id").alias("below"))
                          .where("above != below").distinct(), folder, "pairs")
    known, before = pairs.count(), -1
    while known != before:
        onward = pairs.select(F.col("above").alias("below"), F.col("below").alias("_end"))
        longer = pairs.join(onward, "below").select("above", F.col("_end").alias("below")).where("above != below")
        pairs = outputs.saved(pairs.unionByName(longer).distinct(), folder, "pairs")
        known, before = pairs.count(), known
    return pairs


def sales_by_subtree(categories: DataFrame, pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Revenue and orders of each category and its subtree; ``lines`` have their product's category."""
    named = categories.where("category_id is not null").select("category_id", "category_name")
    tree = pairs.withColumnRenamed("above", "category_id").join(named.select("category_id"), "category_id", "left_semi")
    tree = tree.unionByName(named.select("category_id", F.col("category_id").alias("below")))
    below = tree.join(named.select(F.col("category_id").alias("below"), F.lit(1).alias("_named")), "below", "left")
    own = lines.groupBy(F.col("category_id").alias("below")).agg(F.sum("line_total").alias("_revenue"))
    sums = below.join(own, "below", "left").groupBy("category_id").agg(
        (F.count("_named") - 1).alias("subcategory_count"),
        F.sum(F.when(F.col("below") == F.col("category_id"), F.col("_revenue"))).alias("own_revenue"),
        F.sum("_revenue").alias("total_revenue"))
    # An order counts once for a category, however many of its lines lie below.
    bought = lines.where("order_id is not null").select(F.col("category_id").alias("below"), "order_id").distinct()
    orders = tree.join(bought, "below").select("category_id", "order_id").distinct().groupBy("category_id").agg(
        F.count(F.lit(1)).alias("order_count"))
    return named.join(sums, "category_id").join(orders, "category_id", "left").select(
        "category_id", "category_name", "subcategory_count",
        *[F.coalesce(c, F.lit(0)).cast("decimal(28,4)").alias(c) for c in ("own_revenue", "total_revenue")],
        F.coalesce("order_count", F.lit(0)).alias("order_count"))


def category_sales_rollup(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Sales of every category with its subcategories at any depth."""
    b = bronze_set(read_raw(spark, tables_dir), "categories", "products", "order_items")
    lines = stage_order_items(b["order_items"]).where("order_item_id is not null").join(
        b["products"].where("category_id is not null").select("product_id", "category_id"), "product_id")
    pairs = reachable(read_table(spark, tables_dir, "category_links"), outputs.run_folder(spark, "category_sales_rollup", out))
    return sales_by_subtree(b["categories"], pairs, lines.select("category_id", "order_id", "line_total"))
