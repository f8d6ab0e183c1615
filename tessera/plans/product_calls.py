"""All routine calls on products, each on the prices and flags that the earlier ones left.

An increase multiplies the price of its moment and rounds it, so a product's calls have to
be gone through in order. They are dealt out and sorted by product; a task holds the state
of one product at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Context, Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.requests import CALL_ORDER, array_requests, object_requests
from tessera.plans.bronze import bronze_from_raw
from tessera.sources import outputs
from tessera.sources.tables import read_raw, read_table

EXACT = Context(prec=60, rounding=ROUND_HALF_UP)
TOO_LARGE = Decimal(10) ** 14
HISTORY = "call_id bigint, product_id bigint, routine string, old_price decimal(18,4), new_price decimal(18,4), changed_at timestamp_ntz"


def product_steps(calls: DataFrame, products: DataFrame) -> DataFrame:
    """One row for each call and product that it names, itself or by category, with the state before all calls."""
    sets = object_requests(calls, "update_price", {"ProductId": "bigint", "NewPrice": "decimal(18,4)"}).select(
        *CALL_ORDER, F.lit("update_price").alias("routine"), F.col("ProductId").alias("product_id"), F.struct("NewPrice").alias("price"))
    patches = array_requests(calls, "patch_products", {"ProductId": "bigint", "NewPrice": "decimal(18,4)", "IsActive": "boolean"})
    # Of several elements for a product, the last that gives a value counts.
    last = {c: F.max(F.when(F.col(c).isNotNull(), F.struct("pos", c))) for c in ("NewPrice", "IsActive")}
    patches = patches.groupBy(*CALL_ORDER, F.lit("patch_products").alias("routine"), F.col("ProductId").alias("product_id")).agg(
        last["NewPrice"].alias("_p"), last["IsActive"].getField("IsActive").alias("active")).withColumn(
        "price", F.when(F.col("_p").isNotNull(), F.struct(F.col("_p.NewPrice").alias("NewPrice")))).drop("_p")
    rises = object_requests(calls, "reprice_category", {"CategoryId": "bigint", "PctIncrease": "decimal(20,10)"}).select(
        *CALL_ORDER, F.lit("reprice_category").alias("routine"), F.col("CategoryId").alias("category_id"), F.col("PctIncrease").alias("rise"))
    rises = rises.join(products.select("category_id", "product_id"), "category_id").drop("category_id")
    steps = sets.unionByName(patches, allowMissingColumns=True).unionByName(rises, allowMissingColumns=True)
    return steps.join(products.select("product_id", "list_price", "is_active"), "product_id")


def _price_changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Go through sorted steps; an increase without a valid result changes nothing."""
    product, price, active = None, None, None
    for batch in batches:
        rows = []
        for step in batch.to_pylist():
            if step["product_id"] != product:
                product, price, active = step["product_id"], step["list_price"], step["is_active"]
            old = price
            if step["price"] is not None:
                price = step["price"]["NewPrice"]
            elif step["rise"] is not None and active and price is not None:
                risen = EXACT.quantize(EXACT.multiply(price, EXACT.add(1, step["rise"])), Decimal("0.0001"))
                price = risen if abs(risen) < TOO_LARGE else price
            active = active if step["active"] is None else step["active"]
            if old != price or step["routine"] == "update_price":
                rows.append((step["call_id"], product, step["routine"], old, price, step["called_at"]))
        if rows:
            money = pa.decimal128(18, 4)
            types = [pa.int64(), pa.int64(), pa.string(), money, money, pa.timestamp("us")]
            yield pa.RecordBatch.from_arrays([pa.array(column, t) for column, t in zip(zip(*rows), types)],
                                             ["call_id", "product_id", "routine", "old_price", "new_price", "changed_at"])


def apply_product_calls(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Price history of all product calls, in which each price continues from the one before.

    Also writes the products with their final prices and active flags.
    """
    folder = outputs.run_folder(spark, "apply_product_calls", out)
    products = outputs.saved(bronze_from_raw(read_raw(spark, tables_dir), "products").where("product_id is not null"),
                             folder, "before/products")
    steps = outputs.saved(product_steps(read_table(spark, tables_dir, "proc_calls"), products), folder, "steps")
    changes = steps.repartition("product_id").sortWithinPartitions("product_id", *CALL_ORDER).mapInArrow(_price_changes, HISTORY)
    history = outputs.saved(changes, folder, "price_changes")
    prices = history.groupBy("product_id").agg(F.max(F.struct("changed_at", "call_id", "new_price")).alias("_p"))
    flags = steps.where("active is not null").groupBy("product_id").agg(F.max(F.struct(*CALL_ORDER, "active")).alias("_a"))
    after = products.join(prices, "product_id", "left").join(flags, "product_id", "left")
    outputs.saved(after.withColumn("list_price", F.when(F.col("_p").isNotNull(), F.col("_p.new_price")).otherwise(F.col("list_price")))
                  .withColumn("is_active", F.coalesce("_a.active", "is_active")).select(*products.columns), folder, "products")
    outputs.appended(history, folder, "price_history")
    return history
