"""JSON and XML documents built from parent and child rows.

Children are aggregated per parent key first (``collect_list`` of structs,
combined map-side), sorted inside the array, joined to the parent and
serialised last with ``to_json`` / ``to_xml`` -- no Python in the path.  A
parent's document is one value, so a very large parent (the hot customer,
the hot warehouse) yields one large row; the rows feeding it are still
aggregated in parallel before the final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.bronze import bronze_set
from tessera.sources.tables import read_raw

KEEP_NULLS = {"ignoreNullFields": "false"}


def order_lines(items: DataFrame, products: DataFrame) -> DataFrame:
    p = products.select("product_id", F.col("sku").alias("_sku"))
    rows = items.join(p, "product_id", "left")
    line = F.struct(F.col("order_item_id").alias("OrderItemId"),
                    F.col("product_id").alias("ProductId"),
                    F.col("quantity").alias("Quantity"),
                    F.col("unit_price").alias("UnitPrice"),
                    F.col("line_total").alias("LineTotal"),
                    F.col("_sku").alias("SKU"))
    grouped = rows.groupBy("order_id").agg(F.array_sort(F.collect_list(line)).alias("_l"))
    return grouped.select("order_id", F.to_json("_l", KEEP_NULLS).alias("lines_json"))


def order_lines_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One JSON array of line objects per order."""
    raw = read_raw(spark, tables_dir)
    bronze = bronze_set(raw, "order_items", "products")
    return order_lines(bronze["order_items"], bronze["products"])


def bundles(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per customer: profile, orders newest first, and all lines of those orders."""
    order_struct = F.struct(F.col("order_date").alias("OrderDate"),
                            F.col("order_id").alias("OrderId"),
                            F.col("status").alias("Status"),
                            F.col("total_amount").alias("TotalAmount"))
    per_customer_orders = orders.groupBy("customer_id").agg(
        F.reverse(F.array_sort(F.collect_list(order_struct))).alias("_o"))
    owner = orders.select("order_id", "customer_id")
    line_struct = F.struct(F.col("order_item_id").alias("OrderItemId"),
                           F.col("order_id").alias("OrderId"),
                           F.col("product_id").alias("ProductId"),
                           F.col("quantity").alias("Quantity"),
                           F.col("unit_price").alias("UnitPrice"),
                           F.col("line_total").alias("LineTotal"))
    per_customer_lines = (items.join(owner, "order_id")
                          .groupBy("customer_id")
                          .agg(F.array_sort(F.collect_list(line_struct)).alias("_li")))

    def reorder(o):
        return F.struct(o.getField("OrderId").alias("OrderId"),
                        o.getField("OrderDate").alias("OrderDate"),
                        o.getField("Status").alias("Status"),
                        o.getField("TotalAmount").alias("TotalAmount"))

    doc = F.struct(
        F.struct(F.col("customer_id").alias("CustomerId"),
                 F.col("customer_code").alias("CustomerCode"),
                 F.col("full_name").alias("FullName"),
                 F.col("email").alias("Email"),
                 F.col("country").alias("Country")).alias("Customer"),
        F.transform(F.coalesce("_o", F.array()), reorder).alias("Orders"),
        F.coalesce("_li", F.array()).alias("Lines"))
    return (customers.join(per_customer_orders, "customer_id", "left")
                     .join(per_customer_lines, "customer_id", "left")
                     .select("customer_id", F.to_json(doc, KEEP_NULLS).alias("bundle_json")))


def customer_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One JSON document per customer."""
    raw = read_raw(spark, tables_dir)
    bronze = bronze_set(raw, "customers", "orders", "order_items")
    return bundles(bronze["customers"], bronze["orders"],
                   bronze["order_items"])


def order_documents(orders: DataFrame, customers: DataFrame, items: DataFrame,
                    products: DataFrame) -> DataFrame:
    """OrderBundle/Order XML per order with its customer and lines."""
    p = products.select("product_id", "sku", "product_name")
    line = F.struct(F.col("order_item_id").alias("OrderItemId"),
                    F.col("quantity").alias("Quantity"),
                    F.col("unit_price").alias("UnitPrice"),
                    F.col("line_total").alias("LineTotal"),
                    F.col("sku").alias("SKU"),
                    F.col("product_name").alias("ProductName"))
    lines = (items.join(p, "product_id")
                  .groupBy("order_id").agg(F.array_sort(F.collect_list(line)).alias("_lines")))
    c = customers.select("customer_id",
                         F.struct(F.col("customer_code").alias("CustomerCode"),
                                  F.col("full_name").alias("FullName"),
                                  F.col("country").alias("Country")).alias("_cust"))
    order = F.struct(F.col("order_id").alias("OrderId"),
                     F.col("order_date").alias("OrderDate"),
                     F.col("status").alias("Status"),
                     F.col("total_amount").alias("TotalAmount"),
                     F.col("_cust").alias("Customer"),
                     F.col("_lines").alias("Line"))
    return (orders.join(c, "customer_id", "left").join(lines, "order_id", "left")
                  .select("order_id", F.to_xml(F.struct(order.alias("Order")),
                                               {"rowTag": "OrderBundle"}).alias("xml")))


def order_xml(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One XML document per order."""
    raw = read_raw(spark, tables_dir)
    bronze = bronze_set(raw, "orders", "customers", "order_items", "products")
    return order_documents(bronze["orders"], bronze["customers"],
                           bronze["order_items"],
                           bronze["products"])


def stock_documents(movements: DataFrame, warehouses: DataFrame,
                    skus: DataFrame) -> DataFrame:
    """Warehouse XML listing its movements; NULL reasons become empty text."""
    w = warehouses.select("wh_id", "wh_code")
    s = skus.select("sku_id", "sku_code")
    move = F.struct(F.col("wh_code").alias("WhCode"), F.col("sku_code").alias("SkuCode"),
                    F.col("qty_change").alias("QtyChange"),
                    F.coalesce(F.col("reason"), F.lit("")).alias("Reason"))
    moves = (movements.join(s, "sku_id").join(w, "wh_id")
                      .groupBy("wh_id").agg(F.collect_list(move).alias("_m")))
    return (warehouses.select("wh_id").join(moves, "wh_id", "left")
                      .select("wh_id", F.to_xml(F.struct(F.coalesce("_m", F.array())
                                                         .alias("Move")),
                                                {"rowTag": "Warehouse"}).alias("xml")))


def stock_xml(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One XML document per warehouse."""
    raw = read_raw(spark, tables_dir)
    bronze = bronze_set(raw, "stock_movements", "warehouses", "sku")
    return stock_documents(bronze["stock_movements"],
                           bronze["warehouses"], bronze["sku"])
