"""The combined schema of all landed files, and reading them under it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import routing
from tessera.sources import outputs
from tessera.sources.tables import read_raw

# Numbers with 18 decimal places; larger ones than these hold do not fit into 64 bits.
NUMBER = "decimal(38,18)"


def merge_schemas(raw: DataFrame) -> DataFrame:
    """One row per source table and field, with the narrowest type that fits all its values.

    Types are combined by counts, so the order of files does not matter. Output:
    source_table, field, data_type (boolean, bigint, decimal or string; null if the field
    never has a value), nullable, file_count, and first and last landing time.
    """
    rows = raw.withColumn("source_table", routing.source_table_expr()).where("source_table is not null") \
        .select("source_table", "_file", "_loaded_at", F.try_parse_json("v").alias("_v"))
    totals = rows.groupBy("source_table").agg(F.count(F.lit(1)).alias("_rows"))
    fields = rows.lateralJoin(rows.sparkSession.tvf.variant_explode(F.col("_v").outer())) \
        .select("source_table", "_file", "_loaded_at", F.col("key").alias("field"),
                F.schema_of_variant("value").alias("_kind"), F.col("value").try_cast("string").alias("_text"))
    number = F.col("_kind").rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    exact = F.col("_text").try_cast(NUMBER)
    whole = number & (exact == F.floor(exact)) & exact.cast("decimal(38,0)").try_cast("bigint").isNotNull()
    counts = {"_values": F.col("_kind") != "VOID", "_booleans": F.col("_kind") == "BOOLEAN", "_numbers": number,
              "_whole": F.coalesce(whole, F.lit(False))}
    # First by file, which counts each file once without holding a set of names.
    by_file = fields.groupBy("source_table", "field", "_file").agg(
        *[F.count_if(test).alias(name) for name, test in counts.items()],
        F.min("_loaded_at").alias("first_loaded_at"), F.max("_loaded_at").alias("last_loaded_at"))
    found = by_file.groupBy("source_table", "field").agg(
        *[F.sum(name).alias(name) for name in counts], F.count(F.lit(1)).alias("file_count"),
        F.min("first_loaded_at").alias("first_loaded_at"), F.max("last_loaded_at").alias("last_loaded_at"))
    kind = F.when(F.col("_values") == 0, F.lit(None))
    for name, data_type in (("_booleans", "boolean"), ("_whole", "bigint"), ("_numbers", "decimal")):
        kind = kind.when(F.col(name) == F.col("_values"), data_type)
    return found.where("field is not null").join(totals, "source_table").select(
        "source_table", "field", kind.otherwise("string").alias("data_type"),
        (F.col("_values") < F.col("_rows")).alias("nullable"), "file_count", "first_loaded_at", "last_loaded_at")


def _typed(field: str, data_type: str | None) -> Column:
    text = F.col("_m").getItem(field)
    if data_type == "bigint":  # 5.0 is whole
        text = text.try_cast(NUMBER)
    return text.try_cast(NUMBER if data_type == "decimal" else data_type or "string").alias(field)


def read_combined(raw: DataFrame, catalog: DataFrame, source_table: str) -> DataFrame:
    """All landed rows of a table with every field of the catalogue, null where a file lacks it."""
    fields = catalog.where(F.col("source_table") == source_table).orderBy("field").collect()
    rows = raw.withColumn("_t", routing.source_table_expr()).where(F.col("_t") == source_table)
    return routing.parse_once(rows.drop("_t")).select("_file", *[_typed(f.field, f.data_type) for f in fields])


def catalog_landed_files(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Combined schema of all landed files; fields that newer files lack are kept and listed apart."""
    folder = outputs.run_folder(spark, "catalog_landed_files", out)
    catalog = outputs.saved(merge_schemas(read_raw(spark, tables_dir)), folder, "catalog")
    newest = catalog.groupBy("source_table").agg(F.max("last_loaded_at").alias("newest"))
    outputs.saved(catalog.join(newest, "source_table").where("last_loaded_at < newest")
                  .select("source_table", "field", "last_loaded_at", "newest"), folder, "lapsed_fields")
    return catalog.select("source_table", "field", "data_type", "nullable", "file_count")
