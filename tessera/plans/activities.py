"""CRM activities, traced to the accounts that they concern."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.bronze import bronze_set
from tessera.sources.tables import read_raw, read_table

COUNTED = {"calls": "CALL", "emails": "EMAIL", "meetings": "MEETING", "notes": "NOTE", "stage_changes": "STAGE_CHANGE"}


def activities_by_account(log: DataFrame, accounts: DataFrame, contacts: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Activity of every account, its contacts and its opportunities.

    What an entity id refers to depends on the row's type, so the three tables become one
    list of entities, and one join finds the account. Activities without one share a row.
    """
    a = accounts.where("account_id is not null").select("account_id", "account_code", "name", "region")
    entities = a.select(F.lit("ACCOUNT").alias("entity_type"), F.col("account_id").alias("entity_id"), "account_id")
    for kind, table, key in (("CONTACT", contacts, "contact_id"), ("OPPORTUNITY", opportunities, "opp_id")):
        owned = table.select(F.lit(kind).alias("entity_type"), F.col(key).alias("entity_id"), "account_id")
        entities = entities.unionByName(owned.join(a.select("account_id"), "account_id", "left_semi"))
    once = log.select("activity_id", "entity_type", "entity_id", "activity_type", "performed_by", "activity_ts") \
        .dropDuplicates(["activity_id"])
    found = once.join(entities, ["entity_type", "entity_id"], "left").groupBy("account_id").agg(
        F.count(F.lit(1)).alias("activity_count"),
        *[F.count_if(F.col("activity_type") == kind).alias(name) for name, kind in COUNTED.items()],
        F.count_distinct("performed_by").alias("performer_count"),
        F.min("activity_ts").alias("first_activity_ts"), F.max("activity_ts").alias("last_activity_ts"))
    counts = ["activity_count", *COUNTED, "performer_count"]
    known = a.join(found, "account_id", "left")
    rest = found.where("account_id is null")
    return known.unionByName(rest, allowMissingColumns=True).select(
        *a.columns, *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], "first_activity_ts", "last_activity_ts")


def account_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls, mails, meetings, notes and stage changes of every account."""
    b = bronze_set(read_raw(spark, tables_dir), "accounts", "contacts", "opportunities")
    return activities_by_account(read_table(spark, tables_dir, "crm_activity_log"), b["accounts"], b["contacts"],
                                 b["opportunities"])
