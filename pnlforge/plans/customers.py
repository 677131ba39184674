"""CRM and ERP customer records: coverage, mismatches and identity clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pnlforge import schemas
from pnlforge.operators.graph import connected_components
from pnlforge.operators.keyed import first_row_per_key, last_row_per_key
from pnlforge.plans.models import pl_lines, posted_lines_eur
from pnlforge.schemas import MONEY
from pnlforge.sources import landing
from pnlforge.sources.tables import Sources


def erp_only_customers(erp: DataFrame, crm: DataFrame) -> DataFrame:
    """ERP records whose account number has no CRM record (deleted ones count as present)."""
    crm_accounts = crm.select(F.col("account_number").alias("_a")).where(F.col("_a").isNotNull()).distinct()
    return erp.join(crm_accounts, F.col("account_number") == F.col("_a"), "left_anti").select(
        F.lower("id").alias("business_central_customer_id"),
        F.col("account_number").alias("customer_account_id"),
        F.col("currency").alias("customer_currency"),
        "country_code",
    )


def crm_erp_country_mismatch(crm: DataFrame, erp: DataFrame) -> DataFrame:
    """CRM/ERP record pairs of one account number whose countries disagree."""
    c = crm.select(F.col("id").alias("salesforce_customer_id"), F.col("account_number").alias("_a"),
                   "billing_country").where(F.col("_a").isNotNull() & F.col("billing_country").isNotNull())
    e = erp.select(F.lower("id").alias("business_central_customer_id"),
                   F.col("account_number").alias("customer_account_id"), "country_code").where(
        F.col("customer_account_id").isNotNull() & F.col("country_code").isNotNull()
    )
    j = c.join(e, F.col("_a") == F.col("customer_account_id"), "inner")
    def norm(x: str):
        return F.upper(F.trim(F.col(x)))

    return j.where(norm("billing_country") != norm("country_code")).select(
        "salesforce_customer_id", "business_central_customer_id", "customer_account_id",
        "billing_country", "country_code",
    )


def customer_identity_clusters(crm: DataFrame, erp: DataFrame) -> DataFrame:
    """Group CRM records, ERP records and account numbers that refer to one customer.

    Nodes are 'crm:<id>', 'erp:<lower-cased id>' and 'account:<number>';
    each record is linked to its account number, and components follow the
    links transitively. The cluster id is the smallest node key.
    """
    recs = crm.select(F.lit("crm").alias("node_type"), F.col("id").alias("node_id"), "account_number").unionByName(
        erp.select(F.lit("erp").alias("node_type"), F.lower("id").alias("node_id"), "account_number")
    ).where(F.col("node_id").isNotNull())
    key = F.concat(F.col("node_type"), F.lit(":"), F.col("node_id"))
    acct = F.concat(F.lit("account:"), F.col("account_number").cast(T.StringType()))
    edges = recs.where(F.col("account_number").isNotNull()).select(key.alias("src"), acct.alias("dst"))
    node_rows = recs.select("node_type", "node_id").unionByName(
        recs.where(F.col("account_number").isNotNull()).select(
            F.lit("account").alias("node_type"), F.col("account_number").cast(T.StringType()).alias("node_id")
        )
    ).distinct().withColumn("node", F.concat(F.col("node_type"), F.lit(":"), F.col("node_id")))
    comp = connected_components(node_rows.select("node"), edges)
    sized = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return node_rows.join(comp, "node").join(sized, "component").select(
        "node_type", "node_id", F.col("component").alias("cluster_id"), "cluster_size"
    )


def customer_master(src: Sources) -> DataFrame:
    """One row per account number in CRM, ERP or ledger, with one record of each system and the account's P&L.

    Live CRM records go before deleted ones, then the smallest id wins, as among ERP records. All
    sides meet in one aggregation by account, so several records never repeat an account's amounts.
    """
    account = F.col("account_number").alias("account")
    crm = src.salesforce_customers.select(account, F.struct(
        F.coalesce("is_deleted", F.lit(False)).alias("deleted"), "id", "name", F.col("billing_country").alias("country")).alias("crm"))
    erp = src.business_central_customers.select(account, F.struct(
        F.lower("id").alias("id"), F.col("id").alias("given"), "currency", F.col("country_code").alias("country")).alias("erp"))
    lines = pl_lines(posted_lines_eur(src, with_crm=False)).select(
        F.col("customer_account_id").alias("account"),
        *[F.when(F.col("account_type") == kind, F.col("amount_eur")).alias(kind.lower()) for kind in ("Revenue", "Expense")])
    rows = src.ledger.select(account)
    for side in (crm, erp, lines):
        rows = rows.unionByName(side, allowMissingColumns=True)
    found = rows.where("account is not null").groupBy("account").agg(
        F.min("crm").alias("crm"), F.min("erp").alias("erp"),
        *[F.coalesce(F.sum(kind), F.lit(0)).cast(MONEY).alias(f"{kind}_eur") for kind in ("revenue", "expense")])
    return found.select(
        F.col("account").alias("customer_account_id"), F.col("crm.id").alias("salesforce_customer_id"), F.col("erp.id").alias("business_central_customer_id"),
        F.col("crm.name").alias("customer_name"), F.coalesce("crm.country", "erp.country").alias("country"), F.col("erp.currency").alias("customer_currency"),
        "revenue_eur", "expense_eur", (F.col("revenue_eur") - F.col("expense_eur")).cast(MONEY).alias("net_eur"))


def customer_record_history(src: Sources, batches: DataFrame, staging: str) -> DataFrame:
    """Every version of each CRM customer with its period of validity and the revenue booked in it.

    The stored record comes first, then accepted landing records in load order. Of records that arrive at
    the same moment the last one counts, and one equal to the version before it is none. Revenue is summed
    by account and day before it meets the versions.
    """
    table, columns = "salesforce_customers", schemas.SALESFORCE_CUSTOMERS.names
    sent = landing.classified_records(landing.parse_batches(batches), table, {}).where("reason is null")
    landing_rows = landing.staged_accepted(sent, table)
    stored = first_row_per_key(landing.stored_rows(src.raw_in_file_order(table), table), "id", landing.ORDER)
    records = last_row_per_key(stored.unionByName(landing_rows), ["id", "_o_received"], landing.ORDER, null_keys=("_o_received",))
    order = Window.partitionBy("id").orderBy("_o_tier", "_o_received")
    content = F.struct(*columns)
    new = records.withColumn("_same", content.eqNullSafe(F.lag(content).over(order))).where("not _same")
    versions = new.withColumns({"version": F.row_number().over(order), "_next": F.lead("_o_received").over(order)}).select(
        F.col("id").alias("salesforce_customer_id"), "version", F.when(F.col("version") > 1, F.col("_o_received")).alias("valid_from"),
        F.col("_next").alias("valid_to"), F.col("name").alias("customer_name"), "billing_country", "is_deleted", "account_number")
    versions.write.parquet(f"{staging}/versions")
    versions = src.spark.read.parquet(f"{staging}/versions")
    revenue = pl_lines(posted_lines_eur(src, with_crm=False)).where("account_type = 'Revenue' and ledger_date is not null")
    daily = revenue.groupBy(F.col("customer_account_id").alias("_account"), F.col("ledger_date").cast("timestamp_ntz").alias("_day")).agg(F.sum("amount_eur").alias("_eur"))
    valid = ((F.col("account_number") == F.col("_account")) & (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("_day")))
             & (F.col("valid_to").isNull() | (F.col("_day") < F.col("valid_to"))))
    keys = [c for c in versions.columns if c != "account_number"]
    return versions.join(daily, valid, "left").groupBy(*keys).agg(F.coalesce(F.sum("_eur"), F.lit(0)).cast(MONEY).alias("revenue_eur"))
