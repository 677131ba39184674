"""Monitoring and review analytics: sketches, audit sample, anomaly scores,
a journal error model and a revenue forecast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pnlforge.functions import month_start, sum_or_null
from pnlforge.operators.joins import broadcast_if_small
from pnlforge.operators.sampling import stratified_sample
from pnlforge.plans.models import pl_lines
from pnlforge.schemas import MONEY


def approx_distinct_customers_by_month(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct account numbers per ledger month."""
    return (
        ledger.where(F.col("date").isNotNull())
        .groupBy(month_start("date").alias("ledger_month"))
        .agg(F.approx_count_distinct("account_number", rsd).alias("approx_customers"))
    )


def approx_line_amount_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of EUR line amounts per account type."""
    q = F.percentile_approx(F.col("amount_eur").cast(T.DoubleType()), [0.5, 0.9, 0.99], accuracy)
    return (
        lines.where(F.col("amount_eur").isNotNull())
        .groupBy("account_type").agg(q.alias("_q"))
        .select("account_type", F.col("_q")[0].alias("p50_eur"), F.col("_q")[1].alias("p90_eur"),
                F.col("_q")[2].alias("p99_eur"))
    )


def audit_sample_by_entity(lines: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Stratified 1% sample of posted P&L lines per entity, one row per ledger line."""
    pop = pl_lines(lines).groupBy("ledger_id", "entity_id", "gl_account_id", "ledger_date").agg(
        F.min("amount_eur").alias("amount_eur")
    )
    return stratified_sample(pop, "ledger_id", ["entity_id"], fraction, seed).select(
        "ledger_id", "entity_id", "gl_account_id", "ledger_date", "amount_eur"
    )


def _with_group(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """Add the columns of each row's group, NULL keys included; small group tables are broadcast."""
    renamed = groups.withColumnsRenamed({k: f"_g_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_g_{k}")) for k in keys]
    return rows.join(broadcast_if_small(renamed), same, "inner").drop(*[f"_g_{k}" for k in keys])


def ledger_line_anomalies(lines: DataFrame, threshold: float = 3.5, accuracy: int = 10000) -> DataFrame:
    """Robust z-score of each posted line against its (customer, account, currency) group.

    z = (amount - median) / (1.4826 x MAD), medians by percentile sketches
    computed with partial aggregation; a group's statistics are joined back
    to its lines. NULL is a group value. Groups with fewer than 5 lines or
    zero spread get no score.
    """
    keys = ["customer_account_id", "gl_account_id", "transaction_currency"]
    base = lines.select("ledger_id", *keys, "ledger_date",
                        F.col("amount_original_currency").alias("amount")).dropDuplicates(["ledger_id"])
    base = base.where(F.col("amount").isNotNull())
    med = base.groupBy(*keys).agg(
        F.percentile_approx("amount", 0.5, accuracy).alias("group_median"),
        F.count(F.lit(1)).alias("group_lines"),
    )
    dev = _with_group(base, med, keys).withColumn("_dev", F.abs(F.col("amount") - F.col("group_median")))
    mad = dev.groupBy(*keys).agg(F.percentile_approx("_dev", 0.5, accuracy).alias("group_mad"))
    scored = _with_group(dev, mad, keys)
    spread = F.col("group_mad") * F.lit(1.4826)
    z = F.when((F.col("group_lines") >= 5) & (spread > 0), (F.col("amount") - F.col("group_median")) / spread)
    return scored.select(
        "ledger_id", *keys, "ledger_date", "amount", "group_lines", "group_median", "group_mad",
        z.alias("robust_z"), F.coalesce(F.abs(z) > threshold, F.lit(False)).alias("is_anomaly"),
    )


def journal_features(ledger: DataFrame, journals: DataFrame) -> DataFrame:
    """One row per loaded journal with features of its header and its lines."""
    per = ledger.groupBy("journal_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.abs("amount")).alias("abs_amount"),
        F.avg(F.col("is_manual").cast("double")).alias("manual_share"),
        F.avg(F.col("is_adjustment_entry").cast("double")).alias("adjustment_share"),
        F.count_distinct("currency").alias("currencies"),
        F.count_distinct("account_code").alias("accounts"),
        F.count_if(F.col("amount") < 0).alias("negative_lines"),
        F.count_if(F.col("account_code").isNull() | F.col("currency").isNull() | F.col("amount").isNull()).alias("incomplete_lines"),
        F.avg(F.col("date").cast("timestamp").cast("long")).alias("_mean_date"),
    )
    j = journals.join(per, "journal_id", "left")
    lag_days = (F.col("posted_at").cast("timestamp").cast("long") - F.col("_mean_date")) / F.lit(86400.0)
    return j.select(
        "journal_id", "status",
        F.coalesce("line_count", F.lit(0)).cast("double").alias("line_count"),
        F.log1p(F.coalesce("abs_amount", F.lit(0.0))).alias("log_abs_amount"),
        F.coalesce("manual_share", F.lit(0.0)).alias("manual_share"),
        F.coalesce("adjustment_share", F.lit(0.0)).alias("adjustment_share"),
        F.coalesce("currencies", F.lit(0)).cast("double").alias("currencies"),
        F.coalesce("accounts", F.lit(0)).cast("double").alias("accounts"),
        F.coalesce("negative_lines", F.lit(0)).cast("double").alias("negative_lines"),
        F.coalesce("incomplete_lines", F.lit(0)).cast("double").alias("incomplete_lines"),
        F.coalesce(lag_days, F.lit(0.0)).alias("posting_lag_days"),
        F.coalesce(F.hour("posted_at"), F.lit(-1)).cast("double").alias("posted_hour"),
        (F.col("posted_by") == "user").cast("double").alias("by_user"),
        (F.col("posted_by") == "api").cast("double").alias("by_api"),
    ).na.fill(0.0)


FEATURES = [
    "line_count", "log_abs_amount", "manual_share", "adjustment_share", "currencies", "accounts",
    "negative_lines", "incomplete_lines", "posting_lag_days", "posted_hour", "by_user", "by_api",
]


def train_journal_error_model(features: DataFrame, seed: int = 7):
    """Fit a logistic regression of status 'error' vs 'posted' on journal features.

    Returns (model, held-out area under ROC). Training is Spark ML's
    distributed L-BFGS; the 80/20 split is by a hash of the journal id.
    With a single class in the training part the model is None and the
    score is that class's rate; the AUC is None unless the held-out part
    has both classes.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    labelled = features.where(F.col("status").isin("posted", "error")).withColumn(
        "label", (F.col("status") == "error").cast("double")
    )
    fold = F.pmod(F.xxhash64(F.lit(seed), "journal_id"), F.lit(10))
    train, test = labelled.where(fold < 8), labelled.where(fold >= 8)
    counts = {(r["part"], r["label"]): r["n"] for r in labelled.groupBy(
        (fold < 8).alias("part"), "label").agg(F.count(F.lit(1)).alias("n")).collect()}
    train_classes = sum(1 for (part, _), n in counts.items() if part and n)
    test_classes = sum(1 for (part, _), n in counts.items() if not part and n)
    if train_classes < 2:
        errors = counts.get((True, 1.0), 0)
        total = errors + counts.get((True, 0.0), 0)
        return ConstantModel(errors / total if total else 0.0), None
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.01, family="binomial"),
    ])
    model = pipe.fit(train)
    auc = None
    if test_classes == 2:
        auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(model.transform(test))
    return model, auc


class ConstantModel:
    """A stand-in model that scores every journal with one probability."""

    def __init__(self, p: float):
        self.p = p

    def score(self, df: DataFrame) -> DataFrame:
        return df.withColumn("error_probability", F.lit(self.p).cast("double"))


def score_journals(model, features: DataFrame, auc: float | None = None) -> DataFrame:
    """Error probability of every unposted journal."""
    from pyspark.ml.functions import vector_to_array

    unposted = features.where(F.col("status") == "unposted")
    if isinstance(model, ConstantModel):
        scored = model.score(unposted)
    else:
        scored = model.transform(unposted).withColumn(
            "error_probability", vector_to_array("probability")[1]
        )
    return scored.select(
        "journal_id", "status", "line_count", "log_abs_amount", "manual_share", "posting_lag_days",
        "error_probability", F.lit(auc).cast("double").alias("holdout_auc"),
    )


SERIES = ["entity_id", "territory_id"]


def _monthly_series(fact: DataFrame) -> DataFrame:
    """Revenue and net per series and month; ``_m`` numbers the months. Rows without a month are left out."""
    return fact.where(F.col("pnl_month").isNotNull()).groupBy(*SERIES, "pnl_month").agg(
        sum_or_null("revenue_eur").alias("rev"), sum_or_null("net_eur").alias("net")
    ).withColumn("_m", _month_number("pnl_month"))


def _month_number(month: str) -> Column:
    return F.year(month) * 12 + F.month(month)


def _trend(value: Column, name: str) -> list[Column]:
    """Aggregates for the least-squares line of a value over the months that have one."""
    y = value.cast("double")
    return [F.regr_slope(y, F.col("_m")).alias(f"{name}_slope"), F.regr_intercept(y, F.col("_m")).alias(f"{name}_start"),
            F.avg(y).alias(f"{name}_mean")]


def _trend_at(name: str, month: str) -> Column:
    """The line's value in a month; a single month's own value where there is no line."""
    line = F.col(f"{name}_start") + F.col(f"{name}_slope") * _month_number(month)
    return F.coalesce(line, F.col(f"{name}_mean")).cast(T.DecimalType(38, 2))


def net_revenue_forecast(fact: DataFrame) -> DataFrame:
    """Next month's revenue and net per entity and territory from the monthly history.

    A least-squares line through all months of each series, fitted in one
    grouped aggregation. Every series is forecast for the same month, the one
    after the last month of the whole fact. Months without a converted amount
    are unknown, not zero.
    """
    series = _monthly_series(fact).groupBy(*SERIES).agg(
        F.count("rev").alias("months_used"), F.max("pnl_month").alias("_last"),
        *_trend(F.col("rev"), "rev"), *_trend(F.col("net"), "net"),
    )
    # One row per entity and territory is left, so one task can find the last month of all.
    after_all = F.add_months(F.max("_last").over(Window.partitionBy()), 1)
    return series.withColumn("forecast_month", after_all).select(
        *SERIES, "forecast_month", "months_used",
        _trend_at("rev", "forecast_month").alias("revenue_forecast_eur"),
        _trend_at("net", "forecast_month").alias("net_forecast_eur"),
    )


def forecast_backtest(fact: DataFrame) -> DataFrame:
    """Forecast each series' last month from the months before it, however long ago, next to the actual."""
    own_last = F.max("pnl_month").over(Window.partitionBy(*SERIES))
    months = _monthly_series(fact).withColumn("forecast_month", own_last)
    before = F.col("pnl_month") < F.col("forecast_month")
    tested = months.groupBy(*SERIES, "forecast_month").agg(
        F.count_if(before).alias("_before"),
        F.max(F.when(~before, F.col("rev"))).alias("_rev"), F.max(F.when(~before, F.col("net"))).alias("_net"),
        *_trend(F.when(before, F.col("rev")), "rev"), *_trend(F.when(before, F.col("net")), "net"),
    ).where(F.col("_before") > 0)
    return tested.select(
        *SERIES, "forecast_month", _trend_at("rev", "forecast_month").alias("revenue_forecast_eur"),
        F.col("_rev").cast(MONEY).alias("actual_revenue_eur"),
        _trend_at("net", "forecast_month").alias("net_forecast_eur"), F.col("_net").cast(MONEY).alias("actual_net_eur"),
    )
