"""List cost of billing records, and the names of what caused it.

A record costs its quantity times the list price that was valid when its usage began. Price rows may
overlap or repeat, so the price history is first cut into periods with one price each; a record then
meets at most one period and the records are never multiplied. Prices are a handful of rows per SKU, so
Spark broadcasts them by their size; the records are only shuffled to drop copies.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyport.functions.periods import HOUR, period_key, utc_day

PRICE_KEY = ["sku_name", "cloud", "usage_unit"]
UNASSIGNED = "unassigned"
#: Kinds of resources in the order in which a record's ids decide, with the field that holds the id.
RESOURCE_FIELDS = {"job": "job_id", "pipeline": "dlt_pipeline_id", "warehouse": "warehouse_id", "cluster": "cluster_id",
                   "endpoint": "endpoint_name"}


def price_periods(prices: DataFrame, currency: str = "USD") -> DataFrame:
    """Per SKU, cloud and unit: periods ``[valid_from, valid_to)`` (NULL: open) and their list price.

    Where several price rows apply, the one that started last counts, and of those the highest price.
    Text that is no number gives a NULL price.
    """
    rows = prices.where(F.col("currency_code") == currency).select(
        *PRICE_KEY, F.col("price_start_time").alias("start"), F.col("price_end_time").alias("end"),
        F.expr("try_cast(pricing.default AS double)").alias("price")).distinct()
    changes = (rows.select(*PRICE_KEY, F.explode(F.array("start", "end")).alias("valid_from")).where("valid_from IS NOT NULL").distinct()
               .withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy(*PRICE_KEY).orderBy("valid_from"))))
    applies = (F.col("start") <= F.col("valid_from")) & (F.col("end").isNull() | (F.col("valid_from") < F.col("end")))
    return (changes.join(rows, PRICE_KEY).where(applies).groupBy(*PRICE_KEY, "valid_from", "valid_to")
            .agg(F.max(F.struct("start", "price"))["price"].alias("unit_price")))


def unique_records(billing: DataFrame, *columns: str) -> DataFrame:
    """Every dated record once, with only the named columns (all by default); copies share their id."""
    dated = billing.where(F.col("usage_date").isNotNull())
    return (dated.select("record_id", *columns) if columns else dated).dropDuplicates(["record_id"])


def with_list_cost(records: DataFrame, prices: DataFrame, currency: str = "USD") -> DataFrame:
    """``records`` with ``unit_price`` and ``list_cost``, both NULL where no price applies."""
    periods = price_periods(prices, currency).select(*[F.col(c).alias(f"_{c}") for c in PRICE_KEY], "valid_from", "valid_to", "unit_price")
    same = [F.col(c) == F.col(f"_{c}") for c in PRICE_KEY]
    valid = (F.col("usage_start_time") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("usage_start_time") < F.col("valid_to")))
    joined = records.join(periods, [*same, valid], "left")
    return joined.select(*records.columns, "unit_price", (F.col("unit_price") * F.col("usage_quantity").cast("double")).alias("list_cost"))


def costed_records(billing: DataFrame, prices: DataFrame, **columns) -> DataFrame:
    """(record_id, usage_date, billing_period, list_cost and ``columns``) of every dated record once.

    Only what is asked for is read and shuffled. A record without a price has a NULL cost.
    """
    wanted = billing.select("record_id", "usage_date", "usage_start_time", "usage_quantity", *PRICE_KEY,
                            *[c.alias(f"_{name}") for name, c in columns.items()])
    costed = with_list_cost(unique_records(wanted, *wanted.columns[1:]), prices)
    return costed.select("record_id", "usage_date", period_key("usage_date").alias("billing_period"), "list_cost",
                         *[F.col(f"_{name}").alias(name) for name in columns])


def resource_of(metadata: str = "usage_metadata"):
    """(type, id) of the resource a record belongs to: its first id that is set."""
    kinds = [F.when(F.col(f"{metadata}.{field}").isNotNull(), F.struct(F.lit(kind).alias("type"), F.col(f"{metadata}.{field}").alias("id")))
             for kind, field in RESOURCE_FIELDS.items()]
    return F.coalesce(*kinds, F.struct(F.lit(UNASSIGNED).alias("type"), F.lit(UNASSIGNED).alias("id")))


def latest_values(history: DataFrame, id_col: str, *columns: str) -> DataFrame:
    """Per id, the values in its newest change, deleting ones included; of equally new ones the greatest.

    Each value is chosen by itself. Texts compare by code point; NULL is the least.
    """
    return history.groupBy(id_col).agg(*[F.max(F.struct("change_time", c))[c].alias(c) for c in columns])


def resource_names(jobs: DataFrame, pipelines: DataFrame, warehouses: DataFrame, clusters: DataFrame) -> DataFrame:
    """(resource_type, resource_id, resource_name) of every job, pipeline, warehouse and cluster, by its newest change."""
    tables = [("job", jobs, "job_id", "name"), ("pipeline", pipelines, "pipeline_id", "name"),
              ("warehouse", warehouses, "warehouse_id", "warehouse_name"), ("cluster", clusters, "cluster_id", "cluster_name")]
    names = [latest_values(table, key, name).select(F.lit(kind).alias("resource_type"), F.col(key).alias("resource_id"),
                                                    F.col(name).alias("resource_name")) for kind, table, key, name in tables]
    return names[0].union(names[1]).union(names[2]).union(names[3])


def resource_costs(records: DataFrame, names: DataFrame) -> DataFrame:
    """Per month and resource: name, list cost and records without a price. ``records`` have ``resource``."""
    sums = (records.groupBy("billing_period", F.col("resource.type").alias("resource_type"), F.col("resource.id").alias("resource_id"))
            .agg(F.coalesce(F.sum("list_cost"), F.lit(0.0)).alias("list_cost"),
                 F.count_if(F.col("list_cost").isNull()).alias("unpriced_records")))
    return (sums.join(names, ["resource_type", "resource_id"], "left")
            .select("billing_period", "resource_type", "resource_id", F.coalesce("resource_name", "resource_id").alias("resource_name"),
                    "list_cost", "unpriced_records"))


def shared_by_team(records: DataFrame) -> DataFrame:
    """Per month and ``team``: own cost, its share of the cost without a team, and both together.

    Cost without a team is shared in proportion to the teams' own cost. Where that is not positive in sum,
    nothing is shared and such cost stays in a row of its own, with an empty team.
    """
    own = records.groupBy("billing_period", F.coalesce("team", F.lit("")).alias("team")).agg(
        F.coalesce(F.sum("list_cost"), F.lit(0.0)).alias("direct_cost"))
    month = Window.partitionBy("billing_period")  # one row per team
    untagged = F.col("team") == ""
    sums = own.select("*", F.sum(F.when(~untagged, F.col("direct_cost"))).over(month).alias("_teams"),
                      F.coalesce(F.sum(F.when(untagged, F.col("direct_cost"))).over(month), F.lit(0.0)).alias("_untagged"))
    shares = F.coalesce(F.col("_teams") > 0, F.lit(False))
    shared = F.when(shares, F.col("_untagged") * F.col("direct_cost") / F.col("_teams")).otherwise(0.0)
    return (sums.where(~(untagged & shares)).withColumn("shared_cost", shared)
            .select("billing_period", "team", "direct_cost", "shared_cost", (F.col("direct_cost") + F.col("shared_cost")).alias("total_cost")))


def changes_after_close(records: DataFrame) -> DataFrame:
    """Per month and SKU: cost known at the month's end, added in the next month, and later. ``records``
    have ``sku`` and ``ingested``, the day they arrived."""
    known = F.last_day("usage_date")
    rewritten = F.last_day(F.add_months("usage_date", 1))
    parts = {"month_end_cost": F.col("ingested") <= known, "next_month_cost": (F.col("ingested") > known) & (F.col("ingested") <= rewritten),
             "later_cost": F.col("ingested") > rewritten}
    sums = records.groupBy("billing_period", F.col("sku").alias("sku_name")).agg(
        *[F.coalesce(F.sum(F.when(part, F.col("list_cost"))), F.lit(0.0)).alias(name) for name, part in parts.items()],
        F.max(F.when(parts["later_cost"], F.col("ingested"))).alias("last_change"))
    return sums.select("billing_period", "sku_name", *parts, sum(map(F.col, parts), F.lit(0.0)).alias("current_cost"), "last_change")


def cost_spikes(records: DataFrame, days: int = 28, factor: float = 2.0) -> DataFrame:
    """Days on which a ``product`` cost more than ``factor`` times its peak of the ``days`` before.

    Days without records count as 0 and a peak is never below 0, so a first spend is a spike. Each comes
    with the ``workspace`` that cost most that day. Windows run over one row per product and day.
    """
    spent = records.groupBy(F.coalesce("product", F.lit(UNASSIGNED)).alias("product"), "usage_date",
                            F.coalesce("workspace", F.lit(UNASSIGNED)).alias("workspace")).agg(F.coalesce(F.sum("list_cost"), F.lit(0.0)).alias("cost"))
    # The greatest cost, and of equal ones the first name.
    top = F.min(F.struct((-F.col("cost")).alias("least"), "workspace"))
    daily = spent.groupBy("product", "usage_date").agg(F.sum("cost").alias("daily_cost"), top.alias("top"))
    before = Window.partitionBy("product").orderBy(F.unix_date("usage_date")).rangeBetween(-days, -1)
    peaks = daily.withColumn("previous_peak", F.greatest(F.coalesce(F.max("daily_cost").over(before), F.lit(0.0)), F.lit(0.0)))
    return peaks.where(F.col("daily_cost") > factor * F.col("previous_peak")).select(
        "product", "usage_date", "daily_cost", "previous_peak", F.col("top.workspace").alias("top_workspace_id"),
        (-F.col("top.least")).alias("top_workspace_cost"))


def month_end_forecast(records: DataFrame, today: date, days: int = 182, months: int = 3) -> DataFrame:
    """Per ``product``: booked and forecast cost of the running month and of the next ``months``.

    A straight line through the daily costs of the last ``days`` whole days gives what each day from
    ``today`` on will cost, never less than 0. Days without records cost 0. Two sums per product fix the
    line, so the history is read once and only sums are shuffled. A product without records in those days
    and in the running month has no row.
    """
    first = today.replace(day=1)
    ends = [first]
    for _ in range(months + 1):
        ends.append((ends[-1] + timedelta(days=31)).replace(day=1))
    since = min(first, today - timedelta(days=days))
    day = F.date_diff("usage_date", F.lit(today))  # -1 is yesterday
    middle, spread = -(days + 1) / 2, days * (days * days - 1) / 12
    within = F.when(day >= -days, F.coalesce("list_cost", F.lit(0.0))).otherwise(0.0)
    lines = (records.where((F.col("usage_date") >= F.lit(since)) & (F.col("usage_date") < F.lit(today)))
             .groupBy(F.coalesce("product", F.lit(UNASSIGNED)).alias("product"))
             .agg((F.sum(within) / days).alias("level"), (F.sum(within * (day - middle)) / spread).alias("slope"),
                  F.coalesce(F.sum(F.when(F.col("usage_date") >= F.lit(first), F.col("list_cost"))), F.lit(0.0)).alias("booked")))
    periods = F.explode(F.array(*[
        F.struct(F.lit(f"{a:%Y-%m}").alias("period"), F.lit(a == first).alias("running"),
                 F.lit((max(a, today) - today).days).alias("start"), F.lit((b - today).days - 1).alias("last"))
        for a, b in zip(ends, ends[1:])]))
    expected = F.aggregate(F.sequence("month.start", "month.last"), F.lit(0.0), lambda total, d: total + F.greatest(
        F.lit(0.0), F.col("level") + F.col("slope") * (d - middle)))
    booked = F.when(F.col("month.running"), F.col("booked")).otherwise(0.0)
    return lines.withColumn("month", periods).select(
        "product", F.col("month.period").alias("billing_period"), booked.alias("booked_cost"), (booked + expected).alias("forecast_cost"))


def shared_by_user(records: DataFrame, statements: DataFrame) -> DataFrame:
    """Per month, ``warehouse`` and user: cost shared by running time, and statements that took part.

    ``records`` have ``warehouse``, ``start`` and ``end``; ``statements`` have ``statement``, ``warehouse``,
    ``user``, ``start`` and ``end``. A record's cost goes to the statements that ran in its time, in
    proportion to how long; without any it is idle cost and goes to the user ''.

    Both sides are cut at full hours and meet by warehouse and hour, so that no record is compared with
    all statements of its warehouse.
    """
    def hourly(table: DataFrame, *columns: str) -> DataFrame:
        spans = table.select("warehouse", *columns, F.unix_micros("start").alias("start"), F.unix_micros("end").alias("end"))
        hour = F.explode(F.sequence(F.floor(F.col("start") / HOUR), F.floor((F.col("end") - 1) / HOUR)))
        return spans.where("start < end").withColumn("hour", hour)

    a, b = hourly(records, "record_id").alias("a"), hourly(statements, "statement", "user").alias("b")
    time = F.least("a.end", "b.end", (F.col("a.hour") + 1) * HOUR) - F.greatest("a.start", "b.start", F.col("a.hour") * HOUR)
    ran = (a.join(b, (F.col("a.warehouse") == F.col("b.warehouse")) & (F.col("a.hour") == F.col("b.hour")))
           .select("record_id", "statement", "user", time.alias("time")).where("time > 0")
           .groupBy("record_id", "user", "statement").agg(F.sum("time").alias("time")))
    totals = ran.groupBy("record_id").agg(F.sum("time").alias("total"))
    shares = ran.join(totals, "record_id").select("record_id", "user", "statement", (F.col("time") / F.col("total")).alias("share"))
    costs = records.select("record_id", "billing_period", "warehouse", F.coalesce("list_cost", F.lit(0.0)).alias("cost"))
    return (costs.join(shares, "record_id", "left")
            .groupBy("billing_period", "warehouse", F.coalesce("user", F.lit("")).alias("user"))
            .agg(F.count_distinct("statement").alias("statements"), F.sum(F.col("cost") * F.coalesce("share", F.lit(1.0))).alias("list_cost")))


def failed_run_costs(runs: DataFrame, records: DataFrame) -> DataFrame:
    """Per month and ``job``: runs, failed runs, their time in microseconds and the cost of both.

    ``runs`` has one row per slice of a run: ``job``, ``run``, ``result``, ``start``, ``end``. A run failed if any
    slice says so, in whatever month. The month's cost is divided by running time.
    """
    time = F.greatest(F.unix_micros("end") - F.unix_micros("start"), F.lit(0))
    slices = (runs.groupBy("job", "run", period_key(utc_day("start")).alias("billing_period"))
              .agg(F.sum(time).alias("time"), F.bool_or(F.coalesce(F.col("result").isin("FAILED", "ERROR", "TIMED_OUT"), F.lit(False))).alias("failed")))
    slices = slices.withColumn("failed", F.max("failed").over(Window.partitionBy("job", "run")))  # one row per month of a run
    months = slices.groupBy("billing_period", "job").agg(
        F.count("*").alias("runs"), F.count_if("failed").alias("failed_runs"), F.sum("time").alias("time"),
        F.coalesce(F.sum(F.when(F.col("failed"), F.col("time"))), F.lit(0)).alias("failed_time"))
    costs = records.where("job IS NOT NULL").groupBy("billing_period", "job").agg(F.sum("list_cost").alias("list_cost"))
    cost = F.coalesce("list_cost", F.lit(0.0))
    return months.join(costs, ["billing_period", "job"], "left").select(
        "billing_period", "job", "runs", "failed_runs", "time", "failed_time", cost.alias("list_cost"),
        F.when(F.col("time") > 0, cost * F.col("failed_time") / F.col("time")).otherwise(0.0).alias("failed_cost"))
