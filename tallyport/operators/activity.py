"""How busy computers were: running, busy and idle time of warehouses, load of clusters.

Both work on one warehouse or cluster that may hold a large part of all rows. Timelines are cut at full
days, percentiles are narrowed to a small range of values first, so no task sorts a whole resource.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyport.functions.periods import DAY
from tallyport.settings import to_utc

DOWN = ["STOPPING", "STOPPED"]
#: Ranges of values that a percentile is narrowed to, for each unit of the value.
RANGES_PER_UNIT = 16


def micros(instant: datetime) -> int:
    return int(to_utc(instant).timestamp()) * 1_000_000


def warehouse_times(events: DataFrame, statements: DataFrame, since: datetime, until: datetime) -> DataFrame:
    """Per warehouse in ``events``: seconds up, busy and idle between two midnights (UTC), and the longest idle stretch.

    ``events`` have ``warehouse``, ``at`` and ``type``. From an instant on, a warehouse is down if any event there is a
    stop, else up; before its first event it is down. ``statements`` have ``warehouse``, ``start`` and ``end``; up
    without a running one is idle. Times are exact to the microsecond and then cut to seconds.
    """
    first, last = micros(since), micros(until)
    day_of = lambda t: F.greatest(F.floor((t - first) / DAY), F.lit(-1))
    states = (events.select("warehouse", F.unix_micros("at").alias("t"), F.coalesce(F.col("type").isin(DOWN), F.lit(False)).alias("down"))
              .where(F.col("t") < last).groupBy("warehouse", "t").agg((~F.bool_or("down")).alias("up")))

    # Every day starts in the state that the last day with events left.
    closing = states.groupBy("warehouse", day_of(F.col("t")).alias("day")).agg(F.max(F.struct("t", "up"))["up"].alias("closing"))
    warehouses = events.select("warehouse").distinct()
    numbers = F.sequence(F.lit(-1).cast("long"), F.lit((last - first) // DAY - 1).cast("long"))
    days = warehouses.select("warehouse", F.explode(numbers).alias("day"))
    earlier = Window.partitionBy("warehouse").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = (days.join(closing, ["warehouse", "day"], "left")
               .withColumn("up", F.coalesce(F.last("closing", ignorenulls=True).over(earlier), F.lit(False))).where("day >= 0"))

    # Marks on each day's timeline: statements that begin or end, the state it opens in, and events. Of marks at
    # one instant an event tells the state, also at midnight.
    begin = lambda day: day * DAY + first
    spans = (statements.join(warehouses, "warehouse", "left_semi").select("warehouse", F.greatest(F.unix_micros("start"), F.lit(first)).alias("start"),
                               F.least(F.unix_micros("end"), F.lit(last)).alias("end")).where("start < end")
             .withColumn("day", F.explode(F.sequence(day_of(F.col("start")), day_of(F.col("end") - 1)))))
    edges = F.array(F.struct(F.greatest("start", begin(F.col("day"))).alias("t"), F.lit(1).alias("running")),
                    F.struct(F.least("end", begin(F.col("day") + 1)).alias("t"), F.lit(-1).alias("running")))
    none = F.lit(None).cast("boolean")
    marks = (spans.select("warehouse", "day", F.explode(edges).alias("edge"))
             .select("warehouse", "day", "edge.t", "edge.running", F.lit(0).alias("order"), none.alias("up"))
             .union(opening.select("warehouse", "day", begin(F.col("day")), F.lit(0), F.lit(1), "up"))
             .union(states.where(F.col("t") >= first).select("warehouse", day_of(F.col("t")), "t", F.lit(0), F.lit(2), "up")))
    marks = marks.groupBy("warehouse", "day", "t").agg(F.sum("running").alias("running"), F.max(F.struct("order", "up"))["up"].alias("up"))

    line = Window.partitionBy("warehouse", "day").orderBy("t")
    so_far = line.rowsBetween(Window.unboundedPreceding, 0)
    up, busy = F.last("up", ignorenulls=True).over(so_far), F.sum("running").over(so_far) > 0
    parts = marks.select("warehouse", "day", "t", (F.lead("t", 1).over(line)).alias("next"), up.alias("up"), busy.alias("busy"))
    length = F.coalesce("next", begin(F.col("day") + 1)) - F.col("t")
    parts = parts.withColumn("length", length).where("length > 0").withColumn("idle", F.expr("up AND NOT busy"))
    # Idle parts that follow each other are one stretch; what is not idle parts the stretches.
    stretch = F.sum(F.when(F.col("idle"), 0).otherwise(1)).over(so_far)
    stretches = (parts.withColumn("stretch", stretch).groupBy("warehouse", "day", "stretch")
                 .agg(*[F.coalesce(F.sum(F.when(F.expr(c), F.col("length"))), F.lit(0)).alias(name)
                        for name, c in {"up": "up", "busy": "up AND busy", "idle": "idle"}.items()],
                      F.min(F.when(F.col("idle"), F.col("t"))).alias("from"), F.max(F.when(F.col("idle"), F.col("t") + F.col("length"))).alias("to")))
    opens, closes = F.col("from") == begin(F.col("day")), F.col("to") == begin(F.col("day") + 1)
    zero = lambda c: F.coalesce(c, F.lit(0))
    daily = stretches.groupBy("warehouse", "day").agg(
        *[F.sum(c).alias(c) for c in ("up", "busy", "idle")], F.max("idle").alias("longest"),
        zero(F.max(F.when(opens, F.col("idle")))).alias("head"), zero(F.max(F.when(closes, F.col("idle")))).alias("tail"))
    # Stretches go on over midnight: a day's head continues the tail of the day before.
    going = F.struct(F.lit(0).cast("long").alias("tail"), F.lit(0).cast("long").alias("longest"))
    joined = F.aggregate(F.array_sort(F.collect_list(F.struct("day", "longest", "head", "tail"))), going, lambda one, day: F.struct(
        F.when(day["head"] == DAY, one["tail"] + DAY).otherwise(day["tail"]).alias("tail"),
        F.greatest(one["longest"], day["longest"], one["tail"] + day["head"]).alias("longest")), lambda one: one["longest"])
    seconds = lambda c: F.floor(c / 1_000_000)
    return daily.groupBy("warehouse").agg(*[seconds(F.sum(c)).alias(f"{c}_seconds") for c in ("up", "busy", "idle")],
                                          seconds(joined).alias("longest_idle_seconds"))


def exact_percentiles(values: DataFrame, keys: list[str], share: float) -> DataFrame:
    """Per key: ``n`` (values), ``mean`` and ``percentile``, the least value that at least ``share`` of them don't exceed.

    ``values`` have ``value``, without NULLs. Counts of small ranges show in which one the percentile lies; only the
    values of that range are then counted one by one. The result is exact.
    """
    ranged = values.withColumn("range", F.floor(F.col("value") * RANGES_PER_UNIT))
    counts = ranged.groupBy(*keys, "range").agg(F.count("*").alias("n"), F.sum("value").alias("sum"))
    own = Window.partitionBy(*keys)
    rank = F.ceil(F.round(F.sum("n").over(own) * share, 6))
    until = F.sum("n").over(own.orderBy("range"))
    found = (counts.select(*keys, "range", "n", F.sum("n").over(own).alias("total"), (F.sum("sum").over(own) / F.sum("n").over(own)).alias("mean"),
                           rank.alias("rank"), until.alias("until"))
             .where("until >= rank AND until - n < rank").select(*keys, "range", "total", "mean", (F.col("rank") - F.col("until") + F.col("n")).alias("rank")))
    near = ranged.groupBy(*keys, "range", "value").agg(F.count("*").alias("n")).join(found, [*keys, "range"])
    reached = near.withColumn("until", F.sum("n").over(own.orderBy("value"))).where("until >= rank")
    return reached.groupBy(*keys).agg(F.first("total").alias("n"), F.first("mean").alias("mean"), F.min("value").alias("percentile"))


def distinct_rows(table: DataFrame) -> DataFrame:
    """``table`` without repeated rows; maps count as equal whatever their order."""
    maps = {f.name for f in table.schema.fields if f.dataType.typeName() == "map"}
    plain = table.select(*[F.array_sort(F.map_entries(c)).alias(c) if c in maps else F.col(c) for c in table.columns]).distinct()
    return plain.select(*[F.map_from_entries(c).alias(c) if c in maps else F.col(c) for c in table.columns])


def cluster_load(timeline: DataFrame, share: float = 0.95) -> DataFrame:
    """Per cluster, driver or workers: minutes, mean and percentile of processor and memory use.

    Repeated rows count once. Processor use is that of users and the system together, unknown if either is.
    """
    keys = ["cluster_id", "driver"]
    rows = distinct_rows(timeline).select(*keys, (F.col("cpu_user_percent") + F.col("cpu_system_percent")).alias("cpu"),
                                          F.col("mem_used_percent").alias("mem"))
    both = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in ("cpu", "mem")]))
    long = rows.select(*keys, both.alias("m")).select(*keys, "m.metric", "m.value").where("value IS NOT NULL")
    figures = exact_percentiles(long, [*keys, "metric"], share)
    pick = lambda metric, c: F.max(F.when(F.col("metric") == metric, F.col(c)))
    wide = figures.groupBy(*keys).agg(pick("cpu", "mean").alias("avg_cpu"), pick("cpu", "percentile").alias("p95_cpu"),
                                      pick("mem", "mean").alias("avg_mem"), pick("mem", "percentile").alias("p95_mem"))
    return rows.groupBy(*keys).agg(F.count("*").alias("node_minutes")).join(wide, keys, "left")
