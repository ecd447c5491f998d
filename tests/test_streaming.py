from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tallyport.functions.periods import period_columns
from tallyport.operators import enrich
from tallyport.plans import stream_jobs as sj
from tallyport.plans.context import run_settings
from tallyport.streaming import exports as sx
from tests.helpers import assert_same, duck, spark_rows

JOBS = [
    (sj.billing_usage_stream_export, sj.BILLING_USAGE_STREAM_EXPORT_SQL),
    (sj.billing_monthly_stats_stream, sj.BILLING_MONTHLY_STATS_STREAM_SQL),
    (sj.late_arrivals_stream, sj.LATE_ARRIVALS_STREAM_SQL),
    (sj.node_timeline_stream_append, sj.NODE_TIMELINE_STREAM_APPEND_SQL),
    (sj.query_history_stream_append, sj.QUERY_HISTORY_STREAM_APPEND_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_stream_jobs_match_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd), sql)


def _arrive(df, inbox, name):
    df.write.mode("overwrite").parquet(os.path.join(inbox, name))


def test_billing_stream_resumes_without_loss_or_repeats(spark, odd, scratch):
    table = spark.read.parquet(os.path.join(odd, "billing_usage.parquet"))
    workspaces = spark.read.parquet(os.path.join(odd, "workspaces.parquet"))
    inbox = os.path.join(scratch, "inbox")
    settings = run_settings(bucket=os.path.join(scratch, "out"))
    checkpoint = os.path.join(scratch, "checkpoint")
    early = F.col("ingestion_date") < F.lit("2025-10-01").cast("date")

    _arrive(table.where(early), inbox, "a")
    stream = sx.read_stream(spark, inbox + "/*", table.schema)
    sx.start_billing_stream(stream, workspaces, settings, checkpoint).awaitTermination()
    _arrive(table.where(~early), inbox, "b")
    stream = sx.read_stream(spark, inbox + "/*", table.schema)
    sx.start_billing_stream(stream, workspaces, settings, checkpoint).awaitTermination()
    # A third start with nothing new must not add or repeat rows.
    sx.start_billing_stream(stream, workspaces, settings, checkpoint).awaitTermination()

    out = sx.read_stream_export(spark, settings.table_path("billing_usage"),
                                table.schema.add("region", "string"))
    overrides = enrich.override_table(spark, settings.region_overrides)
    expected = period_columns(enrich.attach_region(table.where(F.col("usage_date").isNotNull()), workspaces,
                                                   overrides, settings.region()), "usage_date")
    assert spark_rows(out) == spark_rows(expected.select(*out.columns))


def test_replayed_micro_batch_replaces_its_own_files(spark, odd, scratch):
    table = spark.read.parquet(os.path.join(odd, "billing_usage.parquet")).where(F.col("usage_date").isNotNull())
    settings = run_settings(bucket=os.path.join(scratch, "out"))
    batch = period_columns(table.withColumn("region", F.lit("us-east-1")), "usage_date")
    write = sx.month_batch_writer(settings.table_path("billing_usage"), settings, "billing_usage", "usage_date")
    write(batch, 7)
    write(batch, 7)
    out = sx.read_stream_export(spark, settings.table_path("billing_usage"), table.schema.add("region", "string"))
    assert out.count() == table.count()


def test_recent_append_resumes(spark, odd, scratch):
    table = spark.read.parquet(os.path.join(odd, "query_history.parquet"))
    inbox = os.path.join(scratch, "inbox")
    settings = run_settings(bucket=os.path.join(scratch, "out"))
    path, checkpoint = settings.table_path("query_history"), os.path.join(scratch, "checkpoint")
    first = F.col("statement_id") < "8"
    _arrive(table.where(first), inbox, "a")
    sx.start_recent_append(sx.read_stream(spark, inbox + "/*", table.schema), path, checkpoint,
                           "start_time", settings.metric_cutoff).awaitTermination()
    _arrive(table.where(~first), inbox, "b")
    sx.start_recent_append(sx.read_stream(spark, inbox + "/*", table.schema), path, checkpoint,
                           "start_time", settings.metric_cutoff).awaitTermination()
    expected = table.where(F.col("start_time") >= F.lit("2025-11-20 00:00:00").cast("timestamp"))
    assert spark_rows(spark.read.parquet(path)) == spark_rows(expected)


def test_stream_manifests_sum_their_batches(spark, odd, scratch):
    from tallyport.plans import monthly_export as me

    table = spark.read.parquet(os.path.join(odd, "billing_usage.parquet"))
    workspaces = spark.read.parquet(os.path.join(odd, "workspaces.parquet"))
    inbox = os.path.join(scratch, "inbox")
    settings = run_settings(bucket=os.path.join(scratch, "out"))
    checkpoint = os.path.join(scratch, "checkpoint")
    early = F.col("ingestion_date") < F.lit("2025-11-15").cast("date")
    for name, part in (("a", early), ("b", ~early)):
        _arrive(table.where(part), inbox, name)
        sx.start_billing_stream(sx.read_stream(spark, inbox + "/*", table.schema), workspaces, settings,
                                checkpoint).awaitTermination()
    mans = me.read_manifests(spark, settings.table_path("billing_usage")).where("readable").collect()
    expected = {r[0]: (r[1], r[2].isoformat(), r[3].isoformat()) for r in
                table.where(F.col("usage_date").isNotNull())
                .groupBy(F.date_format("usage_date", "yyyy-MM"))
                .agg(F.count(F.lit(1)), F.min("usage_date"), F.max("usage_date")).collect()}
    got = {m.billing_period: (m.row_count, m.date_from, m.date_to) for m in mans}
    assert got == expected


def test_daily_export_into_a_streams_folder_is_refused(spark, odd, scratch):
    from tallyport.plans import monthly_export as me

    table = spark.read.parquet(os.path.join(odd, "billing_usage.parquet"))
    workspaces = spark.read.parquet(os.path.join(odd, "workspaces.parquet"))
    inbox = os.path.join(scratch, "inbox")
    settings = run_settings(bucket=os.path.join(scratch, "out"))
    _arrive(table, inbox, "a")
    sx.start_billing_stream(sx.read_stream(spark, inbox + "/*", table.schema), workspaces, settings,
                            os.path.join(scratch, "checkpoint")).awaitTermination()
    with pytest.raises(ValueError):
        me.export_monthly(spark, table, workspaces, settings)
    out = sx.read_stream_export(spark, settings.table_path("billing_usage"), table.schema.add("region", "string"))
    assert out.count() == table.where(F.col("usage_date").isNotNull()).count()


def test_new_checkpoint_on_an_exported_folder_is_refused(spark, odd, scratch):
    table = spark.read.parquet(os.path.join(odd, "billing_usage.parquet"))
    workspaces = spark.read.parquet(os.path.join(odd, "workspaces.parquet"))
    inbox = os.path.join(scratch, "inbox")
    settings = run_settings(bucket=os.path.join(scratch, "out"))
    _arrive(table, inbox, "a")
    stream = sx.read_stream(spark, inbox + "/*", table.schema)
    sx.start_billing_stream(stream, workspaces, settings, os.path.join(scratch, "one")).awaitTermination()
    with pytest.raises(ValueError):
        sx.start_billing_stream(stream, workspaces, settings, os.path.join(scratch, "two"))


def test_regions_follow_the_workspace_list_of_each_batch(spark, scratch):
    # Made-up billing rows and workspaces for the test.
    rows = spark.sql("SELECT 'r' AS record_id, 'w1' AS workspace_id, DATE'2025-12-01' AS usage_date")
    inbox, checkpoint = os.path.join(scratch, "inbox"), os.path.join(scratch, "checkpoint")
    settings = run_settings(bucket=os.path.join(scratch, "out"), region_overrides={"https://w1": "eu-west-1"})
    known = []
    listed = lambda: spark.createDataFrame(known, "workspace_id string, workspace_url string")
    for name in ("a", "b"):
        _arrive(rows, inbox, name)
        sx.start_billing_stream(sx.read_stream(spark, inbox + "/*", rows.schema), listed, settings, checkpoint).awaitTermination()
        known.append(("w1", "https://w1"))
    out = sx.read_stream_export(spark, settings.table_path("billing_usage"), rows.schema.add("region", "string"))
    assert sorted(r.region for r in out.collect()) == ["eu-west-1", settings.region()]


def test_stream_jobs_read_tables_in_part_files(spark, odd, scratch):
    from tallyport.plans import stream_jobs

    for table in ("billing_usage", "workspaces", "node_timeline", "query_history"):
        source = spark.read.parquet(os.path.join(odd, f"{table}.parquet"))
        source.repartition(3).write.parquet(os.path.join(scratch, f"{table}.parquet"))
    for job in (stream_jobs.billing_usage_stream_export, stream_jobs.billing_monthly_stats_stream,
                stream_jobs.late_arrivals_stream, stream_jobs.node_timeline_stream_append,
                stream_jobs.query_history_stream_append):
        assert spark_rows(job(spark, scratch)) == spark_rows(job(spark, odd))
