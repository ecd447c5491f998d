"""Multi-run scenarios of the monthly export and the daily run, on small rows built here."""

from __future__ import annotations

import json
import os
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyport import ExportSettings
from tallyport.operators import selection
from tallyport.plans import daily_run as dr
from tallyport.plans import monthly_export as me
from tallyport.sources.listing import list_export_tree, read_marker

AS_OF = datetime(2025, 12, 20, tzinfo=timezone.utc)
SCHEMA = ("record_id string, workspace_id string, usage_date date, ingestion_date date, "
          "custom_tags map<string,string>, usage_metadata struct<cluster_id:string,job_id:string>, "
          "usage_quantity decimal(38,18)")


def row(rid, usage, ingested, ws="w1", tags=None, meta=None, qty="1.5"):
    return (rid, ws, usage, ingested, tags, meta, Decimal(qty))


# Made-up billing rows for the test: repeats, a correction, NULL and future dates, nested values.
BASE_ROWS = [
    row("r1", date(2025, 12, 3), date(2025, 12, 4), tags={"env": "prod", "Env": " x "}),
    row("r2", date(2025, 11, 30), date(2025, 12, 1), meta=("c1", None)),
    row("r2", date(2025, 11, 30), date(2025, 12, 1), meta=("c1", None)),      # delivered twice
    row("r3", date(2025, 10, 5), date(2025, 10, 6), tags={}),
    row("r4", date(2025, 10, 7), date(2025, 12, 15), qty="-1.5"),            # recent correction
    row("r5", date(2025, 9, 2), date(2025, 9, 3)),
    row("r6", date(2025, 9, 9), date(2025, 12, 12), qty="-2"),               # a day too old
    row("r7", None, date(2025, 12, 2), ws=None),                              # no usage date
    row("r8", date(2026, 2, 1), date(2025, 12, 2)),                           # future dated
    row("r9", date(2025, 6, 1), date(2025, 6, 2), ws="w404"),
]


@pytest.fixture
def source(spark):
    return spark.createDataFrame(BASE_ROWS, SCHEMA)


@pytest.fixture
def workspaces(spark):
    return spark.createDataFrame([("w1", "https://w1"), ("w2", "https://w2")],
                                 "workspace_id string, workspace_url string")


def make_settings(root, **changes):
    base = ExportSettings(bucket=root, as_of=AS_OF, org="1", cloud="aws", catalog_id="aws:us-east-1:x",
                          region_overrides={"https://w1": "eu-west-1"})
    return base.with_(**changes) if changes else base


def manifests(spark, settings):
    rows = me.read_manifests(spark, settings.table_path("billing_usage")).collect()
    return {r.billing_period: r for r in rows}


def test_first_run_then_rerun(spark, source, workspaces, scratch):
    s = make_settings(scratch)
    first = me.export_monthly(spark, source, workspaces, s)
    assert first.cutoff == date(2025, 11, 1) and first.cutoff_mode == "first-run(prev+current month)"
    assert first.periods == ["2025-10", "2025-11", "2025-12", "2026-02"]
    assert first.rows == 6
    before = manifests(spark, s)
    assert before["2025-10"].row_count == 2 and before["2025-11"].row_count == 2
    assert (before["2025-10"].date_from, before["2025-10"].date_to) == ("2025-10-05", "2025-10-07")
    second = me.export_monthly(spark, source, workspaces, s)
    after = manifests(spark, s)
    assert second.rows == first.rows
    # The newest folder is the future month, so the rerun counts as a watermark run.
    assert second.cutoff_mode == "watermark(2026-02-01)"
    assert all(after[p].assembly_id != before[p].assembly_id for p in first.periods)
    assert {p: after[p].row_count for p in first.periods} == {p: before[p].row_count for p in first.periods}


def test_manifest_lists_exactly_the_written_files(spark, source, workspaces, scratch):
    s = make_settings(scratch)
    me.export_monthly(spark, source, workspaces, s)
    listing = list_export_tree(spark, s.table_path("billing_usage"))
    for period, man in manifests(spark, s).items():
        folder = me.month_folder(s.table_path("billing_usage"), period)
        stored = sorted(r.path for r in listing.where(F.col("path").contains(folder.lstrip("/") + "/"))
                        .where(F.col("name").endswith(".parquet")).collect())
        assert sorted(man.paths) == stored
        assert spark.read.parquet(*man.paths).count() == man.row_count


def test_retraction_tombstones_and_old_files_stay(spark, source, workspaces, scratch):
    s = make_settings(scratch)
    me.export_monthly(spark, source, workspaces, s)
    old = manifests(spark, s)["2025-11"]
    shrunk = source.where(~F.col("usage_date").between(date(2025, 11, 1), date(2025, 11, 30))
                          | F.col("usage_date").isNull())
    first = me.export_monthly(spark, shrunk, workspaces, s)
    assert first.retracted == ["2025-11"]
    tomb1 = manifests(spark, s)["2025-11"]
    assert tomb1.row_count == 0 and tomb1.paths == [] and tomb1.is_tombstone
    assert (tomb1.date_from, tomb1.date_to) == ("2025-11-01", "2025-11-01")
    assert all(os.path.exists(p.replace("file:", "")) for p in old.paths)
    second = me.export_monthly(spark, shrunk, workspaces, s)
    tomb2 = manifests(spark, s)["2025-11"]
    assert second.retracted == ["2025-11"] and tomb2.assembly_id != tomb1.assembly_id


def test_older_month_that_vanishes_is_untouched(spark, source, workspaces, scratch):
    s = make_settings(scratch, backfill_months=4)
    me.export_monthly(spark, source, workspaces, s)
    before = manifests(spark, s)["2025-09"]
    folder = me.month_folder(s.table_path("billing_usage"), "2025-09")
    stamps = {name: os.stat(os.path.join(folder, name)).st_mtime_ns for name in os.listdir(folder)}
    daily = make_settings(scratch)
    without_sept = source.where(F.month("usage_date") != 9)
    result = me.export_monthly(spark, without_sept, workspaces, daily)
    assert "2025-09" not in result.retracted
    assert manifests(spark, s)["2025-09"].assembly_id == before.assembly_id
    assert {name: os.stat(os.path.join(folder, name)).st_mtime_ns for name in os.listdir(folder)} == stamps


def test_empty_source_tombstones_window(spark, source, workspaces, scratch):
    s = make_settings(scratch)
    me.export_monthly(spark, source, workspaces, s)
    result = me.export_monthly(spark, source.limit(0), workspaces, s)
    assert result.rows == 0 and result.periods == []
    assert result.retracted == ["2025-11", "2025-12", "2026-02"]


def test_missing_manifest_is_restored(spark, source, workspaces, scratch):
    s = make_settings(scratch)
    me.export_monthly(spark, source, workspaces, s)
    lost = os.path.join(me.month_folder(s.table_path("billing_usage"), "2025-12"), "manifest.json")
    os.remove(lost)  # simulates a run that stopped after writing data
    me.export_monthly(spark, source, workspaces, s)
    assert os.path.exists(lost) and manifests(spark, s)["2025-12"].row_count == 1


def test_outage_catch_up_and_backfill_rules(spark, source, workspaces, scratch):
    early = make_settings(scratch, as_of=datetime(2025, 10, 20, tzinfo=timezone.utc))
    me.export_monthly(spark, source.where(F.col("usage_date") < date(2025, 11, 1)), workspaces, early)
    later = me.export_monthly(spark, source, workspaces, make_settings(scratch))
    # Newest folder written in October was 2025-10, so December's run starts there.
    assert later.cutoff == date(2025, 10, 1) and later.cutoff_mode == "watermark(2025-10-01)"
    june = make_settings(scratch, as_of=datetime(2025, 6, 15, tzinfo=timezone.utc), backfill_months=4)
    assert me.export_window(june, None) == (date(2025, 3, 1), "backfill(4mo)")
    one = make_settings(scratch, backfill_months=1)
    assert me.export_window(one, date(2026, 2, 1))[0] == date(2025, 12, 1)
    january = make_settings(scratch, as_of=datetime(2026, 1, 3, tzinfo=timezone.utc))
    assert me.export_window(january, None)[0] == date(2025, 12, 1)


def test_malformed_folders_do_not_move_the_watermark(spark, source, workspaces, scratch):
    s = make_settings(scratch)
    table = s.table_path("billing_usage")
    for bad in ("year=2027/month=13", "year=x/month=01"):
        os.makedirs(os.path.join(table, bad))
        with open(os.path.join(table, bad, "part-0.parquet"), "w") as fh:
            fh.write("made up for the test")
    result = me.export_monthly(spark, source, workspaces, s)
    assert result.cutoff_mode == "first-run(prev+current month)"


def test_corrections_off_and_stale_corrections(spark, source, workspaces, scratch):
    off = me.export_monthly(spark, source, workspaces, make_settings(os.path.join(scratch, "a"),
                                                                      correction_lookback=0))
    assert off.periods == ["2025-11", "2025-12", "2026-02"]
    no_column = me.export_monthly(spark, source.drop("ingestion_date"), workspaces,
                                  make_settings(os.path.join(scratch, "b")))
    assert no_column.periods == ["2025-11", "2025-12", "2026-02"]
    wider = me.export_monthly(spark, source, workspaces, make_settings(os.path.join(scratch, "c"),
                                                                        correction_lookback=8))
    assert wider.periods == ["2025-09", "2025-10", "2025-11", "2025-12", "2026-02"]


def test_mid_month_cutoff_rejected(source):
    with pytest.raises(ValueError):
        selection.select_with_corrections(source, "usage_date", date(2025, 10, 15), date(2025, 12, 13))


def test_lookback_is_metadata_only(spark, source, workspaces, scratch):
    a = make_settings(os.path.join(scratch, "a"), lookback=3)
    b = make_settings(os.path.join(scratch, "b"), lookback=90)
    ra, rb = me.export_monthly(spark, source, workspaces, a), me.export_monthly(spark, source, workspaces, b)
    assert (ra.rows, ra.periods) == (rb.rows, rb.periods)
    text = open(os.path.join(me.month_folder(b.table_path("billing_usage"), "2025-12"), "manifest.json")).read()
    assert json.loads(text)["lookback_days"] == 90


def test_nested_values_and_regions_round_trip(spark, source, workspaces, scratch):
    s = make_settings(scratch)
    result = me.export_monthly(spark, source, workspaces, s)
    back = me.read_back_export(spark, result, source.schema.add("region", "string"))
    got = {(r.record_id, r.region, tuple(sorted((r.custom_tags or {}).items())) if r.custom_tags is not None
            else None, r.usage_metadata) for r in back.collect()}
    assert ("r1", "eu-west-1", (("Env", " x "), ("env", "prod")), None) in got
    assert ("r3", "eu-west-1", (), None) in got
    assert back.where(F.col("record_id") == "r2").count() == 2
    assert back.where(F.col("record_id") == "r8").first().month == "02"


def test_recency_cutoff_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(datetime(2025, 11, 20, 0, 0, tzinfo=timezone.utc),),
                                (datetime(2025, 11, 19, 23, 59, tzinfo=timezone.utc),)], "ts timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        kept = selection.recency_filter(df, "ts", make_settings("/unused").metric_cutoff).count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert kept == 1


def test_daily_run_failures_and_marker(spark, source, workspaces, scratch):
    s = make_settings(scratch)
    prices = spark.createDataFrame([("sku", 1)], "sku_name string, price int")
    tables = [dr.TableSpec("billing_usage", "src.billing", "monthly", "usage_date", 1, True),
              dr.TableSpec("list_prices", "src.prices", "snapshot", None, 1, True),
              dr.TableSpec("pipelines", "src.pipelines", "snapshot", None, 1, False)]

    def read(spec, missing=()):
        if spec.output in missing:
            raise FileNotFoundError(f"no table {spec.source}")
        return {"billing_usage": source, "list_prices": prices, "pipelines": prices}[spec.output]

    ok = dr.run_daily_export(spark, s, lambda spec: read(spec, ("pipelines",)), lambda: workspaces, tables)
    assert ok.status == "SUCCESS"
    outcomes = {r.table_name: r.outcome for r in ok.audit.collect()}
    assert outcomes == {"billing_usage": "exported", "list_prices": "exported", "pipelines": "skipped"}
    marker = read_marker(f"{s.base}/_SUCCESS")
    assert marker.split("\n", 1)[0] == "2025-12-20T00:00:00Z"
    assert json.loads(marker.split("\n", 1)[1])["skipped"][0]["error"].startswith("FileNotFoundError: no table")

    later = s.with_(as_of=datetime(2025, 12, 21, tzinfo=timezone.utc))
    bad = dr.run_daily_export(spark, later, lambda spec: read(spec, ("list_prices",)), lambda: workspaces, tables)
    assert bad.status == "FAILED"
    assert {r.table_name: r.outcome for r in bad.audit.collect()}["billing_usage"] == "exported"
    assert read_marker(f"{s.base}/_SUCCESS") == marker
    with pytest.raises(RuntimeError):
        bad.raise_for_status()


def test_two_tenants_stay_apart(spark, source, workspaces, scratch):
    a = make_settings(scratch, org="1")
    b = make_settings(scratch, org="2", cloud="gcp")
    me.export_monthly(spark, source, workspaces, a)
    before = sorted(r.path for r in list_export_tree(spark, a.base).collect())
    me.export_monthly(spark, source.limit(0), workspaces, b)
    assert sorted(r.path for r in list_export_tree(spark, a.base).collect()) == before


def test_settings_are_validated():
    with pytest.raises(ValueError):
        make_settings("/x", cloud="moon").validate()
    with pytest.raises(ValueError):
        make_settings("/x", correction_lookback=-1).validate()
    with pytest.raises(ValueError):
        ExportSettings(bucket="/x", as_of=AS_OF).validate()


def test_large_month_is_split_over_several_files(spark, sf001, scratch):
    # Spread over several map tasks, as a table of many files is: a month can only be split
    # between the outputs of different map tasks.
    source = spark.read.parquet(os.path.join(sf001, "billing_usage.parquet")).repartition(8)
    workspaces = spark.read.parquet(os.path.join(sf001, "workspaces.parquet"))
    s = make_settings(scratch, backfill_months=3, region_overrides={})
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    previous = spark.conf.get(key)
    try:
        spark.conf.set(key, "16k")
        result = me.export_monthly(spark, source, workspaces, s)
    finally:
        spark.conf.set(key, previous)
    mans = manifests(spark, s)
    assert max(len(mans[p].paths) for p in result.periods) > 1
    for p in result.periods:
        assert spark.read.parquet(*mans[p].paths).count() == mans[p].row_count
    assert sum(mans[p].row_count for p in result.periods) == result.rows


def test_size_driven_snapshot_layout(spark, sf001, scratch):
    table = spark.read.parquet(os.path.join(sf001, "node_timeline.parquet")).repartition(4)
    s = make_settings(scratch)
    spec = dr.TableSpec("node_timeline", "src.nodes", "snapshot", "start_time", None, True)
    keys = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    previous = {k: spark.conf.get(k) for k in keys}
    try:
        for k, v in keys.items():
            spark.conf.set(k, v)
        rows = dr.export_snapshot(table, spec, s)
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
    files = [f for f in os.listdir(s.table_path("node_timeline")) if f.endswith(".parquet")]
    assert len(files) > 1
    assert spark.read.parquet(s.table_path("node_timeline")).count() == rows == dr.snapshot_rows(table, spec, s).count()


def test_missing_root_is_empty_but_other_listing_errors_fail(spark, source, workspaces, scratch):
    assert list_export_tree(spark, os.path.join(scratch, "never-written")).count() == 0
    with pytest.raises(Exception):
        list_export_tree(spark, "nosuchfs://bucket/tree").count()
    bad = make_settings("nosuchfs://bucket")
    tables = [dr.TableSpec("billing_usage", "src.billing", "monthly", "usage_date", 1, True)]
    run = dr.run_daily_export(spark, bad, lambda spec: source, lambda: workspaces, tables)
    assert run.status == "FAILED"
    assert run.audit.first().outcome == "failed"


def test_published_tree_reads_tenants_back(spark, source, workspaces, scratch):
    a = make_settings(scratch, org="1")
    b = make_settings(scratch, org="07", cloud="gcp")
    me.export_monthly(spark, source, workspaces, a)
    me.export_monthly(spark, source.where(F.col("record_id") != "r1"), workspaces, b)
    tree = me.read_published_tree(spark, scratch, source.schema.add("region", "string"))
    counts = {(r.org, r.cloud, r.table, r.year, r.month): r[5] for r in
              tree.groupBy("org", "cloud", "table", "year", "month").count().collect()}
    assert counts[("1", "aws", "billing_usage", "2025", "12")] == 1
    assert ("07", "gcp", "billing_usage", "2025", "12") not in counts
    assert counts[("07", "gcp", "billing_usage", "2025", "11")] == 2


def test_explicit_correction_cutoff_and_ids(spark, source, workspaces, scratch):
    s = make_settings(scratch)
    # An outage longer than the lookback: corrections since December 1 are still caught.
    result = me.export_monthly(spark, source, workspaces, s, correction_cutoff=date(2025, 12, 1),
                               assembly_id=lambda: F.concat(F.lit("run-"), F.col("billing_period")))
    assert result.periods == ["2025-09", "2025-10", "2025-11", "2025-12", "2026-02"]
    ids = {p: m.assembly_id for p, m in manifests(spark, s).items()}
    assert ids["2025-09"] == "run-2025-09"


def test_corrections_since_last_clean_run(spark, source, workspaces, scratch):
    tables = [dr.TableSpec("billing_usage", "src.billing", "monthly", "usage_date", 1, True)]
    early = make_settings(scratch, as_of=datetime(2025, 12, 5, tzinfo=timezone.utc))
    assert dr.run_daily_export(spark, early, lambda spec: source, lambda: workspaces, tables).status == "SUCCESS"
    assert dr.last_clean_run_day(early) == date(2025, 12, 5)
    # Fifteen days later, a 2-day lookback alone misses the corrections ingested on 2025-12-12 and -15.
    later = make_settings(scratch, correction_lookback=2)
    anchored = dr.run_daily_export(spark, later, lambda spec: source, lambda: workspaces, tables,
                                   corrections_since_last_run=True)
    elsewhere = make_settings(os.path.join(scratch, "fresh"), correction_lookback=2)
    plain = dr.run_daily_export(spark, elsewhere, lambda spec: source, lambda: workspaces, tables)
    assert (plain.audit.first().row_count, anchored.audit.first().row_count) == (4, 8)


def test_months_are_found_without_write_metrics(spark, source, workspaces, scratch, monkeypatch):
    from tallyport.operators import sinks

    monkeypatch.setattr(sinks, "_metrics", lambda obs: {})
    s = make_settings(scratch)
    result = me.export_monthly(spark, source, workspaces, s)
    assert result.periods == ["2025-10", "2025-11", "2025-12", "2026-02"] and result.rows == 6
    assert set(manifests(spark, s)) == set(result.periods)


def test_snapshot_rows_without_write_metrics(spark, scratch, monkeypatch):
    from tallyport.operators import sinks

    monkeypatch.setattr(sinks, "_metrics", lambda obs: {})
    df = spark.createDataFrame([(1,), (1,), (None,)], "n int")
    assert sinks.overwrite_snapshot(df, os.path.join(scratch, "table=snap"), 1) == 3


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_storage_listing_names_folders(spark, scratch, scheme):
    from tallyport.operators import inventory

    table = os.path.join(scratch, "org=1/cloud=aws/source=system_tables/table=billing_usage")
    for sub in ("year=2025/month=13", "year=2025/month=03"):
        os.makedirs(os.path.join(table, sub))
        with open(os.path.join(table, sub, "part-0.parquet"), "w") as fh:
            fh.write("made up for the test")
    listing = list_export_tree(spark, scheme + scratch)
    folders = {r.path.split(scratch, 1)[1] for r in listing.where("is_dir").collect()}
    assert "/org=1/" in folders and "/" not in folders
    bad = [r.path.split(scratch, 1)[1] for r in inventory.malformed_partition_dirs(listing).collect()]
    assert bad == ["/org=1/cloud=aws/source=system_tables/table=billing_usage/year=2025/month=13/"]


def test_readers_skip_withdrawn_rows(spark, source, workspaces, scratch):
    s = make_settings(scratch)
    me.export_monthly(spark, source, workspaces, s)
    shrunk = source.where(~F.col("usage_date").between(date(2025, 11, 1), date(2025, 11, 30))
                          | F.col("usage_date").isNull())
    me.export_monthly(spark, shrunk, workspaces, s)
    schema = source.schema.add("region", "string")
    scan = spark.read.option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").parquet(
        s.table_path("billing_usage"))
    assert scan.where(F.col("record_id") == "r2").count() == 2          # a folder scan still sees them
    published = me.read_published(spark, s.table_path("billing_usage"), schema)
    assert published.where(F.col("record_id") == "r2").count() == 0
    tree = me.read_published_tree(spark, scratch, schema)
    assert tree.where(F.col("record_id") == "r2").count() == 0
    assert published.count() == tree.count() == 4


@pytest.mark.parametrize("files", [1, 3, None])
def test_failing_source_keeps_the_previous_snapshot(spark, scratch, files):
    from tallyport.operators import sinks

    copy = os.path.join(scratch, "table=numbers")
    assert sinks.overwrite_snapshot(spark.range(1000), copy, files) == 1000
    # A made-up source that fails after most of its rows are computed.
    failing = spark.range(0, 5000, 1, 4).withColumn(
        "id", F.when(F.col("id") == 4900, F.raise_error(F.lit("source went away"))).otherwise(F.col("id")))
    with pytest.raises(Exception):
        sinks.overwrite_snapshot(failing, copy, files)
    assert spark.read.parquet(copy).count() == 1000
    assert sinks.overwrite_snapshot(spark.range(7), copy, files) == 7 == spark.read.parquet(copy).count()
    assert sinks.overwrite_snapshot(spark.range(0), copy, files) == 0 == spark.read.parquet(copy).count()
    assert os.listdir(scratch) == ["table=numbers"]


def test_paths_with_special_letters(spark, source, workspaces, scratch):
    s = make_settings(os.path.join(scratch, "a+b"), org="acme corp 100%25 é")
    schema = source.schema.add("region", "string")
    result = me.export_monthly(spark, source, workspaces, s)
    assert me.read_back_export(spark, result, schema).count() == result.rows == 6
    published = manifests(spark, s)
    assert all(os.path.exists(path.removeprefix("file:")) for man in published.values() for path in man.paths)
    assert {r.org for r in me.read_published_tree(spark, s.bucket, schema).select("org").collect()} == {s.org}


def test_empty_newest_folder_sets_the_watermark(spark, source, workspaces, scratch):
    s = make_settings(scratch)
    for folder in ("year=2025/month=07", "year=2025/month=13", "year=x/month=12"):
        os.makedirs(os.path.join(s.table_path("billing_usage"), folder))
    result = me.export_monthly(spark, source, workspaces, s)
    assert (result.cutoff, result.cutoff_mode) == (date(2025, 7, 1), "watermark(2025-07-01)")
    assert result.periods == ["2025-09", "2025-10", "2025-11", "2025-12", "2026-02"]


def test_concurrent_exports_keep_their_own_metrics(spark, source, workspaces, scratch):
    from concurrent.futures import ThreadPoolExecutor

    small = source.where(F.col("record_id") != "r2")
    jobs = [(make_settings(os.path.join(scratch, "a")), source), (make_settings(os.path.join(scratch, "b")), small)]
    with ThreadPoolExecutor(max_workers=2) as pool:
        results = list(pool.map(lambda job: me.export_monthly(spark, job[1], workspaces, job[0]), jobs))
    assert [r.rows for r in results] == [6, 4]
    assert results[1].periods == ["2025-10", "2025-12", "2026-02"]
