"""Streams fed in several files, out of order and across restarts, end where
the batch queries end."""

from __future__ import annotations

import glob
import os
import random
import re
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerspark import jobs
from ledgerspark.plans.reference_sql import reference_sql
from ledgerspark.sources.batch_log import BATCH, BatchLog
from ledgerspark.sources.outputs import new_output, newest_output
from ledgerspark.sources.schemas import SOURCE_SCHEMAS
from ledgerspark.sources.tables import SourceTables
from ledgerspark.streaming import category_extremes
from ledgerspark.streaming import orders as order_streams
from ledgerspark.streaming.category_extremes import update_category_extremes
from ledgerspark.streaming.order_audit import update_order_audit
from tests.conftest import data_dir, duck_for, rows_of_duck, rows_of_spark

PARTS = 6


def _split_into_files(spark, df, folder, parts, seed):
    """Write ``df`` as ``parts`` Parquet files, rows spread at random so that
    newer versions of an order often arrive before older ones."""
    staged = os.path.join(folder, "_staged")
    (
        df.withColumn("_part", (F.rand(seed) * parts).cast("int"))
        .repartition(parts, "_part")
        .write.partitionBy("_part")
        .parquet(staged)
    )
    arrivals = []
    order = list(range(parts))
    random.Random(seed).shuffle(order)
    for i in order:
        files = glob.glob(os.path.join(staged, f"_part={i}", "*.parquet"))
        arrivals.append(files)
    return arrivals


def _deliver(files, landing):
    """Copy files into the landing folder under new, unique names."""
    os.makedirs(landing, exist_ok=True)
    for path in files:
        part = os.path.basename(os.path.dirname(path)).replace("_part=", "arrival")
        shutil.copy(path, os.path.join(landing, f"{part}-{os.path.basename(path)}"))


@pytest.fixture(scope="module")
def arrivals(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("arrivals"))
    source = data_dir("odd")
    orders = SourceTables(spark, source).sales_orders
    return source, _split_into_files(spark, orders, folder, PARTS, seed=7)


def test_regional_fact_of_one_refresh_is_read_without_a_join(spark, tmp_path):
    names = ("customers", "products", "regions", "territories", "employee_territories")
    empty = {name: spark.createDataFrame([], SOURCE_SCHEMAS[name]) for name in names}
    tables = SourceTables(spark, overrides=empty)
    orders, landing, state = (str(tmp_path / name) for name in ("orders", "lines", "state"))
    lines = spark.createDataFrame([(1, 7, None, 2, None)] * 2, SOURCE_SCHEMAS["order_lines"])
    lines.write.parquet(landing)

    def refresh(rows):
        _versions(spark, rows).write.mode("append").parquet(orders)
        return order_streams.update_regional_fact(spark, orders, landing, state, tables)

    found = refresh([(1, "a", "NO", "2024-05-01 00:00:00"), (2, "b", "NO", "2024-05-01 00:00:00")])
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(r.order_id for r in found.collect()) == [1, 1, 2]
    for day in (2, 3):
        found = refresh([(1, "a", "NO", f"2024-05-0{day} 00:00:00"), (day + 1, "c", "NO", "2024-05-01 00:00:00")])
    assert sorted(r.order_id for r in found.collect()) == [1, 1, 2, 3, 4]


VERSIONS = "order_id bigint, ship_name string, ship_country string, updated_at string"


def _versions(spark, rows):
    """Order versions from (order, name, country, time); other columns are null."""
    frame = spark.createDataFrame(rows, VERSIONS)
    frame = frame.withColumn("updated_at", F.to_timestamp_ntz("updated_at"))
    names = {f.name: f.dataType for f in SOURCE_SCHEMAS["sales_orders"].fields}
    return frame.select(
        *[frame[n] if n in frame.columns else F.lit(None).cast(t).alias(n) for n, t in names.items()]
    )


def test_stopped_and_repeated_batches_lose_nothing(spark, tmp_path):
    first = [(i, "new", "NO", "2024-05-02 00:00:00") for i in range(50)]
    older = [(1, "old", "SE", "2024-05-01 00:00:00")] * 2
    newer = [(2, "newer", "SE", "2024-06-01 00:00:00"), (90, "other", "SE", "2024-06-01 00:00:00")]
    log = order_streams.order_log(spark, str(tmp_path))

    def stopped_write(number):
        """A folder as a write leaves it that stops before its end."""
        folder = Path(new_output(spark, str(tmp_path / "orders" / f"batch={number}")))
        folder.mkdir(parents=True)
        (folder / "part-00000.parquet").write_bytes(b"cut off")

    def names():
        return {r.order_id: r.ship_name for r in order_streams.current_orders(log).collect()}

    assert names() == {}  # stopped before the first batch
    stopped_write(0)
    assert names() == {}
    order_streams.add_order_versions(log, _versions(spark, first), 0)
    order_streams.add_order_versions(log, _versions(spark, older), 1)
    expected = {i: "new" for i in range(50)}
    assert names() == expected
    stopped_write(2)
    assert names() == expected
    for _ in range(2):  # the batch is repeated after the stop, and once more
        order_streams.add_order_versions(log, _versions(spark, newer), 2)
        assert names() == {**expected, 2: "newer", 90: "other"}
    changes = order_streams.order_changes(log, 2).select("order_id", "ship_name", "sign").collect()
    assert sorted(map(tuple, changes)) == [(2, "new", -1), (2, "newer", 1), (90, "other", 1)]
    assert order_streams.order_changes(log, 1).count() == 0
    # A small batch writes only its own rows.
    assert spark.read.parquet(newest_output(spark, str(tmp_path / "orders" / "batch=2"))).count() == 2


def test_new_base_replaces_earlier_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(order_streams, "COMPACT_EVERY", 2)
    log = order_streams.order_log(spark, str(tmp_path))
    for number in range(5):
        time = f"2024-01-0{number + 1} 00:00:00"
        order_streams.add_order_versions(log, _versions(spark, [(1, f"v{number}", "NO", time)]), number)
    assert {r[BATCH] for r in log.read().collect()} == {3, 4}
    assert [r.ship_name for r in order_streams.current_orders(log).collect()] == ["v4"]
    signs = {(r.ship_name, r.sign) for r in order_streams.order_changes(log, 4).collect()}
    assert signs == {("v4", 1), ("v3", -1)}


def test_jobs_resume_in_their_folder(spark, tmp_path):
    source, state = data_dir("odd"), str(tmp_path / "state")
    first = rows_of_spark(jobs.incremental_regional_fact(spark, source, state))
    assert rows_of_spark(jobs.incremental_regional_fact(spark, source, state)) == first
    assert len(glob.glob(f"{state}/fact/batch=*")) == 1  # nothing new, nothing written
    merged = rows_of_spark(jobs.sales_orders_latest(spark, source, f"{state}/merge"))
    assert rows_of_spark(jobs.sales_orders_latest(spark, source, f"{state}/merge")) == merged


def test_line_dedup_across_restart(spark, tmp_path):
    source = data_dir("odd")
    lines = SourceTables(spark, source).order_lines
    parts = _split_into_files(spark, lines, str(tmp_path / "split"), 4, seed=3)
    landing = str(tmp_path / "landing")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _deliver([f for b in parts[:2] for f in b], landing)
    order_streams.run_line_dedup(spark, landing, out, ckpt, max_files_per_trigger=1)
    _deliver([f for b in parts[2:] for f in b], landing)
    got = order_streams.run_line_dedup(spark, landing, out, ckpt, max_files_per_trigger=1)
    want = rows_of_duck(duck_for(source), reference_sql("order_lines_stream_dedup"))
    assert rows_of_spark(got) == want


def test_log_dealt_by_key_opens_few_files_for_few_keys(spark, tmp_path, capsys):
    log = BatchLog(spark, str(tmp_path / "log"), "id long, n int", key="id", parts=64)
    for number in range(3):
        rows = spark.range(5_000).selectExpr("if(id = 7, null, id) as id", f"{number} as n")
        log.write(rows, number)
    keys = spark.createDataFrame([(3,), (4_999,), (3,), (8_000,)], "id long")
    found = log.read(keys=keys)
    assert sorted(map(tuple, found.collect())) == sorted((i, n, n) for i in (3, 4_999) for n in range(3))
    assert log.read().count() == 15_000
    # The scan leaves out all other parts before any row is read.
    found.explain()
    filters = re.findall(r"PartitionFilters: .*? IN \(([\d,]*)\)", capsys.readouterr().out)
    assert filters and all(len(numbers.split(",")) <= 3 for numbers in filters)
    written = glob.glob(str(tmp_path / "log" / "*" / "*" / "_part=*"))
    assert len(written) == 64 * 3


def test_new_ends_are_found_without_storing_all_lines_again(spark, tmp_path, monkeypatch):
    lines = BatchLog(spark, str(tmp_path / "lines"), category_extremes.LINES, "product_id")
    ends = BatchLog(spark, str(tmp_path / "ends"), category_extremes.ENDS, "product_id")
    rows = [(1, 2020, "a", total, 1) for total in range(1, 101)]
    columns = "product_id long, order_year int, customer_id string, line_total int, lines long"
    lines.write(spark.createDataFrame(rows, columns), 0)
    stored = []

    def store(frame, purpose):
        stored.append(frame.count())
        return frame

    monkeypatch.setattr(category_extremes, "materialize", store)
    found = category_extremes.changed_ends(lines, ends, 0).collect()
    assert sorted(r.line_total for r in found) == [1, 100]
    assert max(stored) == 2
