"""Basket streams: corrections after a long pause, stops midway, and batches cut in different ways."""

import datetime

import pytest
from pyspark.sql import functions as F

from basketmine.operators.purchases import assemble_baskets, dedupe_lines, with_calendar
from basketmine.plans.model import mine
from basketmine.sources.keyed_table import KeyedTable
from basketmine.streaming import basket_stream, checkout_stream
from basketmine.streaming.checkout_stream import is_late
from tests.helpers import bag


def at(day, hour, minute=0):
    return datetime.datetime(2026, 3, day, hour, minute, tzinfo=datetime.timezone.utc)


# Made-up checkout lines in order of arrival.
LINES = [
    (1, 10, 7, 1, "a", 1, 1.0, at(1, 8), at(1, 8)),
    (2, 10, 7, 1, "b", 1, 1.0, at(1, 8, 1), at(1, 8, 2)),
    (3, 11, None, 1, "a", 1, 1.0, at(1, 12), at(1, 12)),
    (2, 10, 9, 2, "x", 1, 1.0, at(1, 8, 1), at(1, 12, 1)),  # delivered again with other values
    (4, 10, 7, 1, "c", 1, 1.0, at(1, 14), at(1, 14)),  # scanned after a pause of six hours
    (5, 11, 8, 1, "z", 1, 1.0, at(1, 12), at(1, 15)),  # late
    (6, 12, 8, 1, " ", 1, 1.0, at(2, 9), at(2, 9)),
    (7, 13, 8, 1, "a", 1, 1.0, at(4, 9), at(4, 9)),
    (8, 11, 8, 1, "b", 1, 1.0, at(4, 10), at(4, 10)),  # changes a day that has closed
    (9, 13, 8, 1, "b", 1, 1.0, at(4, 9), at(4, 10)),
]


def land(spark, folder, cuts):
    """One file per run of lines that ends at a cut."""
    for k, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(LINES)])):
        spark.createDataFrame(LINES[a:b], checkout_stream.PURCHASE_LINES_SCHEMA).coalesce(1).write.parquet(f"{folder}/landing/{k:02d}")


def on_time(spark):
    lines = dedupe_lines(spark.createDataFrame(LINES, checkout_stream.PURCHASE_LINES_SCHEMA))
    return assemble_baskets(lines.where(~is_late(lines)))


@pytest.mark.parametrize("cuts", [[2, 3, 4, 5, 7, 8], [4]])
def test_baskets_are_corrected_however_the_stream_is_cut(spark, scratch, cuts):
    land(spark, scratch, cuts)
    run = lambda: basket_stream.run_basket_assembly(spark, f"{scratch}/landing/*", f"{scratch}/out", f"{scratch}/late", f"{scratch}/checkpoint")
    # When the lines end, basket 11 waits for an hour after its last scan; fine cuts gave it out before that scan.
    assert {r.basket_id for r in run().collect()} == {10, 12, 13} | ({11} if len(cuts) > 1 else set())
    checkout_stream.close_landing(spark, f"{scratch}/landing", "99")
    assert bag(run().collect()) == bag(on_time(spark).collect())
    assert [r.line_key for r in KeyedTable(spark, f"{scratch}/late", "line_key", basket_stream.LATE_SCHEMA).read().collect()] == [5]


@pytest.mark.parametrize("broken", ["baskets", "out"])
def test_a_stop_midway_loses_and_repeats_nothing(spark, scratch, monkeypatch, broken):
    land(spark, scratch, [3, 4])
    checkout_stream.close_landing(spark, f"{scratch}/landing", "99")
    run = lambda: basket_stream.run_basket_assembly(spark, f"{scratch}/landing/*", f"{scratch}/out", f"{scratch}/late", f"{scratch}/checkpoint")
    merge = KeyedTable.merge

    def stop(table, batch, *args, **kwargs):
        if int(batch) == 2 and table.path.endswith(broken):
            merge(table, batch, *args, **kwargs)
            raise RuntimeError("stopped")
        return merge(table, batch, *args, **kwargs)

    monkeypatch.setattr(KeyedTable, "merge", stop)
    with pytest.raises(Exception, match="stopped"):
        run()
    monkeypatch.setattr(KeyedTable, "merge", merge)
    assert bag(run().collect()) == bag(on_time(spark).collect())


def test_suggestions_follow_corrections_and_restarts(spark, scratch):
    model = mine(spark.createDataFrame([(["a", "b", "c"],), (["a", "b"],), (["c", "d"],)], "items array<string>"), 0.3)
    land(spark, scratch, [2, 3, 5, 7])
    run = lambda: basket_stream.run_stream_recommend(spark, f"{scratch}/landing/*", model, f"{scratch}/out", f"{scratch}/checkpoint")
    run()
    checkout_stream.close_landing(spark, f"{scratch}/landing", "99")
    want = model.score(on_time(spark).select("basket_id", "items"), "basket_id").select("basket_id", "item", "confidence")
    assert bag(run().collect()) == bag(want.collect())


def test_pairs_of_a_closed_day_are_replaced(spark, scratch):
    land(spark, scratch, [2, 4, 6, 8])
    run = lambda: basket_stream.run_daily_frequent_pairs(spark, f"{scratch}/landing/*", f"{scratch}/out", f"{scratch}/checkpoint", 0.6)
    first = run().collect()
    # Basket 11 held only one item until its last scan, which came two days after its day had closed.
    assert [tuple(r)[1:] for r in first] == [("a", "b", 2)]
    checkout_stream.close_landing(spark, f"{scratch}/landing", "99")
    want = checkout_stream.frequent_pairs_per_day(with_calendar(on_time(spark)).select("day", "items"), 0.6)
    assert bag(run().collect()) == bag(want.collect())


def test_keyed_table_versions(spark, scratch):
    table = KeyedTable(spark, scratch, "k", "k long, v long", n_buckets=3)
    rows = lambda *pairs: spark.createDataFrame(list(pairs), "k long, v long")
    for batch in range(12):
        new = table.insert(f"{batch:02d}", rows(*((k, batch) for k in range(batch, batch + 3))))
        assert new.count() == (3 if batch == 0 else 1)
    assert table.read().count() == 14
    assert table.read(before="03").count() == 5
    table.merge("20", rows((1, 100), (50, 1)), note=7)
    table.merge("20", rows((2, 100)), note=8)
    assert {r.k: r.v for r in table.read().collect()} == {k: max(0, k - 2) for k in range(14)} | {2: 100}
    assert table.version()["note"] == 8 and table.batches()[-1] == "20"


def test_a_large_bucket_is_written_by_several_tasks(spark, scratch):
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(setting, "64k")
    try:
        table = KeyedTable(spark, scratch, "k", "k long, v long", n_buckets=1)
        rows = spark.range(0, 200_000, 1, 8).select(F.col("id").alias("k"), F.xxhash64("id").alias("v"))
        assert len(table.insert("00", rows).inputFiles()) > 1
        assert len(table.merge("01", rows).inputFiles()) > 1
        assert table.read().count() == 200_000
    finally:
        spark.conf.unset(setting)


def test_rows_of_a_single_bucket_are_written_where_they_lie(spark, scratch):
    table = KeyedTable(spark, scratch, "k", "k long", n_buckets=1)
    assert len(table.insert("00", spark.range(0, 1000, 1, 4).withColumnRenamed("id", "k")).inputFiles()) == 4
    assert table.read().count() == 1000


def test_counts_and_late_lines_of_a_stream_with_several_files_a_batch(spark, scratch):
    land(spark, scratch, [2, 3, 4, 6, 8])
    run = lambda job, name: [tuple(r) for r in job(spark, f"{scratch}/landing/*", f"{scratch}/{name}", f"{scratch}/{name}-checkpoint", files_per_batch=2).collect()]
    day = lambda d: datetime.date(2026, 3, d)
    first = {(day(1), "a", 2, 2, 2), (day(1), "b", 1, 1, 1), (day(1), "c", 1, 1, 1)}
    assert set(run(checkout_stream.run_daily_item_counts, "daily")) == first
    checkout_stream.close_landing(spark, f"{scratch}/landing", "99")
    daily = run(checkout_stream.run_daily_item_counts, "daily")
    assert sorted(daily) == sorted(first | {(day(4), "a", 1, 1, 1), (day(4), "b", 2, 2, 2)})
    counts = run(checkout_stream.run_item_counts, "counts")
    assert sorted(r[:3] for r in counts) == [("a", 3, 3), ("b", 3, 3), ("c", 1, 1), ("z", 1, 1)]
    assert [(r[0], r[5]) for r in run(checkout_stream.run_late_line_quarantine, "late")] == [(5, 10_800)]
