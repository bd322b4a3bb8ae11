"""Text sources and sinks, the saved model, and resumable state."""

import datetime
import os
import subprocess
import sys

from pyspark.sql import functions as F

from basketmine.plans.batch_job import mine_levelwise, run_batch_job
from basketmine.plans import incremental
from basketmine.plans.incremental import incremental_item_counts_batches, upsert_latest_baskets_batches
from basketmine.plans.model import mine
from basketmine.sources.files import committed_attempt
from basketmine.sources import model_files
from basketmine.sources.text import read_text_lines, scan_baskets
from tests.helpers import lines_frame

F1 = "2 10 77; 1 10; 1 9 10; 1 2 9 10; 1; 1 2 9; 2 9 10; 1 10; 2; 9 10; 1 2 10; 1; 10".split("; ")


def _write(folder, name, lines, newline="\n"):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as handle:
        handle.write(newline.join(lines) + newline)


def test_text_lines_keep_file_and_split_order(spark, scratch):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    try:
        _write(scratch, "U-0000-00.dat", ["1 2", "3"])
        _write(scratch, "U-0000-01.dat", [f"{i} {i + 1}" for i in range(200)], newline="\r\n")
        lines = read_text_lines(spark, f"{scratch}/U-*.dat").orderBy("line_id").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r["line_id"] for r in lines] == list(range(202))
    assert lines[1]["line"] == "3" and lines[1]["src_file"] == "U-0000-00.dat"
    assert lines[2]["line_no"] == 0 and lines[2]["line"].strip() == "0 1"
    assert lines[-1]["line_no"] == 199


def test_batch_job_text_in_text_out(spark, scratch):
    _write(f"{scratch}/in", "D.dat", F1)
    _write(f"{scratch}/in", "U.dat", ["9", "1 2", "77", "10", "2 1 1 77", "", "1 2 9 10"])
    answers = run_batch_job(spark, f"{scratch}/in/D.dat", f"{scratch}/in/U.dat", f"{scratch}/out", 0.15)
    assert [r["item"] for r in answers.orderBy("user_id").collect()] == ["10", "9", None, "1", "9", None, None]
    written = spark.read.text(f"{scratch}/out/recommends").collect()
    assert [r["value"] for r in written] == ["10", "9", "0", "1", "9", "0", "0"]
    itemsets = [r["value"] for r in spark.read.text(f"{scratch}/out/freqItemset").collect()]
    assert itemsets == "1; 1 10; 10; 2; 2 1; 2 1 10; 2 10; 9; 9 1; 9 1 10; 9 10; 9 2; 9 2 1; 9 2 10".split("; ")


def test_model_round_trip(spark, scratch):
    model = mine(scan_baskets(lines_frame(spark, F1)), 0.15)
    model_files.save_model(model, f"{scratch}/model")
    loaded = model_files.load_model(spark, f"{scratch}/model")
    got = {(tuple(r["items"]), r["freq"]) for r in loaded.itemsets.collect()}
    want = {(tuple(r["items"]), r["freq"]) for r in model.itemsets().collect()}
    assert got == want
    assert loaded.rejected.count() == 0
    # A line without a count is rejected, not loaded (made up for the test).
    spark.createDataFrame([("9 1",)], "value string").write.mode("append").text(f"{scratch}/model/itemsets")
    assert model_files.load_model(spark, f"{scratch}/model").rejected.count() == 1


def test_items_with_unusual_line_separators_survive_saving(spark, scratch):
    odd = ["a\u2028b", "\u2029", "c\u0085", "x[3]"]
    model = mine(scan_baskets(lines_frame(spark, [" ".join(odd), " ".join(odd[:2]), odd[3]])), 0.3)
    model_files.save_model(model, f"{scratch}/model")
    loaded = model_files.load_model(spark, f"{scratch}/model")
    assert loaded.rejected.count() == 0
    got = {frozenset(r["items"]): r["freq"] for r in loaded.itemsets.collect()}
    assert got == {frozenset(r["items"]): r["freq"] for r in model.itemsets().collect()}
    assert got[frozenset(odd[:2])] == 2 and len(got) == 15


def test_program_reads_and_writes_text_folders(spark, scratch):
    os.makedirs(f"{scratch}/in/U.dat")
    with open(f"{scratch}/in/D.dat", "w") as f:
        f.write("\n".join(F1) + "\n")
    for part, lines in enumerate((["9", "1 2"], ["", "77"])):
        with open(f"{scratch}/in/U.dat/part-{part}", "w") as f:
            f.write("\n".join(lines) + "\n")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    settings = [f"--conf spark.{s}" for s in ("ui.enabled=false", "sql.shuffle.partitions=2", f"checkpoint.dir={scratch}/checkpoints")]
    settings = {"PYTHONPATH": root, "PYSPARK_SUBMIT_ARGS": " ".join(["--master local[2]", *settings, "pyspark-shell"])}
    command = [sys.executable, "-m", "basketmine", f"{scratch}/in/", f"{scratch}/out", "--support", "0.15"]
    subprocess.run(command, env=os.environ | settings, check=True, timeout=300)
    read = lambda name: [r["line"] for r in read_text_lines(spark, f"{scratch}/out/{name}/part-*").orderBy("line_id").collect()]
    assert read("freqItemset") == "1; 1 10; 10; 2; 2 1; 2 1 10; 2 10; 9; 9 1; 9 1 10; 9 10; 9 2; 9 2 1; 9 2 10".split("; ")
    assert read("recommends") == ["10", "9", "0", "0"]


def test_levelwise_resumes_from_committed_levels(spark, scratch):
    baskets = scan_baskets(lines_frame(spark, F1))
    full = {tuple(r["items"]): r["freq"] for r in mine_levelwise(baskets, 0.15, f"{scratch}/a").collect()}
    # A write that stopped part way leaves a folder without its marker.
    os.makedirs(f"{scratch}/a/level=3/attempt-0")
    # A second run over the same state reads every level back.
    again = {tuple(r["items"]): r["freq"] for r in mine_levelwise(baskets, 0.15, f"{scratch}/a").collect()}
    assert again == full
    assert len(os.listdir(f"{scratch}/a/level=3")) == 2
    # Level 3 holds four sets, so level 4 is counted (and is empty); mining stops there.
    assert spark.read.parquet(committed_attempt(spark, f"{scratch}/a/level=4")).count() == 0
    assert not os.path.exists(f"{scratch}/a/level=5")


def _purchases(spark, rows):
    return spark.createDataFrame(
        rows,
        "line_key bigint, basket_id bigint, user_id bigint, store_id int, item string, qty int, "
        "unit_price double, event_ts timestamp, ingest_ts timestamp",
    )


def _ts(day, hour):
    return datetime.datetime(2026, 3, day, hour, tzinfo=datetime.timezone.utc)


# Made-up checkout lines: a redelivery on a later day, a late line for an
# older basket, a guest checkout and a padded code.
LINES = [
    (1, 10, 7, 1, "a", 1, 1.0, _ts(1, 9), _ts(1, 9)),
    (2, 10, 7, 1, " b", 2, 1.0, _ts(1, 9), _ts(1, 9)),
    (3, 11, 7, 1, "c", 1, 1.0, _ts(2, 9), _ts(2, 9)),
    (1, 10, 7, 1, "a", 1, 1.0, _ts(1, 9), _ts(3, 9)),
    (4, 10, 7, 1, "d", 5, 1.0, _ts(1, 10), _ts(3, 10)),
    (5, 12, None, 2, "a", 1, 1.0, _ts(3, 11), _ts(3, 11)),
]


def test_daily_merges_are_exact_and_idempotent(spark, scratch, monkeypatch):
    monkeypatch.setattr(incremental, "DATES_AT_ONCE", 1)
    lines = _purchases(spark, LINES)
    latest = upsert_latest_baskets_batches(lines, f"{scratch}/u").collect()
    assert [(r["user_id"], r["basket_id"], r["items"]) for r in latest] == [(7, 11, ["c"])]
    counts = {r["item"]: (r["n_lines"], r["units"], r["n_baskets"]) for r in
              incremental_item_counts_batches(lines, f"{scratch}/c").collect()}
    assert counts == {"a": (2, 2, 2), "b": (1, 2, 1), "c": (1, 1, 1), "d": (1, 5, 1)}
    rerun = {r["item"]: (r["n_lines"], r["units"], r["n_baskets"]) for r in
             incremental_item_counts_batches(lines, f"{scratch}/c").collect()}
    assert rerun == counts


def test_daily_merge_resumes_after_a_stop(spark, scratch):
    lines = _purchases(spark, LINES)
    first_two_days = lines.filter(F.col("ingest_ts") < F.lit(_ts(3, 0)))
    incremental_item_counts_batches(first_two_days, f"{scratch}/c")
    resumed = {r["item"]: r["n_lines"] for r in incremental_item_counts_batches(lines, f"{scratch}/c").collect()}
    assert resumed == {"a": 2, "b": 1, "c": 1, "d": 1}


def test_accounts_lose_baskets_that_turn_out_to_be_others(spark, scratch, monkeypatch):
    monkeypatch.setattr(incremental, "DATES_AT_ONCE", 1)
    # Made-up lines: basket 21 moves from account 1 to 2, and basket 31 of account 3 turns out to have begun before basket 30.
    lines = [
        (1, 20, 1, 1, "a", 1, 1.0, _ts(1, 9), _ts(1, 9)),
        (2, 21, 1, 1, "b", 1, 1.0, _ts(1, 10), _ts(1, 10)),
        (3, 30, 3, 1, "c", 1, 1.0, _ts(1, 9), _ts(1, 9)),
        (4, 31, 3, 1, "d", 1, 1.0, _ts(1, 10), _ts(1, 10)),
        (5, 40, 4, 1, "e", 1, 1.0, _ts(1, 10), _ts(1, 10)),
        (6, 21, 2, 1, "f", 1, 1.0, _ts(1, 10), _ts(2, 10)),
        (7, 31, 3, 1, "g", 1, 1.0, _ts(1, 8), _ts(2, 10)),
        (8, 40, 5, 1, "h", 1, 1.0, _ts(1, 10), _ts(2, 10)),
    ]
    latest = upsert_latest_baskets_batches(_purchases(spark, lines), scratch).collect()
    assert {r["user_id"]: (r["basket_id"], r["items"]) for r in latest} == {1: (20, ["a"]), 2: (21, ["b", "f"]), 3: (30, ["c"]), 5: (40, ["e", "h"])}


def test_lines_that_arrive_after_the_first_merge_of_a_day_count(spark, scratch):
    morning = _purchases(spark, LINES).filter(F.col("ingest_ts") < F.lit(_ts(3, 10)))
    incremental_item_counts_batches(morning, f"{scratch}/c")
    upsert_latest_baskets_batches(morning, f"{scratch}/u")
    # A made-up late line of the account's latest basket.
    lines = _purchases(spark, [*LINES, (6, 11, 7, 1, "e", 1, 1.0, _ts(2, 9), _ts(3, 12))])
    counts = {r["item"]: r["n_lines"] for r in incremental_item_counts_batches(lines, f"{scratch}/c").collect()}
    assert counts == {"a": 2, "b": 1, "c": 1, "d": 1, "e": 1}
    latest = upsert_latest_baskets_batches(lines, f"{scratch}/u").collect()
    assert [(r["user_id"], r["basket_id"], r["items"]) for r in latest] == [(7, 11, ["c", "e"])]
