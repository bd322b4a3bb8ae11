"""A backlog of checkout lines is read once, however many batches it is merged in."""

import datetime

from basketmine.plans.incremental import incremental_item_counts_batches
from basketmine.sources.tables import PURCHASE_LINES_SCHEMA


def test_a_backlog_of_many_batches_is_read_once(spark, scratch):
    at = lambda day: datetime.datetime(2026, 3, 1, 9, tzinfo=datetime.timezone.utc) + datetime.timedelta(day)
    # Made-up lines: one a day for four weeks; line 3 is delivered again in the last week.
    rows = [(day, day // 2, 7, 1, "a", 2, 1.0, at(day), at(day)) for day in range(28)]
    rows.append((3, 1, 7, 1, "a", 2, 1.0, at(3), at(27)))
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    lines = spark.createDataFrame(rows, PURCHASE_LINES_SCHEMA).mapInArrow(count, PURCHASE_LINES_SCHEMA)
    counts = incremental_item_counts_batches(lines, f"{scratch}/state")
    assert [tuple(r) for r in counts.collect()] == [("a", 28, 56, 14)]
    # Once for the dates, once for the lines.
    assert read.value == 2 * len(rows)
