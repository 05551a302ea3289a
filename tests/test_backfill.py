"""One day of the count job redone without repeated deliveries."""

import datetime as dt

import pytest
from helpers import feed
from oracle import compare, data_dir

from keyflux.plans import backfill, jobs
from keyflux.plans import queries as q

DAY = 86_400_000
SECOND = dt.date(2024, 1, 2)
#: ``(line_id, value, received_ms, handled_ms)``, with repeats on both days and over midnight.
ROWS = [
    (1, "[1,USA,]", 1000, None),
    (2, "[1,USA,]", 1500, None),
    (3, "[2,USA,]", DAY - 3000, None),
    (4, "[2,USA,]", DAY + 3000, None),
    (5, "[3,Fiji,]", DAY - 1000, None),
    (6, "[3,Fiji,]", DAY - 500, None),
    (7, "[4,Fiji,]", DAY + 5000, None),
    (8, "[4,Fiji,]", DAY + 5500, None),
    (9, "[5,Fiji,]", 2 * DAY + 1000, None),
    (10, "[5,Fiji,]", 2 * DAY + 1000, None),
    (11, "broken", DAY + 7000, None),
]


def counts(df):
    return {(row.bucket, row.key): row.cnt for row in df.collect()}


def test_only_the_day_is_replaced(spark, scratch_dir):
    lines = feed(spark, ROWS)
    jobs.run_count_job(spark, lines, scratch_dir)
    first = counts(backfill.current_counts(spark, scratch_dir))
    assert first[("2024-01-02--00", "USA")] == 1
    backfill.redo_day(spark, lines, scratch_dir, SECOND)
    # Line 4 repeats a line of the day before; the window of lines 5 and 6 ends at midnight.
    want = {
        ("2024-01-01--00", "USA"): 2,
        ("2024-01-01--23", "USA"): 1,
        ("2024-01-02--00", "Fiji"): 1,
        ("2024-01-03--00", "Fiji"): 2,
    }
    rows = backfill.current_counts(spark, scratch_dir).collect()
    assert counts(backfill.current_counts(spark, scratch_dir)) == want
    assert sorted(row.cnt for row in rows if row.bucket.startswith("2024-01-02")) == [1, 1]
    text = sorted(tuple(row) for row in backfill.current_text(spark, scratch_dir).collect())
    assert text == sorted((row.sink_line, row.bucket) for row in rows)
    backfill.redo_day(spark, lines, scratch_dir, SECOND)
    assert sorted(backfill.current_counts(spark, scratch_dir).collect()) == sorted(rows)


def test_unfinished_redo_changes_nothing(spark, scratch_dir):
    lines = feed(spark, ROWS)
    jobs.run_count_job(spark, lines, scratch_dir)
    before = sorted(backfill.current_counts(spark, scratch_dir).collect())
    # All files of a redone day, but no entry that makes them current.
    jobs.run_count_job(spark, backfill.day_lines(lines, SECOND), f"{scratch_dir}/day-stopped")
    assert sorted(backfill.current_counts(spark, scratch_dir).collect()) == before


def test_days_without_lines(spark, scratch_dir):
    lines = feed(spark, ROWS)
    assert backfill.backfill_day(spark, lines.limit(0), f"{scratch_dir}/empty").count() == 0
    whole = backfill.backfill_day(spark, lines, f"{scratch_dir}/late", dt.date(2030, 1, 1))
    assert sum(row.cnt for row in whole.collect()) == 10


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, scale):
    base = data_dir(scale)
    ok, message = compare(q.backfill_day(spark, base), backfill.BACKFILL_DAY_SQL, base)
    assert ok, message
