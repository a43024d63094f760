"""The kept bar history: what it holds, and what a load leaves alone."""

import datetime as dt
import itertools
import os

import pytest
from pyspark.sql import functions as F

from tidemark import schema
from tidemark.plans import history, ingest
from tidemark.plans.tables import clean_bars, read_table
from tidemark.sources.bars import standardize_bars

SOURCES = ("vendor", "csv", "ticks")


def files_below(folder):
    return {os.path.join(at, name) for at, _, names in os.walk(folder) for name in names}


def bars(spark, *rows):
    """Bars of symbol and minute with one value for all prices."""
    start = dt.datetime(2025, 3, 3, 15, 0)
    made = [(s, start + dt.timedelta(days=day, minutes=m), p, p, p, p, v, 1.0, p) for s, day, m, p, v in rows]
    return spark.createDataFrame(made, schema.BARS)


def held(kept):
    return sorted(tuple(r) for r in kept.bars().drop("day").collect())


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_history_takes_each_minute_from_its_best_source(spark, data_root, size):
    data_dir = os.path.join(data_root, size)
    rows = {(r.symbol, r.timestamp): tuple(r) for r in history.stored_history_build(spark, data_dir).collect()}
    good = ingest.bars_csv_ingest(spark, data_dir).select(*schema.BAR_COLUMNS)
    expected = {}
    for source, found in (
        ("ticks", ingest.tick_bars_build(spark, data_dir)), ("csv", standardize_bars(good)), ("vendor", clean_bars(spark, data_dir)),
    ):
        expected |= {(r.symbol, r.timestamp): (*r, source) for r in found.collect()}
    assert rows == expected and len({r[-1] for r in rows.values()}) > 1

    path = history.bar_history(spark, data_dir).path
    before = files_below(path)
    assert before
    assert history.stored_history_build(spark, data_dir).count() == len(rows)
    assert files_below(path) == before, "a repeated load writes nothing"


def test_order_of_loads_does_not_matter(spark, scratch):
    loads = [
        {"vendor": bars(spark, ("A", 0, 0, 1.0, 5.0), ("A", 1, 0, 2.0, 5.0))},
        {"vendor": bars(spark, ("A", 0, 0, 1.5, 9.0))},  # a fuller version of the same bar
        {"csv": bars(spark, ("A", 0, 0, 7.0, 99.0), ("A", 0, 1, 7.0, 1.0), ("B", 2, 0, 7.0, 1.0))},
        {"ticks": bars(spark, ("A", 0, 1, 8.0, 1.0), ("A", 0, 2, 8.0, 1.0))},
    ]
    found = set()
    for number, order in enumerate(itertools.islice(itertools.permutations(loads), 0, 24, 9)):
        kept = history.BarHistory(spark, f"{scratch}/{number}", SOURCES)
        assert held(kept) == []
        for load in order:
            kept.load(**load)
            assert kept.load(**load) == []
        found.add(repr(held(kept)))
    assert len(found) == 1
    assert [(r[0], r[1].day, r[5], r[9]) for r in held(kept)] == [
        ("A", 3, 1.5, "vendor"), ("A", 3, 7.0, "csv"), ("A", 3, 8.0, "ticks"), ("A", 4, 2.0, "vendor"), ("B", 5, 7.0, "csv"),
    ]


def test_only_changed_days_are_written(spark, scratch):
    kept = history.BarHistory(spark, f"{scratch}/kept", SOURCES)
    kept.load(vendor=bars(spark, ("A", 0, 0, 1.0, 5.0), ("A", 1, 0, 2.0, 5.0), ("A", 2, 0, 3.0, 5.0)))
    before = files_below(kept.path)
    changed = kept.load(vendor=bars(spark, ("A", 0, 0, 1.0, 5.0), ("A", 1, 5, 2.0, 5.0)))
    assert changed == [dt.date(2025, 3, 4)]
    new = {name for name in files_below(kept.path) - before if "/bars/day=" in name}
    assert new and all("day=2025-03-04" in name for name in new) and before <= files_below(kept.path)
    assert len(held(kept)) == 4
    # What an interrupted load leaves behind isn't read.
    stray = bars(spark, ("Z", 0, 0, 1.0, 1.0)).withColumns({"source": F.lit("csv"), "known_at": F.lit(None).cast("timestamp")})
    stray = stray.withColumns({"day": F.lit("2025-03-03").cast("date"), "load": F.lit("interrupted")})
    stray.write.mode("append").partitionBy("day", "load").parquet(f"{kept.path}/bars")
    assert len(held(kept)) == 4
    with pytest.raises(ValueError, match="elsewhere"):
        kept.load(elsewhere=bars(spark, ("A", 0, 0, 1.0, 5.0)))


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_polled_bars_replace_stored_ones(spark, data_root, size):
    data_dir = os.path.join(data_root, size)
    expected = {(r.symbol, r.timestamp): tuple(r) for r in clean_bars(spark, data_dir).collect()}
    polled = ingest.latest_polled_bars(read_table(spark, data_dir, "bar_polls")).select(*schema.BAR_COLUMNS)
    expected |= {(r.symbol, r.timestamp): tuple(r) for r in polled.collect()}
    once = sorted(tuple(r) for r in history.bars_upsert(spark, data_dir).collect())
    assert once == sorted(expected.values())
    path = history.history_path(spark, data_dir, "polled-bars")
    before = files_below(path)
    assert sorted(tuple(r) for r in history.bars_upsert(spark, data_dir).collect()) == once
    assert before and files_below(path) == before
