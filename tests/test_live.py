"""The live path: streaming results equal their batch definitions.

All bars and polls here are made up for the test: one symbol with 25
sessions of ten-minute history and one live day whose polls bring late and
revised bars and a breakout.
"""

import datetime as dt
import os
import random

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidemark import schema
from tidemark.params import DEFAULT_PARAMS
from tidemark.streaming import jobs, live
from tidemark.streaming.holding import hold_shares

UTC = dt.timezone.utc
PARAMS = DEFAULT_PARAMS.with_(rv_window=5, noise_window=4, cost_bps=1.0)


def _weekdays(start, n):
    d, out = start, []
    while len(out) < n:
        if d.weekday() < 5:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


def _history_rows():
    rng = random.Random(7)
    rows, price = [], 50.0
    for day in _weekdays(dt.date(2024, 1, 2), 25):
        for k in range(39):
            ts = dt.datetime(day.year, day.month, day.day, 13, 30, tzinfo=UTC) + dt.timedelta(minutes=10 * k)
            o = price
            price *= 1 + rng.gauss(0, 0.002)
            rows.append(("LIVE", ts, o, max(o, price), min(o, price), price, 1000.0, 10.0, price))
    return rows


LIVE_DAY = dt.date(2024, 2, 7)


def _poll_rows():
    """Polls every ten minutes; each shows the day's bars up to the poll time,
    except that the 14:00 bar first appears at 14:35, and bars revise their close."""
    rng = random.Random(11)
    bars, price = {}, 51.0
    for k in range(12):
        ts = dt.datetime(2024, 2, 7, 13, 30, tzinfo=UTC) + dt.timedelta(minutes=10 * k)
        o = price
        price *= 1.03 if k == 5 else 1 + rng.gauss(0, 0.001)
        bars[ts] = (o, price)
    rows, poll_id = [], 100
    for j in range(10):
        polled = dt.datetime(2024, 2, 7, 13, 45, tzinfo=UTC) + dt.timedelta(minutes=10 * j, seconds=3)
        for ts, (o, c) in bars.items():
            if ts + dt.timedelta(minutes=1) > polled:
                continue
            if ts == dt.datetime(2024, 2, 7, 14, 0, tzinfo=UTC) and polled < dt.datetime(2024, 2, 7, 14, 35, tzinfo=UTC):
                continue
            close = c * (1 + 0.0005 * ((j + ts.minute) % 3 - 1))
            rows.append((poll_id, polled, "LIVE", ts, o, max(o, close), min(o, close), close, 500.0 + j, 5.0, close))
        # An early pre-session bar that the feed must ignore.
        rows.append((poll_id, polled, "LIVE", dt.datetime(2024, 2, 7, 12, 0, tzinfo=UTC), 51.0, 51.0, 51.0, 51.0, 1.0, 1.0, 51.0))
        poll_id += 1
    return rows


@pytest.fixture(scope="module")
def feed(spark):
    history = spark.createDataFrame(_history_rows(), schema.BARS)
    polls = spark.createDataFrame(_poll_rows(), schema.POLLS)
    return history, polls


def _brute_targets(spark, history_bars, polls):
    """Each poll's target by running the whole strategy on the bars known then."""
    out = []
    poll_rows = polls.select("poll_id", "polled_at").distinct().orderBy("polled_at").collect()
    rel = live.relevant_polls(polls)
    first = live.first_polled_days(rel, at="polled_at")
    hist = live.seeded_history(history_bars, first)
    for p in poll_rows:
        known = live.session_bars_state(polls.where(F.col("polled_at") <= F.lit(p.polled_at)))
        t = live.latest_targets(hist, known, first, PARAMS).collect()
        if t and t[0].position_ext is not None:
            out.append((p.poll_id, t[0].timestamp, round(t[0].position_ext, 9)))
    return out


def test_poll_targets_equal_brute_force(spark, feed):
    history, polls = feed
    rel = live.relevant_polls(polls)
    first = live.first_polled_days(rel, at="polled_at")
    hist = live.seeded_history(history, first)
    got = [
        (r.poll_id, r.timestamp, round(r.position_ext, 9))
        for r in live.poll_targets(hist, rel, first, params=PARAMS).orderBy("polled_at").collect()
        if r.position_ext is not None
    ]
    want = _brute_targets(spark, history, polls)
    assert got == want
    assert any(abs(t[2]) > 0 for t in got), "the breakout should give a non-zero target"


def _write_poll_files(polls, folder, per_file=1):
    """One Parquet file per poll (or per group of polls), in poll order."""
    pdf = polls.toPandas().sort_values(["polled_at", "poll_id"])
    ids = sorted(pdf.poll_id.unique())
    arrow_schema = pa.schema([
        ("poll_id", pa.int64()), ("polled_at", pa.timestamp("us", tz="UTC")), ("symbol", pa.string()),
        ("timestamp", pa.timestamp("us", tz="UTC")), *[(c, pa.float64()) for c in schema.BAR_COLUMNS[2:]],
    ])
    base = 1_700_000_000
    for i in range(0, len(ids), per_file):
        part = pdf[pdf.poll_id.isin(ids[i:i + per_file])]
        for c in ("polled_at", "timestamp"):
            part = part.assign(**{c: part[c].dt.tz_localize("UTC") if part[c].dt.tz is None else part[c]})
        path = os.path.join(folder, f"polls_{i:04d}.parquet")
        pq.write_table(pa.Table.from_pandas(part, schema=arrow_schema, preserve_index=False), path)
        os.utime(path, (base + i, base + i))


def test_session_bars_stream_equals_batch(spark, feed, scratch):
    _, polls = feed
    src = os.path.join(scratch, "polls")
    os.makedirs(src)
    _write_poll_files(polls, src, per_file=3)
    out = os.path.join(scratch, "out")
    jobs.run_session_bars(spark, (src, None), out, files_per_trigger=2)
    got = sorted(tuple(r) for r in jobs.read_session_bars(spark, out).collect())
    want = sorted(tuple(r) for r in live.session_bars_state(polls).select(*live.SESSION_BARS_COLUMNS).collect())
    assert got == want
    assert all(r[1].hour * 60 + r[1].minute >= 13 * 60 + 30 for r in got)


@pytest.mark.parametrize("parts", [1, 3])
def test_poll_table_is_one_file_or_a_folder(spark, feed, scratch, parts):
    _, polls = feed
    polls.repartition(parts).write.parquet(f"{scratch}/written")
    files = [f"{scratch}/written/{f}" for f in os.listdir(f"{scratch}/written") if f.endswith(".parquet")]
    os.makedirs(f"{scratch}/data")
    os.link(files[0], f"{scratch}/data/other.parquet")
    os.symlink(files[0] if parts == 1 else f"{scratch}/written", f"{scratch}/data/bar_polls.parquet")
    got = sorted(tuple(r) for r in jobs.stream_session_bars(spark, f"{scratch}/data").collect())
    want = sorted(tuple(r) for r in live.session_bars_state(polls).select(*live.SESSION_BARS_COLUMNS).collect())
    assert got == want and got


def test_session_bars_of_polls_before_the_session(spark, scratch):
    early = [r for r in _poll_rows() if r[3].hour < 13]
    spark.createDataFrame(early, schema.POLLS).write.parquet(f"{scratch}/bar_polls.parquet")
    assert jobs.stream_session_bars(spark, scratch).columns == live.SESSION_BARS_COLUMNS
    assert jobs.stream_session_bars(spark, scratch).isEmpty()


def test_live_targets_stream_equals_batch(spark, feed, scratch):
    history, polls = feed
    src = os.path.join(scratch, "polls")
    os.makedirs(src)
    _write_poll_files(polls, src, per_file=2)
    out = os.path.join(scratch, "out")
    jobs.run_live_targets(spark, (src, None), history, out, files_per_trigger=1)
    rows = spark.read.parquet(f"{out}/targets")
    got = live.latest_rows(rows, ["symbol"]).select("symbol", "timestamp", "date", "position_ext").collect()
    rel = live.relevant_polls(polls)
    first = live.first_polled_days(rel, at="polled_at")
    want = live.latest_targets(live.seeded_history(history, first), live.session_bars_state(polls), first).collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in want]


def test_intents_stream_equals_batch_across_restart(spark, feed, scratch):
    history, polls = feed
    src = os.path.join(scratch, "polls")
    os.makedirs(src)
    everything = os.path.join(scratch, "all")
    os.makedirs(everything)
    _write_poll_files(polls, everything, per_file=1)
    files = sorted(os.listdir(everything))
    out = os.path.join(scratch, "out")
    # First run sees the first half of the polls, the restart the rest.
    for batch in (files[: len(files) // 2], files[len(files) // 2:]):
        for f in batch:
            os.link(os.path.join(everything, f), os.path.join(src, f))
        jobs.run_poll_targets(spark, (src, None), history, out, files_per_trigger=2)
        jobs.run_intents(spark, out)
    got = [tuple(r) for r in spark.read.parquet(f"{out}/intents").orderBy("polled_at").collect()]

    rel = live.relevant_polls(polls)
    first = live.first_polled_days(rel, at="polled_at")
    targets = live.poll_targets(live.seeded_history(history, first), rel, first)
    want = [tuple(r) for r in live.intents_from_targets(targets).orderBy("polled_at").collect()]
    assert got == want
    assert len(got) >= 1


def test_live_targets_survive_unusable_and_late_polls(spark, scratch):
    """The day's first poll has no close, and a file for the day before arrives last."""
    history = spark.createDataFrame(_history_rows()[:-39], schema.BARS)
    rows = _poll_rows()
    first_poll = [(*r[:7], None, *r[8:]) for r in rows if r[0] == 100]
    day = dt.timedelta(days=1)
    late = [(r[0] - 50, r[1] - day, r[2], r[3] - day, *r[4:]) for r in rows if r[0] == 109]
    arrivals = [first_poll, [r for r in rows if r[0] > 100], late]
    out, src = os.path.join(scratch, "out"), os.path.join(scratch, "polls")
    os.makedirs(src)
    for k, arrived in enumerate(arrivals):
        folder = os.path.join(scratch, f"arrival-{k}")
        os.makedirs(folder)
        _write_poll_files(spark.createDataFrame(arrived, schema.POLLS), folder, per_file=len(arrived))
        for f in os.listdir(folder):
            os.link(os.path.join(folder, f), os.path.join(src, f"{k}-{f}"))
        jobs.run_live_targets(spark, (src, None), history, out)
        polls = spark.createDataFrame(sum(arrivals[: k + 1], []), schema.POLLS)
        first = live.first_polled_days(live.relevant_polls(polls), at="polled_at")
        want = live.latest_targets(live.seeded_history(history, first), live.session_bars_state(polls), first)
        got = live.latest_rows(spark.read.parquet(f"{out}/targets"), ["symbol"])
        assert [tuple(r) for r in got.drop("batch_id").collect()] == [tuple(r) for r in want.collect()]


def test_polls_of_one_time_are_all_applied():
    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    at = pd.Timestamp("2024-02-07 14:00")
    state = State()

    def sides(*polls):
        rows = pd.DataFrame([("LIVE", i, t, x) for i, t, x in polls], columns=["symbol", "poll_id", "polled_at", "position_ext"])
        return [(r.poll_id, r.side, r.qty) for part in hold_shares(("LIVE",), iter([rows]), state) for r in part.itertuples()]

    assert sides((1, at, 2.0)) == [(1, "buy", 2)]
    assert sides((1, at, 2.0), (2, at, -1.0)) == [(2, "sell", 3)]
    assert sides((3, at - pd.Timedelta(minutes=1), 5.0)) == []
