"""Loading, cleaning, merging and exporting bars.

Where a job has no reference SQL it is checked against a brute-force version
in pandas, an exact round trip, or small rows built here (made up for the test).
"""

import contextlib
import datetime as dt
import io
import os

import pandas as pd
import pytest

from tidemark import schema
from tidemark.plans import ingest
from tidemark.plans.tables import read_table
from tidemark.sources import bars as src
from tidemark.sources import csv_bars
from tidemark.sources.ticks import tick_bars

UTC = dt.timezone.utc


def explained(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_csv_lines_are_judged(spark):
    header = csv_bars.HEADER
    lines = [
        ("f.csv", 1, "\ufeff" + header),
        ("f.csv", 2, "abcd,2025-03-03 14:30:00+00:00,101.2,102,100.0,1.0123e+02,100,3,101.1"),
        ("f.csv", 3, " abcd , 2025-03-03T09:31:00-05:00 , 101 , 102 , 100 , 101 , 200 , , nan\r"),
        ("f.csv", 4, "ABCD,2025-03-03 14:32:00,101,102,100,101,200,4,NaN"),
        ("f.csv", 5, "ABCD,2025-03-03 14:33:00Z,101,102,100,101,-5,4,101"),
        ("f.csv", 6, "ABCD,2025-02-30 14:33:00Z,101,102,100,101,5,4,101"),
        ("f.csv", 7, "ABCD,2025-03-03 14:34:00Z,10x1,102,100,101,5,4,101"),
        ("f.csv", 8, "ABCD,2025-03-03 14:35:00Z,101,102,100,101,5,4"),
        ("f.csv", 9, "ABCD,2025-03-03 14:36:00Z,101,102,100,101,5,4,101,7"),
        ("f.csv", 10, "   "),
        ("f.csv", 11, header),
        ("f.csv", 12, ",2025-03-03 14:37:00Z,101,102,100,101,5,4,101"),
        ("f.csv", 13, "ABCD,2025-03-03 14:38:00Z,n/a,102,100,101,5,4,101"),
        ("f.csv", 14, "ABCD,2025-03-03 14:39:00Z,1.,+2,3.5E-1,101,5,4,101"),
        ("f.csv", 15, "AB"),
        ("f.csv", 16, "ABCD,2025-03-03 14:40:00Z,101,102\r,100,101,5,4,101"),
        ("f.csv", 17, "ABCD,2025-03-03 14:41:00Z,101,102,100,101,5,4,101\r\r"),
        *(("f.csv", 20 + n, ",".join(["1"] * n)) for n in range(1, 13)),
    ]
    df = spark.createDataFrame(lines, schema.CSV_LINES)
    parsed = csv_bars.parse_csv_lines(df)
    good = {r.line_no: r for r in csv_bars.good_bars(parsed).collect()}
    bad = {r.line_no: r.reason for r in csv_bars.bad_lines(parsed).collect()}
    assert sorted(good) == [2, 3, 4, 14]
    assert sorted(bad) == [5, 6, 7, 8, 9, 12, 13, 15, 16, 17, *range(21, 33)]
    assert bad[15] == "expected 9 fields, got 1" and bad[16] == "bad number in high"
    assert good[2].close == pytest.approx(101.23) and good[2].timestamp == dt.datetime(2025, 3, 3, 14, 30)
    assert good[3].symbol == "ABCD" and good[3].timestamp == dt.datetime(2025, 3, 3, 14, 31)
    assert good[3].trade_count is None and good[3].vwap is None
    assert good[4].vwap is None and good[4].timestamp == dt.datetime(2025, 3, 3, 14, 32)
    assert (good[14].open, good[14].high, good[14].low) == (1.0, 2.0, 0.35)
    assert bad[5] == "negative volume" and bad[6] == "bad timestamp" and bad[8].startswith("expected 9")


def _brute_tick_bars(ticks: pd.DataFrame) -> pd.DataFrame:
    t = ticks[(ticks["size"] > 0) & (ticks["price"] > 0)]
    t = t.sort_values(["ts", "price", "size", "symbol"]).drop_duplicates("tick_id").copy()
    t["minute"] = t["ts"].dt.floor("min")
    rows = []
    for (sym, minute), g in t.groupby(["symbol", "minute"]):
        g = g.sort_values(["ts", "tick_id"])
        rows.append((sym, minute, g.price.iloc[0], g.price.max(), g.price.min(), g.price.iloc[-1], g["size"].sum(),
                     float(len(g)), (g.price * g["size"]).sum() / g["size"].sum()))
    return pd.DataFrame(rows, columns=schema.BAR_COLUMNS)


def test_tick_bars_equal_brute_force(spark, data_root):
    ticks = read_table(spark, os.path.join(data_root, "sf0.001"), "trade_ticks")
    got = tick_bars(ticks).toPandas().sort_values(["symbol", "timestamp"]).reset_index(drop=True)
    want = _brute_tick_bars(ticks.toPandas()).sort_values(["symbol", "timestamp"]).reset_index(drop=True)
    want["timestamp"] = want["timestamp"].dt.tz_localize(None) if want["timestamp"].dt.tz is not None else want["timestamp"]
    assert len(got) == len(want)
    assert (got.symbol.values == want.symbol.values).all()
    assert (got.timestamp.values == want.timestamp.values).all()
    for c in schema.BAR_COLUMNS[2:]:
        assert got[c].values == pytest.approx(want[c].values, rel=1e-12), c


@pytest.mark.parametrize("sizes", [(None, 100.0), (100.0, None)])
def test_a_trade_counts_if_one_delivery_has_its_size(spark, sizes):
    at = dt.datetime(2025, 1, 2, 15, 0, 1, tzinfo=UTC)
    rows = [
        (1, "AB", at, 10.0, size, "P", [], "A", at + dt.timedelta(hours=hour)) for hour, size in enumerate(sizes)
    ]
    (bar,) = tick_bars(spark.createDataFrame(rows, schema.TICKS)).collect()
    assert (bar.volume, bar.trade_count, bar.vwap) == (100.0, 1.0, 10.0)


def test_repeated_ticks_count_once(spark):
    rows = [
        (1, "AB", dt.datetime(2025, 1, 2, 15, 0, 1, tzinfo=UTC), 10.0, 100.0, "P", [], "A", dt.datetime(2025, 1, 2, 15, 0, 2, tzinfo=UTC)),
        (1, "AB", dt.datetime(2025, 1, 2, 15, 0, 1, tzinfo=UTC), 10.0, 100.0, "P", [], "A", dt.datetime(2025, 1, 2, 16, 0, 2, tzinfo=UTC)),
        (2, "AB", dt.datetime(2025, 1, 2, 15, 0, 1, tzinfo=UTC), 11.0, 50.0, "P", None, "A", dt.datetime(2025, 1, 3, 9, 0, 0, tzinfo=UTC)),
        (3, "AB", dt.datetime(2025, 1, 2, 15, 0, 30, tzinfo=UTC), 12.0, None, "P", [], "A", dt.datetime(2025, 1, 2, 15, 0, 31, tzinfo=UTC)),
    ]
    bar = tick_bars(spark.createDataFrame(rows, schema.TICKS)).collect()
    assert len(bar) == 1
    b = bar[0]
    assert (b.open, b.close, b.high, b.low, b.volume, b.trade_count) == (10.0, 11.0, 11.0, 10.0, 150.0, 2.0)


def test_standardize_picks_the_fullest_version(spark):
    ts = dt.datetime(2025, 1, 2, 15, 0, tzinfo=UTC)
    rows = [
        ("AB", ts, 10.0, 10.5, 9.5, 10.2, 100.0, 5.0, 10.1),
        ("AB", ts, 10.0, 10.5, 9.5, 10.2, 100.0, 5.0, 10.1),
        ("AB", ts, 10.0, 10.6, 9.5, 10.3, 150.0, 7.0, 10.2),
        ("AB", ts + dt.timedelta(minutes=1), float("nan"), 10.5, -1.0, 10.2, None, 5.0, float("nan")),
        ("AB", ts + dt.timedelta(minutes=2), 10.0, 10.5, 9.5, 0.0, 100.0, 5.0, 10.1),
    ]
    out = {r.timestamp: r for r in src.standardize_bars(spark.createDataFrame(rows, schema.BARS)).collect()}
    assert len(out) == 2
    assert out[dt.datetime(2025, 1, 2, 15, 0)].volume == 150.0
    odd = out[dt.datetime(2025, 1, 2, 15, 1)]
    assert odd.open is None and odd.low is None and odd.vwap is None and odd.volume is None


def test_csv_round_trip_is_exact(spark, data_root, scratch):
    clean = src.standardize_bars(read_table(spark, os.path.join(data_root, "odd"), "minute_bars"))
    path = os.path.join(scratch, "bars_csv")
    csv_bars.write_bars_csv(clean, path)
    back = csv_bars.read_bars_csv(spark, path)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in clean.collect())


def test_range_filter_reaches_the_scan(spark, data_root):
    bars = src.read_bars(spark, os.path.join(data_root, "sf0.01", "minute_bars.parquet"))
    plan = src.bars_in_range(bars, "2025-02-01 00:00:00", "2025-02-02 00:00:00", ["GKQQ"]).select("close")
    text = explained(plan)
    assert "PushedFilters" in text and "timestamp" in text.split("PushedFilters")[1].split("]")[0]
    assert "ReadSchema: struct<symbol:string,timestamp:timestamp,close:double>" in text


def test_head_tail_small_symbols(spark):
    base = dt.datetime(2025, 1, 2, 15, 0, tzinfo=UTC)
    rows = [("AB", base + dt.timedelta(days=i // 3, minutes=i), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0) for i in range(7)]
    rows += [("CD", base, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)]
    bars = spark.createDataFrame(rows, schema.BARS)
    out = ingest.head_tail_of(bars).collect()
    ab = [(r.end, r.rank, r.timestamp) for r in out if r.symbol == "AB"]
    assert len(ab) == 10 and sum(1 for r in out if r.symbol == "CD") == 2
    assert min(t for e, k, t in ab if e == "tail" and k == 1) == max(t for e, k, t in ab)


def test_raw_csv_files_keep_line_numbers(spark, scratch):
    # Two small export files made up for the test: one with a byte-order mark
    # and Windows line ends, one with a repeated header and a bad line.
    folder = os.path.join(scratch, "exports")
    os.makedirs(folder)
    header = csv_bars.HEADER
    with open(os.path.join(folder, "a.csv"), "w", newline="") as f:
        f.write("\ufeff" + header + "\r\n" + "AB,2025-03-03 14:30:00Z,1,1,1,1,10,1,1\r\n")
    with open(os.path.join(folder, "b.csv"), "w", newline="") as f:
        f.write(header + "\n" + "ab,2025-03-03 14:31:00Z,2,2,2,2,20,2,2\n" + header + "\n" + "AB,bad,1,1,1,1,1,1,1\n")
    parsed = csv_bars.parse_csv_lines(csv_bars.read_csv_text(spark, folder))
    good = sorted((os.path.basename(r.file_name), r.line_no, r.symbol, r.close) for r in csv_bars.good_bars(parsed).collect())
    bad = sorted((os.path.basename(r.file_name), r.line_no) for r in csv_bars.bad_lines(parsed).collect())
    assert good == [("a.csv", 2, "AB", 1.0), ("b.csv", 2, "AB", 2.0)]
    assert bad == [("b.csv", 4)]


def test_raw_csv_line_numbers_hold_across_file_splits(spark, scratch):
    # Export files made up for the test, read in splits of a few hundred bytes
    # so each file spans many tasks; lines vary in length, some end in \r\n
    # and some are blank.
    folder = os.path.join(scratch, "split_exports")
    os.makedirs(folder)
    want = []
    for name, count in (("big.csv", 700), ("small.csv", 3)):
        lines = [csv_bars.HEADER] + [
            ("" if i % 37 == 0 else f"AB,2025-03-03 14:{i % 60:02d}:00Z,{i},{i},{i},{i},{i * 7},1,{i}.5")
            + ("\r" if i % 5 == 0 else "")
            for i in range(1, count + 1)
        ]
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write("\n".join(lines) + "\n")
        want += [(name, i + 1, text) for i, text in enumerate(lines)]
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        splits = spark.read.text(folder).select("_metadata.file_path", "_metadata.file_block_start").distinct().count()
        got = sorted(
            (os.path.basename(r.file_name), r.line_no, r.line) for r in csv_bars.read_csv_text(spark, folder).collect()
        )
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert splits > 20
    assert got == sorted(want)


def test_raw_csv_line_numbers_of_compressed_files(spark, scratch):
    # A gzip export made up for the test: it cannot be split, so it is read
    # whole by one task and still numbered from 1.
    import gzip

    folder = os.path.join(scratch, "gz_exports")
    os.makedirs(folder)
    lines = [csv_bars.HEADER] + [f"AB,2025-03-03 14:{i:02d}:00Z,{i},{i},{i},{i},{i},1,{i}" for i in range(50)]
    with gzip.open(os.path.join(folder, "day.csv.gz"), "wt", newline="") as f:
        f.write("\n".join(lines) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        got = sorted((r.line_no, r.line) for r in csv_bars.read_csv_text(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == [(i + 1, text) for i, text in enumerate(lines)]


def test_number_fields_follow_the_grammar(spark):
    import re

    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    pattern = re.compile(r"[+-]?\d+(\.\d*)?([eE][+-]?\d+)?")
    texts = st.text(alphabet="0123456789+-.eEnaNx ", min_size=0, max_size=8)

    @settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(texts, min_size=200, max_size=200))
    def check(samples):
        samples = [s.strip() for s in samples] + ["nan", "NaN", "", "1.", "+2", "1e5", ".5", "1e", "--1"]
        lines = [("f.csv", i + 1, f"AB,2025-03-03 14:30:00Z,1,1,1,1,1,1,{s}") for i, s in enumerate(samples)]
        parsed = csv_bars.parse_csv_lines(spark.createDataFrame(lines, schema.CSV_LINES))
        good = {r.line_no: r.vwap for r in csv_bars.good_bars(parsed).collect()}
        for i, s in enumerate(samples, start=1):
            is_null = s == "" or s.lower() == "nan"
            ok = is_null or pattern.fullmatch(s) is not None
            assert (i in good) == ok, s
            if ok:
                assert good[i] == (None if is_null else float(s)), s

    check()
