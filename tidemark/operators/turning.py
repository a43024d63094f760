"""Noise averages for many windows at once, and the bars at which a position can turn.

Plain functions of Arrow tables, each holding one bar slot's or one session's bars;
they run in Python workers and use nothing else of the package.
"""

import numpy as np
import pyarrow as pa

# More than the rounding of a band or a move, both relative to the open.
ROUNDING = 1e-14


def _values(table: pa.Table, name: str) -> np.ndarray:
    """A numeric column; NULL reads as NaN."""
    return table.column(name).cast(pa.float64()).to_numpy()


def _lists(rows: np.ndarray) -> pa.Array:
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(ends, rows.ravel())


def slot_averages(table: pa.Table, windows: list[int]) -> pa.Table:
    """One ordinal's bars of a symbol with, per window, the mean move of the last so many
    sessions (NaN unless all have one) and the day of the oldest of them."""
    table = table.sort_by("day")
    move, day = _values(table, "move_from_open"), table.column("day").to_numpy()
    avg = np.full((len(move), len(windows)), np.nan)
    since = np.zeros(avg.shape, np.int32)
    for i, n in enumerate(windows):
        full = len(move) - n + 1
        if full > 0:
            total = np.zeros(full)
            for k in range(n):
                total += move[k:k + full]
            avg[n - 1:, i], since[n - 1:, i] = total / n, day[:full]
    return table.append_column("avg", _lists(avg)).append_column("since", _lists(since))


def turning_bars(table: pa.Table, windows: list[int]) -> pa.Table:
    """One session's bars at which a position can turn, per window."""
    table = table.sort_by("timestamp")
    shape = (table.num_rows, len(windows))
    avg = table.column("avg").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(shape)
    since = table.column("since").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(shape)
    ret, move, close, opened, flat, inside = (
        _values(table, c)[:, None] for c in ("ret", "move_from_open", "close", "open_price", "flat", "inside")
    )
    alive, no_return = ~np.isnan(avg), np.isnan(ret)
    # The surviving bar before each bar, -1 where there is none.
    rows = np.where(alive, np.arange(shape[0])[:, None], -1)
    prev = np.vstack([np.full((1, shape[1]), -1), np.maximum.accumulate(rows)[:-1]])
    prev_since = np.take_along_axis(since, np.maximum(prev, 0), 0)
    sums = np.cumsum(np.where(alive & ~no_return, ret, 0.0), axis=0)
    before = np.vstack([np.zeros((1, shape[1])), sums[:-1]])
    with np.errstate(divide="ignore", invalid="ignore"):
        moved = alive & (avg > 0)
        low = np.where(moved & (inside == 1), (move - ROUNDING) / avg, -np.inf)
        reach = np.vstack([np.full((1, shape[1]), -np.inf), np.maximum.accumulate(low)[:-1]])
        touch = np.where(moved, (move + ROUNDING) / avg >= reach, close != opened) & (inside == 1)
    turn = (prev < 0) | no_return | no_return[prev, 0] | (flat != flat[prev, 0]) | touch
    r, c = np.nonzero(alive & (turn | (since != prev_since)))
    found = {
        "noise_window": pa.array(np.array(windows, np.int32)[c]),
        "avg_move_ext": pa.array(avg[r, c]),
        "since": pa.array(since[r, c]),
        "prev_since": pa.array(prev_since[r, c], mask=prev[r, c] < 0),
        "turn": pa.array(turn[r, c]),
        "before": pa.array(before[r, c]),
        "total": pa.array(sums[-1][c]),
    }
    table = table.select(["symbol", "date", "timestamp", "time", "close", "open_price", "ret"]).take(pa.array(r))
    for name, column in found.items():
        table = table.append_column(name, column)
    return table
