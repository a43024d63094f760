"""The per-symbol holding kept by the order-intent stream.

This module imports nothing from the package, so the state function can be
shipped to Python workers by value (see :func:`tidemark.streaming.jobs.run_intents`).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd

INTENT_COLUMNS = ["symbol", "poll_id", "polled_at", "target_position", "target_shares", "side", "qty"]


def hold_shares(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Keep the shares held for one symbol; emit an intent when the rounded target changes.

    Polls are applied in the order of their time, then their number.  One that
    arrives after a later one was applied is not traded on: its target is out of
    date, and its bars already count in every poll evaluated after it arrived.
    NULL targets leave the holding unchanged, and halves round to even."""
    holding, *last = state.get if state.exists else (0, None, None)
    rows = pd.concat(list(batches), ignore_index=True).sort_values(["polled_at", "poll_id"])
    out = []
    for r in rows.itertuples(index=False):
        if last[0] is not None and (r.polled_at, r.poll_id) <= tuple(last):
            continue
        last = [r.polled_at, int(r.poll_id)]
        if pd.isna(r.position_ext):
            continue
        shares = int(round(float(r.position_ext)))
        delta = shares - holding
        if delta != 0:
            out.append((r.symbol, r.poll_id, r.polled_at, float(r.position_ext), shares,
                        "buy" if delta > 0 else "sell", abs(delta)))
        holding = shares
    if last[0] is not None:
        state.update((holding, *last))
    if out:
        yield pd.DataFrame(out, columns=INTENT_COLUMNS)
