"""Per-game state transitions used by the stateful streaming jobs.

These run inside Python workers through ``applyInPandasWithState``; the
module depends on pandas and the standard library only and is shipped
to the workers by value, so executors need nothing installed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd

HOURLY_STATE = "ts timestamp, file string, hour timestamp, players bigint"
HOURLY_DELTA = "hour timestamp, games bigint, players bigint"


def copy_order(frame: pd.DataFrame) -> pd.DataFrame:
    return frame.sort_values(["ts", "file"], ascending=[False, False], kind="mergesort")




def hourly_update(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(batches), ignore_index=True)
    best = copy_order(rows).iloc[0]
    if state.exists:
        ts, file, hour, players = state.get
        old = (pd.Timestamp(ts), file)
        if (pd.Timestamp(best["ts"]), best["file"]) <= old:
            return
        yield pd.DataFrame({"hour": [hour, best["hour"]], "games": [-1, 1], "players": [-players, best["players"]]})
    else:
        yield pd.DataFrame({"hour": [best["hour"]], "games": [1], "players": [best["players"]]})
    state.update((best["ts"], best["file"], best["hour"], int(best["players"])))
