"""Slides of a symbol's price: a run of falling bars, its depth and its recovery.

A symbol has one bar per trading date, so its bars are a small group, and a state
machine reads them in order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

SLIDES = "symbol string, top_date string, low_date string, end_date string, fall double, bars long"


def slides(closes: np.ndarray, falling: int = 3) -> list[tuple[int, int, int | None]]:
    """Places of each slide's top, lowest bar and end; the end is None while the price has not recovered.

    A slide starts at a bar that ``falling`` bars follow, each below the one before it. It
    ends with the first bar back at the top's close or above, and only then can the next one start.
    """
    down = np.diff(closes) < 0
    tops = [i for i in range(len(closes) - falling) if down[i : i + falling].all()]
    found, free = [], 0
    for top in tops:
        if top < free:
            continue
        back = np.flatnonzero(closes[top + 1 :] >= closes[top])
        end = top + 1 + int(back[0]) if len(back) else None
        low = top + int(np.argmin(closes[top : len(closes) if end is None else end + 1]))
        found.append((top, low, end))
        if end is None:
            break
        free = end
    return found


def price_slides(history: DataFrame, falling: int = 3) -> DataFrame:
    """All slides of ``falling`` or more falling bars in a merged bar history, per symbol."""

    def find(bars: pd.DataFrame) -> pd.DataFrame:
        bars = bars.sort_values("date")
        dates, closes = bars["date"].to_numpy(), bars["close"].to_numpy(float)
        rows = [
            (
                bars["symbol"].iloc[0], dates[top], dates[low], None if end is None else dates[end],
                closes[low] / closes[top] - 1 if closes[top] else None, (len(closes) - 1 if end is None else end) - top,
            )
            for top, low, end in slides(closes, falling)
        ]
        return pd.DataFrame(rows, columns=["symbol", "top_date", "low_date", "end_date", "fall", "bars"])

    return history.select("symbol", "date", "close").groupBy("symbol").applyInPandas(find, SLIDES)
