"""Small builders for hand-made test rows."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from barlake import schemas


def bar(seq, ticker, day, close, volume, fetched=None, **extra):
    """One price_bars row; ``day`` is a date, fetched defaults to 18:00 that day."""
    ts = dt.datetime.combine(day, dt.time())
    fetched = fetched or ts + dt.timedelta(hours=18)
    return (seq, ticker, ts, extra.get("open"), extra.get("high"), extra.get("low"), close,
            volume, 0.0, 0.0, fetched)


def bars_df(spark, rows):
    return spark.createDataFrame(rows, schemas.PRICE_BARS)


def instruments_df(spark, rows):
    """rows of (ticker, company_name, sector)."""
    full = [(t, n, s, None, None, None, dt.datetime(2024, 1, 1)) for t, n, s in rows]
    return spark.createDataFrame(full, schemas.INSTRUMENTS)


def watchlists_df(spark, rows):
    """rows of (list_name, ticker)."""
    return spark.createDataFrame(
        [(l, t, dt.datetime(2024, 1, 1)) for l, t in rows], schemas.WATCHLISTS
    )


def events_df(spark, rows):
    """rows of (seq, batch_id, user_id, email, spent, received_at)."""
    return spark.createDataFrame(rows, schemas.USER_EVENTS)


def silver_df(spark, rows):
    return spark.createDataFrame(rows, schemas.SILVER)


def plan_text(df, mode: str = "formatted") -> str:
    """The physical plan as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()
