"""The cleaning rules on hand-made bars, including every edge case of the cleaners."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barlake.functions import amount_is_valid, parse_amount, round_price
from barlake.operators import cleaning
from tests.helpers import bar, bars_df

DAY = dt.date(2024, 1, 22)

# (close, volume, expected close, expected volume or None when dropped)
CASES = [
    (187.456, 1000.0, 187.46, 1000),
    (2.675, 12.9, 2.67, 12),
    (2.665, -12.9, 2.67, -12),
    (0.125, 0.0, 0.12, 0),
    (0.004, 1.0, 0.0, 1),
    (None, 1.0, None, None),
    (float("nan"), 1.0, None, None),
    (0.0, 1.0, None, None),
    (-5.0, 1.0, None, None),
    (10.0, None, None, None),
    (10.0, float("nan"), None, None),
    (float("inf"), 1.0, None, None),
    (1e17, 1.0, None, None),
    (10.0, float("inf"), None, None),
    (10.0, 1e19, None, None),
]


def test_strict_cleaner_cases(spark):
    rows = [bar(i, "AAA", DAY, c, v) for i, (c, v, _, _) in enumerate(CASES)]
    got = {r["seq"]: (r["close"], r["volume"]) for r in
           cleaning.clean_quotes_strict(bars_df(spark, rows)).collect()}
    for i, (_, _, close, volume) in enumerate(CASES):
        if volume is None:
            assert i not in got, CASES[i]
        else:
            assert got[i] == (close, volume), CASES[i]


def test_reject_reasons_and_partition(spark):
    rows = [bar(i, "AAA", DAY, c, v) for i, (c, v, _, _) in enumerate(CASES)]
    rows.append(rows[5])  # an exact repeat of a rejected row
    df = bars_df(spark, rows)
    reasons = {r["seq"]: r["reject_reason"] for r in cleaning.rejected_rows(df).collect()}
    assert reasons == {
        5: "null_close", 6: "nan_close", 7: "nonpositive_close", 8: "nonpositive_close",
        9: "null_volume", 10: "bad_volume", 11: "close_too_large", 12: "close_too_large",
        13: "bad_volume", 14: "bad_volume",
    }
    summary = cleaning.cleaning_summary(df).first()
    assert (summary["rows_read"], summary["rows_kept"], summary["rows_rejected"]) == (16, 5, 11)


def test_lenient_cleaner_defaults_absent_volume(spark):
    quotes = spark.createDataFrame(
        [(1, "AAA", "A Co", None, "2024-01-22", 2.675)],
        "seq long, ticker string, company_name string, sector string, date string, close double",
    )
    row = cleaning.clean_quotes_lenient(quotes).first()
    assert (row["close"], row["volume"], row["sector"]) == (2.67, 0, None)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.floats(min_value=1e-6, max_value=1e12, allow_nan=False), min_size=1, max_size=40))
def test_round_price_equals_python_round(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r["r"] for r in df.select(round_price(F.col("x")).alias("r")).collect()]
    assert got == [round(v, 2) for v in values]


def test_amount_parsing(spark):
    texts = [" 12.50 ", "-5.00", "12.345", "1e3", "NaN", "-Infinity", "inf", "+INF", None,
             "", "N/A", "1,234.56", "1d", "12.", ".5", "--1"]
    df = spark.createDataFrame([(t,) for t in texts], "spent string")
    rows = df.select(parse_amount(F.col("spent")).alias("a"),
                     amount_is_valid(F.col("spent")).alias("v")).collect()
    got = {t: (r["a"], r["v"]) for t, r in zip(texts, rows)}
    assert got[" 12.50 "] == (12.5, True)
    assert got["-5.00"] == (-5.0, True)
    assert got["1e3"] == (1000.0, True)
    assert math.isnan(got["NaN"][0]) and got["NaN"][1]
    assert got["-Infinity"] == (float("-inf"), True)
    assert got["inf"] == (float("inf"), True) and got["+INF"] == (float("inf"), True)
    assert got[None] == (None, True)
    for bad in ("", "N/A", "1,234.56", "1d", "--1"):
        assert got[bad] == (None, False), bad
    assert got["12."] == (12.0, True) and got[".5"] == (0.5, True)


def test_observed_summary_matches_the_summary_query(spark):
    rows = [bar(i, "AAA", DAY, c, v) for i, (c, v, _, _) in enumerate(CASES)]
    df = bars_df(spark, rows)
    observed, summary = cleaning.observe_cleaning(df)
    observed.write.format("noop").mode("overwrite").save()
    expected = cleaning.cleaning_summary(df).first().asDict()
    assert summary.get == expected


_values = st.one_of(
    st.none(),
    st.just(float("nan")),
    st.just(float("inf")),
    st.just(float("-inf")),
    st.just(0.004),
    st.just(1e17),
    st.just(1e19),
    st.floats(min_value=-1e6, max_value=1e13, allow_nan=False),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(_values, _values), min_size=1, max_size=30))
def test_kept_and_rejected_partition_every_bar(spark, pairs):
    rows = [bar(i, "AAA", DAY, c, v) for i, (c, v) in enumerate(pairs)]
    df = bars_df(spark, rows)
    kept = {r["seq"]: r["close"] for r in cleaning.clean_quotes_strict(df).collect()}
    rejected = {r["seq"] for r in cleaning.rejected_rows(df).collect()}
    assert set(kept) | rejected == set(range(len(pairs)))
    assert not set(kept) & rejected
    for seq, close in kept.items():
        assert close == round(pairs[seq][0], 2)
