"""Date texts, typed request fields and request validation on rows built here, odd ones included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tickforge.functions.dates import bar_date_from_text, reformat_date_text


def test_bar_dates(spark):
    texts = [
        ("2024-01-05 09:00:00", dt.date(2024, 1, 5)),
        ("2024-01-05", dt.date(2024, 1, 5)),
        ("2024-01-05T09:00:00", dt.date(2024, 1, 5)),
        ("2024-1-5", dt.date(2024, 1, 5)),
        ("  2024-1-5  ", dt.date(2024, 1, 5)),
        ("05/01/2024", None),
        ("N/A", None),
        ("2024-04-31", None),
        ("2024-02-30 09:00:00", None),
        ("20240105", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string").select("t", bar_date_from_text(F.col("t")).alias("d"))
    got = {r["t"]: r["d"] for r in df.collect()}
    for text, want in texts:
        assert got[text] == want, text


def test_reformat(spark):
    texts = [("2024-1-5", "2024-01-05 00:00:00"), ("2024-01-05 09:00:00", None), ("20240105", None), ("2024-02-30", None), (" 2024-1-5", None)]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string").select("t", reformat_date_text(F.col("t")).alias("r"))
    got = {r["t"]: r["r"] for r in df.collect()}
    for text, want in texts:
        assert got[text] == want, text
