"""Feature tables written as CSV come back unchanged, whatever the symbols. All symbols are made up for the test."""

from __future__ import annotations

import datetime as dt
import struct

import pytest

from tickforge.plans import features
from tickforge.plans.common import clean_bar_table
from tickforge.sources.schemas import BARS_SCHEMA, OSCILLATOR_TABLE_SCHEMA, TREND_TABLE_SCHEMA
from tickforge.sources.stores import read_csv
from tickforge.session import store_root

SYMBOLS = ["00123", "", " ", " a ", "a", "A", "a,b", 'say "x"', '"', "'", "\\", "a\\", '\\"', "two\nlines", "cr\rlf\r\n", "\t", "#x", "é漢🙂", "__EMPTY_TEXT__", "null", "NaN", "-", "x" * 3000]


def bars_of(spark, folder: str, symbols: list[str]) -> str:
    moment = dt.datetime(2024, 6, 1)
    rows = [(s, "MYX", f"2024-01-{d:02}", 1 / 3 + i, 7e9 / 3, 1e-5 / (d + i), 0.1 * d, None, moment) for i, s in enumerate(symbols) for d in range(1, 17)]
    spark.createDataFrame(rows, BARS_SCHEMA).write.mode("overwrite").parquet(f"{folder}/bars.parquet")
    return folder


def exact(rows) -> list[tuple]:
    """Rows with numbers as their bits."""
    return sorted(tuple(struct.pack("d", v) if isinstance(v, float) else v for v in r) for r in rows)


@pytest.mark.parametrize("runs", [1, 2])
def test_rows_come_back_to_the_last_bit(spark, tmp_path, runs):
    data = bars_of(spark, str(tmp_path), SYMBOLS)
    for _ in range(runs):
        table = features.trend_features_csv(spark, data)
    clean = clean_bar_table(spark, data)
    assert table.schema == TREND_TABLE_SCHEMA
    rows = table.collect()
    assert {r["symbol"] for r in rows} == set(SYMBOLS) and len(rows) == 16 * len(SYMBOLS)
    assert exact(rows) == exact(features.trend_feature_rows(clean).select(table.columns).collect())
    saved = read_csv(spark, f"{store_root(spark, data)}/features/oscillator_csv", OSCILLATOR_TABLE_SCHEMA)
    assert exact(saved.collect()) == exact(features.oscillator_feature_rows(clean).select(saved.columns).collect())


def test_symbols_that_are_gone_give_no_rows(spark, tmp_path):
    features.trend_features_csv(spark, bars_of(spark, str(tmp_path), ["a", "b"]))
    rows = features.trend_features_csv(spark, bars_of(spark, str(tmp_path), ["b"])).collect()
    assert [r["symbol"] for r in rows] == ["b"] * 16
    files = spark.read.text(f"{store_root(spark, str(tmp_path))}/features/trend_csv")
    assert files.where("value like '\"symbol\",\"bar_date\"%'").count() == len(files.inputFiles())
