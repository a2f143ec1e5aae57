"""Vendor bar validation, de-duplication and quality reports.

Raw bars arrive with date texts in several forms, exact re-deliveries,
restatements (a later ``fetched_at`` with corrected values) and bad prices.
De-duplication is always an aggregate over the bar key, never a window, so
the partial aggregate collapses copies before the shuffle and a bar delivered
a million times costs no more than its map-side combine. Only the history of a
bar's values is a window, over what the aggregate has left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.functions.dates import bar_date_from_text, is_weekday
from tickforge.sources.schemas import BARS_SCHEMA, PRICE_COLUMNS

BAR_KEY = ["exchange", "symbol", "bar_date"]
CLEAN_COLUMNS = BAR_KEY + ["open", "high", "low", "close", "volume", "fetched_at"]


def _missing_price():
    return F.greatest(*[F.col(c).isNull() | F.isnan(c) for c in PRICE_COLUMNS])


def _nonpositive_price():
    return F.greatest(*[F.col(c) <= 0 for c in PRICE_COLUMNS])


def classify_bars(raw: DataFrame) -> DataFrame:
    """Add ``bar_date`` (NULL when the text is not a date) and ``reason`` (NULL when valid).

    The reason is the first that applies: bad_datetime, missing_price,
    bad_price, high_below_low.
    """
    bar_date = bar_date_from_text(F.col("datetime"))
    reason = (
        F.when(bar_date.isNull(), F.lit("bad_datetime"))
        .when(_missing_price(), F.lit("missing_price"))
        .when(_nonpositive_price(), F.lit("bad_price"))
        .when(F.col("high") < F.col("low"), F.lit("high_below_low"))
    )
    return raw.withColumn("bar_date", bar_date).withColumn("reason", reason)


def bars_quarantine(raw: DataFrame) -> DataFrame:
    """Every invalid raw row with its reason."""
    return classify_bars(raw).filter(F.col("reason").isNotNull()).select(*BARS_SCHEMA.fieldNames(), "reason")


def clean_bars(raw: DataFrame) -> DataFrame:
    """One bar per (exchange, symbol, bar_date): the valid row fetched last.

    Ties on ``fetched_at`` go to the largest (close, open, high, low, volume);
    a missing volume ranks below any volume.
    """
    return latest_versions(classify_bars(raw).filter(F.col("reason").isNull()))


def latest_versions(valid: DataFrame) -> DataFrame:
    """Reduce valid bar rows (with ``bar_date``) to the latest delivered version per key."""
    latest = F.max(F.struct("fetched_at", "close", "open", "high", "low", "volume")).alias("b")
    return valid.groupBy(*BAR_KEY).agg(latest).select(
        *BAR_KEY, "b.open", "b.high", "b.low", "b.close", "b.volume", "b.fetched_at"
    )


def valid_bar_versions(raw: DataFrame) -> DataFrame:
    """Valid rows reduced to distinct versions (exact copies are one version)."""
    version = ["open", "high", "low", "close", "volume", "fetched_at"]
    return classify_bars(raw).filter(F.col("reason").isNull()).select(*BAR_KEY, *version).distinct()


def bar_versions(raw: DataFrame) -> DataFrame:
    """Each valid bar's values over time: one row per unbroken span in which they stay the same.

    ``valid_from`` is when the values were first delivered, ``valid_to`` when
    others took their place, NULL for the current ones. Of rows fetched at the
    same moment, the one that :func:`clean_bars` prefers counts.
    """
    values = ["close", "open", "high", "low", "volume"]
    valid = classify_bars(raw).filter(F.col("reason").isNull())
    fetched = valid.groupBy(*BAR_KEY, "fetched_at").agg(F.max(F.struct(*values)).alias("v"))
    over_time = Window.partitionBy(*BAR_KEY).orderBy("fetched_at")
    before = F.lag("v").over(over_time)
    changed = fetched.withColumn("_same", before.isNotNull() & before.eqNullSafe(F.col("v"))).filter(~F.col("_same"))
    return changed.select(
        *BAR_KEY, *[F.col(f"v.{c}") for c in ("open", "high", "low", "close", "volume")], F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(over_time).alias("valid_to")
    )


def bar_restatements(raw: DataFrame) -> DataFrame:
    """Bars delivered in versions that differ in a price or the volume.

    First and last close are those of the earliest and latest ``fetched_at``,
    ties going to the larger close.
    """
    values = F.struct("open", "high", "low", "close", "volume")
    agg = (
        valid_bar_versions(raw)
        .groupBy(*BAR_KEY)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min(values).alias("_lo"),
            F.max(values).alias("_hi"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
            F.min(F.struct("fetched_at", (-F.col("close")).alias("neg_close"))).alias("_first"),
            F.max(F.struct("fetched_at", "close")).alias("_last"),
        )
    )
    return agg.filter(~F.col("_lo").eqNullSafe(F.col("_hi"))).select(
        *BAR_KEY,
        "versions",
        "first_fetched_at",
        "last_fetched_at",
        (-F.col("_first.neg_close")).alias("first_close"),
        F.col("_last.close").alias("last_close"),
    )


def bar_quality_summary(raw: DataFrame) -> DataFrame:
    """Per (exchange, symbol) counts of copies, bad dates, bad prices, restatements and clean bars.

    Identical rows are grouped first (map-side), so the row-level flags are
    evaluated once per distinct row and weighted by its copies.
    """
    cols = BARS_SCHEMA.fieldNames()
    distinct_rows = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    flagged = classify_bars(distinct_rows)
    missing = _missing_price()
    counts = flagged.groupBy("exchange", "symbol").agg(
        F.sum("_copies").alias("input_rows"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("duplicate_rows"),
        F.sum(F.when(F.col("bar_date").isNull(), F.col("_copies")).otherwise(0)).alias("bad_datetime"),
        F.sum(F.when(missing, F.col("_copies")).otherwise(0)).alias("missing_price"),
        F.sum(F.when(~missing & _nonpositive_price(), F.col("_copies")).otherwise(0)).alias("bad_price"),
        F.sum(F.when(~missing & (F.col("high") < F.col("low")), F.col("_copies")).otherwise(0)).alias("high_below_low"),
    )
    restated = bar_restatements(raw).groupBy("exchange", "symbol").agg(F.count(F.lit(1)).alias("restated_bars"))
    clean = clean_bars(raw).groupBy("exchange", "symbol").agg(F.count(F.lit(1)).alias("clean_bars"))
    return (
        counts.join(restated, ["exchange", "symbol"], "left")
        .join(clean, ["exchange", "symbol"], "left")
        .select(
            "exchange",
            "symbol",
            *[
                F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                for c in [
                    "input_rows",
                    "duplicate_rows",
                    "bad_datetime",
                    "missing_price",
                    "bad_price",
                    "high_below_low",
                    "restated_bars",
                    "clean_bars",
                ]
            ],
        )
    )


def symbol_coverage(clean: DataFrame, cap: int = 2000, fraction: float = 0.8) -> DataFrame:
    """Span and count of clean bars per (exchange, symbol), and the largest usable look-back."""
    agg = clean.groupBy("exchange", "symbol").agg(
        F.min("bar_date").alias("first_date"),
        F.max("bar_date").alias("last_date"),
        F.count(F.lit(1)).alias("bars"),
    )
    series_bars = F.least(F.col("bars"), F.lit(cap)).cast("int")
    return agg.withColumn("series_bars", series_bars).withColumn(
        "max_lookback", (F.col("series_bars") - F.floor(F.col("series_bars") * fraction) - 1).cast("int")
    )


def bar_gaps(clean: DataFrame, closed_days: DataFrame) -> DataFrame:
    """Trading days missing inside each symbol's span, and bars dated on closed days.

    ``closed_days`` holds distinct (exchange, holiday) rows. The span of each
    symbol is expanded into its calendar days (rows grow with the span, never
    with the number of other symbols), weekdays that are not holidays are kept,
    and those without a bar are reported.
    """
    spans = clean.groupBy("exchange", "symbol").agg(F.min("bar_date").alias("_first"), F.max("bar_date").alias("_last"))
    days = spans.select("exchange", "symbol", F.explode(F.sequence("_first", "_last")).alias("bar_date"))
    holidays = closed_days.select("exchange", F.col("holiday").alias("bar_date"))
    open_days = days.filter(is_weekday(F.col("bar_date"))).join(holidays, ["exchange", "bar_date"], "left_anti")
    missing = open_days.join(clean.select(*BAR_KEY), BAR_KEY, "left_anti").withColumn("kind", F.lit("missing"))
    on_holiday = clean.select(*BAR_KEY).join(holidays, ["exchange", "bar_date"], "left_semi")
    on_weekend = clean.select(*BAR_KEY).filter(~is_weekday(F.col("bar_date")))
    closed = on_holiday.unionByName(on_weekend).distinct().withColumn("kind", F.lit("closed_day"))
    return missing.select(*BAR_KEY, "kind").unionByName(closed.select(*BAR_KEY, "kind"))


def distinct_holidays(holidays: DataFrame) -> DataFrame:
    """One row per (exchange, holiday); names and repeats dropped."""
    return holidays.select("exchange", "holiday").distinct()
