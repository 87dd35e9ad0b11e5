"""Per-delivery audits: what was requested, what landed, what was defective."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.columns import clean_symbol, nan_to_null
from pricelake.operators.bars import drop_empty_bars, has_any_value, normalize_quotes
from pricelake.operators.ordering import dealt
from pricelake.schemas import OHLCV


def requested_symbols(fetch_batches: DataFrame) -> DataFrame:
    """One row per (batch_id, cleaned requested symbol), with fetched_at."""
    exploded = fetch_batches.select("batch_id", "fetched_at", F.explode("requested").alias("ticker"))
    return (
        exploded.select("batch_id", clean_symbol("ticker").alias("ticker"), "fetched_at")
        .where(F.col("ticker").isNotNull())
        .dropDuplicates(["batch_id", "ticker"])
    )


def landed_symbols(quotes: DataFrame) -> DataFrame:
    """Distinct (batch_id, symbol) with at least one usable bar value."""
    return normalize_quotes(quotes).where(has_any_value()).select("batch_id", "ticker").distinct()


def missing_symbols(fetch_batches: DataFrame, quotes: DataFrame) -> DataFrame:
    """Requested symbols of each delivery for which nothing usable landed."""
    return requested_symbols(fetch_batches).join(landed_symbols(quotes), ["batch_id", "ticker"], "left_anti")


def batch_quality_report(fetch_batches: DataFrame, quotes: DataFrame) -> DataFrame:
    """One row per delivery: requested and landed symbols, defect counts.

    Rows are dealt by delivery and symbol once and counted per bar, symbol and
    delivery in turn, so no task gathers the bars of a whole file.  A delivery
    with no rows reports zeros.
    """
    q = normalize_quotes(quotes)
    usable = has_any_value()
    any_price_null = F.col("open").isNull() | F.col("high").isNull() | F.col("low").isNull() | F.col("close").isNull()
    found = {
        "empty_rows": ~usable,
        "null_prices": usable & any_price_null,
        "negative_volume": F.col("volume") < 0,
        "inverted": F.col("high") < F.col("low"),
        "weekend": F.weekday("date") >= 5,
    }
    marks = q.select("batch_id", "ticker", "date", *[F.coalesce(c, F.lit(False)).cast("int").alias(n) for n, c in found.items()])
    sums = lambda *names: [F.sum(c).alias(c) for c in names]
    per_bar = dealt(marks, "batch_id", "ticker").groupBy("batch_id", "ticker", "date").agg(F.count("*").alias("rows"), *sums(*found))
    per_symbol = per_bar.groupBy("batch_id", "ticker").agg(F.sum(F.col("rows") - 1).alias("repeated"), *sums("rows", *found))
    landed = F.count_if(F.col("ticker").isNotNull() & (F.col("rows") > F.col("empty_rows"))).alias("landed")
    per_batch = per_symbol.groupBy("batch_id").agg(landed, *sums("rows", "repeated", *found))
    req = requested_symbols(fetch_batches).groupBy("batch_id").agg(F.count("*").alias("requested"))
    counts = ["landed", "rows", "empty_rows", "null_prices", "negative_volume", "inverted", "repeated", "weekend"]
    return (
        fetch_batches.select("batch_id")
        .join(req, "batch_id", "left")
        .join(per_batch, "batch_id", "left")
        .select(
            "batch_id",
            F.coalesce("requested", F.lit(0)).cast("bigint").alias("requested"),
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
        )
    )


def unpivot_wide_quotes(wide: DataFrame, id_columns: list[str], date_column: str = "ts") -> DataFrame:
    """Wide vendor frames back to long bars, in one pass over ``wide``.

    ``wide`` has the ``id_columns`` (for example the delivery id), a
    timestamp column and nullable struct<Open, High, Low, Close, Volume>
    bars: one column per symbol, named by the symbol, or, where frames with
    different symbols share a table, a column that maps symbols to bars.
    Symbols lacking a field are dropped, as are bars that are NULL or have no
    value.  NaN counts as missing.
    """
    fields = ("Open", "High", "Low", "Close", "Volume")
    complete = lambda t: set(fields) <= set(getattr(t, "names", []))
    pair = lambda symbol, bar: F.struct(symbol.alias("ticker"), *[bar[x].cast("double").alias(x.lower()) for x in fields])
    columns, maps = [], []
    for f in wide.schema.fields:
        if f.name in (*id_columns, date_column):
            continue
        bars = F.col(f"`{f.name}`")
        if complete(f.dataType):
            columns.append(pair(F.lit(f.name), bars))
        elif complete(getattr(f.dataType, "valueType", None)):
            entries = F.coalesce(F.map_entries(bars), F.array())
            maps.append(F.transform(entries, lambda e: pair(e["key"], e["value"])))
    none = F.array().cast("array<struct<ticker: string, open: double, high: double, low: double, close: double, volume: double>>")
    long = wide.select(*id_columns, F.to_date(date_column).alias("date"), F.inline(F.concat(none, F.array(*columns) if columns else none, *maps)))
    return long.select(*id_columns, "ticker", "date", *[nan_to_null(c).alias(c) for c in OHLCV]).where(has_any_value())


def delivery_lag(fetch_batches: DataFrame, quotes: DataFrame) -> DataFrame:
    """How late each delivery landed, and how many of its bars were revised.

    A bar is revised when the newest delivery of its (symbol, date) is another
    one and carries other values.  Both the delivery's own bar and the final
    one come from one exchange on (ticker, date).
    """
    version = F.struct("fetched_at", "batch_id", *OHLCV)
    key = ["ticker", "date"]
    bars = (
        drop_empty_bars(normalize_quotes(quotes))
        .withColumn("last", F.max(version).over(Window.partitionBy(*key)))
        .withColumn("own", F.max(version).over(Window.partitionBy(*key, "batch_id")))
        .dropDuplicates([*key, "batch_id"])
    )
    values = lambda bar: F.struct(*[F.col(f"{bar}.{c}") for c in OHLCV])
    revised = ~F.col("last.batch_id").eqNullSafe(F.col("batch_id")) & ~values("last").eqNullSafe(values("own"))
    counts = bars.groupBy("batch_id").agg(F.count("*").alias("bars"), F.count_if(revised).alias("revised_bars"))
    # The window's end is midnight UTC, whatever the session's time zone.
    late = F.unix_micros("fetched_at") - F.unix_date("window_end") * F.lit(86_400_000_000)
    return fetch_batches.join(counts, "batch_id", "left").select(
        "batch_id",
        "window_end",
        "fetched_at",
        (late / F.lit(3_600_000_000)).alias("lag_hours"),
        F.coalesce("bars", F.lit(0)).cast("bigint").alias("bars"),
        F.coalesce("revised_bars", F.lit(0)).cast("bigint").alias("revised_bars"),
        F.try_divide("revised_bars", "bars").alias("revised_share"),
    )


def normalize_flat_quotes(frames: DataFrame, symbol: str, id_columns: list[str]) -> DataFrame:
    """Long bars from flat vendor frames, which don't name their symbol.

    ``frames`` holds frames of one layout: a date column and the five values,
    their names in any case.  ``symbol`` names the column with the symbol each
    frame was requested for.  Missing values columns read as NULL, further
    columns are ignored, and frames without a date column give no rows.  Every
    other row stays, also empty and repeated ones.
    """
    names = {c.lower(): c for c in frames.columns if c not in (symbol, *id_columns)}
    value = lambda c: nan_to_null(names[c]).cast("double") if c in names else F.lit(None).cast("double")
    day = F.to_date(F.col(names["date"])) if "date" in names else F.lit(None).cast("date")
    bars = frames.select(*id_columns, clean_symbol(symbol).alias("ticker"), day.alias("date"), *[value(c).alias(c) for c in OHLCV])
    return bars if "date" in names else bars.limit(0)
