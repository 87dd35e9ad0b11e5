"""Symbol profiles: parse vendor JSON, pick the newest lookup, filter the universe.

Payloads are parsed with Spark's VARIANT type, which tells an absent key
(SQL NULL) from an explicit JSON null and keeps value types, so every field
rule below is a built-in expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake import params
from pricelake.functions.columns import clean_symbol, finite_or_null, safe_float

_NUMBER_TYPES = ("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT")


def _payload() -> Column:
    return F.try_parse_json(F.col("payload"))


def _is_object() -> Column:
    """The payload parses as JSON and is an object."""
    return F.ltrim(F.col("payload")).startswith("{") & _payload().isNotNull()


def _key(v: Column, key: str) -> Column:
    return F.try_variant_get(v, f"$.{key}", "variant")


def _text_field(v: Column, key: str) -> Column:
    """'' when the key is absent, NULL for an explicit null, else the text."""
    val = _key(v, key)
    return F.when(val.isNull(), F.lit("")).when(F.is_variant_null(val), F.lit(None).cast("string")).otherwise(
        F.try_variant_get(v, f"$.{key}", "string")
    )


def _is_number(val: Column) -> Column:
    t = F.schema_of_variant(val)
    return t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL")


def _market_cap(v: Column) -> Column:
    """marketCap when it is a finite JSON number, truncated; else NULL."""
    val = _key(v, "marketCap")
    t = F.schema_of_variant(val)
    as_long = F.try_variant_get(v, "$.marketCap", "bigint")
    as_double = finite_or_null(F.try_variant_get(v, "$.marketCap", "double"))
    return F.when(t == "BIGINT", as_long).when(_is_number(val), as_double.try_cast("bigint"))


def parse_profiles(symbol_profiles: DataFrame) -> DataFrame:
    """Every lookup whose payload is a JSON object, parsed into ticker columns.

    name is longName when that key exists, else shortName when it exists,
    else ''; sector, industry, exchange and quote_type are '' when absent and
    NULL when explicitly null; market_cap is a finite number truncated.
    """
    v = F.col("_v")
    parsed = symbol_profiles.where(_is_object()).select(
        clean_symbol("ticker").alias("ticker"), "fetched_at", _payload().alias("_v")
    )
    long_name, short_name = _key(v, "longName"), _key(v, "shortName")
    return parsed.select(
        "ticker",
        F.when(long_name.isNotNull(), F.try_variant_get(v, "$.longName", "string"))
        .when(short_name.isNotNull(), F.try_variant_get(v, "$.shortName", "string"))
        .otherwise(F.lit(""))
        .alias("name"),
        _text_field(v, "sector").alias("sector"),
        _text_field(v, "industry").alias("industry"),
        _market_cap(v).alias("market_cap"),
        _text_field(v, "exchange").alias("exchange"),
        _text_field(v, "quoteType").alias("quote_type"),
        "fetched_at",
    )


PROFILE_COLUMNS = ("ticker", "name", "sector", "industry", "market_cap", "exchange", "quote_type")


def newest_profiles(symbol_profiles: DataFrame) -> DataFrame:
    """Per symbol, its newest valid lookup (with fetched_at).

    Parsing happens before the reduction, so failed lookups never win; the
    reduction is one exchange on ticker, a window maximum of the ordering
    struct and a de-duplication of exact repeats on the same partitioning.
    """
    parsed = parse_profiles(symbol_profiles)
    fields = [c for c in PROFILE_COLUMNS if c != "ticker"]
    version = F.struct("fetched_at", *fields)
    best = parsed.withColumn("_best", F.max(version).over(Window.partitionBy("ticker")))
    won = best.where(version == F.col("_best")).dropDuplicates(["ticker"])
    return won.select("ticker", *fields, "fetched_at")


def symbol_history(symbol_profiles: DataFrame) -> DataFrame:
    """Profile versions of every symbol with the time in which each held.

    A valid lookup opens a version when any field differs from the lookup
    before it; failed lookups and exact repeats change nothing.  ``valid_to``
    is NULL for the current version, which equals ``newest_profiles``.  Of
    lookups made at the same instant, the one that wins there counts.
    """
    fields = [c for c in PROFILE_COLUMNS if c != "ticker"]
    lookups = parse_profiles(symbol_profiles).groupBy("ticker", "fetched_at").agg(F.max(F.struct(*fields)).alias("profile"))
    history = Window.partitionBy("ticker").orderBy("fetched_at")
    opens = ~F.lag("profile").over(history).eqNullSafe(F.col("profile"))
    versions = (
        lookups.withColumn("_opens", opens.cast("int"))
        .withColumn("_version", F.sum("_opens").over(history))
        .groupBy("ticker", "_version")
        .agg(F.min("fetched_at").alias("valid_from"), F.max("profile").alias("profile"), F.count("*").alias("lookups"))
    )
    following = F.lead("valid_from").over(Window.partitionBy("ticker").orderBy("_version"))
    return versions.select("ticker", "valid_from", following.alias("valid_to"), "profile.*", "lookups")


# --- universe rules -------------------------------------------------------


def quote_type_rule(
    excluded=params.EXCLUDED_QUOTE_TYPES, allowed=params.ALLOWED_QUOTE_TYPES
) -> Column:
    """Not an excluded type and EQUITY or ''; NULL fails."""
    qt = F.col("quote_type")
    return F.coalesce(~qt.isin(*excluded) & qt.isin(*allowed), F.lit(False))


def symbol_rule(
    suffixes=params.EXCLUDED_SYMBOL_SUFFIXES, chars=params.EXCLUDED_SYMBOL_CHARS
) -> Column:
    """Non-empty symbol without excluded characters or suffixes."""
    t = F.col("ticker")
    ok = t.isNotNull() & (F.length(t) > 0)
    for ch in chars:
        ok = ok & ~t.contains(ch)
    for suf in suffixes:
        ok = ok & ~t.endswith(suf)
    return F.coalesce(ok, F.lit(False))


def name_rule(fragments=params.EXCLUDED_NAME_FRAGMENTS) -> Column:
    """The lower-cased name (NULL as '') contains no excluded fragment."""
    n = F.lower(F.coalesce(F.col("name"), F.lit("")))
    ok = F.lit(True)
    for frag in fragments:
        ok = ok & ~n.contains(frag.lower())
    return ok


def sector_rule(sectors=params.UNIVERSE_SECTORS, industries=params.UNIVERSE_INDUSTRIES) -> Column:
    """Sector in its list or industry in its list."""
    return F.coalesce(F.col("sector").isin(*sectors), F.lit(False)) | F.coalesce(
        F.col("industry").isin(*industries), F.lit(False)
    )


def exchange_rule(exchanges=params.ALLOWED_EXCHANGES) -> Column:
    """Listed exchange, '' or NULL."""
    e = F.col("exchange")
    return e.isNull() | e.isin(*exchanges)


FUNNEL_STEPS = (
    (1, "quote_type", quote_type_rule),
    (2, "symbol_and_name", lambda: symbol_rule() & name_rule()),
    (3, "sector_or_industry", sector_rule),
    (4, "exchange", exchange_rule),
)


def universe_rule() -> Column:
    rule = F.lit(True)
    for _, _, make in FUNNEL_STEPS:
        rule = rule & make()
    return rule


def filter_universe(tickers: DataFrame) -> DataFrame:
    """The run's universe: all four rule groups in one conjunctive filter."""
    return tickers.where(universe_rule())


def universe_funnel(tickers: DataFrame) -> DataFrame:
    """Rows left after each filter step, counted in a single pass."""
    aggs = [F.count("*").alias("s0")]
    cumulative = F.lit(True)
    for step, _, make in FUNNEL_STEPS:
        cumulative = cumulative & make()
        aggs.append(F.count_if(cumulative).alias(f"s{step}"))
    counts = tickers.agg(*aggs)
    names = [(0, "parsed")] + [(s, n) for s, n, _ in FUNNEL_STEPS]
    rows = F.array(
        *[
            F.struct(F.lit(s).cast("int").alias("step"), F.lit(n).alias("name"), F.col(f"s{s}").alias("remaining"),
                     (F.col(f"s{s - 1}") - F.col(f"s{s}") if s > 0 else F.lit(0)).cast("bigint").alias("removed"))
            for s, n in names
        ]
    )
    return counts.select(F.inline(rows)).select("step", "name", F.col("remaining").cast("bigint"), "removed")


def universe_breakdown(universe: DataFrame) -> DataFrame:
    """Universe symbols per sector (NULL sector is a group)."""
    return universe.groupBy("sector").agg(F.count("*").alias("tickers"))


def market_cap_values(symbol_profiles: DataFrame) -> DataFrame:
    """Raw marketCap text and its cleaned numeric value, per lookup.

    raw is the value as JSON text ('null' for an explicit null); value is the
    number for a JSON number, or for a string that parses as a decimal
    number after trimming; NaN, infinities and other values give NULL.
    """
    v = F.col("_v")
    rows = symbol_profiles.where(_is_object()).select(
        clean_symbol("ticker").alias("ticker"), "fetched_at", "payload", _payload().alias("_v")
    )
    val = _key(v, "marketCap")
    # A number keeps its digits as written; nested objects may hold other values of the same name.
    texts = F.regexp_extract_all(F.col("payload"), F.lit(r'"marketCap"\s*:\s*(-?[0-9][0-9.eE+\-]*)'), F.lit(1))
    own = F.filter(texts, lambda t: t.try_cast("double") == F.try_variant_get(v, "$.marketCap", "double"))
    raw = F.when(_is_number(val), F.coalesce(F.get(own, 0), F.to_json(val))).otherwise(F.to_json(val))
    is_string = F.schema_of_variant(val) == "STRING"
    value = F.when(_is_number(val), finite_or_null(F.try_variant_get(v, "$.marketCap", "double"))).when(
        is_string, safe_float(F.try_variant_get(v, "$.marketCap", "string"))
    )
    return (
        rows.where(val.isNotNull())
        .select("ticker", "fetched_at", raw.alias("raw"), value.alias("value"))
        .dropDuplicates(["ticker", "fetched_at"])
    )
