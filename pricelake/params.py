"""Default parameters of the daily run.

Every operator takes these as keyword arguments; the values here are the
documented defaults of the product.
"""

from __future__ import annotations

import datetime as _dt

# Default run date of the daily job (the day the run happens; bars strictly
# before it are used).
DEFAULT_RUN_DATE = _dt.date(2027, 1, 1)

# Default date to score when looking back from a run.
DEFAULT_SCORE_DATE = _dt.date(2026, 12, 15)

# Default instant for point-in-time bar reconstruction.
DEFAULT_AS_OF_INSTANT = "2026-12-01T00:00:00Z"

# Default range of a backfill.
DEFAULT_BACKFILL_START = _dt.date(2026, 12, 1)
DEFAULT_BACKFILL_END = _dt.date(2027, 1, 1)

# Calendar days of history each daily run takes.
LOOKBACK_DAYS = 180

# Minimum bars a symbol needs before indicators are computed for it.
MIN_HISTORY_ROWS = 60

# Universe filter values.
UNIVERSE_SECTORS = ("Technology", "Healthcare", "Communication Services")
UNIVERSE_INDUSTRIES = ("Electronic Gaming & Multimedia", "Interactive Media & Services")
EXCLUDED_QUOTE_TYPES = ("ETF", "MUTUALFUND", "WARRANT")
ALLOWED_QUOTE_TYPES = ("EQUITY", "")
# Lower-cased name fragments that mark non-common shares (leading space kept).
EXCLUDED_NAME_FRAGMENTS = (" warrant", " right", " unit", " preferred")
# Symbol suffixes that mark warrants, rights, units and preferred shares.
EXCLUDED_SYMBOL_SUFFIXES = ("W", "R", "U", "P")
# Characters that mark index, class and unit symbols.
EXCLUDED_SYMBOL_CHARS = ("/", "-", "^")
ALLOWED_EXCHANGES = ("NMS", "NGM", "NCM", "NAS", "NASDAQ", "")

# Indicator windows (rows).
WINDOW_SHORT = 5
WINDOW_MEDIUM = 10
WINDOW_LONG = 20
WINDOW_EXTRA_LONG = 50
RSI_PERIOD = 14
ATR_PERIOD = 14

# Label: the next bar's high minus its open must reach this move.
TARGET_MOVE = 1.0

# Model and selection.
TOP_K = 5
TEST_DAYS = 30
MIN_TRAIN_ROWS = 50
PENALTIES = (1, 10, 100, 1000, 10000)  # strengths compared; the model itself uses 1
SECTOR_QUOTAS = {"Technology": 2, "Healthcare": 2, "Communication Services": 1}

# The 13 model features, in model order (position 1..13).
MODEL_FEATURES = (
    "vol_spike_ratio",
    "atr_pct",
    "volatility_20d",
    "rsi_14d",
    "price_vs_sma5",
    "price_vs_sma20",
    "price_vs_sma50",
    "return_1d",
    "return_3d",
    "return_5d",
    "gap",
    "intraday_range_pct",
    "daily_return",
)

# Columns whose nulls mark the warm-up rows of a run's feature snapshot.
WARMUP_COLUMNS = ("rsi_14d", "atr_14d", "sma_20d", "vol_avg_20d")
