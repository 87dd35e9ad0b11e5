"""Watchlist union: cleaning, first-seen order and list counts."""

import datetime as dt

from pricelake import schemas
from pricelake.operators.watchlists import union_watchlists

T = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def test_union_in_first_seen_order(spark):
    rows = [
        (2, "later", 1, " abc", T), (2, "later", 2, "XYZ", T), (2, "later", 3, "abc", T),  # repeated in one list
        (1, "older", 1, "QVX", T), (1, "older", 2, None, T), (1, "older", 3, "", T), (1, "older", 4, "^IDX", T),
        (3, "newest", 1, "qvx ", T), (3, "newest", 2, "ABC-B", T),
    ]
    df = spark.createDataFrame(rows, schemas.WATCHLIST_ENTRIES)
    got = [(r["ticker"], r["first_list_id"], r["first_position"], r["seq"], r["lists"])
           for r in union_watchlists(df).orderBy("seq").collect()]
    assert got == [("QVX", 1, 1, 1, 2), ("^IDX", 1, 4, 2, 1), ("ABC", 2, 1, 3, 1), ("XYZ", 2, 2, 4, 1),
                   ("ABC-B", 3, 2, 5, 1)]
