"""Opens and closes matched as ranges of item numbers, against numbering every item."""

import datetime as dt
import random
from collections import defaultdict

from ledgerhouse.operators.deaggregate import expand_lifecycle


def numbered(rows):
    """Items of one key, month by month, with the month that opened and closed each number."""
    opened, closed, before = [], [], 0
    for month, count in rows:
        change = 0 if count is None or before is None else count - before
        (opened if change > 0 else closed).extend([month] * abs(change))
        before = count
    get = lambda months, n: months[n - 1] if n <= len(months) else None
    return [(month, n, get(opened, n), get(closed, n)) for month, count in rows for n in range(1, (count or 0) + 1)]


def test_ranges_equal_numbered_items(spark):
    draw = random.Random(2)
    months = [dt.date(2024, m, 1) for m in range(1, 11)]
    rows = [(f"k{k}", m, draw.choice([None, 0, 0, 1, 2, 3, 5, 9, 40]), None) for k in range(60) for m in months]
    by_key = defaultdict(list)
    for key, month, count, _ in rows:
        by_key[key].append((month, count))
    want = [(key, *item) for key, months in by_key.items() for item in numbered(months)]
    stacked = spark.createDataFrame(rows, "k string, month date, _count int, _avg decimal(18,2)")
    found = expand_lifecycle(stacked, ["k"], "month", closes=True)
    assert sorted(map(tuple, found.select("k", "month", "seq", "open_month", "close_month").collect()), key=str) == sorted(want, key=str)
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    assert expand_lifecycle(stacked, ["k"], "month", closes=False).where("close_month IS NOT NULL").count() == 0
