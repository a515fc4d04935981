"""De-aggregation: expand monthly and hourly summaries into row-level records.

Summaries hold counts (and averages or totals) per customer and period. The
operators here turn them into one row per item with stable, derived ids, as
set-based Spark jobs: ``explode(sequence(...))`` replaces a row loop, window
functions give month-on-month changes, and opens and closes stay ranges of
item numbers that are matched where they overlap, so items never have to be
joined one by one.

A single summary row may carry a very large count. ``expand_ranges``
therefore first splits long ranges into bounded chunks and spreads the
chunks over tasks by a hash of (row key, chunk), so no task has to generate
an unbounded run of rows on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = 50_000


def expand_ranges(df: DataFrame, low: str, high: str, seq: str, key: Sequence[str], chunk: int = CHUNK) -> DataFrame:
    """Repeat each row for ``seq`` = low..high; none where the range is empty or NULL.

    ``key`` names the columns that identify a row, used to spread the chunks
    of long ranges evenly over tasks.
    """
    last = F.floor((F.col(high) - F.col(low)) / chunk).cast("long")
    chunks = df.where(F.col(high) >= F.col(low)).withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    spread = chunks.repartition(F.xxhash64(*[F.col(c) for c in key], F.col("_chunk")))
    first = F.col(low).cast("long") + F.col("_chunk") * chunk
    return spread.withColumn(
        seq, F.explode(F.sequence(first, F.least(F.col(high).cast("long"), first + (chunk - 1))))).drop("_chunk")


def expand_by_count(df: DataFrame, count: str, seq: str = "seq", cap: int | None = None,
                    key: Sequence[str] | None = None, chunk: int = CHUNK) -> DataFrame:
    """Repeat each row ``n`` times with ``seq`` = 1..n; none for n ≤ 0 or NULL.

    No cap unless ``cap`` is given.
    """
    n = F.col(count) if cap is None else F.least(F.col(count), F.lit(cap))
    ranges = df.withColumns({"_low": F.lit(1).cast("long"), "_high": n.cast("long")})
    return expand_ranges(ranges, "_low", "_high", seq, list(key) if key else df.columns, chunk).drop("_low", "_high")


def count_deltas(df: DataFrame, key: Sequence[str], order: str, count: str, out: str) -> DataFrame:
    """Count minus the previous row's count of the same key; the first row
    compares with 0. A NULL on either side gives NULL."""
    w = Window.partitionBy(*key).orderBy(order)
    return df.withColumn(out, (F.col(count) - F.lag(F.col(count), 1, 0).over(w)).cast("int"))


def fifo_ranges(df: DataFrame, key: Sequence[str], order: str, delta: str) -> DataFrame:
    """Add ``_opens`` and ``_closes``: per key, the item numbers that each month opened and closed.

    A rise of d opens the next d numbers; a fall of d closes the oldest d
    open numbers, so the k-th close pairs with the k-th open. Each list holds
    (last number, month) in ascending order, one entry per month with a
    change; a range begins after the one before it. NULL changes open and
    close nothing.
    """
    every = Window.partitionBy(*key)
    so_far = every.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def ranges(change: Column) -> Column:
        total = F.sum(F.greatest(change, F.lit(0))).over(so_far)
        return F.when(change > 0, F.struct(total.alias("last"), F.col(order).alias("month")))

    change = F.coalesce(F.col(delta), F.lit(0))
    marked = df.withColumns({"_open": ranges(change), "_close": ranges(-change)})
    return marked.withColumns({"_opens": F.sort_array(F.collect_list("_open").over(every)),
                               "_closes": F.sort_array(F.collect_list("_close").over(every))}).drop("_open", "_close")


def overlap_pieces(count: Column, opens: Column, closes: Column) -> Column:
    """The numbers 1..count cut where their open or close month changes: (low, high, open_month, close_month)."""
    def month(ranges: Column, number: Column) -> Column:
        return F.get(F.filter(ranges, lambda r: r["last"] >= number), F.lit(0))["month"]

    ends = F.filter(F.concat(opens["last"], closes["last"]), lambda end: end < count)
    cuts = F.sort_array(F.array_distinct(F.array_append(ends, count)))
    return F.transform(cuts, lambda high, i: F.struct(
        (F.coalesce(F.get(cuts, i - 1), F.lit(0)) + 1).alias("_low"), high.alias("_high"),
        month(opens, high).alias("open_month"), month(closes, high).alias("close_month")))


def spread_amount(avg: Column, seq: Column, n: Column) -> Column:
    """``round_half_up(avg × (1 + (seq − (n+1)/2) / n × 0.3), 2)``; the average at n = 1.

    Written exactly as ``avg × (17n + 6·seq − 3) / (20n)`` in decimal
    arithmetic, so the mean over seq = 1..n is the average and every value
    stays within ±15% of it.
    """
    avg = avg.cast("decimal(18,2)")
    num = (F.lit(17) * n + F.lit(6) * seq - F.lit(3)).cast("decimal(14,0)")
    den = (F.lit(20) * n).cast("decimal(14,0)")
    # Whole cents, rounded once: the division below has no remainder.
    twice = F.abs(avg * 100).cast("decimal(18,0)") * num * 2 + den
    cents = (twice - twice % (den * 2)) / (den * 2)
    value = (F.when(avg < 0, -cents).otherwise(cents).cast("decimal(20,0)") / 100).cast("decimal(18,2)")
    return F.when(n == 1, avg).otherwise(value)


def spread_date(month: Column, seq: Column) -> Column:
    """First of the month plus ``(seq − 1) mod days in that month``."""
    first = F.trunc(month, "month")
    return F.date_add(first, ((seq - 1) % F.dayofmonth(F.last_day(month))).cast("int"))


def derived_id(prefix: str | Column, *parts: Column) -> Column:
    """``prefix_`` + first 30 upper-hex digits of MD5(parts joined by ``_``).

    A NULL part counts as empty text.
    """
    text = F.concat_ws("_", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts])
    pre = F.lit(prefix) if isinstance(prefix, str) else prefix
    return F.concat(pre, F.lit("_"), F.substring(F.upper(F.md5(text)), 1, 30))


def unpivot_products(monthly: DataFrame, customer: str, month: str,
                     products: Sequence[tuple[str, str, str | None]]) -> DataFrame:
    """Stack (count, average) column pairs of several products as rows tagged
    ``_product``, in one scan: (customer, month, _product, _count, _avg)."""
    items = []
    for code, count, avg in products:
        a = F.col(avg).cast("decimal(18,2)") if avg else F.lit(None).cast("decimal(18,2)")
        items.append(F.struct(F.lit(code).alias("_product"), F.col(count).cast("int").alias("_count"), a.alias("_avg")))
    return monthly.select(customer, month, F.inline(F.array(*items)))


def expand_lifecycle(stacked: DataFrame, key: Sequence[str], month: str, closes: bool) -> DataFrame:
    """Items per key (customer and product) from monthly counts.

    Input columns: key…, ``month``, ``_count``, ``_avg``. Month m emits items
    s = 1..count(m) (the oldest numbers, whatever was closed), each with the
    month its number was opened and, if ``closes``, the month its FIFO close
    happened (NULL if never). Returns key…, month, seq, _count, _avg,
    open_month, close_month.
    """
    key = list(key)
    ranges = fifo_ranges(count_deltas(stacked, key, month, "_count", "_delta"), key, month, "_delta")
    closed = F.col("_closes") if closes else F.filter("_closes", lambda _: F.lit(False))
    pieces = ranges.where(F.col("_count") > 0).select(
        *key, month, "_count", "_avg", F.inline(overlap_pieces(F.col("_count").cast("long"), F.col("_opens"), closed)))
    return expand_ranges(pieces, "_low", "_high", "seq", [*key, month, "_low"]).drop("_low", "_high")
