"""Generic Data Vault loaders: hubs, links and satellites.

Every loader has two modes. With ``existing=None`` it computes the whole
table from a staged batch (full refresh). Given the stored table it returns
only the rows to append: first a high-water filter keeps batch rows newer
than anything stored, then an anti join on the stored hashes drops what is
already there. The anti join alone makes a rerun idempotent, so a load that
stopped half way can be finished with ``high_water=False``.

Keys compare ignoring case: groups are formed on the upper-cased key and
the smallest spelling is kept. Hashing happens once per group, after the
partial (map-side) aggregation has already collapsed repeats, so a key that
is repeated millions of times costs one hash.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from ..functions.hashing import hash_diff, hash_key, string_key
from ..functions.parsing import zoneless


def high_water_mark(existing: DataFrame | None, column: str = "load_ts"):
    """Largest ``load_ts`` stored in the target, or None for an empty target."""
    if existing is None:
        return None
    return existing.agg(F.max(column)).first()[0]


def high_water_filter(batch: DataFrame, existing: DataFrame | None, column: str = "load_ts") -> DataFrame:
    """Batch rows strictly newer than the target's mark; all rows if it is empty."""
    mark = high_water_mark(existing, column)
    if mark is None:
        return batch
    limit = F.lit(mark)
    if isinstance(batch.schema[column].dataType, TimestampNTZType):
        limit = zoneless(mark)
    return batch.where(F.col(column) > limit)


def _incremental(batch: DataFrame, existing: DataFrame | None, high_water: bool) -> DataFrame:
    if existing is not None and high_water:
        return high_water_filter(batch, existing)
    return batch


def deal(batch: DataFrame, key: str, buckets: int) -> DataFrame:
    """The batch dealt into one task per bucket of a key's hash.

    Grouping by that hash and a bucketed write find such rows in place. The
    hash itself isn't moved: each table computes it where its rows arrive.
    """
    return batch.repartition(buckets, string_key(key))


def load_hub(batch: DataFrame, key: str, hk: str, existing: DataFrame | None = None,
             high_water: bool = True, dealt: bool = False) -> DataFrame:
    """One row per business key: ``(hk, key, record_source, load_ts)``.

    A NULL key forms its own row and hashes as the NULL token. Incrementally,
    groups whose hash is already stored are dropped. ``dealt`` says that the
    batch is dealt by the key's hash; so are the rows then.
    """
    src = _incremental(batch, existing, high_water)
    place = [string_key(key).alias("_hk")] if dealt else []
    grouped = src.groupBy(F.upper(key).alias("_key_u"), "record_source", *place).agg(
        F.min(key).alias(key), F.min("load_ts").alias("load_ts")
    )
    out = grouped.select((F.col("_hk") if dealt else string_key(key)).alias(hk), key, "record_source", "load_ts")
    if existing is not None:
        out = out.join(existing.select(hk), hk, "left_anti")
    return out


def load_link(batch: DataFrame, keys: Sequence[str], link_hk: str, parent_hks: Sequence[str],
              existing: DataFrame | None = None, high_water: bool = True, dealt: bool = False) -> DataFrame:
    """One row per distinct key combination: ``(link_hk, parent hks…, record_source, load_ts)``.

    The link hash covers the keys in the given order; each parent hash is
    the hash of its own key. Keys whose parent is missing are kept. ``dealt``
    says that the batch is dealt by the last key's hash; so are the rows then.
    """
    src = _incremental(batch, existing, high_water)
    place = [string_key(keys[-1]).alias("_hk")] if dealt else []
    grouped = src.groupBy(*[F.upper(k).alias(f"_u{i}") for i, k in enumerate(keys)], "record_source", *place).agg(
        *[F.min(k).alias(k) for k in keys], F.min("load_ts").alias("load_ts")
    )
    hashes = [string_key(k) for k in keys]
    if dealt:
        hashes[-1] = F.col("_hk")
    out = grouped.select(
        hash_key(grouped, *keys).alias(link_hk),
        *[h.alias(name) for h, name in zip(hashes, parent_hks)],
        "record_source",
        "load_ts",
    )
    if existing is not None:
        # An equal link has an equal last parent, by which stored links are bucketed.
        both = [parent_hks[-1], link_hk]
        out = out.join(existing.select(*both), both, "left_anti").select(*out.columns)
    return out


def satellite_rows(cleansed: DataFrame, key: str, hk: str, diff_cols: Sequence[str],
                   columns: Sequence[str]) -> DataFrame:
    """Add the parent hash and the change hash, and order the output columns.

    ``columns`` is the payload in output order; the change hash covers only
    ``diff_cols``, so a change in any other payload column creates no version.
    """
    return cleansed.select(
        string_key(key).alias(hk),
        hash_diff(cleansed, *diff_cols).alias("hash_diff"),
        *columns,
        "record_source",
        "load_ts",
    )


def append_satellite(rows: DataFrame, hk: str, existing: DataFrame | None = None,
                     high_water: bool = True, compare: str = "history") -> DataFrame:
    """Satellite rows to append: those whose ``(hk, hash_diff)`` is new.

    ``compare="history"`` checks against every stored version, so returning
    to an earlier value appends nothing; ``compare="latest"`` checks only the
    newest stored version of each key. Rows within the batch are not
    de-duplicated.
    """
    if existing is None:
        return rows
    src = _incremental(rows, existing, high_water)
    stored = existing.select(hk, "hash_diff", "load_ts")
    if compare == "latest":
        stored = latest_version(stored, hk)
    elif compare != "history":
        raise ValueError("compare must be 'history' or 'latest'")
    return src.join(stored.select(hk, "hash_diff"), [hk, "hash_diff"], "left_anti")


def first_per_key(df: DataFrame, partition: Sequence[Column | str], order: Sequence[Column]) -> DataFrame:
    """The first row of each partition under ``order``.

    Written as ``row_number() == 1``, which Spark plans with a group limit
    before the shuffle, so a key repeated many times ships one row per task.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def latest_version(sat: DataFrame, hk: str, tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Newest satellite row per key: newest load, then smallest change hash,
    then the given extra columns ascending with NULL first."""
    order = [F.col("load_ts").desc(), F.col("hash_diff").asc()]
    order += [F.col(c).asc_nulls_first() for c in tie_breakers]
    return first_per_key(sat, [hk], order)


def newest_load(sat: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Satellite rows of the newest load of each grain (all rows of that load).

    With a single load this keeps everything; with history it stops facts
    from counting an entity once per stored version. ``rank() == 1`` is
    planned with a group limit before the shuffle.
    """
    w = Window.partitionBy(*grain).orderBy(F.col("load_ts").desc())
    return sat.withColumn("_load_rank", F.rank().over(w)).where("_load_rank = 1").drop("_load_rank")
