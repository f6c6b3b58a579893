"""Skew-safe ordered computations within a key.

A window partitioned by account puts all of one account's rows into one
task, and one bulk-payout account may hold a large share of all payments.
Ordered work here (running sums, row positions, the latest value at or
before a row) is therefore computed per (key, time bucket): each bucket is
processed by its own window, and the carry-in from earlier buckets is taken
from a small per-bucket table that has at most one row per non-empty
(key, bucket). No task ever holds more than one bucket of one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000
DEFAULT_BUCKET_US = HOUR_US


def micros(col: Column | str) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(F.col(col) if isinstance(col, str) else col)


def time_bucket(ts_us: Column | str, bucket_us: int = DEFAULT_BUCKET_US) -> Column:
    """Bucket number of a microsecond instant; monotone in time."""
    c = F.col(ts_us) if isinstance(ts_us, str) else ts_us
    return F.floor(c / F.lit(bucket_us)).cast("long")


def _key_join(df: DataFrame, small: DataFrame, keys: list[str], bucket: str) -> DataFrame:
    """Join a per-(key, bucket) table onto the rows; null keys match null keys."""
    ren = {k: f"__jk_{i}" for i, k in enumerate(keys + [bucket])}
    right = small.withColumnsRenamed(ren)
    cond = [df[k].eqNullSafe(right[ren[k]]) for k in keys + [bucket]]
    return df.join(right, cond, "left").drop(*ren.values())


def with_lookback(rows: DataFrame, earlier: DataFrame, keys: list[str], reach_us: int,
                  bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """Rows dealt out once by (keys, __b), so that windows over these see all that
    lies up to `reach_us` before a row's time __t.

    A bucket is as wide as the reach, or `bucket_us` if that is more. Rows of
    `earlier` (the same columns, those not needed set to null) that lie near enough
    to the next bucket's start come along there, marked by a false __own.
    """
    width = max(reach_us, bucket_us)
    b = time_bucket("__t", width)
    back = earlier.withColumns({"__b": b + 1, "__own": F.lit(False)}).where(
        F.col("__t") >= F.col("__b") * width - reach_us)
    return rows.withColumns({"__b": b, "__own": F.lit(True)}).unionByName(back).repartition(*keys, "__b")


def running_sums(df: DataFrame, keys: list[str], bucket: str, order: list[Column],
                 values: dict[str, Column]) -> DataFrame:
    """Add inclusive running sums of each value within `keys` in `order`.

    `bucket` names a column that never decreases along `order` inside a key
    (normally a time bucket). The result column `name` holds the sum over
    all rows of the key up to and including the current row.
    """
    tmp = {name: f"__v_{name}" for name in values}
    df1 = df.withColumns({tmp[n]: c for n, c in values.items()})
    per_bucket = df1.groupBy(*keys, bucket).agg(
        *[F.sum(tmp[n]).alias(f"__t_{n}") for n in values])
    w_prev = (Window.partitionBy(*keys).orderBy(bucket)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = per_bucket.select(
        *keys, bucket,
        *[F.sum(f"__t_{n}").over(w_prev).alias(f"__o_{n}") for n in values])
    joined = _key_join(df1, offsets, keys, bucket)
    w_run = (Window.partitionBy(*keys, bucket).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = joined.withColumns({
        n: F.sum(tmp[n]).over(w_run) + F.coalesce(F.col(f"__o_{n}"), F.lit(0))
        for n in values})
    return out.drop(*tmp.values(), *[f"__o_{n}" for n in values])


def positions(df: DataFrame, keys: list[str], bucket: str, order: list[Column],
              name: str = "pos") -> DataFrame:
    """1-based position of each row within `keys` in `order`."""
    return running_sums(df, keys, bucket, order, {name: F.lit(1).cast("long")})


def carry_last(df: DataFrame, keys: list[str], bucket: str, order: list[Column],
               value: Column, name: str) -> DataFrame:
    """The last non-null `value` at or before each row within `keys`.

    This is an as-of lookup expressed as a prefix: rows that carry a value
    (for example SIM-swap activations unioned with payments) are found by
    later rows of the same key, however far back they lie.
    """
    order_key = F.struct(*order)
    df1 = df.withColumns({"__val": value, "__ord": order_key})
    per_bucket = (df1.where(F.col("__val").isNotNull())
                  .groupBy(*keys, bucket)
                  .agg(F.max_by("__val", "__ord").alias("__bl")))
    buckets = df1.select(*keys, bucket).distinct()
    bt = _key_join(buckets, per_bucket, keys, bucket)
    w_prev = (Window.partitionBy(*keys).orderBy(bucket)
              .rowsBetween(Window.unboundedPreceding, -1))
    carried = bt.select(*keys, bucket,
                        F.last("__bl", ignorenulls=True).over(w_prev).alias("__carry"))
    joined = _key_join(df1, carried, keys, bucket)
    w_run = (Window.partitionBy(*keys, bucket).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = joined.withColumn(
        name, F.coalesce(F.last("__val", ignorenulls=True).over(w_run), F.col("__carry")))
    return out.drop("__val", "__ord", "__carry")
