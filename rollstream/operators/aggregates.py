"""Per-key aggregates: final totals and per-record running values.

``totals`` is a plain ``groupBy().agg()``: Spark combines partial aggregates
on the map side, so a key holding a third of all rows still ships only one
partial row per task.

``rolling`` gives one output row per input row, holding the aggregate of that
key's rows up to and including it in ``order``.  A plain window partitioned
by key would put every row of a hot key into a single task, so the frame is
split in two:

1. Rows are bucketed by ranges of ``order`` and a window partitioned by
   (key, bucket) computes running values inside each bucket.
2. A plain ``groupBy`` gives each bucket's totals, combined on the map side.
   They get an exclusive running prefix per key and are joined back on
   (key, bucket).

Each task then holds at most one bucket of one key, and the per-key step
handles one row per bucket.  The rows are shuffled and sorted once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampType,
)

KINDS = ("count", "sum", "min", "max", "min_by", "max_by", "first")

DEFAULT_BUCKET_WIDTH = 1 << 20


@dataclass(frozen=True)
class Agg:
    """One aggregate.

    - ``count``: rows so far.
    - ``sum``/``min``/``max``: of ``value``, nulls ignored; integral sums are
      BIGINT and do not wrap.
    - ``min_by``/``max_by``: the row with the smallest/largest ``value`` so far,
      the earliest in order winning a tie; its ``carry`` columns come out as
      ``{alias}_{column}``.
    - ``first``: the key's first row in order, ``carry`` columns as above.
    """

    kind: str
    alias: str
    value: str | None = None
    carry: tuple[str, ...] = field(default_factory=tuple)

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(f"unknown aggregate kind {self.kind!r}")
        if self.kind in ("sum", "min", "max", "min_by", "max_by") and not self.value:
            raise ValueError(f"{self.kind} needs a value column")
        if self.kind in ("min_by", "max_by", "first") and not self.carry:
            raise ValueError(f"{self.kind} needs carry columns")


def count(alias: str = "count") -> Agg:
    return Agg("count", alias)


def sum_of(value: str, alias: str) -> Agg:
    return Agg("sum", alias, value)


def min_of(value: str, alias: str) -> Agg:
    return Agg("min", alias, value)


def max_of(value: str, alias: str) -> Agg:
    return Agg("max", alias, value)


def min_by(value: str, carry: Sequence[str], alias: str) -> Agg:
    return Agg("min_by", alias, value, tuple(carry))


def max_by(value: str, carry: Sequence[str], alias: str) -> Agg:
    return Agg("max_by", alias, value, tuple(carry))


def first(carry: Sequence[str], alias: str) -> Agg:
    return Agg("first", alias, None, tuple(carry))



def _ranked(a: Agg, order: Sequence[str]) -> Column:
    """A comparable struct whose min (or max) is the wanted row.

    Fields: the value (negated order for max_by so the earliest row wins a
    tie under ``max``), the order, then the carried payload.
    """
    payload = F.struct(*[F.col(c).alias(c) for c in a.carry]).alias("row")
    if a.kind == "first":
        return F.struct(*[F.col(o).alias(f"o{i}") for i, o in enumerate(order)], payload)
    v = F.col(a.value)
    if a.kind == "min_by":
        ords = [F.col(o).alias(f"o{i}") for i, o in enumerate(order)]
    else:
        ords = [(-F.col(o)).alias(f"o{i}") for i, o in enumerate(order)]
    return F.when(v.isNotNull(), F.struct(v.alias("v"), *ords, payload))


def _aggregate(a: Agg, order: Sequence[str]) -> Column:
    if a.kind == "count":
        return F.count(F.lit(1))
    if a.kind == "sum":
        return F.sum(a.value)
    if a.kind == "min":
        return F.min(a.value)
    if a.kind == "max":
        return F.max(a.value)
    if a.kind in ("min_by", "first"):
        return F.min(_ranked(a, order))
    return F.max(_ranked(a, order))


def _merged(a: Agg, c: Column) -> Column:
    """One value from the partial values ``c`` of several buckets."""
    if a.kind in ("count", "sum"):
        return F.sum(c)
    if a.kind in ("min", "min_by", "first"):
        return F.min(c)
    return F.max(c)


def _combine(a: Agg, before: Column, here: Column) -> Column:
    if a.kind == "count":
        return F.coalesce(before, F.lit(0)) + here
    if a.kind == "sum":
        return (
            F.when(before.isNull(), here)
            .when(here.isNull(), before)
            .otherwise(before + here)
        )
    if a.kind in ("min", "min_by", "first"):
        return F.least(before, here)
    return F.greatest(before, here)


def _finish(a: Agg, c: Column) -> list[Column]:
    if a.kind in ("min_by", "max_by", "first"):
        return [c["row"][k].alias(f"{a.alias}_{k}") for k in a.carry]
    return [c.alias(a.alias)]


class Buckets:
    """Rows of ``df`` with encoded keys and bucket columns, ready for running values.

    ``rows`` holds them, ``totals()`` one row per key and bucket, and
    ``running(totals)`` the running values given such totals.  Totals of
    earlier data may be added to them as long as their buckets come first.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order: Sequence[str], aggs: Sequence[Agg], bucket: Sequence[Column]):
        self.df, self.keys, self.order, self.aggs = df, list(keys), list(order), list(aggs)
        # Keys are encoded as (value with a default, is-null flag) so that plain
        # equality joins them back, nulls included.
        self.types = {f.name: f.dataType for f in df.schema.fields}
        self.values = [f"__kv{i}" for i in range(len(self.keys))]
        self.flags = [f"__kn{i}" for i in range(len(self.keys))]
        self.buckets = [f"__bucket{i}" for i in range(len(bucket))]
        self.part = self.values + self.flags + self.buckets
        self.partial = [f"__local{i}" for i in range(len(self.aggs))]
        self.rows = df.select(
            *[c for c in df.columns if c not in self.keys],
            *[F.coalesce(F.col(k), _default(self.types[k])).alias(v) for k, v in zip(self.keys, self.values)],
            *[F.col(k).isNull().alias(n) for k, n in zip(self.keys, self.flags)],
            *[F.coalesce(b.cast("bigint"), F.lit(0).cast("bigint")).alias(n) for b, n in zip(bucket, self.buckets)],
        )

    def totals(self) -> DataFrame:
        return self.rows.groupBy(*self.part).agg(
            *[_aggregate(a, self.order).alias(n) for a, n in zip(self.aggs, self.partial)]
        )

    def folded(self, totals: DataFrame) -> DataFrame:
        """``totals`` with one row per key, in a bucket before all others."""
        merged = totals.groupBy(*self.values, *self.flags).agg(
            *[_merged(a, F.col(n)).alias(n) for a, n in zip(self.aggs, self.partial)]
        )
        first = [F.lit(-1).cast("bigint").alias(b) for b in self.buckets]
        return merged.select(*self.values, *self.flags, *first, *self.partial)

    def running(self, totals: DataFrame) -> DataFrame:
        """The columns of ``df`` and the running values of each row."""
        so_far = Window.partitionBy(*self.part).orderBy(*self.order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        local = self.rows.select(
            "*", *[_aggregate(a, self.order).over(so_far).alias(n) for a, n in zip(self.aggs, self.partial)]
        )
        by_key = Window.partitionBy(*self.values, *self.flags).orderBy(*self.buckets)
        earlier = by_key.rowsBetween(Window.unboundedPreceding, -1)
        before = [f"__before{i}" for i in range(len(self.aggs))]
        prefix = totals.select(
            *[F.col(p).alias(f"__p_{p}") for p in self.part],
            *[_merged(a, F.col(n)).over(earlier).alias(b) for a, n, b in zip(self.aggs, self.partial, before)],
        )
        joined = local.join(prefix, [F.col(p) == F.col(f"__p_{p}") for p in self.part])
        own = {
            k: F.when(F.col(n), F.lit(None).cast(self.types[k])).otherwise(F.col(v)).alias(k)
            for k, v, n in zip(self.keys, self.values, self.flags)
        }
        found = [c for a, n, b in zip(self.aggs, self.partial, before) for c in _finish(a, _combine(a, F.col(b), F.col(n)))]
        return joined.select(*[own.get(c, F.col(c)) for c in self.df.columns], *found)


def order_buckets(order: Sequence[str], bucket_width: int = DEFAULT_BUCKET_WIDTH) -> list[Column]:
    """Ranges of ``bucket_width`` values of a single order column."""
    if len(order) != 1:
        raise ValueError("give bucket expressions for a multi-column order")
    return [F.floor(F.col(order[0]) / F.lit(bucket_width))]


def rolling(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggs: Sequence[Agg],
    bucket: Sequence[Column] | None = None,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Per-record running aggregates of each key, in ``order``.

    ``order`` must be unique within a key (ties would make "so far"
    ambiguous) and numeric when ``max_by`` is used.  ``bucket`` lists
    expressions that never decrease as ``order`` increases; it defaults to
    ``floor(order / bucket_width)`` for a single order column, which bounds a
    bucket of one key to ``bucket_width`` rows.  Keys may be null; nulls form
    one group.

    Returns the input columns plus the aggregate columns.
    """
    if bucket is None:
        bucket = order_buckets(order, bucket_width)
    buckets = Buckets(df, keys, order, aggs, bucket)
    return buckets.running(buckets.totals())


def _default(t: DataType) -> Column:
    if isinstance(t, StringType):
        return F.lit("")
    if isinstance(t, BooleanType):
        return F.lit(False)
    if isinstance(t, NumericType):
        return F.lit(0).cast(t)
    if isinstance(t, (DateType, TimestampType)):
        return F.lit(0).cast("timestamp").cast(t)
    raise ValueError(f"unsupported key type {t.simpleString()}")


def totals(df: DataFrame, keys: Sequence[str], aggs: Sequence[Agg]) -> DataFrame:
    """Final aggregate per key, with map-side partial aggregation."""
    exprs = []
    for a in aggs:
        if a.kind == "count":
            exprs.append(F.count(F.lit(1)).alias(a.alias))
        elif a.kind == "sum":
            exprs.append(F.sum(a.value).alias(a.alias))
        elif a.kind == "min":
            exprs.append(F.min(a.value).alias(a.alias))
        elif a.kind == "max":
            exprs.append(F.max(a.value).alias(a.alias))
        else:
            raise ValueError(f"{a.kind} is not supported by totals; use rolling")
    return df.groupBy(*keys).agg(*exprs)
