"""Running reduce with a user-supplied Python function, bounded per task.

``rolling_reduce`` gives, for every row, the record obtained by folding that
key's rows so far with ``fn(accumulator, row) -> accumulator``.  ``fn``
must be associative (as a reduce over records is), which lets the fold run
in three bounded passes instead of one pass over a whole key:

1. rows are grouped by (key, order bucket) and folded inside each bucket
   (a bucket holds at most ``bucket_width`` rows of one key);
2. each bucket's last value is folded across the key's earlier buckets (one
   row per bucket), giving the value before the bucket;
3. every row's result is ``fn(before, local)``.

``reduce_in_order`` takes any function instead: it reads each key's rows in order
and holds one accumulator at a time, so it needs no more memory for a long key,
but one task works through a key alone.  ``fold_in_order`` is the same for steps
that take many rows at once.

The folds call ``fn`` once per row in Python (that is the nature of an
arbitrary function); use ``operators.aggregates.rolling`` whenever the fold
is made of counts, sums, extremes or first values, which stay in the JVM.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    IntegerType,
    LongType,
    ShortType,
    StructField,
    StructType,
)

#: Order values per Python call, which holds its rows as dicts.
FOLD_WIDTH = 1 << 15

# The fold passes are shipped by value, so executors need only pandas.  The
# caller's ``fn`` must itself be importable on executors or shipped by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PANDAS_INT = {ByteType: "Int8", ShortType: "Int16", IntegerType: "Int32", LongType: "Int64"}


def _frame(records: list, schema: StructType, columns: Sequence[str]) -> pd.DataFrame:
    """Records to a frame whose integer columns keep nulls (nullable dtypes)."""
    types = {f.name: f.dataType for f in schema.fields}
    data = {}
    for c in columns:
        values = [None if r is None else r.get(c) for r in records]
        dtype = _PANDAS_INT.get(type(types[c]))
        data[c] = pd.array(values, dtype=dtype) if dtype else pd.Series(values, dtype=object)
    return pd.DataFrame(data)


def _clean(value):
    if value is None or value is pd.NA:
        return None
    if isinstance(value, float) and value != value:
        return None
    return value.item() if hasattr(value, "item") else value


def fold_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    step: Callable[[object, pd.DataFrame], tuple[object, pd.DataFrame]],
    schema: StructType | str,
) -> DataFrame:
    """What ``step`` makes of each key's rows, read in ``order``.

    ``step(state, rows)`` gets some consecutive rows of one key and the state
    that the rows before them left, None at first.  It returns the new state and
    rows of ``schema``.  Null keys form one group.
    """
    keys = list(keys)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, state = None, None
        for batch in batches:
            for key, rows in batch.groupby(keys, sort=False, dropna=False):
                key = tuple(map(_clean, key))
                state, out = step(state if key == last else None, rows)
                last = key
                yield out

    return df.repartition(*keys).sortWithinPartitions(*keys, *order).mapInPandas(run, schema)


def reduce_in_order(df: DataFrame, keys: Sequence[str], order: str, fn: Callable[[dict, dict], dict]) -> DataFrame:
    """``rolling_reduce`` for a function that need not be associative."""
    values = [c for c in df.columns if c != order]
    schema = StructType([df.schema[c] for c in values])

    def step(acc: dict | None, rows: pd.DataFrame) -> tuple[dict, pd.DataFrame]:
        out = []
        for row in rows[values].to_dict("records"):
            row = {k: _clean(v) for k, v in row.items()}
            acc = row if acc is None else fn(acc, row)
            out.append(acc)
        result = _frame(out, schema, values)
        result.insert(0, order, rows[order].to_numpy())
        return acc, result

    return fold_in_order(df, keys, [order], step, StructType([df.schema[order], *schema.fields]))


def rolling_reduce(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    fn: Callable[[dict, dict], dict],
    bucket_width: int = FOLD_WIDTH,
) -> DataFrame:
    """Per-row running reduce of each key's records in ``order``.

    Records are dicts of every column except ``order``; ``fn`` returns a dict
    with the same columns.  Output: ``order`` plus the reduced columns.
    """
    keys = list(keys)
    values = [c for c in df.columns if c != order]
    rec_schema = StructType([df.schema[c] for c in values])
    bucket = "__bucket"
    base = df.withColumn(bucket, F.floor(F.col(order) / F.lit(bucket_width)).cast("long"))

    local_schema = StructType(
        [df.schema[order], StructField(bucket, LongType())]
        + list(rec_schema.fields)
        + [StructField("__last", BooleanType())]
    )

    def fold_bucket(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="stable").reset_index(drop=True)
        acc, out = None, []
        for row in pdf[values].to_dict("records"):
            row = {k: _clean(v) for k, v in row.items()}
            acc = row if acc is None else fn(acc, row)
            out.append(acc)
        res = _frame(out, rec_schema, values)
        res.insert(0, bucket, pdf[bucket].to_numpy())
        res.insert(0, order, pdf[order].to_numpy())
        res["__last"] = [i == len(res) - 1 for i in range(len(res))]
        return res

    local = base.groupBy(*keys, bucket).applyInPandas(fold_bucket, local_schema)

    totals = local.filter(F.col("__last")).select(bucket, *values)
    before_schema = StructType(
        [StructField(f"__b_{k}", df.schema[k].dataType) for k in keys]
        + [StructField(f"__b{bucket}", LongType()), StructField("__has", BooleanType())]
        + [StructField(f"__p_{c}", df.schema[c].dataType) for c in values]
    )

    def fold_keys(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(bucket, kind="stable").reset_index(drop=True)
        acc, before = None, []
        for row in pdf[values].to_dict("records"):
            row = {k: _clean(v) for k, v in row.items()}
            before.append(acc)
            acc = row if acc is None else fn(acc, row)
        res = _frame(before, rec_schema, values).add_prefix("__p_")
        for k in reversed(keys):
            res.insert(0, f"__b_{k}", pdf[k].to_numpy())
        res.insert(len(keys), f"__b{bucket}", pdf[bucket].to_numpy())
        res.insert(len(keys) + 1, "__has", [b is not None for b in before])
        return res

    prefix = totals.groupBy(*keys).applyInPandas(fold_keys, before_schema)
    cond = F.col(bucket) == F.col(f"__b{bucket}")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"__b_{k}"))
    joined = local.join(prefix, cond, "inner")

    out_schema = StructType([df.schema[order]] + list(rec_schema.fields))

    def finish(batches):
        for pdf in batches:
            out = []
            for row in pdf.to_dict("records"):
                here = {c: _clean(row[c]) for c in values}
                if row["__has"]:
                    prior = {c: _clean(row[f"__p_{c}"]) for c in values}
                    here = fn(prior, here)
                out.append(here)
            res = _frame(out, rec_schema, values)
            res.insert(0, order, pdf[order].to_numpy())
            yield res

    cols = [order, *values, "__has", *[f"__p_{c}" for c in values]]
    return joined.select(*cols).mapInPandas(finish, out_schema)
