"""Documents in ascending order of their id, spread over tasks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

FIRST = -(2**63)


def _places(bounds: np.ndarray, id_of: Column) -> Column:
    @F.pandas_udf(IntegerType())
    def place(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.to_numpy(), side="right").astype(np.int32))

    return place(id_of)


def in_id_order(docs: DataFrame, parts: int, with_next: bool = False) -> DataFrame:
    """Documents sorted by ``doc_id`` (nulls first), then ``text``, in ``parts`` ranges of similar size.

    Returns ``doc_id``, ``text`` and ``after``. With ``with_next``, each range
    ends with the row that follows it (after the last range: the first row of
    all), marked by ``after``. Texts are shuffled once; only range bounds and
    first ids, one each a range, pass through the driver.
    """
    at = F.coalesce(F.col("doc_id").cast("long"), F.lit(FIRST))
    rows = docs.select(at.alias("at"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    shares = F.array(*[F.lit(k / parts) for k in range(1, parts)]) if parts > 1 else F.array(F.lit(0.5))
    found = rows.agg(F.percentile_approx("at", shares, F.lit(max(10_000, 20 * parts)))).first()[0] or []
    bounds = np.unique(np.array(found if parts > 1 else [], np.int64))
    spread = rows.withColumn("part", _places(bounds, F.col("at")))
    goes = F.array(F.struct("part", F.lit(False).alias("after")))
    if with_next:
        heads = sorted(rows.select("at").withColumn("part", _places(bounds, F.col("at"))).groupBy("part").agg(F.min("at")).collect())
        before = {first: heads[k - 1][0] for k, (_, first) in enumerate(heads)}
        ids = np.array(sorted(before), np.int64)
        to = np.array([before[x] for x in ids.tolist()], np.int32)

        @F.pandas_udf(IntegerType())
        def also(values: pd.Series) -> pd.Series:
            k = np.minimum(np.searchsorted(ids, values.to_numpy()), len(ids) - 1)
            return pd.Series(np.where(ids[k] == values.to_numpy(), to[k], -1).astype(np.int32))

        if heads:
            spread = spread.withColumn("also", also("at"))
            goes = F.when(F.col("also") >= 0, F.concat(goes, F.array(F.struct(F.col("also").alias("part"), F.lit(True).alias("after"))))).otherwise(goes)
    placed = spread.select("at", "doc_id", "text", F.explode(goes).alias("to")).select("at", "doc_id", "text", "to.*")
    return placed.repartitionById(parts, F.col("part")).sortWithinPartitions("after", "at", "text").select("doc_id", "text", "after")
