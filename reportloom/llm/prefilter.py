"""Find or leave out the rows of a large table that have given ids, without shuffling the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The broadcast side has at most this many rows, each a number.
BUCKETS = 1 << 20


def _split(table: DataFrame, ids: DataFrame, id_col: str) -> tuple[DataFrame, DataFrame]:
    """Rows that may have one of the ids, and rows that surely have none. No column is added, so none can clash."""
    bucket = lambda column: F.pmod(F.xxhash64(column), F.lit(BUCKETS))
    buckets = F.broadcast(ids.select(bucket(F.col(id_col)).alias("bucket")).distinct())
    same = bucket(table[id_col]) == buckets["bucket"]
    return table.join(buckets, same, "left_semi"), table.join(buckets, same, "left_anti")


def rows_with_ids(table: DataFrame, ids: DataFrame, id_col: str = "id") -> DataFrame:
    """The rows of `table` whose id is in `ids`; both have `id_col`, of one type.

    Ids are first reduced to hash buckets, few enough to broadcast whatever their number; rows in other buckets leave
    the table where it is read. An exact join then settles the rest.
    """
    return _split(table, ids, id_col)[0].join(ids.select(id_col).distinct(), id_col, "left_semi").select(table.columns)


def rows_without_ids(table: DataFrame, ids: DataFrame, id_col: str = "id") -> DataFrame:
    """The rows of `table` whose id is not in `ids`, found in the same way."""
    near, far = _split(table, ids, id_col)
    return far.select(table.columns).union(near.join(ids.select(id_col).distinct(), id_col, "left_anti").select(table.columns))
