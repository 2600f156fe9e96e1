"""Top-k per group and exact order statistics that do not gather a group in a task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.operators.sequence import CHUNK_ROWS, with_running_total


def top_k(df: DataFrame, groups: list[str], order: list[Column], k: int,
          rank_col: str = "rank", salt_buckets: int | None = None) -> DataFrame:
    """The first ``k`` rows of each group in ``order`` (which must break all ties
    that matter), numbered 1..k in ``rank_col``.

    Two rounds: rows are first spread over ``salt_buckets`` sub-groups by a hash of
    the whole row and cut to k within each, then the at most ``salt_buckets * k``
    survivors of a group are ranked together.  A group with a huge share of rows
    therefore never sits in one task.  Exact repeated rows share a sub-group, so the
    result is the same as a single ranking.  By default there are as many
    sub-groups as shuffle partitions (at least 64), so they grow with the cluster.
    """
    if salt_buckets is None:
        salt_buckets = max(64, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets))
    salted = df.withColumn("_salt", salt)
    w1 = Window.partitionBy(*groups, "_salt").orderBy(*order)
    firsts = salted.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k)
    w2 = Window.partitionBy(*groups).orderBy(*order)
    ranked = firsts.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k)
    return ranked.drop("_salt", "_r1")


def exact_median(df: DataFrame, groups: list[str], value_col: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Exact median of ``value_col`` per group: the middle value, or the mean of the
    two middle values for an even count; NULL values are ignored.

    Values are first counted per (group, value), then ranked by a chunked running
    total (a group with more than ``chunk_rows`` distinct values is cut into value
    ranges), so a group is never sorted in one task.  Returns ``groups``, ``values`` (the count) and ``median``.
    """
    counted = (df.where(F.col(value_col).isNotNull())
               .groupBy(*groups, F.col(value_col).alias("_v")).agg(F.count("*").alias("_c")))
    ranked = with_running_total(counted, groups, "_v", None, "_c", "_cum", chunk_rows)
    totals = counted.groupBy(*groups).agg(F.sum("_c").alias("values"))
    joined = ranked.join(totals, groups)
    k1 = F.floor((F.col("values") + 1) / 2)
    k2 = F.floor(F.col("values") / 2) + 1

    def covers(k: Column) -> Column:
        return (F.col("_cum") - F.col("_c") < k) & (k <= F.col("_cum"))

    picked = joined.where(covers(k1) | covers(k2)).groupBy(*groups, "values").agg(
        F.max(F.when(covers(k1), F.col("_v"))).alias("_lo"),
        F.max(F.when(covers(k2), F.col("_v"))).alias("_hi"))
    return picked.select(*groups, "values", ((F.col("_lo") + F.col("_hi")) / 2).alias("median"))
