"""Ordered scans over one key's sequence, split into chunks where a key is heavy.

A plain window ``partitionBy(sensor_id).orderBy(event_time)`` sends all rows of a
sensor to one task; one busy sensor can hold a large share of all readings.  These
helpers run the scan as a parallel prefix computation for such keys:

1. per-key row counts (one partial aggregation) find the heavy keys, those with
   more than ``CHUNK_ROWS`` rows; there are at most (total rows / ``CHUNK_ROWS``);
2. rows of light keys take a plain per-key window, a single pass;
3. rows of heavy keys are cut into ranges of the order column by counting rows, so
   each holds about ``CHUNK_ROWS`` of them however the values lie; the window runs per (key, range), and one summary
   row per range carries what it hands to the next (its last row, its total).  A
   window over these small summaries gives each range its carry-in, which is
   joined back and combined with the local result.

Passing an explicit ``chunk`` column sends every key through step 3 with that
slicing.  Keys are packed into one struct column, so NULL key values form their own
group and joins stay equi-joins.  Rows must be unique per (keys, order column).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = "_seq_key"
CHUNK = "_seq_chunk"
# Rows per chunk of a heavy key.  A key is sliced only when it has more rows.
CHUNK_ROWS = 1_000_000


# Rows are counted in cells of the order column before slices are cut.
CELL_SECONDS = 60
CELL_NUMBERS = 0.001
# Whole numbers are unique in a key, so a cell of this share of a slice holds no more of it.
CELLS_PER_CHUNK = 16


def _cell(c: Column, data_type, chunk_rows: int = CHUNK_ROWS) -> Column:
    """Number of a small fixed stretch of the order column, rising with it."""
    name = data_type.simpleString()
    if name.startswith("timestamp"):
        cell = F.floor(F.unix_micros(c) / F.lit(CELL_SECONDS * 1_000_000))
    elif name == "date":
        cell = F.unix_date(c).cast("long")
    elif name in ("double", "float") or name.startswith("decimal"):
        number = c.cast("double")
        cell = F.when(F.isnan(number), F.lit(2 ** 63 - 1)).otherwise(F.floor(number / CELL_NUMBERS))
    else:
        cell = F.floor(c / max(1, chunk_rows // CELLS_PER_CHUNK))
    return F.coalesce(cell, F.lit(-2 ** 63))


def slices(packed: DataFrame, order_col: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """(key, cell, chunk) for the keys with more than ``chunk_rows`` rows.

    The rows of each cell are counted and added up in order; a slice ends where the sum
    passes the next multiple of ``chunk_rows``.  A slice so holds at most that many rows
    and one cell more, wherever the values lie.
    """
    cells = packed.groupBy(KEY, _cell(F.col(order_col), packed.schema[order_col].dataType, chunk_rows).alias("_cell")).agg(
        F.count("*").alias("_n"))
    heavy = packed.groupBy(KEY).agg(F.count("*").alias("_rows")).where(F.col("_rows") > chunk_rows)
    before = Window.partitionBy(KEY).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    counted = cells.join(heavy.select(KEY), KEY, "left_semi")
    return counted.select(KEY, "_cell", F.floor(F.coalesce(F.sum("_n").over(before), F.lit(0)) / chunk_rows).alias(CHUNK))


def _split(df: DataFrame, keys: list[str], order_col: str, chunk: Column | None,
           chunk_rows: int) -> tuple[DataFrame | None, DataFrame]:
    """(rows for a plain per-key scan or None, rows for the chunked scan)."""
    packed = df.withColumn(KEY, F.struct(*[F.col(k) for k in keys]))
    if chunk is not None:
        return None, packed.withColumn(CHUNK, chunk)
    # No broadcast hint: adaptive execution broadcasts the slices once it has measured
    # them small, and otherwise joins by key, splitting skewed partitions.
    placed = packed.withColumn("_cell", _cell(F.col(order_col), df.schema[order_col].dataType, chunk_rows))
    joined = placed.join(slices(packed, order_col, chunk_rows), [KEY, "_cell"], "left").drop("_cell")
    light = joined.where(F.col(CHUNK).isNull()).withColumn(CHUNK, F.lit(0).cast("long"))
    return light, joined.where(F.col(CHUNK).isNotNull())


def _scan(df, keys, order_col, chunk, chunk_rows, local, plain, chunked) -> DataFrame:
    light, heavy = _split(df, keys, order_col, chunk, chunk_rows)
    parts = [chunked(local(heavy))]
    if light is not None:
        parts.insert(0, plain(local(light)))
    return reduce(lambda a, b: a.unionByName(b), parts)


def _window(order_col: str):
    return Window.partitionBy(KEY, CHUNK).orderBy(order_col)


def _chunks():
    return Window.partitionBy(KEY).orderBy(CHUNK)


def with_previous(df: DataFrame, keys: list[str], order_col: str, chunk: Column | None = None,
                  carry: list[str] = (), last_known: list[str] = (), chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Adds ``prev_<order_col>`` and ``prev_<c>`` for each ``c`` in ``carry``: the
    values of the previous row in ``order_col`` order within ``keys`` (NULL for the
    first row of a key); and ``prev_known_<c>`` for each ``c`` in ``last_known``: the
    latest non-NULL value of ``c`` strictly before the row."""
    cols = list(df.columns)

    def local(rows):
        w = _window(order_col)
        before_row = w.rowsBetween(Window.unboundedPreceding, -1)
        return rows.select(
            "*", F.lag(order_col).over(w).alias("_lag_order"),
            *[F.lag(c).over(w).alias(f"_lag_{c}") for c in carry],
            *[F.last(c, ignorenulls=True).over(before_row).alias(f"_lk_{c}") for c in last_known])

    def plain(rows):
        return rows.select(*[F.col(c) for c in cols], F.col("_lag_order").alias(f"prev_{order_col}"),
                           *[F.col(f"_lag_{c}").alias(f"prev_{c}") for c in carry],
                           *[F.col(f"_lk_{c}").alias(f"prev_known_{c}") for c in last_known])

    def chunked(rows):
        last = rows.groupBy(KEY, CHUNK).agg(
            F.max_by(F.struct(*[F.col(c) for c in [order_col, *carry]]), F.col(order_col)).alias("_last"),
            *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order_col))).alias(f"_chunk_lk_{c}")
              for c in last_known])
        earlier = _chunks().rowsBetween(Window.unboundedPreceding, -1)
        carry_in = last.select(
            KEY, CHUNK, F.lag("_last").over(_chunks()).alias("_carry"),
            *[F.last(f"_chunk_lk_{c}", ignorenulls=True).over(earlier).alias(f"_carry_lk_{c}")
              for c in last_known])
        joined = rows.join(carry_in, [KEY, CHUNK], "left")
        first = F.col("_lag_order").isNull()
        out = [F.when(first, F.col("_carry")[order_col]).otherwise(F.col("_lag_order")).alias(f"prev_{order_col}")]
        out += [F.when(first, F.col("_carry")[c]).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}") for c in carry]
        out += [F.coalesce(F.col(f"_lk_{c}"), F.col(f"_carry_lk_{c}")).alias(f"prev_known_{c}")
                for c in last_known]
        return joined.select(*[F.col(c) for c in cols], *out)

    return _scan(df, keys, order_col, chunk, chunk_rows, local, plain, chunked)


def with_running_total(df: DataFrame, keys: list[str], order_col: str, chunk: Column | None,
                       value_col: str, out_col: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Adds ``out_col``: the sum of ``value_col`` over all rows of the key up to and
    including this one, in ``order_col`` order."""
    return _with_running(df, keys, order_col, chunk, value_col, out_col, chunk_rows, F.sum,
                         lambda own, before: own + F.coalesce(before, F.lit(0)))


def with_running_max(df: DataFrame, keys: list[str], order_col: str, chunk: Column | None,
                     value_col: str, out_col: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Adds ``out_col``: the largest ``value_col`` up to and including this row; NULL
    before the first value."""
    return _with_running(df, keys, order_col, chunk, value_col, out_col, chunk_rows, F.max, F.greatest)


def _with_running(df, keys, order_col, chunk, value_col, out_col, chunk_rows, total, combine) -> DataFrame:
    """``total`` aggregates rows, ``combine`` adds the result for all earlier slices."""
    cols = list(df.columns)

    def local(rows):
        upto = _window(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return rows.withColumn("_local", total(value_col).over(upto))

    def plain(rows):
        return rows.select(*[F.col(c) for c in cols], F.col("_local").alias(out_col))

    def chunked(rows):
        totals = rows.groupBy(KEY, CHUNK).agg(total(value_col).alias("_chunk_total"))
        earlier = _chunks().rowsBetween(Window.unboundedPreceding, -1)
        offsets = totals.select(KEY, CHUNK, total("_chunk_total").over(earlier).alias("_offset"))
        joined = rows.join(offsets, [KEY, CHUNK], "left")
        return joined.select(*[F.col(c) for c in cols], combine(F.col("_local"), F.col("_offset")).alias(out_col))

    return _scan(df, keys, order_col, chunk, chunk_rows, local, plain, chunked)


def with_last_known(df: DataFrame, keys: list[str], order_col: str, chunk: Column | None,
                    value_col: str, out_col: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Adds ``out_col``: the latest non-NULL ``value_col`` at or before this row
    within the key (forward fill); NULL before the first known value."""
    cols = list(df.columns)

    def local(rows):
        upto = _window(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return rows.withColumn("_local", F.last(value_col, ignorenulls=True).over(upto))

    def plain(rows):
        return rows.select(*[F.col(c) for c in cols], F.col("_local").alias(out_col))

    def chunked(rows):
        lasts = rows.groupBy(KEY, CHUNK).agg(
            F.max_by(F.col(value_col), F.when(F.col(value_col).isNotNull(), F.col(order_col))).alias("_chunk_last"))
        earlier = _chunks().rowsBetween(Window.unboundedPreceding, -1)
        carry_in = lasts.select(KEY, CHUNK, F.last("_chunk_last", ignorenulls=True).over(earlier).alias("_carry"))
        joined = rows.join(carry_in, [KEY, CHUNK], "left")
        return joined.select(*[F.col(c) for c in cols], F.coalesce(F.col("_local"), F.col("_carry")).alias(out_col))

    return _scan(df, keys, order_col, chunk, chunk_rows, local, plain, chunked)


def islands(df: DataFrame, keys: list[str], order_col: str, chunk: Column | None,
            starts_col: str, out_col: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Numbers runs: ``out_col`` counts the rows with ``starts_col`` true up to and
    including this one, so consecutive rows between two starts share a number."""
    flagged = df.withColumn("_start_n", F.col(starts_col).cast("long"))
    return with_running_total(flagged, keys, order_col, chunk, "_start_n", out_col, chunk_rows).drop("_start_n")


def with_runs(df: DataFrame, keys: list[str], order_col: str, chunk: Column | None, carry: list[str],
              starts, out_col: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Numbers runs in a single scan (previous row and running count together).

    ``starts(cur, prev)`` returns the condition that a row begins a new run, from two
    dicts of columns keyed by ``order_col`` and the ``carry`` names: the row's own
    values and the previous row's (all NULL for a key's first row).  ``out_col``
    counts the run starts up to and including each row, so rows of one run share it.
    Also adds ``prev_<order_col>`` and ``prev_<c>`` like :func:`with_previous`.
    """
    cols = list(df.columns)
    names = [order_col, *carry]

    def local(rows):
        w = _window(order_col)
        upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        lagged = rows.select("*", *[F.lag(c).over(w).alias(f"_lag_{c}") for c in names])
        cur = {c: F.col(c) for c in names}
        inner = F.when(F.col(f"_lag_{order_col}").isNotNull(),
                       starts(cur, {c: F.col(f"_lag_{c}") for c in names}).cast("long")).otherwise(F.lit(0))
        return lagged.withColumn("_inner", inner).withColumn("_cum", F.sum("_inner").over(upto))

    def plain(rows):
        # A key's first row always starts its first run.
        return rows.select(*[F.col(c) for c in cols], *[F.col(f"_lag_{c}").alias(f"prev_{c}") for c in names],
                           (F.col("_cum") + 1).alias(out_col))

    def chunked(rows):
        row = F.struct(*[F.col(c) for c in names])
        summary = rows.groupBy(KEY, CHUNK).agg(
            F.min_by(row, F.col(order_col)).alias("_first"), F.max_by(row, F.col(order_col)).alias("_last"),
            F.sum("_inner").alias("_inner_total"))
        carried = summary.withColumn("_carry", F.lag("_last").over(_chunks()))
        first_start = starts({c: F.col("_first")[c] for c in names},
                             {c: F.col("_carry")[c] for c in names}).cast("long")
        carried = carried.withColumn("_first_start", F.coalesce(first_start, F.lit(1)))
        totals = carried.withColumn("_offset", F.coalesce(
            F.sum(F.col("_inner_total") + F.col("_first_start")).over(
                _chunks().rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        joined = rows.join(totals.select(KEY, CHUNK, "_carry", "_first_start", "_offset"), [KEY, CHUNK], "left")
        first = F.col(f"_lag_{order_col}").isNull()
        prev = [F.when(first, F.col("_carry")[c]).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}") for c in names]
        number = F.col("_offset") + F.col("_first_start") + F.col("_cum")
        return joined.select(*[F.col(c) for c in cols], *prev, number.alias(out_col))

    return _scan(df, keys, order_col, chunk, chunk_rows, local, plain, chunked)


def with_floored_sums(df: DataFrame, keys: list[str], order_col: str, chunk: Column | None, values: list[str],
                      chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Running sums that never fall below 0, as used to detect lasting changes.

    Adds for each value column ``<value>_sum``, ``<value>_before`` (the sum before this
    row) and, where the sum is above 0, ``<value>_since`` (the first row after it was last
    0).  Such a sum is the plain running total less its lowest point so far, which is at
    most 0; both can be put together from slices of a key.
    """
    cols = list(df.columns)

    def local(rows):
        w = _window(order_col)
        upto, before = (w.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1))
        rows = rows.select("*", F.lead(order_col).over(w).alias("_next"), F.row_number().over(w).alias("_n"),
                           *[F.sum(v).over(upto).alias(f"_total_{v}") for v in values])
        # The latest of equally low points is where the sum was 0 last.
        low = {v: F.struct(F.col(f"_total_{v}").alias("total"), -F.col("_n"), F.col("_next").alias("next")) for v in values}
        return rows.select("*", *[F.min(low[v]).over(upto).alias(f"_low_{v}") for v in values],
                           *[F.min(low[v]).over(before).alias(f"_low_before_{v}") for v in values])

    def added(v: str, first: Column, offset: Column, earlier: Column) -> list[Column]:
        """``offset`` is the total before the slice, ``earlier`` the lowest point there."""
        total, low, zero = F.col(f"_total_{v}") + offset, F.col(f"_low_{v}"), F.lit(0)
        before = total - F.col(v) - F.least(zero, earlier["total"], F.col(f"_low_before_{v}")["total"] + offset)
        since = F.when(low["total"] + offset <= F.least(zero, earlier["total"]), low["next"]).when(
            earlier["total"] <= 0, earlier["next"]).otherwise(first)
        summed = total - F.least(zero, earlier["total"], low["total"] + offset)
        return [summed.alias(f"{v}_sum"), before.alias(f"{v}_before"), F.when(summed > 0, since).alias(f"{v}_since")]

    def plain(rows):
        first = F.first(order_col).over(_window(order_col))
        nothing = F.lit(None).cast(f"struct<total: long, next: {df.schema[order_col].dataType.simpleString()}>")
        return rows.select(*cols, *[c for v in values for c in added(v, first, F.lit(0), nothing)])

    def chunked(rows):
        earlier = _chunks().rowsBetween(Window.unboundedPreceding, -1)
        slices_ = rows.groupBy(KEY, CHUNK).agg(F.min(order_col).alias("_first"), *[c for v in values for c in (
            F.sum(v).alias(f"_sum_{v}"), F.min(f"_low_{v}").alias(f"_lowest_{v}"))])
        slices_ = slices_.select("*", F.lead("_first").over(_chunks()).alias("_following"),
                                 F.first("_first").over(_chunks()).alias("_start"),
                                 *[F.coalesce(F.sum(f"_sum_{v}").over(earlier), F.lit(0)).alias(f"_offset_{v}") for v in values])
        point = {v: F.struct((F.col(f"_lowest_{v}")["total"] + F.col(f"_offset_{v}")).alias("total"), -F.col(CHUNK),
                             F.coalesce(F.col(f"_lowest_{v}")["next"], F.col("_following")).alias("next")) for v in values}
        slices_ = slices_.select(KEY, CHUNK, "_start", *[c for v in values for c in (
            F.col(f"_offset_{v}"), F.min(point[v]).over(earlier).alias(f"_earlier_{v}"))])
        joined = rows.join(slices_, [KEY, CHUNK])
        return joined.select(*cols, *[c for v in values for c in added(
            v, F.col("_start"), F.col(f"_offset_{v}"), F.col(f"_earlier_{v}"))])

    return _scan(df, keys, order_col, chunk, chunk_rows, local, plain, chunked)
