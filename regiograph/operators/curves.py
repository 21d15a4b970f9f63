"""Case curves as one row per county, compared pair by pair.

A county's reports of a table keyed by date and county become two arrays: the days on
which it reported and the cases of each.  They are bounded by the calendar, so a
comparison of two counties moves two rows, not one for each date.

Counties near one airport are linked with the same counties.  They form a block, and
all links between two blocks are compared together: a curve goes once to each block
that its county is linked with, not once to each link.  Spark deals the links and the
curves; the comparison itself runs on Arrow tables in numpy, since aligning two arrays
by day has no equivalent among the built-in functions.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: A curve in memory: rising day numbers and cases, NaN where a report has none.
Curve = tuple[np.ndarray, np.ndarray]
#: Counties of a block, about, at most: a task holds the links of two blocks at a time.
BLOCK = 32


def county_reports(national: DataFrame) -> DataFrame:
    """(fips, days, cases): each county's reports by rising day number since 1970."""
    report = F.struct(F.unix_date("date").alias("day"), "cases")
    curves = national.groupBy("fips").agg(F.array_sort(F.collect_list(report)).alias("reports"))
    return curves.select("fips", F.col("reports.day").alias("days"), F.col("reports.cases").alias("cases"))


def county_curves(national: DataFrame) -> DataFrame:
    """The reports of each county with cases in doubles, NaN where a report has none."""
    return county_reports(national.select("fips", "date", F.coalesce(F.col("cases").cast("double"), F.lit(float("nan"))).alias("cases")))


def county_blocks(links: DataFrame) -> DataFrame:
    """(fips, block): counties with the same partners mostly share a block."""
    ends = links.select(F.explode(F.array(F.struct(F.col("fips_a").alias("fips"), F.col("fips_b").alias("peer")),
                                          F.struct(F.col("fips_b").alias("fips"), F.col("fips_a").alias("peer")))).alias("end"))
    alike = ends.groupBy("end.fips").agg(F.min(F.xxhash64("end.peer")).alias("alike"))
    sizes = alike.groupBy("alike").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts"))
    return alike.join(sizes, "alike").select("fips", F.xxhash64("alike", F.pmod(F.xxhash64("fips"), "parts")).alias("block"))


def between_blocks(links: DataFrame, curves: DataFrame, compare: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table], schema: T.StructType) -> DataFrame:
    """What ``compare`` returns for the links between each two blocks.

    It gets the curves of their counties and, for each link, the rows of fips_a and
    fips_b among them.  Links of a county without a curve are left out."""
    blocks = county_blocks(links)
    a, b = (blocks.select(F.col("fips").alias(f"fips_{s}"), F.col("block").alias(f"block_{s}")) for s in "ab")
    keys = ["block_a", "block_b"]
    placed = links.select("fips_a", "fips_b").join(a, "fips_a").join(b, "fips_b").select(*keys, "fips_a", "fips_b")
    needed = placed.select(F.col("block_a").alias("one"), F.col("block_b").alias("other"), F.explode(F.array("fips_a", "fips_b")).alias("fips")).distinct().join(curves, "fips")
    empty = to_arrow_schema(schema).empty_table()

    def run(pairs: pa.Table, own: pa.Table) -> pa.Table:
        if not own.num_rows:
            return empty
        own = own.combine_chunks()
        rows = pa.table([pc.index_in(pairs[c], own["fips"].chunk(0)) for c in ("fips_a", "fips_b")], names=["a", "b"]).drop_null()
        return compare(own, rows["a"].to_numpy(), rows["b"].to_numpy()) if rows.num_rows else empty

    return placed.groupBy(*keys).cogroup(needed.groupBy("one", "other")).applyInArrow(run, schema)


def _lists(column: pa.ChunkedArray) -> list[np.ndarray]:
    """The arrays of a column without NULL, one for each row."""
    whole = column.chunk(0)
    ends, values = whole.offsets.to_numpy(), whole.values.to_numpy(zero_copy_only=False)
    return [values[i:j] for i, j in zip(ends, ends[1:])]


def compare_curves(links: DataFrame, curves: DataFrame, compare: Callable[[Curve, Curve], tuple | None], result: str) -> DataFrame:
    """(fips_a, fips_b, *result): what ``compare`` returns for the curves of each link.

    Links for which it returns None are left out, and so are those of a county
    without a report.  If ``curves`` has a column ``population``, cases are compared as
    percentages of it; whole numbers pack better, so they are divided here."""
    schema = T._parse_datatype_string(f"fips_a STRING, fips_b STRING, {result}")
    kinds = to_arrow_schema(schema)

    def run(own: pa.Table, a: np.ndarray, b: np.ndarray) -> pa.Table:
        curve = [(unsqueeze(d, "i4"), unsqueeze(c, "f8")) for d, c in zip(own["days"].to_pylist(), own["cases"].to_pylist())]
        if "population" in own.column_names:
            curve = [(days, 100.0 * cases / p) for (days, cases), p in zip(curve, own["population"].to_pylist())]
        found = [(i, j, *out) for i, j in zip(a, b) if (out := compare(curve[i], curve[j])) is not None]
        if not found:
            return kinds.empty_table()
        i, j, *columns = zip(*found, strict=True)
        names = [own["fips"].take(pa.array(rows)) for rows in (i, j)]
        return pa.table([*names, *(pa.array(c, k) for c, k in zip(columns, kinds.types[2:], strict=True))], schema=kinds)

    return between_blocks(links, packed_curves(curves), run, schema)


def squeeze(values: np.ndarray) -> bytes:
    """A compressed form of numbers that change slowly, NaN included: the differences
    of their bit patterns, byte by byte, are mostly zeros."""
    bits = values.view(f"i{values.itemsize}")
    steps = np.diff(bits, prepend=bits.dtype.type(0))
    return zlib.compress(steps.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 6)


def unsqueeze(packed: bytes, kind: str) -> np.ndarray:
    """The numbers of this numpy type that ``squeeze`` packed."""
    size = np.dtype(kind).itemsize
    steps = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(size, -1).T.copy().view(f"i{size}").ravel()
    return np.cumsum(steps, dtype=steps.dtype).view(kind)


def packed_curves(curves: DataFrame) -> DataFrame:
    """The curves with ``days`` and ``cases`` squeezed, a small part of their size: each
    is packed once, but goes to many blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = pa.table(batch)
            for name in ("days", "cases"):
                packed = pa.array([squeeze(v) for v in _lists(own[name])], pa.binary())
                own = own.set_column(own.schema.get_field_index(name), name, packed)
            yield from own.to_batches()

    kinds = [T.StructField(f.name, T.BinaryType() if f.name in ("days", "cases") else f.dataType) for f in curves.schema]
    return curves.mapInArrow(run, T.StructType(kinds))


def _by_day(own: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The days on which any of the counties reported, and for each county and day the
    place of its report among all of theirs, or -1."""
    days = _lists(own["days"])
    every, at = np.unique(np.concatenate(days), return_inverse=True)
    places = np.full((len(days), len(every)), -1)
    places[np.repeat(np.arange(len(days)), [len(d) for d in days]), at] = np.arange(len(at))
    return every, places


def shared_reports(links: DataFrame, national: DataFrame) -> DataFrame:
    """(fips_a, fips_b, date, cases_a, cases_b) on every day on which both counties of a link report."""
    kind = national.schema["cases"].dataType.simpleString()
    schema = T._parse_datatype_string(f"fips_a STRING, fips_b STRING, date DATE, cases_a {kind}, cases_b {kind}")
    kinds = to_arrow_schema(schema)

    def run(own: pa.Table, a: np.ndarray, b: np.ndarray) -> pa.Table:
        days, places = _by_day(own)
        link, day = np.nonzero((places[a] >= 0) & (places[b] >= 0))
        cases = own["cases"].chunk(0).flatten()
        return pa.table([*(own["fips"].take(pa.array(side[link])) for side in (a, b)), pa.array(days[day].astype(np.int32)).cast(pa.date32()),
                         *(cases.take(pa.array(places[side[link], day])) for side in (a, b))], schema=kinds)

    return between_blocks(links, county_reports(national), run, schema)


def daily_gaps(links: DataFrame, values: DataFrame) -> DataFrame:
    """(date, links, gap): on each date, the links with a value at both ends, and the
    root of the mean squared difference between the two.

    ``values`` has the columns fips, date and cases, without NULL."""
    schema = T._parse_datatype_string("date DATE, links BIGINT, squares DOUBLE")
    kinds = to_arrow_schema(schema)

    def run(own: pa.Table, a: np.ndarray, b: np.ndarray) -> pa.Table:
        days, places = _by_day(own)
        cases = np.where(places >= 0, np.concatenate(_lists(own["cases"]))[places], np.nan)
        squares = (cases[a] - cases[b]) ** 2
        both = ((places[a] >= 0) & (places[b] >= 0)).sum(0)
        some = both > 0
        return pa.table([pa.array(days[some].astype(np.int32)).cast(pa.date32()), pa.array(both[some]), pa.array(np.nansum(squares, 0)[some])], schema=kinds)

    found = between_blocks(links, county_curves(values), run, schema)
    return found.groupBy("date").agg(F.sum("links").alias("links"), F.sqrt(F.sum("squares") / F.sum("links")).alias("gap"))


def gap(a: Curve, b: Curve) -> tuple[int, float | None] | None:
    """Over the days on which both report: how many have both values, and the root
    of their mean squared difference."""
    _, at_a, at_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    if not len(at_a):
        return None
    squares = (a[1][at_a] - b[1][at_b]) ** 2
    both = squares[~np.isnan(squares)]
    return len(both), float(np.sqrt(both.mean())) if len(both) else None


def new_cases(curve: Curve) -> tuple[int, np.ndarray]:
    """First day, and for every day from then on the cases beyond those of the day
    before; NaN where either is missing."""
    days, cases = curve
    whole = np.full(int(days[-1] - days[0]) + 1, np.nan)
    whole[days - days[0]] = cases
    return int(days[0]), np.diff(whole, prepend=np.nan)


def best_lag(a: Curve, b: Curve, max_lag: int, min_days: int) -> tuple[int, int, float] | None:
    """The lag at which new cases of ``b`` follow those of ``a`` most closely, its
    number of days and correlation.

    A lag counts with at least ``min_days`` days and if neither side is constant.
    Among correlations within 1e-9 of the highest, the lag nearest to 0 wins, then the
    negative one."""
    (start_a, x), (start_b, y) = new_cases(a), new_cases(b)
    # b's values from max_lag days before a's first day to max_lag days after its last.
    around = np.full(len(x) + 2 * max_lag, np.nan)
    shift = start_b - (start_a - max_lag)
    low, high = max(shift, 0), min(shift + len(y), len(around))
    if low >= high:
        return None
    around[low:high] = y[low - shift:high - shift]
    there_x, there_y = ~np.isnan(x), ~np.isnan(around)
    if not there_x.any() or not there_y.any():
        return None
    # Shifted by whole numbers near the mean, sums of squares stay exact.
    x = np.where(there_x, x - np.rint(x[there_x].mean()), 0)
    around = np.where(there_y, around - np.rint(around[there_y].mean()), 0)

    def sums(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For every lag from -max_lag on, the sum of products."""
        return np.correlate(right.astype(float), left.astype(float), "valid").astype(np.longdouble)

    n, sx, sy = sums(there_x, there_y), sums(x, there_y), sums(there_x, around)
    spread_x, spread_y = n * sums(x * x, there_y) - sx * sx, n * sums(there_x, around * around) - sy * sy
    defined = np.flatnonzero((n >= max(min_days, 2)) & (spread_x > 0) & (spread_y > 0))
    if not len(defined):
        return None
    r = ((n * sums(x, around) - sx * sy)[defined] / np.sqrt(spread_x[defined]) / np.sqrt(spread_y[defined])).astype(float)
    lags = defined - max_lag
    at = min(np.flatnonzero(r >= r.max() - 1e-9), key=lambda i: (abs(lags[i]), lags[i]))
    return int(lags[at]), int(n[defined[at]]), float(np.clip(r[at], -1, 1))
