"""Distributions: equal-width histograms, summary statistics and quantiles.

Histograms are computed on the cluster over every row (never on a sample
pulled to the driver): one aggregate finds each column's range, a second
counts values per bin with partial aggregation.  Approximate quantiles use
Spark's mergeable quantile sketch.  Exact quantiles narrow an interval around
the wanted rank with bucketed counts, so no task ever holds a whole column.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HISTOGRAM_BINS = 50
SUMMARY_PROBS = (0.25, 0.5, 0.75)
# Sketch accuracy: rank error at most count / accuracy.
QUANTILE_ACCURACY = 10_000


def long_values(df: DataFrame, cols: list[str], name: str = "column_name") -> DataFrame:
    """Unpivot ``cols`` to ``(name, v)`` rows with ``v`` as double."""
    structs = [F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias("v")) for c in cols]
    return df.select(F.inline(F.array(*structs)))


def bin_index(v: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Bin 0..bins-1 of ``v`` in [lo, hi]; closed left, the last bin closed both sides.

    The estimate from the scaled offset is corrected against the exact bin
    edges ``lo + i * w``, so a value on an edge lands in the bin it opens.
    """
    w = (hi - lo) / F.lit(float(bins))
    est = F.least(F.lit(bins - 1), F.floor((v - lo) / (hi - lo) * F.lit(float(bins))).cast("int"))
    est = F.greatest(F.lit(0), est)
    down = F.when(v < lo + est * w, est - 1).otherwise(est)
    return F.when(
        (down < F.lit(bins - 1)) & (v >= lo + (down + 1) * w), down + 1
    ).otherwise(down)


def histogram_of_values(values: DataFrame, bins: int = HISTOGRAM_BINS, key: str | None = "column_name") -> DataFrame:
    """Equal-width histogram of ``v`` per ``key`` (or of all rows when ``key`` is None).

    Null and NaN values are skipped.  The range is [min, max], widened by 0.5
    each way when constant.  Every bin is emitted, empty ones with ``n = 0``.
    Two passes: one aggregate finds each series' range (one small row per
    series comes back), then one partial aggregate counts values per bin.
    """
    if key is None:
        # A single series: give it a constant key so every step is keyed.
        out = histogram_of_values(values.withColumn("series", F.lit(0)), bins, "series")
        return out.drop("series")
    spark = values.sparkSession
    usable = values.filter(F.col("v").isNotNull() & ~F.isnan("v"))
    ranges = {}
    for r in usable.groupBy(key).agg(F.min("v").alias("lo"), F.max("v").alias("hi")).collect():
        lo, hi = r["lo"], r["hi"]
        ranges[r[key]] = (lo - 0.5, hi + 0.5) if lo == hi else (lo, hi)
    key_type = values.schema[key].dataType.simpleString()
    edges = spark.createDataFrame(
        [(k, lo, hi) for k, (lo, hi) in ranges.items()], f"{key} {key_type}, lo double, hi double"
    )
    if not ranges:
        return edges.select(
            key, F.lit(0).alias("bin"), F.lit(0.0).alias("bin_lo"), F.lit(0.0).alias("bin_hi"),
            F.lit(0).cast("long").alias("n"),
        ).limit(0)
    lo_of, hi_of = None, None
    for k, (lo, hi) in ranges.items():
        mine = F.col(key) == F.lit(k)
        lo_of = F.when(mine, F.lit(lo)) if lo_of is None else lo_of.when(mine, F.lit(lo))
        hi_of = F.when(mine, F.lit(hi)) if hi_of is None else hi_of.when(mine, F.lit(hi))
    with_range = usable.withColumns({"lo": lo_of, "hi": hi_of})
    bin_of = bin_index(F.col("v"), F.col("lo"), F.col("hi"), bins)
    counts = with_range.groupBy(key, bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    all_bins = edges.select(key, "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    return (
        all_bins.join(counts, [key, "bin"], "left")
        .select(
            key,
            F.col("bin").cast("int").alias("bin"),
            (F.col("lo") + F.col("bin") * w).alias("bin_lo"),
            (F.col("lo") + (F.col("bin") + 1) * w).alias("bin_hi"),
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        )
        .orderBy(key, "bin")
    )


def histogram(df: DataFrame, cols: list[str], bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Per-column equal-width histograms: ``(column_name, bin, bin_lo, bin_hi, n)``."""
    return histogram_of_values(long_values(df, cols), bins)


def _qname(p: float) -> str:
    return f"q{int(round(p * 100))}"


# Sketch percentiles asked for in the same pass as the moments: every
# 1/GRID of the non-NaN values, so any wanted rank is within half a step.
GRID = 200
GRID_POINTS = [i / GRID for i in range(GRID + 1)]


def _moments(df: DataFrame, cols: list[str]) -> dict[str, dict]:
    """One aggregate per column: count, NaN count, mean, sample deviation, min,
    max, and a quantile sketch of the non-NaN values read at a fine grid."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.percentile_approx(F.when(~F.isnan(x), x), GRID_POINTS, QUANTILE_ACCURACY).alias(f"grid_{i}"),
            F.count(x).alias(f"count_{i}"),
            F.count_if(F.isnan(x)).alias(f"nan_{i}"),
            F.avg(x).alias(f"mean_{i}"),
            F.stddev_samp(x).alias(f"sd_{i}"),
            F.min(x).alias(f"min_{i}"),
            F.max(x).alias(f"max_{i}"),
            F.max(F.when(~F.isnan(x), x)).alias(f"fmax_{i}"),
        ]
    row = df.agg(*aggs).first()
    return {
        c: {k: row[f"{k}_{i}"] for k in ("count", "nan", "mean", "sd", "min", "max", "fmax", "grid")}
        | {"fmin": row[f"min_{i}"]}
        for i, c in enumerate(cols)
    }


def _summary_frame(df: DataFrame, cols: list[str], moments, quantiles, probs) -> DataFrame:
    qnames = [_qname(p) for p in probs]
    rows = []
    for c in cols:
        m = moments[c]
        rows.append(
            (c, int(m["count"]), m["mean"], m["sd"], m["min"], *[quantiles[(c, p)] for p in probs], m["max"])
        )
    schema = (
        "column_name string, count bigint, mean double, stddev double, min double, "
        + ", ".join(f"{n} double" for n in qnames)
        + ", max double"
    )
    return df.sparkSession.createDataFrame(rows, schema)


def _grid_position(p: float, m: dict) -> float | None:
    """Position of rank ``p * count`` on the non-NaN grid, or None if it is a NaN rank."""
    n, finite_n = m["count"], m["count"] - m["nan"]
    if _rank(p, n) > finite_n:
        return None
    return min(1.0, p * n / finite_n) * GRID


def approx_quantiles(df: DataFrame, cols: list[str], probs, moments) -> dict:
    """Approximate discrete quantiles (NaN above every number) from the moments pass.

    The sketch covers the non-NaN values; a wanted rank among the NaNs
    yields NaN, others are rescaled to the non-NaN count and read at the
    nearest grid point (rank error at most half a grid step plus the
    sketch's ``count / accuracy``).
    """
    result: dict = {}
    for c in cols:
        m = moments[c]
        for p in probs:
            if m["count"] == 0:
                result[(c, p)] = None
                continue
            pos = _grid_position(p, m)
            result[(c, p)] = float("nan") if pos is None else m["grid"][int(round(pos))]
    return result


def summary_stats(df: DataFrame, cols: list[str], probs=SUMMARY_PROBS) -> DataFrame:
    """Count, mean, sample deviation, min, approximate quartiles and max per column.

    One aggregate over the rows computes every statistic, the quartiles
    read from a quantile sketch; only its one-row result reaches the driver.  NaN sorts above
    every number, so a column holding NaN has NaN mean, deviation and max;
    nulls are skipped.  Returns one row per column.
    """
    moments = _moments(df, cols)
    return _summary_frame(df, cols, moments, approx_quantiles(df, cols, probs, moments), probs)


def _rank(p: float, n: int) -> int:
    """1-based rank of the smallest value with at least ``p * n`` values at or below it."""
    return max(1, math.ceil(p * n))


def exact_quantiles(
    df: DataFrame,
    cols: list[str],
    probs=SUMMARY_PROBS,
    buckets: int = 4096,
    max_rounds: int = 200,
    moments: dict | None = None,
) -> dict[tuple[str, float], float | None]:
    """Exact discrete quantiles of several columns, computed on the cluster.

    For each (column, p) the answer is the smallest value v with at least
    ``p * count`` non-null values <= v (NaN above every number).  A quantile
    sketch first brackets each wanted rank between two values.  Each round
    then scans once, counting per open interval the values below it and the
    values inside it in ``buckets`` equal-width buckets (with per-bucket min
    and max); the bucket holding the wanted rank becomes the next interval,
    or the side of the interval holding it when the sketch missed.  Only
    bucket counts (a few thousand rows) reach the driver, never the values,
    and the answer is exact whatever the sketch's error.
    """
    moments = _moments(df, cols) if moments is None else moments
    result: dict[tuple[str, float], float | None] = {}
    # Open searches: (column, p) -> [rank, lo, hi]
    open_: dict[tuple[str, float], list] = {}
    seeds = []
    for c in cols:
        m = moments[c]
        n, finite_n = m["count"], m["count"] - m["nan"]
        for p in probs:
            if n == 0:
                result[(c, p)] = None
                continue
            r = _rank(p, n)
            if r > finite_n:
                result[(c, p)] = float("nan")
                continue
            lo, hi = _finite_range(df, c, m)
            if lo == hi:
                result[(c, p)] = lo
                continue
            open_[(c, p)] = [r, lo, hi]
            seeds.append((c, p, r / finite_n))
    for c, p, _q in seeds:
        # Bracket the wanted rank between the grid points one step either side.
        pos = _grid_position(p, moments[c])
        grid = moments[c]["grid"]
        lo_i, hi_i = max(0, math.floor(pos) - 1), min(GRID, math.ceil(pos) + 1)
        open_[(c, p)][1:] = [grid[lo_i], grid[hi_i]]
    vals = long_values(df, cols, "k").filter(F.col("v").isNotNull() & ~F.isnan("v"))
    v = F.col("v")
    for _ in range(max_rounds):
        if not open_:
            break
        # Per column, the open intervals merged into disjoint sorted ones.  A
        # value falls in exactly one segment: the gap before interval i
        # (segment 2i), interval i (2i + 1), or the gap after the last.
        merged: dict[str, list[list[float]]] = {}
        for (c, _p), (_r, lo, hi) in open_.items():
            merged.setdefault(c, []).append([lo, hi])
        for c, ivs in merged.items():
            ivs.sort()
            out = [ivs[0]]
            for lo, hi in ivs[1:]:
                if lo <= out[-1][1]:
                    out[-1][1] = max(out[-1][1], hi)
                else:
                    out.append([lo, hi])
            merged[c] = out
        # Built as SQL text: one expression per round instead of thousands
        # of small expression objects.
        seg_sql, bucket_sql = ["CASE"], ["CASE"]
        for c, ivs in merged.items():
            c_seg, c_bucket = ["CASE"], ["CASE"]
            for i, (lo, hi) in enumerate(ivs):
                lo_s, hi_s = _sql_double(lo), _sql_double(hi)
                c_seg.append(f"WHEN v < {lo_s} THEN {2 * i} WHEN v <= {hi_s} THEN {2 * i + 1}")
                if hi > lo:
                    c_bucket.append(
                        f"WHEN v >= {lo_s} AND v <= {hi_s} THEN least({buckets - 1}, "
                        f"CAST(floor((v / 2 - {lo_s} / 2) / ({hi_s} / 2 - {lo_s} / 2) * {buckets}) AS INT))"
                    )
            c_seg.append(f"ELSE {2 * len(ivs)} END")
            c_bucket = c_bucket + ["ELSE 0 END"] if len(c_bucket) > 1 else ["0"]
            key = "'" + c.replace("'", "''") + "'"
            seg_sql.append(f"WHEN k = {key} THEN {' '.join(c_seg)}")
            bucket_sql.append(f"WHEN k = {key} THEN {' '.join(c_bucket)}")
        seg = F.expr(" ".join(seg_sql) + " END")
        bucket = F.expr(" ".join(bucket_sql) + " END")
        counts = (
            vals.filter(F.col("k").isin(*merged))
            .groupBy("k", seg.cast("int").alias("seg"), bucket.cast("int").alias("b"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("mn"), F.max("v").alias("mx"))
            .collect()
        )
        cells: dict[str, list] = {}
        for row in counts:
            cells.setdefault(row["k"], []).append(row)
        for key, (r, _lo, _hi) in list(open_.items()):
            cum = 0
            for row in sorted(cells.get(key[0], []), key=lambda x: (x["seg"], x["b"])):
                if cum + row["n"] >= r:
                    if row["mn"] == row["mx"]:
                        result[key] = row["mn"]
                        del open_[key]
                    else:
                        open_[key] = [r, row["mn"], row["mx"]]
                    break
                cum += row["n"]
            else:
                raise RuntimeError("rank beyond the counted values")
    if open_:
        raise RuntimeError("exact quantile search did not converge")
    return result


def _sql_double(x: float) -> str:
    """A double literal in Spark SQL that reads back as exactly ``x``."""
    return f"CAST('{x!r}' AS DOUBLE)"


def _finite_range(df: DataFrame, c: str, m: dict) -> tuple[float, float]:
    """Least and greatest non-NaN value of a column, from its moments."""
    return m["fmin"], m["fmax"]


def summary_stats_exact(df: DataFrame, cols: list[str], probs=SUMMARY_PROBS) -> DataFrame:
    """As :func:`summary_stats`, with exact (non-interpolated) quartiles."""
    moments = _moments(df, cols)
    return _summary_frame(df, cols, moments, exact_quantiles(df, cols, probs, moments=moments), probs)


def group_percentiles(df: DataFrame, key: str, col: str, probs=(0.5, 0.9)) -> DataFrame:
    """Exact row count and approximate percentiles of ``col`` per ``key``."""
    x = F.col(col).cast("double")
    q = F.percentile_approx(F.when(~F.isnan(x), x), list(probs), QUANTILE_ACCURACY)
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("trip_count"), q.alias("q"))
        .select(
            key,
            "trip_count",
            *[F.col("q")[i].alias(f"fare_p{int(round(p * 100))}") for i, p in enumerate(probs)],
        )
        .orderBy(key)
    )
