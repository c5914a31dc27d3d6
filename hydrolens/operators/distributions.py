"""Histograms, exact quartiles, box-plot whiskers and outliers.

Exact quantiles follow the box plot's rule: for n sorted values the
p-quantile sits at the 1-based rank ``h = n*p + 0.5`` clamped to ``[1, n]``,
interpolated linearly between ranks ``floor(h)`` and ``ceil(h)`` (definition
5 of Hyndman and Fan, 1996).

To find the values at given ranks without sorting a whole group in one
task, rows are first reduced to counts per distinct (group, value), which are
written once and serve every later step.  Running sums over those counts,
bucket by bucket, give every value's cumulative count.  The value at rank r is
the one whose cumulative count first reaches r, picked by a conditional
aggregate.
"""

from __future__ import annotations

import decimal
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrolens.operators.ordering import number_bucket, running_sums
from hydrolens.operators.summaries import temperatures_long
from hydrolens.session import saved

QUARTILES = {"q1": 0.25, "mediana": 0.5, "q3": 0.75}


def value_counts(values: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """Count ``_c`` per distinct (group, non-null value), kept for several uses."""
    return saved(values.where(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).agg(
        F.count(F.lit(1)).alias("_c")), "value-counts")


def _rank_position(n, p: float):
    h = F.least(F.greatest(n * F.lit(p) + F.lit(0.5), F.lit(1.0)), n.cast("double"))
    return h, F.floor(h), F.ceil(h)


def counted_quantiles(counts: DataFrame, group_cols: list[str], value_col: str,
                      probs: dict[str, float] | None = None,
                      with_extremes: bool = False) -> DataFrame:
    """Exact quantiles per group by the box-plot rule, from :func:`value_counts`.

    Output: the group columns, ``n`` and one column per entry of ``probs``
    (default q1, mediana, q3), plus ``minimo`` and ``maximo`` on request.
    Groups without a value are absent.
    """
    probs = probs or QUARTILES
    cum = running_sums(counts, value_col, ["_c"], number_bucket(value_col), group_cols)
    sizes = counts.groupBy(*[F.col(g).alias(f"_of_{g}") for g in group_cols]).agg(F.sum("_c").alias("n"))
    withn = cum.join(sizes, reduce(Column.__and__, [F.col(g).eqNullSafe(F.col(f"_of_{g}")) for g in group_cols]))
    aggs, finals = [], []
    v, c, s = F.col(value_col), F.col("_c"), F.col("cum__c")
    for name, p in probs.items():
        h, lo, hi = _rank_position(F.col("n"), p)
        aggs.append(F.max(F.when((s - c < lo) & (lo <= s), v)).alias(f"_{name}_lo"))
        aggs.append(F.max(F.when((s - c < hi) & (hi <= s), v)).alias(f"_{name}_hi"))
        aggs.append(F.first(h - lo).alias(f"_{name}_frac"))
        lo_v, hi_v = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        finals.append((lo_v + F.col(f"_{name}_frac") * (hi_v - lo_v)).alias(name))
    if with_extremes:
        aggs += [F.min(v).alias("minimo"), F.max(v).alias("maximo")]
        finals += [F.col("minimo"), F.col("maximo")]
    stats = withn.groupBy(*group_cols).agg(F.first("n").alias("n"), *aggs)
    return stats.select(*group_cols, F.col("n").cast("long").alias("n"), *finals)


def exact_quantiles(values: DataFrame, group_cols: list[str], value_col: str, **options) -> DataFrame:
    """:func:`counted_quantiles` of rows; nulls are skipped."""
    return counted_quantiles(value_counts(values, group_cols, value_col), group_cols, value_col, **options)


def box_stats(values: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Quartiles and whisker ends per group.

    Whiskers are the most extreme values within 1.5 IQR of the box, never
    inside the box: ``min(q1, smallest value >= q1 - 1.5 iqr)`` and
    ``max(q3, largest value <= q3 + 1.5 iqr)``.
    """
    counts = value_counts(values, [group_col], value_col)
    quart = counted_quantiles(counts, [group_col], value_col)
    spread = F.lit(1.5) * (F.col("q3") - F.col("q1"))
    limits = quart.select(group_col, (F.col("q1") - spread).alias("_lo_lim"), (F.col("q3") + spread).alias("_hi_lim"))
    within = counts.join(limits, group_col)
    v = F.col(value_col)
    ends = within.groupBy(group_col).agg(
        F.min(F.when(v >= F.col("_lo_lim"), v)).alias("_lo_end"),
        F.max(F.when(v <= F.col("_hi_lim"), v)).alias("_hi_end"))
    out = quart.join(ends, group_col)
    return out.select(group_col, "n", "q1", "mediana", "q3",
                      F.least("q1", "_lo_end").alias("bigode_inferior"),
                      F.greatest("q3", "_hi_end").alias("bigode_superior"))


def outliers(values: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Rows whose value lies strictly beyond 1.5 IQR outside the box of its group.

    The limits, one row per group, are written before rows meet them: their
    size is known then, so few groups don't draw all rows into a few tasks.
    """
    quart = exact_quantiles(values, [group_col], value_col)
    spread = F.lit(1.5) * (F.col("q3") - F.col("q1"))
    limits = quart.select(group_col, (F.col("q1") - spread).alias("_lo_lim"), (F.col("q3") + spread).alias("_hi_lim"))
    joined = values.join(saved(limits, "outlier-limits"), group_col)
    v = F.col(value_col)
    return joined.where((v < F.col("_lo_lim")) | (v > F.col("_hi_lim"))).drop("_lo_lim", "_hi_lim")


def temperature_readings(df: DataFrame) -> DataFrame:
    """``(tipo, coleta_id, temperatura)`` for water and air, nulls dropped."""
    return temperatures_long(df).where(F.col("temperatura").isNotNull()).select(
        "tipo", "coleta_id", "temperatura")


def temperature_box_stats(df: DataFrame) -> DataFrame:
    """Box-plot statistics of water and air temperatures (repeats counted)."""
    return box_stats(temperature_readings(df), "tipo", "temperatura")


def temperature_outliers(df: DataFrame) -> DataFrame:
    """Water and air readings drawn as outlier points of the box plot."""
    return outliers(temperature_readings(df), "tipo", "temperatura").select(
        "tipo", "coleta_id", "temperatura")


def measures_long(samples: DataFrame, measures: list[str], group_col: str = "local_categoria") -> DataFrame:
    """``(group, medida, valor)`` for every non-null reading of ``measures``."""
    wide = samples.select(group_col, *[F.col(m).cast("double") for m in measures])
    long = wide.unpivot(group_col, measures, "medida", "valor")
    return long.where(F.col("valor").isNotNull())


def measurement_quartiles(samples: DataFrame, measures: list[str]) -> DataFrame:
    """Exact quartiles, minimum and maximum of each reading per site category."""
    long = measures_long(samples, measures)
    groups = ["local_categoria", "medida"]
    return exact_quantiles(long, groups, "valor", with_extremes=True)


def approx_measurement_quantiles(samples: DataFrame, measures: list[str],
                                 accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per site category and reading, rank error <= 1/accuracy.

    ``percentile_approx`` keeps a bounded quantile sketch per group and
    merges partial sketches, so no group is ever sorted; every returned
    value is one of the inputs.
    """
    long = measures_long(samples, measures)
    q = F.percentile_approx("valor", [0.25, 0.5, 0.75], accuracy)
    stats = long.groupBy("local_categoria", "medida").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return stats.select("local_categoria", "medida", "n",
                        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("mediana"),
                        F.col("_q")[2].alias("q3"))


def _decimal_text(x: float) -> Decimal:
    return Decimal(repr(float(x)))


def round_bin_width(low: float, high: float, nbins: int) -> Decimal:
    """Smallest of 1, 2, 5 or 10 times a power of ten that is at least (high-low)/nbins.

    Computed in decimal from the shortest text of the two doubles; 1 when
    they are equal.
    """
    span = _decimal_text(high) - _decimal_text(low)
    if span <= 0:
        return Decimal(1)
    with decimal.localcontext() as ctx:
        ctx.prec = 50
        raw = span / Decimal(nbins)
        exponent = raw.adjusted()
        for m in (1, 2, 5, 10):
            width = Decimal(m).scaleb(exponent)
            if width >= raw:
                return width.normalize()
    return Decimal(10).scaleb(exponent).normalize()


def histogram(values: DataFrame, value_col: str, nbins: int = 15) -> DataFrame:
    """Equal-width bins with a round width over the values of ``value_col``; null and NaN are no values.

    The smallest and largest values (one row) fix the width on the driver.  A
    value's bin starts at the value less its remainder, in decimal arithmetic,
    so nothing is rounded: a value equal to an edge opens the bin it starts,
    and one just below stays in the bin before.  Counting is a distributed
    aggregation; empty bins between the first and the last are filled from
    a generated index range (about ``nbins`` rows).
    """
    clean = values.where(F.col(value_col).isNotNull() & ~F.isnan(value_col)).select(value_col)
    bounds = clean.agg(F.min(value_col).alias("lo"), F.max(value_col).alias("hi")).collect()[0]
    spark = values.sparkSession
    schema = "bin_inicio double, bin_fim double, contagem bigint"
    if bounds["lo"] is None:
        return spark.createDataFrame([], schema)
    width = round_bin_width(bounds["lo"], bounds["hi"], nbins)
    dec = "decimal(38,18)"
    w = F.lit(str(width)).cast(dec)

    def bin_of(x: Column) -> Column:
        x = x.cast(dec)
        return ((x - F.pmod(x, w)) / w).cast("long")

    counts = clean.groupBy(bin_of(F.col(value_col)).alias("k")).agg(F.count(F.lit(1)).alias("contagem"))
    k_lo, k_hi = spark.range(1).select(bin_of(F.lit(bounds["lo"])), bin_of(F.lit(bounds["hi"]))).first()
    ks = spark.range(k_lo, k_hi + 1).withColumnRenamed("id", "k")
    out = ks.join(counts, "k", "left")
    return out.select(
        (F.col("k").cast(dec) * w).cast("double").alias("bin_inicio"),
        ((F.col("k") + F.lit(1)).cast(dec) * w).cast("double").alias("bin_fim"),
        F.coalesce(F.col("contagem"), F.lit(0)).cast("long").alias("contagem"))


def turbidity_histogram(df: DataFrame, nbins: int = 15) -> DataFrame:
    """Turbidity histogram of the frame (repeats counted)."""
    return histogram(df, "turbidez_ntu", nbins)
