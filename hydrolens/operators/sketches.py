"""Quartiles of any period from stored daily summaries.

A summary is a quantile sketch of one day's readings in one site category.
Sketches merge, so a period of any length is answered from as many rows as it
has days, categories and readings, whatever the number of samples.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolens import schemas
from hydrolens.operators.view import categorized_sites

#: Size of a sketch.  At this size the rank of a returned value is off by about 0.3 % of all values (99 % of the time).
ACCURACY = 1600


def daily_sketches(coletas: DataFrame, locais: DataFrame) -> DataFrame:
    """Summaries per data, local_categoria and medida: n (non-null values) and esboco (the sketch).

    Every sample with a time and a known site counts once; sites may have any
    number of samples, because each task summarizes its own rows first.
    """
    sites = categorized_sites(locais).select("local_id", "local_categoria")
    days = (coletas.where("data_hora IS NOT NULL").select("local_id", F.to_date("data_hora").alias("data"), *schemas.MEASURES)
            .join(sites, "local_id").groupBy("data", "local_categoria")
            .agg(*[F.struct(F.lit(m).alias("medida"), F.count(m).alias("n"), F.kll_sketch_agg_double(m, F.lit(ACCURACY))
                            .alias("esboco")).alias(m) for m in schemas.MEASURES]))
    return days.select("data", "local_categoria", F.inline(F.array(*schemas.MEASURES))).where("n > 0")


def _quartiles(sketches: DataFrame, *keys: str) -> DataFrame:
    merged = sketches.groupBy(*keys).agg(F.sum("n").alias("n"), F.kll_merge_agg_double("esboco", F.lit(ACCURACY)).alias("_all"))
    return merged.select(*keys, "n", *[F.kll_sketch_get_quantile_double("_all", F.lit(p)).alias(name)
                                       for name, p in (("q1", 0.25), ("mediana", 0.5), ("q3", 0.75))])


def period_quartiles(sketches: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Quartiles per local_categoria and medida of the days from ``start`` to ``end``, both inclusive."""
    return _quartiles(sketches.where(F.col("data").between(F.lit(start), F.lit(end))), "local_categoria", "medida")


def trailing_quartiles(sketches: DataFrame, months: int = 12) -> DataFrame:
    """Quartiles of the ``months`` calendar months that end with each month (mes, its first day).

    Months run from the first to the last day with a sample.  A combination
    without values in its window has no row.  Days are merged into months
    first, then each month joins the windows it belongs to.
    """
    monthly = sketches.groupBy(F.trunc("data", "month").alias("_month"), "local_categoria", "medida").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("esboco", F.lit(ACCURACY)).alias("esboco"))
    last = sketches.agg(F.trunc(F.max("data"), "month")).first()[0]
    ends = F.sequence("_month", F.least(F.add_months("_month", months - 1), F.lit(last)), F.expr("INTERVAL 1 MONTH"))
    return _quartiles(monthly.withColumn("mes", F.explode(ends)), "mes", "local_categoria", "medida")
