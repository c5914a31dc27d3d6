"""Daily totals from which the overview's headline figures follow for any filter.

Counts and sums add up, means don't, so the cube stores the former.  It has a
row per day, site category and stored pH class, whatever the number of samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolens.operators.filters import Filters, filter_ph_classes, filter_site
from hydrolens.operators.view import categorized_sites

#: Readings of the overview and what their totals are called.
READINGS = {"ph": "ph", "temp_agua_c": "temp_agua", "temp_ar_c": "temp_ar", "umidade_ar_perc": "umidade"}
#: What the overview calls the means.
MEANS = {"ph": "ph_medio", "temp_agua": "temp_agua_media", "temp_ar": "temp_ar_media", "umidade": "umidade_media"}


def overview_cube(coletas: DataFrame, locais: DataFrame, fotos: DataFrame) -> DataFrame:
    """Totals of the enriched view per data, local_categoria and carac_ph (exact spelling, null included).

    A sample with n photo rows counts n times, as in the view.  Photos are
    counted per sample first, so the view's repeated rows are never made.
    Samples without a time or a known site are left out.
    """
    sites = categorized_sites(locais).select("local_id", "local_categoria")
    rows = fotos.groupBy("coleta_id").agg(F.count(F.lit(1)).alias("_rows"))
    timed = coletas.where("data_hora IS NOT NULL").select("coleta_id", "local_id", "data_hora", "carac_ph", *READINGS)
    weighted = (timed.join(sites, "local_id").join(rows, "coleta_id", "left")
                .withColumn("_rows", F.coalesce("_rows", F.lit(1))))
    totals = [total for column, name in READINGS.items() for total in (
        F.coalesce(F.sum(F.when(F.col(column).isNotNull(), F.col("_rows"))), F.lit(0)).alias(f"{name}_n"),
        F.sum(F.col(column) * F.col("_rows")).alias(f"{name}_soma"))]
    return weighted.groupBy(F.to_date("data_hora").alias("data"), "local_categoria", "carac_ph").agg(
        F.sum("_rows").alias("linhas"), *totals)


def summary_from_cube(cube: DataFrame, filters: Filters | None = None) -> DataFrame:
    """The overview's row count and means for any site, classes and period, from the cube alone.

    Without matching rows the count is 0 and the means are null.
    """
    filters = filters or Filters()
    rows = filter_ph_classes(filter_site(cube, filters.site), filters.classes)
    if filters.start is not None:
        rows = rows.where(F.col("data") >= F.lit(filters.start))
    if filters.end is not None:
        rows = rows.where(F.col("data") <= F.lit(filters.end))
    return rows.agg(F.coalesce(F.sum("linhas"), F.lit(0)).alias("total"), *[
        F.try_divide(F.sum(f"{name}_soma"), F.sum(f"{name}_n")).alias(mean) for name, mean in MEANS.items()])
