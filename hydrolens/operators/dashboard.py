"""Every figure of the overview screen for one set of filters and selections.

The filtered frame feeds eight figures, so it is written once to the shared
folder instead of being recomputed from the sources for each figure; every
figure then reads only its own columns.  The
result is one long table, one row per figure row, with the row as JSON.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolens.operators import distributions, summaries
from hydrolens.operators.filters import Filters, apply_filters
from hydrolens.operators.selection import Selection, cross_filter
from hydrolens.session import saved


def overview_figures(view: DataFrame, filters: Filters | None = None,
                     selection: Selection | None = None) -> DataFrame:
    """``(figura, linha)`` for KPIs, pie, bar, scatter, map, histogram, box plot and outliers."""
    base = apply_filters(view, filters)
    frame = saved(cross_filter(base, selection), "dashboard")
    figures = {
        "kpis": summaries.kpi_report(frame),
        "pizza_ph": summaries.ph_distribution(frame),
        "barras_locais": summaries.site_counts(frame),
        "dispersao": summaries.scatter_series(frame),
        "mapa": summaries.geo_counts(frame),
        "histograma_turbidez": distributions.turbidity_histogram(frame),
        "boxplot_temperaturas": distributions.temperature_box_stats(frame),
        "outliers_temperaturas": distributions.temperature_outliers(frame),
    }
    parts = [df.select(F.lit(name).alias("figura"), F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("linha"))
             for name, df in figures.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
