"""Headline figures and chart tables of the overview screen.

All are aggregations whose partial step runs map-side before the shuffle,
so a hot category or site costs one combined row per task, not a hot task.
Ranks over grouped rows use the bucketed numbering of
:mod:`hydrolens.operators.ordering`; shares divide by a total taken over the
grouped rows (one per class or category), never over the data rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrolens.functions.formatting import fixed, with_unit
from hydrolens.operators.filters import Filters, apply_filters
from hydrolens.operators.ordering import with_position
from hydrolens.session import saved

#: Map groups: a point, its description and its category.
GEO_KEYS = ["latitude", "longitude", "descricao_local", "local_categoria"]

#: Mean readings of the overview, as (column, output name).
MEAN_READINGS = [("ph", "ph_medio"), ("temp_agua_c", "temp_agua_media"),
                 ("temp_ar_c", "temp_ar_media"), ("umidade_ar_perc", "umidade_media")]


def with_share(df: DataFrame, count_col: str, name: str = "percentual",
               by: list[str] | None = None) -> DataFrame:
    """Add ``100 * count / total``, the total taken over ``by`` groups (or all rows).

    ``df`` is an already grouped table (one row per class or category).  The
    total of all rows is a single aggregated value.
    """
    total = F.sum(count_col).over(Window.partitionBy(*by)) if by else df.agg(F.sum(count_col)).scalar()
    return df.withColumn(name, F.lit(100.0) * F.col(count_col) / total)


def sample_count(df: DataFrame) -> DataFrame:
    """``total``: rows of the frame (a sample with n photo rows counts n times)."""
    return df.agg(F.count(F.lit(1)).alias("total"))


def measurement_means(df: DataFrame) -> DataFrame:
    """Means of pH, water and air temperature and humidity; null when no value."""
    return df.agg(*[F.avg(c).alias(name) for c, name in MEAN_READINGS])


def frequency_table(df: DataFrame, column: str, count_name: str) -> DataFrame:
    """Row count per non-null value of ``column`` with ``posicao`` by count, then value."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias(count_name))
    return with_position(saved(counts, "frequencies"), [F.col(count_name).desc(), F.col(column).asc()],
                         [-F.col(count_name), F.substring(column, 1, 2)])


def ph_distribution(df: DataFrame) -> DataFrame:
    """Pie chart: count, share and rank per stored pH class (nulls left out)."""
    table = with_share(frequency_table(df, "carac_ph", "quantidade"), "quantidade")
    return table.select("carac_ph", "quantidade", "percentual", "posicao")


def site_counts(df: DataFrame) -> DataFrame:
    """Bar chart: ``Local``, ``Quantidade`` and rank per site category."""
    table = frequency_table(df, "local_categoria", "Quantidade")
    return table.select(F.col("local_categoria").alias("Local"), "Quantidade", "posicao")


def geo_groups(df: DataFrame) -> DataFrame:
    """Row count per map group; rows with a null key are left out."""
    cond = None
    for k in GEO_KEYS:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    return df.where(cond).groupBy(*GEO_KEYS).agg(F.count(F.lit(1)).alias("quantidade"))


def geo_bucket():
    """Bucket of a map group in key order: a band of latitude about 11 metres high."""
    return F.floor(F.col("latitude") * F.lit(10_000))


def geo_counts(df: DataFrame) -> DataFrame:
    """Map table: row count per group plus ``posicao`` in ascending key order."""
    return with_position(saved(geo_groups(df), "map-groups"), [F.col(k).asc() for k in GEO_KEYS], [geo_bucket()])


def date_bounds(df: DataFrame) -> DataFrame:
    """First and last collection dates; both null when no row has a time."""
    return df.agg(F.to_date(F.min("data_hora")).alias("data_minima"),
                  F.to_date(F.max("data_hora")).alias("data_maxima"))


def distinct_options(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values of ``column`` with ``posicao`` in code-point order."""
    values = df.where(F.col(column).isNotNull()).select(column).distinct()
    return with_position(values, [F.col(column).asc()], [F.substring(column, 1, 2)])


def site_options(df: DataFrame) -> DataFrame:
    """Site-category filter options, sorted."""
    return distinct_options(df, "local_categoria")


def ph_class_options(df: DataFrame) -> DataFrame:
    """Stored pH-class filter options in code-point order (``Ácido`` after ``Neutro``)."""
    return distinct_options(df, "carac_ph")


def scatter_series(df: DataFrame) -> DataFrame:
    """One point per row: air temperature against humidity, coloured by class."""
    return df.select("coleta_id", "temp_ar_c", "umidade_ar_perc", "carac_ph", "ph",
                     "descricao_local")


def temperatures_long(df: DataFrame) -> DataFrame:
    """Water and air temperatures stacked as ``(coleta_id, tipo, temperatura)``.

    Exactly two output rows per input row; null temperatures are kept.
    """
    wide = df.select("coleta_id", F.col("temp_agua_c").alias("Água"),
                     F.col("temp_ar_c").alias("Ar"))
    return wide.unpivot("coleta_id", ["Água", "Ar"], "tipo", "temperatura")


def kpi_report(df: DataFrame) -> DataFrame:
    """The five headline figures as display text; ``-`` for a mean over no values."""
    stats = df.agg(F.count(F.lit(1)).alias("n"),
                   *[F.avg(c).alias(name) for c, name in MEAN_READINGS])
    dash = F.lit("-")
    return stats.select(
        F.col("n").cast("string").alias("total"),
        F.coalesce(fixed(F.col("ph_medio"), 2), dash).alias("ph"),
        F.coalesce(with_unit(fixed(F.col("temp_agua_media"), 1), "°C"), dash).alias("agua"),
        F.coalesce(with_unit(fixed(F.col("temp_ar_media"), 1), "°C"), dash).alias("ar"),
        F.coalesce(with_unit(fixed(F.col("umidade_media"), 1), "%"), dash).alias("umidade"))


def overview_summary(view: DataFrame, filters: Filters | None = None) -> DataFrame:
    """Row count and mean readings of the enriched view after the sidebar filters."""
    base = apply_filters(view, filters)
    return base.agg(F.count(F.lit(1)).alias("total"),
                    *[F.avg(c).alias(name) for c, name in MEAN_READINGS])
