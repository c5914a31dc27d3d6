"""Per-category, per-site and per-day summaries of samples.

All are hash aggregations with map-side partial aggregation, so a site
receiving a third of all samples is combined within each task before the
shuffle.  Per-site results are aggregated on ``coletas`` alone and joined to
``locais`` afterwards, so the join sees one row per site.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrolens.functions import classify
from hydrolens.functions.categories import site_category
from hydrolens.functions.links import photo_file_id
from hydrolens.operators.summaries import with_share

_MEANS = [("ph", "ph_medio"), ("temp_agua_c", "temp_agua_media"), ("temp_ar_c", "temp_ar_media"),
          ("umidade_ar_perc", "umidade_media"), ("turbidez_ntu", "turbidez_media")]


def category_measurement_summary(samples: DataFrame) -> DataFrame:
    """Per category: samples and mean pH, temperatures, humidity and turbidity."""
    return samples.groupBy("local_categoria").agg(
        F.count(F.lit(1)).alias("amostras"), *[F.avg(c).alias(n) for c, n in _MEANS])


def monthly_category_summary(samples: DataFrame) -> DataFrame:
    """Per calendar month of collection and category: samples, mean pH and water temperature."""
    timed = samples.where(F.col("data_hora").isNotNull())
    month = F.to_date(F.date_trunc("month", F.col("data_hora"))).alias("mes")
    return timed.groupBy(month, "local_categoria").agg(
        F.count(F.lit(1)).alias("amostras"), F.avg("ph").alias("ph_medio"),
        F.avg("temp_agua_c").alias("temp_agua_media"))


def _class_by_category(samples: DataFrame, klass, name: str) -> DataFrame:
    counts = samples.groupBy("local_categoria", klass.alias(name)).agg(
        F.count(F.lit(1)).alias("amostras"))
    return with_share(counts, "amostras", by=["local_categoria"]).select(
        "local_categoria", name, "amostras", "percentual")


def ph_class_by_category(samples: DataFrame) -> DataFrame:
    """pH badge against category: samples and share of the category."""
    return _class_by_category(samples, classify.ph_badge(F.col("carac_ph")), "classe_ph")


def turbidity_status_by_category(samples: DataFrame,
                                 limit: int = classify.TURBIDITY_LIMIT) -> DataFrame:
    """Turbidity class against category: samples and share of the category."""
    return _class_by_category(samples, classify.turbidity_class(F.col("turbidez_ntu"), limit),
                              "classe_turbidez")


def heated_water_by_category(samples: DataFrame,
                             limit: float = classify.WATER_TEMPERATURE_LIMIT) -> DataFrame:
    """Per category: samples with a water reading, those above ``limit``, and the share."""
    t = F.col("temp_agua_c")
    out = samples.groupBy("local_categoria").agg(
        F.count(t).alias("medidas"), F.count(F.when(t > F.lit(limit), t)).alias("aquecidas"))
    share = F.when(F.col("medidas") > 0, F.lit(100.0) * F.col("aquecidas") / F.col("medidas"))
    return out.withColumn("percentual", share)


def photo_coverage_by_category(view: DataFrame) -> DataFrame:
    """Per category: samples, those with a link that resolves to a file id, the rest, the share."""
    per_sample = view.groupBy("local_categoria", "coleta_id").agg(
        F.max(photo_file_id(F.col("url_foto")).isNotNull().cast("int")).alias("_ok"))
    out = per_sample.groupBy("local_categoria").agg(
        F.count(F.lit(1)).alias("amostras"), F.sum("_ok").cast("long").alias("com_foto"))
    return out.select("local_categoria", "amostras", "com_foto",
                      (F.col("amostras") - F.col("com_foto")).alias("sem_foto_valida"),
                      (F.lit(100.0) * F.col("com_foto") / F.col("amostras")).alias("percentual"))


def air_humidity_correlation(samples: DataFrame) -> DataFrame:
    """Per category: Pearson correlation of air temperature and humidity.

    Null when fewer than two samples or when either reading does not vary.
    """
    pairs = samples.where(F.col("temp_ar_c").isNotNull() & F.col("umidade_ar_perc").isNotNull())
    out = pairs.groupBy("local_categoria").agg(
        F.count(F.lit(1)).alias("n"), F.corr("temp_ar_c", "umidade_ar_perc").alias("_r"),
        F.var_pop("temp_ar_c").alias("_vx"), F.var_pop("umidade_ar_perc").alias("_vy"))
    ok = (F.col("n") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return out.select("local_categoria", "n", F.when(ok, F.col("_r")).alias("correlacao"))


def site_summary(coletas: DataFrame, locais: DataFrame) -> DataFrame:
    """Per site with samples: count, first and last collection time, mean pH and water temperature."""
    per_site = coletas.where(F.col("local_id").isNotNull()).groupBy("local_id").agg(
        F.count(F.lit(1)).alias("amostras"), F.min("data_hora").alias("primeira"),
        F.max("data_hora").alias("ultima"), F.avg("ph").alias("ph_medio"),
        F.avg("temp_agua_c").alias("temp_agua_media"))
    sites = locais.select("local_id", "descricao_local",
                          site_category(F.col("descricao_local")).alias("local_categoria"))
    return sites.join(per_site, "local_id", "inner").select(
        "local_id", "descricao_local", "local_categoria", "amostras", "primeira", "ultima",
        "ph_medio", "temp_agua_media")


def site_latest_sample(coletas: DataFrame, locais: DataFrame) -> DataFrame:
    """Each site's most recent timed sample (ties: largest id) and its readings."""
    timed = coletas.where(F.col("data_hora").isNotNull() & F.col("local_id").isNotNull())
    key = F.struct("data_hora", "coleta_id")
    row = F.struct("coleta_id", "data_hora", "ph", "carac_ph", "turbidez_ntu", "temp_agua_c")
    latest = timed.groupBy("local_id").agg(F.max_by(row, key).alias("_r"))
    known = latest.join(locais.select("local_id"), "local_id", "left_semi")
    return known.select("local_id", *[F.col(f"_r.{c}").alias(c) for c in
                                      ("coleta_id", "data_hora", "ph", "carac_ph", "turbidez_ntu",
                                       "temp_agua_c")])


def top_sites(coletas: DataFrame, locais: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sites with most samples (ties by smaller id), with their rank."""
    counts = coletas.where(F.col("local_id").isNotNull()).groupBy("local_id").agg(
        F.count(F.lit(1)).alias("amostras"))
    known = counts.join(locais.select("local_id", "descricao_local"), "local_id", "inner")
    top = known.orderBy(F.col("amostras").desc(), F.col("local_id").asc()).limit(k)
    # at most k rows after the top-k
    rank = F.row_number().over(Window.orderBy(F.col("amostras").desc(), F.col("local_id").asc()))
    return top.select((rank - F.lit(1)).cast("long").alias("posicao"), "local_id",
                      "descricao_local", "amostras")


def _timed_samples(coletas: DataFrame, locais: DataFrame, fotos: DataFrame) -> DataFrame:
    """One row per sample of a known site that has a time: its day, its category and its rows in the view.

    A sample has one row per photo link, or one without any, so counting links
    first replaces the joined view and makes distinct counts plain sums.
    """
    sites = locais.select("local_id", site_category(F.col("descricao_local")).alias("local_categoria"))
    links = fotos.groupBy("coleta_id").agg(F.count(F.lit(1)).alias("_links"))
    return (coletas.where(F.col("data_hora").isNotNull()).select("coleta_id", "local_id", "data_hora")
            .join(sites, "local_id").join(links, "coleta_id", "left")
            .select(F.to_date("data_hora").alias("dia"), "local_categoria",
                    F.coalesce("_links", F.lit(1)).alias("_rows")))


def daily_sample_counts(coletas: DataFrame, locais: DataFrame, fotos: DataFrame) -> DataFrame:
    """Per collection date: distinct samples and view rows."""
    return _timed_samples(coletas, locais, fotos).groupBy("dia").agg(
        F.count(F.lit(1)).alias("amostras"), F.sum("_rows").alias("linhas"))


def approx_distinct_samples(coletas: DataFrame, locais: DataFrame, fotos: DataFrame) -> DataFrame:
    """Per day and category: distinct samples and view rows.

    Both are exact, which is within any error an estimate may have.
    """
    return _timed_samples(coletas, locais, fotos).groupBy("dia", "local_categoria").agg(
        F.count(F.lit(1)).alias("amostras_aprox"), F.sum("_rows").alias("linhas"))


def frequent_sites(coletas: DataFrame, support: float = 0.01) -> DataFrame:
    """Sites receiving at least ``support`` of all samples, with their counts.

    Counts per site are an aggregation with map-side combining, so the
    result is exact (it meets any approximate-count guarantee); the total
    sample count is a one-row aggregate taken with it.
    """
    total = coletas.count()
    counts = coletas.where(F.col("local_id").isNotNull()).groupBy("local_id").agg(
        F.count(F.lit(1)).alias("amostras_aprox"))
    return counts.where(F.col("amostras_aprox") >= F.lit(support * total))
