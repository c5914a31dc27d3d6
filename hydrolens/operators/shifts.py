"""When a site's readings moved to another level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrolens.operators.episodes import DAYS_BITS
from hydrolens.session import saved

#: Splits whose remainders differ by less than this share of the total are equally good.
TIE = 1e-9


def ph_shifts(samples: DataFrame, least: int = 10) -> DataFrame:
    """The split of each site's time line that best explains its pH by two levels.

    ``samples`` has coleta_id (unique), local_id, data_hora and ph; rows that
    lack a value are left out.  At least ``least`` samples lie on each side of
    a split.  Of equally good splits the earliest counts.  Sites with fewer
    samples, or with one pH throughout, have no row.

    With C the sum of deviations from the site's mean over the first i of n
    samples, a split there lowers the squared error by C² n / (i (n - i)).  So
    a running sum rates every split.  Each sample moves once, to its stretch of
    days, where it meets what earlier stretches come to; only the best splits
    of a stretch go on, and no site has to fit into one task.
    """
    rows = samples.where("ph IS NOT NULL AND data_hora IS NOT NULL AND local_id IS NOT NULL").select(
        "local_id", F.shiftright(F.unix_date(F.to_date("data_hora")), DAYS_BITS).alias("_days"), "coleta_id", "data_hora", "ph")
    site, stretch = Window.partitionBy("local_id"), Window.partitionBy("local_id", "_days")
    past = site.orderBy("_days").rowsBetween(Window.unboundedPreceding, -1)
    size, off = F.col("_n"), F.col("_media") - F.col("media")
    stretches = saved(
        rows.groupBy("local_id", "_days").agg(
            F.count(F.lit(1)).alias("_n"), F.avg("ph").alias("_media"), F.var_pop("ph").alias("_var"), F.min("ph").alias("_menor"),
            F.max("ph").alias("_maior"))
        .withColumns({"n": F.sum("_n").over(site), "varia": F.min("_menor").over(site) < F.max("_maior").over(site)})
        .where((F.col("n") >= 2 * least) & F.col("varia")).withColumn("media", F.sum(size * F.col("_media")).over(site) / F.col("n"))
        .select("local_id", "_days", "n", "media", F.sum(size * (F.col("_var") + off * off)).over(site).alias("total"),
                F.coalesce(F.sum("_n").over(past), F.lit(0)).alias("_rows"),
                F.coalesce(F.sum(size * off).over(past), F.lit(0.0)).alias("_desvio")), "ph-stretches")

    upto = stretch.orderBy("data_hora", "coleta_id")
    deviation = F.col("ph") - F.col("media")
    summed = rows.join(stretches, ["local_id", "_days"]).withColumns({
        "amostras_antes": F.col("_rows") + F.row_number().over(upto) - 1,
        "_soma": F.col("_desvio") + F.coalesce(F.sum(deviation).over(upto.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))})
    earlier, later, before = F.col("amostras_antes"), F.col("n") - F.col("amostras_antes"), F.col("_soma")
    rated = summed.where((earlier >= least) & (later >= least)).select(
        "local_id", "_days", "total", F.struct("data_hora", "coleta_id").alias("ordem"), earlier, later.alias("amostras_depois"),
        (F.col("media") + before / earlier).alias("ph_antes"), (F.col("media") - before / later).alias("ph_depois"),
        (before * before * F.col("n") / (earlier * later)).alias("ganho"))
    splits = saved(rated.withColumn("_maior", F.max("ganho").over(stretch)).where(
        F.col("ganho") >= F.col("_maior") - TIE * F.col("total")).drop("_days", "_maior"), "ph-splits")
    best = splits.groupBy("local_id").agg(F.max("ganho").alias("maior"))
    found = splits.join(best, "local_id").where(F.col("ganho") >= F.col("maior") - TIE * F.col("total"))
    first = found.groupBy("local_id").agg(F.min_by(
        F.struct("amostras_antes", "amostras_depois", "ph_antes", "ph_depois",
                 F.least(F.lit(1.0), F.col("ganho") / F.col("total")).alias("explicado"), "ordem"), "ordem").alias("s"))
    return first.select("local_id", F.col("s.ordem.coleta_id").alias("primeira_coleta"), F.col("s.ordem.data_hora").alias("mudou_em"),
                        "s.amostras_antes", "s.amostras_depois", "s.ph_antes", "s.ph_depois", "s.explicado")
