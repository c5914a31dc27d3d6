"""Stretches of time in which every sample of a site raised the same warning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrolens.functions.classify import ph_badge, turbidity_status, water_temperature_class

#: 2**5 days of one site are worked on together, so a busy site spreads over many tasks.
DAYS_BITS = 5


def warnings() -> dict[str, Column]:
    """Each warning of the detail page and whether a sample raises it; null where the reading is missing."""
    return {"pH Ácido": ph_badge(F.col("carac_ph")) == "pH Ácido",
            "Turbidez Alta": turbidity_status(F.col("turbidez_ntu")) == "Turbidez Alta",
            "Água Aquecida": water_temperature_class(F.col("temp_agua_c")) == "Água Aquecida"}


def judged_samples(samples: DataFrame, *columns: str) -> DataFrame:
    """One row per sample and warning that its readings can decide: ``columns``, alerta, avisou."""
    judged = [F.struct(F.lit(name).alias("alerta"), raised.alias("avisou")) for name, raised in warnings().items()]
    return samples.select(*columns, F.inline(F.array(*judged))).where("avisou IS NOT NULL")


def alert_episodes(samples: DataFrame) -> DataFrame:
    """Longest unbroken runs of samples of one site with the same warning.

    ``samples`` has coleta_id (unique), local_id, data_hora and the readings;
    rows without a time are left out, and those without the reading neither
    extend nor end a run.  Rows follow each other by time, then id.

    Samples without the warning are counted along the time of the site.  All
    rows of a run have the same count, and the sample that ends the run is the
    next to be counted.  Each sample moves once, to its stretch of days, where
    rows with the same count become one piece of a run.  Pieces are few; with
    the counts of earlier stretches they are put together, however long the run.
    """
    alerts = warnings()
    rows = samples.where("data_hora IS NOT NULL AND local_id IS NOT NULL").select(
        "local_id", "coleta_id", "data_hora", *[raised.alias(f"_{i}") for i, raised in enumerate(alerts.values())],
        F.shiftright(F.unix_date(F.to_date("data_hora")), DAYS_BITS).alias("_days"))
    upto = Window.partitionBy("local_id", "_days").orderBy("data_hora", "coleta_id").rowsBetween(Window.unboundedPreceding, 0)
    counted = rows.withColumns({f"_calm{i}": F.count_if(~F.col(f"_{i}")).over(upto) for i in range(len(alerts))})
    judged = counted.select("local_id", "_days", "coleta_id", "data_hora", F.inline(F.array(*[
        F.struct(F.lit(name).alias("alerta"), F.col(f"_{i}").alias("avisou"), F.col(f"_calm{i}").alias("_calm"))
        for i, name in enumerate(alerts)]))).where("avisou IS NOT NULL")

    raised, order = F.col("avisou"), F.struct("data_hora", "coleta_id")
    # a sample that ends a run belongs to it
    stretch = Window.partitionBy("local_id", "_days", "alerta")
    pieces = judged.groupBy("local_id", "_days", "alerta", (F.col("_calm") - (~raised).cast("long")).alias("_run")).agg(
        F.min(F.when(raised, order)).alias("first"), F.max(F.when(raised, F.col("data_hora"))).alias("fim"),
        F.count_if(raised).alias("amostras"), F.max(F.when(~raised, F.col("data_hora"))).alias("normalizado_em")
    ).withColumn("_calm", F.count("normalizado_em").over(stretch))

    # only the first and the last piece of a stretch can belong to a run that crosses its borders
    inside = (F.col("_run") > 0) & (F.col("_run") < F.col("_calm"))
    earlier = Window.partitionBy("local_id", "alerta").orderBy("_days").rangeBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.when(F.col("_run") == 0, F.col("_calm"))).over(earlier), F.lit(0))
    crossing = pieces.where(~inside).withColumn("_run", before + F.col("_run")).groupBy("local_id", "alerta", "_run").agg(
        F.min("first").alias("first"), F.max("fim").alias("fim"), F.sum("amostras").alias("amostras"),
        F.max("normalizado_em").alias("normalizado_em"))
    columns = ["local_id", "alerta", F.col("first.coleta_id").alias("primeira_coleta"), F.col("first.data_hora").alias("inicio"),
               "fim", "amostras", "normalizado_em"]
    return pieces.where(inside & (F.col("amostras") > 0)).select(*columns).unionByName(
        crossing.where("amostras > 0").select(*columns))
