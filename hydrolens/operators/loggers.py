"""Water temperatures that loggers record at some sites, at irregular times, day and night.

Readings have leitura_id (unique), local_id, data_hora and temp_agua_c.  Those
without a site or a time tell nothing and are left out everywhere.  A reading
is usable if its temperature lies between 0 and 100 °C; a disconnected
sensor reports less.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrolens.operators.asof import with_latest
from hydrolens.operators.cleaning import standing_sites
from hydrolens.operators.episodes import DAYS_BITS
from hydrolens.operators.ordering import previous_max
from hydrolens.session import saved

#: A logger is silent when it gives nothing usable for so many times its mean interval.
SILENT = 8.0
#: Water in this range lets Legionella grow.
WARM = (25.0, 45.0)
_USABLE = "coalesce(temp_agua_c BETWEEN 0 AND 100, false)"


def hours_between(start: Column, end: Column) -> Column:
    """Hours from one local time to another."""
    return (end - start).cast("interval second").cast("decimal(20,6)").cast("double") / 3600


def _placed(readings: DataFrame) -> DataFrame:
    return readings.where("local_id IS NOT NULL AND data_hora IS NOT NULL").select(
        "local_id", "leitura_id", "data_hora", "temp_agua_c", F.expr(_USABLE).alias("util"))


def stretches(readings: DataFrame, silent: float = SILENT) -> DataFrame:
    """The time of each logger, cut at its usable readings.

    One row per usable reading: local_id; inicio and temp_inicio, the reading;
    fim and temp_fim, the next usable one of the logger, null after the last;
    inuteis, the unusable readings in between; intervalo, the logger's mean hours
    between usable readings; calado, whether the stretch is longer than
    ``silent`` times that.  The last stretch lasts until the newest reading of all loggers.
    Loggers whose usable readings all have one time have no rows.
    """
    rows = _placed(readings).withColumn("ordem", F.struct("data_hora", "leitura_id", "temp_agua_c"))
    usable = F.when(F.col("util"), F.col("ordem"))
    after = previous_max(rows.withColumn("valor", usable), "ordem", "valor", "de",
                         F.shiftright(F.unix_date(F.to_date("data_hora")), DAYS_BITS), ["local_id"])
    # a reading belongs to the stretch that the latest usable one before it began
    ended = after.where("de IS NOT NULL").groupBy("local_id", "de").agg(
        F.min(usable).alias("ate"), F.count_if(~F.col("util")).alias("inuteis"))
    starts = rows.where("util").select("local_id", F.col("ordem").alias("de"))
    loggers = rows.where("util").groupBy("local_id").agg(
        F.min("data_hora").alias("primeira"), F.max("data_hora").alias("ultima"), F.count(F.lit(1)).alias("n")).where(
        "primeira < ultima").select("local_id", (hours_between(F.col("primeira"), F.col("ultima")) / (F.col("n") - 1)).alias("intervalo"))
    newest = rows.agg(F.max("data_hora")).scalar()
    length = hours_between(F.col("de.data_hora"), F.coalesce(F.col("ate.data_hora"), newest))
    return starts.join(ended, ["local_id", "de"], "left").join(loggers, "local_id").select(
        "local_id", F.col("de.data_hora").alias("inicio"), F.col("de.temp_agua_c").alias("temp_inicio"),
        F.col("ate.data_hora").alias("fim"), F.col("ate.temp_agua_c").alias("temp_fim"),
        F.coalesce("inuteis", F.lit(0)).cast("bigint").alias("inuteis"), "intervalo", length.alias("horas"),
        (length > silent * F.col("intervalo")).alias("calado"))


def silences(readings: DataFrame, silent: float = SILENT) -> DataFrame:
    """When a logger gave nothing usable for much longer than it usually takes; ``fim`` is null if it still doesn't."""
    return stretches(readings, silent).where("calado").select("local_id", "inicio", "fim", "horas", "inuteis", "intervalo")


def warm_hours(readings: DataFrame, low: float = WARM[0], high: float = WARM[1]) -> DataFrame:
    """Hours that each site's water was warm, by month.

    Between two usable readings the temperature is taken to change evenly, so
    irregular readings weigh by the time they stand for.  Silences are not
    bridged.  One row per site and month (``mes``) with observed time: horas observed, horas_mornas between
    ``low`` and ``high``, and media_c, the mean over time.
    """
    spans = stretches(readings).where("fim > inicio AND NOT calado")
    first, last = (F.trunc(F.to_date(c), "month") for c in ("inicio", "fim"))
    months = spans.withColumn("mes", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))))
    start = F.greatest("inicio", F.col("mes").cast("timestamp_ntz"))
    end = F.least("fim", F.add_months("mes", 1).cast("timestamp_ntz"))

    def at(moment: Column) -> Column:
        return F.col("temp_inicio") + (F.col("temp_fim") - F.col("temp_inicio")) * (
            hours_between(F.col("inicio"), moment) / F.col("horas"))

    def within(x: Column) -> Column:
        return F.least(F.greatest(x, F.lit(low)), F.lit(high))

    parts = months.select("local_id", "mes", hours_between(start, end).alias("h"), at(start).alias("a"), at(end).alias("b"))
    a, b = F.col("a"), F.col("b")
    share = F.when(a == b, a.between(low, high).cast("double")).otherwise(F.abs(within(b) - within(a)) / F.abs(F.nullif(b - a, F.lit(0.0))))
    return parts.where("h > 0").groupBy("local_id", "mes").agg(
        F.sum("h").alias("horas"), F.sum(F.col("h") * share).alias("horas_mornas"),
        (F.sum(F.col("h") * (a + b) / 2) / F.sum("h")).alias("media_c"))


def sample_check(samples: DataFrame, locais: DataFrame, readings: DataFrame, hours: float = 24.0) -> DataFrame:
    """Each typed water temperature beside the latest usable logger reading of its site.

    ``samples`` are clean ones; sites registered twice count as one.  Readings
    may be at most ``hours`` old, and samples without one have no row.
    """
    sites = standing_sites(locais)
    recorded = _placed(readings).where("util").join(sites, "local_id").select(
        F.col("canonico").alias("local_id"), "data_hora", "leitura_id", F.col("temp_agua_c").alias("temp_registrada"))
    typed = samples.where("temp_agua_c IS NOT NULL").select("coleta_id", "local_id", "data_hora", "temp_agua_c")
    # samples of sites without a logger can't have a reading
    typed = typed.join(recorded.select("local_id").distinct(), "local_id", "left_semi")
    found = with_latest(typed, recorded, "local_id", "data_hora", "leitura")
    return found.where(hours_between(F.col("leitura.data_hora"), F.col("data_hora")) <= hours).select(
        "coleta_id", "local_id", "data_hora", "temp_agua_c", "leitura.leitura_id", F.col("leitura.data_hora").alias("lida_em"),
        "leitura.temp_registrada", (F.col("temp_agua_c") - F.col("leitura.temp_registrada")).alias("diferenca"))


# --- forecast ------------------------------------------------------------------

FORECAST_SCHEMA = ("local_id bigint, semana date, temp_agua_prevista double, leituras bigint, "
                   "erro double, erro_da_media double")
#: Readings that weigh as much as the assumption of no yearly and no daily cycle.
PRIOR_READINGS = 4.0
_YEAR = 365.2425


def _cycles(days: Column) -> list[Column]:
    """Level, yearly cycle and daily cycle at a time in days."""
    return [F.lit(1.0), *[wave(days * (2 * math.pi / length)) for length in (_YEAR, 1.0) for wave in (F.sin, F.cos)]]


def _fitted(xx: np.ndarray, xy: np.ndarray) -> np.ndarray:
    """Coefficients of each site; the cycles stay near zero while there are few readings."""
    prior = np.diag([1e-9] + [PRIOR_READINGS] * (xx.shape[1] - 1))
    return np.linalg.solve(xx + prior, xy[:, :, None])[:, :, 0]


def temperature_forecast(readings: DataFrame, weeks: int = 8, held_out_days: int = 90) -> DataFrame:
    """Each site's mean water temperature in the coming weeks, by its level and its yearly and daily cycle.

    ``semana`` is a Monday, the first one after the newest reading of all
    loggers.  ``erro`` tells how far such forecasts are off: the root mean square error on
    the last ``held_out_days``, learned from the readings before them.
    ``erro_da_media`` is that of the site's plain mean.  Both are null without
    readings on both sides.

    A fit needs only sums of products, and so does its error.  They are summed
    in one pass, and one row a site is left to solve.
    """
    rows = _placed(readings).where("util")
    newest = rows.agg(F.max("data_hora")).scalar()
    day = F.unix_date(F.to_date("data_hora")).cast("double")
    days = day + hours_between(F.to_date("data_hora").cast("timestamp_ntz"), F.col("data_hora")) / 24
    x = [f"x{i}" for i in range(5)]
    pairs = list(combinations_with_replacement(x, 2))
    late = F.date_diff(F.to_date(newest), F.to_date("data_hora")) < held_out_days
    terms = rows.select("local_id", late.alias("late"), F.to_date(newest).alias("newest"), F.col("temp_agua_c").alias("y"),
                        *[c.alias(n) for c, n in zip(_cycles(days), x)])
    sums = terms.groupBy("local_id").agg(F.max("newest").alias("newest"), *[
        F.sum(F.when(F.col("late") == part, F.col(a) * F.col(b)).otherwise(0.0)).alias(f"{a}{b}{int(part)}")
        for part in (False, True) for a, b in [*pairs, *((a, "y") for a in [*x, "y"])]])

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for sites in batches:
            if sites.empty:
                continue

            def products(part: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
                xx = np.zeros((len(sites), 5, 5))
                for a, b in pairs:
                    i, j = x.index(a), x.index(b)
                    xx[:, i, j] = xx[:, j, i] = sites[f"{a}{b}{part}"]
                return xx, sites[[f"{a}y{part}" for a in x]].to_numpy(float), sites[f"yy{part}"].to_numpy(float)

            (xx, xy, _), (late_xx, late_xy, late_yy) = products(0), products(1)
            n, late_n = xx[:, 0, 0], late_xx[:, 0, 0]
            both = (n > 0) & (late_n > 0)

            def error(fit: np.ndarray) -> np.ndarray:
                squares = late_yy - 2 * (fit * late_xy).sum(1) + np.einsum("si,sij,sj->s", fit, late_xx, fit)
                return np.where(both, np.sqrt(np.maximum(squares, 0) / np.maximum(late_n, 1)), np.nan)

            mean = np.zeros_like(xy)
            mean[:, 0] = xy[:, 0] / np.maximum(n, 1)
            final = _fitted(xx + late_xx, xy + late_xy)
            last = pd.to_datetime(sites["newest"])
            monday = last + pd.to_timedelta(7 - last.dt.weekday, unit="D")
            for week in range(weeks):
                start = monday + pd.Timedelta(weeks=week)
                middle = ((start - pd.Timestamp(0)).dt.days + 3.5).to_numpy() * (2 * math.pi / _YEAR)
                yield pd.DataFrame({
                    "local_id": sites["local_id"], "semana": start.dt.date,
                    "temp_agua_prevista": final[:, 0] + final[:, 1] * np.sin(middle) + final[:, 2] * np.cos(middle),
                    "leituras": (n + late_n).round().astype("int64"), "erro": error(_fitted(xx, xy)), "erro_da_media": error(mean)})

    found = saved(sums, "logger-sums").mapInPandas(solve, FORECAST_SCHEMA)
    return found.withColumns({c: F.nanvl(c, F.lit(None).cast("double")) for c in ("erro", "erro_da_media")})
