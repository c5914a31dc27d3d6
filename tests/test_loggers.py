"""As-of joins and logger readings against plain loops, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from hydrolens import schemas
from hydrolens.operators import loggers
from hydrolens.operators.asof import with_latest
from tests.conftest import normalized
from tests.test_cleaning import NOON, sample


def frame(spark, rows):
    return spark.createDataFrame(rows, schemas.LEITURAS)


def test_latest_entry_matches_a_plain_search(spark):
    """Most rows share a place, times tie, keys are missing, and both tables use the same column names."""
    r = random.Random(5)

    def drawn(n):
        return [(i, r.choice([1] * 5 + [2, 3, None]), r.choice([None] + [NOON + dt.timedelta(hours=h) for h in range(0, 900, 7)]),
                 r.choice([None, 1.0, 2.0])) for i in range(n)]

    rows, entries = drawn(300), [e for e in drawn(80) if e[1] != 3]
    got = with_latest(frame(spark, rows), frame(spark, entries), "local_id", "data_hora", "_latest")
    want = []
    for row in rows:
        if row[1] is not None and row[2] is not None:
            earlier = [(e[2], e[0], e[3]) for e in entries if e[1] == row[1] and e[2] and e[2] <= row[2]]
            want.append((*row, *max(earlier, key=lambda e: e[:2], default=(None,) * 3)))
    found = got.selectExpr("leitura_id", "local_id", "data_hora", "temp_agua_c", "_latest.data_hora AS t", "_latest.leitura_id AS i",
                           "_latest.temp_agua_c AS c")
    assert normalized(tuple(x) for x in found.collect()) == normalized(want)
    nothing = with_latest(frame(spark, rows), frame(spark, []), "local_id", "data_hora", "latest")
    assert nothing.where("latest IS NULL").count() == nothing.count() == len(want)


def hourly(logger, hours, start=NOON, first_id=0, value=20.0):
    return [(first_id + i, logger, start + dt.timedelta(hours=h), value) for i, h in enumerate(hours)]


def test_silences_end_or_last_until_now(spark):
    end = 400
    readings = [
        *hourly(1, [*range(100), *range(200, end + 1)]),  # silent for 101 hours
        *hourly(1, [120, 130], first_id=1000, value=-127.0), *hourly(1, [140], first_id=1100, value=None),
        *hourly(2, range(50), first_id=2000), (2100, 2, None, 20.0), (2101, None, NOON, 20.0),  # silent since
        *hourly(2, [60, 70], first_id=2200, value=math.nan),
        *hourly(3, [5, 5, 5], first_id=3000)]  # one time only
    got = sorted(tuple(r)[:5] for r in loggers.silences(frame(spark, readings)).collect())
    assert got == [(1, NOON + dt.timedelta(hours=99), NOON + dt.timedelta(hours=200), 101.0, 3),
                   (2, NOON + dt.timedelta(hours=49), None, end - 49.0, 2)]
    assert loggers.silences(frame(spark, [])).count() == 0


def test_warm_hours_follow_the_line_between_readings(spark):
    new_month = dt.datetime(2024, 6, 1)
    readings = [
        (1, 1, new_month - dt.timedelta(hours=10), 20.0), (2, 1, new_month + dt.timedelta(hours=10), 30.0),  # 25 °C at midnight
        (3, 1, new_month + dt.timedelta(hours=10), 50.0), (4, 1, new_month + dt.timedelta(hours=20), 40.0),  # 45 °C half-way
        (5, 1, new_month + dt.timedelta(hours=30), 40.0),
        (6, 2, new_month, 25.0), (7, 2, new_month + dt.timedelta(hours=3), 25.0)]
    got = {(r["local_id"], r["mes"].month): (r["horas"], r["horas_mornas"], r["media_c"])
           for r in loggers.warm_hours(frame(spark, readings)).collect()}
    assert got == {(1, 5): pytest.approx((10, 0, 22.5)), (1, 6): pytest.approx((30, 25, (27.5 + 45 + 40) / 3)),
                   (2, 6): pytest.approx((3, 3, 25))}
    assert loggers.warm_hours(frame(spark, [])).count() == 0


def test_samples_meet_the_logger_of_their_site(spark):
    """Site 2 was registered again as site 5, and readings older than a day don't count."""
    locais = spark.createDataFrame([(1, 1.0, 1.0, "Copa"), (2, 2.0, 2.0, "Pia"), (5, 2.0, 2.0, " PIA ")], schemas.LOCAIS)
    readings = frame(spark, [(1, 5, NOON, 21.0), (2, 5, NOON + dt.timedelta(hours=1), -127.0), (3, 77, NOON, 9.0)])
    samples = spark.createDataFrame([sample(1, 2, NOON, water=22.5), sample(2, 2, NOON + dt.timedelta(hours=24), water=20.0),
                                     sample(3, 2, NOON + dt.timedelta(hours=25)), sample(4, 2, NOON - dt.timedelta(minutes=1)),
                                     sample(5, 1), sample(6, 2, None), sample(7, 2, water=None), sample(8, 77)], schemas.COLETAS)
    got = loggers.sample_check(samples, locais, readings).select("coleta_id", "leitura_id", "temp_registrada", "diferenca")
    assert sorted(tuple(r) for r in got.collect()) == [(1, 1, 21.0, 1.5), (2, 1, 21.0, -1.0)]


def test_forecast_recovers_the_seasons(spark):
    """The error is that of forecasts made before the held-out days; a new logger has none."""
    r = random.Random(1)

    def water(t):
        days = (t - dt.datetime(1970, 1, 1)) / dt.timedelta(days=1)
        return 22 + 3 * math.cos(2 * math.pi * days / 365.2425) + math.sin(2 * math.pi * days)

    times = [dt.datetime(2022, 1, 1) + dt.timedelta(hours=r.randrange(24 * 1000)) for _ in range(3000)]
    last = dt.datetime(2024, 9, 27, 12)  # a Friday
    readings = [(i, 1, t, water(t)) for i, t in enumerate([*times, last])]
    readings += [(9000 + i, 2, last - dt.timedelta(days=i), 18.0) for i in range(5)]
    readings += [(9100, 3, None, 18.0), (9101, 4, last, -127.0)]
    got = loggers.temperature_forecast(frame(spark, readings), weeks=3).collect()
    assert sorted({x["local_id"] for x in got}) == [1, 2] and len(got) == 6
    seasonal = sorted((x for x in got if x["local_id"] == 1), key=lambda x: x["semana"])
    assert [x["semana"] for x in seasonal] == [dt.date(2024, 9, 30) + dt.timedelta(weeks=w) for w in range(3)]
    for x in seasonal:
        week = dt.datetime.combine(x["semana"], dt.time())
        mean = sum(water(week + dt.timedelta(hours=h)) for h in range(168)) / 168
        assert abs(x["temp_agua_prevista"] - mean) < 0.05 and x["leituras"] == 3001
        assert x["erro"] < 0.05 < 1 < x["erro_da_media"]
    assert all(x["erro"] is None and x["erro_da_media"] is None and abs(x["temp_agua_prevista"] - 18) < 1
               for x in got if x["local_id"] == 2)
    assert loggers.temperature_forecast(frame(spark, [])).count() == 0
