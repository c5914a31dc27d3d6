"""pH shifts, note words and neighbouring temperatures against plain loops, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random
import statistics

from hydrolens import schemas
from hydrolens.operators import nearby, notes, shifts
from tests.conftest import normalized, plan_lines
from tests.test_cleaning import NOON, sample

#: Metres of one degree of latitude.
DEGREE = 111_195.08


def found(df):
    return normalized(tuple(r) for r in df.collect())


def test_shift_is_the_split_with_the_smallest_remainder(spark):
    """A busy site spreads over many stretches of days; times tie, and values are missing."""
    r = random.Random(3)
    samples = [sample(i, r.choice([1] * 6 + [2, None]), r.choice([None] + [NOON + dt.timedelta(days=d) for d in range(90)]),
                      ph=r.choice([None, 6.0 + r.random() + (i > 300)])) for i in range(500)]
    samples += [sample(900 + i, 3, NOON, ph=7.1) for i in range(30)]  # one value throughout
    samples += [sample(950 + i, 4, NOON + dt.timedelta(days=i), ph=6.0 + (i >= 4)) for i in range(9)]  # too few for 5 a side
    samples += [sample(970 + i, 5, NOON + dt.timedelta(days=i), ph=6.0 + (i % 2)) for i in range(11)]

    def remainder(values):
        mean = statistics.fmean(values)
        return sum((v - mean) ** 2 for v in values)

    want = []
    for site in (1, 2, 3, 4, 5):
        rows = sorted((s[2], s[0], s[4]) for s in samples if s[1] == site and s[2] and s[4] is not None)
        ph = [row[2] for row in rows]
        splits = range(5, len(rows) - 4)
        if not splits or len(set(ph)) < 2:
            continue
        total, left = remainder(ph), {i: remainder(ph[:i]) + remainder(ph[i:]) for i in splits}
        i = min(i for i in splits if left[i] <= min(left.values()) + 1e-9 * total)
        want.append((site, rows[i][1], rows[i][0], i, len(rows) - i, statistics.fmean(ph[:i]), statistics.fmean(ph[i:]),
                     1 - left[i] / total))
    got = sorted(tuple(row) for row in shifts.ph_shifts(spark.createDataFrame(samples, schemas.COLETAS), 5).collect())
    assert len(want) == 3 and [row[:5] for row in got] == [row[:5] for row in want]
    assert all(abs(a - b) < 1e-9 for x, y in zip(got, want) for a, b in zip(x[5:], y[5:]))
    assert shifts.ph_shifts(spark.createDataFrame([], schemas.COLETAS)).count() == 0
    splits = spark.read.parquet(*shifts.ph_shifts(spark.createDataFrame(samples, schemas.COLETAS), 5).inputFiles())
    assert splits.count() < len(samples) / 10  # only the best of each stretch are written


def test_words_are_told_by_letters_alone(spark):
    """Spelling, accents and composition don't matter, and a word counts once per sample."""
    samples = [sample(1, note="ÁGUA turva, agua água2turva", classe="Ácido"), sample(2, note="água"), sample(3, note="AGUA", classe=None),
               sample(4, note=" 12 \U0001F6B0️!"), sample(5, note=None, classe="Ácido"), sample(6, note="x " * 50_000 + "fim")]
    got = notes.words_by_warning(spark.createDataFrame(samples, schemas.COLETAS)).where("alerta = 'pH Ácido'")
    assert found(got) == normalized([
        ("pH Ácido", "agua", 2, 1, 0.5, 0.25), ("pH Ácido", "turva", 1, 1, 1.0, 0.25), ("pH Ácido", "x", 1, 0, 0.0, 0.25),
        ("pH Ácido", "fim", 1, 0, 0.0, 0.25)])
    assert notes.words_by_warning(spark.createDataFrame([], schemas.COLETAS)).count() == 0


def test_neighbours_match_a_plain_search(spark):
    """Several sites share a point, lie near each other in a row, or have no coordinates."""
    r = random.Random(8)
    metres = [0, 0, 0, 60, 99, 130, 5000, None]  # north of one point
    locais = [(i, None if m is None else 10 + m / DEGREE, 20.0, None) for i, m in enumerate(metres)]
    samples = [sample(i, r.choice([0, 0, 0, *range(8), 77, None]), r.choice([None] + [NOON + dt.timedelta(hours=h) for h in range(150)]),
                      water=r.choice([None, 20.0, 21.5, 22.3, 30.1])) for i in range(400)]
    tables = spark.createDataFrame(samples, schemas.COLETAS), spark.createDataFrame(locais, schemas.LOCAIS)
    usable = [s for s in samples if s[1] is not None and s[1] < 7 and s[2] and s[7] is not None]
    for radius, hours in ((100.0, 24), (61.0, 5), (1.0, 30)):
        want = []
        for s in usable:
            near = [o[7] for o in usable if o[1] != s[1] and abs(metres[o[1]] - metres[s[1]]) <= radius
                    and abs(o[2] - s[2]) <= dt.timedelta(hours=hours)]
            if near:
                want.append((s[0], s[7], len(near), statistics.median(near), s[7] - statistics.median(near)))
        got = nearby.neighbour_temperatures(*tables, radius, hours)
        assert found(got) == normalized(want)
        assert sum(row["vizinhas"] for row in got.collect()) % 2 == 0


def test_samples_of_a_busy_place_are_not_paired(spark):
    """Two sites at one point, each with a sample every few seconds of a day."""
    n = 4000
    samples = [sample(i, i % 2, NOON + dt.timedelta(seconds=10 * i), water=20.0 + i % 2 + i % 7) for i in range(n)]
    locais = [(0, 10.0, 20.0, None), (1, 10.0, 20.0, None)]
    got = nearby.neighbour_temperatures(spark.createDataFrame(samples, schemas.COLETAS),
                                        spark.createDataFrame(locais, schemas.LOCAIS))
    assert not any("Join" in line and "trecho" in line for line in plan_lines(got))
    rows = {r["coleta_id"]: r for r in got.collect()}
    assert len(rows) == n and all(r["vizinhas"] == n // 2 for r in rows.values())
    other = [statistics.median(s[7] for s in samples if s[1] != site) for site in (0, 1)]
    assert all(r["mediana_vizinhas"] == other[i % 2] for i, r in rows.items())
