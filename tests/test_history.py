"""Change log, monthly archive and stored quantile summaries, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from hydrolens import schemas
from hydrolens.operators import  sketches
from hydrolens.sources.tables import Sources
from tests.conftest import normalized

DAY = dt.datetime(2024, 1, 31, 23, 59)


def entry(number, table, operation, coleta=None, local=None, url=None, ph=None, place=None):
    values = {"alteracao_id": number, "instante": DAY, "tabela": table, "operacao": operation, "coleta_id": coleta,
              "local_id": local, "url_foto": url, "ph": ph, "descricao_local": place}
    return tuple(values.get(name) for name in schemas.ALTERACOES.fieldNames())


def replayed(coletas, locais, fotos, log):
    """Apply entries one at a time and join with plain loops: (sample, pH, site, link) of each view row."""
    samples_, sites, photos = {c[0]: (c[1], c[4]) for c in coletas}, {s[0]: s[3] for s in locais}, list(fotos)
    for e in sorted(log):
        e = dict(zip(schemas.ALTERACOES.fieldNames(), e))
        table, write, photo = e["tabela"], e["operacao"] == "gravar", (e["coleta_id"], e["url_foto"])
        if e["operacao"] not in ("gravar", "excluir") or e["local_id" if table == "locais" else "coleta_id"] is None:
            continue
        if table == "fotos":
            photos = photos + [photo] if write else [p for p in photos if p != photo]
        elif table in ("coletas", "locais"):
            kept, key, value = ((samples_, e["coleta_id"], (e["local_id"], e["ph"])) if table == "coletas"
                                else (sites, e["local_id"], e["descricao_local"]))
            kept.pop(key, None)
            if write:
                kept[key] = value
    return normalized((c, ph, sites[site], url) for c, (site, ph) in samples_.items() if site in sites
                      for url in [u for i, u in photos if i == c] or [None])


def assert_quartiles(values, row):
    values = np.asarray(values)
    assert row["n"] == len(values)
    for name, p in (("q1", 0.25), ("mediana", 0.5), ("q3", 0.75)):
        assert row[name] in values
        assert (values < row[name]).mean() <= p + 0.01 and (values <= row[name]).mean() >= p - 0.01


def test_quartiles_of_any_period(spark):
    rows = [(i, 1, dt.datetime(2024, 1, 1) + dt.timedelta(hours=i), None, float(i * 7919 % 5000)) + (None,) * 8 for i in range(5000)]
    days = sketches.daily_sketches(spark.createDataFrame(rows, schemas.COLETAS), spark.createDataFrame([(1, 0.0, 0.0, None)], schemas.LOCAIS))
    got = sketches.period_quartiles(days, dt.date(2024, 1, 3), dt.date(2024, 6, 2)).collect()
    assert [(r["local_categoria"], r["medida"]) for r in got] == [("Outros", "ph")]
    assert_quartiles([r[4] for r in rows if dt.date(2024, 1, 3) <= r[2].date() <= dt.date(2024, 6, 2)], got[0])
