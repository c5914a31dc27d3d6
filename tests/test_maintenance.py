"""The incremental merge against the view computed anew, over changes and failures made up for the tests."""

from __future__ import annotations

import pytest

from hydrolens import schemas
from hydrolens.operators import view
from tests.conftest import normalized, plan_lines

SAMPLES = [{"coleta_id": i, "local_id": i % 2, "ph": 7.0} for i in range(40)]


@pytest.mark.parametrize("in_order", [False, True])
def test_samples_and_photos_move_once(spark, in_order):
    """Ids repeat or have no photo, links repeat or are missing, and some photos belong to no sample."""
    coletas = spark.createDataFrame([(i, i % 3, None) + (None,) * 10 for i in (1, 2, 2, 4, 5, 7)], schemas.COLETAS)
    locais = spark.createDataFrame([(1, 0.0, 0.0, "a"), (2, None, None, None)], schemas.LOCAIS)
    fotos = spark.createDataFrame([(1, "x"), (1, "x"), (2, None), (2, "y"), (6, "z"), (7, "")], schemas.FOTOS)
    got = view.sample_view_by_id(coletas, locais, fotos, in_order)
    moves = [line for line in plan_lines(got) if "Exchange" in line and ("(coleta_id" in line or "(_block" in line)]
    assert len(moves) == 1
    assert normalized(map(tuple, got.collect())) == normalized(map(tuple, view.sample_view(coletas, locais, fotos).collect()))
