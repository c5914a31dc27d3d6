"""Every job with a reference SQL query returns the same rows as DuckDB does."""

from __future__ import annotations

import datetime as dt

import pytest

from hydrolens.operators.filters import Filters
from hydrolens.plans import  overview
from hydrolens.plans.common import ENRICHED_SQL
from tests.conftest import assert_same_rows, data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_chosen_site_and_period(spark, scale):
    start, end = dt.date(2024, 3, 1), dt.date(2024, 8, 31)
    inside = "data_hora >= TIMESTAMP '2024-03-01 00:00:00' AND data_hora < TIMESTAMP '2024-09-01 00:00:00'"
    assert_same_rows(overview.filter_period(spark, data_dir(scale), start, end),
                     f"SELECT * FROM ({ENRICHED_SQL}) WHERE {inside}", scale)
    assert_same_rows(overview.overview_summary(spark, data_dir(scale), Filters("Prédio 1", start=start, end=end)),
                     f"{overview.SUMMARY_SQL} WHERE local_categoria = 'Prédio 1' AND {inside}", scale)
