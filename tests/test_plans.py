"""Physical plans: no cross joins, no per-row Python, filters and projections at the scan."""

from __future__ import annotations

import datetime as dt

import contextlib
import io

import pytest

from hydrolens.plans import details, insights, loading, overview, quality
from tests.conftest import data_dir

JOBS = [loading.sample_view, loading.one_row_per_sample, overview.apply_filters,
        overview.filter_period, overview.ph_distribution, overview.site_counts, overview.geo_counts,
        overview.kpi_report, overview.turbidity_histogram, overview.temperature_box_stats,
        overview.temperature_outliers, overview.cross_filter, overview.select_rows,
        details.newest_first, details.sample_catalog, details.sample_report, details.lookup_samples,
        quality.duplicate_sample_entries, quality.duplicate_sites, quality.late_entries,
        quality.physical_range_violations, insights.category_measurement_summary,
        insights.ph_class_by_category, insights.site_summary, insights.top_sites,
        insights.measurement_quartiles, insights.ph_class_thresholds, insights.reading_anomaly_scores]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_cross_join_or_row_python(spark, job):
    plan = plan_text(job(spark, data_dir("sf0.001")))
    for node in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython"):
        assert node not in plan, node


def test_period_filter_reaches_the_scan(spark):
    plan = plan_text(overview.filter_period(spark, data_dir("sf0.001"), dt.date(2024, 3, 1)))
    scan = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any("data_hora" in line and "GreaterThanOrEqual" in line for line in scan), scan


def test_counts_read_only_needed_columns(spark):
    plan = plan_text(overview.sample_count(spark, data_dir("sf0.001")))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    coletas = [s for s in schemas if "coleta_id" in s and "local_id" in s]
    assert coletas and all("ph:" not in s and "turbidez" not in s for s in coletas), schemas
