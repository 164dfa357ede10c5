"""Each report query against its independently written DuckDB query."""

from __future__ import annotations

import pytest

from seqlab.operators import report_sql as Q
from seqlab.plans import reporting as R
from tests.compare import assert_same_rows

CASES = [
    ("run_facts", R.run_facts, Q.RUN_FACTS_SQL),
    ("library_yield", R.library_yield, Q.LIBRARY_YIELD_SQL),
    ("library_quality_verdict", R.library_quality_verdict, Q.LIBRARY_QUALITY_VERDICT_SQL),
    ("library_kit_and_lengths", R.library_kit_and_lengths, Q.LIBRARY_KIT_AND_LENGTHS_SQL),
    ("library_lane_labels", R.library_lane_labels, Q.LIBRARY_LANE_LABELS_SQL),
    ("library_rawdata_locations", R.library_rawdata_locations, Q.LIBRARY_RAWDATA_LOCATIONS_SQL),
    ("library_samples", R.library_samples, Q.LIBRARY_SAMPLES_SQL),
    ("service_attributes", R.service_attributes, Q.SERVICE_ATTRIBUTES_SQL),
    ("project_customer_classes", R.project_customer_classes, Q.PROJECT_CUSTOMER_CLASSES_SQL),
    ("analysis_routes", R.analysis_routes, Q.ANALYSIS_ROUTES_SQL),
    ("delivery_lines", R.delivery_lines, Q.DELIVERY_LINES_SQL),
    ("empty_groups", R.empty_groups, Q.EMPTY_GROUPS_SQL),
    ("sample_only_analyses", R.sample_only_analyses, Q.SAMPLE_ONLY_ANALYSES_SQL),
    ("expand_merged_groups", R.expand_merged_groups, Q.EXPAND_MERGED_GROUPS_SQL),
    ("delivery_report", R.delivery_report, Q.DELIVERY_REPORT_SQL),
    ("merged_delivery_reports", R.merged_delivery_reports, Q.MERGED_DELIVERY_REPORTS_SQL),
    ("library_qc_summary", R.library_qc_summary, Q.LIBRARY_QC_SUMMARY_SQL),
    ("flow_cell_failure_impact", R.flow_cell_failure_impact, Q.FLOW_CELL_FAILURE_IMPACT_SQL),
    ("ordered_output_reached", R.ordered_output_reached, Q.ORDERED_OUTPUT_REACHED_SQL),
    ("delivery_release", R.delivery_release, Q.DELIVERY_RELEASE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, name, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)
