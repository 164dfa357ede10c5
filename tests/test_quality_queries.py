"""Sequencing, catalog-health and QC-analytics queries against their
independently written DuckDB queries."""

from __future__ import annotations

import pytest

from seqlab.operators import quality_sql as Q
from seqlab.plans import quality as J
from tests.compare import assert_same_rows

CASES = [
    ("catalog_snapshot_load", J.catalog_snapshot_load, Q.CATALOG_SNAPSHOT_LOAD_SQL),
    ("dangling_references", J.dangling_references, Q.DANGLING_REFERENCES_SQL),
    ("flow_cell_qc", J.flow_cell_qc, Q.FLOW_CELL_QC_SQL),
    ("lane_yield", J.lane_yield, Q.LANE_YIELD_SQL),
    ("index_collisions", J.index_collisions, Q.INDEX_COLLISIONS_SQL),
    ("barcode_mismatches", J.barcode_mismatches, Q.BARCODE_MISMATCHES_SQL),
    ("missing_final_rawdata", J.missing_final_rawdata, Q.MISSING_FINAL_RAWDATA_SQL),
    ("superseded_rawdata", J.superseded_rawdata, Q.SUPERSEDED_RAWDATA_SQL),
    ("daily_sequencing_output", J.daily_sequencing_output, Q.DAILY_SEQUENCING_OUTPUT_SQL),
    ("seq_quality_rates", J.seq_quality_rates, Q.SEQ_QUALITY_RATES_SQL),
    ("run_index_kits", J.run_index_kits, Q.RUN_INDEX_KITS_SQL),
    ("double_counted_seq", J.double_counted_seq, Q.DOUBLE_COUNTED_SEQ_SQL),
    ("orphan_delivery_lines", J.orphan_delivery_lines, Q.ORPHAN_DELIVERY_LINES_SQL),
    ("request_read_mismatch", J.request_read_mismatch, Q.REQUEST_READ_MISMATCH_SQL),
    ("kit_qc_rates", J.kit_qc_rates, Q.KIT_QC_RATES_SQL),
    ("group_qc_overview", J.group_qc_overview, Q.GROUP_QC_OVERVIEW_SQL),
    ("yield_shortfall", J.yield_shortfall, Q.YIELD_SHORTFALL_SQL),
    ("resequencing_candidates", J.resequencing_candidates, Q.RESEQUENCING_CANDIDATES_SQL),
    ("pending_libraries", J.pending_libraries, Q.PENDING_LIBRARIES_SQL),
    ("library_completion_lag", J.library_completion_lag, Q.LIBRARY_COMPLETION_LAG_SQL),
    ("merge_group_closure", J.merge_group_closure, Q.MERGE_GROUP_CLOSURE_SQL),
    ("sample_pool_components", J.sample_pool_components, Q.SAMPLE_POOL_COMPONENTS_SQL),
    ("delivery_status_by_group", J.delivery_status_by_group, Q.DELIVERY_STATUS_BY_GROUP_SQL),
    ("delivery_name_collisions", J.delivery_name_collisions, Q.DELIVERY_NAME_COLLISIONS_SQL),
    ("index_kit_usage", J.index_kit_usage, Q.INDEX_KIT_USAGE_SQL),
    ("service_output_shortfall", J.service_output_shortfall, Q.SERVICE_OUTPUT_SHORTFALL_SQL),
    ("late_rawdata_links", J.late_rawdata_links, Q.LATE_RAWDATA_LINKS_SQL),
    ("flow_cell_load_span", J.flow_cell_load_span, Q.FLOW_CELL_LOAD_SPAN_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, name, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)
