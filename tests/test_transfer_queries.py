"""Manifest, transfer-plan and storage queries against their independently
written DuckDB queries."""

from __future__ import annotations

import pytest

from seqlab.operators import transfer_sql as Q
from seqlab.plans import transfers as T
from tests.compare import assert_same_rows

CASES = [
    ("manifest_records", T.manifest_records, Q.MANIFEST_RECORDS_SQL),
    ("locations_by_sample", T.locations_by_sample, Q.LOCATIONS_BY_SAMPLE_SQL),
    ("manifest_locations", T.manifest_locations, Q.MANIFEST_LOCATIONS_SQL),
    ("manifest_rejects", T.manifest_rejects, Q.MANIFEST_REJECTS_SQL),
    ("manifest_duplicate_samples", T.manifest_duplicate_samples, Q.MANIFEST_DUPLICATE_SAMPLES_SQL),
    ("transfer_plan", T.transfer_plan, Q.TRANSFER_PLAN_SQL),
    ("transfer_plan_any_suffix", T.transfer_plan_any_suffix, Q.TRANSFER_PLAN_ANY_SUFFIX_SQL),
    ("transfer_file_selection", T.transfer_file_selection, Q.TRANSFER_FILE_SELECTION_SQL),
    ("missing_rawdata_files", T.missing_rawdata_files, Q.MISSING_RAWDATA_FILES_SQL),
    ("transfer_volume_per_manifest", T.transfer_volume_per_manifest,
     Q.TRANSFER_VOLUME_PER_MANIFEST_SQL),
    ("storage_usage_by_volume", T.storage_usage_by_volume, Q.STORAGE_USAGE_BY_VOLUME_SQL),
    ("top_storage_directories", T.top_storage_directories, Q.TOP_STORAGE_DIRECTORIES_SQL),
    ("storage_by_service", T.storage_by_service, Q.STORAGE_BY_SERVICE_SQL),
    ("manifest_catalog_check", T.manifest_catalog_check, Q.MANIFEST_CATALOG_CHECK_SQL),
    ("group_delivery_manifests", T.group_delivery_manifests, Q.GROUP_DELIVERY_MANIFESTS_SQL),
    ("sample_data_trace", T.sample_data_trace, Q.SAMPLE_DATA_TRACE_SQL),
    ("misdirected_transfer_files", T.misdirected_transfer_files, Q.MISDIRECTED_TRANSFER_FILES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, name, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)
