"""Declared schemas of the lab catalog export, the manifests and the storage
listing.

Every table is read with its declared schema, never an inferred one, so a
changed column type fails the scan instead of silently changing results.
Bridge tables of the lab database arrive folded into lists (``*_idxs``,
``run_groups``, ``library_groups``) or structs (``library_index``,
``rawdata_group``, ``rawdata_path``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _f(name, dtype, nullable=True):
    return StructField(name, dtype, nullable)


S = StringType()
L = LongType()
I = IntegerType()
TS = TimestampNTZType()
AMOUNT = DecimalType(18, 4)

ANALYSIS_GROUP = StructType([
    _f("idx", L), _f("fk_service_idx", L), _f("fk_auto_delivery_group_idx", L),
    _f("merge_analysis_group_indexes", S), _f("analysis_idxs", ArrayType(L)),
    _f("created_at", TS),
])

ANALYSIS = StructType([
    _f("idx", L), _f("fk_library_idx", L), _f("fk_sample_idx", L), _f("is_pure", I),
    _f("run_idxs", ArrayType(L)),
])

LIBRARY_GROUP = StructType([_f("idx", L), _f("started_by", S)])

LIBRARY = StructType([
    _f("idx", L), _f("fk_sample_idx", L), _f("name", S), _f("kit", S), _f("alias_kit", S),
    _f("is_pure", I), _f("library_output", AMOUNT), _f("request_library_size", I),
    _f("library_size", I), _f("expected_completion_at", TS),
    _f("library_groups", ArrayType(LIBRARY_GROUP)), _f("sample_qc_idxs", ArrayType(L)),
])

SAMPLE = StructType([
    _f("idx", L), _f("delivery_name", S), _f("sample_qc_idxs", ArrayType(L)),
])

LIBRARY_INDEX = StructType([
    _f("idx", L), _f("kit", S), _f("i7_name", S), _f("i5_name", S),
    _f("i7_sequence", S), _f("i5_sequence", S),
])

RUN_GROUP = StructType([
    _f("idx", L), _f("read", S), _f("flow_cell_id", S), _f("status", S),
])

RUN = StructType([
    _f("idx", L), _f("name", S), _f("lane", I), _f("is_use", I),
    _f("used_i7_sequence", S), _f("used_i5_sequence", S),
    _f("planned_output", AMOUNT), _f("add_output", AMOUNT),
    _f("r1_report_path", S), _f("r2_report_path", S),
    _f("library_index", LIBRARY_INDEX), _f("run_groups", ArrayType(RUN_GROUP)),
])

SEQ = StructType([
    _f("idx", L), _f("readlength", S), _f("readlength_1", I), _f("readlength_2", I),
    _f("totalbases", L), _f("totalreads", L), _f("n_count", L),
    _f("q30_more_bases_R1", L), _f("q30_more_bases_R2", L),
    _f("q20_more_bases_R1", L), _f("q20_more_bases_R2", L),
    _f("q30_more_reads_R1", L), _f("q30_more_reads_R2", L),
    _f("q20_more_reads_R1", L), _f("q20_more_reads_R2", L),
    _f("created_at", TS),
])

RAWDATA = StructType([
    _f("fk_run_idx", L), _f("fk_seq_idx", L),
    _f("rawdata_group", StructType([_f("idx", L), _f("is_final", I)])),
    _f("rawdata_path", StructType([_f("idx", L), _f("path", S), _f("server_ip", S)])),
    _f("created_at", TS),
])

SERVICE = StructType([
    _f("idx", L), _f("fk_project_idx", L),
    _f("descriptors", ArrayType(StructType([_f("domain", S), _f("value", S)]))),
])

PERSON_PROJECT = StructType([
    _f("fk_project_idx", L), _f("relation_customer", S), _f("customer_class", S),
])

AUTO_DELIVERY_GROUP_DETAIL = StructType([
    _f("fk_auto_delivery_group_idx", L), _f("fk_library_idx", L),
    _f("request_trimming", S), _f("request_read", S), _f("status", S),
])

MANIFEST_RECORD = StructType([
    _f("manifest", S), _f("record_no", I), _f("target_info", S), _f("data_cell", S),
    _f("remark", S),
])

RAWDATA_FILE = StructType([
    _f("directory", S), _f("name", S), _f("size", L), _f("modified_at", TS),
])

CATALOG_SCHEMAS: dict[str, StructType] = {
    "analysis_group": ANALYSIS_GROUP,
    "analysis": ANALYSIS,
    "library": LIBRARY,
    "sample": SAMPLE,
    "run": RUN,
    "seq": SEQ,
    "rawdata": RAWDATA,
    "service": SERVICE,
    "person_project": PERSON_PROJECT,
    "auto_delivery_group_detail": AUTO_DELIVERY_GROUP_DETAIL,
    "manifest_record": MANIFEST_RECORD,
    "rawdata_file": RAWDATA_FILE,
}

# Entity tables whose first column is a unique key.
ENTITY_TABLES = ("analysis_group", "analysis", "library", "sample", "run", "seq", "service")
