"""Sequencing, catalog-health and QC-analytics jobs over a catalog location:
each takes ``(spark, catalog_dir)`` and returns the job's DataFrame.  The two
graph jobs run their rounds while it is built; the others run nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seqlab.operators import audit, flow_cells, graph, sequencing
from seqlab.operators.lineage import library_attributes, rollup_facts
from seqlab.operators.summary import library_sums, quality_columns, yield_columns
from seqlab.sources.catalog import load_catalog


def seq_quality_rates(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per seq, bases per mate and its quality and uncalled-base rates."""
    return sequencing.seq_quality_rates(load_catalog(spark, catalog_dir))


def flow_cell_qc(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per flow cell, runs, lanes, final bases and reads, and its Q30 share."""
    return sequencing.flow_cell_qc(load_catalog(spark, catalog_dir))


def lane_yield(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per flow cell and lane, runs, bases, reads and share of the cell."""
    return sequencing.lane_yield(load_catalog(spark, catalog_dir))


def index_collisions(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Runs on one flow cell and lane sharing a barcode pair."""
    return sequencing.index_collisions(load_catalog(spark, catalog_dir))


def barcode_mismatches(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Runs whose used barcodes differ from their index's."""
    return sequencing.barcode_mismatches(load_catalog(spark, catalog_dir))


def missing_final_rawdata(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Listed runs in use without final raw data."""
    return sequencing.missing_final_rawdata(load_catalog(spark, catalog_dir))


def superseded_rawdata(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per run, superseded seqs still linked beside final ones."""
    return sequencing.superseded_rawdata(load_catalog(spark, catalog_dir))


def daily_sequencing_output(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per load day, seqs, bases, reads and zero-base seqs."""
    return sequencing.daily_sequencing_output(load_catalog(spark, catalog_dir))


def planned_output_calibration(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Least-squares fit of delivered on planned gigabases per layout."""
    return sequencing.planned_output_calibration(load_catalog(spark, catalog_dir))


def run_index_kits(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per run and library, the barcode index and resolved kit."""
    return sequencing.run_index_kits(load_catalog(spark, catalog_dir))


def catalog_snapshot_load(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per catalog table, row counts and key problems."""
    return audit.catalog_snapshot_load(load_catalog(spark, catalog_dir))


def dangling_references(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per reference between tables, values naming no existing id."""
    return audit.dangling_references(load_catalog(spark, catalog_dir))


def double_counted_seq(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Seqs a group-library total counts more than once."""
    return audit.double_counted_seq(load_catalog(spark, catalog_dir))


def orphan_delivery_lines(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Delivery lines a report shows without metrics."""
    return audit.orphan_delivery_lines(load_catalog(spark, catalog_dir))


def request_read_mismatch(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Delivery lines requesting another layout than was sequenced."""
    return audit.request_read_mismatch(load_catalog(spark, catalog_dir))


def _rolled(cat):
    return quality_columns(yield_columns(_sums(cat)))


def _sums(cat):
    return library_sums(rollup_facts(cat), library_attributes(cat))


def kit_qc_rates(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per library kit, group-library verdict counts and pass rate."""
    cat = load_catalog(spark, catalog_dir)
    return audit.kit_qc_rates(_rolled(cat), cat)


def group_qc_overview(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per group, libraries passing, failing or undecided, and their bases."""
    return audit.group_qc_overview(_rolled(load_catalog(spark, catalog_dir)))


def yield_shortfall(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Group-library pairs delivered less than the ordered output."""
    return audit.yield_shortfall(_sums(load_catalog(spark, catalog_dir)))


def resequencing_candidates(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Group-library pairs that failed QC or fall short of the order."""
    return audit.resequencing_candidates(_rolled(load_catalog(spark, catalog_dir)))


def pending_libraries(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Overdue libraries with no eligible sequencing output."""
    return audit.pending_libraries(load_catalog(spark, catalog_dir))


def library_completion_lag(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per library, first output time against expected completion."""
    return audit.library_completion_lag(load_catalog(spark, catalog_dir))


def approx_distinct_libraries_per_flow_cell(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per flow cell, an estimate of its distinct libraries."""
    return audit.approx_distinct_libraries_per_flow_cell(load_catalog(spark, catalog_dir))


def approx_q30_quantiles_by_kit(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per kit, approximate median and 90th percentile Q30 share."""
    return audit.approx_q30_quantiles_by_kit(load_catalog(spark, catalog_dir))


def merge_group_closure(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Merged groups resolved through nested merge lists to their leaves."""
    return graph.merge_group_closure(load_catalog(spark, catalog_dir))


def sample_pool_components(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Libraries grouped into components connected through samples."""
    return graph.sample_pool_components(load_catalog(spark, catalog_dir))


def delivery_status_by_group(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per group, delivery lines by status and with metrics."""
    return audit.delivery_status_by_group(load_catalog(spark, catalog_dir))


def delivery_name_collisions(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Delivery names shared by different samples in a delivery group."""
    return audit.delivery_name_collisions(load_catalog(spark, catalog_dir))


def index_kit_usage(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per barcode-index kit, runs, flow cells, libraries and mismatches."""
    return sequencing.index_kit_usage(load_catalog(spark, catalog_dir))


def service_output_shortfall(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per group, the ordered service output against what was delivered."""
    return audit.service_output_shortfall(load_catalog(spark, catalog_dir))


def late_rawdata_links(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per volume and month, raw-data links made late and the longest lag."""
    return sequencing.late_rawdata_links(load_catalog(spark, catalog_dir))


def flow_cell_load_span(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per flow cell, when its final outputs were loaded and how many came late."""
    return flow_cells.flow_cell_load_span(load_catalog(spark, catalog_dir))
