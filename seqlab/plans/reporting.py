"""Report jobs over a catalog location: each takes ``(spark, catalog_dir)``
and returns the job's DataFrame.  Reports with row numbers run part of their
work while it is built; the others run nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlab.operators import flow_cells, lineage, order_progress, release, report, summary
from seqlab.operators.lineage import G
from seqlab.sources.catalog import load_catalog


def run_facts(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Each eligible (group, library, flow cell, run, seq, path, starter) combination."""
    return lineage.run_facts(load_catalog(spark, catalog_dir))


def analysis_routes(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The route by which each analysis reaches its sample."""
    return lineage.analysis_routes(load_catalog(spark, catalog_dir))


def sample_only_analyses(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per group, samples analysed without a library."""
    return lineage.sample_only_analyses(load_catalog(spark, catalog_dir))


def library_samples(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per library, its samples and their delivery names in sample order."""
    return summary.library_samples(load_catalog(spark, catalog_dir))


def service_attributes(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per service, its species and service output, flagging repeated attributes."""
    return summary.service_attributes(load_catalog(spark, catalog_dir))


def project_customer_classes(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per project, its customers' classes and the top priority class."""
    return summary.project_customer_classes(load_catalog(spark, catalog_dir))


def _sums(spark, catalog_dir):
    cat = load_catalog(spark, catalog_dir)
    return summary.library_sums(lineage.rollup_facts(cat), lineage.library_attributes(cat))


def library_yield(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per group and library: bases, reads, planned output and real output."""
    sums = summary.yield_columns(_sums(spark, catalog_dir))
    return sums.select(G, "library_idx", "totalbases", "totalreads", "planned_output",
                       "real_output")


def library_quality_verdict(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per group and library: uncalled-base rate, mate quality rates and verdict."""
    q = summary.quality_columns(_sums(spark, catalog_dir))
    return q.select(G, "library_idx", "paired", "n_rate", "q30_more_bases_rate_r1",
                    "q30_more_bases_rate_r2", "q20_more_bases_rate_r1",
                    "q20_more_bases_rate_r2", "qc_result")


def _lists(spark, catalog_dir, *kinds):
    cat = load_catalog(spark, catalog_dir)
    return summary.library_lists(lineage.rollup_facts(cat), lineage.library_attributes(cat), kinds)


def library_kit_and_lengths(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per group and library, the ordered distinct kits and read lengths."""
    return _lists(spark, catalog_dir, "kit_array", "readlength_array").select(
        G, "library_idx", "kit_array", "readlength_array")


def library_lane_labels(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per group and library, the ordered distinct flow-cell lane labels."""
    return _lists(spark, catalog_dir, "fastqc_array").select(G, "library_idx", "fastqc_array")


def library_rawdata_locations(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per group and library, the ordered distinct storage locations."""
    return _lists(spark, catalog_dir, "rawdata_path_array").select(
        G, "library_idx", "rawdata_path_array", F.col("locations").cast("bigint").alias("locations"))


def delivery_lines(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Every delivery request line of each group's delivery group."""
    return report.delivery_lines(load_catalog(spark, catalog_dir))


def empty_groups(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Groups whose report would have no rows, with the reason."""
    return report.empty_groups(load_catalog(spark, catalog_dir))


def delivery_report(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The delivery QC report of every group, numbered per group."""
    return report.delivery_report(load_catalog(spark, catalog_dir))


def expand_merged_groups(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Every group as a request, expanded one level through its merge list."""
    return report.expand_merged_groups(load_catalog(spark, catalog_dir))


def merged_delivery_reports(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Each request's reports after merge-list expansion."""
    reports, _skipped = report.merged_delivery_reports(load_catalog(spark, catalog_dir))
    return reports


def library_qc_summary(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per group, the library summary behind the report plus sample-only rows."""
    return report.library_qc_summary(load_catalog(spark, catalog_dir))


def flow_cell_failure_impact(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per flow cell, the bases and verdicts that would change if it were declared failed."""
    return flow_cells.flow_cell_failure_impact(load_catalog(spark, catalog_dir))


def ordered_output_reached(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per group and library, when its output first reached the ordered amount."""
    return order_progress.ordered_output_reached(load_catalog(spark, catalog_dir))


def requested_delivery_reports(spark: SparkSession, catalog_dir: str, requests) -> DataFrame:
    """The reports of some requested groups (ids, or a DataFrame of them) and the groups they list."""
    reports, _skipped = report.merged_delivery_reports(load_catalog(spark, catalog_dir), requests=requests)
    return reports


def delivery_release(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Every waiting library with what holds it back, and whether its delivery group can be released."""
    return release.delivery_release(load_catalog(spark, catalog_dir))
