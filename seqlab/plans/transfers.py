"""Transfer-plan and storage jobs over a catalog location: each takes
``(spark, catalog_dir)`` and returns the job's DataFrame.  Transfer plans, whose
lines are numbered, run part of their work while it is built.

The plan parameters (login, transfer host and file suffix) are arguments of
the operators; these jobs use the lab's defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seqlab.operators import file_owners, manifest_checks, storage, transfer
from seqlab.sources.catalog import load_catalog

TRANSFER_USER = "deliver"
TRANSFER_HOST = "xfer.example"
RAW_SUFFIX = ".gz"


def _records(spark, catalog_dir):
    return load_catalog(spark, catalog_dir).manifest_record


def _listing(spark, catalog_dir):
    return load_catalog(spark, catalog_dir).rawdata_file


def manifest_records(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Every manifest's data records after its sub-header record."""
    return transfer.manifest_records(_records(spark, catalog_dir))


def manifest_locations(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Each location line of each record with its path and status."""
    return transfer.manifest_locations(_records(spark, catalog_dir))


def manifest_rejects(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Records and location lines a transfer plan cannot use, with reasons."""
    return transfer.manifest_rejects(_records(spark, catalog_dir))


def locations_by_sample(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """For each record, the location cells of all records with its id."""
    return transfer.locations_by_sample(_records(spark, catalog_dir))


def manifest_duplicate_samples(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Ids repeated on several records of one manifest."""
    return transfer.manifest_duplicate_samples(_records(spark, catalog_dir))


def transfer_plan(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Plan fetching each sample's compressed raw files."""
    return transfer.transfer_plan(_records(spark, catalog_dir), TRANSFER_USER, TRANSFER_HOST,
                                  RAW_SUFFIX)


def transfer_plan_any_suffix(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Plan fetching every file whose name starts with the sample id."""
    return transfer.transfer_plan(_records(spark, catalog_dir), TRANSFER_USER, TRANSFER_HOST, "")


def transfer_file_selection(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Stored files each copy step fetches, flagging colliding targets."""
    return transfer.transfer_file_selection(_records(spark, catalog_dir),
                                            _listing(spark, catalog_dir), RAW_SUFFIX)


def missing_rawdata_files(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Copy steps that match no stored file."""
    return transfer.missing_rawdata_files(_records(spark, catalog_dir),
                                          _listing(spark, catalog_dir), RAW_SUFFIX)


def transfer_volume_per_manifest(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per manifest, samples, files, bytes and colliding files to move."""
    return transfer.transfer_volume_per_manifest(_records(spark, catalog_dir),
                                                 _listing(spark, catalog_dir), RAW_SUFFIX)


def storage_usage_by_volume(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per storage volume, directories, files, bytes and empty files."""
    return storage.storage_usage_by_volume(_listing(spark, catalog_dir))


def top_storage_directories(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The twenty directories holding the most bytes."""
    return storage.top_storage_directories(_listing(spark, catalog_dir))


def storage_by_service(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per customer order, the stored files and bytes its raw data occupies."""
    return storage.storage_by_service(load_catalog(spark, catalog_dir))


def manifest_catalog_check(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Listed locations against each sample's deliverable raw data, in both directions."""
    return manifest_checks.manifest_catalog_check(load_catalog(spark, catalog_dir))


def group_delivery_manifests(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """For every group, the records of the delivery manifest for its requested libraries."""
    return manifest_checks.group_delivery_manifests(load_catalog(spark, catalog_dir))


def sample_data_trace(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Every sample with all stored files that hold its data and the manifests that fetch them."""
    return file_owners.sample_data_trace(load_catalog(spark, catalog_dir), RAW_SUFFIX)


def misdirected_transfer_files(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Files a transfer would fetch for a sample id that their names do not belong to."""
    return file_owners.misdirected_transfer_files(load_catalog(spark, catalog_dir), RAW_SUFFIX)
