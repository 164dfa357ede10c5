"""Delivery manifests against the catalog: checking those that were sent, and making new ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqlab.functions.lists import join_sorted
from seqlab.functions.text import location_label
from seqlab.operators.lineage import G, library_sample_pairs, rollup_facts
from seqlab.operators.ordering import number_rows
from seqlab.operators.report import delivery_lines
from seqlab.operators.sequencing import run_index_kits
from seqlab.operators.transfer import manifest_locations, manifest_records
from seqlab.sources.catalog import Catalog

LISTED = ["manifest", "sample_id", "path"]


def manifest_catalog_check(cat: Catalog) -> DataFrame:
    """Compare the locations listed in every manifest with the sample's deliverable raw data, both ways.

    A listed location is ``ok`` when final raw data of one of the sample's
    libraries lies there, ``not deliverable`` when only other raw data of its runs
    does, else ``unrelated``; an id that names no sample is an ``unknown sample``.
    Deliverable locations of a manifest's samples that it leaves out are ``not listed``.
    """
    listed = manifest_locations(cat.manifest_record).filter("sample_id is not null and path is not null").select(*LISTED).distinct()
    senders = manifest_records(cat.manifest_record).filter("sample_id is not null").select("manifest", "sample_id").distinct()
    samples = cat.sample.select(F.col("idx").alias("sample_idx"), F.col("delivery_name").alias("sample_id")) \
        .join(senders.select("sample_id").distinct(), "sample_id", "left_semi")
    libraries = samples.join(library_sample_pairs(cat), "sample_idx").select("sample_id", "library_idx").distinct()

    deliverable = rollup_facts(cat).select("library_idx", "path").distinct()
    paths = cat.rawdata.select(F.col("fk_run_idx").alias("run_idx"), F.col("rawdata_path.path").alias("path")).distinct()
    linked = run_index_kits(cat).select("run_idx", "library_idx").join(paths, "run_idx").select("library_idx", "path").distinct()
    # Whatever is deliverable is also linked, so one row per sample and path says which it is.
    by_library = linked.withColumn("final", F.lit(False)).unionByName(deliverable.withColumn("final", F.lit(True)))
    found = libraries.join(by_library, "library_idx").groupBy("sample_id", "path").agg(F.max("final").alias("final")) \
        .filter("path is not null")
    known = samples.select("sample_id").distinct().withColumn("known", F.lit(True))
    status = F.when(F.col("known").isNull(), "unknown sample").when(F.col("final"), "ok") \
        .when(~F.col("final"), "not deliverable").otherwise("unrelated")
    checked = listed.join(known, "sample_id", "left").join(found, ["sample_id", "path"], "left").select(*LISTED, status.alias("status"))
    left_out = senders.join(found.filter("final"), "sample_id").join(listed, LISTED, "left_anti") \
        .select(*LISTED, F.lit("not listed").alias("status"))
    return checked.unionByName(left_out)


def _requested_libraries(cat: Catalog) -> DataFrame:
    return delivery_lines(cat).filter("library_idx is not null").select(G, "library_idx").distinct()


def _has_name():
    return F.trim(F.coalesce("delivery_name", F.lit(""))) != ""


def group_delivery_manifests(cat: Catalog) -> DataFrame:
    """For every group, the records of the manifest its transfer plan starts from.

    One record per delivery name of the samples behind the group's requested
    libraries, with all locations of these libraries' final raw data in the group,
    one per line, by server and path id.  Names that differ only in blanks or
    case have records of their own.
    """
    names = library_sample_pairs(cat).join(
        cat.sample.filter(_has_name()).select(F.col("idx").alias("sample_idx"), F.col("delivery_name").alias("target_info")), "sample_idx")
    places = rollup_facts(cat).select(G, "library_idx", "server_ip", "rawdata_path_idx",
                                      location_label(F.col("server_ip"), F.col("path")).alias("location")).distinct()
    delivered = _requested_libraries(cat).join(places.select(G, "library_idx").distinct(), [G, "library_idx"]).join(names, "library_idx")
    samples = delivered.groupBy(G, "target_info").agg(F.count_distinct("sample_idx").alias("samples"))
    located = delivered.select(G, "library_idx", "target_info").distinct() \
        .join(places.filter("location is not null"), [G, "library_idx"]) \
        .groupBy(G, "target_info", "location").agg(F.min(F.struct("server_ip", "rawdata_path_idx")).alias("first"))
    cells = located.groupBy(G, "target_info").agg(
        F.collect_list(F.struct(F.col("first").alias("key"), F.col("location").alias("value"))).alias("entries")) \
        .select(G, "target_info", join_sorted(F.col("entries"), "\n").alias("data_cell"))
    numbered = number_rows(cells.join(samples, [G, "target_info"]), [G], ["target_info"], out="record_no")
    return numbered.select(G, F.col("record_no").cast("int").alias("record_no"), "target_info", "data_cell", "samples")


def samples_left_out(cat: Catalog) -> DataFrame:
    """Requested libraries' samples that no record of the group's manifest stands for, with the reason:
    ``no sample``, ``no name``, ``no output`` (no final raw data in the group) or ``no location``."""
    located = rollup_facts(cat).groupBy(G, "library_idx").agg(
        F.max(F.col("server_ip").isNotNull() & F.col("path").isNotNull()).alias("located"))
    samples = library_sample_pairs(cat).join(cat.sample.select(F.col("idx").alias("sample_idx"), "delivery_name"), "sample_idx")
    reason = F.when(F.col("sample_idx").isNull(), "no sample").when(~_has_name(), "no name") \
        .when(F.col("located").isNull(), "no output").when(~F.col("located"), "no location")
    return _requested_libraries(cat).join(samples, "library_idx", "left").join(located, [G, "library_idx"], "left") \
        .select(G, "library_idx", "sample_idx", "delivery_name", reason.alias("reason")).filter("reason is not null")
