"""Which deliveries can go out: every waiting library has output, quality, its ordered amount and stored files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqlab.operators.audit import LINE_STATUSES, resequencing_reason
from seqlab.operators.lineage import G, library_attributes, rollup_facts
from seqlab.operators.report import select_groups
from seqlab.operators.storage import file_stems, library_name_stems
from seqlab.operators.summary import KEY, library_sums, quality_columns, service_attributes
from seqlab.session import checkpoint_dir
from seqlab.sources.catalog import Catalog

DELIVERY = "delivery_group_idx"


def _groups(cat: Catalog) -> DataFrame:
    return cat.analysis_group.filter("fk_auto_delivery_group_idx is not null").select(
        F.col("idx").alias(G), F.col("fk_auto_delivery_group_idx").alias(DELIVERY), F.col("fk_service_idx").alias("service_idx"))


def _filled_folders(places: DataFrame, cat: Catalog, suffix: str) -> DataFrame:
    """The distinct (library_idx, directory) of ``places`` that hold a non-empty file of the library."""
    stored = file_stems(cat.rawdata_file.filter((F.col("size") > 0) & F.endswith("name", F.lit(suffix))), cat.sample).select("directory", "stem")
    return places.select("library_idx", "directory").distinct().join(library_name_stems(cat), "library_idx") \
        .join(stored, ["directory", "stem"], "left_semi").select("library_idx", "directory").distinct()


def delivery_release(cat: Catalog, suffix: str = ".gz") -> DataFrame:
    """Every waiting library of every delivery group with the first thing it lacks, and whether the group can be released.

    ``blocker`` is ``no output``, ``resequence`` (no analysis group of the delivery
    has enough good output), ``missing file`` (a folder of its output holds none of
    its files) or NULL.  One blocker holds back the whole delivery group, and so
    does a service that gives an attribute twice.  The blockers are checkpointed.
    """
    checkpoint_dir(cat.spark)
    waiting = cat.auto_delivery_group_detail.filter(F.col("status") == LINE_STATUSES["waiting"]) \
        .select(F.col("fk_auto_delivery_group_idx").alias(DELIVERY), F.col("fk_library_idx").alias("library_idx")).distinct()
    groups = _groups(cat)
    asked = groups.join(waiting, DELIVERY).select(DELIVERY, *KEY)
    facts = rollup_facts(select_groups(cat, asked.select(G))).join(asked.select(*KEY), KEY, "left_semi")

    sums = quality_columns(library_sums(facts, library_attributes(cat)))
    good = F.col("qc_result").isNotNull() & resequencing_reason().isNull()
    judged = asked.join(sums.select(*KEY, good.alias("good")), KEY).groupBy(DELIVERY, "library_idx").agg(F.max("good").alias("good"))

    places = facts.select(*KEY, F.rtrim("path").alias("directory")).distinct()
    lacking = places.join(_filled_folders(places, cat, suffix), ["library_idx", "directory"], "left_anti").select(*KEY).distinct() \
        .join(asked, KEY).select(DELIVERY, "library_idx").distinct().withColumn("lacking", F.lit(True))

    blocker = F.when(F.col("good").isNull(), "no output").when(~F.col("good"), "resequence").when(F.col("lacking"), "missing file")
    lines = waiting.join(judged, [DELIVERY, "library_idx"], "left").join(lacking, [DELIVERY, "library_idx"], "left") \
        .select(DELIVERY, "library_idx", blocker.alias("blocker")).checkpoint()
    conflicts = groups.join(service_attributes(cat).filter("conflict"), "service_idx", "left_semi").select(DELIVERY)
    held = lines.filter("blocker is not null").select(DELIVERY).unionByName(conflicts).distinct().withColumn("_held", F.lit(True))
    return lines.join(held, DELIVERY, "left").select(DELIVERY, "library_idx", "blocker", F.col("_held").isNull().alias("release"))


def released_groups(cat: Catalog, release: DataFrame) -> DataFrame:
    """The analysis groups of the delivery groups that ``release`` lets go."""
    return _groups(cat).join(release.filter("release").select(DELIVERY), DELIVERY, "left_semi").select(G)
