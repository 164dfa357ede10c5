"""The catalog built from the lab database's own normalised tables.

The lab keeps 26 tables with many-to-many bridges.  :func:`fold_tables` takes
them as DataFrames, from whatever source Spark reads, and folds the bridges
into the lists and structs of the catalog schemas, so every job runs on them
directly or on a snapshot written with ``write_snapshot``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seqlab.sources.catalog import Catalog
from seqlab.sources.schemas import CATALOG_SCHEMAS

RELATIONAL_TABLES = (
    "project", "person_project", "service", "service_descriptor", "service_descriptor_template",
    "analysis_group", "analysis_analysis_group", "analysis", "auto_delivery_group",
    "auto_delivery_group_detail", "library", "library_library_group", "library_group",
    "library_index", "sample", "sample_qc", "sample_qc_library", "sample_sample_qc", "run",
    "run_analysis", "run_run_group", "run_group", "rawdata", "rawdata_group", "rawdata_path", "seq",
)
# Tables that come from files, not from the database; passed through if given.
FILE_TABLES = ("manifest_record", "rawdata_file")


def _struct(name: str, table: str) -> Column:
    """The columns of a catalog struct or list element, as a struct."""
    kind = CATALOG_SCHEMAS[table][name].dataType
    fields = kind if isinstance(kind, StructType) else kind.elementType
    return F.struct(*[F.col(f.name) for f in fields])


def _members(links: DataFrame, owner: str, member: Column, name: str, repeats: bool = False) -> DataFrame:
    """Per ``owner`` id its members as a sorted list, each once unless ``repeats``."""
    collect = F.collect_list if repeats else F.collect_set
    return links.groupBy(F.col(owner).alias("idx")).agg(F.array_sort(collect(member)).alias(name))


def _existing(links: DataFrame, column: str, target: DataFrame) -> DataFrame:
    """The rows whose ``column`` names an id of ``target``."""
    return links.join(target.select(F.col("idx").alias(column)), column, "left_semi")


def _with_lists(entities: DataFrame, *lists: DataFrame) -> DataFrame:
    """Entities with their member lists; an entity without members gets an empty list."""
    for members in lists:
        name = members.columns[-1]
        kind = members.schema[name].dataType
        entities = entities.join(members, "idx", "left").withColumn(name, F.coalesce(name, F.array().cast(kind)))
    return entities


def _conform(name: str, df: DataFrame) -> DataFrame:
    """The declared columns in their declared types.  Only ``created_at`` may be missing, and is then NULL."""
    missing = [f.name for f in CATALOG_SCHEMAS[name] if f.name not in df.columns and f.name != "created_at"]
    if missing:
        raise ValueError(f"table {name} lacks the columns {', '.join(missing)}")
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in CATALOG_SCHEMAS[name]])


def fold_tables(tables: Mapping[str, DataFrame]) -> Catalog:
    """A catalog over the normalised lab tables, given by name.

    Ids that a bridge names but no table holds are left out, and so are
    services without a project, delivery lines without a delivery group and
    raw data without a batch or path, none of which can be reported on.
    """
    if absent := [name for name in RELATIONAL_TABLES if name not in tables]:
        raise ValueError(f"missing tables: {', '.join(absent)}")
    t = dict(tables)

    runs_of_analysis = _members(t["run_analysis"], "fk_analysis_idx", F.col("fk_run_idx"), "run_idxs")
    analyses_of_group = _members(t["analysis_analysis_group"], "fk_analysis_group_idx", F.col("fk_analysis_idx"), "analysis_idxs")
    batches = t["library_library_group"].join(t["library_group"], F.col("fk_library_group_idx") == F.col("idx"))
    qc_of_library = _existing(t["sample_qc_library"], "fk_sample_qc_idx", t["sample_qc"])
    qc_of_sample = _existing(t["sample_sample_qc"], "fk_sample_qc_idx", t["sample_qc"])
    flow_cells = t["run_run_group"].join(t["run_group"], F.col("fk_run_group_idx") == F.col("idx"))
    attributes = t["service_descriptor"].join(t["service_descriptor_template"], F.col("fk_service_descriptor_template_idx") == F.col("idx"))

    def referred(name: str) -> DataFrame:
        """A table that others refer to, as one struct column beside its id."""
        owner = "run" if name == "library_index" else "rawdata"
        return t[name].select(F.col("idx").alias(f"fk_{name}_idx"), _struct(name, owner).alias(name))

    folded = {
        "analysis_group": _with_lists(t["analysis_group"], analyses_of_group),
        "analysis": _with_lists(t["analysis"], runs_of_analysis),
        "library": _with_lists(t["library"], _members(batches, "fk_library_idx", _struct("library_groups", "library"), "library_groups"),
                               _members(qc_of_library, "fk_library_idx", F.col("fk_sample_qc_idx"), "sample_qc_idxs")),
        "sample": _with_lists(t["sample"], _members(qc_of_sample, "fk_sample_idx", F.col("fk_sample_qc_idx"), "sample_qc_idxs")),
        "run": _with_lists(t["run"].join(referred("library_index"), "fk_library_index_idx", "left"),
                           _members(flow_cells, "fk_run_idx", _struct("run_groups", "run"), "run_groups")),
        "seq": t["seq"],
        "rawdata": t["rawdata"].join(referred("rawdata_group"), "fk_rawdata_group_idx").join(referred("rawdata_path"), "fk_rawdata_path_idx"),
        # An attribute given twice must stay visible as a conflict.
        "service": _with_lists(_existing(t["service"], "fk_project_idx", t["project"]),
                               _members(attributes, "fk_service_idx", _struct("descriptors", "service"), "descriptors", repeats=True)),
        "person_project": t["person_project"],
        "auto_delivery_group_detail": _existing(t["auto_delivery_group_detail"], "fk_auto_delivery_group_idx", t["auto_delivery_group"]),
        **{name: t[name] for name in FILE_TABLES if name in t},
    }
    return Catalog(t["run"].sparkSession, None, tables={name: _conform(name, df) for name, df in folded.items()})
