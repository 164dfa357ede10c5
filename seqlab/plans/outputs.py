"""Jobs that write their results: delivery report files and transfer
scripts.  Each returns the folders it wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlab.operators import audit, file_owners, manifest_checks, release, report, report_changes, transfer
from seqlab.session import checkpoint_dir
from seqlab.sources.catalog import Catalog, load_catalog, write_snapshot
from seqlab.sources.manifests import ID_HEADER, LOCATIONS_HEADER, read_manifests
from seqlab.sources.published import new_name, publish, published_folder
from seqlab.sources.schemas import CATALOG_SCHEMAS, ENTITY_TABLES
from seqlab.sources.sinks import write_reports, write_scripts, write_table


def write_delivery_reports(spark: SparkSession, catalog_dir: str, out_dir: str,
                           merged: bool = True, requests=None) -> dict[str, str]:
    """Write one CSV per reported group, plus the requests that could not be
    served (unknown or bad merge tokens, groups without lines, groups whose
    service gives an attribute twice).

    With ``merged`` every group is a request expanded through its merge list;
    otherwise each group reports on itself.  ``requests`` names the groups to
    report on, as ids or a DataFrame with an ``analysis_group_idx`` column.
    """
    cat = load_catalog(spark, catalog_dir)
    reports_dir = f"{out_dir}/reports"
    if merged:
        reports, skipped = report.merged_delivery_reports(cat, requests=requests)
        served = reports.drop("requested_idx").dropDuplicates([report.G, "row_no"])
        write_reports(served, reports_dir)
    else:
        cat = cat if requests is None else report.select_groups(cat, requests)
        write_reports(report.delivery_report(cat), reports_dir)
        skipped = report.empty_groups(cat).unionByName(report.conflicting_groups(cat))
    return {"reports": reports_dir, "skipped": write_table(skipped, f"{out_dir}/skipped")}


def write_delivery_manifests(spark: SparkSession, catalog_dir: str, out_dir: str) -> dict[str, str]:
    """Write the delivery manifest of every group, and the samples left out of them.

    Each group's CSV lies in a folder of its own: the header, an empty sub-header
    record and one record per sample name.  ``read_manifests(spark,
    f"{out}/manifests/*", "part-", [ID_HEADER, LOCATIONS_HEADER])`` reads them
    all for a transfer plan.
    """
    cat = load_catalog(spark, catalog_dir)
    _write_manifests(cat, f"{out_dir}/manifests")
    return {"manifests": f"{out_dir}/manifests", "left_out": write_table(manifest_checks.samples_left_out(cat), f"{out_dir}/left_out")}


def _write_manifests(cat: Catalog, out_dir: str) -> None:
    records = manifest_checks.group_delivery_manifests(cat).select(report.G, "record_no", "target_info", "data_cell")
    sub_headers = records.select(report.G).distinct().withColumn("record_no", F.lit(0))
    files = records.unionByName(sub_headers, allowMissingColumns=True) \
        .withColumnsRenamed({"target_info": ID_HEADER, "data_cell": LOCATIONS_HEADER})
    write_reports(files, out_dir, order_col="record_no")


def write_released_deliveries(spark: SparkSession, catalog_dir: str, out_dir: str) -> dict[str, str]:
    """Write report and manifest of every group whose delivery lacks nothing, and a list of what holds back the others.

    Groups that are held back get neither file.  Files of groups released by an
    earlier run stay.
    """
    cat = load_catalog(spark, catalog_dir)
    waiting = release.delivery_release(cat)
    ready = report.select_groups(cat, release.released_groups(cat, waiting))
    write_reports(report.delivery_report(ready), f"{out_dir}/reports")
    _write_manifests(ready, f"{out_dir}/manifests")
    return {"reports": f"{out_dir}/reports", "manifests": f"{out_dir}/manifests",
            "held_back": write_table(waiting.filter("not release"), f"{out_dir}/held_back")}


def write_withdrawal(spark: SparkSession, catalog_dir: str, out_dir: str, samples) -> dict[str, str]:
    """For withdrawn samples (ids, or a DataFrame with ``sample_idx``), write the files to delete, those that also hold
    data of samples that stay, and the manifests that fetch any of them."""
    if not isinstance(samples, DataFrame):
        samples = spark.createDataFrame([(i,) for i in samples], "sample_idx bigint")
    checkpoint_dir(spark)
    trace = file_owners.sample_data_trace(load_catalog(spark, catalog_dir))
    files = file_owners.withdrawn_files(trace, samples).checkpoint()
    lists = {"delete": files.filter("staying = 0").select("directory", "name", "size"),
             "shared": files.filter("staying > 0").select("directory", "name", "size", "withdrawn", "staying"),
             "sent": files.select(F.explode("manifests").alias("manifest"), "directory", "name")}
    return {name: write_table(rows, f"{out_dir}/{name}") for name, rows in lists.items()}


def reissue_reports(after: Catalog, out_dir: str, before: Catalog | None = None) -> DataFrame:
    """Write the reports that changed since ``before`` and publish the list of current reports, which it returns.

    The list names the folder of every group's latest report.  Unchanged reports
    keep theirs; a report left without rows is withdrawn by leaving it off the
    list.  Readers see a new list only when all its reports are written.  Without
    ``before`` every report is written and the list starts anew.
    """
    spark, root, name = after.spark, out_dir.rstrip("/"), new_name()
    chosen = after
    if before is not None:
        checkpoint_dir(spark)
        current = current_reports(spark, root)
        changed = report_changes.delivery_report_changes(before, after).select(report.G).distinct().checkpoint()
        chosen = report.select_groups(after, changed)
    write_reports(report.delivery_report(chosen), f"{root}/{name}/reports")
    issued = report.delivery_lines(chosen).join(report.conflicting_groups(chosen), report.G, "left_anti").select(report.G).distinct() \
        .withColumn("folder", F.concat(F.lit(f"{name}/reports/{report.G}="), F.col(report.G)))
    if before is not None:
        issued = issued.unionByName(current.join(changed, report.G, "left_anti"))
    issued.write.parquet(f"{root}/{name}/current")
    publish(spark, root, name)
    return current_reports(spark, root)


def current_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every group with a report and the folder of its latest one under ``out_dir``, as last published."""
    return spark.read.parquet(f"{published_folder(spark, out_dir.rstrip('/'))}/current")


def write_transfer_scripts(spark: SparkSession, manifest_dir: str, prefix: str,
                           columns: list[str], out_dir: str, user: str, host: str,
                           suffix: str = ".gz") -> dict[str, str]:
    """Read every manifest CSV under ``manifest_dir`` starting with
    ``prefix`` and write one shell script per manifest plus the rejects."""
    records = read_manifests(spark, manifest_dir, prefix, columns)
    plan = transfer.transfer_plan(records, user, host, suffix, with_commands=True)
    write_scripts(plan, f"{out_dir}/scripts")
    return {"scripts": f"{out_dir}/scripts", "rejects": write_table(transfer.manifest_rejects(records), f"{out_dir}/rejects")}


def write_catalog_snapshot(spark: SparkSession, catalog_dir: str, out_dir: str) -> dict[str, str]:
    """Read every catalog table with its declared schema (a mismatch fails
    the read) and publish one snapshot for the other jobs: entity tables
    without rows whose key is NULL or repeated, those rows under
    ``quarantine/``, and the per-table profile under ``profile``.

    ``published_catalog(spark, f"{out_dir}/snapshots")`` opens the latest one.
    """
    cat = load_catalog(spark, catalog_dir)
    trusted = {name: audit.trusted_rows(cat, name) if name in ENTITY_TABLES else cat.table(name) for name in CATALOG_SCHEMAS}
    name = new_name()
    out = {"quarantine": f"{out_dir}/quarantine/{name}", "profile": f"{out_dir}/profile/{name}"}
    for table in ENTITY_TABLES:
        audit.quarantine_rows(cat, table).write.parquet(f"{out['quarantine']}/{table}.parquet")
    audit.catalog_snapshot_load(cat).coalesce(1).write.parquet(out["profile"])
    return out | {"snapshot": write_snapshot(cat.with_tables(**trusted), f"{out_dir}/snapshots")}
