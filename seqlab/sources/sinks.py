"""Writing reports and transfer scripts.

Each group's report and each manifest's script is one partition folder
written by a single task in row order.  Writes use dynamic partition
overwrite, so a rerun after a stop replaces the folders of the groups or
manifests it writes, whole, and leaves the others alone.  An empty result
therefore changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqlab.operators.lineage import G
from seqlab.sources.published import new_name

# CSV options that keep values exactly: NULL as an empty field, empty text
# quoted, and leading or trailing blanks (a lane label ends in one) kept.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "emptyValue": '""',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_reports(report: DataFrame, out_dir: str, order_col: str = "row_no",
                  key: str = G) -> None:
    """One CSV per group under ``<out_dir>/<key>=<id>/``, header first and
    rows in ``order_col`` order; the key and order columns are not written.
    Files of groups that ``report`` does not hold stay as they are."""
    columns = [c for c in report.columns if c not in (key, order_col)]
    (report.repartition(key).sortWithinPartitions(key, order_col)
     .select(key, *columns)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .options(**CSV_OPTIONS).partitionBy(key).csv(out_dir))


def write_table(df: DataFrame, out_dir: str) -> str:
    """A side table (skipped requests, empty groups, rejects) as CSV in a new
    folder under ``out_dir``, in as many parts as the tasks that make it."""
    target = f"{out_dir}/{new_name()}"
    df.write.options(**CSV_OPTIONS).csv(target)
    return target


def write_scripts(plan: DataFrame, out_dir: str) -> None:
    """One shell script per manifest under ``<out_dir>/manifest=<name>/``:
    its ``command`` lines in ``line_no`` order.  Scripts of manifests that the
    plan does not hold stay as they are."""
    (plan.repartition("manifest").sortWithinPartitions("manifest", "line_no")
     .select("manifest", F.col("command").alias("value"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("manifest").text(out_dir))
