"""What changed between the delivery reports of two catalog snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqlab.operators.report import REPORT_COLUMNS, report_rows
from seqlab.operators.summary import KEY
from seqlab.sources.catalog import Catalog


def delivery_report_changes(before: Catalog, after: Catalog) -> DataFrame:
    """Every (group, library) whose report rows differ between two catalogs, with what changed.

    Rows are compared as bags: order doesn't count, repeats do.  ``change`` is
    ``added``, ``removed`` or ``changed``; ``changed_columns`` names the columns
    whose own values differ, which can be none if values only moved between rows.

    Both reports are counted by whole row first.  Only rows whose counts differ
    are split into their columns, so the work after that grows with the changes.
    """
    sides = [report_rows(cat).withColumns({"before": F.lit(1 - n), "after": F.lit(n)}) for n, cat in enumerate((before, after))]
    rows = sides[0].unionByName(sides[1]).groupBy(*KEY, *REPORT_COLUMNS).agg(F.sum("before").alias("before"), F.sum("after").alias("after"))

    item = lambda column, value: F.struct(F.lit(column).cast("string").alias("column"), F.col(value).cast("string").alias("value"))
    whole = item(None, "qc_result")  # stands for the row itself
    differs = F.col("before") != F.col("after")
    items = rows.select(*KEY, "before", "after", differs.alias("differs"), F.explode(
        F.when(differs, F.array(whole, *(item(c, c) for c in REPORT_COLUMNS))).otherwise(F.array(whole))).alias("item"))
    values = items.groupBy(*KEY, "item.column", "item.value").agg(
        F.sum("before").alias("before"), F.sum("after").alias("after"), F.max("differs").alias("differs"))

    row = F.col("column").isNull()
    pairs = values.groupBy(*KEY).agg(
        F.max("differs").alias("differs"),
        F.sum(F.when(row, F.col("before"))).alias("before"), F.sum(F.when(row, F.col("after"))).alias("after"),
        F.sort_array(F.collect_set(F.when(F.col("before") != F.col("after"), F.col("column")))).alias("columns"),
        *(F.max(F.when(row & (F.col(side) > 0), F.col("value"))).alias(f"qc_result_{side}") for side in ("before", "after")))
    change = F.when(F.col("before") == 0, "added").when(F.col("after") == 0, "removed").otherwise("changed")
    return pairs.filter("differs").withColumn("change", change).select(
        *KEY, "change", F.when(F.col("change") == "changed", F.col("columns")).alias("changed_columns"), "qc_result_before", "qc_result_after")
