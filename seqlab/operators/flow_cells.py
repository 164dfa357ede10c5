"""Flow cells: what a delivery would lose if one were declared failed, and how their data trickled in.

Sums over a library's facts can be taken apart again: its totals less those of
one flow cell are the totals of the others.  So every flow cell is taken out in
one pass, from one row per (group, library, flow cell), without rolling up the
facts once for each.  Two things do not subtract and are kept beside the sums:
how many flow cells have a value at all, since a sum of none is NULL, and the
layouts of a library's two lowest flow cells, one of which is lowest without
the failed one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqlab.operators.lineage import G, library_attributes, rollup_facts
from seqlab.operators.summary import KEY, SUMMED, quality_columns, with_mate_bases
from seqlab.sources.catalog import Catalog

_MEASURES = {name: col for name, col in SUMMED.items() if name not in ("totalreads", "planned_output")}


def flow_cell_failure_impact(cat: Catalog) -> DataFrame:
    """Per flow cell and (group, library) with facts on it: the bases lost with
    it and left on others, the verdict now and without it, and whether they differ.

    A library without facts elsewhere has no verdict and no bases left.  Bases
    count once per fact, as in the library yield.
    """
    cells = with_mate_bases(rollup_facts(cat)).groupBy(*KEY, "run_group_idx").agg(
        *[F.sum(col).alias(name) for name, col in _MEASURES.items()], F.max("pe").alias("pe"))
    # Windows over a library's flow cells: few rows, however many facts lie behind them.
    pair = Window.partitionBy(*KEY)
    in_order = pair.orderBy("run_group_idx").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    lowest, second = F.first("pe").over(in_order), F.nth_value("pe", 2).over(in_order)

    def others(name):
        rest = F.sum(name).over(pair) - F.coalesce(F.col(name), F.lit(0))
        return F.when(F.count(name).over(pair) > F.col(name).isNotNull().cast("int"), rest)

    is_lowest = F.col("run_group_idx") == F.min("run_group_idx").over(pair)
    both = cells.select(
        *KEY, "run_group_idx", F.col("totalbases").alias("lost_bases"),
        F.struct(*[F.sum(name).over(pair).alias(name) for name in _MEASURES], (lowest == 1).alias("paired")).alias("all"),
        F.struct(*[others(name).alias(name) for name in _MEASURES],
                 (F.when(is_lowest, second).otherwise(lowest) == 1).alias("paired")).alias("rest"))
    carried = [*KEY, "run_group_idx", "lost_bases"]
    now = quality_columns(both.select(*carried, "rest", "all.*")).select(*carried, "rest", "qc_result")
    without = quality_columns(now.withColumnRenamed("qc_result", "_now").select(*carried, "_now", "rest.*"))
    weights = library_attributes(cat).select("library_idx", "weight")
    return without.join(weights, "library_idx").select(
        "run_group_idx", G, "library_idx", (F.col("lost_bases") * F.col("weight")).alias("lost_bases"),
        (F.col("totalbases") * F.col("weight")).alias("left_bases"), F.col("_now").alias("qc_result"),
        F.col("qc_result").alias("qc_result_without"),
        (~F.col("_now").eqNullSafe(F.col("qc_result"))).alias("changes"))


def flow_cell_load_span(cat: Catalog) -> DataFrame:
    """Per flow cell with final outputs of runs in use: their number, the first and last load time,
    and how many were loaded more than 24 hours after the first."""
    cells = cat.run.select("idx", "is_use", F.explode("run_groups").alias("rg")) \
        .select(F.col("idx").alias("run_idx"), "is_use", F.col("rg.idx").alias("run_group_idx"), F.col("rg.flow_cell_id").alias("flow_cell_id")) \
        .filter("run_group_idx is not null")
    links = cat.rawdata.filter(F.col("rawdata_group.is_final") == 1) \
        .select(F.col("fk_run_idx").alias("run_idx"), F.col("fk_seq_idx").alias("seq_idx")).distinct()
    seqs = cat.seq.select(F.col("idx").alias("seq_idx"), "created_at")
    outputs = cells.filter("is_use = 1").select("run_idx", "run_group_idx").join(links, "run_idx") \
        .select("run_group_idx", "seq_idx").distinct().join(seqs, "seq_idx")
    spans = outputs.groupBy("run_group_idx").agg(
        F.count(F.lit(1)).alias("outputs"), F.min("created_at").alias("first_loaded_at"), F.max("created_at").alias("last_loaded_at"))
    late = outputs.join(spans, "run_group_idx").filter(F.col("created_at") > F.col("first_loaded_at") + F.expr("interval 24 hours")) \
        .groupBy("run_group_idx").agg(F.count(F.lit(1)).alias("late_outputs"))
    names = cells.groupBy("run_group_idx").agg(F.min("flow_cell_id").alias("flow_cell_id"))
    return spans.join(names, "run_group_idx").join(late, "run_group_idx", "left").select(
        "run_group_idx", "flow_cell_id", "outputs", "first_loaded_at", "last_loaded_at", F.coalesce("late_outputs", F.lit(0)).alias("late_outputs"))
