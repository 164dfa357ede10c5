"""Flow-cell, lane, barcode and raw-data checks on the sequencing tables.

These reports look at runs and their outputs directly, without going through
analysis groups, so a lab can spot bad lanes, index clashes and storage left
behind before any delivery report is made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqlab.functions.numeric import mate_bases, ratio
from seqlab.functions.text import normalise_barcode, normalise_layout, resolve_kit
from seqlab.sources.catalog import Catalog


def smallest(col: Column) -> Column:
    """Aggregate: the smallest non-NULL value (NULL if none), kept hash-based
    by collecting the distinct values first."""
    return F.array_min(F.collect_set(col))


def seq_quality_rates(cat: Catalog) -> DataFrame:
    """Per seq: bases per mate and the Q30, Q20 and uncalled-base rates."""
    s = cat.seq
    b1 = mate_bases(F.col("totalbases"), F.col("readlength_1"), F.col("readlength_2"))
    b2 = mate_bases(F.col("totalbases"), F.col("readlength_2"), F.col("readlength_1"))
    with_mates = s.select("*", b1.alias("totalbases_1"), b2.alias("totalbases_2"))

    def rate(good, mate):
        return ratio(F.col(good) * F.lit(100), F.col(mate), 1, "truncate", den_scale=4,
                     precision=20)

    return with_mates.select(
        F.col("idx").alias("seq_idx"), "totalbases_1", "totalbases_2",
        rate("q30_more_bases_R1", "totalbases_1").alias("q30_rate_r1"),
        rate("q30_more_bases_R2", "totalbases_2").alias("q30_rate_r2"),
        rate("q20_more_bases_R1", "totalbases_1").alias("q20_rate_r1"),
        rate("q20_more_bases_R2", "totalbases_2").alias("q20_rate_r2"),
        ratio(F.col("n_count") * F.lit(100), F.col("totalbases"), 2, "half_up", precision=20)
        .alias("n_rate"),
    )


def final_run_outputs(cat: Catalog) -> DataFrame:
    """Distinct (run_idx, seq_idx) of final raw data, run in use and existing,
    seq existing."""
    runs = cat.run.filter(F.col("is_use") == 1).select(F.col("idx").alias("run_idx"))
    seqs = cat.seq.select(F.col("idx").alias("seq_idx"))
    return (
        cat.rawdata.filter(F.col("rawdata_group.is_final") == 1)
        .select(F.col("fk_run_idx").alias("run_idx"), F.col("fk_seq_idx").alias("seq_idx"))
        .join(seqs, "seq_idx", "left_semi")
        .join(runs, "run_idx", "left_semi")
        .distinct()
    )


def _outputs_per_run(cat: Catalog) -> DataFrame:
    """Final outputs summed per run: bases, reads, good bases."""
    seq = cat.seq.select(F.col("idx").alias("seq_idx"), "totalbases", "totalreads",
                         "q30_more_bases_R1", "q30_more_bases_R2")
    return final_run_outputs(cat).join(seq, "seq_idx").groupBy("run_idx").agg(
        F.sum("totalbases").alias("totalbases"), F.sum("totalreads").alias("totalreads"),
        F.sum("q30_more_bases_R1").alias("q30_r1"), F.sum("q30_more_bases_R2").alias("q30_r2"))


def _run_flow_cells(cat: Catalog) -> DataFrame:
    """(run_idx, lane, run-group element) for each distinct run-group id of
    every run, whatever its status."""
    return cat.run.select(
        F.col("idx").alias("run_idx"), "lane",
        F.explode(F.array_distinct(F.col("run_groups"))).alias("rg"),
    ).select("run_idx", "lane", F.col("rg.idx").alias("run_group_idx"),
             F.col("rg.flow_cell_id").alias("flow_cell_id"), F.col("rg.read").alias("read"),
             F.col("rg.status").alias("status"))


def _run_cells(cat: Catalog) -> DataFrame:
    """Distinct (run_idx, lane, run_group_idx) of every run."""
    return cat.run.select(
        F.col("idx").alias("run_idx"), "lane",
        F.explode(F.array_distinct(F.transform("run_groups", lambda e: e["idx"])))
        .alias("run_group_idx"))


def run_group_attributes(cat: Catalog) -> DataFrame:
    """Per run-group id, the smallest non-NULL flow cell, layout and status
    among all its list elements."""
    return _run_flow_cells(cat).groupBy("run_group_idx").agg(
        smallest(F.col("flow_cell_id")).alias("flow_cell_id"),
        smallest(F.col("read")).alias("read"),
        smallest(F.col("status")).alias("status"))


def flow_cell_qc(cat: Catalog) -> DataFrame:
    """Per flow cell with final output: runs, lanes, bases, reads and the
    overall Q30 share (percent, truncated to one decimal)."""
    per_run = _outputs_per_run(cat)
    agg = _run_cells(cat).join(per_run, "run_idx").groupBy("run_group_idx").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_distinct("lane").alias("lanes"),
        F.sum("totalbases").alias("totalbases"), F.sum("totalreads").alias("totalreads"),
        F.sum("q30_r1").alias("q30_r1"), F.sum("q30_r2").alias("q30_r2"),
    )
    return agg.join(run_group_attributes(cat), "run_group_idx", "left").select(
        "run_group_idx", "flow_cell_id", "read", "status",
        F.col("runs").cast("bigint").alias("runs"), F.col("lanes").cast("bigint").alias("lanes"),
        "totalbases", "totalreads",
        ratio((F.col("q30_r1") + F.col("q30_r2")) * F.lit(100), F.col("totalbases"), 1,
              "truncate", precision=20).alias("q30_rate"),
    )


def lane_yield(cat: Catalog) -> DataFrame:
    """Per flow cell and lane: runs, bases, reads and the lane's share of the
    flow cell's bases."""
    per_run = _outputs_per_run(cat)
    lanes = _run_cells(cat).join(per_run, "run_idx") \
        .groupBy("run_group_idx", "lane").agg(
            F.count(F.lit(1)).alias("runs"),
            F.sum("totalbases").alias("totalbases"), F.sum("totalreads").alias("totalreads"))
    cell_total = F.sum("totalbases").over(Window.partitionBy("run_group_idx"))
    return lanes.select(
        "run_group_idx", "lane", F.col("runs").cast("bigint").alias("runs"),
        "totalbases", "totalreads",
        F.when(cell_total != 0, F.col("totalbases").cast("double") / cell_total.cast("double"))
        .alias("share"),
    )


def index_collisions(cat: Catalog) -> DataFrame:
    """Runs in use on the same flow cell and lane carrying the same barcode
    pair (case and surrounding blanks ignored; two NULL i5 are equal)."""
    runs = cat.run.filter(
        (F.col("is_use") == 1) & F.col("lane").isNotNull() & F.col("used_i7_sequence").isNotNull()
    ).select(
        F.col("idx").alias("run_idx"), "lane",
        normalise_barcode(F.col("used_i7_sequence")).alias("i7"),
        normalise_barcode(F.col("used_i5_sequence")).alias("i5"),
        F.explode(F.array_distinct(F.transform("run_groups", lambda e: e["idx"])))
        .alias("run_group_idx"),
    )
    groups = runs.groupBy("run_group_idx", "lane", "i7", "i5").agg(
        F.array_sort(F.collect_set("run_idx")).alias("run_idxs"))
    return groups.filter(F.size("run_idxs") >= 2).select(
        "run_group_idx", "lane", "i7", "i5", F.size("run_idxs").cast("bigint").alias("runs"),
        "run_idxs")


def barcode_mismatches(cat: Catalog) -> DataFrame:
    """Runs whose barcodes used on the sequencer differ from those of their
    assigned index (trimmed, upper-cased; two NULL i5 match)."""
    r = cat.run.filter(F.col("library_index").isNotNull())
    used7, exp7 = normalise_barcode(F.col("used_i7_sequence")), normalise_barcode(
        F.col("library_index.i7_sequence"))
    used5, exp5 = normalise_barcode(F.col("used_i5_sequence")), normalise_barcode(
        F.col("library_index.i5_sequence"))
    i7_match = F.coalesce(used7 == exp7, F.lit(False))
    i5_match = F.coalesce(used5 == exp5, F.lit(False)) | (used5.isNull() & exp5.isNull())
    return r.select(
        F.col("idx").alias("run_idx"), "used_i7_sequence",
        F.col("library_index.i7_sequence").alias("expected_i7_sequence"),
        "used_i5_sequence", F.col("library_index.i5_sequence").alias("expected_i5_sequence"),
        i7_match.alias("i7_match"), i5_match.alias("i5_match"),
    ).filter(~F.col("i7_match") | ~F.col("i5_match"))


def missing_final_rawdata(cat: Catalog) -> DataFrame:
    """Runs in use that an analysis lists but that have no final raw data."""
    listed = cat.analysis.select(F.explode("run_idxs").alias("run_idx"))
    runs = cat.run.filter(F.col("is_use") == 1).select(F.col("idx").alias("run_idx")) \
        .join(listed, "run_idx", "left_semi")
    per_run = cat.rawdata.groupBy(F.col("fk_run_idx").alias("run_idx")).agg(
        F.count(F.lit(1)).alias("rawdata_rows"),
        F.count(F.when(F.col("rawdata_group.is_final") == 1, 1)).alias("final_rows"))
    joined = runs.join(per_run, "run_idx", "left")
    rows = F.coalesce(F.col("rawdata_rows"), F.lit(0)).cast("bigint")
    return joined.filter(F.coalesce(F.col("final_rows"), F.lit(0)) == 0).select(
        "run_idx", rows.alias("rawdata_rows"),
        F.when(rows == 0, F.lit("no rawdata")).otherwise(F.lit("not final")).alias("reason"))


def superseded_rawdata(cat: Catalog) -> DataFrame:
    """Per run with final raw data, seqs linked only through superseded
    (is_final 0) batches, and their bases."""
    flags = cat.rawdata.groupBy(F.col("fk_run_idx").alias("run_idx"),
                                F.col("fk_seq_idx").alias("seq_idx")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("rawdata_group.is_final") == 1, 1)).alias("n_final"),
        F.count(F.when(F.col("rawdata_group.is_final") == 0, 1)).alias("n_zero"))
    seq = cat.seq.select(F.col("idx").alias("seq_idx"), "totalbases")
    per_seq = flags.join(seq, "seq_idx", "left").select(
        "run_idx", "seq_idx", (F.col("n_final") > 0).alias("final"),
        (F.col("n_zero") == F.col("n")).alias("superseded"), "totalbases")
    per_run = per_seq.groupBy("run_idx").agg(
        F.count(F.when(F.col("final"), 1)).alias("final_seqs"),
        F.count(F.when(F.col("superseded"), 1)).alias("superseded_seqs"),
        F.sum(F.when(F.col("superseded"), F.col("totalbases"))).alias("superseded_bases"))
    return per_run.filter((F.col("final_seqs") > 0) & (F.col("superseded_seqs") > 0)).select(
        "run_idx", F.col("final_seqs").cast("bigint").alias("final_seqs"),
        F.col("superseded_seqs").cast("bigint").alias("superseded_seqs"),
        F.col("superseded_bases").cast("bigint").alias("superseded_bases"))


def daily_sequencing_output(cat: Catalog) -> DataFrame:
    """Per load day: seqs loaded, their bases and reads, and seqs with no bases."""
    return cat.seq.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("seqs"),
        F.sum("totalbases").alias("totalbases"), F.sum("totalreads").alias("totalreads"),
        F.count(F.when(F.col("totalbases") == 0, 1)).alias("zero_base_seqs"),
    ).select("day", F.col("seqs").cast("bigint").alias("seqs"), "totalbases", "totalreads",
             F.col("zero_base_seqs").cast("bigint").alias("zero_base_seqs"))


def planned_output_calibration(cat: Catalog) -> DataFrame:
    """Least-squares fit of delivered gigabases on planned gigabases per read
    layout (the layout of the run's lowest run group, blanks removed,
    upper-cased)."""
    runs = cat.run.filter((F.col("is_use") == 1) & (F.size("run_groups") > 0)).select(
        F.col("idx").alias("run_idx"), "planned_output",
        normalise_layout(F.array_min("run_groups")["read"]).alias("layout"))
    seq = cat.seq.select(F.col("idx").alias("seq_idx"), "totalbases")
    points = final_run_outputs(cat).join(runs, "run_idx").join(seq, "seq_idx").filter(
        F.col("planned_output").isNotNull() & F.col("totalbases").isNotNull()
    ).select("layout", F.col("planned_output").cast("double").alias("x"),
             (F.col("totalbases").cast("double") / F.lit(1e9)).alias("y"))
    return points.groupBy("layout").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_r2("y", "x").alias("r2"),
    )


def run_index_kits(cat: Catalog) -> DataFrame:
    """Per (run, library) sequenced together: the barcode index and the
    resolved preparation kit."""
    pairs = cat.analysis.filter(F.col("fk_library_idx").isNotNull()).select(
        F.col("fk_library_idx").alias("library_idx"),
        F.explode(F.array_distinct("run_idxs")).alias("run_idx")).distinct()
    lib = cat.library.select(F.col("idx").alias("library_idx"), "kit", "alias_kit")
    run = cat.run.select(F.col("idx").alias("run_idx"),
                         F.col("library_index.idx").alias("library_index_idx"),
                         F.col("library_index.kit").alias("index_kit"))
    return pairs.join(lib, "library_idx").join(run, "run_idx").select(
        "run_idx", "library_idx", "library_index_idx",
        resolve_kit(F.col("index_kit"), F.col("kit"), F.col("alias_kit")).alias("kit"))


def index_kit_usage(cat: Catalog) -> DataFrame:
    """Per barcode-index kit (as stored; runs without an index or with a NULL
    kit form the NULL kit): runs, distinct flow cells, distinct libraries whose
    analyses list those runs, and runs whose used barcodes differ from their
    index's."""
    runs = cat.run.select(F.col("idx").alias("run_idx"),
                          F.col("library_index.kit").alias("kit"), "run_groups")
    mismatched = barcode_mismatches(cat).select("run_idx").withColumn("mismatch", F.lit(1))
    per_kit = runs.join(mismatched, "run_idx", "left").groupBy("kit").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count("mismatch").alias("mismatch_runs"))
    cells = runs.select("kit", F.explode(F.transform("run_groups", lambda e: e["idx"]))
                        .alias("run_group_idx")).groupBy("kit").agg(
        F.count_distinct("run_group_idx").alias("flow_cells"))
    libraries = cat.analysis.filter(F.col("fk_library_idx").isNotNull()).select(
        F.col("fk_library_idx").alias("library_idx"),
        F.explode(F.array_distinct("run_idxs")).alias("run_idx")) \
        .join(runs.select("run_idx", "kit"), "run_idx") \
        .groupBy("kit").agg(F.count_distinct("library_idx").alias("libraries"))
    # NULL is a kit of its own, so the per-kit results meet null-safely.
    cells = cells.withColumnRenamed("kit", "cells_kit")
    libraries = libraries.withColumnRenamed("kit", "libraries_kit")
    return per_kit.join(cells, F.col("kit").eqNullSafe(F.col("cells_kit")), "left") \
        .join(libraries, F.col("kit").eqNullSafe(F.col("libraries_kit")), "left").select(
        "kit", F.col("runs").cast("bigint").alias("runs"),
        F.coalesce("flow_cells", F.lit(0)).cast("bigint").alias("flow_cells"),
        F.coalesce("libraries", F.lit(0)).cast("bigint").alias("libraries"),
        F.col("mismatch_runs").cast("bigint").alias("mismatch_runs"))


def late_rawdata_links(cat: Catalog, late_after_days: int = 1) -> DataFrame:
    """Per storage volume and month of linking: raw-data links, the links
    made more than ``late_after_days`` after their seq was loaded, and the
    longest lag in days.  Links to missing seqs are left out; repeated link
    rows count each time, as they were each made."""
    from seqlab.functions.text import storage_volume

    seq = cat.seq.select(F.col("idx").alias("fk_seq_idx"), F.col("created_at").alias("loaded_at"))
    links = cat.rawdata.select("fk_seq_idx", F.col("created_at").alias("linked_at"),
                               F.col("rawdata_path.path").alias("path")).join(seq, "fk_seq_idx")
    lag_days = F.timestamp_diff("MICROSECOND", F.col("loaded_at"), F.col("linked_at")) \
        .cast("double") / F.lit(86_400_000_000.0)
    return links.select(
        storage_volume(F.col("path")).alias("volume"),
        F.trunc(F.to_date("linked_at"), "month").alias("month"),
        lag_days.alias("lag_days"),
    ).groupBy("volume", "month").agg(
        F.count(F.lit(1)).cast("bigint").alias("links"),
        F.count(F.when(F.col("lag_days") > late_after_days, 1)).cast("bigint").alias("late_links"),
        F.max("lag_days").alias("max_lag_days"))
