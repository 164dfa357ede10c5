"""From analysis groups down to sequencing outputs.

An analysis group lists analyses; an analysis of a library lists the runs
that sequenced it; a run sits on one or more flow cells (run groups) and its
demultiplexed outputs (seqs) are linked through raw-data rows that say where
they are stored and whether that delivery batch is final.

``run_facts`` is the grain every library roll-up sums over: one row per
distinct (group, library, run group, run, seq, storage path, preparation
starter).  Because a seq appears once per path, flow cell and starter, a seq
stored at two paths is counted twice; that double counting is intended and
kept.

The starter only multiplies rows, so the roll-ups use
:func:`rollup_facts` and apply the library's number of distinct starters as a
weight after aggregating, instead of exploding them.  Every input list is
de-duplicated within its row (``array_distinct``) so no shuffle is spent on
repeated list entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqlab.functions.text import FAILED_STATUS
from seqlab.sources.catalog import Catalog

G = "analysis_group_idx"


def groups_with_service(cat: Catalog) -> DataFrame:
    """Analysis groups whose service exists: (g, service_idx, analysis_idxs)."""
    services = cat.service.select(F.col("idx").alias("service_idx"))
    return (
        cat.analysis_group
        .select(F.col("idx").alias(G), F.col("fk_service_idx").alias("service_idx"),
                "analysis_idxs")
        .join(services, "service_idx", "left_semi")
    )


def group_analyses(cat: Catalog) -> DataFrame:
    """Distinct (g, service_idx, analysis_idx) for groups with a service.

    Group ids are unique, so de-duplicating each list in its own row is
    enough and costs no shuffle.
    """
    return groups_with_service(cat).select(
        G, "service_idx", F.explode(F.array_distinct("analysis_idxs")).alias("analysis_idx"))


def analysis_routes(cat: Catalog) -> DataFrame:
    """Route by which each analysis reaches its sample.

    ``sample_only`` when the analysis is pure; ``via_qc`` or ``direct`` when it
    is not and its library exists with is_pure 0 or 1; ``none`` otherwise.
    """
    lib = cat.library.select(F.col("idx").alias("fk_library_idx"),
                             F.col("is_pure").alias("library_is_pure"))
    a = cat.analysis.select(F.col("idx").alias("analysis_idx"), "fk_library_idx",
                            "fk_sample_idx", "is_pure")
    joined = a.join(lib, "fk_library_idx", "left")
    route = (
        F.when(F.col("is_pure") == 1, F.lit("sample_only"))
        .when((F.col("is_pure") == 0) & (F.col("library_is_pure") == 0), F.lit("via_qc"))
        .when((F.col("is_pure") == 0) & (F.col("library_is_pure") == 1), F.lit("direct"))
        .otherwise(F.lit("none"))
    )
    return joined.select(
        "analysis_idx",
        route.alias("route"),
        F.when(route.isin("via_qc", "direct"), F.col("fk_library_idx"))
        .cast("bigint").alias("library_idx"),
        F.when(route == "sample_only", F.col("fk_sample_idx")).cast("bigint").alias("sample_idx"),
    )


def samples_via_qc(cat: Catalog) -> DataFrame:
    """Distinct (library_idx, sample_idx) of libraries with is_pure 0 and the
    samples sharing one of their QC records."""
    return (
        cat.library.filter(F.col("is_pure") == 0)
        .select(F.col("idx").alias("library_idx"),
                F.explode(F.array_distinct("sample_qc_idxs")).alias("qc_idx"))
        .join(cat.sample.select(F.col("idx").alias("sample_idx"),
                                F.explode(F.array_distinct("sample_qc_idxs")).alias("qc_idx")),
              "qc_idx")
        .select("library_idx", "sample_idx")
        .distinct()
    )


def samples_direct(cat: Catalog) -> DataFrame:
    """(library_idx, sample_idx) of libraries with is_pure 1 and the existing
    sample their fk_sample_idx names."""
    return (
        cat.library.filter((F.col("is_pure") == 1) & F.col("fk_sample_idx").isNotNull())
        .select(F.col("idx").alias("library_idx"), F.col("fk_sample_idx").alias("sample_idx"))
        .join(cat.sample.select(F.col("idx").alias("sample_idx")), "sample_idx", "left_semi")
    )


def library_sample_pairs(cat: Catalog) -> DataFrame:
    """(library_idx, sample_idx) for every sample a library was made from,
    through QC records or directly.  Pairs are distinct."""
    return samples_via_qc(cat).unionByName(samples_direct(cat))


def eligible_library_ids(cat: Catalog) -> DataFrame:
    """Ids of libraries that can have facts: they reach at least one sample
    and belong to at least one preparation batch (ids may repeat; meant as
    the right side of a semi join)."""
    lib = cat.library.filter(F.size("library_groups") > 0)
    sample_qcs = cat.sample.select(F.explode("sample_qc_idxs").alias("qc_idx"))
    via_qc = (
        lib.filter(F.col("is_pure") == 0)
        .select(F.col("idx").alias("library_idx"), F.explode("sample_qc_idxs").alias("qc_idx"))
        .join(sample_qcs, "qc_idx", "left_semi")
        .select("library_idx")
    )
    direct = (
        lib.filter(F.col("is_pure") == 1)
        .select(F.col("idx").alias("library_idx"), F.col("fk_sample_idx").alias("sample_idx"))
        .join(cat.sample.select(F.col("idx").alias("sample_idx")), "sample_idx", "left_semi")
        .select("library_idx")
    )
    return via_qc.unionByName(direct)


def group_library_runs(cat: Catalog) -> DataFrame:
    """Distinct (g, service_idx, library_idx, run_idx): runs listed by a
    library analysis (is_pure 0) of the group, for libraries reaching a sample.
    """
    analyses = cat.analysis.filter(
        (F.col("is_pure") == 0) & F.col("fk_library_idx").isNotNull()
    ).select(F.col("idx").alias("analysis_idx"), F.col("fk_library_idx").alias("library_idx"),
             "run_idxs")
    gl = (
        group_analyses(cat)
        .join(analyses, "analysis_idx")
        .join(eligible_library_ids(cat), "library_idx", "left_semi")
    )
    return (
        gl.select(G, "service_idx", "library_idx",
                  F.explode(F.array_distinct("run_idxs")).alias("run_idx"))
        .dropDuplicates([G, "library_idx", "run_idx"])
    )


def _usable_run_groups(run_groups: Column) -> Column:
    """Run-group elements whose status is set and not the failed status, one
    element per run-group id (the first listed)."""
    ok = F.filter(run_groups, lambda e: e["status"].isNotNull() & (e["status"] != FAILED_STATUS))
    ids = F.array_distinct(F.transform(ok, lambda e: e["idx"]))
    return F.transform(ids, lambda i: F.filter(ok, lambda e: e["idx"] == i)[0])


def eligible_run_groups(cat: Catalog) -> DataFrame:
    """(run_idx, run_group_idx, read, flow_cell_id) plus the run attributes
    the roll-ups need, for runs in use on flow cells that did not fail."""
    run = cat.run.filter(F.col("is_use") == 1)
    return run.select(
        F.col("idx").alias("run_idx"), "lane", "r2_report_path", "planned_output",
        F.col("library_index.idx").alias("library_index_idx"),
        F.col("library_index.kit").alias("index_kit"),
        F.explode(_usable_run_groups(F.col("run_groups"))).alias("rg"),
    ).select(
        "run_idx", F.col("rg.idx").alias("run_group_idx"), F.col("rg.read").alias("read"),
        F.col("rg.flow_cell_id").alias("flow_cell_id"),
        "lane", "r2_report_path", "planned_output", "library_index_idx", "index_kit",
    )


SEQ_MEASURES = (
    "readlength", "readlength_1", "readlength_2", "totalbases", "totalreads", "n_count",
    "q30_more_bases_R1", "q30_more_bases_R2", "q20_more_bases_R1", "q20_more_bases_R2",
)


def final_rawdata(cat: Catalog) -> DataFrame:
    """(run_idx, seq_idx, rawdata_path_idx) of final raw data with the storage
    location; rows may repeat."""
    return cat.rawdata.filter(F.col("rawdata_group.is_final") == 1).select(
        F.col("fk_run_idx").alias("run_idx"), F.col("fk_seq_idx").alias("seq_idx"),
        F.col("rawdata_path.idx").alias("rawdata_path_idx"),
        F.col("rawdata_path.server_ip").alias("server_ip"),
        F.col("rawdata_path.path").alias("path"),
    )


def final_output_keys(cat: Catalog) -> DataFrame:
    """Distinct (run_idx, seq_idx, rawdata_path_idx) of final raw data whose
    seq exists: the narrow form, so a job needing only keys reads only keys."""
    rd = cat.rawdata.filter(F.col("rawdata_group.is_final") == 1).select(
        F.col("fk_run_idx").alias("run_idx"), F.col("fk_seq_idx").alias("seq_idx"),
        F.col("rawdata_path.idx").alias("rawdata_path_idx"))
    seqs = cat.seq.select(F.col("idx").alias("seq_idx"))
    return rd.join(seqs, "seq_idx", "left_semi").distinct()


def library_dimension(cat: Catalog) -> DataFrame:
    """Library attributes used by the roll-ups, with its distinct starters
    (NULL counted as one) and their number as ``weight``."""
    starters = F.array_distinct(F.transform("library_groups", lambda e: e["started_by"]))
    return cat.library.select(
        F.col("idx").alias("library_idx"), F.col("name").alias("library_name"),
        "kit", "alias_kit", "library_output", "request_library_size", "library_size",
        "expected_completion_at", starters.alias("starters"),
        F.size(starters).alias("weight"),
    ).filter(F.col("weight") > 0)


def _fact_core(cat: Catalog) -> DataFrame:
    """The facts before their starters, with every attribute a roll-up may read.

    Raw data and flow cells meet the groups' runs first, so only outputs of
    those runs are looked up among all seqs, and rows with a seq's counters are
    not shuffled by run again.  Locations and counters are functions of their
    path and seq ids, so de-duplicating whole rows keeps one row per (group,
    library, run, seq, path); the seq join's shuffle already clusters them.
    Only links and seqs are de-duplicated: each row of a run counts.
    """
    seq = cat.seq.select(F.col("idx").alias("seq_idx"), *SEQ_MEASURES,
                         F.col("created_at").alias("seq_created_at"))
    cells = eligible_run_groups(cat).withColumn("_row", F.monotonically_increasing_id())
    outputs = group_library_runs(cat).join(final_rawdata(cat), "run_idx").join(cells, "run_idx")
    return outputs.join(seq, "seq_idx").distinct().drop("_row")


def rollup_facts(cat: Catalog) -> DataFrame:
    """Run facts without the starter column, with every run, flow-cell, seq
    and storage attribute the roll-ups read, and no library attribute.

    The starter only multiplies a library's facts by its number of distinct
    starters, which :func:`library_attributes` gives as ``weight``; roll-ups
    apply it after aggregating, per (group, library).  Keeping library
    attributes out of the facts also keeps the facts from being shuffled by
    library, so a library holding a large share of them is combined map-side.
    """
    return _fact_core(cat)


def library_attributes(cat: Catalog) -> DataFrame:
    """Per library: the number of distinct starters (``weight``), the kit a
    run without an index kit resolves to, and the attributes a report shows."""
    starters = F.array_distinct(F.transform("library_groups", lambda e: e["started_by"]))
    return cat.library.select(
        F.col("idx").alias("library_idx"), F.size(starters).alias("weight"),
        F.coalesce("kit", "alias_kit").alias("library_kit"),
        F.col("name").alias("library_name"), "library_output", "request_library_size",
        "library_size")


def run_facts(cat: Catalog) -> DataFrame:
    """One row per distinct (g, library, run group, run, seq, path, starter)."""
    starters = library_dimension(cat).select("library_idx", "starters")
    keys = group_library_runs(cat) \
        .join(eligible_run_groups(cat).select("run_idx", "run_group_idx"), "run_idx") \
        .join(final_output_keys(cat), "run_idx")
    return keys.join(starters, "library_idx").select(
        G, "library_idx", "run_group_idx", "run_idx", "seq_idx", "rawdata_path_idx",
        F.explode("starters").alias("started_by"),
    )


def sample_only_analyses(cat: Catalog) -> DataFrame:
    """Per group, samples analysed without a library (analysis is_pure 1 with an
    existing sample): delivery name, the group's service and how many such
    analyses of the group name the sample."""
    analyses = cat.analysis.filter(
        (F.col("is_pure") == 1) & F.col("fk_sample_idx").isNotNull()
    ).select(F.col("idx").alias("analysis_idx"), F.col("fk_sample_idx").alias("sample_idx"))
    samples = cat.sample.select(F.col("idx").alias("sample_idx"), "delivery_name")
    return (
        group_analyses(cat)
        .join(analyses, "analysis_idx")
        .join(samples, "sample_idx")
        .groupBy(G, "sample_idx", "delivery_name", "service_idx")
        .agg(F.count(F.lit(1)).alias("analyses"))
    )
