"""Catalog health checks and QC analytics built on the run facts.

These answer the questions a delivery report raises: which references are
broken, which seqs a total counts twice, which request lines get no metrics,
which libraries still need sequencing, and how kits and groups perform.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from seqlab.functions.numeric import gigabases
from seqlab.functions.text import FAIL, PASS, normalise_layout
from seqlab.operators.lineage import G, eligible_run_groups, final_rawdata, group_library_runs, run_facts
from seqlab.operators.report import delivery_lines
from seqlab.sources.catalog import Catalog
from seqlab.sources.schemas import CATALOG_SCHEMAS, ENTITY_TABLES

KEY = [G, "library_idx"]
MICROS_PER_DAY = 86_400_000_000


def table_profile(name: str, df: DataFrame) -> DataFrame:
    """One row for a table: rows, rows with a NULL first column, rows whose
    first-column value repeats (all of them), and rows equal to an earlier row.

    Entity tables are counted by key alone, and whole rows are compared only
    where a key repeats.  In link tables keys repeat as a rule, so there whole
    rows are grouped once, combined map-side, and the key counts come from
    that smaller result.  A final global aggregation always yields one row, an
    empty table included."""
    first = df.columns[0]
    if name in ENTITY_TABLES:
        keys = df.groupBy(first).agg(F.count(F.lit(1)).alias("_k"))
        again = keys.filter(F.col("_k") > 1).select(F.col(first).alias("_again"))
        rows = df.join(again, F.col(first).eqNullSafe(F.col("_again")), "left_semi") \
            .groupBy(*df.columns).agg((F.count(F.lit(1)) - 1).alias("_rep"))
        keys = keys.withColumn("_rep", F.lit(0)).unionByName(
            rows.select(first, F.lit(0).alias("_k"), "_rep"))
    else:
        rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        keys = rows.groupBy(first).agg(F.sum("_n").alias("_k"), F.sum(F.col("_n") - 1).alias("_rep"))
    return keys.agg(
        F.sum("_k").alias("row_count"),
        F.sum(F.when(F.col(first).isNull(), F.col("_k"))).alias("null_key_rows"),
        F.sum(F.when(F.col(first).isNotNull() & (F.col("_k") > 1), F.col("_k")))
        .alias("duplicate_key_rows"),
        F.sum("_rep").alias("repeated_rows"),
    ).select(F.lit(name).alias("table_name"),
             *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
               for c in ("row_count", "null_key_rows", "duplicate_key_rows", "repeated_rows")])


def catalog_snapshot_load(cat: Catalog, tables=None) -> DataFrame:
    """Per catalog table, read with its declared schema: row and key counts."""
    names = list(tables or CATALOG_SCHEMAS)
    return reduce(DataFrame.unionByName, [table_profile(n, cat.table(n)) for n in names])


def repeated_keys(df: DataFrame) -> DataFrame:
    """First-column values that occur on more than one row."""
    first = df.columns[0]
    return df.groupBy(first).agg(F.count(F.lit(1)).alias("_k")) \
        .filter(F.col(first).isNotNull() & (F.col("_k") > 1)).select(first)


def quarantine_rows(cat: Catalog, name: str) -> DataFrame:
    """Rows of an entity table whose key is NULL or repeated; other jobs
    should not trust them."""
    df = cat.table(name)
    first = df.columns[0]
    return df.filter(F.col(first).isNull()).unionByName(
        df.join(repeated_keys(df), first, "left_semi"))


def trusted_rows(cat: Catalog, name: str) -> DataFrame:
    """Rows of an entity table whose key is set and unique."""
    df = cat.table(name)
    first = df.columns[0]
    return df.filter(F.col(first).isNotNull()).join(repeated_keys(df), first, "left_anti")


# (reference name, target table, how to read the referring values)
REFERENCES = [
    ("analysis_group.analysis_idxs", "analysis", "analysis_group", "analysis_idxs", True),
    ("analysis_group.fk_service_idx", "service", "analysis_group", "fk_service_idx", False),
    ("analysis.fk_library_idx", "library", "analysis", "fk_library_idx", False),
    ("analysis.fk_sample_idx", "sample", "analysis", "fk_sample_idx", False),
    ("analysis.run_idxs", "run", "analysis", "run_idxs", True),
    ("library.fk_sample_idx", "sample", "library", "fk_sample_idx", False),
    ("rawdata.fk_run_idx", "run", "rawdata", "fk_run_idx", False),
    ("rawdata.fk_seq_idx", "seq", "rawdata", "fk_seq_idx", False),
    ("auto_delivery_group_detail.fk_library_idx", "library", "auto_delivery_group_detail",
     "fk_library_idx", False),
]


def dangling_references(cat: Catalog) -> DataFrame:
    """Per reference between catalog tables, named ``table.column`` with its
    target ``table.idx``: how many non-NULL values (list elements counted one
    by one, repeats included) name no existing id."""
    parts = []
    for ref, target, source, column, is_list in REFERENCES:
        src = cat.table(source)
        values = src.select(F.explode(column).alias("v")) if is_list else src.select(
            F.col(column).alias("v"))
        ids = cat.table(target).select(F.col("idx").alias("v"))
        missing = values.filter(F.col("v").isNotNull()).join(ids, "v", "left_anti")
        parts.append(missing.agg(
            F.count(F.lit(1)).cast("bigint").alias("missing"),
            F.count_distinct("v").cast("bigint").alias("distinct_missing"),
        ).select(F.lit(ref).alias("reference"), F.lit(f"{target}.idx").alias("target"),
                 "missing", "distinct_missing"))
    return reduce(DataFrame.unionByName, parts)


def double_counted_seq(cat: Catalog) -> DataFrame:
    """(group, library, seq) counted in several facts, with the extra bases."""
    facts = run_facts(cat)
    counted = facts.groupBy(G, "library_idx", "seq_idx").agg(
        F.count(F.lit(1)).alias("facts"),
        # A seq has few of each; several distinct counts would copy every fact.
        F.size(F.collect_set("rawdata_path_idx")).alias("paths"),
        F.size(F.collect_set("run_group_idx")).alias("flow_cells"),
        (F.size(F.collect_set("started_by"))
         + F.max(F.col("started_by").isNull().cast("int"))).alias("starters"),
    ).filter(F.col("facts") > 1)
    seq = cat.seq.select(F.col("idx").alias("seq_idx"), "totalbases")
    return counted.join(seq, "seq_idx").select(
        G, "library_idx", "seq_idx", F.col("facts").cast("bigint").alias("facts"),
        F.col("paths").cast("bigint").alias("paths"),
        F.col("flow_cells").cast("bigint").alias("flow_cells"),
        F.col("starters").cast("bigint").alias("starters"),
        ((F.col("facts") - 1) * F.col("totalbases")).cast("bigint").alias("extra_bases"))


def _fact_pairs(cat: Catalog) -> DataFrame:
    """Distinct (g, library) pairs that have run facts."""
    return run_facts(cat).select(*KEY).distinct()


def orphan_delivery_lines(cat: Catalog) -> DataFrame:
    """Delivery lines a report shows without metrics: the group has no facts
    for the line's library (a NULL library is always an orphan)."""
    lines = delivery_lines(cat).groupBy(*KEY).agg(F.count(F.lit(1)).alias("lines"))
    orphans = lines.join(_fact_pairs(cat), KEY, "left_anti")
    all_groups = cat.analysis_group.select(F.col("idx").alias(G), "analysis_idxs")
    analysed_any = all_groups.select(G, F.explode(F.array_distinct("analysis_idxs"))
                                     .alias("analysis_idx")).join(
        cat.analysis.filter(F.col("is_pure") == 0).select(
            F.col("idx").alias("analysis_idx"), F.col("fk_library_idx").alias("library_idx")),
        "analysis_idx").select(*KEY).distinct().withColumn("analysed", F.lit(True))
    return orphans.join(analysed_any, KEY, "left").select(
        G, "library_idx", F.col("lines").cast("bigint").alias("lines"),
        F.coalesce(F.col("analysed"), F.lit(False)).alias("analysed"))


def sequenced_layouts(cat: Catalog) -> DataFrame:
    """Per (g, library) with facts: the read layout of its lowest run group."""
    facts = run_facts(cat).select(*KEY, "run_group_idx").distinct()
    layouts = cat.run.select(F.explode(F.array_distinct("run_groups")).alias("e")).select(
        F.col("e.idx").alias("run_group_idx"), F.col("e.read").alias("read")).distinct()
    lowest = facts.groupBy(*KEY).agg(F.min("run_group_idx").alias("run_group_idx"))
    return lowest.join(layouts, "run_group_idx", "left").groupBy(*KEY).agg(
        F.min("read").alias("sequenced_read"))


def request_read_mismatch(cat: Catalog) -> DataFrame:
    """Delivery lines whose requested layout differs (blanks and case
    ignored) from the layout the library was sequenced with."""
    lines = delivery_lines(cat)
    joined = lines.join(sequenced_layouts(cat), KEY)
    req, got = normalise_layout(F.col("request_read")), normalise_layout(F.col("sequenced_read"))
    return joined.filter(req.isNotNull() & got.isNotNull() & (req != got)) \
        .groupBy(*KEY, "request_read", "sequenced_read").agg(
            F.count(F.lit(1)).cast("bigint").alias("lines")) \
        .select(*KEY, "request_read", "sequenced_read", "lines")


def kit_qc_rates(verdicts: DataFrame, cat: Catalog) -> DataFrame:
    """Per library kit as stored: group-library results passed, failed and
    undecided, and the pass rate among decided ones."""
    kits = cat.library.select(F.col("idx").alias("library_idx"), "kit")
    counted = verdicts.join(kits, "library_idx").groupBy("kit").agg(
        F.count(F.lit(1)).alias("results"),
        F.count(F.when(F.col("qc_result") == PASS, 1)).alias("passed"),
        F.count(F.when(F.col("qc_result") == FAIL, 1)).alias("failed"),
        F.count(F.when(F.col("qc_result").isNull(), 1)).alias("undecided"))
    decided = F.col("passed") + F.col("failed")
    return counted.select(
        "kit", *[F.col(c).cast("bigint").alias(c) for c in ("results", "passed", "failed",
                                                            "undecided")],
        F.when(decided > 0, F.col("passed").cast("double") / decided.cast("double"))
        .alias("pass_rate"))


def group_qc_overview(rolled: DataFrame) -> DataFrame:
    """Per group: libraries passing, failing or undecided, and their bases."""
    counted = rolled.groupBy(G).agg(
        F.count(F.lit(1)).alias("libraries"),
        F.count(F.when(F.col("qc_result") == PASS, 1)).alias("passed"),
        F.count(F.when(F.col("qc_result") == FAIL, 1)).alias("failed"),
        F.count(F.when(F.col("qc_result").isNull(), 1)).alias("undecided"),
        F.sum("totalbases").alias("totalbases"))
    return counted.select(
        G, *[F.col(c).cast("bigint").alias(c) for c in ("libraries", "passed", "failed",
                                                       "undecided", "totalbases")],
        (F.col("passed").cast("double") / F.col("libraries").cast("double")).alias("pass_share"))


def _shortfall(ordered: Column, real: Column) -> Column:
    """Gigabases ordered but not delivered; NULL if there are none or either is unknown."""
    # DECIMAL(28, 9) on both sides keeps the difference exact; wider
    # operands would make Spark drop a digit of scale.
    return F.when(ordered > real, (ordered.cast(DecimalType(28, 9)) - real.cast(DecimalType(28, 9)))
                  .cast(DecimalType(38, 9)))


def yield_shortfall(sums: DataFrame) -> DataFrame:
    """(group, library) whose ordered output exceeds the gigabases delivered,
    with the exact shortfall."""
    out = sums.select(*KEY, "library_output", gigabases(F.col("totalbases")).alias("real_gigabases"))
    return out.withColumn("shortfall", _shortfall(F.col("library_output"), F.col("real_gigabases"))) \
        .filter(F.col("shortfall").isNotNull())


def resequencing_reason() -> Column:
    """Why a row of the roll-up needs more sequencing: ``quality``, ``yield``, ``both``, or NULL if it doesn't."""
    failed = F.coalesce(F.col("qc_result") == FAIL, F.lit(False))
    short = _shortfall(F.col("library_output"), gigabases(F.col("totalbases"))).isNotNull()
    return F.when(failed & short, "both").when(failed, "quality").when(short, "yield")


def resequencing_candidates(rolled: DataFrame) -> DataFrame:
    """(group, library) that failed QC or fall short of the ordered output,
    both read from the same row of the roll-up."""
    return rolled.select(
        *KEY, F.coalesce(F.col("qc_result") == FAIL, F.lit(False)).alias("failed_qc"),
        _shortfall(F.col("library_output"), gigabases(F.col("totalbases"))).alias("shortfall"),
        resequencing_reason().alias("reason")).filter("reason is not null")


def pending_libraries(cat: Catalog) -> DataFrame:
    """Libraries past their expected completion (as of the latest seq load)
    with no eligible sequencing output in any group."""
    as_of = cat.seq.agg(F.max("created_at").alias("as_of")).scalar()
    # Distinct first (combined map-side), so a library with many facts sends
    # one row per task to the anti join instead of all of its facts.
    with_output = run_facts(cat).select("library_idx").distinct()
    late = cat.library.filter(F.col("expected_completion_at").isNotNull()).select(
        F.col("idx").alias("library_idx"), "name", "expected_completion_at",
        as_of.alias("as_of")).filter(F.col("expected_completion_at") < F.col("as_of"))
    micros = F.timestamp_diff("MICROSECOND", F.col("expected_completion_at"), F.col("as_of"))
    return late.join(with_output, "library_idx", "left_anti").select(
        "library_idx", "name", "expected_completion_at",
        F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint").alias("days_overdue"))


def library_completion_lag(cat: Catalog) -> DataFrame:
    """Per library with output: when its first output arrived against its
    expected completion time, in days (negative when early)."""
    facts = run_facts(cat).select("library_idx", "seq_idx").distinct()
    seq = cat.seq.select(F.col("idx").alias("seq_idx"), "created_at")
    first = facts.join(seq, "seq_idx").groupBy("library_idx").agg(
        F.min("created_at").alias("first_output_at"))
    lib = cat.library.select(F.col("idx").alias("library_idx"), "expected_completion_at")
    micros = F.timestamp_diff("MICROSECOND", F.col("expected_completion_at"),
                              F.col("first_output_at"))
    return first.join(lib, "library_idx").select(
        "library_idx", "expected_completion_at", "first_output_at",
        (micros.cast("double") / F.lit(float(MICROS_PER_DAY))).alias("lag_days"))


def approx_distinct_libraries_per_flow_cell(cat: Catalog, rsd: float = 0.01) -> DataFrame:
    """Per flow cell, an estimate of the distinct libraries with facts on it
    (HyperLogLog++, combined map-side).  Repeats do not change it, so a run
    only has to have some final output."""
    seqs = cat.seq.select(F.col("idx").alias("seq_idx"))
    with_output = final_rawdata(cat).select("run_idx", "seq_idx").join(seqs, "seq_idx", "left_semi")
    runs = group_library_runs(cat).select("library_idx", "run_idx").join(with_output, "run_idx", "left_semi")
    return runs.join(eligible_run_groups(cat).select("run_idx", "run_group_idx"), "run_idx").groupBy("run_group_idx").agg(
        F.approx_count_distinct("library_idx", rsd).cast("bigint").alias("libraries_estimate"))


def approx_q30_quantiles_by_kit(cat: Catalog, accuracy: int = 10000) -> DataFrame:
    """Per library kit, approximate median and 90th percentile of the Q30
    share of its sequencing outputs."""
    pairs = run_facts(cat).select("library_idx", "seq_idx").distinct()
    seq = cat.seq.filter((F.col("totalbases") > 0) & F.col("q30_more_bases_R1").isNotNull()
                         & F.col("q30_more_bases_R2").isNotNull()).select(
        F.col("idx").alias("seq_idx"),
        (F.lit(100.0) * (F.col("q30_more_bases_R1") + F.col("q30_more_bases_R2")).cast("double")
         / F.col("totalbases").cast("double")).alias("v"))
    kits = cat.library.select(F.col("idx").alias("library_idx"), "kit")
    q = pairs.join(seq, "seq_idx").join(kits, "library_idx").groupBy("kit").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx("v", [0.5, 0.9], accuracy).alias("q"))
    return q.select("kit", "n", F.col("q")[0].alias("q30_p50"), F.col("q")[1].alias("q30_p90"))


# Delivery-line statuses as stored: waiting, done, on hold, cancelled.
LINE_STATUSES = {"waiting": "대기", "done": "완료", "on_hold": "보류", "cancelled": "취소"}


def delivery_status_by_group(cat: Catalog) -> DataFrame:
    """Per group with delivery lines: lines by status (exact text; anything
    else, NULL included, is ``other_status``) and how many lines have metrics
    because the group has run facts for the line's library."""
    lines = delivery_lines(cat)
    with_facts = _fact_pairs(cat).withColumn("_facts", F.lit(1))
    joined = lines.join(with_facts, KEY, "left")
    known = list(LINE_STATUSES.values())
    counted = joined.groupBy(G).agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count(F.when(F.col("status") == text, 1)).alias(name)
          for name, text in LINE_STATUSES.items()],
        F.count(F.when(~F.coalesce(F.col("status").isin(known), F.lit(False)), 1))
        .alias("other_status"),
        F.count(F.col("_facts")).alias("with_metrics"))
    return counted.select(
        G, *[F.col(c).cast("bigint").alias(c) for c in
             ("lines", *LINE_STATUSES, "other_status", "with_metrics")],
        (F.col("with_metrics").cast("double") / F.col("lines").cast("double"))
        .alias("metrics_share"))


def delivery_name_collisions(cat: Catalog) -> DataFrame:
    """Delivery names (exact text) shared by different samples of the
    libraries requested in one delivery group, which would make delivered
    folders or report rows ambiguous."""
    from seqlab.operators.lineage import library_sample_pairs

    requested = cat.auto_delivery_group_detail.filter(
        F.col("fk_library_idx").isNotNull()).select(
        F.col("fk_auto_delivery_group_idx").alias("delivery_group_idx"),
        F.col("fk_library_idx").alias("library_idx")).distinct()
    names = cat.sample.filter(F.col("delivery_name").isNotNull()).select(
        F.col("idx").alias("sample_idx"), "delivery_name")
    per_sample = requested.join(library_sample_pairs(cat), "library_idx") \
        .join(names, "sample_idx") \
        .groupBy("delivery_group_idx", "delivery_name", "sample_idx") \
        .agg(F.count(F.lit(1)).alias("_libs"))
    shared = per_sample.groupBy("delivery_group_idx", "delivery_name").agg(
        F.count(F.lit(1)).alias("samples"),
        F.array_sort(F.collect_list("sample_idx")).alias("sample_idxs"))
    return shared.filter(F.col("samples") >= 2).select(
        "delivery_group_idx", "delivery_name", F.col("samples").cast("bigint").alias("samples"),
        "sample_idxs")


# Service-output units as written on orders (case and blanks ignored):
# gigabases ("Gb", "G"), millions of reads ("M reads"), coverage ("X").
OUTPUT_UNITS = {"GB": "gigabases", "G": "gigabases", "MREADS": "reads", "X": "coverage"}


def service_output_shortfall(cat: Catalog) -> DataFrame:
    """Per analysis group with run facts, the ordered service output parsed
    into an amount and unit and compared exactly with what the group's
    libraries delivered (gigabases or reads, fan-out counting kept).

    ``shortfall`` is ordered minus delivered (negative when more was
    delivered) and ``met`` says whether the order is covered; both are NULL
    when the unit is coverage or unreadable, which cannot be compared without
    a genome size.  Groups whose service gives an attribute twice are left
    out, as in the report.
    """
    from seqlab.operators.lineage import library_attributes, rollup_facts
    from seqlab.operators.summary import library_sums, service_attributes

    attrs = service_attributes(cat).filter(~F.col("conflict")).select(
        "service_idx", "service_output")
    sums = library_sums(rollup_facts(cat), library_attributes(cat)).groupBy(G).agg(
        F.min("service_idx").alias("service_idx"),
        F.sum("totalbases").alias("totalbases"), F.sum("totalreads").alias("totalreads"))
    text = F.trim(F.col("service_output"))
    pattern = r"^([0-9]+(?:\.[0-9]+)?)\s*([A-Za-z ]*)$"
    number = F.regexp_extract(text, pattern, 1)
    unit_key = F.upper(F.regexp_replace(F.regexp_extract(text, pattern, 2), r"\s", ""))
    unit = F.when(F.col("service_output").isNull() | (number == ""), F.lit("unknown"))
    for key, name in OUTPUT_UNITS.items():
        unit = unit.when(unit_key == key, F.lit(name))
    unit = unit.otherwise(F.lit("unknown"))
    amount = number.try_cast(DecimalType(20, 4))
    ordered = F.when(F.col("unit") == "gigabases", amount) \
        .when(F.col("unit") == "reads", amount * F.lit(1_000_000))
    delivered = F.when(F.col("unit") == "gigabases", gigabases(F.col("totalbases"))) \
        .when(F.col("unit") == "reads", F.col("totalreads").cast(DecimalType(38, 9)))
    joined = sums.join(attrs, "service_idx").withColumn("unit", unit) \
        .withColumn("ordered", ordered.cast(DecimalType(28, 9))) \
        .withColumn("delivered", delivered.cast(DecimalType(28, 9)))
    return joined.select(
        G, "service_idx", "service_output", "unit",
        F.col("ordered").cast(DecimalType(38, 9)).alias("ordered"),
        F.col("delivered").cast(DecimalType(38, 9)).alias("delivered"),
        (F.col("ordered") - F.col("delivered")).cast(DecimalType(38, 9)).alias("shortfall"),
        (F.col("delivered") >= F.col("ordered")).alias("met"))
