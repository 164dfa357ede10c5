"""Per group and library roll-ups of the run facts, and the catalog lookups
the delivery report attaches to them.

All sums, rates, the verdict and the ordered lists of one (group, library)
come from one pass over the run facts and two aggregations: the first on
(group, library, kind, value), the second on (group, library).  Both are
partial aggregations, so a library holding a large share of the facts is
combined map-side before anything is shuffled, and the second holds only the
few distinct values of each list.  Library attributes, and the number of
starters that multiplies a library's sums, are joined to the per-pair result
only.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from seqlab.functions.lists import join_sorted, ordered_distinct_concat
from seqlab.functions.numeric import (
    INT38,
    as_int38,
    format_fixed,
    gigabases,
    mate_bases_scaled,
    ratio,
)
from seqlab.functions.text import (
    CUSTOMER_RELATION,
    FAIL,
    PASS,
    is_paired_end,
    lane_label,
    location_label,
    top_customer_class,
)
from seqlab.operators.lineage import G, library_attributes, library_sample_pairs, rollup_facts
from seqlab.sources.catalog import Catalog

KEY = [G, "library_idx"]
Q30_MIN = Decimal("0.80")
Q20_MIN = Decimal("0.90")


def with_mate_bases(facts: DataFrame) -> DataFrame:
    """Add b1, b2: each mate's bases times 10**4 as BIGINT (exact)."""
    return facts.withColumn("b1", mate_bases_scaled(F.col("totalbases"), F.col("readlength_1"),
                                                    F.col("readlength_2"))) \
                .withColumn("b2", mate_bases_scaled(F.col("totalbases"), F.col("readlength_2"),
                                                    F.col("readlength_1"))) \
                .withColumn("pe", is_paired_end(F.col("read")).cast("int"))


# Summed measure -> fact column; the sum is then multiplied by the library's weight.
SUMMED = {
    "totalbases": "totalbases", "totalreads": "totalreads", "planned_output": "planned_output",
    "n_count": "n_count", "q30_r1": "q30_more_bases_R1", "q30_r2": "q30_more_bases_R2",
    "q20_r1": "q20_more_bases_R1", "q20_r2": "q20_more_bases_R2", "b1": "b1", "b2": "b2",
}
DECIMAL_SUMS = {"planned_output"}


def _finish_sum(name: str, summed: Column) -> Column:
    """Apply the library's starter weight to a summed measure."""
    weighted = summed * F.col("weight")
    if name in DECIMAL_SUMS:
        return weighted.cast(DecimalType(38, 4)).alias(name)
    return weighted.alias(name)


def _with_library(per_pair: DataFrame, libraries: DataFrame, how: str = "inner") -> DataFrame:
    """Join the per-(group, library) result to its library's attributes, given
    per library or per (group, library)."""
    return per_pair.join(libraries, [c for c in KEY if c in libraries.columns], how)


def library_sums(facts: DataFrame, libraries: DataFrame) -> DataFrame:
    """Sums per (g, library) over the facts, times the library's starter
    weight: bases, reads, planned output, uncalled bases, good bases per mate
    and mate bases (times 10**4), and whether the lowest run group's layout
    is paired."""
    f = with_mate_bases(facts)
    sums = f.groupBy(*KEY).agg(
        F.min("service_idx").alias("service_idx"),
        *[F.sum(col).alias(name) for name, col in SUMMED.items()],
        F.min_by("pe", "run_group_idx").alias("pe"),
    )
    joined = _with_library(sums, libraries)
    return joined.select(
        *KEY, "service_idx", *[_finish_sum(name, F.col(name)) for name in SUMMED],
        (F.col("pe") == 1).alias("paired"),
        *[c for c in libraries.columns if c not in ("library_idx", "weight", "library_kit")])


def _rate(num: str, den: Column) -> Column:
    """Percent, truncated toward zero to one decimal, of good bases over mate
    bases held times 10**4; NULL for a NULL or zero divisor."""
    return ratio(as_int38(F.col(num)) * F.lit(1_000_000).cast(INT38), den, 1, "truncate",
                 precision=20)


def quality_columns(sums: DataFrame) -> DataFrame:
    """Add n_rate, the four rates and the verdict to library sums.

    A single-end library divides its R2 good bases by the R1 mate bases.  The
    verdict needs Q30 >= 0.80 and Q20 >= 0.90 on R1, and on R2 when paired,
    each ratio truncated to two decimals; any NULL ratio fails; no bases at
    all gives no verdict.  A ratio truncated to two decimals reaches 0.80
    exactly when the percentage truncated to one decimal reaches 80.0, so the
    verdict reads the rates already computed.
    """
    paired = F.col("paired")
    den2 = F.when(paired, F.col("b2")).otherwise(F.col("b1"))
    rated = sums.select(
        "*",
        format_fixed(ratio(as_int38(F.col("n_count")) * F.lit(100).cast(INT38),
                           F.col("totalbases"), 2, "half_up"))
        .alias("n_rate"),
        _rate("q30_r1", F.col("b1")).alias("q30_more_bases_rate_r1"),
        _rate("q30_r2", den2).alias("q30_more_bases_rate_r2"),
        _rate("q20_r1", F.col("b1")).alias("q20_more_bases_rate_r1"),
        _rate("q20_r2", den2).alias("q20_more_bases_rate_r2"),
    )
    q30_min, q20_min = Q30_MIN * 100, Q20_MIN * 100
    r1_ok = (F.col("q30_more_bases_rate_r1") >= q30_min) & (F.col("q20_more_bases_rate_r1") >= q20_min)
    r2_ok = (F.col("q30_more_bases_rate_r2") >= q30_min) & (F.col("q20_more_bases_rate_r2") >= q20_min)
    verdict = (
        F.when(F.col("totalbases").isNull(), F.lit(None).cast("string"))
        .when(paired & F.coalesce(r1_ok & r2_ok, F.lit(False)), F.lit(PASS))
        .when(~paired & F.coalesce(r1_ok, F.lit(False)), F.lit(PASS))
        .otherwise(F.lit(FAIL))
    )
    return rated.withColumn("qc_result", verdict)


def yield_columns(sums: DataFrame) -> DataFrame:
    """Add real_output: gigabases rounded half away from zero, comma text."""
    return sums.withColumn("real_output", format_fixed(gigabases(F.col("totalbases"))))


LIST_KINDS = ("kit_array", "readlength_array", "fastqc_array", "rawdata_path_array")
LIBRARY_KIT = "library_kit"


def _list_items(facts: DataFrame) -> list[Column]:
    """Per fact, one item per ordered list: (kind, value, s, k, n, nul).

    A list sorts by (s, NULL-first k, k, n, value).  Every key part is a
    BIGINT or text, which a hash aggregation holds without per-row objects.
    ``n`` (the lane of a lane label) is fixed by the label's own text.  A run
    without an index kit yields a ``library_kit`` item whose value is filled
    in from the library after aggregating.
    """
    def item(kind, value, k, n=None, text=None):
        return F.struct(
            kind.alias("kind") if isinstance(kind, Column) else F.lit(kind).alias("kind"),
            value.alias("value"),
            (text if text is not None else F.lit(None).cast("string")).alias("s"),
            k.cast("bigint").alias("k"),
            (n.cast("bigint") if n is not None else F.lit(None).cast("bigint")).alias("n"),
            k.isNull().cast("int").alias("nul"))

    kit_kind = F.when(F.col("index_kit").isNull(), F.lit(LIBRARY_KIT)) \
        .otherwise(F.lit("kit_array"))
    return [
        item(kit_kind, F.col("index_kit"), F.col("library_index_idx")),
        item("readlength_array", F.col("readlength"), F.col("seq_idx")),
        item("fastqc_array",
             lane_label(F.col("flow_cell_id"), F.col("lane"), F.col("r2_report_path")),
             F.col("run_group_idx"), n=F.col("lane")),
        item("rawdata_path_array", location_label(F.col("server_ip"), F.col("path")),
             F.col("rawdata_path_idx"), text=F.col("server_ip")),
    ]


def _keep_item() -> Column:
    return F.col("value").isNotNull() | (F.col("kind") == LIBRARY_KIT)


def _list_outputs(first_level: DataFrame, libraries: DataFrame, extra_aggs=(),
                  extra_out=(), how: str = "inner") -> DataFrame:
    """Second level: each list's values sorted by their smallest key, each
    value kept at its first position; the library kit fills in for runs
    without an index kit."""
    entry = F.struct("s", (F.lit(1) - F.col("nul")).alias("present"), "k", "n", "value")
    aggs = [F.collect_list(F.when(F.col("kind") == kind, entry)).alias(kind)
            for kind in LIST_KINDS]
    aggs.append(F.collect_list(F.when(F.col("kind") == LIBRARY_KIT, entry)).alias("_kit_slots"))
    lists = _with_library(first_level.groupBy(*KEY).agg(*aggs, *extra_aggs), libraries, how)
    filled = F.transform(
        F.filter(F.col("_kit_slots"), lambda e: F.col("library_kit").isNotNull()),
        lambda e: e.withField("value", F.col("library_kit")))
    kits = F.concat(F.col("kit_array"), filled)
    return lists.select(
        *KEY, ordered_distinct_concat(kits).alias("kit_array"),
        *[ordered_distinct_concat(F.col(k)).alias(k) for k in LIST_KINDS if k != "kit_array"],
        F.size(F.array_distinct(F.transform("rawdata_path_array", lambda e: e["value"])))
        .cast("bigint").alias("locations"),
        *extra_out,
        *[c for c in libraries.columns if c not in (*KEY, "weight", "library_kit")])


def _first_level(items: DataFrame, measure_aggs=()) -> DataFrame:
    return items.groupBy(*KEY, "kind", "value", "s").agg(
        F.min("k").alias("k"), F.min("n").alias("n"), F.max("nul").alias("nul"), *measure_aggs)


def library_lists(facts: DataFrame, libraries: DataFrame, kinds=LIST_KINDS) -> DataFrame:
    """The ordered, distinct, comma-joined lists per (g, library).

    Each fact yields one item for each of ``kinds``; the first aggregation
    keeps each value's smallest key, the second sorts the few distinct values
    of each list.  Empty lists, and those of other kinds, are NULL.
    """
    # The kit item is there for every fact, so it also keeps pairs whose other lists are empty.
    wanted = [item for kind, item in zip(LIST_KINDS, _list_items(facts), strict=True)
              if kind in kinds or kind == "kit_array"]
    items = facts.select(*KEY, F.explode(F.array(*wanted)).alias("it")) \
        .select(*KEY, "it.*").filter(_keep_item())
    return _list_outputs(_first_level(items), libraries)


def library_rollup(facts: DataFrame, libraries: DataFrame, how: str = "inner") -> DataFrame:
    """Sums and lists of every (g, library) from one pass over the facts.

    Each fact emits one item carrying its measures plus the four list items;
    one aggregation on (g, library, kind, value) sums the measures and keeps
    each list value's smallest key, a second on (g, library) assembles the
    result, which then meets its library's attributes and starter weight.
    The facts are joined once and never shuffled by library alone.

    ``libraries`` may also hold rows per (group, library), such as a report's
    lines.  They meet the result where its aggregation left it, and with
    ``how="right"`` those without facts stay, their ``service_idx`` being NULL.
    """
    f = with_mate_bases(facts)
    measures = F.struct(
        *[F.col(col).alias(name) for name, col in SUMMED.items()],
        F.col("run_group_idx").alias("rg"), F.col("pe").alias("pe"),
        F.col("service_idx").alias("service_idx"),
    )
    no_measures = F.lit(None).cast(measures_type(f, measures))
    sum_item = F.struct(F.lit("sums").alias("kind"), F.lit(None).cast("string").alias("value"),
                        F.lit(None).cast("string").alias("s"), F.lit(None).cast("bigint").alias("k"),
                        F.lit(None).cast("bigint").alias("n"), F.lit(0).alias("nul"),
                        measures.alias("m"))
    list_items = [F.struct(*[i[c].alias(c) for c in ("kind", "value", "s", "k", "n", "nul")],
                           no_measures.alias("m"))
                  for i in _list_items(f)]
    items = f.select(*KEY, F.explode(F.array(sum_item, *list_items)).alias("it")) \
        .select(*KEY, "it.*") \
        .filter((F.col("kind") == "sums") | _keep_item())
    firsts = _first_level(items, [
        *[F.sum(F.col("m")[name]).alias(name) for name in SUMMED],
        F.min_by(F.col("m")["pe"], F.col("m")["rg"]).alias("pe"),
        F.min(F.col("m")["service_idx"]).alias("service_idx"),
    ])
    is_sums = F.col("kind") == "sums"
    extra = [
        F.max(F.when(is_sums, F.col("service_idx"))).alias("service_idx"),
        *[F.max(F.when(is_sums, F.col(name))).alias(name) for name in SUMMED],
        F.max(F.when(is_sums, F.col("pe"))).alias("pe"),
    ]
    extra_out = ["service_idx", *[_finish_sum(name, F.col(name)) for name in SUMMED],
                 (F.col("pe") == 1).alias("paired")]
    return _list_outputs(firsts, libraries, extra, extra_out, how)


def measures_type(df: DataFrame, measures: Column):
    """Data type of the measures struct, for typed NULL list items."""
    return df.select(measures.alias("m")).schema["m"].dataType


def library_samples(cat: Catalog) -> DataFrame:
    """Per library, the number of distinct samples and their distinct,
    non-NULL delivery names joined by sample id (each at its smallest id)."""
    names = cat.sample.select(F.col("idx").alias("sample_idx"), "delivery_name")
    per_name = (
        library_sample_pairs(cat).join(names, "sample_idx")
        .groupBy("library_idx", "delivery_name")
        .agg(F.min("sample_idx").alias("first_sample"), F.count(F.lit(1)).alias("n"))
    )
    lists = per_name.groupBy("library_idx").agg(
        F.sum("n").alias("samples"),
        F.collect_list(F.when(F.col("delivery_name").isNotNull(),
                              F.struct(F.col("first_sample").alias("key"),
                                       F.col("delivery_name").alias("value")))).alias("names"),
    )
    return lists.select("library_idx", F.col("samples").cast("bigint").alias("samples"),
                        join_sorted(F.col("names")).alias("delivery_name_array"))


def service_attributes(cat: Catalog, species_domain: str = "Species",
                       output_domain: str = "Service_output") -> DataFrame:
    """Per service, its species and service-output attributes; ``conflict``
    when either domain is given more than once.  Computed row by row, with no
    shuffle."""
    d = F.col("descriptors")

    def pick(domain):
        vals = F.filter(d, lambda e: e["domain"] == F.lit(domain))
        return vals, F.when(F.size(vals) == 1, vals[0]["value"])

    sp_vals, species = pick(species_domain)
    out_vals, output = pick(output_domain)
    return cat.service.select(
        F.col("idx").alias("service_idx"),
        species.alias("species"),
        output.alias("service_output"),
        ((F.size(sp_vals) > 1) | (F.size(out_vals) > 1)).alias("conflict"),
    )


def project_customer_classes(cat: Catalog) -> DataFrame:
    """Per project, the distinct classes of its customers in binary order and
    the top class by priority (``unknown`` when none)."""
    pp = cat.person_project
    is_customer = F.col("relation_customer") == F.lit(CUSTOMER_RELATION)
    per_project = pp.groupBy(F.col("fk_project_idx").alias("project_idx")).agg(
        F.collect_set(F.when(is_customer, F.col("customer_class"))).alias("cls"))
    classes = F.when(F.size("cls") > 0, F.array_join(F.array_sort("cls"), ","))
    return per_project.select("project_idx", classes.alias("classes")) \
        .withColumn("top_class", top_customer_class(F.col("classes")))


def library_summary(cat: Catalog, facts: DataFrame | None = None) -> DataFrame:
    """Everything the report shows per (g, library), plus planned output,
    total bases, service and the raw sums.  One row per pair with facts."""
    facts = facts if facts is not None else rollup_facts(cat)
    rolled = quality_columns(yield_columns(library_rollup(facts, library_attributes(cat))))
    return rolled.join(library_samples(cat), "library_idx", "left")
