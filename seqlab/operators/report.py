"""Delivery reports: one row per delivery request line, for every analysis
group at once.

The group id is carried as a key column through every join and aggregation,
so a single plan serves any number of groups, and groups that share a library
never see each other's metrics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqlab.functions.numeric import format_fixed
from seqlab.operators.lineage import G, library_attributes, rollup_facts, sample_only_analyses
from seqlab.operators.ordering import number_rows
from seqlab.operators.summary import (
    library_rollup,
    library_samples,
    library_summary,
    project_customer_classes,
    quality_columns,
    service_attributes,
    yield_columns,
)
from seqlab.sources.catalog import Catalog

LINE_COLUMNS = ["request_trimming", "request_read", "status"]

REPORT_COLUMNS = [
    "library_name", "delivery_name_array", "kit_array", "species", "request_library_size",
    "library_size", "service_output", "library_output", "real_output", "totalreads",
    "readlength_array", "request_trimming", "request_read", "status", "n_rate",
    "q30_more_bases_rate_r1", "q30_more_bases_rate_r2", "q20_more_bases_rate_r1",
    "q20_more_bases_rate_r2", "qc_result", "fastqc_array", "rawdata_path_array",
]


def select_groups(cat: Catalog, groups) -> Catalog:
    """The catalog restricted to some analysis groups, given as a list of ids
    or a DataFrame with an ``analysis_group_idx`` column (semi-joined, so a
    table of ids of any size works without reaching the driver)."""
    if isinstance(groups, DataFrame):
        wanted = groups.select(F.col(G).alias("idx"))
        chosen = cat.analysis_group.join(wanted, "idx", "left_semi")
    else:
        chosen = cat.analysis_group.filter(F.col("idx").isin(list(groups)))
    return cat.with_tables(analysis_group=chosen)


def delivery_lines(cat: Catalog) -> DataFrame:
    """Every request line of each group's delivery group, repeats kept.

    Sibling groups sharing a delivery group each get all of its lines."""
    groups = cat.analysis_group.filter(F.col("fk_auto_delivery_group_idx").isNotNull()) \
        .select(F.col("idx").alias(G), "fk_auto_delivery_group_idx")
    lines = cat.auto_delivery_group_detail.select(
        "fk_auto_delivery_group_idx", F.col("fk_library_idx").alias("library_idx"), *LINE_COLUMNS)
    return groups.join(lines, "fk_auto_delivery_group_idx").select(G, "library_idx", *LINE_COLUMNS)


def empty_groups(cat: Catalog) -> DataFrame:
    """Groups whose report has no rows, with the reason; no file is written
    for them."""
    groups = cat.analysis_group.select(F.col("idx").alias(G), "fk_auto_delivery_group_idx")
    with_lines = delivery_lines(cat).select(G)
    return groups.join(with_lines, G, "left_anti").select(
        G,
        F.when(F.col("fk_auto_delivery_group_idx").isNull(), F.lit("no delivery group"))
        .otherwise(F.lit("no delivery lines")).alias("reason"),
    )


def conflicting_groups(cat: Catalog) -> DataFrame:
    """Groups whose service gives an attribute twice; their report fails
    rather than picking one value."""
    conflicts = service_attributes(cat).filter("conflict").select("service_idx")
    return cat.analysis_group.select(F.col("idx").alias(G), F.col("fk_service_idx").alias(
        "service_idx")).join(conflicts, "service_idx", "left_semi").select(
        G, F.lit("service attribute given more than once").alias("reason"))


def _group_attributes(cat: Catalog) -> DataFrame:
    """Per group: its service's species and service output."""
    return cat.analysis_group.select(F.col("idx").alias(G),
                                     F.col("fk_service_idx").alias("service_idx")) \
        .join(service_attributes(cat), "service_idx", "left") \
        .select(G, "species", "service_output")


def report_rows(cat: Catalog) -> DataFrame:
    """Report rows without numbering: lines of non-conflicting groups with
    the library summary attached where the group has facts for the library.

    Lines are narrow, so they first take on what is known of their group and
    library.  The wide summaries then need no shuffle beyond their own aggregation.
    """
    copies = Window.partitionBy("library_idx").orderBy("library_name")
    libraries = library_attributes(cat).withColumn("_copy", F.row_number().over(copies))
    lines = delivery_lines(cat).join(conflicting_groups(cat), G, "left_anti") \
        .join(_group_attributes(cat), G, "left") \
        .join(libraries, "library_idx", "left").join(library_samples(cat), "library_idx", "left")
    rows = quality_columns(yield_columns(library_rollup(rollup_facts(cat), lines, how="right")))
    # All but the line's own columns are shown only when the library has facts;
    # without them, a library that is stored twice doesn't repeat the line.
    has_facts = F.col("service_idx").isNotNull()
    shown = {c: F.col(c) for c in REPORT_COLUMNS} | {"library_output": format_fixed(F.col("library_output"))}
    return rows.filter(has_facts | (F.coalesce("_copy", F.lit(1)) == 1)).select(
        G, "library_idx",
        *[(column if c in LINE_COLUMNS else F.when(has_facts, column)).alias(c) for c, column in shown.items()])


def delivery_report(cat: Catalog) -> DataFrame:
    """The 22-column delivery report of every group, numbered by
    ``row_no`` in library-name order (binary, NULL first), ties by library id
    and then the line's columns."""
    numbered = number_rows(report_rows(cat), [G], ["library_name", "library_idx", *LINE_COLUMNS],
                           out="row_no")
    return numbered.select(G, "row_no", *REPORT_COLUMNS)


def expand_merged_groups(cat: Catalog, requests=None) -> DataFrame:
    """Report requests expanded one level into the groups to report on.

    ``requests`` are group ids, as a list or a DataFrame with an
    ``analysis_group_idx`` column; by default every group is a request.  A
    requested id that names no group is ``unknown``.

    A blank or NULL merge list reports the group itself (``self``).  Otherwise
    each trimmed token is a ``child`` when it is digits naming an existing
    group, ``repeat`` when an earlier token named the same group, ``unknown``
    when the digits name no group, and ``bad`` otherwise.
    """
    ag = cat.analysis_group.select(F.col("idx").alias("requested_idx"),
                                   F.col("merge_analysis_group_indexes").alias("m"))
    missing = None
    if requests is not None:
        if not isinstance(requests, DataFrame):
            requests = cat.spark.createDataFrame([(int(i),) for i in requests], f"{G} bigint")
        wanted = requests.select(F.col(G).alias("requested_idx")).distinct()
        missing = wanted.join(ag, "requested_idx", "left_anti").select(
            "requested_idx", F.lit(0).alias("position"), F.col("requested_idx").cast("string").alias("token"),
            F.lit(None).cast("bigint").alias(G), F.lit("unknown").alias("status"))
        ag = ag.join(wanted, "requested_idx", "left_semi")
    blank = F.col("m").isNull() | (F.trim(F.col("m")) == "")
    selfs = ag.filter(blank).select(
        "requested_idx", F.lit(0).alias("position"), F.lit(None).cast("string").alias("token"),
        F.col("requested_idx").alias("analysis_group_idx"), F.lit("self").alias("status"))
    tokens = F.transform(F.split(F.col("m"), ","), lambda t: F.trim(t))
    ids = F.transform(tokens, lambda t: F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("bigint")))
    exploded = ag.filter(~blank).select(
        "requested_idx", ids.alias("ids"), F.posexplode(tokens).alias("pos", "token"))
    this_id = F.col("ids")[F.col("pos")]
    seen_before = F.coalesce(
        F.array_contains(F.slice(F.col("ids"), F.lit(1), F.col("pos")), this_id), F.lit(False))
    toks = exploded.select(
        "requested_idx", (F.col("pos") + 1).cast("int").alias("position"), "token",
        this_id.alias("id"), seen_before.alias("seen"),
        F.col("token").rlike(r"^[0-9]+\z").alias("digits"))
    existing = cat.analysis_group.select(F.col("idx").alias("id"), F.lit(True).alias("exists"))
    status = (
        F.when(~F.col("digits"), F.lit("bad"))
        .when(F.col("exists").isNull(), F.lit("unknown"))
        .when(F.col("seen"), F.lit("repeat"))
        .otherwise(F.lit("child"))
    )
    children = toks.join(existing, "id", "left").select(
        "requested_idx", "position", "token",
        F.when(status.isin("child", "repeat"), F.col("id")).alias("analysis_group_idx"),
        status.alias("status"))
    found = selfs.unionByName(children)
    return found if missing is None else found.unionByName(missing)


def merged_delivery_reports(cat: Catalog, report: DataFrame | None = None, requests=None):
    """Reports for every request after merge expansion, and the requests that
    cannot be served.

    Returns ``(reports, skipped)``.  ``reports`` holds each requested group's
    (``self``) or listed child's (``child``) report rows under the request id;
    a child repeated in one list appears once.  ``skipped`` lists tokens that
    are ``unknown`` or ``bad`` and groups whose report would be empty.
    ``requests`` limits the work to some group ids and the groups they list.
    """
    expansion = expand_merged_groups(cat, requests)
    served = expansion.filter(F.col("status").isin("self", "child"))
    if requests is not None:
        cat = select_groups(cat, served.select(G))
    report = report if report is not None else delivery_report(cat)
    reports = served.select("requested_idx", G).join(report, G).select(
        "requested_idx", G, "row_no", *REPORT_COLUMNS)
    bad_tokens = expansion.filter(F.col("status").isin("unknown", "bad")).select(
        "requested_idx", "position", "token", G, "status")
    empty = served.join(empty_groups(cat).select(G), G, "inner").select(
        "requested_idx", "position", "token", G, F.lit("empty").alias("status"))
    failed = served.join(conflicting_groups(cat).select(G), G, "inner").select(
        "requested_idx", "position", "token", G, F.lit("conflict").alias("status"))
    return reports, bad_tokens.unionByName(empty).unionByName(failed)


QC_SUMMARY_COLUMNS = [
    G, "library_idx", "library_name", "delivery_name_array", "kit_array", "service_idx",
    "library_output", "request_library_size", "library_size", "planned_output",
    "real_output", "totalbases", "totalreads", "readlength_array", "fastqc_array",
    "rawdata_path_array", "n_rate", "q30_more_bases_rate_r1", "q30_more_bases_rate_r2",
    "q20_more_bases_rate_r1", "q20_more_bases_rate_r2", "qc_result", "customer_class",
    "species", "service_output",
]


def group_customer_class(cat: Catalog) -> DataFrame:
    """Per service: the top customer class of its project, ``unknown`` when
    the project has no people."""
    classes = project_customer_classes(cat).select(
        F.col("project_idx").alias("fk_project_idx"), "top_class")
    return cat.service.select(F.col("idx").alias("service_idx"), "fk_project_idx") \
        .join(classes, "fk_project_idx", "left") \
        .select("service_idx",
                F.coalesce(F.col("top_class"), F.lit("unknown")).alias("customer_class"))


def library_qc_summary(cat: Catalog, summary: DataFrame | None = None) -> DataFrame:
    """Per group, the library summary behind the report (one row per library
    with facts) plus one row per distinct delivery name of samples analysed
    without a library.  Groups in service conflict give no rows."""
    summary = summary if summary is not None else library_summary(cat)
    attrs = service_attributes(cat).select("service_idx", "species", "service_output")
    classes = group_customer_class(cat)
    libs = summary.select(
        G, "library_idx", "library_name", "delivery_name_array", "kit_array", "service_idx",
        format_fixed(F.col("library_output")).alias("library_output"),
        "request_library_size", "library_size",
        format_fixed(F.col("planned_output")).alias("planned_output"),
        "real_output", "totalbases", "totalreads", "readlength_array", "fastqc_array",
        "rawdata_path_array", "n_rate", "q30_more_bases_rate_r1", "q30_more_bases_rate_r2",
        "q20_more_bases_rate_r1", "q20_more_bases_rate_r2", "qc_result",
    )
    samples = sample_only_analyses(cat).groupBy(G, "delivery_name").agg(
        F.any_value("service_idx").alias("service_idx")).select(
        G, F.lit(None).cast("bigint").alias("library_idx"),
        F.col("delivery_name").alias("delivery_name_array"), "service_idx")
    rows = libs.unionByName(samples, allowMissingColumns=True)
    # Service attributes belong to library rows only; sample-only rows carry
    # just their name, service and customer class.
    has_library = F.col("library_idx").isNotNull()
    return (
        rows.join(conflicting_groups(cat).select(G), G, "left_anti")
        .join(classes, "service_idx", "left")
        .join(attrs, "service_idx", "left")
        .withColumn("customer_class", F.coalesce(F.col("customer_class"), F.lit("unknown")))
        .withColumn("species", F.when(has_library, F.col("species")))
        .withColumn("service_output", F.when(has_library, F.col("service_output")))
        .select(*QC_SUMMARY_COLUMNS)
    )
