"""Iterative graph jobs: nested merge lists and pooled material.

Both iterate joins until nothing changes; components use large-star and
small-star rounds, whose number grows with the logarithm of a component's
size, not its diameter.  Each round's result is
checkpointed to the session's shared checkpoint folder, which cuts the lineage
(so the plan does not grow with the number of rounds) and lets a lost
executor recompute only the current round.  The only values the driver sees
are one count per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqlab.functions.numeric import long_div
from seqlab.operators.lineage import library_sample_pairs
from seqlab.session import checkpoint_dir
from seqlab.sources.catalog import Catalog


def merge_children(cat: Catalog) -> DataFrame:
    """Distinct (parent, child) edges: trimmed merge-list tokens of digits
    that name an existing analysis group."""
    ag = cat.analysis_group
    tokens = ag.select(F.col("idx").alias("parent"),
                       F.explode(F.split("merge_analysis_group_indexes", ",")).alias("t")) \
        .select("parent", F.trim("t").alias("t")).filter(F.col("t").rlike(r"^[0-9]+\z"))
    existing = ag.select(F.col("idx").alias("child"))
    return tokens.select("parent", F.col("t").try_cast("bigint").alias("child")) \
        .join(existing, "child").select("parent", "child").distinct()


def merge_group_closure(cat: Catalog) -> DataFrame:
    """For every group with children, the groups finally reported on: leaves
    (groups without children) reachable in one or more steps, with the fewest
    steps.  Cycles are followed once, so the search always ends."""
    spark = cat.spark
    checkpoint_dir(spark)
    edges = merge_children(cat)
    frontier = edges.select(F.col("parent").alias("requested_idx"),
                            F.col("child").alias("node"), F.lit(1).alias("depth")) \
        .checkpoint(eager=True)
    reached = frontier
    while True:
        step = frontier.join(edges.withColumnRenamed("parent", "node"), "node") \
            .select("requested_idx", F.col("child").alias("node"),
                    (F.col("depth") + 1).alias("depth")).distinct()
        fresh = step.join(reached.select("requested_idx", "node"), ["requested_idx", "node"],
                          "left_anti").checkpoint(eager=True)
        if fresh.isEmpty():
            break
        reached = reached.unionByName(fresh).checkpoint(eager=True)
        frontier = fresh
    parents = edges.select(F.col("parent").alias("node")).distinct()
    return reached.join(parents, "node", "left_anti").select(
        "requested_idx", F.col("node").alias("analysis_group_idx"),
        F.col("depth").cast("int").alias("depth"))


def _star_round(edges: DataFrame, large: bool) -> DataFrame:
    """One large-star or small-star step over undirected edges (u, v).

    Each node's smallest neighbourhood label m is taken over itself and its
    neighbours (large star) or its smaller neighbours (small star); larger
    neighbours (large) or the node and its smaller neighbours (small) are then
    linked to m.  Components are unchanged and trees flatten quickly.
    """
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"),
                                                          F.col("u").alias("v")))
    if large:
        m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        out = both.join(m, "u").filter(F.col("v") > F.col("u")) \
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        smaller = both.filter(F.col("v") <= F.col("u"))
        m = smaller.groupBy("u").agg(F.min("v").alias("m"))
        out = smaller.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v")) \
            .unionByName(m.select("u", F.col("m").alias("v")))
    return out.filter(F.col("u") != F.col("v")).select(
        F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every component is a star around its smallest node: each
    node is the larger end of at most one edge, and no node is the smaller
    end of one edge and the larger end of another.  This is the fixed point
    of the star rounds, so reaching it ends the iteration."""
    two_parents = edges.groupBy("v").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    if not two_parents.isEmpty():
        return False
    middle = edges.select("u").join(edges.select(F.col("v").alias("u")), "u", "left_semi")
    return middle.isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected graph (edges ``u``, ``v`` as BIGINT)
    with the smallest node of its component: (node, label).

    Alternates large-star and small-star rounds (Kiveris et al., "Connected
    Components in MapReduce and Beyond") until every component is a star;
    rounds grow roughly with the logarithm of the component size rather than
    its diameter, each round is checkpointed, and every aggregation is
    combined map-side, so one component holding a third of the nodes is
    never gathered in one task.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    current = edges.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")) \
        .filter(F.col("u") != F.col("v")).distinct().checkpoint(eager=True)
    while not _is_star_forest(current):
        current = _star_round(_star_round(current, large=True), large=False) \
            .checkpoint(eager=True)
    # After convergence every component is a star around its smallest node.
    return current.select(F.col("v").alias("node"), F.col("u").alias("label")) \
        .unionByName(current.select(F.col("u").alias("node"), F.col("u").alias("label"))) \
        .groupBy("node").agg(F.min("label").alias("label"))


def sample_pool_components(cat: Catalog) -> DataFrame:
    """Connected components of libraries and samples linked through shared
    samples or QC records, identified by the smallest library id in each.

    Libraries and samples become nodes 2 * idx and 2 * idx + 1 of one graph
    (ids beyond +-4.6e18 overflow and fail the job);
    :func:`connected_components` labels them, and each component's smallest
    library, library count and sample count come from one aggregation."""
    links = library_sample_pairs(cat).distinct()
    edges = links.select((F.col("library_idx") * 2).alias("u"),
                         (F.col("sample_idx") * 2 + 1).alias("v"))
    labels = connected_components(edges)
    parity = F.pmod(F.col("node"), F.lit(2))
    nodes = labels.select(
        "label", parity.alias("is_sample"),
        long_div(F.col("node") - parity, F.lit(2)).alias("idx"))
    sizes = nodes.groupBy("label").agg(
        F.min(F.when(F.col("is_sample") == 0, F.col("idx"))).alias("component_id"),
        F.count(F.when(F.col("is_sample") == 0, 1)).alias("component_libraries"),
        F.count(F.when(F.col("is_sample") == 1, 1)).alias("component_samples"))
    libraries = nodes.filter(F.col("is_sample") == 0).select(F.col("idx").alias("library_idx"),
                                                             "label")
    return libraries.join(sizes, "label").select(
        "library_idx", "component_id",
        F.col("component_libraries").cast("bigint").alias("component_libraries"),
        F.col("component_samples").cast("bigint").alias("component_samples"))
