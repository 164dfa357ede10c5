"""When a library's growing output reached the ordered amount.

Outputs are added up in order of arrival.  The running totals are taken over
many tasks (see ``ordering``), so a library with a large share of all outputs
does not have to pass through one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqlab.operators.lineage import G, library_attributes, rollup_facts
from seqlab.operators.ordering import running_totals
from seqlab.operators.summary import KEY
from seqlab.sources.catalog import Catalog

GIGABASE = 1_000_000_000


def ordered_output_reached(cat: Catalog, rows_per_part: int = 2_000) -> DataFrame:
    """Per (group, library) with facts: the ordered output, when the first
    output arrived and when all outputs so far first reached the order, how many
    seqs that took and the bases that came later.

    Outputs that arrive at the same moment count together.  Without an order, or
    if it is never reached, the last three are NULL.
    """
    seqs = rollup_facts(cat).groupBy(*KEY, F.col("seq_created_at").alias("arrived_at"), "seq_idx") \
        .agg(F.sum("totalbases").alias("bases"))
    moments = seqs.groupBy(*KEY, "arrived_at").agg(F.sum("bases").alias("bases"), F.count("seq_idx").alias("seqs"))
    grown = running_totals(moments, KEY, ["arrived_at"], {"so_far": F.col("bases"), "seqs_so_far": F.col("seqs")}, rows_per_part) \
        .join(library_attributes(cat).select("library_idx", "weight", "library_output"), "library_idx")
    enough = F.col("so_far") * F.col("weight") >= F.col("library_output") * GIGABASE
    found = grown.groupBy(*KEY).agg(
        F.first("library_output").alias("library_output"), F.first("weight").alias("weight"),
        F.min("arrived_at").alias("first_output_at"), F.coalesce(F.sum("bases"), F.lit(0)).alias("bases"),
        F.min(F.when(enough, F.struct("arrived_at", "seqs_so_far", "so_far"))).alias("reached"))
    return found.select(
        G, "library_idx", "library_output", "first_output_at", F.col("reached.arrived_at").alias("reached_at"),
        F.col("reached.seqs_so_far").alias("seqs_needed"),
        ((F.col("bases") - F.col("reached.so_far")) * F.col("weight")).alias("later_bases"))
