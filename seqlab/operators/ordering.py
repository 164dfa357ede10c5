"""Row numbers and running totals within groups that stay parallel when one group is huge.

A window over ``Window.partitionBy(group)`` sorts each group inside a
single task, so one group holding a third of the rows would hold a third of
the job.  Here split points taken from a sample cut the order (group, sort keys)
into parts of about equal size.  A row's part follows from its own keys and the
split points, not from where the row happens to lie, so rows may be read again
or moved between tasks without changing a result.  Totals run within (group, part), and
a small table of the parts' sums gives each part its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqlab.session import checkpoint_dir

#: More rows make larger parts beyond this many.
MOST_PARTS = 1024
_SAMPLED_PER_PART = 50


def _with_parts(base: DataFrame, keys: list[str], rows: int, parts: int) -> DataFrame:
    """Add ``_part``, the number of the row's part in the order over ``keys``.

    The split points are written to the checkpoint folder as one row.  A row is
    compared with about two square roots of them: first with every ``step``-th
    point, then with those in between.
    """
    step = max(1, round(parts ** 0.5))
    key = F.struct(*(F.col(k).alias(f"k{i}") for i, k in enumerate(keys)))
    share = min(1.0, parts * _SAMPLED_PER_PART / rows)
    found = base.sample(share, seed=5).agg(F.sort_array(F.collect_list(key)).alias("found"))
    every = F.greatest(F.lit(1), F.ceil(F.size("found") / parts).cast("int"))
    points = found.select(F.filter("found", lambda _, i: (i + 1) % every == 0).alias("points")) \
        .select("points", F.filter("points", lambda _, i: (i + 1) % step == 0).alias("coarse")) \
        .checkpoint(eager=True)
    passed = F.size(F.filter("_coarse", lambda p: p <= key)) * step
    between = F.slice("_points", F.col("_passed") + 1, F.lit(step))
    return base.withColumns({"_coarse": points.select("coarse").scalar(), "_points": points.select("points").scalar()}) \
        .withColumn("_passed", passed) \
        .withColumn("_part", F.col("_passed") + F.size(F.filter(between, lambda p: p <= key))) \
        .drop("_coarse", "_points", "_passed")


def running_totals(df: DataFrame, group_cols: list[str], order: list[str], totals: dict[str, Column],
                   rows_per_part: int = 2_000) -> DataFrame:
    """Add, for each entry of ``totals``, the sum of its Column over the row and those before it in its group.

    Rows are in order of the columns ``order``, ascending, NULLs first.  Rows
    equal in all of them come in an unspecified order, so include enough columns
    to make the order total.  A NULL adds nothing.  The input is checkpointed
    once, because it is read for the sample, the offsets and the result.
    """
    checkpoint_dir(df.sparkSession)
    base = df.checkpoint(eager=True)
    rows = base.count()
    parts = min(MOST_PARTS, -(-rows // rows_per_part))
    sorted_by = [F.col(c).asc_nulls_first() for c in order]
    values = {out: F.coalesce(value, F.lit(0)) for out, value in totals.items()}
    if parts < 2:
        so_far = Window.partitionBy(*group_cols).orderBy(*sorted_by).rowsBetween(Window.unboundedPreceding, 0)
        return base.withColumns({out: F.sum(value).over(so_far) for out, value in values.items()})
    tagged = _with_parts(base, [*group_cols, *order], rows, parts)
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = tagged.groupBy(*group_cols, "_part").agg(*(F.sum(value).alias(f"_of_{out}") for out, value in values.items()))
    offsets = sums.select(*(F.col(c).alias(f"_in_{c}") for c in group_cols), F.col("_part").alias("_in_part"),
                          *(F.coalesce(F.sum(f"_of_{out}").over(before), F.lit(0)).alias(f"_of_{out}") for out in totals))
    so_far = Window.partitionBy(*group_cols, "_part").orderBy(*sorted_by).rowsBetween(Window.unboundedPreceding, 0)
    within = tagged.withColumns({f"_sum_{out}": F.sum(value).over(so_far) for out, value in values.items()})
    same = F.col("_part") == F.col("_in_part")
    for c in group_cols:
        same &= F.col(c).eqNullSafe(F.col(f"_in_{c}"))
    return within.join(offsets, same).select(
        *df.columns, *((F.col(f"_of_{out}") + F.col(f"_sum_{out}")).alias(out) for out in totals))


def number_rows(df: DataFrame, group_cols: list[str], order: list[str], out: str = "row_no",
                rows_per_part: int = 2_000) -> DataFrame:
    """Add ``out``: 1, 2, ... within each group by the columns ``order``; see :func:`running_totals`."""
    return running_totals(df, group_cols, order, {out: F.lit(1)}, rows_per_part)
