"""Text derivations used by the report and the transfer plan."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Verdict labels printed in reports: pass and fail.
PASS = "합격"
FAIL = "불합격"
# Run-group status that marks a failed flow cell.
FAILED_STATUS = "실패"
# Relation value that marks a project's customers.
CUSTOMER_RELATION = "고객"
# Customer classes from highest to lowest priority; the last means "none".
CLASS_PRIORITY = ("S", "A", "B", "C", "D", "없음")
UNKNOWN_CLASS = "unknown"


def resolve_kit(index_kit: Column, kit: Column, alias_kit: Column) -> Column:
    """First non-NULL of the index kit, the library kit and its alias.
    An empty string counts as a value."""
    return F.coalesce(index_kit, kit, alias_kit)


def is_paired_end(read: Column) -> Column:
    """True when the read layout contains ``PE`` in any case; NULL is single-end."""
    return F.coalesce(F.upper(read).contains("PE"), F.lit(False))


def lane_label(flow_cell_id: Column, lane: Column, r2_report_path: Column) -> Column:
    """``<flow cell> Lane<n>: R1 R2``, leaving out ``R2`` (but keeping the
    space before it) when the R2 report path is NULL or blank.  NULL when the
    flow cell or the lane is NULL."""
    r2 = F.when(r2_report_path.isNull() | (F.trim(r2_report_path) == ""), F.lit("")) \
        .otherwise(F.lit("R2"))
    return F.concat(flow_cell_id, F.lit(" Lane"), lane.cast("string"), F.lit(": R1 "), r2)


def location_label(server_ip: Column, path: Column) -> Column:
    """``<server>:<path>``; NULL when either part is NULL."""
    return F.concat(server_ip, F.lit(":"), path)


def normalise_layout(read: Column) -> Column:
    """Read layout with all white space removed, upper-cased: 'PE 150' -> 'PE150'."""
    return F.upper(F.regexp_replace(read, r"\s+", ""))


def normalise_barcode(seq: Column) -> Column:
    """Barcode sequence trimmed of surrounding blanks and upper-cased."""
    return F.upper(F.trim(seq))


def top_customer_class(classes: Column, priority=CLASS_PRIORITY,
                       unknown: str = UNKNOWN_CLASS) -> Column:
    """First class of ``priority`` found as a substring of the joined classes,
    ignoring case, else ``unknown``.  A class ``AS`` therefore yields ``S``."""
    upper = F.upper(classes)
    expr = None
    for cls in priority:
        hit = F.coalesce(upper.contains(cls.upper()), F.lit(False))
        expr = F.when(hit, F.lit(cls)) if expr is None else expr.when(hit, F.lit(cls))
    return expr.otherwise(F.lit(unknown))


def strip_carriage_return(piece: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(piece, r"\r\z", "")


def location_path(location: Column) -> Column:
    """Storage path of a ``host:path`` location: the text after the first
    colon, up to a second colon if any.  NULL when there is no colon."""
    return F.when(F.instr(location, ":") > 0, F.get(F.split(location, ":"), 1))


SHELL_SAFE = r"^[A-Za-z0-9_@%+=:,./-]+\z"


def shell_word(value: Column) -> Column:
    """Quote a value for a POSIX shell only when it holds unsafe characters:
    single quotes around it, each inner ``'`` written as ``'\\''``."""
    quoted = F.concat(F.lit("'"), F.regexp_replace(value, "'", "'\\\\''"), F.lit("'"))
    return F.when(value.rlike(SHELL_SAFE), value).otherwise(quoted)


def storage_volume(directory: Column) -> Column:
    """Volume of a storage folder: the text between the first and the second
    '/', or after the first '/' when there is no second; a folder not starting
    with '/' is its own volume."""
    return F.when(directory.startswith("/"), F.split(directory, "/").getItem(1)) \
        .otherwise(directory)
