"""Folders of tables that readers see all at once or not at all.

Replacing tables one by one lets a reader meet new rows in one table and old
ones in the next.  Here a writer fills a new folder and only then adds one line
that names it to the list ``published``.  Readers open the folder that the
latest line names.  Earlier versions stay for readers that still use them.
"""

from __future__ import annotations

from datetime import datetime, timezone
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F

_LIST = "published"
_SCHEMA = "number bigint, folder string, published_at timestamp"


def new_name() -> str:
    """A folder name that no other run uses and that sorts by time."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid4().hex[:12]}"


def _latest(spark: SparkSession, root: str, number: int | None = None) -> Row | None:
    """The line of the latest version, or of version ``number``; None if there is none."""
    try:
        lines = spark.read.schema(_SCHEMA).json(f"{root}/{_LIST}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    chosen = lines if number is None else lines.filter(F.col("number") == number)
    return chosen.orderBy(F.desc("number"), F.desc("folder")).first()


def publish(spark: SparkSession, root: str, folder: str) -> int:
    """Make ``folder``, a finished folder under ``root``, the version that readers open; returns its number."""
    latest = _latest(spark, root)
    number = latest.number + 1 if latest else 1
    line = spark.createDataFrame([(number, folder, datetime.now(timezone.utc))], _SCHEMA)
    line.coalesce(1).write.mode("append").json(f"{root}/{_LIST}")
    return number


def published_folder(spark: SparkSession, root: str, number: int | None = None) -> str:
    """The full path of the latest published version, or of version ``number``."""
    latest = _latest(spark, root, number)
    if latest is None:
        raise FileNotFoundError(f"nothing is published under {root}")
    return f"{root}/{latest.folder}"
