"""Loading the lab catalog.

A :class:`Catalog` opens each table lazily with its declared schema.  Parquet
is the default; any file format Spark reads with a schema works the same way.
Because every job is a lazy plan over these scans, Catalyst pushes the group,
flag and status filters and the column selection into the reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlab.sources.published import new_name, publish, published_folder
from seqlab.sources.schemas import CATALOG_SCHEMAS


class Catalog:
    """The lab tables at one location, each read with its declared schema.

    ``location`` is a folder holding ``<table>.parquet`` (or the chosen
    format's) entries.  Tables can also be injected as DataFrames, which is how
    tests and streaming jobs substitute inputs.
    """

    def __init__(self, spark: SparkSession, location: str | None = None,
                 fmt: str = "parquet", options: dict | None = None,
                 tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.location = location.rstrip("/") if location else None
        self.fmt = fmt
        self.options = dict(options or {})
        self._tables: dict[str, DataFrame] = dict(tables or {})

    def path(self, name: str) -> str:
        if self.location is None:
            raise KeyError(f"table {name} was not given and the catalog has no location")
        suffix = "" if self.fmt == "delta" else f".{self.fmt}"
        return f"{self.location}/{name}{suffix}"

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            schema = CATALOG_SCHEMAS[name]
            reader = self.spark.read.format(self.fmt).schema(schema).options(**self.options)
            df = reader.load(self.path(name))
            if self.fmt in ("parquet", "orc", "delta"):
                # Such files would give NULLs for a column they do not hold.
                stored = self.spark.read.format(self.fmt).options(**self.options).load(self.path(name)).columns
                if missing := [f.name for f in schema.fields if f.name not in stored]:
                    raise ValueError(f"table {name} lacks the columns {', '.join(missing)}")
            # Keep the declared column order even if the files store another.
            self._tables[name] = df.select(*[F.col(f.name) for f in schema.fields])
        return self._tables[name]

    def with_tables(self, **tables: DataFrame) -> "Catalog":
        """A copy of this catalog with some tables replaced."""
        merged = dict(self._tables)
        merged.update(tables)
        return Catalog(self.spark, self.location, self.fmt, self.options, merged)

    def given(self) -> list[str]:
        """Names of the tables opened or given so far."""
        return list(self._tables)

    def __getattr__(self, name: str) -> DataFrame:
        if name in CATALOG_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


def load_catalog(spark: SparkSession, location: str, fmt: str = "parquet",
                 options: dict | None = None) -> Catalog:
    """Open the catalog tables stored under ``location``."""
    return Catalog(spark, location, fmt, options)


def write_snapshot(catalog: Catalog, out_dir: str, tables=None) -> str:
    """Write the catalog tables as Parquet to a new folder under ``out_dir`` and publish them together.

    Returns the new folder.  :func:`published_catalog` opens the latest one, so
    a reader never meets tables of two snapshots, and a run that stops half-way
    changes nothing for readers.
    """
    root, name = out_dir.rstrip("/"), new_name()
    for table in tables or CATALOG_SCHEMAS:
        catalog.table(table).write.parquet(f"{root}/{name}/{table}.parquet")
    publish(catalog.spark, root, name)
    return f"{root}/{name}"


def published_catalog(spark: SparkSession, snapshots: str, number: int | None = None) -> Catalog:
    """The catalog of the latest snapshot published under ``snapshots``, or of snapshot ``number``."""
    return load_catalog(spark, published_folder(spark, snapshots.rstrip("/"), number))
