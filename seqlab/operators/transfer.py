"""Raw-data transfer plans from delivery manifests.

A manifest lists sample ids with a multi-line cell of ``host:path`` storage
locations.  The plan makes, per record and in record order, a directory step
for the sample and one copy step per location of **every** record of the
same manifest carrying the same id, so an id on k records repeats its steps k
times.  Records are matched by an equi-join on (manifest, sample id) instead
of a scan of the manifest per record.

Copy steps are resolved against a storage listing by an equi-join on
(directory, name prefix): each listed name is cut to the id lengths that
occur for its directory, so a shared folder holding a large share of all
files is spread over many join keys instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqlab.functions.text import location_path, shell_word, strip_carriage_return
from seqlab.operators.ordering import number_rows

STEP_COLUMNS = ["manifest", "line_no", "kind", "sample_id", "source", "target"]
#: Parts into which the files of a folder are dealt by name, so that a folder holding most files is many join keys.
#: Each folder's id lengths are repeated for every part, so there are few.
FOLDER_PARTS = 8
RSYNC = "rsync -PLrvh --progress --partial"


def manifest_records(records: DataFrame) -> DataFrame:
    """Data records of every manifest: record 0 (a sub-header) is dropped
    whatever it holds; ids and cells stay text exactly as stored."""
    return records.filter(F.col("record_no") > 0).select(
        "manifest", "record_no", F.col("target_info").alias("sample_id"),
        F.col("data_cell").alias("locations"))


def explode_locations(df: DataFrame, cell: str) -> DataFrame:
    """One row per newline-separated piece of a multi-line location ``cell``
    (``position`` from 1, ``location`` with one trailing carriage return
    removed), in order."""
    return df.select("*", F.posexplode(F.split(F.col(cell), "\n")).alias("_pos", "_raw")) \
        .withColumn("position", (F.col("_pos") + 1).cast("int")) \
        .withColumn("location", strip_carriage_return(F.col("_raw"))) \
        .drop("_pos", "_raw")


def manifest_locations(records: DataFrame) -> DataFrame:
    """Every location line of every data record with its storage path and a
    status: ``ok``, ``extra colon`` (text after a second colon is dropped),
    ``no colon`` or ``empty cell``."""
    recs = manifest_records(records)
    empty = F.col("locations").isNull() | (F.col("locations") == "")
    blank = recs.filter(empty).select(
        "manifest", "record_no", F.lit(1).alias("position"), "sample_id",
        F.lit(None).cast("string").alias("location"), F.lit(None).cast("string").alias("path"),
        F.lit("empty cell").alias("status"))
    lines = explode_locations(recs.filter(~empty), "locations")
    has_colon = F.instr(F.col("location"), ":") > 0
    extra = F.size(F.split(F.col("location"), ":")) > 2
    status = F.when(~has_colon, F.lit("no colon")).when(extra, F.lit("extra colon")) \
        .otherwise(F.lit("ok"))
    parsed = lines.select("manifest", "record_no", "position", "sample_id", "location",
                          location_path(F.col("location")).alias("path"), status.alias("status"))
    return blank.unionByName(parsed)


def manifest_rejects(records: DataFrame) -> DataFrame:
    """Every record or location line a plan cannot use, with the reason:
    ``sub-header``, ``no id``, ``empty cell``, ``empty line`` or ``no colon``."""
    header = records.filter(F.col("record_no") == 0).select(
        "manifest", "record_no", F.lit(None).cast("int").alias("position"),
        F.lit("sub-header").alias("reason"), F.col("target_info").alias("value"))
    recs = records.filter(F.col("record_no") > 0)
    no_id = recs.filter(F.col("target_info").isNull()).select(
        "manifest", "record_no", F.lit(None).cast("int").alias("position"),
        F.lit("no id").alias("reason"), F.col("target_info").alias("value"))
    with_id = recs.filter(F.col("target_info").isNotNull())
    empty = F.col("data_cell").isNull() | (F.col("data_cell") == "")
    empty_cell = with_id.filter(empty).select(
        "manifest", "record_no", F.lit(None).cast("int").alias("position"),
        F.lit("empty cell").alias("reason"), F.col("target_info").alias("value"))
    pieces = explode_locations(with_id.filter(~empty), "data_cell")
    bad = pieces.filter(F.instr(F.col("location"), ":") == 0).select(
        "manifest", "record_no", "position",
        F.when(F.col("location") == "", F.lit("empty line")).otherwise(F.lit("no colon"))
        .alias("reason"),
        F.col("location").alias("value"))
    return header.unionByName(no_id).unionByName(empty_cell).unionByName(bad)


def locations_by_sample(records: DataFrame) -> DataFrame:
    """For each data record with an id, the location cells of every record of
    the same manifest with exactly the same id (itself included)."""
    recs = manifest_records(records).filter(F.col("sample_id").isNotNull())
    a = recs.select("manifest", "record_no", "sample_id")
    b = recs.select("manifest", "sample_id", F.col("record_no").alias("source_record_no"),
                    "locations")
    return a.join(b, ["manifest", "sample_id"]).select(
        "manifest", "record_no", "sample_id", "source_record_no", "locations")


def copy_lines(records: DataFrame) -> DataFrame:
    """Usable location lines of data records with an id: (manifest,
    source_record_no, position, sample_id, path)."""
    recs = manifest_records(records).filter(F.col("sample_id").isNotNull())
    lines = explode_locations(recs, "locations").filter(F.instr(F.col("location"), ":") > 0)
    return lines.select("manifest", F.col("record_no").alias("source_record_no"), "position",
                        "sample_id", location_path(F.col("location")).alias("path"))


def transfer_steps(records: DataFrame, user: str, host: str, suffix: str = ".gz",
                   distinct_ids: bool = False) -> DataFrame:
    """Unnumbered plan steps with their order keys and shell command.

    The command quotes a value only when it holds shell-unsafe characters and
    keeps the ``*`` of a copy source outside the quotes so the shell expands
    it: ``mkdir <id>`` or ``rsync -PLrvh --progress --partial <source> ./<id>``.
    By default an id on k records repeats its steps k times; ``distinct_ids``
    plans each id once.
    """
    recs = manifest_records(records).filter(F.col("sample_id").isNotNull())
    if distinct_ids:
        # Each id once, at its first record; its copies still come from all
        # of its records.
        recs = recs.groupBy("manifest", "sample_id").agg(F.min("record_no").alias("record_no"))
    target = F.concat(F.lit("./"), F.col("sample_id"))
    dirs = recs.select(
        "manifest", "record_no", F.lit(0).alias("step_kind"),
        F.lit(None).cast("int").alias("source_record_no"), F.lit(None).cast("int").alias("position"),
        F.lit("directory").alias("kind"), "sample_id",
        F.lit(None).cast("string").alias("source"), target.alias("target"),
        F.concat(F.lit("mkdir "), shell_word(F.col("sample_id"))).alias("command"))
    lines = copy_lines(records)
    stem = F.concat(F.lit(f"{user}@{host}:"), F.col("path"), F.lit("/"), F.col("sample_id"))
    glob = "*" + suffix
    copies = recs.select("manifest", "record_no", "sample_id").join(
        lines, ["manifest", "sample_id"]).select(
        "manifest", "record_no", F.lit(1).alias("step_kind"), "source_record_no", "position",
        F.lit("copy").alias("kind"), "sample_id",
        F.concat(stem, F.lit(glob)).alias("source"),
        target.alias("target"),
        F.concat(F.lit(RSYNC + " "), shell_word(stem), F.lit("*"), shell_word(F.lit(suffix))
                 if suffix else F.lit(""), F.lit(" "), shell_word(target)).alias("command"))
    return dirs.unionByName(copies)


def transfer_plan(records: DataFrame, user: str, host: str, suffix: str = ".gz",
                  with_commands: bool = False, distinct_ids: bool = False) -> DataFrame:
    """The ordered plan of every manifest: ``line_no`` counts a manifest's
    steps from 1 in record order, each record's directory step first and then
    the copies of all records with its id, by source record and line."""
    steps = transfer_steps(records, user, host, suffix, distinct_ids)
    numbered = number_rows(steps, ["manifest"],
                           ["record_no", "step_kind", "source_record_no", "position"],
                           out="line_no")
    return numbered.select(*STEP_COLUMNS, *(["command"] if with_commands else []))


def copy_steps(records: DataFrame) -> DataFrame:
    """Distinct (manifest, sample_id, path) fetched by the plan."""
    return copy_lines(records).select("manifest", "sample_id", "path").distinct()


def match_files(steps: DataFrame, files: DataFrame, suffix: str = ".gz") -> DataFrame:
    """Files a copy step fetches: same directory as the step's path, name
    starting with the sample id and ending with ``suffix`` (case matters).

    The prefix test becomes an equi-join: every file is cut to each id length
    that occurs among the steps of its directory.  Those lengths are few; they
    are repeated for each part of the folder's files.

    Both are merge joins.  Spark judges the steps by the size of the compressed
    manifests, of which they are many times larger, and would otherwise collect
    them all to broadcast them.
    """
    id_lengths = steps.groupBy(F.col("path").alias("directory")).agg(
        F.collect_set(F.length("sample_id")).alias("lengths")) \
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(FOLDER_PARTS - 1))))
    candidates = files.filter(F.col("name").endswith(suffix)) \
        .withColumn("part", F.pmod(F.hash("name"), F.lit(FOLDER_PARTS))) \
        .join(id_lengths.hint("merge"), ["directory", "part"]) \
        .select("directory", "name", "size", F.explode("lengths").alias("len")) \
        .filter(F.length("name") >= F.col("len")) \
        .withColumn("prefix", F.col("name").substr(F.lit(1), F.col("len")))
    return candidates.alias("f").join(
        steps.alias("s").hint("merge"),
        (F.col("f.directory") == F.col("s.path")) & (F.col("f.prefix") == F.col("s.sample_id")),
    ).select(F.col("s.manifest").alias("manifest"), F.col("s.sample_id").alias("sample_id"),
             F.col("f.directory").alias("directory"), F.col("f.name").alias("name"),
             F.col("f.size").alias("size"))


def transfer_file_selection(records: DataFrame, listing: DataFrame,
                            suffix: str = ".gz") -> DataFrame:
    """Stored files each manifest's copy steps fetch, with their target name
    and whether another directory delivers the same target in that manifest."""
    files = listing.select("directory", "name", "size")
    return name_targets(match_files(copy_steps(records), files, suffix))


def name_targets(matched: DataFrame) -> DataFrame:
    """The file selection made of matched files, which may repeat."""
    # Repeated listing rows are copies, so de-duplicating the (far fewer)
    # matches replaces a shuffle of the whole listing.
    with_target = matched.distinct().withColumn(
        "target_file", F.concat(F.lit("./"), F.col("sample_id"), F.lit("/"), F.col("name")))
    w = Window.partitionBy("manifest", "target_file")
    return with_target.withColumn(
        "collides", F.size(F.collect_set("directory").over(w)) > 1
    ).select("manifest", "sample_id", "directory", "name", "target_file", "size", "collides")


def missing_rawdata_files(records: DataFrame, listing: DataFrame,
                          suffix: str = ".gz") -> DataFrame:
    """Copy steps matching no stored file; ``directory_known`` tells whether
    the folder is listed at all."""
    steps = copy_steps(records)
    files = listing.select("directory", "name", "size")
    matched = match_files(steps, files, suffix).select(
        "manifest", "sample_id", F.col("directory").alias("path")).distinct()
    known = files.select(F.col("directory").alias("path")).distinct() \
        .withColumn("directory_known", F.lit(True))
    return steps.join(matched, ["manifest", "sample_id", "path"], "left_anti") \
        .join(known, "path", "left") \
        .select("manifest", "sample_id", "path",
                F.coalesce(F.col("directory_known"), F.lit(False)).alias("directory_known"))


def manifest_duplicate_samples(records: DataFrame) -> DataFrame:
    """Ids on two or more data records of one manifest, with their record
    numbers and how many other id texts equal them after trimming blanks."""
    recs = manifest_records(records).filter(F.col("sample_id").isNotNull())
    per_id = recs.groupBy("manifest", "sample_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.array_sort(F.collect_list("record_no")).alias("record_nos"))
    variants = per_id.groupBy("manifest", F.trim("sample_id").alias("trimmed")).agg(
        F.count(F.lit(1)).alias("texts"))
    return per_id.filter(F.col("records") >= 2) \
        .withColumn("trimmed", F.trim("sample_id")) \
        .join(variants, ["manifest", "trimmed"]) \
        .select("manifest", "sample_id", F.col("records").cast("bigint").alias("records"),
                "record_nos", (F.col("texts") - 1).cast("bigint").alias("trimmed_variants"))


def transfer_volume_per_manifest(records: DataFrame, listing: DataFrame,
                                 suffix: str = ".gz") -> DataFrame:
    """Per manifest with data records: distinct samples, files and bytes to
    move, and files colliding on a target name."""
    recs = manifest_records(records)
    samples = recs.groupBy("manifest").agg(
        F.count_distinct("sample_id").alias("samples"))
    sel = transfer_file_selection(records, listing, suffix).groupBy("manifest").agg(
        F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"),
        F.count(F.when(F.col("collides"), 1)).alias("colliding_files"))
    return samples.join(sel, "manifest", "left").select(
        "manifest", F.col("samples").cast("bigint").alias("samples"),
        F.coalesce(F.col("files"), F.lit(0)).cast("bigint").alias("files"),
        F.coalesce(F.col("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
        F.coalesce(F.col("colliding_files"), F.lit(0)).cast("bigint").alias("colliding_files"))
