"""Reference SQL for the manifest, transfer-plan and storage queries, written
independently of the DataFrame code for DuckDB over the tables registered as
views under their names.  Tests run both and compare."""

from seqlab.operators.report_sql import FACT_CTES

_PIECES = """
recs AS (SELECT manifest, record_no, target_info AS sample_id, data_cell
         FROM manifest_record WHERE record_no > 0),
pieces AS (
  SELECT manifest, record_no, sample_id,
         unnest(string_split(data_cell, chr(10))) AS raw,
         generate_subscripts(string_split(data_cell, chr(10)), 1) AS position
  FROM recs WHERE data_cell IS NOT NULL AND data_cell <> ''
),
lines AS (
  SELECT manifest, record_no, sample_id, CAST(position AS INTEGER) AS position,
         CASE WHEN ends_with(raw, chr(13)) THEN left(raw, length(raw) - 1) ELSE raw END AS loc
  FROM pieces
),
good AS (
  SELECT manifest, record_no AS src, sample_id, position, string_split(loc, ':')[2] AS path
  FROM lines WHERE contains(loc, ':') AND sample_id IS NOT NULL
)
"""


def _plan(suffix: str) -> str:
    return "WITH " + _PIECES + f""",
steps AS (
  SELECT manifest, record_no, 0 AS k, NULL::INTEGER AS src, NULL::INTEGER AS position,
         'directory' AS kind, sample_id, NULL::VARCHAR AS source, './' || sample_id AS target
  FROM recs WHERE sample_id IS NOT NULL
  UNION ALL
  SELECT a.manifest, a.record_no, 1, g.src, g.position, 'copy', a.sample_id,
         'deliver@xfer.example:' || g.path || '/' || a.sample_id || '*{suffix}', './' || a.sample_id
  FROM recs a JOIN good g ON g.manifest = a.manifest AND g.sample_id = a.sample_id
  WHERE a.sample_id IS NOT NULL
)
SELECT manifest,
       row_number() OVER (PARTITION BY manifest
                          ORDER BY record_no, k, src NULLS FIRST, position NULLS FIRST) AS line_no,
       kind, sample_id, source, target
FROM steps
"""


TRANSFER_PLAN_SQL = _plan(".gz")

TRANSFER_PLAN_ANY_SUFFIX_SQL = _plan("")

MANIFEST_RECORDS_SQL = """
SELECT manifest, record_no, target_info AS sample_id, data_cell AS locations
FROM manifest_record WHERE record_no > 0
"""

LOCATIONS_BY_SAMPLE_SQL = """
SELECT a.manifest, a.record_no, a.target_info AS sample_id, b.record_no AS source_record_no,
       b.data_cell AS locations
FROM manifest_record a JOIN manifest_record b
  ON a.manifest = b.manifest AND a.target_info = b.target_info
WHERE a.record_no > 0 AND b.record_no > 0
"""

MANIFEST_LOCATIONS_SQL = "WITH " + _PIECES + """
SELECT manifest, record_no, 1 AS position, sample_id, NULL::VARCHAR AS location,
       NULL::VARCHAR AS path, 'empty cell' AS status
FROM recs WHERE data_cell IS NULL OR data_cell = ''
UNION ALL
SELECT manifest, record_no, position, sample_id, loc AS location,
       CASE WHEN contains(loc, ':') THEN string_split(loc, ':')[2] END AS path,
       CASE WHEN NOT contains(loc, ':') THEN 'no colon'
            WHEN length(loc) - length(replace(loc, ':', '')) >= 2 THEN 'extra colon'
            ELSE 'ok' END AS status
FROM lines
"""

MANIFEST_REJECTS_SQL = "WITH " + _PIECES + """
SELECT manifest, record_no, NULL::INTEGER AS position, 'sub-header' AS reason, target_info AS value
FROM manifest_record WHERE record_no = 0
UNION ALL
SELECT manifest, record_no, NULL, 'no id', sample_id FROM recs WHERE sample_id IS NULL
UNION ALL
SELECT manifest, record_no, NULL, 'empty cell', sample_id FROM recs
WHERE sample_id IS NOT NULL AND (data_cell IS NULL OR data_cell = '')
UNION ALL
SELECT manifest, record_no, position, CASE WHEN loc = '' THEN 'empty line' ELSE 'no colon' END, loc
FROM lines WHERE sample_id IS NOT NULL AND NOT contains(loc, ':')
"""

MANIFEST_DUPLICATE_SAMPLES_SQL = """
WITH r AS (SELECT manifest, record_no, target_info FROM manifest_record
           WHERE record_no > 0 AND target_info IS NOT NULL),
ids AS (SELECT manifest, target_info, count(*) AS records, list_sort(list(record_no)) AS record_nos
        FROM r GROUP BY ALL),
texts AS (SELECT DISTINCT manifest, target_info FROM r)
SELECT i.manifest, i.target_info AS sample_id, i.records, i.record_nos,
       (SELECT count(*) FROM texts t WHERE t.manifest = i.manifest
          AND trim(t.target_info) = trim(i.target_info) AND t.target_info <> i.target_info)
         AS trimmed_variants
FROM ids i WHERE i.records >= 2
"""

_SELECTION = "WITH " + _PIECES + """,
steps AS (SELECT DISTINCT manifest, sample_id, path FROM good),
files AS (SELECT DISTINCT directory, name, size FROM rawdata_file),
matched AS (
  SELECT DISTINCT s.manifest, s.sample_id, f.directory, f.name, f.size
  FROM steps s JOIN files f ON f.directory = s.path
  WHERE starts_with(f.name, s.sample_id) AND ends_with(f.name, '.gz')
),
selection AS (
  SELECT manifest, sample_id, directory, name, './' || sample_id || '/' || name AS target_file, size
  FROM matched
),
flagged AS (
  SELECT s.*, (SELECT count(DISTINCT t.directory) FROM selection t
               WHERE t.manifest = s.manifest AND t.target_file = s.target_file) > 1 AS collides
  FROM selection s
)
"""

TRANSFER_FILE_SELECTION_SQL = _SELECTION + "SELECT * FROM flagged"

MISSING_RAWDATA_FILES_SQL = _SELECTION + """
SELECT s.manifest, s.sample_id, s.path,
       EXISTS (SELECT 1 FROM files f WHERE f.directory = s.path) AS directory_known
FROM steps s
WHERE NOT EXISTS (SELECT 1 FROM matched m WHERE m.manifest = s.manifest
                  AND m.sample_id = s.sample_id AND m.directory = s.path)
"""

TRANSFER_VOLUME_PER_MANIFEST_SQL = _SELECTION + """
SELECT r.manifest, count(DISTINCT r.sample_id) AS samples,
       coalesce((SELECT count(*) FROM flagged f WHERE f.manifest = r.manifest), 0) AS files,
       coalesce((SELECT sum(size) FROM flagged f WHERE f.manifest = r.manifest), 0)::BIGINT AS bytes,
       coalesce((SELECT count(*) FROM flagged f WHERE f.manifest = r.manifest AND f.collides), 0)
         AS colliding_files
FROM recs r GROUP BY r.manifest
"""

STORAGE_USAGE_BY_VOLUME_SQL = """
WITH files AS (SELECT DISTINCT directory, name, size FROM rawdata_file),
v AS (SELECT *, CASE WHEN starts_with(directory, '/') THEN string_split(directory, '/')[2]
                     ELSE directory END AS volume FROM files)
SELECT volume, count(DISTINCT directory) AS directories, count(*) AS files,
       sum(size)::BIGINT AS bytes, count(*) FILTER (WHERE size = 0) AS empty_files
FROM v GROUP BY volume
"""

TOP_STORAGE_DIRECTORIES_SQL = """
WITH files AS (SELECT DISTINCT directory, name, size FROM rawdata_file),
d AS (SELECT directory, count(*) AS files, sum(size)::BIGINT AS bytes FROM files GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY bytes DESC, directory ASC) AS INTEGER) AS rank,
             directory, files, bytes FROM d)
SELECT * FROM r WHERE rank <= 20
"""

STORAGE_BY_SERVICE_SQL = "WITH " + FACT_CTES + """,
listed_runs AS (
  SELECT DISTINCT a.idx AS analysis_idx, a.fk_library_idx AS library_idx, r.idx AS run_idx
  FROM (SELECT idx, fk_library_idx, unnest(run_idxs) AS run_idx FROM analysis) a
  JOIN run r ON r.idx = a.run_idx JOIN library l ON l.idx = a.fk_library_idx
),
owners AS (
  SELECT DISTINCT g.fk_service_idx AS service_idx, rtrim(rd.rawdata_path.path, ' ') AS directory,
         trim(s.delivery_name, ' ') || '_' AS beginning
  FROM (SELECT fk_service_idx, unnest(analysis_idxs) AS analysis_idx FROM analysis_group) g
  JOIN listed_runs lr USING (analysis_idx) JOIN rawdata rd ON rd.fk_run_idx = lr.run_idx
  JOIN pairs p ON p.library_idx = lr.library_idx JOIN sample s ON s.idx = p.sample_idx
  WHERE trim(s.delivery_name, ' ') <> ''
),
files AS (SELECT DISTINCT directory, name, size FROM rawdata_file),
owned AS (
  SELECT DISTINCT f.*, o.service_idx FROM files f JOIN owners o USING (directory) WHERE starts_with(f.name, o.beginning)
),
every_file AS (
  SELECT * FROM owned
  UNION ALL
  SELECT f.*, NULL FROM files f WHERE NOT EXISTS (SELECT 1 FROM owned o WHERE o.directory = f.directory AND o.name = f.name)
),
counted AS (SELECT *, count(*) OVER (PARTITION BY directory, name, size) AS owners FROM every_file)
SELECT service_idx, count(*) AS files, CAST(sum(size) AS BIGINT) AS bytes,
       CAST(coalesce(sum(size) FILTER (owners > 1), 0) AS BIGINT) AS shared_bytes
FROM counted GROUP BY service_idx
"""

MANIFEST_CATALOG_CHECK_SQL = "WITH " + FACT_CTES + """,
records AS (SELECT manifest, target_info AS sample_id, data_cell FROM manifest_record WHERE record_no > 0 AND target_info IS NOT NULL),
lines AS (SELECT manifest, sample_id, unnest(string_split(data_cell, chr(10))) AS line FROM records),
listed AS (SELECT DISTINCT manifest, sample_id, string_split(regexp_replace(line, '\\r$', ''), ':')[2] AS path
           FROM lines WHERE contains(line, ':')),
sample_libraries AS (SELECT DISTINCT s.delivery_name AS sample_id, p.library_idx FROM sample s JOIN pairs p ON p.sample_idx = s.idx),
deliverable AS (SELECT DISTINCT sample_id, path FROM sample_libraries JOIN ef USING (library_idx) WHERE path IS NOT NULL),
linked AS (
  SELECT DISTINCT sample_id, rd.rawdata_path.path AS path FROM sample_libraries sl
  JOIN (SELECT fk_library_idx, unnest(run_idxs) AS run_idx FROM analysis) a ON a.fk_library_idx = sl.library_idx
  JOIN run r ON r.idx = a.run_idx JOIN rawdata rd ON rd.fk_run_idx = r.idx
)
SELECT manifest, sample_id, path,
       CASE WHEN sample_id NOT IN (SELECT delivery_name FROM sample WHERE delivery_name IS NOT NULL) THEN 'unknown sample'
            WHEN (sample_id, path) IN (SELECT (sample_id, path) FROM deliverable) THEN 'ok'
            WHEN (sample_id, path) IN (SELECT (sample_id, path) FROM linked) THEN 'not deliverable'
            ELSE 'unrelated' END AS status
FROM listed
UNION ALL
SELECT r.manifest, r.sample_id, d.path, 'not listed'
FROM (SELECT DISTINCT manifest, sample_id FROM records) r JOIN deliverable d USING (sample_id)
WHERE NOT EXISTS (SELECT 1 FROM listed l WHERE l.manifest = r.manifest AND l.sample_id = r.sample_id AND l.path = d.path)
"""

GROUP_DELIVERY_MANIFESTS_SQL = "WITH " + FACT_CTES + """,
requested AS (
  SELECT DISTINCT g.idx AS analysis_group_idx, d.fk_library_idx AS library_idx
  FROM analysis_group g JOIN auto_delivery_group_detail d USING (fk_auto_delivery_group_idx)
),
delivered AS (
  SELECT DISTINCT e.analysis_group_idx, s.delivery_name AS target_info, s.idx AS sample_idx,
         e.server_ip, e.rawdata_path_idx, e.server_ip || ':' || e.path AS location
  FROM requested r JOIN ef e USING (analysis_group_idx, library_idx)
  JOIN pairs p USING (library_idx) JOIN sample s ON s.idx = p.sample_idx WHERE trim(s.delivery_name, ' ') <> ''
),
firsts AS (
  SELECT analysis_group_idx, target_info, location, min({'a': server_ip, 'b': rawdata_path_idx}) AS k
  FROM delivered WHERE location IS NOT NULL GROUP BY ALL
),
cells AS (
  SELECT analysis_group_idx, target_info, string_agg(location, chr(10) ORDER BY k.a, k.b, location) AS data_cell
  FROM firsts GROUP BY ALL
)
SELECT analysis_group_idx,
       CAST(row_number() OVER (PARTITION BY analysis_group_idx ORDER BY target_info) AS INTEGER) AS record_no,
       target_info, data_cell, count(DISTINCT sample_idx) AS samples
FROM cells JOIN delivered USING (analysis_group_idx, target_info) GROUP BY analysis_group_idx, target_info, data_cell
"""

SAMPLE_DATA_TRACE_SQL = _SELECTION + "," + FACT_CTES + """,
linked AS (
  SELECT DISTINCT a.library_idx, rtrim(rd.rawdata_path.path, ' ') AS directory
  FROM (SELECT fk_library_idx AS library_idx, unnest(run_idxs) AS run_idx FROM analysis) a
  JOIN run r ON r.idx = a.run_idx JOIN library l ON l.idx = a.library_idx JOIN rawdata rd ON rd.fk_run_idx = r.idx
),
library_files AS (
  SELECT DISTINCT lk.library_idx, f.directory, f.name, f.size
  FROM linked lk JOIN pairs p USING (library_idx) JOIN sample s ON s.idx = p.sample_idx
  JOIN files f ON f.directory = lk.directory AND starts_with(f.name, trim(s.delivery_name, ' ') || '_')
  WHERE trim(s.delivery_name, ' ') <> ''
),
held AS (SELECT DISTINCT p.sample_idx, f.directory, f.name, f.size FROM library_files f JOIN pairs p USING (library_idx))
SELECT h.sample_idx, h.directory, h.name, s.delivery_name, h.size,
       EXISTS (SELECT 1 FROM held o WHERE o.directory = h.directory AND o.name = h.name AND o.sample_idx <> h.sample_idx) AS shared,
       list_sort(list_distinct(coalesce((SELECT list(m.manifest) FROM matched m WHERE m.directory = h.directory AND m.name = h.name), []))) AS manifests
FROM held h JOIN sample s ON s.idx = h.sample_idx
"""

MISDIRECTED_TRANSFER_FILES_SQL = _SELECTION + "," + FACT_CTES + """,
sent AS (SELECT DISTINCT manifest, sample_id, directory, name FROM matched),
names AS (SELECT idx AS sample_idx, trim(delivery_name, ' ') AS sample_name FROM sample WHERE trim(delivery_name, ' ') <> ''),
texts AS (
  SELECT s.*, n.sample_name AS text FROM sent s JOIN names n ON starts_with(s.name, n.sample_name || '_')
  UNION ALL
  SELECT s.*, s.sample_id FROM sent s WHERE s.sample_id <> '' AND starts_with(s.name, s.sample_id || '_')
),
owned AS (
  SELECT s.*, t.owner FROM sent s
  LEFT JOIN (SELECT manifest, sample_id, directory, name, max_by(text, length(text)) AS owner FROM texts GROUP BY ALL) t
  USING (manifest, sample_id, directory, name)
),
analysed AS (
  SELECT sv.fk_project_idx AS project_idx, a.* FROM (SELECT fk_service_idx, unnest(analysis_idxs) AS analysis_idx FROM analysis_group) g
  JOIN service sv ON sv.idx = g.fk_service_idx JOIN analysis a ON a.idx = g.analysis_idx
),
projects AS (
  SELECT n.sample_name, a.project_idx FROM analysed a JOIN names n ON n.sample_idx = a.fk_sample_idx WHERE a.is_pure = 1
  UNION
  SELECT n.sample_name, a.project_idx FROM analysed a JOIN pairs p ON p.library_idx = a.fk_library_idx
  JOIN names n ON n.sample_idx = p.sample_idx WHERE a.is_pure = 0
)
SELECT o.*, CASE WHEN owner IS NOT NULL THEN NOT EXISTS (
         SELECT 1 FROM projects a JOIN projects b USING (project_idx) WHERE a.sample_name = o.owner AND b.sample_name = o.sample_id) END AS other_project
FROM owned o WHERE owner IS NULL OR owner <> sample_id
"""
