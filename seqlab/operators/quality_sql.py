"""Reference SQL for the sequencing, catalog-health and QC-analytics
queries, written independently of the DataFrame code for DuckDB over the
tables registered as views under their names.  Tests run both and compare.
"""

from seqlab.operators.report_sql import FACT_CTES

_FIRST_COLUMNS = [
    ("analysis_group", "idx"), ("analysis", "idx"), ("library", "idx"), ("sample", "idx"),
    ("run", "idx"), ("seq", "idx"), ("rawdata", "fk_run_idx"), ("service", "idx"),
    ("person_project", "fk_project_idx"),
    ("auto_delivery_group_detail", "fk_auto_delivery_group_idx"),
    ("manifest_record", "manifest"), ("rawdata_file", "directory"),
]

CATALOG_SNAPSHOT_LOAD_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count,
  (count(*) FILTER (WHERE {k} IS NULL))::BIGINT AS null_key_rows,
  (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM {t} WHERE {k} IS NOT NULL
                                    GROUP BY {k} HAVING count(*) > 1))::BIGINT AS duplicate_key_rows,
  (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})))::BIGINT AS repeated_rows
FROM {t}""" for t, k in _FIRST_COLUMNS)

_REFS = [
    ("analysis_group.analysis_idxs", "analysis", "SELECT unnest(analysis_idxs) AS v FROM analysis_group"),
    ("analysis_group.fk_service_idx", "service", "SELECT fk_service_idx AS v FROM analysis_group"),
    ("analysis.fk_library_idx", "library", "SELECT fk_library_idx AS v FROM analysis"),
    ("analysis.fk_sample_idx", "sample", "SELECT fk_sample_idx AS v FROM analysis"),
    ("analysis.run_idxs", "run", "SELECT unnest(run_idxs) AS v FROM analysis"),
    ("library.fk_sample_idx", "sample", "SELECT fk_sample_idx AS v FROM library"),
    ("rawdata.fk_run_idx", "run", "SELECT fk_run_idx AS v FROM rawdata"),
    ("rawdata.fk_seq_idx", "seq", "SELECT fk_seq_idx AS v FROM rawdata"),
    ("auto_delivery_group_detail.fk_library_idx", "library",
     "SELECT fk_library_idx AS v FROM auto_delivery_group_detail"),
]

DANGLING_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{ref}' AS reference, '{target}.idx' AS target, count(v)::BIGINT AS missing,
  count(DISTINCT v)::BIGINT AS distinct_missing
FROM ({values}) x WHERE v IS NOT NULL AND v NOT IN (SELECT idx FROM {target} WHERE idx IS NOT NULL)"""
    for ref, target, values in _REFS)

_PAIRS = """
pairs AS (
  SELECT DISTINCT fk_run_idx AS run_idx, fk_seq_idx AS seq_idx FROM rawdata
  WHERE rawdata_group.is_final = 1 AND fk_run_idx IN (SELECT idx FROM run WHERE is_use = 1)
    AND fk_seq_idx IN (SELECT idx FROM seq)
),
cells AS (
  SELECT DISTINCT run_idx, lane, rg FROM (
    SELECT idx AS run_idx, lane, unnest(list_transform(run_groups, lambda e: e.idx)) AS rg FROM run)
),
pj AS (
  SELECT c.rg, c.run_idx, c.lane, s.totalbases, s.totalreads, s.q30_more_bases_R1, s.q30_more_bases_R2
  FROM pairs p JOIN cells c ON c.run_idx = p.run_idx JOIN seq s ON s.idx = p.seq_idx
)
"""

FLOW_CELL_QC_SQL = "WITH " + _PAIRS + """,
attrs AS (
  SELECT e.idx AS rg, min(e.flow_cell_id) AS flow_cell_id, min(e.read) AS read, min(e.status) AS status
  FROM (SELECT unnest(run_groups) AS e FROM run) GROUP BY 1
),
agg AS (
  SELECT rg, count(DISTINCT run_idx) AS runs, count(DISTINCT lane) AS lanes,
         sum(totalbases) AS tb, sum(totalreads) AS tr,
         sum(q30_more_bases_R1) AS a, sum(q30_more_bases_R2) AS b
  FROM pj GROUP BY rg
)
SELECT agg.rg AS run_group_idx, attrs.flow_cell_id, attrs.read, attrs.status,
       runs::BIGINT AS runs, lanes::BIGINT AS lanes, tb::BIGINT AS totalbases, tr::BIGINT AS totalreads,
       CASE WHEN tb IS NULL OR tb = 0 OR a IS NULL OR b IS NULL THEN NULL
            ELSE CAST(CAST(((a + b) * 1000) // tb AS DECIMAL(30,0)) * 0.1 AS DECIMAL(20,1)) END AS q30_rate
FROM agg LEFT JOIN attrs ON attrs.rg = agg.rg
"""

LANE_YIELD_SQL = "WITH " + _PAIRS + """,
agg AS (
  SELECT rg, lane, count(DISTINCT run_idx) AS runs, sum(totalbases) AS tb, sum(totalreads) AS tr
  FROM pj GROUP BY rg, lane
)
SELECT rg AS run_group_idx, lane, runs::BIGINT AS runs, tb::BIGINT AS totalbases,
       tr::BIGINT AS totalreads,
       CASE WHEN sum(tb) OVER (PARTITION BY rg) = 0 THEN NULL
            ELSE CAST(tb AS DOUBLE) / CAST(sum(tb) OVER (PARTITION BY rg) AS DOUBLE) END AS share
FROM agg
"""

INDEX_COLLISIONS_SQL = """
WITH r AS (
  SELECT DISTINCT run_idx, lane, i7, i5, rg FROM (
    SELECT idx AS run_idx, lane, upper(trim(used_i7_sequence)) AS i7, upper(trim(used_i5_sequence)) AS i5,
           unnest(list_transform(run_groups, lambda e: e.idx)) AS rg
    FROM run WHERE is_use = 1 AND lane IS NOT NULL AND used_i7_sequence IS NOT NULL)
)
SELECT rg AS run_group_idx, lane, i7, i5, count(DISTINCT run_idx)::BIGINT AS runs,
       list_sort(list(DISTINCT run_idx)) AS run_idxs
FROM r GROUP BY rg, lane, i7, i5 HAVING count(DISTINCT run_idx) >= 2
"""

BARCODE_MISMATCHES_SQL = """
WITH m AS (
  SELECT idx AS run_idx, used_i7_sequence, library_index.i7_sequence AS expected_i7_sequence,
         used_i5_sequence, library_index.i5_sequence AS expected_i5_sequence,
         coalesce(upper(trim(used_i7_sequence)) = upper(trim(library_index.i7_sequence)), false) AS i7_match,
         coalesce(upper(trim(used_i5_sequence)) = upper(trim(library_index.i5_sequence)), false)
           OR (used_i5_sequence IS NULL AND library_index.i5_sequence IS NULL) AS i5_match
  FROM run WHERE library_index IS NOT NULL
)
SELECT * FROM m WHERE NOT i7_match OR NOT i5_match
"""

MISSING_FINAL_RAWDATA_SQL = """
WITH runs AS (
  SELECT idx FROM run WHERE is_use = 1
    AND idx IN (SELECT unnest(run_idxs) FROM analysis)
),
rd AS (
  SELECT fk_run_idx, count(*) AS n, count(*) FILTER (WHERE rawdata_group.is_final = 1) AS f
  FROM rawdata GROUP BY 1
)
SELECT r.idx AS run_idx, coalesce(rd.n, 0)::BIGINT AS rawdata_rows,
       CASE WHEN coalesce(rd.n, 0) = 0 THEN 'no rawdata' ELSE 'not final' END AS reason
FROM runs r LEFT JOIN rd ON rd.fk_run_idx = r.idx
WHERE coalesce(rd.f, 0) = 0
"""

SUPERSEDED_RAWDATA_SQL = """
WITH per AS (
  SELECT fk_run_idx AS run_idx, fk_seq_idx AS seq_idx,
         bool_or(rawdata_group.is_final = 1) AS fin,
         bool_and(coalesce(rawdata_group.is_final = 0, false)) AS sup
  FROM rawdata GROUP BY 1, 2
),
runs AS (
  SELECT run_idx, count(*) FILTER (WHERE fin) AS final_seqs,
         count(*) FILTER (WHERE sup) AS superseded_seqs,
         sum(CASE WHEN sup THEN s.totalbases END) AS superseded_bases
  FROM per LEFT JOIN seq s ON s.idx = per.seq_idx GROUP BY run_idx
)
SELECT run_idx, final_seqs::BIGINT AS final_seqs, superseded_seqs::BIGINT AS superseded_seqs,
       superseded_bases::BIGINT AS superseded_bases
FROM runs WHERE final_seqs > 0 AND superseded_seqs > 0
"""

DAILY_SEQUENCING_OUTPUT_SQL = """
SELECT CAST(created_at AS DATE) AS day, count(*)::BIGINT AS seqs, sum(totalbases)::BIGINT AS totalbases,
       sum(totalreads)::BIGINT AS totalreads,
       (count(*) FILTER (WHERE totalbases = 0))::BIGINT AS zero_base_seqs
FROM seq GROUP BY 1
"""

SEQ_QUALITY_RATES_SQL = """
WITH m AS (
  SELECT idx, q30_more_bases_R1 AS a30, q30_more_bases_R2 AS b30, q20_more_bases_R1 AS a20,
         q20_more_bases_R2 AS b20, n_count, totalbases,
    CASE WHEN totalbases IS NULL OR readlength_1 IS NULL OR readlength_2 IS NULL
              OR readlength_1 + readlength_2 = 0 THEN NULL
         ELSE (2 * totalbases::HUGEINT * readlength_1 * 10000 + (readlength_1 + readlength_2))
              // (2 * (readlength_1 + readlength_2)) END AS b1x,
    CASE WHEN totalbases IS NULL OR readlength_1 IS NULL OR readlength_2 IS NULL
              OR readlength_1 + readlength_2 = 0 THEN NULL
         ELSE (2 * totalbases::HUGEINT * readlength_2 * 10000 + (readlength_1 + readlength_2))
              // (2 * (readlength_1 + readlength_2)) END AS b2x
  FROM seq
)
SELECT idx AS seq_idx,
  CAST(CAST(b1x AS DECIMAL(30,0)) * 0.0001 AS DECIMAL(38,4)) AS totalbases_1,
  CAST(CAST(b2x AS DECIMAL(30,0)) * 0.0001 AS DECIMAL(38,4)) AS totalbases_2,
  CASE WHEN b1x IS NULL OR b1x = 0 OR a30 IS NULL THEN NULL
       ELSE CAST(CAST((a30 * 10000000::HUGEINT) // b1x AS DECIMAL(30,0)) * 0.1 AS DECIMAL(20,1)) END AS q30_rate_r1,
  CASE WHEN b2x IS NULL OR b2x = 0 OR b30 IS NULL THEN NULL
       ELSE CAST(CAST((b30 * 10000000::HUGEINT) // b2x AS DECIMAL(30,0)) * 0.1 AS DECIMAL(20,1)) END AS q30_rate_r2,
  CASE WHEN b1x IS NULL OR b1x = 0 OR a20 IS NULL THEN NULL
       ELSE CAST(CAST((a20 * 10000000::HUGEINT) // b1x AS DECIMAL(30,0)) * 0.1 AS DECIMAL(20,1)) END AS q20_rate_r1,
  CASE WHEN b2x IS NULL OR b2x = 0 OR b20 IS NULL THEN NULL
       ELSE CAST(CAST((b20 * 10000000::HUGEINT) // b2x AS DECIMAL(30,0)) * 0.1 AS DECIMAL(20,1)) END AS q20_rate_r2,
  CASE WHEN totalbases IS NULL OR totalbases = 0 OR n_count IS NULL THEN NULL
       ELSE CAST(CAST((2 * n_count::HUGEINT * 10000 + totalbases) // (2 * totalbases) AS DECIMAL(30,0))
                 * 0.01 AS DECIMAL(20,2)) END AS n_rate
FROM m
"""

RUN_INDEX_KITS_SQL = """
WITH p AS (
  SELECT DISTINCT run_idx, library_idx FROM (
    SELECT fk_library_idx AS library_idx, unnest(run_idxs) AS run_idx FROM analysis
    WHERE fk_library_idx IS NOT NULL)
)
SELECT p.run_idx, p.library_idx, r.library_index.idx AS library_index_idx,
       coalesce(r.library_index.kit, l.kit, l.alias_kit) AS kit
FROM p JOIN run r ON r.idx = p.run_idx JOIN library l ON l.idx = p.library_idx
"""

DOUBLE_COUNTED_SEQ_SQL = "WITH " + FACT_CTES + """,
d AS (
  SELECT analysis_group_idx, library_idx, seq_idx, count(*) AS facts,
         count(DISTINCT rawdata_path_idx) AS paths, count(DISTINCT run_group_idx) AS flow_cells,
         count(DISTINCT coalesce(started_by, chr(0) || 'null')) AS starters
  FROM facts GROUP BY ALL HAVING count(*) > 1
)
SELECT d.analysis_group_idx, d.library_idx, d.seq_idx, d.facts::BIGINT AS facts, d.paths::BIGINT AS paths,
       d.flow_cells::BIGINT AS flow_cells, d.starters::BIGINT AS starters,
       ((d.facts - 1) * s.totalbases)::BIGINT AS extra_bases
FROM d JOIN seq s ON s.idx = d.seq_idx
"""

ORPHAN_DELIVERY_LINES_SQL = "WITH " + FACT_CTES + """,
lines AS (
  SELECT g.idx AS analysis_group_idx, d.fk_library_idx AS library_idx, count(*) AS lines
  FROM analysis_group g JOIN auto_delivery_group_detail d
    ON d.fk_auto_delivery_group_idx = g.fk_auto_delivery_group_idx
  GROUP BY ALL
),
have AS (SELECT DISTINCT analysis_group_idx, library_idx FROM facts),
analysed AS (
  SELECT DISTINCT x.g, a.fk_library_idx AS library_idx
  FROM (SELECT idx AS g, unnest(analysis_idxs) AS aidx FROM analysis_group) x
  JOIN analysis a ON a.idx = x.aidx AND a.is_pure = 0
)
SELECT l.analysis_group_idx, l.library_idx, l.lines::BIGINT AS lines,
       EXISTS (SELECT 1 FROM analysed z WHERE z.g = l.analysis_group_idx AND z.library_idx = l.library_idx)
         AS analysed
FROM lines l
WHERE l.library_idx IS NULL OR NOT EXISTS (
  SELECT 1 FROM have h WHERE h.analysis_group_idx = l.analysis_group_idx AND h.library_idx = l.library_idx)
"""

REQUEST_READ_MISMATCH_SQL = "WITH " + FACT_CTES + """,
lowest AS (
  SELECT analysis_group_idx, library_idx, min(run_group_idx) AS rg FROM facts GROUP BY ALL
),
layout AS (
  SELECT lo.analysis_group_idx, lo.library_idx, ra.read AS sequenced_read
  FROM lowest lo LEFT JOIN rg_attr ra ON ra.run_group_idx = lo.rg
),
lines AS (
  SELECT g.idx AS analysis_group_idx, d.fk_library_idx AS library_idx, d.request_read
  FROM analysis_group g JOIN auto_delivery_group_detail d
    ON d.fk_auto_delivery_group_idx = g.fk_auto_delivery_group_idx
)
SELECT l.analysis_group_idx, l.library_idx, l.request_read, y.sequenced_read, count(*)::BIGINT AS lines
FROM lines l JOIN layout y ON y.analysis_group_idx = l.analysis_group_idx AND y.library_idx = l.library_idx
WHERE upper(regexp_replace(l.request_read, '\\s+', '', 'g')) <> upper(regexp_replace(y.sequenced_read, '\\s+', '', 'g'))
GROUP BY ALL
"""

KIT_QC_RATES_SQL = "WITH " + FACT_CTES + """,
k AS (
  SELECT l.kit, count(*) AS results, count(*) FILTER (WHERE q.qc_result = '합격') AS passed,
         count(*) FILTER (WHERE q.qc_result = '불합격') AS failed,
         count(*) FILTER (WHERE q.qc_result IS NULL) AS undecided
  FROM quality q JOIN library l ON l.idx = q.library_idx GROUP BY l.kit
)
SELECT kit, results::BIGINT AS results, passed::BIGINT AS passed, failed::BIGINT AS failed,
       undecided::BIGINT AS undecided,
       CASE WHEN passed + failed = 0 THEN NULL
            ELSE CAST(passed AS DOUBLE) / CAST(passed + failed AS DOUBLE) END AS pass_rate
FROM k
"""

GROUP_QC_OVERVIEW_SQL = "WITH " + FACT_CTES + """
SELECT q.analysis_group_idx, count(*)::BIGINT AS libraries,
       (count(*) FILTER (WHERE q.qc_result = '합격'))::BIGINT AS passed,
       (count(*) FILTER (WHERE q.qc_result = '불합격'))::BIGINT AS failed,
       (count(*) FILTER (WHERE q.qc_result IS NULL))::BIGINT AS undecided,
       sum(y.totalbases)::BIGINT AS totalbases,
       CAST(count(*) FILTER (WHERE q.qc_result = '합격') AS DOUBLE) / CAST(count(*) AS DOUBLE) AS pass_share
FROM quality q JOIN yld y ON y.analysis_group_idx = q.analysis_group_idx AND y.library_idx = q.library_idx
GROUP BY q.analysis_group_idx
"""

_SHORTFALL = """,
short AS (
  SELECT y.analysis_group_idx, y.library_idx, l.library_output,
         CAST(CAST(y.totalbases AS DECIMAL(29,0)) * 0.000000001 AS DECIMAL(38,9)) AS real_gigabases
  FROM yld y JOIN library l ON l.idx = y.library_idx
  WHERE y.totalbases IS NOT NULL AND l.library_output IS NOT NULL
),
shortfall AS (
  SELECT analysis_group_idx, library_idx, library_output, real_gigabases,
         CAST(CAST(library_output AS DECIMAL(28,9)) - CAST(real_gigabases AS DECIMAL(28,9)) AS DECIMAL(38,9))
           AS shortfall
  FROM short WHERE library_output > real_gigabases
)
"""

YIELD_SHORTFALL_SQL = "WITH " + FACT_CTES + _SHORTFALL + "SELECT * FROM shortfall"

RESEQUENCING_CANDIDATES_SQL = "WITH " + FACT_CTES + _SHORTFALL + """
SELECT coalesce(q.analysis_group_idx, s.analysis_group_idx) AS analysis_group_idx,
       coalesce(q.library_idx, s.library_idx) AS library_idx,
       coalesce(q.qc_result = '불합격', false) AS failed_qc, s.shortfall,
       CASE WHEN coalesce(q.qc_result = '불합격', false) AND s.shortfall IS NOT NULL THEN 'both'
            WHEN coalesce(q.qc_result = '불합격', false) THEN 'quality' ELSE 'yield' END AS reason
FROM (SELECT * FROM quality WHERE qc_result = '불합격') q
FULL JOIN shortfall s ON s.analysis_group_idx = q.analysis_group_idx AND s.library_idx = q.library_idx
"""

PENDING_LIBRARIES_SQL = "WITH " + FACT_CTES + """,
latest AS (SELECT max(created_at) AS t FROM seq)
SELECT l.idx AS library_idx, l.name, l.expected_completion_at,
       ((epoch_us((SELECT t FROM latest)) - epoch_us(l.expected_completion_at)) // 86400000000)::BIGINT
         AS days_overdue
FROM library l
WHERE l.expected_completion_at IS NOT NULL AND l.expected_completion_at < (SELECT t FROM latest)
  AND l.idx NOT IN (SELECT library_idx FROM facts)
"""

LIBRARY_COMPLETION_LAG_SQL = "WITH " + FACT_CTES + """,
first_out AS (
  SELECT f.library_idx, min(s.created_at) AS first_output_at
  FROM facts f JOIN seq s ON s.idx = f.seq_idx GROUP BY 1
)
SELECT f.library_idx, l.expected_completion_at, f.first_output_at,
       CAST(epoch_us(f.first_output_at) - epoch_us(l.expected_completion_at) AS DOUBLE) / 86400000000.0
         AS lag_days
FROM first_out f JOIN library l ON l.idx = f.library_idx
"""

MERGE_GROUP_CLOSURE_SQL = """
WITH RECURSIVE edges AS (
  SELECT DISTINCT x.parent, g.idx AS child FROM (
    SELECT idx AS parent, trim(unnest(string_split(merge_analysis_group_indexes, ','))) AS t
    FROM analysis_group) x
  JOIN analysis_group g ON regexp_matches(x.t, '^[0-9]+$') AND g.idx = TRY_CAST(x.t AS BIGINT)
),
walk(requested_idx, node, depth) AS (
  SELECT parent, child, 1 FROM edges
  UNION
  SELECT w.requested_idx, e.child, w.depth + 1 FROM walk w JOIN edges e ON e.parent = w.node
  WHERE w.depth < (SELECT count(*) FROM edges)
)
SELECT requested_idx, node AS analysis_group_idx, CAST(min(depth) AS INTEGER) AS depth
FROM walk WHERE node NOT IN (SELECT parent FROM edges)
GROUP BY 1, 2
"""

SAMPLE_POOL_COMPONENTS_SQL = "WITH RECURSIVE " + FACT_CTES + """,
links AS (SELECT DISTINCT library_idx, sample_idx FROM pairs),
lib_lib AS (
  SELECT DISTINCT a.library_idx AS a, b.library_idx AS b
  FROM links a JOIN links b ON a.sample_idx = b.sample_idx
),
reach(a, b) AS (
  SELECT a, b FROM lib_lib
  UNION
  SELECT r.a, l.b FROM reach r JOIN lib_lib l ON l.a = r.b
),
comp AS (SELECT a AS library_idx, min(b) AS component_id FROM reach GROUP BY a),
sizes_l AS (SELECT component_id, count(*) AS n FROM comp GROUP BY 1),
sizes_s AS (
  SELECT c.component_id, count(DISTINCT k.sample_idx) AS n
  FROM comp c JOIN links k ON k.library_idx = c.library_idx GROUP BY 1
)
SELECT c.library_idx, c.component_id, sl.n::BIGINT AS component_libraries,
       ss.n::BIGINT AS component_samples
FROM comp c JOIN sizes_l sl USING (component_id) JOIN sizes_s ss USING (component_id)
"""

DELIVERY_STATUS_BY_GROUP_SQL = "WITH " + FACT_CTES + """,
have AS (SELECT DISTINCT analysis_group_idx, library_idx FROM facts),
lines AS (
  SELECT g.idx AS analysis_group_idx, d.fk_library_idx AS library_idx, d.status
  FROM analysis_group g JOIN auto_delivery_group_detail d
    ON d.fk_auto_delivery_group_idx = g.fk_auto_delivery_group_idx
)
SELECT l.analysis_group_idx, count(*)::BIGINT AS lines,
       (count(*) FILTER (WHERE status = '대기'))::BIGINT AS waiting,
       (count(*) FILTER (WHERE status = '완료'))::BIGINT AS done,
       (count(*) FILTER (WHERE status = '보류'))::BIGINT AS on_hold,
       (count(*) FILTER (WHERE status = '취소'))::BIGINT AS cancelled,
       (count(*) FILTER (WHERE status IS NULL OR status NOT IN ('대기', '완료', '보류', '취소')))::BIGINT
         AS other_status,
       (count(*) FILTER (WHERE h.library_idx IS NOT NULL))::BIGINT AS with_metrics,
       CAST(count(*) FILTER (WHERE h.library_idx IS NOT NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE)
         AS metrics_share
FROM lines l LEFT JOIN have h
  ON h.analysis_group_idx = l.analysis_group_idx AND h.library_idx = l.library_idx
GROUP BY l.analysis_group_idx
"""

DELIVERY_NAME_COLLISIONS_SQL = "WITH " + FACT_CTES + """,
req AS (
  SELECT DISTINCT fk_auto_delivery_group_idx AS delivery_group_idx, fk_library_idx AS library_idx
  FROM auto_delivery_group_detail WHERE fk_library_idx IS NOT NULL
),
named AS (
  SELECT DISTINCT r.delivery_group_idx, s.delivery_name, s.idx AS sample_idx
  FROM req r JOIN pairs p ON p.library_idx = r.library_idx
  JOIN sample s ON s.idx = p.sample_idx WHERE s.delivery_name IS NOT NULL
)
SELECT delivery_group_idx, delivery_name, count(*)::BIGINT AS samples,
       list_sort(list(sample_idx)) AS sample_idxs
FROM named GROUP BY ALL HAVING count(*) >= 2
"""

INDEX_KIT_USAGE_SQL = """
WITH r AS (SELECT idx, library_index.kit AS kit, run_groups FROM run),
mm AS (""" + BARCODE_MISMATCHES_SQL + """),
cells AS (
  SELECT kit, count(DISTINCT rg) AS flow_cells FROM (
    SELECT kit, unnest(list_transform(run_groups, lambda e: e.idx)) AS rg FROM r) GROUP BY kit
),
libs AS (
  SELECT r.kit, count(DISTINCT x.library_idx) AS libraries FROM (
    SELECT fk_library_idx AS library_idx, unnest(run_idxs) AS run_idx FROM analysis
    WHERE fk_library_idx IS NOT NULL) x JOIN r ON r.idx = x.run_idx GROUP BY r.kit
)
SELECT r.kit, count(*)::BIGINT AS runs,
       coalesce(any_value(c.flow_cells), 0)::BIGINT AS flow_cells,
       coalesce(any_value(l.libraries), 0)::BIGINT AS libraries,
       count(mm.run_idx)::BIGINT AS mismatch_runs
FROM r LEFT JOIN mm ON mm.run_idx = r.idx
LEFT JOIN cells c ON c.kit IS NOT DISTINCT FROM r.kit
LEFT JOIN libs l ON l.kit IS NOT DISTINCT FROM r.kit
GROUP BY r.kit
"""

SERVICE_OUTPUT_SHORTFALL_SQL = "WITH " + FACT_CTES + """,
svc AS (
  SELECT service_idx, CASE WHEN len(so) = 1 THEN so[1].value END AS service_output,
         len(sp) > 1 OR len(so) > 1 AS conflict
  FROM (SELECT idx AS service_idx,
               list_filter(descriptors, lambda x: x.domain = 'Species') AS sp,
               list_filter(descriptors, lambda x: x.domain = 'Service_output') AS so FROM service)
),
per_group AS (
  SELECT s.analysis_group_idx, any_value(eg.service_idx) AS service_idx,
         sum(y.totalbases) AS tb, sum(y.totalreads) AS tr
  FROM sums s JOIN yld y USING (analysis_group_idx, library_idx)
  JOIN eg ON eg.g = s.analysis_group_idx GROUP BY 1
),
parsed AS (
  SELECT p.*, v.service_output,
         regexp_extract(trim(v.service_output), '^([0-9]+(\\.[0-9]+)?)\\s*([A-Za-z ]*)$', 1) AS num,
         upper(replace(regexp_extract(trim(v.service_output), '^([0-9]+(\\.[0-9]+)?)\\s*([A-Za-z ]*)$', 3), ' ', '')) AS u
  FROM per_group p JOIN svc v ON v.service_idx = p.service_idx WHERE NOT v.conflict
),
typed AS (
  SELECT *, CASE WHEN service_output IS NULL OR num = '' THEN 'unknown'
                 WHEN u IN ('GB', 'G') THEN 'gigabases' WHEN u = 'MREADS' THEN 'reads'
                 WHEN u = 'X' THEN 'coverage' ELSE 'unknown' END AS unit
  FROM parsed
),
amounts AS (
  SELECT *,
    CASE WHEN unit = 'gigabases' THEN TRY_CAST(num AS DECIMAL(20,4))
         WHEN unit = 'reads' THEN TRY_CAST(num AS DECIMAL(20,4)) * 1000000 END AS ord,
    CASE WHEN unit = 'gigabases' THEN CAST(CAST(tb AS DECIMAL(29,0)) * 0.000000001 AS DECIMAL(38,9))
         WHEN unit = 'reads' THEN CAST(tr AS DECIMAL(38,9)) END AS dlv
  FROM typed
)
SELECT analysis_group_idx, service_idx, service_output, unit,
       CAST(ord AS DECIMAL(38,9)) AS ordered, CAST(dlv AS DECIMAL(38,9)) AS delivered,
       CAST(CAST(ord AS DECIMAL(28,9)) - CAST(dlv AS DECIMAL(28,9)) AS DECIMAL(38,9)) AS shortfall,
       dlv >= ord AS met
FROM amounts
"""

LATE_RAWDATA_LINKS_SQL = """
WITH l AS (
  SELECT CASE WHEN starts_with(r.rawdata_path.path, '/') THEN string_split(r.rawdata_path.path, '/')[2]
              ELSE r.rawdata_path.path END AS volume,
         CAST(date_trunc('month', CAST(r.created_at AS DATE)) AS DATE) AS month,
         CAST(epoch_us(r.created_at) - epoch_us(s.created_at) AS DOUBLE) / 86400000000.0 AS lag_days
  FROM rawdata r JOIN seq s ON s.idx = r.fk_seq_idx
)
SELECT volume, month, count(*)::BIGINT AS links,
       (count(*) FILTER (WHERE lag_days > 1))::BIGINT AS late_links, max(lag_days) AS max_lag_days
FROM l GROUP BY volume, month
"""

FLOW_CELL_LOAD_SPAN_SQL = """
WITH cells AS (SELECT idx AS run_idx, is_use, unnest(run_groups) AS rg FROM run),
outputs AS (
  SELECT DISTINCT c.rg.idx AS run_group_idx, s.idx AS seq_idx, s.created_at
  FROM cells c JOIN rawdata r ON r.fk_run_idx = c.run_idx JOIN seq s ON s.idx = r.fk_seq_idx
  WHERE c.is_use = 1 AND r.rawdata_group.is_final = 1 AND c.rg.idx IS NOT NULL
),
timed AS (SELECT *, min(created_at) OVER (PARTITION BY run_group_idx) AS first_loaded_at FROM outputs)
SELECT run_group_idx, (SELECT min(c.rg.flow_cell_id) FROM cells c WHERE c.rg.idx = run_group_idx) AS flow_cell_id,
       count(*) AS outputs, min(created_at) AS first_loaded_at, max(created_at) AS last_loaded_at,
       count(*) FILTER (created_at > first_loaded_at + INTERVAL 24 HOUR) AS late_outputs
FROM timed GROUP BY run_group_idx
"""
