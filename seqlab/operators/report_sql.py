"""Reference SQL for the lineage, roll-up and report queries, written
independently of the DataFrame code for DuckDB over the catalog tables
registered as views under their table names.  Tests run both and compare.

Arithmetic is done on integers (HUGEINT) with ``//`` so every rounding and
truncation is exact, and decimals are rebuilt by multiplying by 0.1 or 0.01.
"""

FACT_CTES = """
eg AS (
  SELECT idx AS g, fk_service_idx AS service_idx, analysis_idxs
  FROM analysis_group WHERE fk_service_idx IN (SELECT idx FROM service)
),
ga AS (SELECT DISTINCT g, service_idx, analysis_idx
       FROM (SELECT g, service_idx, unnest(analysis_idxs) AS analysis_idx FROM eg)),
lq AS (SELECT idx AS library_idx, unnest(sample_qc_idxs) AS q FROM library WHERE is_pure = 0),
sq AS (SELECT DISTINCT unnest(sample_qc_idxs) AS q FROM sample),
lib_ok AS (
  SELECT library_idx FROM lq WHERE q IN (SELECT q FROM sq)
  UNION
  SELECT idx FROM library WHERE is_pure = 1 AND fk_sample_idx IN (SELECT idx FROM sample)
),
glr AS (
  SELECT DISTINCT g, service_idx, library_idx, run_idx FROM (
    SELECT ga.g, ga.service_idx, a.fk_library_idx AS library_idx, unnest(a.run_idxs) AS run_idx
    FROM ga JOIN analysis a ON a.idx = ga.analysis_idx
    WHERE a.is_pure = 0 AND a.fk_library_idx IN (SELECT library_idx FROM lib_ok))
),
rge AS (
  SELECT DISTINCT run_idx, e.idx AS run_group_idx FROM (
    SELECT idx AS run_idx, unnest(run_groups) AS e FROM run WHERE is_use = 1)
  WHERE e.status IS NOT NULL AND e.status <> '실패'
),
rdf AS (
  SELECT DISTINCT fk_run_idx AS run_idx, fk_seq_idx AS seq_idx, rawdata_path.idx AS rawdata_path_idx
  FROM rawdata WHERE rawdata_group.is_final = 1 AND fk_seq_idx IN (SELECT idx FROM seq)
),
st AS (
  SELECT DISTINCT library_idx, started_by FROM (
    SELECT idx AS library_idx, unnest(list_transform(library_groups, lambda x: x.started_by)) AS started_by
    FROM library)
),
facts AS (
  SELECT DISTINCT glr.g AS analysis_group_idx, glr.library_idx, rge.run_group_idx, glr.run_idx,
         rdf.seq_idx, rdf.rawdata_path_idx, st.started_by
  FROM glr JOIN rge USING (run_idx) JOIN rdf USING (run_idx) JOIN st USING (library_idx)
),
rg_attr AS (
  SELECT DISTINCT e.idx AS run_group_idx, e.read, e.flow_cell_id
  FROM (SELECT unnest(run_groups) AS e FROM run)
),
path_attr AS (
  SELECT DISTINCT rawdata_path.idx AS rawdata_path_idx, rawdata_path.server_ip AS server_ip,
         rawdata_path.path AS path FROM rawdata
),
ef AS (
  SELECT f.*, s.totalbases, s.totalreads, s.n_count, s.readlength, s.readlength_1, s.readlength_2,
         s.q30_more_bases_R1, s.q30_more_bases_R2, s.q20_more_bases_R1, s.q20_more_bases_R2,
         r.planned_output, r.lane, r.r2_report_path, r.library_index.idx AS library_index_idx,
         coalesce(r.library_index.kit, l.kit, l.alias_kit) AS kit,
         ra.read, ra.flow_cell_id, pa.server_ip, pa.path,
         CASE WHEN s.totalbases IS NULL OR s.readlength_1 IS NULL OR s.readlength_2 IS NULL
                   OR s.readlength_1 + s.readlength_2 = 0 THEN NULL
              ELSE (2 * s.totalbases::HUGEINT * s.readlength_1 * 10000 + (s.readlength_1 + s.readlength_2))
                   // (2 * (s.readlength_1 + s.readlength_2)) END AS b1x,
         CASE WHEN s.totalbases IS NULL OR s.readlength_1 IS NULL OR s.readlength_2 IS NULL
                   OR s.readlength_1 + s.readlength_2 = 0 THEN NULL
              ELSE (2 * s.totalbases::HUGEINT * s.readlength_2 * 10000 + (s.readlength_1 + s.readlength_2))
                   // (2 * (s.readlength_1 + s.readlength_2)) END AS b2x
  FROM facts f
  JOIN seq s ON s.idx = f.seq_idx
  JOIN run r ON r.idx = f.run_idx
  JOIN library l ON l.idx = f.library_idx
  JOIN rg_attr ra ON ra.run_group_idx = f.run_group_idx
  JOIN path_attr pa ON pa.rawdata_path_idx = f.rawdata_path_idx
),
sums AS (
  SELECT analysis_group_idx, library_idx,
         sum(totalbases) AS tb, sum(totalreads) AS tr, sum(planned_output) AS po,
         sum(n_count) AS n, sum(q30_more_bases_R1) AS q30a, sum(q30_more_bases_R2) AS q30b,
         sum(q20_more_bases_R1) AS q20a, sum(q20_more_bases_R2) AS q20b,
         sum(b1x) AS b1x, sum(b2x) AS b2x,
         coalesce(upper(min({'k': run_group_idx, 'r': read}).r) LIKE '%PE%', false) AS paired
  FROM ef GROUP BY analysis_group_idx, library_idx
),
verdict AS (
  SELECT *,
    CASE WHEN paired THEN b2x ELSE b1x END AS d2x,
    CASE WHEN b1x IS NULL OR b1x = 0 THEN NULL ELSE (q30a * 1000 * 10000) // b1x END AS r30a,
    CASE WHEN b1x IS NULL OR b1x = 0 THEN NULL ELSE (q20a * 1000 * 10000) // b1x END AS r20a,
    CASE WHEN (CASE WHEN paired THEN b2x ELSE b1x END) IS NULL
              OR (CASE WHEN paired THEN b2x ELSE b1x END) = 0 THEN NULL
         ELSE (q30b * 1000 * 10000) // (CASE WHEN paired THEN b2x ELSE b1x END) END AS r30b,
    CASE WHEN (CASE WHEN paired THEN b2x ELSE b1x END) IS NULL
              OR (CASE WHEN paired THEN b2x ELSE b1x END) = 0 THEN NULL
         ELSE (q20b * 1000 * 10000) // (CASE WHEN paired THEN b2x ELSE b1x END) END AS r20b,
    CASE WHEN tb IS NULL OR tb = 0 THEN NULL ELSE (2 * n * 10000 + tb) // (2 * tb) END AS n_cents,
    (2 * tb * 100 + 1000000000) // 2000000000 AS out_cents
  FROM sums
),
quality AS (
  SELECT analysis_group_idx, library_idx, paired,
    CASE WHEN n_cents IS NULL THEN NULL ELSE
      format('{:,}', n_cents // 100) || '.' || lpad(CAST(n_cents % 100 AS VARCHAR), 2, '0') END AS n_rate,
    CAST(CAST(r30a AS DECIMAL(20,0)) * 0.1 AS DECIMAL(20,1)) AS q30_more_bases_rate_r1,
    CAST(CAST(r30b AS DECIMAL(20,0)) * 0.1 AS DECIMAL(20,1)) AS q30_more_bases_rate_r2,
    CAST(CAST(r20a AS DECIMAL(20,0)) * 0.1 AS DECIMAL(20,1)) AS q20_more_bases_rate_r1,
    CAST(CAST(r20b AS DECIMAL(20,0)) * 0.1 AS DECIMAL(20,1)) AS q20_more_bases_rate_r2,
    CASE WHEN tb IS NULL THEN NULL
         WHEN coalesce(r30a // 10 >= 80 AND r20a // 10 >= 90
                       AND (NOT paired OR (r30b // 10 >= 80 AND r20b // 10 >= 90)), false)
         THEN '합격' ELSE '불합격' END AS qc_result
  FROM verdict
),
yld AS (
  SELECT analysis_group_idx, library_idx, CAST(tb AS BIGINT) AS totalbases,
         CAST(tr AS BIGINT) AS totalreads, CAST(po AS DECIMAL(38,4)) AS planned_output,
         CASE WHEN tb IS NULL THEN NULL ELSE
           format('{:,}', out_cents // 100) || '.' || lpad(CAST(out_cents % 100 AS VARCHAR), 2, '0')
         END AS real_output
  FROM verdict
),
kit_first AS (
  SELECT analysis_group_idx, library_idx, kit, bool_or(library_index_idx IS NULL) AS has_null,
         min(library_index_idx) AS mi
  FROM ef WHERE kit IS NOT NULL GROUP BY ALL
),
kits AS (
  SELECT analysis_group_idx, library_idx,
         string_agg(kit, ',' ORDER BY has_null DESC, CASE WHEN has_null THEN NULL ELSE mi END, kit) AS kit_array
  FROM kit_first GROUP BY ALL
),
rl_first AS (
  SELECT analysis_group_idx, library_idx, readlength, min(seq_idx) AS k
  FROM ef WHERE readlength IS NOT NULL GROUP BY ALL
),
rls AS (
  SELECT analysis_group_idx, library_idx, string_agg(readlength, ',' ORDER BY k, readlength) AS readlength_array
  FROM rl_first GROUP BY ALL
),
lane_first AS (
  SELECT analysis_group_idx, library_idx, label, min({'a': run_group_idx, 'b': lane}) AS k FROM (
    SELECT *, flow_cell_id || ' Lane' || CAST(lane AS VARCHAR) || ': R1 ' ||
              CASE WHEN r2_report_path IS NULL OR trim(r2_report_path) = '' THEN '' ELSE 'R2' END AS label
    FROM ef) WHERE label IS NOT NULL GROUP BY ALL
),
lanes AS (
  SELECT analysis_group_idx, library_idx, string_agg(label, ',' ORDER BY k.a, k.b, label) AS fastqc_array
  FROM lane_first GROUP BY ALL
),
loc_first AS (
  SELECT analysis_group_idx, library_idx, loc, min({'a': server_ip, 'b': rawdata_path_idx}) AS k FROM (
    SELECT *, server_ip || ':' || path AS loc FROM ef) WHERE loc IS NOT NULL GROUP BY ALL
),
locs AS (
  SELECT analysis_group_idx, library_idx, string_agg(loc, ',' ORDER BY k.a, k.b, loc) AS rawdata_path_array,
         count(*) AS locations
  FROM loc_first GROUP BY ALL
),
pairs AS (
  SELECT DISTINCT library_idx, sample_idx FROM (
    SELECT lq.library_idx, s.idx AS sample_idx
    FROM lq JOIN (SELECT idx, unnest(sample_qc_idxs) AS q FROM sample) s ON s.q = lq.q
    UNION ALL
    SELECT l.idx, l.fk_sample_idx FROM library l
    WHERE l.is_pure = 1 AND l.fk_sample_idx IN (SELECT idx FROM sample))
),
name_first AS (
  SELECT p.library_idx, s.delivery_name, min(p.sample_idx) AS k, count(*) AS n
  FROM pairs p JOIN sample s ON s.idx = p.sample_idx GROUP BY ALL
),
lsamples AS (
  SELECT library_idx, CAST(sum(n) AS BIGINT) AS samples,
         string_agg(delivery_name, ',' ORDER BY k, delivery_name) AS delivery_name_array
  FROM name_first GROUP BY ALL
)
"""

RUN_FACTS_SQL = "WITH " + FACT_CTES + "SELECT * FROM facts"

LIBRARY_YIELD_SQL = "WITH " + FACT_CTES + "SELECT * FROM yld"

LIBRARY_QUALITY_VERDICT_SQL = "WITH " + FACT_CTES + "SELECT * FROM quality"

LIBRARY_KIT_AND_LENGTHS_SQL = "WITH " + FACT_CTES + """
SELECT s.analysis_group_idx, s.library_idx, k.kit_array, r.readlength_array
FROM sums s LEFT JOIN kits k USING (analysis_group_idx, library_idx)
LEFT JOIN rls r USING (analysis_group_idx, library_idx)
"""

LIBRARY_LANE_LABELS_SQL = "WITH " + FACT_CTES + """
SELECT s.analysis_group_idx, s.library_idx, l.fastqc_array
FROM sums s LEFT JOIN lanes l USING (analysis_group_idx, library_idx)
"""

LIBRARY_RAWDATA_LOCATIONS_SQL = "WITH " + FACT_CTES + """
SELECT s.analysis_group_idx, s.library_idx, l.rawdata_path_array,
       CAST(coalesce(l.locations, 0) AS BIGINT) AS locations
FROM sums s LEFT JOIN locs l USING (analysis_group_idx, library_idx)
"""

LIBRARY_SAMPLES_SQL = "WITH " + FACT_CTES + "SELECT * FROM lsamples"

SERVICE_ATTRIBUTES_SQL = """
WITH d AS (
  SELECT s.idx AS service_idx,
         list_filter(s.descriptors, lambda x: x.domain = 'Species') AS sp,
         list_filter(s.descriptors, lambda x: x.domain = 'Service_output') AS so
  FROM service s
)
SELECT service_idx,
       CASE WHEN len(sp) = 1 THEN sp[1].value END AS species,
       CASE WHEN len(so) = 1 THEN so[1].value END AS service_output,
       len(sp) > 1 OR len(so) > 1 AS conflict
FROM d
"""

PROJECT_CUSTOMER_CLASSES_SQL = """
WITH p AS (SELECT DISTINCT fk_project_idx AS project_idx FROM person_project),
c AS (
  SELECT fk_project_idx AS project_idx, string_agg(DISTINCT customer_class, ',' ORDER BY customer_class) AS classes
  FROM person_project WHERE relation_customer = '고객' AND customer_class IS NOT NULL GROUP BY 1
)
SELECT p.project_idx, c.classes,
  CASE WHEN upper(c.classes) LIKE '%S%' THEN 'S'
       WHEN upper(c.classes) LIKE '%A%' THEN 'A'
       WHEN upper(c.classes) LIKE '%B%' THEN 'B'
       WHEN upper(c.classes) LIKE '%C%' THEN 'C'
       WHEN upper(c.classes) LIKE '%D%' THEN 'D'
       WHEN c.classes LIKE '%없음%' THEN '없음'
       ELSE 'unknown' END AS top_class
FROM p LEFT JOIN c USING (project_idx)
"""

ANALYSIS_ROUTES_SQL = """
SELECT a.idx AS analysis_idx,
  CASE WHEN a.is_pure = 1 THEN 'sample_only'
       WHEN a.is_pure = 0 AND l.is_pure = 0 THEN 'via_qc'
       WHEN a.is_pure = 0 AND l.is_pure = 1 THEN 'direct'
       ELSE 'none' END AS route,
  CASE WHEN a.is_pure = 0 AND l.is_pure IN (0, 1) THEN a.fk_library_idx END AS library_idx,
  CASE WHEN a.is_pure = 1 THEN a.fk_sample_idx END AS sample_idx
FROM analysis a LEFT JOIN library l ON l.idx = a.fk_library_idx
"""

DELIVERY_LINES_SQL = """
SELECT g.idx AS analysis_group_idx, d.fk_library_idx AS library_idx,
       d.request_trimming, d.request_read, d.status
FROM analysis_group g JOIN auto_delivery_group_detail d
  ON d.fk_auto_delivery_group_idx = g.fk_auto_delivery_group_idx
"""

EMPTY_GROUPS_SQL = """
SELECT g.idx AS analysis_group_idx,
       CASE WHEN g.fk_auto_delivery_group_idx IS NULL THEN 'no delivery group'
            ELSE 'no delivery lines' END AS reason
FROM analysis_group g
WHERE NOT EXISTS (SELECT 1 FROM auto_delivery_group_detail d
                  WHERE d.fk_auto_delivery_group_idx = g.fk_auto_delivery_group_idx)
"""

SAMPLE_ONLY_ANALYSES_SQL = """
WITH eg AS (SELECT idx AS g, fk_service_idx AS service_idx, analysis_idxs FROM analysis_group
            WHERE fk_service_idx IN (SELECT idx FROM service)),
ga AS (SELECT DISTINCT g, service_idx, analysis_idx
       FROM (SELECT g, service_idx, unnest(analysis_idxs) AS analysis_idx FROM eg))
SELECT ga.g AS analysis_group_idx, a.fk_sample_idx AS sample_idx, any_value(s.delivery_name) AS delivery_name,
       any_value(ga.service_idx) AS service_idx, count(DISTINCT a.idx) AS analyses
FROM ga JOIN analysis a ON a.idx = ga.analysis_idx AND a.is_pure = 1
JOIN sample s ON s.idx = a.fk_sample_idx
GROUP BY 1, 2
"""

EXPAND_MERGED_GROUPS_SQL = """
WITH r AS (SELECT idx, merge_analysis_group_indexes AS m FROM analysis_group),
toks AS (
  SELECT idx AS requested_idx, CAST(generate_subscripts(string_split(m, ','), 1) AS INTEGER) AS position,
         trim(unnest(string_split(m, ','))) AS token
  FROM r WHERE m IS NOT NULL AND trim(m) <> ''
),
parsed AS (
  SELECT t.*, regexp_matches(token, '^[0-9]+$') AS digits,
         CASE WHEN regexp_matches(token, '^[0-9]+$') THEN TRY_CAST(token AS BIGINT) END AS id
  FROM toks t
),
known AS (
  SELECT p.*, g.idx AS found,
         min(CASE WHEN g.idx IS NOT NULL THEN p.position END)
           OVER (PARTITION BY p.requested_idx, p.id) AS first_pos
  FROM parsed p LEFT JOIN analysis_group g ON g.idx = p.id
)
SELECT idx AS requested_idx, 0 AS position, NULL::VARCHAR AS token, idx AS analysis_group_idx, 'self' AS status
FROM r WHERE m IS NULL OR trim(m) = ''
UNION ALL
SELECT requested_idx, position, token,
  CASE WHEN digits AND found IS NOT NULL THEN found END,
  CASE WHEN NOT digits THEN 'bad' WHEN found IS NULL THEN 'unknown'
       WHEN position > first_pos THEN 'repeat' ELSE 'child' END
FROM known
"""

REPORT_CTES = FACT_CTES + """,
svc AS (
  SELECT service_idx,
         CASE WHEN len(sp) = 1 THEN sp[1].value END AS species,
         CASE WHEN len(so) = 1 THEN so[1].value END AS service_output,
         len(sp) > 1 OR len(so) > 1 AS conflict
  FROM (SELECT idx AS service_idx,
               list_filter(descriptors, lambda x: x.domain = 'Species') AS sp,
               list_filter(descriptors, lambda x: x.domain = 'Service_output') AS so
        FROM service)
),
conflict_groups AS (
  SELECT g.idx FROM analysis_group g JOIN svc ON svc.service_idx = g.fk_service_idx WHERE svc.conflict
),
summ AS (
  SELECT s.analysis_group_idx, s.library_idx, l.name AS library_name, ls.delivery_name_array,
         k.kit_array, l.request_library_size, l.library_size,
         CASE WHEN l.library_output IS NULL THEN NULL ELSE
           format('{:,}', ((CAST(l.library_output * 10000 AS HUGEINT) * 2 + 100) // 200) // 100) || '.' ||
           lpad(CAST(((CAST(l.library_output * 10000 AS HUGEINT) * 2 + 100) // 200) % 100 AS VARCHAR), 2, '0')
         END AS library_output,
         y.real_output, y.totalreads, y.totalbases, y.planned_output, r.readlength_array, q.n_rate,
         q.q30_more_bases_rate_r1, q.q30_more_bases_rate_r2, q.q20_more_bases_rate_r1,
         q.q20_more_bases_rate_r2, q.qc_result, la.fastqc_array, lo.rawdata_path_array,
         eg.service_idx
  FROM sums s
  JOIN library l ON l.idx = s.library_idx
  JOIN eg ON eg.g = s.analysis_group_idx
  LEFT JOIN lsamples ls ON ls.library_idx = s.library_idx
  LEFT JOIN kits k ON k.analysis_group_idx = s.analysis_group_idx AND k.library_idx = s.library_idx
  LEFT JOIN rls r ON r.analysis_group_idx = s.analysis_group_idx AND r.library_idx = s.library_idx
  LEFT JOIN lanes la ON la.analysis_group_idx = s.analysis_group_idx AND la.library_idx = s.library_idx
  LEFT JOIN locs lo ON lo.analysis_group_idx = s.analysis_group_idx AND lo.library_idx = s.library_idx
  JOIN yld y ON y.analysis_group_idx = s.analysis_group_idx AND y.library_idx = s.library_idx
  JOIN quality q ON q.analysis_group_idx = s.analysis_group_idx AND q.library_idx = s.library_idx
),
report AS (
  SELECT d.analysis_group_idx, d.library_idx,
    row_number() OVER (PARTITION BY d.analysis_group_idx
      ORDER BY m.library_name ASC NULLS FIRST, d.library_idx ASC NULLS FIRST,
               d.request_trimming ASC NULLS FIRST, d.request_read ASC NULLS FIRST,
               d.status ASC NULLS FIRST) AS row_no,
    m.library_name, m.delivery_name_array, m.kit_array,
    CASE WHEN m.library_idx IS NOT NULL THEN svc.species END AS species,
    m.request_library_size, m.library_size,
    CASE WHEN m.library_idx IS NOT NULL THEN svc.service_output END AS service_output,
    m.library_output, m.real_output, m.totalreads, m.readlength_array,
    d.request_trimming, d.request_read, d.status, m.n_rate,
    m.q30_more_bases_rate_r1, m.q30_more_bases_rate_r2, m.q20_more_bases_rate_r1,
    m.q20_more_bases_rate_r2, m.qc_result, m.fastqc_array, m.rawdata_path_array
  FROM (SELECT g.idx AS analysis_group_idx, g.fk_service_idx, dd.fk_library_idx AS library_idx,
               dd.request_trimming, dd.request_read, dd.status
        FROM analysis_group g JOIN auto_delivery_group_detail dd
          ON dd.fk_auto_delivery_group_idx = g.fk_auto_delivery_group_idx
        WHERE g.idx NOT IN (SELECT idx FROM conflict_groups)) d
  LEFT JOIN summ m ON m.analysis_group_idx = d.analysis_group_idx AND m.library_idx = d.library_idx
  LEFT JOIN svc ON svc.service_idx = d.fk_service_idx
)
"""

DELIVERY_REPORT_SQL = "WITH " + REPORT_CTES + "SELECT * EXCLUDE (library_idx) FROM report"

MERGED_DELIVERY_REPORTS_SQL = "WITH " + REPORT_CTES + """,
expansion AS (""" + EXPAND_MERGED_GROUPS_SQL + """)
SELECT e.requested_idx, r.*
FROM expansion e JOIN report r ON r.analysis_group_idx = e.analysis_group_idx
WHERE e.status IN ('self', 'child')
"""

LIBRARY_QC_SUMMARY_SQL = "WITH " + REPORT_CTES + """,
cls AS (""" + PROJECT_CUSTOMER_CLASSES_SQL + """),
svc_class AS (
  SELECT s.idx AS service_idx, coalesce(c.top_class, 'unknown') AS customer_class
  FROM service s LEFT JOIN cls c ON c.project_idx = s.fk_project_idx
),
only_samples AS (""" + SAMPLE_ONLY_ANALYSES_SQL + """),
rows AS (
  SELECT analysis_group_idx, library_idx, library_name, delivery_name_array, kit_array, service_idx,
         library_output, request_library_size, library_size,
         format('{:,}', ((CAST(planned_output * 10000 AS HUGEINT) * 2 + 100) // 200) // 100) || '.' ||
           lpad(CAST(((CAST(planned_output * 10000 AS HUGEINT) * 2 + 100) // 200) % 100 AS VARCHAR), 2, '0')
           AS planned_output,
         real_output, totalbases, totalreads, readlength_array, fastqc_array, rawdata_path_array,
         n_rate, q30_more_bases_rate_r1, q30_more_bases_rate_r2, q20_more_bases_rate_r1,
         q20_more_bases_rate_r2, qc_result
  FROM summ
  UNION ALL
  SELECT DISTINCT analysis_group_idx, NULL, NULL, delivery_name, NULL, service_idx, NULL, NULL, NULL,
         NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
  FROM only_samples
)
SELECT rows.*, sc.customer_class,
       CASE WHEN rows.library_idx IS NOT NULL THEN svc.species END AS species,
       CASE WHEN rows.library_idx IS NOT NULL THEN svc.service_output END AS service_output
FROM rows
LEFT JOIN svc_class sc ON sc.service_idx = rows.service_idx
LEFT JOIN svc ON svc.service_idx = rows.service_idx
WHERE rows.analysis_group_idx NOT IN (SELECT idx FROM conflict_groups)
"""

FLOW_CELL_FAILURE_IMPACT_SQL = "WITH " + FACT_CTES + """,
cells AS (
  SELECT run_group_idx, analysis_group_idx, library_idx, CAST(sum(totalbases) AS BIGINT) AS lost_bases
  FROM ef GROUP BY ALL
),
others AS (
  SELECT c.run_group_idx, c.analysis_group_idx, c.library_idx, sum(e.totalbases) AS tb,
         sum(b1x) AS b1x, sum(b2x) AS b2x,
         sum(q30_more_bases_R1) AS q30a, sum(q30_more_bases_R2) AS q30b,
         sum(q20_more_bases_R1) AS q20a, sum(q20_more_bases_R2) AS q20b,
         coalesce(upper(min({'k': e.run_group_idx, 'r': read}).r) LIKE '%PE%', false) AS paired
  FROM cells c JOIN ef e ON e.analysis_group_idx = c.analysis_group_idx AND e.library_idx = c.library_idx
                        AND e.run_group_idx <> c.run_group_idx
  GROUP BY ALL
),
without AS (
  SELECT run_group_idx, analysis_group_idx, library_idx, CAST(tb AS BIGINT) AS left_bases,
         CASE WHEN tb IS NULL THEN NULL
              WHEN coalesce(b1x > 0 AND q30a * 1000000 >= 80 * b1x AND q20a * 1000000 >= 90 * b1x
                            AND (NOT paired OR (b2x > 0 AND q30b * 1000000 >= 80 * b2x
                                                AND q20b * 1000000 >= 90 * b2x)), false)
              THEN '합격' ELSE '불합격' END AS qc_result_without
  FROM others
)
SELECT run_group_idx, analysis_group_idx, library_idx, lost_bases, left_bases, qc_result,
       qc_result_without, qc_result IS DISTINCT FROM qc_result_without AS changes
FROM cells JOIN quality USING (analysis_group_idx, library_idx)
LEFT JOIN without USING (run_group_idx, analysis_group_idx, library_idx)
"""

ORDERED_OUTPUT_REACHED_SQL = "WITH " + FACT_CTES + """,
arrivals AS (
  SELECT analysis_group_idx, library_idx, s.created_at AS t, f.seq_idx, coalesce(s.totalbases, 0) AS bases
  FROM facts f JOIN seq s ON s.idx = f.seq_idx
),
moments AS (
  SELECT analysis_group_idx, library_idx, t, sum(bases) AS bases FROM arrivals GROUP BY ALL
),
grown AS (
  SELECT *, sum(bases) OVER (PARTITION BY analysis_group_idx, library_idx ORDER BY t) AS so_far FROM moments
),
reached AS (
  SELECT analysis_group_idx, library_idx, any_value(l.library_output) AS library_output,
         min(t) AS first_output_at, min(t) FILTER (so_far >= l.library_output * 1000000000) AS reached_at
  FROM grown JOIN library l ON l.idx = library_idx GROUP BY ALL
)
SELECT r.analysis_group_idx, r.library_idx, library_output, first_output_at, reached_at,
       CASE WHEN reached_at IS NOT NULL THEN count(DISTINCT seq_idx) FILTER (t <= reached_at) END AS seqs_needed,
       CASE WHEN reached_at IS NOT NULL THEN
         CAST(coalesce(sum(bases) FILTER (t > reached_at), 0) AS BIGINT) END AS later_bases
FROM reached r JOIN arrivals a USING (analysis_group_idx, library_idx)
GROUP BY r.analysis_group_idx, r.library_idx, library_output, first_output_at, reached_at
"""

DELIVERY_RELEASE_SQL = "WITH " + REPORT_CTES + """,
waiting AS (
  SELECT DISTINCT fk_auto_delivery_group_idx AS delivery_group_idx, fk_library_idx AS library_idx
  FROM auto_delivery_group_detail WHERE status = '대기'
),
asked AS (
  SELECT w.*, g.idx AS analysis_group_idx FROM waiting w JOIN analysis_group g ON g.fk_auto_delivery_group_idx = w.delivery_group_idx
),
judged AS (
  SELECT a.delivery_group_idx, a.library_idx,
         bool_and(q.qc_result IS NULL OR q.qc_result = '불합격'
                  OR coalesce(CAST(l.library_output AS DECIMAL(38,9)) > CAST(y.totalbases AS DECIMAL(29,0)) * 0.000000001, false)) AS again
  FROM asked a JOIN quality q USING (analysis_group_idx, library_idx) JOIN yld y USING (analysis_group_idx, library_idx)
  JOIN library l ON l.idx = a.library_idx GROUP BY ALL
),
stored AS (
  SELECT DISTINCT p.library_idx, f.directory FROM pairs p JOIN sample s ON s.idx = p.sample_idx
  JOIN rawdata_file f ON starts_with(f.name, trim(s.delivery_name, ' ') || '_')
  WHERE trim(s.delivery_name, ' ') <> '' AND f.size > 0 AND ends_with(f.name, '.gz')
),
lacking AS (
  SELECT DISTINCT a.delivery_group_idx, a.library_idx FROM asked a JOIN ef e USING (analysis_group_idx, library_idx)
  WHERE NOT EXISTS (SELECT 1 FROM stored t WHERE t.library_idx = e.library_idx AND t.directory = rtrim(e.path, ' '))
),
blocked AS (
  SELECT w.*, CASE WHEN j.again IS NULL THEN 'no output' WHEN j.again THEN 'resequence'
                   WHEN k.library_idx IS NOT NULL THEN 'missing file' END AS blocker
  FROM waiting w LEFT JOIN judged j USING (delivery_group_idx, library_idx) LEFT JOIN lacking k USING (delivery_group_idx, library_idx)
)
SELECT b.*, NOT EXISTS (SELECT 1 FROM blocked o WHERE o.delivery_group_idx = b.delivery_group_idx AND o.blocker IS NOT NULL)
            AND NOT EXISTS (SELECT 1 FROM analysis_group g JOIN conflict_groups c ON c.idx = g.idx
                            WHERE g.fk_auto_delivery_group_idx = b.delivery_group_idx) AS release
FROM blocked b
"""
