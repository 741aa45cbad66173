"""Reference SQL (DuckDB dialect) stating what some jobs return, over the input tables as views.

Each constant is a plain, brute-force statement of one job's result (for
example, the nearest-visit index computed from every imaging/clinical pair),
used by the tests to check the distributed implementation on small data.
"""

FILE_NAME_FIELDS_SQL = r"""
WITH p AS (SELECT DISTINCT path FROM report_files),
b AS (SELECT path, regexp_extract(path, '([^/]*)$', 1) AS base FROM p)
SELECT path,
       split_part(path, '/', 1) AS folder,
       CASE WHEN regexp_matches(base, '(?i)ADC[0-9]+') THEN 'ADC' || regexp_extract(base, '(?i)ADC([0-9]+)', 1) END AS subject,
       CASE WHEN regexp_matches(base, '(?i)(AV[0-9]+|PiB|Tau|Abeta)') THEN upper(regexp_extract(base, '(?i)(AV[0-9]+|PiB|Tau|Abeta)', 1)) END AS tracer_raw,
       CASE WHEN upper(regexp_extract(base, '(?i)(AV[0-9]+|PiB|Tau|Abeta)', 1)) LIKE 'AV%'
              OR upper(regexp_extract(base, '(?i)(AV[0-9]+|PiB|Tau|Abeta)', 1)) = 'TAU' THEN 'AV1451'
            WHEN upper(regexp_extract(base, '(?i)(AV[0-9]+|PiB|Tau|Abeta)', 1)) IN ('PIB', 'ABETA') THEN 'PIB' END AS tracer,
       CASE WHEN length(regexp_extract(base, '_([0-9]+)_', 1)) = 8
            THEN CAST(try_strptime(regexp_extract(base, '_([0-9]+)_', 1), '%Y%m%d') AS DATE) END AS image_date
FROM b
"""

CURRENT_REPORTS_SQL = r"""
SELECT path, arg_max(folder, landed_at) AS folder, max(landed_at) AS landed_at, min(landed_at) AS first_landed_at,
       arg_max(body, landed_at) AS body, count(*) AS deliveries, count(DISTINCT body) AS bodies
FROM report_files GROUP BY path
"""

DUPLICATE_DELIVERIES_SQL = r"""
SELECT path, count(*) AS rows, count(DISTINCT landed_at) AS landings, count(DISTINCT body) AS bodies,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at, count(DISTINCT body) > 1 AS changed
FROM report_files GROUP BY path HAVING count(*) >= 2
"""

FILE_NAME_PROBLEMS_SQL = r"""
WITH f AS (""" + FILE_NAME_FIELDS_SQL + r""")
SELECT path, 'missing_subject' AS reason FROM f WHERE subject IS NULL
UNION ALL SELECT path, 'missing_tracer' FROM f WHERE tracer_raw IS NULL
UNION ALL SELECT path, 'unknown_tracer' FROM f WHERE tracer_raw IS NOT NULL AND tracer IS NULL
UNION ALL SELECT path, 'noncanonical_tracer' FROM f WHERE tracer IS NOT NULL AND tracer <> tracer_raw
UNION ALL SELECT path, 'missing_date' FROM f WHERE image_date IS NULL
"""

REGISTRY_KEYS_SQL = r"""
SELECT record_id, printf('SIT%06d', record_id) AS regist_key FROM registry
"""

REGISTRY_SUBJECTS_SQL = r"""
SELECT record_id, adc_sub_id AS adc_sub_id_raw,
       regexp_replace(adc_sub_id, '^(.*?)ADC0([0-9])', '\1ADC\2') AS adc_sub_id
FROM registry
"""

EXPORT_RULE_BREAKS_SQL = r"""
WITH dup AS (SELECT adc_sub_id FROM registry WHERE adc_sub_id IS NOT NULL GROUP BY adc_sub_id HAVING count(DISTINCT record_id) > 1)
SELECT 'registry' AS source, CAST(record_id AS VARCHAR) AS row_key, 'null_subject' AS reason FROM registry WHERE adc_sub_id IS NULL
UNION ALL SELECT 'registry', CAST(record_id AS VARCHAR), 'bad_subject' FROM registry
  WHERE adc_sub_id IS NOT NULL AND NOT regexp_full_match(adc_sub_id, 'ADC[0-9]+')
UNION ALL SELECT 'registry', CAST(record_id AS VARCHAR), 'duplicate_subject' FROM registry WHERE adc_sub_id IN (SELECT adc_sub_id FROM dup)
UNION ALL SELECT 'clinical_events', CAST(export_seq AS VARCHAR), 'undated_visit' FROM clinical_events
  WHERE redcap_event_name IN ('visit_info_arm_1', 'dmsc_only_arm_1') AND a1_form_dt IS NULL AND frmdatea1 IS NULL
UNION ALL SELECT 'clinical_events', CAST(export_seq AS VARCHAR), 'unknown_event' FROM clinical_events
  WHERE redcap_event_name NOT IN ('subject_data_arm_1', 'visit_info_arm_1', 'biomarker_arm_1', 'dmsc_only_arm_1')
UNION SELECT 'imaging_visits', CAST(record_id AS VARCHAR) || ':' || CAST(redcap_repeat_instance AS VARCHAR), 'null_subject'
  FROM imaging_visits WHERE adc_sub_id IS NULL
UNION SELECT 'imaging_visits', CAST(record_id AS VARCHAR) || ':' || CAST(redcap_repeat_instance AS VARCHAR), 'undated_visit'
  FROM imaging_visits WHERE abeta_visit_dt IS NULL AND tau_visit_dt IS NULL
"""

NUMERIC_COLUMN_PROFILE_SQL = r"""
WITH v AS (
  SELECT 'project' AS column_name, project AS x FROM clinical_events
  UNION ALL SELECT 'redcap_event_name', redcap_event_name FROM clinical_events
  UNION ALL SELECT 'adc_sub_id', adc_sub_id FROM clinical_events
  UNION ALL SELECT 'site', site FROM clinical_events
  UNION ALL SELECT 'form_ver_num', form_ver_num FROM clinical_events
), c AS (
  SELECT column_name, count(x) AS n_values,
         count(*) FILTER (WHERE regexp_full_match(x, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*')) AS n_numeric
  FROM v GROUP BY column_name
)
SELECT column_name, n_values, n_numeric, n_numeric > 0 AS is_numeric,
       CASE WHEN n_numeric > 0 THEN n_values - n_numeric ELSE 0 END AS n_lost
FROM c
"""

DUPLICATE_IMAGING_VISITS_SQL = r"""
SELECT record_id, adc_sub_id, abeta_visit_dt, tau_visit_dt, list_sort(list(redcap_repeat_instance)) AS instances
FROM imaging_visits GROUP BY record_id, adc_sub_id, abeta_visit_dt, tau_visit_dt HAVING count(*) >= 2
"""

REGISTERED_IMAGING_VISITS_SQL = r"""
SELECT * FROM imaging_visits i
WHERE i.adc_sub_id IS NOT NULL AND i.adc_sub_id IN (
  SELECT regexp_replace(adc_sub_id, '^(.*?)ADC0([0-9])', '\1ADC\2') FROM registry WHERE adc_sub_id IS NOT NULL)
"""

SUBJECT_LEVEL_COLUMNS_SQL = r"""
WITH p AS (SELECT project, bool_or(redcap_event_name = 'dmsc_only_arm_1') AS has_dmsc FROM clinical_events GROUP BY project),
s AS (SELECT e.* FROM clinical_events e JOIN p USING (project)
      WHERE redcap_event_name = CASE WHEN has_dmsc THEN 'dmsc_only_arm_1' ELSE 'subject_data_arm_1' END)
SELECT project, 'redcap_event_name' AS column_name FROM s GROUP BY project HAVING count(redcap_event_name) > 0
UNION ALL SELECT project, 'redcap_repeat_instance' FROM s GROUP BY project HAVING count(redcap_repeat_instance) > 0
UNION ALL SELECT project, 'adc_sub_id' FROM s GROUP BY project HAVING count(adc_sub_id) > 0
UNION ALL SELECT project, 'site' FROM s GROUP BY project HAVING count(site) > 0
UNION ALL SELECT project, 'form_ver_num' FROM s GROUP BY project HAVING count(form_ver_num) > 0
UNION ALL SELECT project, 'a1_form_dt' FROM s GROUP BY project HAVING count(a1_form_dt) > 0
UNION ALL SELECT project, 'frmdatea1' FROM s GROUP BY project HAVING count(frmdatea1) > 0
"""

FILLED_CLINICAL_EVENTS_SQL = r"""
WITH sl AS (""" + SUBJECT_LEVEL_COLUMNS_SQL + r""")
SELECT export_seq, project, record_id,
""" + ",\n".join(
    "  CASE WHEN EXISTS (SELECT 1 FROM sl WHERE sl.project = e.project AND sl.column_name = '{c}') "
    "THEN last_value({c} IGNORE NULLS) OVER w ELSE {c} END AS {c}".format(c=c)
    for c in ["redcap_event_name", "redcap_repeat_instance", "adc_sub_id", "site", "form_ver_num", "a1_form_dt", "frmdatea1"]
) + r"""
FROM clinical_events e
WINDOW w AS (PARTITION BY project, record_id ORDER BY export_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

DATED_VISITS_SQL = r"""
WITH f AS (""" + FILLED_CLINICAL_EVENTS_SQL + r"""),
d AS (SELECT *, CASE project WHEN 'UDS3' THEN a1_form_dt WHEN 'UDS4' THEN frmdatea1 END AS visit_dt FROM f),
k AS (SELECT * FROM d WHERE visit_dt IS NOT NULL),
p AS (SELECT project, bool_or(redcap_event_name = 'dmsc_only_arm_1') AS has_dmsc,
             bool_or(redcap_event_name = 'visit_info_arm_1') AS has_visit FROM k GROUP BY project)
SELECT project AS version, export_seq, record_id, redcap_event_name, redcap_repeat_instance, adc_sub_id, site,
       CASE WHEN regexp_full_match(form_ver_num, '[0-9.]+') THEN 'V' || form_ver_num ELSE form_ver_num END AS form_ver_num,
       visit_dt,
       CASE project WHEN 'UDS3' THEN 'V3.1' WHEN 'UDS4' THEN 'V4' END AS formver
FROM k JOIN p USING (project)
WHERE CASE WHEN has_dmsc THEN redcap_event_name = 'dmsc_only_arm_1'
           WHEN has_visit THEN redcap_event_name = 'visit_info_arm_1' ELSE TRUE END
"""

IMAGING_CLINICAL_PAIRS_SQL = r"""
WITH iv AS (""" + REGISTERED_IMAGING_VISITS_SQL + r"""),
dv AS (""" + DATED_VISITS_SQL + r""")
SELECT dv.version, iv.record_id AS image_record_id, iv.redcap_repeat_instance AS image_instance, iv.adc_sub_id,
       iv.abeta_visit_dt, iv.tau_visit_dt, dv.export_seq AS nacc_export_seq, dv.record_id AS nacc_record_id,
       dv.redcap_repeat_instance AS nacc_instance, dv.visit_dt,
       CAST(abs(dv.visit_dt - iv.abeta_visit_dt) AS INTEGER) AS abeta_days,
       CAST(abs(dv.visit_dt - iv.tau_visit_dt) AS INTEGER) AS tau_days
FROM iv JOIN dv ON iv.adc_sub_id = dv.adc_sub_id
WHERE dv.version IN ('UDS3', 'UDS4')
"""

NEAREST_VISIT_GAP_SQL = r"""
WITH iv AS (""" + REGISTERED_IMAGING_VISITS_SQL + r"""),
pr AS (""" + IMAGING_CLINICAL_PAIRS_SQL + r"""),
v AS (SELECT * FROM (VALUES ('UDS3'), ('UDS4')) t(version))
SELECT v.version, iv.record_id AS image_record_id, iv.redcap_repeat_instance AS image_instance, iv.adc_sub_id,
       count(pr.nacc_export_seq) AS pairs, min(pr.abeta_days) AS min_abeta_days, min(pr.tau_days) AS min_tau_days
FROM iv CROSS JOIN v
LEFT JOIN pr ON pr.version = v.version AND pr.image_record_id = iv.record_id AND pr.image_instance = iv.redcap_repeat_instance
GROUP BY ALL
"""

# Brute force over all pairs: per imaging visit, flag the pairs at the least distance.
NEAREST_VISIT_INDEX_SQL = r"""
WITH iv AS (""" + REGISTERED_IMAGING_VISITS_SQL + r"""),
dv AS (""" + DATED_VISITS_SQL + r"""),
pr AS (
  SELECT dv.version, iv.record_id AS image_record_id, iv.redcap_repeat_instance AS image_instance, iv.adc_sub_id,
         iv.abeta_visit_dt, iv.tau_visit_dt, dv.export_seq AS nacc_export_seq, dv.record_id AS nacc_record_id,
         dv.redcap_repeat_instance AS nacc_instance, dv.visit_dt, iv.redcap_event_name AS image_event,
         dv.redcap_event_name AS nacc_event, dv.form_ver_num, dv.formver,
         abs(dv.visit_dt - iv.abeta_visit_dt) AS ad, abs(dv.visit_dt - iv.tau_visit_dt) AS td
  FROM iv JOIN dv ON iv.adc_sub_id = dv.adc_sub_id WHERE dv.version IN ('UDS3', 'UDS4')),
fl AS (
  SELECT *,
    CASE WHEN count(*) OVER g = count(ad) OVER g THEN ad = min(ad) OVER g END AS abeta_nearest,
    CASE WHEN count(*) OVER g = count(td) OVER g THEN td = min(td) OVER g END AS tau_nearest,
    row_number() OVER (PARTITION BY version, image_record_id, image_instance ORDER BY nacc_instance NULLS FIRST, nacc_export_seq) AS rn
  FROM pr WINDOW g AS (PARTITION BY version, image_record_id, image_instance)),
fb AS (
  SELECT *, bool_and(abeta_nearest IS NULL AND tau_nearest IS NULL) OVER (PARTITION BY version, image_record_id, image_instance) AS all_null
  FROM fl)
SELECT version, image_record_id, image_instance, adc_sub_id, abeta_visit_dt, tau_visit_dt, nacc_export_seq,
       nacc_record_id, nacc_instance, visit_dt, image_event, nacc_event, form_ver_num, formver,
       CASE WHEN all_null AND rn = 1 THEN TRUE ELSE abeta_nearest END AS abeta_nearest,
       CASE WHEN all_null AND rn = 1 THEN TRUE ELSE tau_nearest END AS tau_nearest
FROM fb
WHERE (all_null AND rn = 1) OR abeta_nearest OR tau_nearest
"""

NEAREST_VISIT_INDEX_WITH_UNPAIRED_SQL = r"""
WITH iv AS (""" + REGISTERED_IMAGING_VISITS_SQL + r"""),
dv AS (""" + DATED_VISITS_SQL + r"""),
v AS (SELECT * FROM (VALUES ('UDS3', 'V3.1'), ('UDS4', 'V4')) t(version, formver))
SELECT * FROM (""" + NEAREST_VISIT_INDEX_SQL + r""")
UNION ALL
SELECT v.version, iv.record_id, iv.redcap_repeat_instance, iv.adc_sub_id, iv.abeta_visit_dt, iv.tau_visit_dt,
       NULL, NULL, NULL, NULL, iv.redcap_event_name, NULL, NULL, v.formver, TRUE, TRUE
FROM iv CROSS JOIN v
WHERE NOT EXISTS (SELECT 1 FROM dv WHERE dv.version = v.version AND dv.adc_sub_id = iv.adc_sub_id)
"""

LANDING_DAILY_COUNTS_SQL = r"""
WITH l AS (SELECT path, landed_at, any_value(folder) AS folder, count(*) AS n FROM report_files GROUP BY path, landed_at),
f AS (SELECT path, min(landed_at) AS first_at FROM report_files GROUP BY path),
x AS (
  SELECT l.*, CAST(timezone('UTC', l.landed_at) AS DATE) AS land_date, l.landed_at > f.first_at AS redelivery,
         CASE WHEN length(regexp_extract(regexp_extract(l.path, '([^/]*)$', 1), '_([0-9]+)_', 1)) = 8
              THEN CAST(try_strptime(regexp_extract(regexp_extract(l.path, '([^/]*)$', 1), '_([0-9]+)_', 1), '%Y%m%d') AS DATE)
         END AS name_date
  FROM l JOIN f USING (path))
SELECT land_date, folder, sum(n) AS files, sum(n) - count(*) AS repeats,
       count(*) FILTER (WHERE redelivery) AS redeliveries,
       count(*) FILTER (WHERE name_date IS NOT NULL AND land_date - name_date >= 90) AS late
FROM x GROUP BY land_date, folder
"""

ORACLE_SQL: dict[str, str] = {
    "duplicate_deliveries": DUPLICATE_DELIVERIES_SQL,
    "landing_daily_counts": LANDING_DAILY_COUNTS_SQL,
    "file_name_fields": FILE_NAME_FIELDS_SQL,
    "audit_file_names": FILE_NAME_PROBLEMS_SQL,
    "registry_keys": REGISTRY_KEYS_SQL,
    "registry_subjects": REGISTRY_SUBJECTS_SQL,
    "validate_study_exports": EXPORT_RULE_BREAKS_SQL,
    "numeric_column_profile": NUMERIC_COLUMN_PROFILE_SQL,
    "audit_duplicate_imaging_visits": DUPLICATE_IMAGING_VISITS_SQL,
    "imaging_visits_in_registry": REGISTERED_IMAGING_VISITS_SQL,
    "subject_level_columns": SUBJECT_LEVEL_COLUMNS_SQL,
    "clinical_events_filled": FILLED_CLINICAL_EVENTS_SQL,
    "dated_visits": DATED_VISITS_SQL,
    "imaging_clinical_pairs": IMAGING_CLINICAL_PAIRS_SQL,
    "nearest_visit_gap": NEAREST_VISIT_GAP_SQL,
    "visit_index_nacc": NEAREST_VISIT_INDEX_SQL,
    "visit_index_imaging": NEAREST_VISIT_INDEX_WITH_UNPAIRED_SQL,
}
