"""Reference SQL (DuckDB dialect) stating what the report queries return.

Each constant is a complete query over the source tables registered as views
under their names (group_xref, experience, utilization, utilization_log,
manifests, inline_reports), with the default settings: valuation date
2026-07-28, roster systems WYN and GEN, threshold 5, look-back 183 days. The
tests run each one in DuckDB and compare it with the Spark job, row for row.
The request pipeline is shared as a chain of common table expressions.
"""

from __future__ import annotations

# Shared steps: parse manifests, validate, resolve windows, customers, roster,
# scopes and member numbers, and gather the facts in scope.
PIPELINE = r"""
parsed AS (
  SELECT manifest_id, received_at, uploaded_by, body,
         CASE WHEN json_valid(body) THEN json_extract(body, '$.batchdata') END AS bd
  FROM manifests
),
readable AS (SELECT * FROM parsed WHERE json_type(bd) = 'ARRAY'),
req_json AS (
  SELECT manifest_id, CAST(i AS INTEGER) AS set_id, json_extract(bd, '$[' || i || ']') AS r
  FROM readable, range(CAST(json_array_length(bd) AS BIGINT)) AS t(i)
),
requests AS (
  SELECT manifest_id, set_id,
         CASE json_type(r, '$.grpnums')
              WHEN 'VARCHAR' THEN [json_extract_string(r, '$.grpnums')]
              WHEN 'ARRAY' THEN CAST(json_extract(r, '$.grpnums') AS VARCHAR[]) END AS grpnums,
         CASE WHEN json_type(r, '$.fromdate') = 'VARCHAR' THEN json_extract_string(r, '$.fromdate') END AS fromdate,
         CASE WHEN json_type(r, '$.thrudate') = 'VARCHAR' THEN json_extract_string(r, '$.thrudate') END AS thrudate,
         CASE WHEN json_type(r, '$.title') = 'VARCHAR' THEN json_extract_string(r, '$.title') END AS title,
         coalesce(json_type(r, '$.runSeparate') = 'BOOLEAN' AND CAST(json_extract(r, '$.runSeparate') AS BOOLEAN), false) AS run_separate,
         CASE WHEN json_type(r, '$.reportType') = 'VARCHAR' THEN json_extract_string(r, '$.reportType') END AS report_type
  FROM req_json
),
checked AS (
  SELECT *, upper(coalesce(report_type, 'B')) AS rtype,
         coalesce(regexp_matches(thrudate, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
                  AND try_strptime(thrudate, '%Y-%m-%d') IS NOT NULL, false) AS thru_ok,
         coalesce(regexp_matches(fromdate, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
                  AND try_strptime(fromdate, '%Y-%m-%d') IS NOT NULL, false) AS from_ok
  FROM requests
),
validated AS (
  SELECT manifest_id, set_id, grpnums, fromdate, thrudate, title, run_separate, rtype AS report_type,
         CASE WHEN grpnums IS NULL THEN 'Unknown Groups'
              WHEN rtype NOT IN ('B', 'E', 'U') THEN 'Unknown Groups'
              WHEN thrudate IS NOT NULL AND NOT thru_ok AND fromdate IS NULL THEN 'Unknown Groups'
              WHEN thrudate IS NOT NULL AND NOT thru_ok THEN 'Could not run REPORTSET'
              WHEN thrudate IS NOT NULL AND fromdate IS NOT NULL AND NOT from_ok THEN 'Could not run REPORTSET' END AS failure,
         CASE WHEN grpnums IS NULL THEN 'group list missing or not a list of strings'
              WHEN rtype NOT IN ('B', 'E', 'U') THEN 'unknown report type'
              WHEN thrudate IS NOT NULL AND NOT thru_ok AND fromdate IS NULL THEN 'invalid thru date without from date'
              WHEN thrudate IS NOT NULL AND NOT thru_ok THEN 'invalid thru date'
              WHEN thrudate IS NOT NULL AND fromdate IS NOT NULL AND NOT from_ok THEN 'invalid from date' END AS error
  FROM checked
),
thru AS (
  SELECT *, CASE WHEN thrudate IS NULL
                 THEN CAST(date_trunc('quarter', DATE '2026-07-28' - INTERVAL 1 MONTH) - INTERVAL 1 DAY AS DATE)
                 ELSE CAST(strptime(thrudate, '%Y-%m-%d') AS DATE) END AS thru_date
  FROM validated WHERE failure IS NULL
),
valid AS (
  SELECT *, year(from_date) AS from_year, year(thru_date) AS thru_year
  FROM (SELECT *, CASE WHEN thrudate IS NULL OR fromdate IS NULL THEN make_date(year(thru_date) - 2, 1, 1)
                       ELSE CAST(strptime(fromdate, '%Y-%m-%d') AS DATE) END AS from_date FROM thru)
),
groups AS (
  SELECT DISTINCT manifest_id, set_id, g AS grpnum
  FROM (SELECT manifest_id, set_id, unnest(grpnums) AS g FROM valid) WHERE g IS NOT NULL
),
uids AS (
  SELECT DISTINCT g.manifest_id, g.set_id, x.grpuid FROM groups g JOIN group_xref x ON x.grpnum = g.grpnum
),
roster_uids AS (
  SELECT DISTINCT g.manifest_id, g.set_id, x.grpuid FROM groups g JOIN group_xref x ON x.grpnum = g.grpnum
  WHERE x.system IN ('WYN', 'GEN')
),
roster AS (
  SELECT ru.manifest_id, ru.set_id, x.system, x.grpnum, x.grpuid, x.prmsystem, x.prmgrpnum,
         regexp_replace(replace(replace(x.prmgrpname, '/', ' '), '''', ' '), '\([A-Za-z]{2}\)', '', 'g') AS prmgrpname
  FROM roster_uids ru JOIN group_xref x ON x.grpuid = ru.grpuid
  WHERE x.grpnum = x.prmgrpnum AND x.system = x.prmsystem
),
scope AS (
  SELECT v.manifest_id, v.set_id, -1 AS report_id, u.grpuid
  FROM valid v LEFT JOIN uids u ON u.manifest_id = v.manifest_id AND u.set_id = v.set_id
  UNION ALL
  SELECT manifest_id, set_id, CAST(dense_rank() OVER (PARTITION BY manifest_id, set_id ORDER BY grpuid) - 1 AS INTEGER), grpuid
  FROM (SELECT DISTINCT r.manifest_id, r.set_id, r.grpuid FROM roster r
        JOIN valid v ON v.manifest_id = r.manifest_id AND v.set_id = r.set_id WHERE v.run_separate)
),
members AS (
  SELECT s.manifest_id, s.set_id, s.report_id, s.grpuid, x.system, x.grpnum
  FROM scope s JOIN group_xref x ON x.grpuid = s.grpuid
),
exp_facts AS (
  SELECT m.manifest_id, m.set_id, m.report_id, m.grpuid, e.grpnum, e.lob, e.lobdesc, e.expyr,
         e.earnedprem, e.incclaims, e.incurred_date, e.inforce_certs
  FROM members m
  JOIN valid v ON v.manifest_id = m.manifest_id AND v.set_id = m.set_id
  JOIN experience e ON e.grpnum = m.grpnum
  WHERE v.report_type IN ('B', 'E') AND e.expyr BETWEEN v.from_year AND v.thru_year
),
exp_totals AS (
  SELECT manifest_id, set_id, report_id, lob, lobdesc, expyr,
         CASE WHEN report_id <> -1 THEN max(grpuid) END AS grpuid,
         CAST(coalesce(sum(earnedprem), 0) AS DECIMAL(28, 2)) AS earned_premium,
         CAST(coalesce(sum(incclaims), 0) AS DECIMAL(28, 2)) AS incurred_claims
  FROM exp_facts WHERE lob IS NOT NULL AND lobdesc IS NOT NULL AND expyr IS NOT NULL
  GROUP BY manifest_id, set_id, report_id, lob, lobdesc, expyr
),
ratios AS (
  SELECT *, CASE WHEN earned_premium <> 0 THEN CAST(incurred_claims AS DOUBLE) / CAST(earned_premium AS DOUBLE) END AS loss_ratio
  FROM exp_totals
),
display AS (
  SELECT manifest_id, set_id, report_id, lob, lobdesc, expyr,
         '$' || format('{:,.2f}', earned_premium) AS premium_text,
         '$' || format('{:,.2f}', incurred_claims) AS claims_text,
         CASE WHEN earned_premium = 0 THEN CASE WHEN incurred_claims > 0 THEN 'inf%' WHEN incurred_claims < 0 THEN '-inf%' ELSE 'nan%' END
              ELSE format('{:,.2f}', loss_ratio * 100.0) || '%' END AS ratio_text
  FROM ratios
),
util_facts AS (
  SELECT m.manifest_id, m.set_id, m.report_id, m.grpuid, u.grpnum, u.lob, u.lobdesc, u.benefitdescription, u.utilization
  FROM members m
  JOIN valid v ON v.manifest_id = m.manifest_id AND v.set_id = m.set_id
  JOIN utilization u ON u.grpnum = m.grpnum
  WHERE v.report_type IN ('B', 'U')
),
util_totals AS (
  SELECT manifest_id, set_id, report_id, lob, lobdesc, benefitdescription,
         CASE WHEN report_id <> -1 THEN max(grpuid) END AS grpuid,
         CAST(coalesce(sum(utilization), 0) AS BIGINT) AS utilization
  FROM util_facts WHERE lob IS NOT NULL AND lobdesc IS NOT NULL AND benefitdescription IS NOT NULL
  GROUP BY manifest_id, set_id, report_id, lob, lobdesc, benefitdescription
),
bucketed AS (
  SELECT manifest_id, set_id, report_id, lob, lobdesc, label, CAST(sum(utilization) AS BIGINT) AS utilization,
         label = 'Other' AS is_other
  FROM (SELECT *, CASE WHEN utilization < 5 THEN 'Other' ELSE benefitdescription END AS label FROM util_totals)
  GROUP BY manifest_id, set_id, report_id, lob, lobdesc, label
),
util_groups AS (
  SELECT g.* FROM groups g JOIN valid v ON v.manifest_id = g.manifest_id AND v.set_id = g.set_id
  WHERE v.report_type IN ('B', 'U')
),
recent AS (
  SELECT g.manifest_id, g.set_id, l.grplist, l.runts, l.username
  FROM util_groups g JOIN utilization_log l ON l.grplist = g.grpnum
  WHERE l.runts >= TIMESTAMP '2026-01-26 00:00:00'
),
warnings AS (
  SELECT manifest_id, set_id, runts, username,
         'Report run on ' || strftime(runts, '%Y-%m-%d %H:%M:%S') || ' by ' || coalesce(username, 'None') AS warning
  FROM (SELECT *, row_number() OVER (PARTITION BY manifest_id, set_id ORDER BY runts DESC, username ASC NULLS LAST) AS rn FROM recent)
  WHERE rn = 1
),
names AS (SELECT manifest_id, set_id, grpuid, min(prmgrpname) AS name FROM roster GROUP BY manifest_id, set_id, grpuid),
req_names AS (SELECT manifest_id, set_id, count(*) AS n_uids, min(name) AS only_name FROM names GROUP BY manifest_id, set_id),
reports AS (
  SELECT DISTINCT manifest_id, set_id, report_id, CASE WHEN report_id <> -1 THEN grpuid END AS grpuid FROM scope
),
titles AS (
  SELECT s.manifest_id, s.set_id, s.report_id,
         CASE WHEN s.report_id = -1 THEN
              CASE WHEN rn.n_uids = 1 THEN coalesce(rn.only_name, 'Unknown Group')
                   ELSE coalesce(v.title, CASE WHEN len(v.grpnums) > 1 THEN 'Multiple Groups' ELSE 'Single Group' END) END
              ELSE coalesce(n.name, 'Unknown Group') END AS title
  FROM reports s
  JOIN valid v ON v.manifest_id = s.manifest_id AND v.set_id = s.set_id
  LEFT JOIN req_names rn ON rn.manifest_id = s.manifest_id AND rn.set_id = s.set_id
  LEFT JOIN names n ON n.manifest_id = s.manifest_id AND n.set_id = s.set_id AND n.grpuid = s.grpuid
  UNION ALL
  SELECT manifest_id, set_id, -1,
         CASE WHEN failure = 'Unknown Groups' THEN 'Unknown Groups'
              ELSE coalesce(title, CASE WHEN len(grpnums) > 1 THEN 'Multiple Groups' ELSE 'Single Group' END) END
  FROM validated WHERE failure IS NOT NULL
)
"""

READ_REQUESTS = "SELECT manifest_id, set_id, grpnums, fromdate, thrudate, title, run_separate, report_type FROM requests"
QUARANTINE_MANIFESTS = "SELECT manifest_id, received_at, uploaded_by FROM parsed WHERE bd IS NULL OR json_type(bd) <> 'ARRAY'"
VALIDATE_REQUESTS = "SELECT manifest_id, set_id, report_type, failure IS NULL AS valid, failure, error FROM validated"
REPORTING_WINDOW = "SELECT manifest_id, set_id, from_date, thru_date, from_year, thru_year FROM valid"
REQUESTED_GROUPS = "SELECT manifest_id, set_id, grpnum FROM groups"
SELECT_SECTIONS = """SELECT manifest_id, set_id, report_type, report_type IN ('B', 'E') AS has_experience,
  report_type IN ('B', 'U') AS has_utilization FROM valid"""
ABBREVIATE_KEYS = """SELECT manifest_id, set_id,
  CASE WHEN len(grpnums) <= 4 THEN array_to_string(grpnums, ', ')
       ELSE array_to_string(grpnums[1:3], ', ') || ',..., ' || grpnums[len(grpnums)] END AS report_key
  FROM requests WHERE grpnums IS NOT NULL"""
RESOLVE_UIDS = "SELECT manifest_id, set_id, grpuid FROM uids"
RESOLVE_ROSTER_UIDS = "SELECT manifest_id, set_id, grpuid FROM roster_uids"
PRIMARY_ROSTER = "SELECT * FROM roster"
REPORT_SCOPE = "SELECT * FROM scope"
EXPAND_MEMBERS = "SELECT * FROM members"
SCOPED_EXPERIENCE = """SELECT manifest_id, set_id, report_id, grpuid, grpnum, lob, lobdesc, expyr, earnedprem, incclaims
  FROM exp_facts"""
EXPERIENCE_SUMMARY = """SELECT manifest_id, set_id, report_id, lob, lobdesc, expyr, earned_premium, incurred_claims
  FROM exp_totals WHERE report_id = -1"""
EXPERIENCE_BY_UID = """SELECT manifest_id, set_id, report_id, lob, lobdesc, expyr, grpuid, earned_premium, incurred_claims
  FROM exp_totals WHERE report_id <> -1"""
LOSS_RATIO = """SELECT manifest_id, set_id, report_id, lob, lobdesc, expyr, earned_premium, incurred_claims, loss_ratio
  FROM ratios"""
EXPERIENCE_DISPLAY = "SELECT * FROM display"
EXPERIENCE_SERIES = """SELECT manifest_id, set_id, report_id,
  CAST(dense_rank() OVER (PARTITION BY manifest_id, set_id, report_id ORDER BY lob) AS INTEGER) AS section_no,
  lob,
  arg_min(lobdesc, (expyr, lobdesc)) OVER (PARTITION BY manifest_id, set_id, report_id, lob) AS section_name,
  CAST(row_number() OVER (PARTITION BY manifest_id, set_id, report_id, lob ORDER BY expyr, lobdesc) AS INTEGER) AS position,
  expyr, lobdesc, premium_text, claims_text, ratio_text
  FROM display"""
EXPERIENCE_BY_GROUP_DATE = """SELECT manifest_id, set_id, grpnum, lobdesc, incurred_date,
  CAST(coalesce(sum(earnedprem), 0) AS DECIMAL(28, 2)) AS earned_premium,
  CAST(coalesce(sum(incclaims), 0) AS DECIMAL(28, 2)) AS incurred_claims,
  CAST(coalesce(sum(inforce_certs), 0) AS BIGINT) AS inforce_certs
  FROM exp_facts WHERE report_id = -1 AND lobdesc IS NOT NULL AND incurred_date IS NOT NULL
  GROUP BY manifest_id, set_id, grpnum, lobdesc, incurred_date"""
SCOPED_UTILIZATION = """SELECT manifest_id, set_id, report_id, grpuid, grpnum, lob, lobdesc, benefitdescription, utilization
  FROM util_facts"""
UTILIZATION_SUMMARY = """SELECT manifest_id, set_id, report_id, lob, lobdesc, benefitdescription, utilization
  FROM util_totals WHERE report_id = -1"""
UTILIZATION_BY_UID = """SELECT manifest_id, set_id, report_id, lob, lobdesc, grpuid, benefitdescription, utilization
  FROM util_totals WHERE report_id <> -1"""
BUCKET_SMALL_COUNTS = "SELECT * FROM bucketed"
UTILIZATION_RANKING = """SELECT manifest_id, set_id, report_id,
  CAST(dense_rank() OVER (PARTITION BY manifest_id, set_id, report_id ORDER BY lob) AS INTEGER) AS section_no,
  lob,
  min(lobdesc) OVER (PARTITION BY manifest_id, set_id, report_id, lob) AS section_name,
  CAST(row_number() OVER (PARTITION BY manifest_id, set_id, report_id, lob
       ORDER BY lobdesc, is_other, utilization DESC, label) AS INTEGER) AS position,
  lobdesc, label, utilization
  FROM bucketed"""
RECENT_RUNS = "SELECT * FROM recent"
LATEST_RUN_WARNING = "SELECT * FROM warnings"
RESOLVE_TITLE = "SELECT * FROM titles"
CLASSIFY_FAILURES = """SELECT v.manifest_id, v.set_id, -1 AS report_id, v.failure, t.title, v.error
  FROM validated v JOIN titles t ON t.manifest_id = v.manifest_id AND t.set_id = v.set_id AND t.report_id = -1
  WHERE v.failure IS NOT NULL"""
ROSTER_GAP = """SELECT u.* FROM uids u WHERE NOT EXISTS (
  SELECT 1 FROM roster r WHERE r.manifest_id = u.manifest_id AND r.set_id = u.set_id AND r.grpuid = u.grpuid)"""
CONSOLIDATION_GAP = """SELECT t.manifest_id, t.set_id, lob, lobdesc, expyr,
  CAST(coalesce(sum(CASE WHEN report_id = -1 THEN earned_premium END), 0) AS DECIMAL(38, 2)) AS consolidated_premium,
  CAST(coalesce(sum(CASE WHEN report_id <> -1 THEN earned_premium END), 0) AS DECIMAL(38, 2)) AS uid_premium,
  CAST(coalesce(sum(CASE WHEN report_id = -1 THEN earned_premium END), 0)
       - coalesce(sum(CASE WHEN report_id <> -1 THEN earned_premium END), 0) AS DECIMAL(38, 2)) AS premium_gap,
  CAST(coalesce(sum(CASE WHEN report_id = -1 THEN incurred_claims END), 0) AS DECIMAL(38, 2)) AS consolidated_claims,
  CAST(coalesce(sum(CASE WHEN report_id <> -1 THEN incurred_claims END), 0) AS DECIMAL(38, 2)) AS uid_claims,
  CAST(coalesce(sum(CASE WHEN report_id = -1 THEN incurred_claims END), 0)
       - coalesce(sum(CASE WHEN report_id <> -1 THEN incurred_claims END), 0) AS DECIMAL(38, 2)) AS claims_gap
  FROM exp_totals t JOIN valid v ON v.manifest_id = t.manifest_id AND v.set_id = t.set_id
  WHERE v.run_separate AND v.report_type IN ('B', 'E')
  GROUP BY t.manifest_id, t.set_id, lob, lobdesc, expyr"""
BOOK_EXPERIENCE_BY_UID = """SELECT grpuid, lob, lobdesc, expyr, earned_premium, incurred_claims,
  CASE WHEN earned_premium <> 0 THEN CAST(incurred_claims AS DOUBLE) / CAST(earned_premium AS DOUBLE) END AS loss_ratio
  FROM (SELECT x.grpuid, e.lob, e.lobdesc, e.expyr,
          CAST(coalesce(sum(e.earnedprem), 0) AS DECIMAL(28, 2)) AS earned_premium,
          CAST(coalesce(sum(e.incclaims), 0) AS DECIMAL(28, 2)) AS incurred_claims
        FROM group_xref x JOIN experience e ON e.grpnum = x.grpnum
        WHERE e.lob IS NOT NULL AND e.lobdesc IS NOT NULL AND e.expyr IS NOT NULL
        GROUP BY x.grpuid, e.lob, e.lobdesc, e.expyr)"""
BOOK_UTILIZATION_BY_UID = """SELECT grpuid, lob, lobdesc, label, CAST(sum(utilization) AS BIGINT) AS utilization
  FROM (SELECT *, CASE WHEN utilization < 5 THEN 'Other' ELSE benefitdescription END AS label
        FROM (SELECT x.grpuid, u.lob, u.lobdesc, u.benefitdescription,
                CAST(coalesce(sum(u.utilization), 0) AS BIGINT) AS utilization
              FROM group_xref x JOIN utilization u ON u.grpnum = x.grpnum
              WHERE u.lob IS NOT NULL AND u.lobdesc IS NOT NULL AND u.benefitdescription IS NOT NULL
              GROUP BY x.grpuid, u.lob, u.lobdesc, u.benefitdescription))
  GROUP BY grpuid, lob, lobdesc, label"""
LOSS_RATIO_TREND = """SELECT grpuid, lob, expyr, earned_premium, incurred_claims, loss_ratio,
  lag(expyr) OVER w AS prior_expyr, lag(loss_ratio) OVER w AS prior_loss_ratio,
  loss_ratio - lag(loss_ratio) OVER w AS ratio_change
  FROM (SELECT grpuid, lob, expyr, CAST(sum(earned_premium) AS DECIMAL(28, 2)) AS earned_premium,
          CAST(sum(incurred_claims) AS DECIMAL(28, 2)) AS incurred_claims,
          CASE WHEN sum(earned_premium) <> 0
               THEN CAST(sum(incurred_claims) AS DOUBLE) / CAST(sum(earned_premium) AS DOUBLE) END AS loss_ratio
        FROM (SELECT x.grpuid, e.lob, e.lobdesc, e.expyr,
                CAST(coalesce(sum(e.earnedprem), 0) AS DECIMAL(28, 2)) AS earned_premium,
                CAST(coalesce(sum(e.incclaims), 0) AS DECIMAL(28, 2)) AS incurred_claims
              FROM group_xref x JOIN experience e ON e.grpnum = x.grpnum
              WHERE e.lob IS NOT NULL AND e.lobdesc IS NOT NULL AND e.expyr IS NOT NULL
              GROUP BY x.grpuid, e.lob, e.lobdesc, e.expyr)
        GROUP BY grpuid, lob, expyr)
  WINDOW w AS (PARTITION BY grpuid, lob ORDER BY expyr)"""
PRESUM_EXPERIENCE = """SELECT grpnum, lob, lobdesc, expyr,
  CAST(coalesce(sum(earnedprem), 0) AS DECIMAL(28, 2)) AS earned_premium,
  CAST(coalesce(sum(incclaims), 0) AS DECIMAL(28, 2)) AS incurred_claims, count(*) AS n_rows
  FROM experience WHERE lob IS NOT NULL AND lobdesc IS NOT NULL AND expyr IS NOT NULL
  GROUP BY grpnum, lob, lobdesc, expyr"""
PRESUM_UTILIZATION = """SELECT grpnum, lob, lobdesc, benefitdescription,
  CAST(coalesce(sum(utilization), 0) AS BIGINT) AS utilization, count(*) AS n_rows
  FROM utilization WHERE lob IS NOT NULL AND lobdesc IS NOT NULL AND benefitdescription IS NOT NULL
  GROUP BY grpnum, lob, lobdesc, benefitdescription"""
STREAM_LATEST_RUNS = """SELECT grplist, max(runts) AS last_runts,
  max(CASE WHEN rn = 1 THEN username END) AS last_username, count(*) AS n_runs
  FROM (SELECT *, row_number() OVER (PARTITION BY grplist ORDER BY runts DESC, username ASC NULLS LAST) AS rn
        FROM utilization_log)
  GROUP BY grplist"""
CLEAN_GROUP_NAME = r"""SELECT prmgrpname,
  regexp_replace(replace(replace(prmgrpname, '/', ' '), '''', ' '), '\([A-Za-z]{2}\)', '', 'g') AS clean_name
  FROM (SELECT DISTINCT prmgrpname FROM group_xref WHERE prmgrpname IS NOT NULL)"""
NUMBERS_IN_MANY_SYSTEMS = """SELECT grpnum, count(*) AS n_rows, list_sort(list_distinct(list(system))) AS systems,
  count(DISTINCT grpuid) AS n_customers FROM group_xref GROUP BY grpnum HAVING count(*) > 1"""
CUSTOMERS_WITHOUT_PRIMARY = """SELECT grpuid, count(DISTINCT grpnum) AS n_numbers FROM group_xref GROUP BY grpuid
  HAVING NOT bool_or(coalesce(grpnum = prmgrpnum AND system = prmsystem, false))"""
UNMAPPED_FACT_NUMBERS = """SELECT 'experience' AS source, grpnum, count(*) AS n_rows FROM experience
  WHERE grpnum NOT IN (SELECT grpnum FROM group_xref) GROUP BY grpnum
  UNION ALL
  SELECT 'utilization', grpnum, count(*) FROM utilization
  WHERE grpnum NOT IN (SELECT grpnum FROM group_xref) GROUP BY grpnum"""
LOB_DESCRIPTION_CONFLICTS = """SELECT lob, list_sort(list_distinct(list(lobdesc))) AS descriptions, count(*) AS n_rows
  FROM (SELECT lob, lobdesc FROM experience UNION ALL SELECT lob, lobdesc FROM utilization)
  WHERE lob IS NOT NULL AND lobdesc IS NOT NULL GROUP BY lob HAVING count(DISTINCT lobdesc) > 1"""
DUPLICATE_FACT_ROWS = """SELECT grpnum, lob, lobdesc, expyr, earnedprem, incclaims, incurred_date, inforce_certs, count(*) AS copies
  FROM experience GROUP BY ALL HAVING count(*) > 1"""
UNMATCHABLE_LOG_ENTRIES = """SELECT grplist, count(*) AS n_rows FROM utilization_log
  WHERE regexp_matches(grplist, '[,\\s]') OR length(grplist) <> 10 GROUP BY grplist"""
DUPLICATE_MANIFESTS = """SELECT manifest_id, first_manifest_id FROM (
  SELECT manifest_id, min(manifest_id) OVER (PARTITION BY body) AS first_manifest_id FROM manifests)
  WHERE manifest_id > first_manifest_id"""
CONFORM_SOURCES = """SELECT 'group_xref' AS table_name, count(*) AS rows_read FROM group_xref
  UNION ALL SELECT 'experience', count(*) FROM experience
  UNION ALL SELECT 'utilization', count(*) FROM utilization
  UNION ALL SELECT 'utilization_log', count(*) FROM utilization_log"""

SUGGEST_NUMBERS = """SELECT grpnum, suggested_grpnum, distance, n_rows, n_requests FROM (
  SELECT u.grpnum, x.grpnum AS suggested_grpnum, CAST(min(damerau_levenshtein(form, x.grpnum)) AS INTEGER) AS distance,
    any_value(n_rows) AS n_rows, any_value(n_requests) AS n_requests,
    min(min(damerau_levenshtein(form, x.grpnum))) OVER (PARTITION BY u.grpnum) AS least
  FROM (SELECT grpnum, CAST(sum(n) AS BIGINT) AS n_rows, CAST(sum(r) AS BIGINT) AS n_requests, unnest(list_distinct([trim(grpnum),
          CASE WHEN regexp_full_match(trim(grpnum), '[0-9]{1,9}') THEN lpad(trim(grpnum), 10, '0') ELSE trim(grpnum) END])) AS form
        FROM (SELECT grpnum, 1 AS n, 0 AS r FROM experience UNION ALL SELECT grpnum, 1, 0 FROM utilization
              UNION ALL SELECT grpnum, 0, 1 FROM groups)
        WHERE grpnum NOT IN (SELECT grpnum FROM group_xref) GROUP BY grpnum) u
  JOIN (SELECT DISTINCT grpnum FROM group_xref) x ON damerau_levenshtein(form, x.grpnum) <= 1
  GROUP BY u.grpnum, x.grpnum) WHERE distance = least"""
BENEFIT_USE_VS_BOOK = """SELECT grpuid, lob, benefitdescription, CAST(n AS BIGINT) AS utilization, book_share,
  line_total * book_share AS expected, n / nullif(line_total * book_share, 0) AS ratio
  FROM (SELECT *, CAST(sum(n) OVER (PARTITION BY lob, benefitdescription) - n AS DOUBLE)
               / nullif(CAST(sum(n) OVER (PARTITION BY lob) - line_total AS DOUBLE), 0) AS book_share
        FROM (SELECT *, sum(n) OVER (PARTITION BY grpuid, lob) AS line_total
              FROM (SELECT x.grpuid, u.lob, u.benefitdescription, coalesce(sum(u.utilization), 0) AS n
                    FROM group_xref x JOIN utilization u ON u.grpnum = x.grpnum
                    WHERE u.lob IS NOT NULL AND u.lobdesc IS NOT NULL AND u.benefitdescription IS NOT NULL
                    GROUP BY ALL)))
  WHERE n >= 5 AND benefitdescription <> 'Other'"""
STREAM_RUN_ALERTS = """SELECT * FROM (
  SELECT grpnum, runts, username, lag(runts) OVER w AS previous_runts, lag(username) OVER w AS previous_username
  FROM (SELECT CASE WHEN regexp_full_match(part, '[0-9]{1,9}') THEN lpad(part, 10, '0') ELSE part END AS grpnum, runts, min(username) AS username
        FROM (SELECT trim(unnest(string_split(grplist, ','))) AS part, runts, username FROM utilization_log)
        WHERE part <> '' GROUP BY ALL)
  WINDOW w AS (PARTITION BY grpnum ORDER BY runts))
  WHERE runts - previous_runts <= INTERVAL 183 DAY"""

QUERIES = {
    "suggest_numbers": SUGGEST_NUMBERS,
    "benefit_use_vs_book": BENEFIT_USE_VS_BOOK,
    "stream_run_alerts": STREAM_RUN_ALERTS,
    "read_requests": READ_REQUESTS,
    "quarantine_manifests": QUARANTINE_MANIFESTS,
    "validate_requests": VALIDATE_REQUESTS,
    "reporting_window": REPORTING_WINDOW,
    "requested_groups": REQUESTED_GROUPS,
    "select_sections": SELECT_SECTIONS,
    "abbreviate_keys": ABBREVIATE_KEYS,
    "resolve_uids": RESOLVE_UIDS,
    "resolve_roster_uids": RESOLVE_ROSTER_UIDS,
    "primary_roster": PRIMARY_ROSTER,
    "report_scope": REPORT_SCOPE,
    "expand_members": EXPAND_MEMBERS,
    "scoped_experience": SCOPED_EXPERIENCE,
    "experience_summary": EXPERIENCE_SUMMARY,
    "experience_by_uid": EXPERIENCE_BY_UID,
    "loss_ratio": LOSS_RATIO,
    "experience_display": EXPERIENCE_DISPLAY,
    "experience_series": EXPERIENCE_SERIES,
    "experience_by_group_date": EXPERIENCE_BY_GROUP_DATE,
    "scoped_utilization": SCOPED_UTILIZATION,
    "utilization_summary": UTILIZATION_SUMMARY,
    "utilization_by_uid": UTILIZATION_BY_UID,
    "bucket_small_counts": BUCKET_SMALL_COUNTS,
    "utilization_ranking": UTILIZATION_RANKING,
    "recent_runs": RECENT_RUNS,
    "latest_run_warning": LATEST_RUN_WARNING,
    "resolve_title": RESOLVE_TITLE,
    "classify_failures": CLASSIFY_FAILURES,
    "roster_gap": ROSTER_GAP,
    "consolidation_gap": CONSOLIDATION_GAP,
    "book_experience_by_uid": BOOK_EXPERIENCE_BY_UID,
    "book_utilization_by_uid": BOOK_UTILIZATION_BY_UID,
    "presum_experience": PRESUM_EXPERIENCE,
    "loss_ratio_trend": LOSS_RATIO_TREND,
    "presum_utilization": PRESUM_UTILIZATION,
    "stream_experience_totals": PRESUM_EXPERIENCE,
    "stream_latest_runs": STREAM_LATEST_RUNS,
    "clean_group_name": CLEAN_GROUP_NAME,
    "numbers_in_many_systems": NUMBERS_IN_MANY_SYSTEMS,
    "customers_without_primary": CUSTOMERS_WITHOUT_PRIMARY,
    "unmapped_fact_numbers": UNMAPPED_FACT_NUMBERS,
    "lob_description_conflicts": LOB_DESCRIPTION_CONFLICTS,
    "duplicate_fact_rows": DUPLICATE_FACT_ROWS,
    "unmatchable_log_entries": UNMATCHABLE_LOG_ENTRIES,
    "duplicate_manifests": DUPLICATE_MANIFESTS,
    "conform_sources": CONFORM_SOURCES,
}


def reference_queries() -> dict[str, str]:
    """Complete DuckDB SQL per query name (shared steps included as CTEs)."""
    return {name: f"WITH {PIPELINE}\n{body}" for name, body in QUERIES.items()}
