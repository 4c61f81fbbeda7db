"""Reference SQL for the report jobs, written for DuckDB over the raw tables.

Each constant states, in plain SQL over ``log_lines``, ``geo_responses``,
``attack_rules`` and ``credential_lists`` registered as views, what one job in
:mod:`honeytrail.plans.reports` returns.  The tests run both and compare the
rows.  The SQL favours clarity over speed (windows instead of partial
aggregates) so it is an independent statement of the rules.
"""

# A valid ISO-8601 instant with a zone designator, and its UTC value.
_ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"


def _ts(col: str) -> str:
    return f"(CASE WHEN regexp_matches({col}, '{_ISO}') THEN timezone('UTC', TRY_CAST({col} AS TIMESTAMPTZ)) END)"


_DAY = "strftime({0}, '%Y-%m-%d')"

# Parsed events and the three event tables, plus the resolved geolocation table.
TABLES_CTE = f"""
WITH lines AS (
  SELECT file_name, line_no, CASE WHEN json_valid(line) THEN line END AS j FROM log_lines
), ev AS (
  SELECT file_name, line_no,
    json_extract_string(j, '$.eventid') AS eventid, json_extract_string(j, '$.session') AS session,
    json_extract_string(j, '$.timestamp') AS ts, json_extract_string(j, '$.src_ip') AS src_ip,
    json_extract_string(j, '$.duration') AS duration, json_extract_string(j, '$.username') AS username,
    json_extract_string(j, '$.password') AS password, json_extract_string(j, '$.input') AS input
  FROM lines WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
), opens AS (
  SELECT session AS session_id, src_ip, {_ts('ts')} AS start_time FROM (
    SELECT *, row_number() OVER (PARTITION BY session ORDER BY file_name, line_no) AS rn
    FROM ev WHERE eventid = 'cowrie.session.connect' AND session IS NOT NULL) WHERE rn = 1
  UNION ALL
  SELECT DISTINCT NULL, src_ip, {_ts('ts')} FROM (
    SELECT DISTINCT src_ip, ts FROM ev WHERE eventid = 'cowrie.session.connect' AND session IS NULL)
), closes AS (
  SELECT session, {_ts('ts')} AS end_time, TRY_CAST(duration AS DOUBLE) AS duration_ms, n AS closes FROM (
    SELECT *, row_number() OVER (PARTITION BY session ORDER BY file_name DESC, line_no DESC) AS rn,
      count(*) OVER (PARTITION BY session) AS n
    FROM ev WHERE eventid = 'cowrie.session.closed' AND session IS NOT NULL) WHERE rn = 1
), sessions AS (
  SELECT o.session_id, o.src_ip, o.start_time, c.end_time, c.duration_ms
  FROM opens o LEFT JOIN closes c ON o.session_id = c.session
), logins AS (
  SELECT session AS session_id, username, password,
    CASE WHEN eventid = 'cowrie.login.success' THEN 1 ELSE 0 END AS success, {_ts('ts')} AS "timestamp", ts AS ts_raw
  FROM (SELECT *, row_number() OVER (PARTITION BY session, username, password, ts ORDER BY file_name, line_no) AS rn
        FROM ev WHERE eventid IN ('cowrie.login.success', 'cowrie.login.failed')) WHERE rn = 1
), commands AS (
  SELECT session_id, command, {_ts('ts_raw')} AS "timestamp", ts_raw FROM (
    SELECT DISTINCT session AS session_id, input AS command, ts AS ts_raw FROM ev WHERE eventid = 'cowrie.command.input')
), geo_ok AS (
  SELECT query AS ip, country, countryCode AS country_code, city, isp, org,
    CASE WHEN hosting THEN 1 ELSE 0 END AS is_hosting, batch_no, fetched_at
  FROM geo_responses WHERE status = 'success'
), ip_geo AS (
  SELECT ip, country, country_code, city, isp, org, is_hosting FROM (
    SELECT *, row_number() OVER (PARTITION BY ip ORDER BY fetched_at, batch_no) AS rn
    FROM geo_ok WHERE ip IN (SELECT src_ip FROM sessions WHERE src_ip IS NOT NULL)) WHERE rn = 1
), located AS (
  SELECT s.*, g.country, g.country_code, g.city, g.isp, g.org, g.is_hosting
  FROM sessions s JOIN ip_geo g ON s.src_ip = g.ip
), tagged AS (
  SELECT c.session_id, c.command, c.ts_raw, c."timestamp", r.signature, r.technique_id, r.tactic
  FROM commands c JOIN attack_rules r ON regexp_matches(c.command, r.pattern)
)
"""

SESSION_OPENS_SQL = TABLES_CTE + "SELECT * FROM opens"
BUILD_SESSIONS_SQL = TABLES_CTE + "SELECT * FROM sessions"
LOGIN_ATTEMPTS_SQL = TABLES_CTE + "SELECT * FROM logins"
COMMAND_ROWS_SQL = TABLES_CTE + "SELECT * FROM commands"

INGEST_REPORT_SQL = """
SELECT count(*) AS lines_read,
  count(*) FILTER (WHERE json_valid(line) AND json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT') AS events_processed,
  count(*) FILTER (WHERE NOT coalesce(json_valid(line) AND json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT', false)) AS lines_skipped
FROM log_lines
"""

TABLE_COUNTS_SQL = TABLES_CTE + """
SELECT 'sessions' AS table_name, count(*) AS row_count FROM sessions
UNION ALL SELECT 'login_attempts', count(*) FROM logins
UNION ALL SELECT 'commands', count(*) FROM commands
"""

_ROUTE = """CASE eventid WHEN 'cowrie.session.connect' THEN 'open' WHEN 'cowrie.session.closed' THEN 'close'
  WHEN 'cowrie.login.success' THEN 'login' WHEN 'cowrie.login.failed' THEN 'login'
  WHEN 'cowrie.command.input' THEN 'command' ELSE 'ignored' END"""

ROUTE_EVENTS_SQL = TABLES_CTE + f"SELECT file_name, line_no, eventid, {_ROUTE} AS route FROM ev"

EVENT_TYPE_COUNTS_SQL = TABLES_CTE + f"SELECT eventid, {_ROUTE} AS route, count(*) AS events FROM ev GROUP BY eventid"

ORPHAN_CLOSES_SQL = TABLES_CTE + """
SELECT session AS session_id, end_time, duration_ms, closes FROM closes
WHERE session NOT IN (SELECT session FROM ev WHERE eventid = 'cowrie.session.connect' AND session IS NOT NULL)
"""

ORPHAN_ACTIVITY_SQL = TABLES_CTE + """
SELECT session_id,
  (SELECT count(*) FROM logins l WHERE l.session_id = a.session_id) AS attempts,
  (SELECT count(*) FROM commands c WHERE c.session_id = a.session_id) AS commands
FROM (SELECT session_id FROM logins UNION SELECT session_id FROM commands) a
WHERE session_id IS NOT NULL AND session_id NOT IN (SELECT session_id FROM opens WHERE session_id IS NOT NULL)
"""

DEDUP_REPORT_SQL = TABLES_CTE + f"""
SELECT route, events, kept, events - kept AS dropped FROM (
  SELECT 'open' AS route, (SELECT count(*) FROM ev WHERE {_ROUTE} = 'open') AS events, (SELECT count(*) FROM opens) AS kept
  UNION ALL SELECT 'login', (SELECT count(*) FROM ev WHERE {_ROUTE} = 'login'), (SELECT count(*) FROM logins)
  UNION ALL SELECT 'command', (SELECT count(*) FROM ev WHERE {_ROUTE} = 'command'), (SELECT count(*) FROM commands))
"""

NORMALIZE_GEO_SQL = TABLES_CTE + "SELECT * FROM geo_ok"

UPSERT_GEO_SQL = TABLES_CTE + """
SELECT ip, country, country_code, city, isp, org, is_hosting FROM (
  SELECT *, row_number() OVER (PARTITION BY ip ORDER BY fetched_at DESC, batch_no DESC) AS rn FROM geo_ok) WHERE rn = 1
"""

PENDING_IPS_SQL = TABLES_CTE + """
SELECT DISTINCT src_ip AS ip FROM sessions WHERE src_ip IS NOT NULL AND src_ip NOT IN (SELECT ip FROM ip_geo)
"""

SESSIONS_WITH_GEO_SQL = TABLES_CTE + "SELECT * FROM located"

ENRICHMENT_REPORT_SQL = TABLES_CTE + """
SELECT count(*) AS pending, count(*) FILTER (WHERE ip IN (SELECT query FROM geo_responses)) AS looked_up
FROM (SELECT DISTINCT src_ip AS ip FROM sessions WHERE src_ip IS NOT NULL)
"""

GEO_RETRY_LIST_SQL = """
SELECT query AS ip, count(*) AS attempts,
  arg_max(message, (fetched_at, batch_no)) AS last_message, max(fetched_at) AS last_tried
FROM geo_responses GROUP BY query HAVING count(*) FILTER (WHERE status = 'success') = 0
"""

GEO_COVERAGE_SQL = TABLES_CTE + """
SELECT count(*) AS sessions,
  count(*) FILTER (WHERE src_ip IN (SELECT ip FROM ip_geo)) AS located_sessions,
  count(DISTINCT src_ip) AS ips,
  count(DISTINCT src_ip) FILTER (WHERE src_ip IN (SELECT ip FROM ip_geo)) AS located_ips,
  CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE src_ip IN (SELECT ip FROM ip_geo)))::DOUBLE / count(*) END AS session_share,
  CASE WHEN count(DISTINCT src_ip) > 0 THEN (count(DISTINCT src_ip) FILTER (WHERE src_ip IN (SELECT ip FROM ip_geo)))::DOUBLE
    / count(DISTINCT src_ip) END AS ip_share
FROM sessions
"""

ATTEMPTS_OVER_TIME_SQL = TABLES_CTE + f"""
SELECT {_DAY.format('"timestamp"')} AS day, count(*) AS attempts FROM logins GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

SESSIONS_BY_HOUR_SQL = TABLES_CTE + """
SELECT strftime(start_time, '%H') AS hour, count(*) AS sessions FROM sessions GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

SESSIONS_BY_DAY_SQL = TABLES_CTE + f"""
SELECT {_DAY.format('start_time')} AS day, count(*) AS sessions FROM sessions GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

SUMMARY_SQL = TABLES_CTE + """
SELECT (SELECT count(*) FROM sessions) AS total_sessions,
  (SELECT count(*) FROM logins) AS total_attempts,
  (SELECT count(*) FILTER (WHERE success = 1) FROM logins) AS total_success,
  (SELECT count(DISTINCT src_ip) FROM sessions) AS unique_ips,
  (SELECT count(DISTINCT username || ':' || password) FROM logins) AS unique_credential_pairs
"""

HOSTING_SPLIT_SQL = TABLES_CTE + """
SELECT count(DISTINCT src_ip) FILTER (WHERE is_hosting = 1) AS hosting_count,
  count(DISTINCT src_ip) FILTER (WHERE is_hosting = 0) AS residential_count FROM located
"""

HOSTING_SHARE_SQL = f"""
SELECT hosting_pct, 100 - hosting_pct AS residential_pct FROM (
  SELECT CAST(floor(hosting_count::DOUBLE / nullif(hosting_count + residential_count, 0) * 100 + 0.5) AS BIGINT) AS hosting_pct
  FROM ({HOSTING_SPLIT_SQL}))
"""

TOP_IPS_SQL = TABLES_CTE + """
SELECT src_ip AS ip, count(*) AS count FROM sessions WHERE src_ip IS NOT NULL
GROUP BY 1 ORDER BY count DESC, ip ASC NULLS FIRST LIMIT 10
"""

TOP_CREDENTIALS_SQL = TABLES_CTE + """
SELECT username, password, count(*) AS count FROM logins GROUP BY 1, 2
ORDER BY count DESC, username ASC NULLS FIRST, password ASC NULLS FIRST LIMIT 10
"""

TOP_USERNAMES_SQL = TABLES_CTE + """
SELECT username, count(*) AS count FROM logins GROUP BY 1 ORDER BY count DESC, username ASC NULLS FIRST LIMIT 10
"""

TOP_PASSWORDS_SQL = TABLES_CTE + """
SELECT password, count(*) AS count FROM logins GROUP BY 1 ORDER BY count DESC, password ASC NULLS FIRST LIMIT 10
"""

TOP_COMMANDS_SQL = TABLES_CTE + """
SELECT command, count(*) AS count FROM commands GROUP BY 1 ORDER BY count DESC, command ASC NULLS FIRST LIMIT 10
"""

TOP_COUNTRIES_SQL = TABLES_CTE + """
SELECT country, arg_min_null(country_code, src_ip) AS code, count(*) AS count FROM located
WHERE country IS NOT NULL GROUP BY country ORDER BY count DESC, country ASC NULLS FIRST LIMIT 10
"""

TOP_ORGS_SQL = TABLES_CTE + """
SELECT org, arg_min_null(isp, src_ip) AS isp, arg_min_null(country, src_ip) AS country, count(*) AS count FROM located
WHERE org IS NOT NULL AND org <> '' GROUP BY org ORDER BY count DESC, org ASC NULLS FIRST LIMIT 10
"""

IP_ACTIVITY_SQL = TABLES_CTE + f"""
SELECT s.src_ip AS ip, count(*) AS sessions,
  coalesce(sum(a.attempts), 0) AS attempts, coalesce(sum(a.successes), 0) AS successes,
  coalesce(sum(c.commands), 0) AS commands,
  min(start_time) AS first_seen, max(start_time) AS last_seen,
  count(DISTINCT {_DAY.format('start_time')}) AS active_days
FROM sessions s
LEFT JOIN (SELECT session_id, count(*) AS attempts, count(*) FILTER (WHERE success = 1) AS successes
           FROM logins GROUP BY 1) a ON a.session_id = s.session_id
LEFT JOIN (SELECT session_id, count(*) AS commands FROM commands GROUP BY 1) c ON c.session_id = s.session_id
WHERE s.src_ip IS NOT NULL GROUP BY s.src_ip
"""

CREDENTIAL_SPRAYING_SQL = TABLES_CTE + """
SELECT s.src_ip AS ip, count(*) AS attempts, count(*) FILTER (WHERE success = 1) AS successes,
  count(DISTINCT username) AS usernames, count(DISTINCT password) AS passwords,
  count(DISTINCT (coalesce(username, chr(0)) || chr(1) || coalesce(password, chr(0)),
                  username IS NULL, password IS NULL)) AS pairs
FROM logins l JOIN sessions s ON l.session_id = s.session_id
WHERE s.src_ip IS NOT NULL GROUP BY s.src_ip
"""

TAG_COMMANDS_SQL = TABLES_CTE + "SELECT session_id, command, ts_raw, signature, technique_id, tactic FROM tagged"

TECHNIQUE_SUMMARY_SQL = TABLES_CTE + """
SELECT technique_id, signature, count(*) AS executions, count(DISTINCT session_id) AS sessions
FROM tagged GROUP BY 1, 2
UNION ALL
SELECT technique_id, NULL, count(*), count(DISTINCT session_id) FROM (
  SELECT DISTINCT technique_id, session_id, command, ts_raw FROM tagged) GROUP BY 1
"""

KNOWN_CREDENTIAL_HITS_SQL = TABLES_CTE + """
SELECT k.technique_id, k.username, k.password, count(*) AS attempts, count(*) FILTER (WHERE l.success = 1) AS successes
FROM (SELECT DISTINCT technique_id, username, password FROM credential_lists) k
JOIN logins l ON l.username = k.username AND l.password = k.password
GROUP BY 1, 2, 3
"""

RECON_SCRIPTS_SQL = TABLES_CTE + """
SELECT t.command, t.signatures, count(*) AS executions, count(DISTINCT c.session_id) AS sessions
FROM (SELECT command, count(DISTINCT signature) AS signatures FROM tagged GROUP BY 1 HAVING count(DISTINCT signature) >= 3) t
JOIN commands c ON c.command = t.command GROUP BY 1, 2
"""

TECHNIQUE_BY_DAY_SQL = TABLES_CTE + f"""
SELECT technique_id, day, count(*) AS executions, count(DISTINCT session_id) AS sessions FROM (
  SELECT DISTINCT technique_id, session_id, command, ts_raw, {_DAY.format('"timestamp"')} AS day FROM tagged)
GROUP BY 1, 2
"""

TECHNIQUE_BY_COUNTRY_SQL = TABLES_CTE + """
SELECT t.technique_id, l.country, count(DISTINCT l.session_id) AS sessions, count(DISTINCT l.src_ip) AS ips
FROM (SELECT DISTINCT session_id, technique_id FROM tagged) t
JOIN located l ON l.session_id = t.session_id WHERE l.country IS NOT NULL GROUP BY 1, 2
"""

NEW_COMMANDS_PER_DAY_SQL = TABLES_CTE + f"""
SELECT {_DAY.format('first_ts')} AS day, count(*) AS new_commands, sum(n) AS executions FROM (
  SELECT command, min("timestamp") AS first_ts, count(*) AS n FROM commands
  WHERE command IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1) GROUP BY 1
"""

ORG_PROFILE_SQL = TABLES_CTE + f"""
SELECT org, sum(n) AS sessions, count(*) AS ips,
  (SELECT count(DISTINCT {_DAY.format('start_time')}) FROM located l2 WHERE l2.org = p.org) AS active_days,
  max(n)::DOUBLE / sum(n) AS top_ip_share
FROM (SELECT org, src_ip, count(*) AS n FROM located WHERE org IS NOT NULL AND org <> '' GROUP BY 1, 2) p
GROUP BY org
"""

FIRST_SEEN_SQL = TABLES_CTE + """
SELECT ip, first_day, CAST(first_day - min(first_day) OVER () + 1 AS INTEGER) AS collection_day FROM (
  SELECT src_ip AS ip, CAST(min(start_time) AS DATE) AS first_day FROM sessions
  WHERE src_ip IS NOT NULL AND start_time IS NOT NULL GROUP BY 1)
"""

NEW_IPS_PER_DAY_SQL = f"""
SELECT first_day, collection_day, count(*) AS new_ips FROM ({FIRST_SEEN_SQL}) GROUP BY 1, 2
"""

SPIKE_DAYS_SQL = TABLES_CTE + f"""
, d AS (
  SELECT * FROM (SELECT {_DAY.format('"timestamp"')} AS day, count(*) AS attempts FROM logins GROUP BY 1) WHERE day IS NOT NULL
)
SELECT day, attempts, attempts / (SELECT median(attempts) FROM d) AS ratio_to_median FROM d
ORDER BY attempts DESC, day ASC LIMIT 1
"""

DENSEST_WINDOW_SQL = TABLES_CTE + f"""
SELECT day, start_hour, attempts, attempts / total AS share FROM (
  SELECT day, hour AS start_hour,
    sum(n) OVER (PARTITION BY day ORDER BY hour RANGE BETWEEN CURRENT ROW AND 11 FOLLOWING) AS attempts,
    sum(n) OVER (PARTITION BY day) AS total
  FROM (SELECT {_DAY.format('"timestamp"')} AS day, hour("timestamp") AS hour, count(*) AS n
        FROM logins WHERE "timestamp" IS NOT NULL GROUP BY 1, 2))
QUALIFY row_number() OVER (PARTITION BY day ORDER BY attempts DESC, start_hour ASC) = 1
"""

COLLECTION_OVERVIEW_SQL = TABLES_CTE + """
SELECT CAST(min(start_time) AS DATE) AS first_day, CAST(max(start_time) AS DATE) AS last_day,
  CAST(CAST(max(start_time) AS DATE) - CAST(min(start_time) AS DATE) + 1 AS INTEGER) AS days,
  (SELECT count(DISTINCT country) FROM ip_geo WHERE ip IN (SELECT src_ip FROM sessions)) AS countries
FROM sessions
"""

HOURLY_ATTEMPTS_SQL = TABLES_CTE + f"""
SELECT {_DAY.format('"timestamp"')} AS day, CAST(hour("timestamp") AS INTEGER) AS hour, count(*) AS attempts,
  count(*) FILTER (WHERE success = 1) AS successes
FROM logins WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
"""

COUNTRY_DAILY_SESSIONS_SQL = TABLES_CTE + f"""
SELECT {_DAY.format('start_time')} AS day, country, count(*) AS sessions, count(DISTINCT src_ip) AS ips
FROM located WHERE country IS NOT NULL AND start_time IS NOT NULL GROUP BY 1, 2
"""

SPIKE_SOURCES_SQL = TABLES_CTE + f"""
, spike AS (
  SELECT day FROM (SELECT {_DAY.format('"timestamp"')} AS day, count(*) AS attempts FROM logins GROUP BY 1)
  WHERE day IS NOT NULL ORDER BY attempts DESC, day ASC LIMIT 1
), per_ip AS (
  SELECT {_DAY.format('start_time')} AS day, src_ip, count(*) AS sessions FROM sessions
  WHERE {_DAY.format('start_time')} IN (SELECT day FROM spike) GROUP BY 1, 2
), ranked AS (
  SELECT p.day, p.src_ip, p.sessions, p.sessions / sum(p.sessions) OVER (PARTITION BY p.day) AS share,
    row_number() OVER (PARTITION BY p.day ORDER BY (p.src_ip IS NULL), p.sessions DESC, p.src_ip) AS rk
  FROM per_ip p
)
SELECT r.day, r.src_ip AS ip, g.org, r.sessions, r.share,
  sum(r.share) OVER (PARTITION BY r.day ORDER BY r.rk) AS cumulative_share
FROM ranked r LEFT JOIN ip_geo g ON g.ip = r.src_ip WHERE r.src_ip IS NOT NULL AND r.rk <= 2
"""

# Stored-table loads end with the same tables as the reports over the whole log.
INGEST_LOG_SQL = TABLE_COUNTS_SQL
RESTART_INGEST_AFTER_STOP_SQL = TABLE_COUNTS_SQL
INGEST_LOG_INCREMENTAL_SQL = BUILD_SESSIONS_SQL

# The enrichment ends with each session address's earliest successful answer.
ENRICH_GEO_SQL = TABLES_CTE + "SELECT * FROM ip_geo"
