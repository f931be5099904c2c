"""Reference SQL (DuckDB dialect) stating what each query returns.

Each constant is a complete statement over the raw tables registered as views
under their own names (``analytics_events``, ``daily_tool_usage``,
``session_analysis``).  The statements are written independently of the Spark
code and serve as its test oracle; the warehouse tables are re-derived here
as common table expressions.  Warehouse stamps use the default run stamp of
``starmart.jobs`` (2025-07-01 00:00:00).
"""

from __future__ import annotations

RUN_TS_SQL = "TIMESTAMP '2025-07-01 00:00:00'"
AS_OF_SQL = "TIMESTAMP '2025-07-01 00:30:00'"


def _with(*parts: str) -> str:
    *ctes, body = parts
    return ("WITH " + ",\n".join(ctes) + "\n" + body) if ctes else body


# Properties parsed as JSON after replacing ' with ".
PARSED = """parsed AS (
  SELECT e.*, t.j,
    CASE WHEN e.properties IS NULL THEN 'null'
         WHEN NOT coalesce(json_valid(t.j), false) THEN 'invalid'
         WHEN json_type(t.j) = 'OBJECT' THEN 'object'
         ELSE 'non_object' END AS parse_status
  FROM analytics_events e, LATERAL (SELECT replace(e.properties, '''', '"') AS j) t
),
objects AS (SELECT * REPLACE (CASE WHEN parse_status = 'object' THEN j END AS j) FROM parsed)"""

PROPS = """props AS (
  SELECT p.*,
    CASE WHEN parse_status <> 'object' THEN NULL
         WHEN json_type(j, '$.user_agent') IS NULL THEN ''
         WHEN json_type(j, '$.user_agent') = 'VARCHAR' THEN json_extract_string(j, '$.user_agent') END AS p_user_agent,
    CASE WHEN parse_status <> 'object' THEN NULL
         WHEN json_type(j, '$.language') IS NULL THEN ''
         WHEN json_type(j, '$.language') = 'VARCHAR' THEN json_extract_string(j, '$.language') END AS p_language,
    CASE WHEN parse_status <> 'object' THEN NULL
         WHEN json_type(j, '$.referrer') IS NULL THEN ''
         WHEN json_type(j, '$.referrer') = 'VARCHAR' THEN json_extract_string(j, '$.referrer') END AS p_referrer,
    CASE WHEN parse_status <> 'object' THEN NULL
         WHEN json_type(j, '$.file_size') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           THEN TRY_CAST(round(CAST(json_extract(j, '$.file_size') AS DOUBLE)) AS BIGINT)
         WHEN json_type(j, '$.file_size') = 'VARCHAR'
           THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(j, '$.file_size')) AS DOUBLE)) AS BIGINT) END AS p_file_size,
    CASE WHEN parse_status <> 'object' THEN NULL
         WHEN json_type(j, '$.processing_time_ms') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           THEN TRY_CAST(round(CAST(json_extract(j, '$.processing_time_ms') AS DOUBLE)) AS BIGINT)
         WHEN json_type(j, '$.processing_time_ms') = 'VARCHAR'
           THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(j, '$.processing_time_ms')) AS DOUBLE)) AS BIGINT) END AS p_processing_ms,
    CASE WHEN parse_status = 'object' THEN coalesce(json_type(j, '$.user_agent'), 'VARCHAR') = 'VARCHAR'
         ELSE false END AS ua_is_text
  FROM objects p
)"""


def _browser(ua: str) -> str:
    return (f"CASE WHEN contains({ua}, 'Chrome') AND contains({ua}, 'Safari') THEN 'Chrome' "
            f"WHEN contains({ua}, 'Safari') THEN 'Safari' WHEN contains({ua}, 'Firefox') THEN 'Firefox' "
            f"ELSE 'Unknown' END")


def _os(ua: str) -> str:
    return (f"CASE WHEN contains({ua}, 'Windows') THEN 'Windows' WHEN contains({ua}, 'Mac') THEN 'macOS' "
            f"WHEN contains({ua}, 'iPhone') THEN 'iOS' WHEN contains({ua}, 'Android') THEN 'Android' "
            f"ELSE 'Unknown' END")


def _device(ua: str) -> str:
    return (f"CASE WHEN contains({ua}, 'iPhone') OR contains({ua}, 'Android') OR contains({ua}, 'Mobile') "
            f"THEN 'Mobile' ELSE 'Desktop' END")


DIM_TOOLS = f"""dim_tools AS (
  SELECT 'tool_' || t.tool_name AS tool_key, t.tool_name, t.tool_category,
    array_to_string(list_transform(
        regexp_extract_all(replace(t.tool_name, '_', ' '), '\\p{{L}}*\\P{{L}}?'),
        lambda x: upper(x[1]) || lower(x[2:])), '') AS tool_display_name,
    coalesce(m.tool_description, t.tool_name || ' tool') AS tool_description,
    true AS is_active,
    coalesce(m.icon_name, 'tool') AS icon_name,
    CAST(coalesce(m.sort_order, 50) AS INTEGER) AS sort_order,
    {RUN_TS_SQL} AS created_at
  FROM (SELECT tool_name, min(tool_category) AS tool_category FROM analytics_events
        WHERE tool_name IS NOT NULL GROUP BY tool_name) t
  LEFT JOIN (VALUES
    ('merge', 'merge', 1, 'Combine multiple PDF files into one'),
    ('nup', 'grid', 2, 'Multiple pages per sheet layout'),
    ('compressor', 'compress', 3, 'Reduce PDF file size'),
    ('split', 'split', 4, 'Split PDF into separate pages'),
    ('pdf_bw', 'palette', 5, 'Convert PDF to black and white'),
    ('page_remover', 'delete', 6, 'Remove specific pages from PDF'),
    ('homepage', 'home', 99, 'Main website landing page')
  ) m(tool_name, icon_name, sort_order, tool_description) ON m.tool_name = t.tool_name
)"""

DIM_TIME = f"""dim_time AS (
  SELECT CAST(date AS VARCHAR) || '_' || printf('%02d', hour) AS time_key, date,
    CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
    CAST(day(date) AS INTEGER) AS day, CAST(hour AS INTEGER) AS hour,
    CAST(isodow(date) - 1 AS INTEGER) AS day_of_week, strftime(date, '%A') AS day_name,
    strftime(date, '%B') AS month_name, CAST(quarter(date) AS INTEGER) AS quarter,
    isodow(date) >= 6 AS is_weekend, strftime(date, '%b %d, %Y') AS date_label,
    CAST(date_trunc('week', date) AS DATE) AS week_start,
    CAST(date_trunc('month', date) AS DATE) AS month_start,
    {RUN_TS_SQL} AS created_at
  FROM (SELECT DISTINCT date, hour FROM analytics_events WHERE date IS NOT NULL AND hour IS NOT NULL)
)"""

DIM_SESSIONS = f"""session_first AS (
  SELECT session_id, min(timestamp) AS session_start,
    arg_min(properties, (timestamp IS NULL, timestamp, event_id IS NULL, event_id, id))
      FILTER (WHERE properties IS NOT NULL) AS ctx_id_props,
    arg_min(id, (timestamp IS NULL, timestamp, event_id IS NULL, event_id, id))
      FILTER (WHERE properties IS NOT NULL) AS ctx_id
  FROM analytics_events WHERE session_id IS NOT NULL GROUP BY session_id
),
dim_sessions AS (
  SELECT 'session_' || s.session_id AS session_key, s.session_id,
    CASE WHEN s.ctx_id IS NULL THEN '' WHEN p.ua_is_text THEN p.p_user_agent ELSE '' END AS user_agent,
    CASE WHEN s.ctx_id IS NULL THEN 'Unknown' WHEN p.ua_is_text THEN {_browser('p.p_user_agent')} ELSE 'Unknown' END AS browser,
    CASE WHEN s.ctx_id IS NULL THEN 'Unknown' WHEN p.ua_is_text THEN {_os('p.p_user_agent')} ELSE 'Unknown' END AS operating_system,
    CASE WHEN s.ctx_id IS NULL THEN 'Desktop' WHEN p.ua_is_text THEN {_device('p.p_user_agent')} ELSE 'Unknown' END AS device_type,
    CASE WHEN s.ctx_id IS NULL THEN '' WHEN p.ua_is_text THEN p.p_language ELSE '' END AS language,
    CASE WHEN s.ctx_id IS NULL THEN '' WHEN p.ua_is_text THEN p.p_referrer ELSE '' END AS referrer,
    s.session_start, {RUN_TS_SQL} AS created_at
  FROM session_first s LEFT JOIN props p ON p.id = s.ctx_id
)"""

FACT_ANALYTICS = f"""fact_analytics AS (
  SELECT CAST(row_number() OVER (ORDER BY timestamp NULLS LAST, event_id NULLS LAST, id) AS BIGINT) AS analytics_key,
    'tool_' || tool_name AS tool_key,
    CAST(date AS VARCHAR) || '_' || printf('%02d', hour) AS time_key,
    'session_' || session_id AS session_key,
    CASE event_type WHEN 'page_view' THEN 'evt_page_view' WHEN 'file_upload_started' THEN 'evt_file_upload'
      WHEN 'processing_started' THEN 'evt_processing' WHEN 'file_downloaded' THEN 'evt_download'
      WHEN 'session_end' THEN 'evt_session_end' WHEN 'error_occurred' THEN 'evt_error'
      ELSE 'evt_page_view' END AS event_type_key,
    CAST(1 AS INTEGER) AS event_count,
    coalesce(event_type = 'file_upload_started', false) AS upload_flag,
    coalesce(event_type = 'file_downloaded', false) AS download_flag,
    coalesce(event_type = 'processing_started', false) AS processing_flag,
    coalesce(event_type = 'error_occurred', false) AS error_flag,
    p_file_size AS file_size_bytes, p_processing_ms AS processing_time_ms,
    event_id, user_id, url, {RUN_TS_SQL} AS created_at, parse_status
  FROM props
),
fact AS (SELECT * EXCLUDE (parse_status) FROM fact_analytics WHERE parse_status <> 'non_object')"""


def _rate(n: str, d: str) -> str:
    return (f"CAST(CAST(printf('%.2f', CASE WHEN {d} > 0 THEN CAST({n} AS DOUBLE) / CAST({d} AS DOUBLE) "
            f"* CAST(100 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END) AS DOUBLE) AS FLOAT)")


FEED = """feed_ranked AS (
  SELECT d.*,
    CASE WHEN date IS NULL THEN 'null_date' WHEN tool_name IS NULL THEN 'null_tool_name'
         WHEN row_number() OVER (PARTITION BY date, tool_name ORDER BY updated_at DESC NULLS LAST, id DESC) = 1
           THEN 'latest' ELSE 'superseded' END AS status
  FROM (SELECT DISTINCT * FROM daily_tool_usage) d
),
feed_latest AS (SELECT * FROM feed_ranked WHERE status = 'latest')"""

KPIS = f"""kpis AS (
  SELECT CAST(date AS VARCHAR) || '_' || tool_name AS kpi_key, date, 'tool_' || tool_name AS tool_key,
    total_events, coalesce(file_uploads, 0) AS total_uploads, coalesce(processing_started, 0) AS total_processing,
    coalesce(downloads, 0) AS total_downloads, coalesce(errors, 0) AS total_errors,
    unique_sessions, unique_users, page_views,
    {_rate('coalesce(processing_started, 0)', 'coalesce(file_uploads, 0)')} AS upload_to_processing_rate,
    {_rate('coalesce(downloads, 0)', 'coalesce(processing_started, 0)')} AS processing_to_download_rate,
    {_rate('coalesce(downloads, 0)', 'coalesce(file_uploads, 0)')} AS upload_to_download_rate,
    CAST(NULL AS DOUBLE) AS avg_processing_time_ms, CAST(NULL AS DOUBLE) AS avg_file_size_bytes,
    CAST(NULL AS DOUBLE) AS avg_session_duration_min, {RUN_TS_SQL} AS created_at, tool_name
  FROM feed_latest
)"""

DERIVED = """derived AS (
  SELECT date, tool_name, count(*) AS total_events,
    count(*) FILTER (WHERE event_type = 'file_upload_started') AS file_uploads,
    count(*) FILTER (WHERE event_type = 'processing_started') AS processing_started,
    count(*) FILTER (WHERE event_type = 'file_downloaded') AS downloads,
    count(*) FILTER (WHERE event_type = 'error_occurred') AS errors,
    count(DISTINCT session_id) AS unique_sessions, count(DISTINCT user_id) AS unique_users,
    count(*) FILTER (WHERE event_type = 'page_view') AS page_views
  FROM analytics_events WHERE date IS NOT NULL AND tool_name IS NOT NULL GROUP BY date, tool_name
)"""

DURATIONS = """durations AS (
  SELECT session_id, min(user_id) AS user_id, min(timestamp) AS session_start, max(timestamp) AS session_end,
    CAST(floor((epoch_us(max(timestamp)) - epoch_us(min(timestamp))) / 1000000) AS BIGINT) AS duration_seconds,
    count(*) AS events,
    count(*) FILTER (WHERE event_type = 'file_upload_started') AS uploads,
    count(*) FILTER (WHERE event_type = 'file_downloaded') AS downloads,
    count(*) FILTER (WHERE event_type = 'error_occurred') AS errors,
    count(*) FILTER (WHERE event_type = 'file_downloaded') > 0 AS converted,
    count(DISTINCT tool_name) AS tools
  FROM analytics_events WHERE session_id IS NOT NULL GROUP BY session_id
)"""

FEED_DEDUPED = """feed_dedup AS (
  SELECT session_id, user_id, first_seen, last_seen, events, downloads, device FROM (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY last_seen DESC NULLS LAST, events DESC,
      downloads DESC, first_seen DESC NULLS LAST, user_id ASC NULLS LAST, device ASC NULLS LAST) AS rn
    FROM session_analysis) WHERE rn = 1
)"""


def _pct(n: str, d: str, places: int) -> str:
    return f"round(CAST({n} AS DOUBLE) * 100.0 / CAST(nullif({d}, 0) AS DOUBLE), {places})"


# --- warehouse tables -------------------------------------------------------

DIM_TOOLS_SQL = _with(DIM_TOOLS, "SELECT * FROM dim_tools")
DIM_TIME_SQL = _with(DIM_TIME, "SELECT * FROM dim_time")
DIM_SESSIONS_SQL = _with(PARSED, PROPS, DIM_SESSIONS, "SELECT * FROM dim_sessions")
FACT_ANALYTICS_SQL = _with(PARSED, PROPS, FACT_ANALYTICS, "SELECT * FROM fact")
FACT_DAILY_KPIS_SQL = _with(FEED, KPIS, "SELECT * EXCLUDE (tool_name) FROM kpis")
DERIVE_DAILY_TOOL_USAGE_SQL = _with(DERIVED, "SELECT * FROM derived")
EVENT_PROPERTIES_SQL = _with(PARSED, PROPS, """SELECT id, parse_status, p_user_agent AS user_agent,
  p_language AS language, p_referrer AS referrer, p_file_size AS file_size_bytes,
  p_processing_ms AS processing_time_ms FROM props""")
CLASSIFY_USER_AGENTS_SQL = _with(PARSED, PROPS, f"""SELECT user_agent, {_browser('user_agent')} AS browser,
  {_os('user_agent')} AS operating_system, {_device('user_agent')} AS device_type, events, sessions
FROM (SELECT p_user_agent AS user_agent, count(*) AS events, count(DISTINCT session_id) AS sessions
      FROM props WHERE parse_status = 'object' AND p_user_agent IS NOT NULL GROUP BY p_user_agent)""")
REJECTED_ROWS_SQL = _with(PARSED, FEED, """SELECT 'analytics_events' AS source_table, id AS row_id,
  'properties_not_object' AS reject_reason FROM parsed WHERE parse_status = 'non_object'
UNION ALL
SELECT 'daily_tool_usage', id, status FROM feed_ranked WHERE status <> 'latest'""")
KPI_PERFORMANCE_AVERAGES_SQL = _with(PARSED, PROPS, FEED, KPIS, """m AS (
  SELECT date, tool_name,
    avg(CASE WHEN parse_status <> 'non_object' THEN p_processing_ms END) AS pt,
    avg(CASE WHEN parse_status <> 'non_object' THEN p_file_size END) AS fs
  FROM props WHERE date IS NOT NULL AND tool_name IS NOT NULL GROUP BY date, tool_name
)""", """s AS (
  SELECT date, tool_name,
    CAST(sum(span_us) AS DOUBLE) / CAST(count(span_us) AS DOUBLE) / CAST(60000000 AS DOUBLE) AS mins FROM (
    SELECT date, tool_name, session_id, epoch_us(max(timestamp)) - epoch_us(min(timestamp)) AS span_us
    FROM analytics_events WHERE date IS NOT NULL AND tool_name IS NOT NULL AND session_id IS NOT NULL
    GROUP BY date, tool_name, session_id) GROUP BY date, tool_name
)""", """SELECT k.kpi_key, k.date, k.tool_key, m.pt AS avg_processing_time_ms, m.fs AS avg_file_size_bytes,
  CAST(s.mins AS DOUBLE) AS avg_session_duration_min
FROM kpis k LEFT JOIN m USING (date, tool_name) LEFT JOIN s USING (date, tool_name)""")

# --- dashboard queries ------------------------------------------------------

EXECUTIVE_KPIS_SQL = _with(FEED, KPIS, f"""SELECT CAST(sum(total_uploads) AS BIGINT) AS total_user_sessions,
  CAST(sum(total_processing) AS BIGINT) AS active_processing,
  CAST(sum(total_downloads) AS BIGINT) AS completed_transactions,
  {_pct('sum(total_downloads)', 'sum(total_uploads)', 2)} AS overall_conversion_rate,
  count(DISTINCT tool_key) AS active_tools, count(DISTINCT date) AS reporting_days FROM kpis""")

DAILY_GROWTH_SQL = _with(FEED, KPIS, f"""g AS (
  SELECT date, tool_key, total_uploads, total_downloads,
    lag(total_downloads) OVER (ORDER BY date, tool_key) AS prev
  FROM kpis WHERE total_uploads > 0
)""", f"""SELECT date, total_uploads AS initiated_sessions, total_downloads AS completed_transactions,
  {_pct('total_downloads', 'total_uploads', 1)} AS daily_conversion_rate, prev AS prev_day_downloads,
  {_pct('total_downloads - prev', 'prev', 1)} AS growth_rate_percent
FROM g ORDER BY date DESC, tool_key DESC LIMIT 7""")

TOOL_PERFORMANCE_SQL = _with(DIM_TOOLS, FEED, KPIS, """SELECT tool_display_name, tool_category,
  CAST(sum(total_downloads) AS BIGINT) AS completed_transactions,
  CAST(sum(total_uploads) AS BIGINT) AS initiated_sessions,
  round(avg(CAST(upload_to_download_rate AS DOUBLE)), 1) AS avg_conversion_rate,
  CAST(sum(unique_sessions) AS BIGINT) AS total_sessions,
  CAST(rank() OVER (ORDER BY sum(total_downloads) DESC) AS INTEGER) AS performance_rank
FROM kpis k JOIN dim_tools t ON k.tool_key = t.tool_key
GROUP BY tool_display_name, tool_category, sort_order HAVING sum(total_downloads) > 0""")

CATEGORY_PERFORMANCE_SQL = _with(DIM_TOOLS, FEED, KPIS, f"""c AS (
  SELECT tool_category, count(DISTINCT k.tool_key) AS tools_in_category,
    CAST(sum(total_downloads) AS BIGINT) AS category_transactions,
    round(avg(CAST(upload_to_download_rate AS DOUBLE)), 1) AS avg_category_conversion,
    CAST(sum(unique_sessions) AS BIGINT) AS category_sessions
  FROM kpis k JOIN dim_tools t ON k.tool_key = t.tool_key GROUP BY tool_category
)""", f"""SELECT *, {_pct('category_transactions', 'sum(category_transactions) OVER ()', 1)} AS market_share_percent
FROM c""")

PEAK_USAGE_SQL = _with(PARSED, PROPS, FACT_ANALYTICS, DIM_TIME, f"""SELECT t.hour, t.day_name,
  count(*) AS total_events, count(DISTINCT f.session_key) AS unique_sessions,
  count(*) FILTER (WHERE f.download_flag) AS successful_completions,
  {_pct("count(*) FILTER (WHERE f.download_flag)", 'count(*)', 1)} AS completion_rate
FROM fact f JOIN dim_time t ON f.time_key = t.time_key GROUP BY t.day_of_week, t.day_name, t.hour""")

SESSION_JOURNEY_SQL = _with(PARSED, PROPS, DIM_SESSIONS, FACT_ANALYTICS, """j AS (
  SELECT s.device_type, s.browser, f.session_key, f.download_flag
  FROM fact f JOIN dim_sessions s ON f.session_key = s.session_key WHERE s.browser <> 'Unknown'
)""", """SELECT device_type, browser, count(DISTINCT session_key) AS sessions,
  CAST(count(*) FILTER (WHERE download_flag) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS avg_completion_rate,
  count(*) AS total_events,
  round(CAST(count(*) AS DOUBLE) / CAST(count(DISTINCT session_key) AS DOUBLE), 1) AS avg_events_per_session
FROM j GROUP BY device_type, browser HAVING count(DISTINCT session_key) >= 3""")

CONVERSION_FUNNEL_SQL = _with(PARSED, PROPS, FACT_ANALYTICS, """typed AS (
  SELECT et.event_type FROM fact f JOIN (VALUES ('evt_page_view', 'page_view'),
    ('evt_file_upload', 'file_upload_started'), ('evt_processing', 'processing_started'),
    ('evt_download', 'file_downloaded'), ('evt_session_end', 'session_end'),
    ('evt_error', 'error_occurred')) et(event_type_key, event_type) ON f.event_type_key = et.event_type_key
)""", """st AS (
  SELECT 1 AS n, 'Stage 1: Page Views' AS stage, count(*) FILTER (WHERE event_type = 'page_view') AS users FROM typed
  UNION ALL SELECT 2, 'Stage 2: File Uploads', count(*) FILTER (WHERE event_type = 'file_upload_started') FROM typed
  UNION ALL SELECT 3, 'Stage 3: Processing Started', count(*) FILTER (WHERE event_type = 'processing_started') FROM typed
  UNION ALL SELECT 4, 'Stage 4: Downloads Completed', count(*) FILTER (WHERE event_type = 'file_downloaded') FROM typed
)""", """w AS (SELECT *, max(CASE WHEN n = 1 THEN users END) OVER () AS s1, lag(users) OVER (ORDER BY n) AS prev FROM st)""",
f"""SELECT stage, users,
  CASE WHEN n = 1 THEN 100.0 ELSE {_pct('users', 's1', 1)} END AS conversion_rate_percent,
  prev - users AS drop_off_count, {_pct('prev - users', 'prev', 1)} AS drop_off_rate_percent
FROM w""")

COHORT_ADOPTION_SQL = _with(PARSED, PROPS, FACT_ANALYTICS, DIM_TOOLS, DIM_TIME, """d AS (
  SELECT t.tool_category, tm.date, count(DISTINCT f.session_key) AS new_users
  FROM fact f JOIN dim_tools t ON f.tool_key = t.tool_key JOIN dim_time tm ON f.time_key = tm.time_key
  GROUP BY t.tool_category, tm.date
)""", """SELECT tool_category, date, new_users,
  CAST(sum(new_users) OVER (PARTITION BY tool_category ORDER BY date ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cumulative_users
FROM d""")

DOWNLOAD_ANOMALIES_SQL = _with(FEED, KPIS, """a AS (
  SELECT date, tool_key, total_downloads,
    avg(CAST(total_downloads AS DOUBLE)) OVER (PARTITION BY tool_key ORDER BY date
      ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS rolling_avg_downloads
  FROM kpis WHERE total_downloads > 0
)""", """SELECT *, CASE WHEN total_downloads > 2 * rolling_avg_downloads THEN 'High Performance'
  WHEN total_downloads < 0.5 * rolling_avg_downloads THEN 'Low Performance' ELSE 'Normal' END AS performance_flag
FROM a""")

HEALTH_CHECK_SQL = _with(PARSED, PROPS, FACT_ANALYTICS, FEED, KPIS, """SELECT 'fact_analytics' AS table_name,
  count(*) AS total_records, count(DISTINCT session_key) AS unique_sessions,
  min(created_at) AS earliest_record, max(created_at) AS latest_record,
  CAST(sum(CASE WHEN tool_key IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_tool_keys FROM fact
UNION ALL
SELECT 'fact_daily_kpis', count(*), count(DISTINCT tool_key), CAST(min(date) AS TIMESTAMP),
  CAST(max(date) AS TIMESTAMP),
  CAST(sum(CASE WHEN total_downloads > total_uploads THEN 1 ELSE 0 END) AS BIGINT) FROM kpis""")

PLATFORM_KPIS_SQL = _with(FEED, KPIS, """SELECT CAST(sum(total_events) AS BIGINT) AS total_events,
  CAST(sum(total_uploads) AS BIGINT) AS total_uploads, CAST(sum(total_processing) AS BIGINT) AS total_processing,
  CAST(sum(total_downloads) AS BIGINT) AS total_downloads, CAST(sum(unique_sessions) AS BIGINT) AS total_sessions,
  count(DISTINCT tool_key) AS active_tools,
  round(avg(CAST(upload_to_download_rate AS DOUBLE)), 1) AS avg_conversion_rate FROM kpis""")

TOP_TOOLS_SQL = _with(DIM_TOOLS, FEED, KPIS, """SELECT tool_display_name AS tool, icon_name,
  CAST(sum(total_downloads) AS BIGINT) AS downloads, CAST(sum(total_uploads) AS BIGINT) AS uploads,
  round(avg(CAST(upload_to_download_rate AS DOUBLE)), 1) AS conversion_rate,
  CAST(sum(unique_sessions) AS BIGINT) AS sessions
FROM kpis k JOIN dim_tools t ON k.tool_key = t.tool_key WHERE total_downloads > 0
GROUP BY tool_display_name, icon_name, sort_order
ORDER BY downloads DESC, sort_order, tool_display_name LIMIT 5""")


def _daily_trends(fanout: bool) -> str:
    factor = "h.hours" if fanout else "1"
    return _with(DIM_TIME, FEED, KPIS, f"""h AS (SELECT date, date_label, count(*) AS hours FROM dim_time
  GROUP BY date, date_label)""", f"""SELECT h.date_label AS date,
  CAST(sum(total_downloads) * {factor} AS BIGINT) AS downloads,
  CAST(sum(total_uploads) * {factor} AS BIGINT) AS uploads,
  CAST(sum(total_processing) * {factor} AS BIGINT) AS processing
FROM kpis k JOIN h ON k.date = h.date GROUP BY h.date, h.date_label, h.hours
ORDER BY h.date DESC LIMIT 7""")


DAILY_TRENDS_SQL = _daily_trends(False)
DAILY_TRENDS_FANOUT_SQL = _daily_trends(True)

CATEGORY_DOWNLOADS_SQL = _with(DIM_TOOLS, FEED, KPIS, """SELECT tool_category,
  CAST(sum(total_downloads) AS BIGINT) AS completed_transactions
FROM kpis k JOIN dim_tools t ON k.tool_key = t.tool_key GROUP BY tool_category""")

DAILY_CONVERSION_SQL = _with(FEED, KPIS, f"""SELECT date, total_uploads AS initiated_sessions,
  total_processing AS active_processing, total_downloads AS completed_transactions,
  {_pct('total_downloads', 'total_uploads', 2)} AS conversion_rate FROM kpis""")

HOURLY_USAGE_SQL = _with(PARSED, PROPS, FACT_ANALYTICS, DIM_TIME, """SELECT t.hour, count(*) AS events,
  count(DISTINCT f.session_key) AS sessions
FROM fact f JOIN dim_time t ON f.time_key = t.time_key GROUP BY t.hour""")

TOOL_ERROR_RATES_SQL = _with(FEED, KPIS, f"""SELECT tool_key, CAST(sum(total_events) AS BIGINT) AS total_events,
  CAST(sum(total_errors) AS BIGINT) AS total_errors,
  {_pct('sum(total_errors)', 'sum(total_events)', 2)} AS error_rate FROM kpis GROUP BY tool_key""")

# --- quality checks ---------------------------------------------------------

_WAREHOUSE = (PARSED, PROPS, DIM_TOOLS, DIM_TIME, DIM_SESSIONS, FACT_ANALYTICS, FEED, KPIS,
              """dim_event_types AS (SELECT * FROM (VALUES ('evt_page_view'), ('evt_file_upload'),
  ('evt_processing'), ('evt_download'), ('evt_session_end'), ('evt_error')) v(event_type_key))""")


def _violations(table: str, key: str, source: str) -> str:
    return (f"SELECT '{table}' AS table_name, CAST({key} AS VARCHAR) AS key_value, count(*) AS occurrences "
            f"FROM {source} GROUP BY {key} HAVING count(*) > 1 OR {key} IS NULL")


CHECK_PRIMARY_KEYS_SQL = _with(*_WAREHOUSE, "\nUNION ALL\n".join([
    _violations("dim_tools", "tool_key", "dim_tools"),
    _violations("dim_time", "time_key", "dim_time"),
    _violations("dim_sessions", "session_key", "dim_sessions"),
    _violations("dim_event_types", "event_type_key", "dim_event_types"),
    _violations("fact_analytics", "analytics_key", "fact"),
    _violations("fact_daily_kpis", "kpi_key", "kpis"),
    _violations("daily_tool_usage", "k", "(SELECT CAST(date AS VARCHAR) || '_' || tool_name AS k FROM daily_tool_usage)"),
]))

CHECK_ROW_COUNTS_SQL = _with(*_WAREHOUSE, """SELECT 'dim_tools' AS table_name, count(*) AS records FROM dim_tools
UNION ALL SELECT 'dim_time', count(*) FROM dim_time
UNION ALL SELECT 'dim_event_types', count(*) FROM dim_event_types
UNION ALL SELECT 'dim_sessions', count(*) FROM dim_sessions
UNION ALL SELECT 'fact_analytics', count(*) FROM fact
UNION ALL SELECT 'fact_daily_kpis', count(*) FROM kpis""")

CHECK_FRESHNESS_SQL = _with(PARSED, PROPS, FACT_ANALYTICS, f"""SELECT max(created_at) AS latest_created_at,
  CASE WHEN max(created_at) IS NOT NULL THEN (SELECT max(timestamp) FROM analytics_events) END AS latest_event_at,
  CAST(floor((epoch_us({AS_OF_SQL}) - epoch_us(max(created_at))) / 1000000) AS BIGINT) AS age_seconds,
  coalesce(floor((epoch_us({AS_OF_SQL}) - epoch_us(max(created_at))) / 1000000) <= 7200, false) AS is_fresh
FROM fact""")


def _orphans(name: str, source: str, fk: str, dim: str, pk: str) -> str:
    return (f"SELECT '{name}' AS relationship, count(*) AS orphan_rows FROM {source} f "
            f"WHERE f.{fk} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.{pk} = f.{fk})")


CHECK_REFERENTIAL_INTEGRITY_SQL = _with(*_WAREHOUSE, "SELECT *, orphan_rows = 0 AS passed FROM (" + "\nUNION ALL\n".join([
    _orphans("fact_analytics.tool_key->dim_tools", "fact", "tool_key", "dim_tools", "tool_key"),
    _orphans("fact_analytics.time_key->dim_time", "fact", "time_key", "dim_time", "time_key"),
    _orphans("fact_analytics.session_key->dim_sessions", "fact", "session_key", "dim_sessions", "session_key"),
    _orphans("fact_analytics.event_type_key->dim_event_types", "fact", "event_type_key", "dim_event_types",
             "event_type_key"),
    _orphans("fact_daily_kpis.tool_key->dim_tools", "kpis", "tool_key", "dim_tools", "tool_key"),
    _orphans("fact_daily_kpis.date->dim_time", "kpis", "date", "dim_time", "date"),
]) + ")")

# Without stated counts, nothing is expected.
RECONCILE_COUNTS_SQL = """SELECT table_name, CAST(NULL AS BIGINT) AS expected, actual, CAST(NULL AS BIGINT) AS delta,
  CAST(NULL AS DOUBLE) AS delta_pct, 'unknown' AS status
FROM (SELECT 'analytics_events' AS table_name, count(*) AS actual FROM analytics_events
  UNION ALL SELECT 'daily_tool_usage', count(*) FROM daily_tool_usage
  UNION ALL SELECT 'session_analysis', count(*) FROM session_analysis)"""

# --- session and usage analytics ----------------------------------------------

SESSION_DURATIONS_SQL = _with(DURATIONS, "SELECT * FROM durations")
DEDUPE_SESSION_FEED_SQL = _with(FEED_DEDUPED, "SELECT * FROM feed_dedup")
SESSION_FEED_DRIFT_SQL = _with(FEED_DEDUPED, DURATIONS, """SELECT coalesce(f.session_id, d.session_id) AS session_id,
  f.events AS feed_events, d.events AS event_events, f.downloads AS feed_downloads, d.downloads AS event_downloads,
  CASE WHEN d.session_id IS NULL THEN 'feed_only' WHEN f.session_id IS NULL THEN 'events_only'
       WHEN f.events IS NOT DISTINCT FROM d.events AND f.downloads IS NOT DISTINCT FROM d.downloads THEN 'match'
       ELSE 'differ' END AS status
FROM feed_dedup f FULL OUTER JOIN durations d ON f.session_id = d.session_id""")

SESSIONIZE_MISSING_SESSIONS_SQL = _with("""r AS (
  SELECT id, user_id, timestamp,
    CASE WHEN lag(timestamp) OVER w IS NULL
           OR epoch_us(timestamp) - epoch_us(lag(timestamp) OVER w) > CAST(1800000000 AS BIGINT) THEN 1 ELSE 0 END AS s
  FROM analytics_events WHERE session_id IS NULL AND user_id IS NOT NULL AND timestamp IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY timestamp, id)
)""", """n AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY timestamp, id ROWS UNBOUNDED PRECEDING) AS k FROM r)""",
"""SELECT id, user_id, user_id || '#' || CAST(CAST(k AS BIGINT) AS VARCHAR) AS inferred_session,
  first_value(timestamp) OVER (PARTITION BY user_id, k ORDER BY timestamp, id) AS session_start FROM n""")

ORDERED_SESSION_FUNNEL_SQL = _with("""r AS (SELECT session_id, event_type, timestamp, id FROM analytics_events
  WHERE session_id IS NOT NULL AND timestamp IS NOT NULL)""",
"""s1 AS (SELECT session_id, min((timestamp, id)) AS at FROM r WHERE event_type = 'page_view' GROUP BY session_id)""",
"""s2 AS (SELECT r.session_id, min((r.timestamp, r.id)) AS at FROM r JOIN s1 USING (session_id)
  WHERE r.event_type = 'file_upload_started' AND (r.timestamp, r.id) > s1.at GROUP BY r.session_id)""",
"""s3 AS (SELECT r.session_id, min((r.timestamp, r.id)) AS at FROM r JOIN s2 USING (session_id)
  WHERE r.event_type = 'processing_started' AND (r.timestamp, r.id) > s2.at GROUP BY r.session_id)""",
"""s4 AS (SELECT r.session_id, min((r.timestamp, r.id)) AS at FROM r JOIN s3 USING (session_id)
  WHERE r.event_type = 'file_downloaded' AND (r.timestamp, r.id) > s3.at GROUP BY r.session_id)""",
"""c AS (SELECT 1 AS stage, 'view' AS name, (SELECT count(*) FROM s1) AS sessions
  UNION ALL SELECT 2, 'upload', (SELECT count(*) FROM s2)
  UNION ALL SELECT 3, 'processing', (SELECT count(*) FROM s3)
  UNION ALL SELECT 4, 'download', (SELECT count(*) FROM s4))""",
f"""SELECT stage, name, sessions, {_pct('sessions', '(SELECT sessions FROM c WHERE stage = 1)', 1)} AS pct_of_stage1 FROM c""")

TOOL_TRANSITIONS_SQL = _with("""r AS (
  SELECT session_id, tool_name, lag(tool_name) OVER (PARTITION BY session_id ORDER BY timestamp, id) AS prev
  FROM analytics_events WHERE session_id IS NOT NULL AND tool_name IS NOT NULL AND timestamp IS NOT NULL
)""", """SELECT prev AS from_tool, tool_name AS to_tool, count(*) AS transitions,
  count(DISTINCT session_id) AS sessions FROM r WHERE prev IS NOT NULL AND prev <> tool_name GROUP BY prev, tool_name""")

ERROR_RECOVERY_SQL = _with("""p AS (
  SELECT tool_name, session_id,
    min((timestamp, id)) FILTER (WHERE event_type = 'error_occurred') AS first_error,
    max((timestamp, id)) FILTER (WHERE event_type = 'file_downloaded') AS last_download
  FROM analytics_events WHERE session_id IS NOT NULL AND tool_name IS NOT NULL AND timestamp IS NOT NULL
  GROUP BY tool_name, session_id
)""", f"""SELECT tool_name, count(*) AS error_sessions,
  count(*) FILTER (WHERE last_download > first_error) AS recovered_sessions,
  {_pct("count(*) FILTER (WHERE last_download > first_error)", 'count(*)', 1)} AS recovery_pct
FROM p WHERE first_error IS NOT NULL GROUP BY tool_name""")

REFERRER_CONVERSION_SQL = _with(PARSED, PROPS, DIM_SESSIONS, DURATIONS, """h AS (
  SELECT CASE WHEN s.referrer IS NULL OR s.referrer = '' THEN '(direct)'
              WHEN NOT contains(s.referrer, '://') THEN '(other)'
              ELSE lower(regexp_extract(s.referrer, '://([^/?#]*)', 1)) END AS referrer_host,
         coalesce(d.converted, false) AS converted
  FROM dim_sessions s LEFT JOIN durations d ON s.session_id = d.session_id
)""", f"""SELECT referrer_host, count(*) AS sessions, count(*) FILTER (WHERE converted) AS converted_sessions,
  {_pct("count(*) FILTER (WHERE converted)", 'count(*)', 1)} AS conversion_pct FROM h GROUP BY referrer_host""")

LANGUAGE_USAGE_SQL = _with(PARSED, PROPS, DIM_SESSIONS, DURATIONS, """l AS (
  SELECT CASE WHEN s.language IS NULL OR s.language = '' THEN '(unknown)'
              ELSE regexp_replace(lower(split_part(s.language, '-', 1)), '^\\s+|\\s+$', '', 'g') END AS primary_language,
         d.events, d.downloads
  FROM dim_sessions s LEFT JOIN durations d ON s.session_id = d.session_id
)""", """SELECT primary_language, count(*) AS sessions, CAST(sum(events) AS BIGINT) AS events,
  CAST(sum(downloads) AS BIGINT) AS downloads FROM l GROUP BY primary_language""")

DAILY_USAGE_DRIFT_SQL = _with(FEED, KPIS, DERIVED, """SELECT coalesce(k.date, d.date) AS date,
  coalesce(k.tool_name, d.tool_name) AS tool_name,
  k.total_events AS feed_events, d.total_events AS event_events,
  k.total_uploads AS feed_uploads, d.file_uploads AS event_uploads,
  k.total_downloads AS feed_downloads, d.downloads AS event_downloads,
  CASE WHEN d.date IS NULL THEN 'feed_only' WHEN k.date IS NULL THEN 'events_only'
       WHEN k.total_events IS NOT DISTINCT FROM d.total_events AND k.total_uploads IS NOT DISTINCT FROM d.file_uploads
        AND k.total_downloads IS NOT DISTINCT FROM d.downloads THEN 'match' ELSE 'differ' END AS status
FROM kpis k FULL OUTER JOIN derived d ON k.date = d.date AND k.tool_name = d.tool_name""")

DAILY_ACTIVE_USERS_SQL = """SELECT date, count(DISTINCT user_id) AS active_users,
  count(DISTINCT session_id) AS active_sessions, count(*) AS events,
  count(*) FILTER (WHERE user_id IS NULL) AS anonymous_events
FROM analytics_events WHERE date IS NOT NULL GROUP BY date"""

ROLLING_ACTIVE_USERS_SQL = _with("""p AS (SELECT DISTINCT user_id, date FROM analytics_events
  WHERE user_id IS NOT NULL AND date IS NOT NULL)""", """d AS (SELECT DISTINCT date FROM p)""",
"""SELECT d.date,
  (SELECT count(DISTINCT user_id) FROM p WHERE p.date = d.date) AS dau,
  (SELECT count(DISTINCT user_id) FROM p WHERE p.date BETWEEN d.date - 6 AND d.date) AS wau,
  (SELECT count(DISTINCT user_id) FROM p WHERE p.date BETWEEN d.date - 27 AND d.date) AS mau
FROM d""")

WEEKLY_RETENTION_SQL = _with("""uw AS (SELECT DISTINCT user_id, CAST(date_trunc('week', date) AS DATE) AS week
  FROM analytics_events WHERE user_id IS NOT NULL AND date IS NOT NULL)""",
"""c AS (SELECT user_id, min(week) AS cohort_week FROM uw GROUP BY user_id)""",
"""sz AS (SELECT cohort_week, count(*) AS cohort_users FROM c GROUP BY cohort_week)""",
f"""SELECT c.cohort_week, CAST((uw.week - c.cohort_week) / 7 AS INTEGER) AS week_offset, sz.cohort_users,
  count(*) AS active_users, {_pct('count(*)', 'sz.cohort_users', 1)} AS retention_pct
FROM uw JOIN c USING (user_id) JOIN sz USING (cohort_week)
GROUP BY c.cohort_week, uw.week, sz.cohort_users""")

HEAVY_USERS_SQL = f"""SELECT user_id, count(*) AS events, count(DISTINCT session_id) AS sessions,
  count(DISTINCT date) AS active_days,
  {_pct('count(*)', '(SELECT count(*) FROM analytics_events)', 2)} AS share_pct
FROM analytics_events WHERE user_id IS NOT NULL GROUP BY user_id ORDER BY events DESC, user_id LIMIT 20"""

LATE_ARRIVALS_SQL = """SELECT CAST(timestamp AS DATE) AS event_date, count(*) AS events,
  count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(timestamp) > CAST(3600000000 AS BIGINT)) AS late_events,
  count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(timestamp) > CAST(86400000000 AS BIGINT)) AS day_late_events,
  CAST(floor(max(epoch_us(received_at) - epoch_us(timestamp)) / 1000000) AS BIGINT) AS max_lag_seconds,
  count(*) FILTER (WHERE CAST(received_at AS DATE) > CAST(timestamp AS DATE)) AS arrived_next_day_or_later
FROM analytics_events WHERE timestamp IS NOT NULL GROUP BY CAST(timestamp AS DATE)"""

DUPLICATE_EVENT_IDS_SQL = """SELECT event_id, count(*) AS copies, min(received_at) AS first_received,
  max(received_at) AS last_received,
  count(DISTINCT (event_type, user_id, session_id, tool_name, tool_category, timestamp, date, hour, url,
                  properties)) = 1 AS identical
FROM analytics_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1"""

TOOL_CATEGORY_CONFLICTS_SQL = """SELECT tool_name, list_sort(list(DISTINCT tool_category)) AS categories,
  count(*) AS rows, min(tool_category) AS chosen_category
FROM analytics_events WHERE tool_name IS NOT NULL AND tool_category IS NOT NULL GROUP BY tool_name
HAVING count(DISTINCT tool_category) >= 2"""

_TIMES = """times AS (SELECT tool_name, p_processing_ms AS ms FROM props
  WHERE tool_name IS NOT NULL AND event_type = 'processing_started' AND p_processing_ms IS NOT NULL)"""

PROCESSING_TIME_STATS_SQL = _with(PARSED, PROPS, _TIMES, """SELECT tool_name, count(*) AS n, avg(ms) AS mean_ms,
  min(ms) AS min_ms, max(ms) AS max_ms,
  CAST(quantile_disc(ms, 0.5) AS BIGINT) AS p50_ms, CAST(quantile_disc(ms, 0.95) AS BIGINT) AS p95_ms
FROM times GROUP BY tool_name""")

FILE_SIZE_BUCKETS_SQL = _with(PARSED, PROPS, """SELECT tool_name,
  CASE WHEN p_file_size < 102400 THEN '<100KiB' WHEN p_file_size < 1048576 THEN '100KiB-1MiB'
       WHEN p_file_size < 10485760 THEN '1-10MiB' WHEN p_file_size < 104857600 THEN '10-100MiB'
       ELSE '>=100MiB' END AS size_band,
  count(*) AS uploads, CAST(sum(p_file_size) AS BIGINT) AS total_bytes
FROM props WHERE event_type = 'file_upload_started' AND tool_name IS NOT NULL AND p_file_size IS NOT NULL
GROUP BY ALL""")

# Query name -> reference SQL.
REFERENCE_SQL = {
    "dim_tools": DIM_TOOLS_SQL,
    "dim_time": DIM_TIME_SQL,
    "dim_sessions": DIM_SESSIONS_SQL,
    "fact_analytics": FACT_ANALYTICS_SQL,
    "fact_daily_kpis": FACT_DAILY_KPIS_SQL,
    "derive_daily_tool_usage": DERIVE_DAILY_TOOL_USAGE_SQL,
    "event_properties": EVENT_PROPERTIES_SQL,
    "classify_user_agents": CLASSIFY_USER_AGENTS_SQL,
    "rejected_rows": REJECTED_ROWS_SQL,
    "kpi_performance_averages": KPI_PERFORMANCE_AVERAGES_SQL,
    "executive_kpis": EXECUTIVE_KPIS_SQL,
    "daily_growth": DAILY_GROWTH_SQL,
    "tool_performance": TOOL_PERFORMANCE_SQL,
    "category_performance": CATEGORY_PERFORMANCE_SQL,
    "peak_usage": PEAK_USAGE_SQL,
    "session_journey": SESSION_JOURNEY_SQL,
    "conversion_funnel": CONVERSION_FUNNEL_SQL,
    "cohort_adoption": COHORT_ADOPTION_SQL,
    "download_anomalies": DOWNLOAD_ANOMALIES_SQL,
    "health_check": HEALTH_CHECK_SQL,
    "platform_kpis": PLATFORM_KPIS_SQL,
    "top_tools": TOP_TOOLS_SQL,
    "daily_trends": DAILY_TRENDS_SQL,
    "daily_trends_fanout": DAILY_TRENDS_FANOUT_SQL,
    "category_downloads": CATEGORY_DOWNLOADS_SQL,
    "daily_conversion": DAILY_CONVERSION_SQL,
    "hourly_usage": HOURLY_USAGE_SQL,
    "tool_error_rates": TOOL_ERROR_RATES_SQL,
    "check_primary_keys": CHECK_PRIMARY_KEYS_SQL,
    "check_row_counts": CHECK_ROW_COUNTS_SQL,
    "check_freshness": CHECK_FRESHNESS_SQL,
    "check_referential_integrity": CHECK_REFERENTIAL_INTEGRITY_SQL,
    "reconcile_counts": RECONCILE_COUNTS_SQL,
    "session_durations": SESSION_DURATIONS_SQL,
    "dedupe_session_feed": DEDUPE_SESSION_FEED_SQL,
    "session_feed_drift": SESSION_FEED_DRIFT_SQL,
    "sessionize_missing_sessions": SESSIONIZE_MISSING_SESSIONS_SQL,
    "ordered_session_funnel": ORDERED_SESSION_FUNNEL_SQL,
    "tool_transitions": TOOL_TRANSITIONS_SQL,
    "error_recovery": ERROR_RECOVERY_SQL,
    "referrer_conversion": REFERRER_CONVERSION_SQL,
    "language_usage": LANGUAGE_USAGE_SQL,
    "daily_usage_drift": DAILY_USAGE_DRIFT_SQL,
    "daily_active_users": DAILY_ACTIVE_USERS_SQL,
    "rolling_active_users": ROLLING_ACTIVE_USERS_SQL,
    "weekly_retention": WEEKLY_RETENTION_SQL,
    "heavy_users": HEAVY_USERS_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "duplicate_event_ids": DUPLICATE_EVENT_IDS_SQL,
    "tool_category_conflicts": TOOL_CATEGORY_CONFLICTS_SQL,
    "processing_time_stats": PROCESSING_TIME_STATS_SQL,
    "file_size_buckets": FILE_SIZE_BUCKETS_SQL,
}


def _page_text(key: str) -> str:
    return f"json_extract_string(e, '$.{key}')"


def _page_iso_ts(key: str) -> str:
    s = _page_text(key)
    return (f"CASE WHEN json_type(e, '$.{key}') = 'VARCHAR' AND regexp_full_match({s}, "
            f"'\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?') "
            f"THEN TRY_CAST(replace({s}, 'T', ' ') AS TIMESTAMP) END")


INGEST_EVENT_PAGES_SQL = _with("""pages AS (SELECT * FROM event_pages QUALIFY row_number() OVER (PARTITION BY page_id) = 1)""",
"""usable AS (SELECT page_id, body FROM pages WHERE http_status = 200 AND body IS NOT NULL
  AND coalesce(json_valid(body), false) AND json_type(body) = 'ARRAY')""",
"""elems AS (SELECT page_id, unnest(json_extract(body, '$[*]')) AS e FROM usable)""",
"""recs AS (SELECT page_id, e FROM elems WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.id') IN ('BIGINT', 'UBIGINT'))""",
f"""typed AS (SELECT CAST(json_extract(e, '$.id') AS BIGINT) AS id,
  {_page_text('event_id')} AS event_id, {_page_text('event_type')} AS event_type,
  {_page_text('user_id')} AS user_id, {_page_text('session_id')} AS session_id,
  {_page_text('tool_name')} AS tool_name, {_page_text('tool_category')} AS tool_category,
  {_page_iso_ts('timestamp')} AS timestamp,
  CASE WHEN json_type(e, '$.date') = 'VARCHAR' AND regexp_full_match({_page_text('date')}, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
       THEN TRY_CAST({_page_text('date')} AS DATE) END AS date,
  CASE WHEN json_type(e, '$.hour') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(e, '$.hour') AS INTEGER)
       WHEN json_type(e, '$.hour') = 'VARCHAR' AND regexp_full_match({_page_text('hour')}, '-?\\d+')
       THEN TRY_CAST({_page_text('hour')} AS INTEGER) END AS hour,
  {_page_text('url')} AS url,
  CASE WHEN json_type(e, '$.properties') = 'VARCHAR' THEN {_page_text('properties')} END AS properties,
  {_page_iso_ts('received_at')} AS received_at, page_id FROM recs)""",
"""SELECT * FROM typed QUALIFY row_number() OVER (PARTITION BY id ORDER BY page_id) = 1""")

REFERENCE_SQL["ingest_event_pages"] = INGEST_EVENT_PAGES_SQL

# Streaming jobs: their final state equals these batch results.
STREAMING_DAILY_TOOL_USAGE_SQL = DERIVE_DAILY_TOOL_USAGE_SQL
STREAMING_SESSION_SUMMARY_SQL = SESSION_DURATIONS_SQL
STREAMING_HOURLY_EVENTS_SQL = """SELECT date_trunc('hour', timestamp) AS event_hour, event_type, count(*) AS events,
  count(DISTINCT session_id) AS sessions
FROM analytics_events WHERE timestamp IS NOT NULL GROUP BY date_trunc('hour', timestamp), event_type"""

REFERENCE_SQL.update({
    "streaming_daily_tool_usage": STREAMING_DAILY_TOOL_USAGE_SQL,
    "streaming_session_summary": STREAMING_SESSION_SUMMARY_SQL,
    "streaming_hourly_events": STREAMING_HOURLY_EVENTS_SQL,
})

_ROW_COUNTS_BODY = """SELECT 'dim_tools' AS table_name, count(*) AS row_count FROM dim_tools
UNION ALL SELECT 'dim_time', count(*) FROM dim_time
UNION ALL SELECT 'dim_event_types', count(*) FROM dim_event_types
UNION ALL SELECT 'dim_sessions', count(*) FROM dim_sessions
UNION ALL SELECT 'fact_analytics', count(*) FROM fact
UNION ALL SELECT 'fact_daily_kpis', count(*) FROM kpis"""

# Rows written by a full refresh, per table.
FULL_REFRESH_SQL = _with(*_WAREHOUSE, _ROW_COUNTS_BODY)

# After the landed pages are applied: the warehouse over the raw events plus
# every accepted record.
INCREMENTAL_REFRESH_SQL = _with(
    f"""all_events AS (SELECT * FROM analytics_events
  UNION ALL BY NAME SELECT * EXCLUDE (page_id) FROM ({INGEST_EVENT_PAGES_SQL}))""",
    *[c.replace("FROM analytics_events", "FROM all_events") for c in _WAREHOUSE],
    _ROW_COUNTS_BODY)

REFERENCE_SQL.update({
    "full_refresh": FULL_REFRESH_SQL,
    "incremental_refresh": INCREMENTAL_REFRESH_SQL,
})

# Pairs are enumerated here only as a statement of the result on small data.
TOOL_AFFINITY_SQL = _with("""u AS (SELECT DISTINCT session_id, tool_name FROM analytics_events
  WHERE session_id IS NOT NULL AND tool_name IS NOT NULL)""",
"""t AS (SELECT tool_name, count(*) AS sessions FROM u GROUP BY tool_name)""",
"""p AS (SELECT a.tool_name AS tool_a, b.tool_name AS tool_b, count(*) AS together
  FROM u a JOIN u b ON a.session_id = b.session_id AND a.tool_name < b.tool_name GROUP BY 1, 2)""",
"""SELECT p.tool_a, p.tool_b, p.together, ta.sessions AS sessions_a, tb.sessions AS sessions_b,
  CAST(p.together AS DOUBLE) * CAST((SELECT count(DISTINCT session_id) FROM u) AS DOUBLE)
    / (CAST(ta.sessions AS DOUBLE) * CAST(tb.sessions AS DOUBLE)) AS lift
FROM p JOIN t ta ON p.tool_a = ta.tool_name JOIN t tb ON p.tool_b = tb.tool_name""")

REFERENCE_SQL["tool_affinity"] = TOOL_AFFINITY_SQL

ERROR_CODES_SQL = _with(PARSED, """c AS (
  SELECT tool_name, session_id,
    coalesce(CASE WHEN parse_status = 'object' AND json_type(j, '$.error_code') = 'VARCHAR'
                  THEN json_extract_string(j, '$.error_code') END, '(none)') AS error_code
  FROM objects WHERE tool_name IS NOT NULL AND event_type = 'error_occurred'
)""", f"""SELECT tool_name, error_code, count(*) AS errors, count(DISTINCT session_id) AS sessions,
  {_pct('count(*)', 'sum(count(*)) OVER (PARTITION BY tool_name)', 1)} AS share_pct
FROM c GROUP BY tool_name, error_code""")

FEED_REPUBLICATION_SQL = """SELECT date, tool_name, count(*) AS versions, min(updated_at) AS first_published,
  max(updated_at) AS last_published,
  arg_min(downloads, (updated_at, id)) AS first_downloads,
  arg_max(downloads, (updated_at, id)) AS latest_downloads,
  arg_max(downloads, (updated_at, id)) - arg_min(downloads, (updated_at, id)) AS downloads_change
FROM (SELECT DISTINCT * FROM daily_tool_usage WHERE date IS NOT NULL AND tool_name IS NOT NULL)
GROUP BY date, tool_name HAVING count(*) > 1"""

REFERENCE_SQL.update({"error_codes": ERROR_CODES_SQL, "feed_republication": FEED_REPUBLICATION_SQL})

# The merged fact equals the KPI fact over the whole feed, for any cutoff.
MERGE_DAILY_USAGE_UPDATES_SQL = _with(FEED, KPIS, """SELECT kpi_key, date, tool_key, total_events, total_uploads,
  total_processing, total_downloads, total_errors, unique_sessions, unique_users, page_views,
  upload_to_processing_rate, processing_to_download_rate, upload_to_download_rate FROM kpis""")


def _quality_report() -> str:
    tables = ["dim_tools", "dim_time", "dim_event_types", "dim_sessions", "fact_analytics",
              "fact_daily_kpis", "daily_tool_usage"]
    pk_rows = "\nUNION ALL\n".join([
        _violations("dim_tools", "tool_key", "dim_tools"),
        _violations("dim_time", "time_key", "dim_time"),
        _violations("dim_sessions", "session_key", "dim_sessions"),
        _violations("dim_event_types", "event_type_key", "dim_event_types"),
        _violations("fact_analytics", "analytics_key", "fact"),
        _violations("fact_daily_kpis", "kpi_key", "kpis"),
        _violations("daily_tool_usage", "k",
                    "(SELECT CAST(date AS VARCHAR) || '_' || tool_name AS k FROM daily_tool_usage)")])
    names = ", ".join(f"('{t}')" for t in tables)
    ri = "\nUNION ALL\n".join([
        _orphans("fact_analytics.tool_key->dim_tools", "fact", "tool_key", "dim_tools", "tool_key"),
        _orphans("fact_analytics.time_key->dim_time", "fact", "time_key", "dim_time", "time_key"),
        _orphans("fact_analytics.session_key->dim_sessions", "fact", "session_key", "dim_sessions",
                 "session_key"),
        _orphans("fact_analytics.event_type_key->dim_event_types", "fact", "event_type_key",
                 "dim_event_types", "event_type_key"),
        _orphans("fact_daily_kpis.tool_key->dim_tools", "kpis", "tool_key", "dim_tools", "tool_key"),
        _orphans("fact_daily_kpis.date->dim_time", "kpis", "date", "dim_time", "date")])
    return _with(*_WAREHOUSE, f"pk AS ({pk_rows})", f"ri AS ({ri})",
        f"""SELECT 'primary_key' AS check_name, n.t AS subject, CAST(count(pk.table_name) AS BIGINT) AS observed,
  count(pk.table_name) = 0 AS passed
FROM (VALUES {names}) n(t) LEFT JOIN pk ON pk.table_name = n.t GROUP BY n.t
UNION ALL SELECT 'row_count', 'dim_tools', count(*), count(*) > 0 FROM dim_tools
UNION ALL SELECT 'row_count', 'dim_time', count(*), count(*) > 0 FROM dim_time
UNION ALL SELECT 'row_count', 'dim_event_types', count(*), count(*) > 0 FROM dim_event_types
UNION ALL SELECT 'row_count', 'dim_sessions', count(*), count(*) > 0 FROM dim_sessions
UNION ALL SELECT 'row_count', 'fact_analytics', count(*), count(*) > 0 FROM fact
UNION ALL SELECT 'row_count', 'fact_daily_kpis', count(*), count(*) > 0 FROM kpis
UNION ALL SELECT 'freshness', 'fact_analytics',
  CAST(floor((epoch_us({AS_OF_SQL}) - epoch_us(max(created_at))) / 1000000) AS BIGINT),
  coalesce(floor((epoch_us({AS_OF_SQL}) - epoch_us(max(created_at))) / 1000000) <= 7200, false) FROM fact
UNION ALL SELECT 'referential_integrity', relationship, orphan_rows, orphan_rows = 0 FROM ri
UNION ALL SELECT 'reconciliation', t, NULL, NULL FROM (VALUES ('analytics_events'), ('daily_tool_usage'), ('session_analysis')) s(t)
UNION ALL SELECT 'rejected_rows', 'fact_analytics', count(*), count(*) = 0 FROM fact_analytics WHERE parse_status = 'non_object'
UNION ALL SELECT 'rejected_rows', 'fact_daily_kpis', count(*), count(*) = 0 FROM feed_ranked WHERE status <> 'latest'
UNION ALL SELECT 'null_tool_keys', 'fact_analytics', CAST(sum(CASE WHEN tool_key IS NULL THEN 1 ELSE 0 END) AS BIGINT),
  sum(CASE WHEN tool_key IS NULL THEN 1 ELSE 0 END) = 0 FROM fact
UNION ALL SELECT 'downloads_exceed_uploads', 'fact_daily_kpis',
  CAST(sum(CASE WHEN total_downloads > total_uploads THEN 1 ELSE 0 END) AS BIGINT),
  sum(CASE WHEN total_downloads > total_uploads THEN 1 ELSE 0 END) = 0 FROM kpis""")


QUALITY_REPORT_SQL = _quality_report()

REFERENCE_SQL.update({"merge_daily_usage_updates": MERGE_DAILY_USAGE_UPDATES_SQL,
                      "quality_report": QUALITY_REPORT_SQL})

TOOL_FUNNEL_SQL = f"""SELECT tool_name,
  count(*) FILTER (WHERE event_type = 'page_view') AS page_views,
  count(*) FILTER (WHERE event_type = 'file_upload_started') AS uploads,
  count(*) FILTER (WHERE event_type = 'processing_started') AS processing,
  count(*) FILTER (WHERE event_type = 'file_downloaded') AS downloads,
  count(DISTINCT CASE WHEN event_type = 'file_upload_started' THEN session_id END) AS uploading_sessions,
  count(DISTINCT CASE WHEN event_type = 'file_downloaded' THEN session_id END) AS downloading_sessions,
  {_pct("count(*) FILTER (WHERE event_type = 'file_downloaded')", "count(*) FILTER (WHERE event_type = 'file_upload_started')", 1)} AS downloads_per_100_uploads
FROM analytics_events WHERE tool_name IS NOT NULL GROUP BY tool_name"""

REFERENCE_SQL["tool_funnel"] = TOOL_FUNNEL_SQL


def _feed_rows(table: str, key_type: str, fields: dict[str, str]) -> str:
    """The usable records of one table's landed feed pages, typed."""
    def typed(key: str, kind: str) -> str:
        if kind == "VARCHAR":
            return f"{_page_text(key)} AS {key}"
        if kind == "TIMESTAMP":
            return f"{_page_iso_ts(key)} AS {key}"
        if kind == "DATE":
            return f"TRY_CAST({_page_text(key)} AS DATE) AS {key}"
        return (f"CASE WHEN json_type(e, '$.{key}') IN ('BIGINT', 'UBIGINT') OR (json_type(e, '$.{key}') = 'VARCHAR' AND "
                f"regexp_full_match({_page_text(key)}, '-?\\d+')) THEN TRY_CAST({_page_text(key)} AS BIGINT) END AS {key}")
    columns = ", ".join(typed(*field) for field in fields.items())
    key = next(iter(fields))
    return f"""SELECT {columns}, page_id FROM (SELECT page_id, unnest(json_extract(body, '$[*]')) AS e FROM feed_pages
  WHERE source_table = '{table}' AND http_status = 200 AND coalesce(json_valid(body), false) AND json_type(body) = 'ARRAY')
WHERE json_type(e, '$.{key}') IN ({key_type})"""


_COUNTERS = ("total_events", "file_uploads", "processing_started", "downloads", "errors", "unique_sessions", "unique_users", "page_views")
_LANDED_USAGE = _feed_rows("daily_tool_usage", "'BIGINT', 'UBIGINT'", {
    "id": "BIGINT", "date": "DATE", "tool_name": "VARCHAR", **dict.fromkeys(_COUNTERS, "BIGINT"), "updated_at": "TIMESTAMP"})
_LANDED_SESSIONS = _feed_rows("session_analysis", "'VARCHAR'", {
    "session_id": "VARCHAR", "user_id": "VARCHAR", "first_seen": "TIMESTAMP", "last_seen": "TIMESTAMP", "events": "BIGINT",
    "downloads": "BIGINT", "device": "VARCHAR"})

# Rows per source and warehouse table without and with the landed pages.
SCHEDULED_REFRESH_SQL = _with(
    f"""all_events AS (SELECT * FROM analytics_events
  UNION ALL BY NAME SELECT * EXCLUDE (page_id) FROM ({INGEST_EVENT_PAGES_SQL}) WHERE id NOT IN (SELECT id FROM analytics_events))""",
    f"""all_usage AS (SELECT * FROM daily_tool_usage
  UNION ALL BY NAME SELECT DISTINCT ON (id) * EXCLUDE (page_id) FROM ({_LANDED_USAGE} ORDER BY id, page_id)
  WHERE id NOT IN (SELECT id FROM daily_tool_usage))""",
    f"""new_sessions AS (SELECT DISTINCT * EXCLUDE (page_id) FROM ({_LANDED_SESSIONS}) EXCEPT SELECT * FROM session_analysis)""",
    f"""before AS ({FULL_REFRESH_SQL})""",
    "after AS (" + _with(*[c.replace("FROM analytics_events", "FROM all_events").replace("FROM daily_tool_usage", "FROM all_usage")
                           for c in _WAREHOUSE], _ROW_COUNTS_BODY) + ")",
    """SELECT table_name, before.row_count AS rows_before, after.row_count AS rows_after FROM before JOIN after USING (table_name)
UNION ALL SELECT 'analytics_events', (SELECT count(*) FROM analytics_events), (SELECT count(*) FROM all_events)
UNION ALL SELECT 'daily_tool_usage', (SELECT count(*) FROM daily_tool_usage), (SELECT count(*) FROM all_usage)
UNION ALL SELECT 'session_analysis', (SELECT count(*) FROM session_analysis),
  (SELECT count(*) FROM session_analysis) + (SELECT count(*) FROM new_sessions)""")

REFERENCE_SQL["scheduled_refresh"] = SCHEDULED_REFRESH_SQL
