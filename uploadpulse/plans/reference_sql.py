"""Reference SQL (DuckDB dialect) stating what several queries return.

Each statement reads the input tables registered as views under their own
names and is written the plain way, without the rewrites the Spark plans
use (for example, rollups pair every event with every fact of its item and day). Tests run both and compare. Times are epoch nanoseconds or UTC
timestamps without zone.
"""

# Deduplicated events: per (item_id, ts_ns) the latest arrival, then larger up_ts,
# then created, then larger request_id.
DEDUP_EVENTS = """
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id, ts_ns
      ORDER BY arrived_at DESC, up_ts DESC, is_created DESC, request_id DESC) AS rn
    FROM upload_events) WHERE rn = 1)"""

# Attempt facts: t0 is a group's first try, u and uc the item's latest creation times over all and over created events.
ATTEMPT_FACTS = DEDUP_EVENTS + """,
facts AS (
  SELECT make_timestamp(t0 // 1000) AS date_create, item_id, company_id, country, origin, ever AS is_created,
    CASE WHEN u > 0 THEN CAST(trunc((u - t0) / 1e9) AS BIGINT) ELSE 0 END AS attempt,
    CASE WHEN ever AND uc > 0 THEN greatest((uc - t0) / 1e9, 0) ELSE 0 END AS full_time
  FROM (SELECT item_id, company_id, country, origin, min(ts_ns) AS t0 FROM dedup GROUP BY ALL)
  JOIN (SELECT item_id, bool_or(is_created) AS ever, coalesce(max(up_ts), 0) AS u,
          coalesce(max(CASE WHEN is_created THEN up_ts END), 0) AS uc FROM dedup GROUP BY item_id) USING (item_id))"""

ATTEMPT_FACTS_FIRST_STATUS = DEDUP_EVENTS + """,
firsts AS (SELECT item_id, arg_min(is_created, ts_ns) AS first_created FROM dedup GROUP BY item_id),
groups AS (SELECT item_id, company_id, country, origin, min(ts_ns) AS t0 FROM dedup GROUP BY ALL),
items AS (SELECT item_id, coalesce(max(CASE WHEN up_ts > 0 THEN up_ts END), 0) AS u,
            coalesce(max(CASE WHEN is_created THEN up_ts END), 0) AS uc FROM dedup GROUP BY item_id)
SELECT make_timestamp(t0 // 1000) AS date_create, item_id, company_id, country, origin,
  first_created AS is_created,
  CASE WHEN u > 0 THEN CAST(trunc((u - t0) / 1e9) AS BIGINT) ELSE 0 END AS attempt,
  CASE WHEN first_created AND uc > 0 THEN greatest((uc - t0) / 1e9, 0) ELSE 0 END AS full_time
FROM groups JOIN items USING (item_id) JOIN firsts USING (item_id)"""

AS_OF = "TIMESTAMP '2026-03-05 12:00:00'"
AS_OF_NS = "1772712000000000000"
MIDNIGHT_NS = "1772668800000000000"


def _with(cte: str, body: str) -> str:
    return "WITH " + cte.strip() + "\n" + body


def _facts(body: str) -> str:
    return _with(ATTEMPT_FACTS, body)


def _dedup(body: str) -> str:
    return _with(DEDUP_EVENTS, body)


DAY_NS = "86400000000000"


MONTH_OF = "epoch_us(date_trunc('month', make_timestamp(ts_ns // 1000))) * 1000"

# Event-fact pairs with the month key: each event with every fact of its item on its UTC day,
# or once with zeros.
MONTHLY_PAIRS = """,
ev AS (SELECT """ + MONTH_OF + """ AS month_ts, company_id, country, item_id, is_created, category_id, origin,
         media, CAST(make_timestamp(ts_ns // 1000) AS DATE) AS day FROM dedup),
pairs AS (SELECT ev.*, coalesce(f.attempt, 0) AS a, coalesce(f.full_time, 0) AS t
          FROM ev LEFT JOIN facts f ON f.item_id = ev.item_id AND CAST(f.date_create AS DATE) = ev.day)"""


def _monthly(key: str) -> str:
    """Monthly rollup keyed by ``key`` (a comma list of event columns)."""
    join = " AND ".join(f"x.{k} IS NOT DISTINCT FROM g.{k}" for k in key.split(", "))
    return _facts(MONTHLY_PAIRS + """,
g AS (SELECT """ + key + """, count(DISTINCT item_id) FILTER (WHERE is_created) AS first_time,
        avg(a) AS am, stddev_pop(a) AS asd, avg(t) AS tm, stddev_pop(t) AS tsd FROM pairs GROUP BY ALL),
med AS (SELECT """ + key + """, k, sum(v) AS v FROM (SELECT """ + key + """, unnest(map_keys(media)) AS k,
          unnest(map_values(media)) AS v FROM ev) GROUP BY ALL),
cat AS (SELECT """ + key + """, category_id AS k, count(DISTINCT item_id) AS v FROM ev GROUP BY ALL),
ori AS (SELECT """ + key + """, origin AS k, count(DISTINCT item_id) AS v FROM ev GROUP BY ALL)
SELECT g.""" + key.replace(", ", ", g.") + """, g.first_time,
  map_from_entries(coalesce((SELECT list((x.k, x.v)) FROM med x WHERE """ + join + """), [])) AS media,
  map_from_entries(coalesce((SELECT list((x.k, x.v)) FROM cat x WHERE """ + join + """), [])) AS categories,
  map_from_entries(coalesce((SELECT list((x.k, x.v)) FROM ori x WHERE """ + join + """), [])) AS origins,
  g.am AS attempt_time_mean, g.asd AS attempt_time_stddev, g.tm AS full_time_mean, g.tsd AS full_time_stddev
FROM g""")


EVAL_FIRST_US = "1769299215000000"
EVAL_LAST_US = "1773100800000000"

# Samples on the 15-second grid: each distinct sample serves the ticks from its own time until the
# series' next sample or five minutes later, whichever is first.
RESAMPLED = """
s AS (SELECT instance, metric, segment, scraped_at, max(value) AS value FROM gauge_samples GROUP BY ALL),
v AS (SELECT *, epoch_us(scraped_at) AS sat,
        lead(epoch_us(scraped_at)) OVER (PARTITION BY instance, metric, segment ORDER BY scraped_at) AS nxt FROM s),
b AS (SELECT *, greatest(CAST(ceil((sat - """ + EVAL_FIRST_US + """) / 15e6) AS BIGINT), 0) AS k1,
        least(CAST(floor((least(coalesce(nxt, sat + 300000000), sat + 300000000) - 1 - """ + EVAL_FIRST_US + """)
              / 15e6) AS BIGINT), (""" + EVAL_LAST_US + " - " + EVAL_FIRST_US + """) // 15000000) AS k2 FROM v),
resampled AS (SELECT make_timestamp(""" + EVAL_FIRST_US + """ + k * 15000000) AS tick, instance, metric, segment, value
  FROM (SELECT *, unnest(range(k1, k2 + 1)) AS k FROM b WHERE k2 >= k1))"""


def _runs(true_ticks: str, series: str, hold: str, origin_us: str = EVAL_FIRST_US) -> str:
    """Gaps-and-islands states over a CTE ``true_ticks`` of (series..., tick, value) rows."""
    return """,
i AS (SELECT *, (epoch_us(tick) - """ + origin_us + """) // 15000000
        - row_number() OVER (PARTITION BY """ + series + """ ORDER BY tick) AS grp FROM """ + true_ticks + """),
runs AS (SELECT *, min(tick) OVER (PARTITION BY """ + series + """, grp) AS run_start,
  CASE WHEN epoch_us(tick) - epoch_us(min(tick) OVER (PARTITION BY """ + series + """, grp))
    >= """ + hold + """ * 1000000 THEN 'firing' ELSE 'pending' END AS state FROM i)"""


def _single_rule(metric: str, op: str, threshold: str, hold: str) -> str:
    return "WITH " + RESAMPLED.strip() + """,
tt AS (SELECT instance, segment, tick, value FROM resampled
       WHERE metric = '""" + metric + """' AND NOT isnan(value) AND value """ + op + " " + threshold + ")" + _runs(
        "tt", "instance, segment", hold) + "\nSELECT instance, tick, state, value FROM runs"


EMPTY_SEGMENT = "WITH " + RESAMPLED.strip() + """,
ticks AS (SELECT DISTINCT tick FROM resampled),
sums AS (SELECT tick, segment, sum(value) AS value FROM resampled WHERE metric = 'created_items' GROUP BY ALL),
per AS (SELECT ticks.tick, min(coalesce(sums.value, 0)) AS value, bool_or(coalesce(sums.value, 0) = 0) AS ok
        FROM ticks CROSS JOIN (VALUES ('Global'), ('RU')) seg(segment)
        LEFT JOIN sums ON sums.tick = ticks.tick AND sums.segment = seg.segment GROUP BY ticks.tick),
tt AS (SELECT 1 AS one, tick, value FROM per WHERE ok)""" + _runs("tt", "one", "600") + """
SELECT tick, state, value FROM runs"""

# Every rule of alert_rules on the resampled series, with run starts kept for episodes.
ALERT_STATES = "WITH " + RESAMPLED.strip() + """,
plain AS (SELECT r.rule, x.instance, x.segment, x.tick, x.value, r.hold_seconds FROM resampled x
          JOIN alert_rules r ON r.metric = x.metric AND len(r.segments) = 0
          WHERE NOT isnan(x.value) AND CASE r.op WHEN '>' THEN x.value > r.threshold WHEN '<' THEN x.value < r.threshold
                WHEN '==' THEN x.value = r.threshold END),
ticks AS (SELECT DISTINCT tick FROM resampled),
rs AS (SELECT rule, metric, op, threshold, hold_seconds, unnest(segments) AS segment FROM alert_rules
       WHERE len(segments) > 0),
sums AS (SELECT tick, metric, segment, sum(value) AS value FROM resampled GROUP BY ALL),
segv AS (SELECT rs.rule, rs.op, rs.threshold, rs.hold_seconds, ticks.tick, coalesce(sums.value, 0) AS value
         FROM ticks CROSS JOIN rs LEFT JOIN sums ON sums.tick = ticks.tick AND sums.metric = rs.metric
         AND sums.segment = rs.segment),
seg AS (SELECT rule, CAST(NULL AS VARCHAR) AS instance, CAST(NULL AS VARCHAR) AS segment, tick, min(value) AS value,
          hold_seconds FROM segv GROUP BY rule, op, threshold, hold_seconds, tick
        HAVING bool_or(NOT isnan(value) AND CASE op WHEN '>' THEN value > threshold
               WHEN '<' THEN value < threshold WHEN '==' THEN value = threshold END)),
tt AS (SELECT * FROM plain UNION ALL SELECT * FROM seg)""" + _runs("tt", "rule, instance, segment", "hold_seconds") + """,
states AS (SELECT runs.rule, instance, segment, tick, state, value, a.severity,
             replace(a.summary, '{value}', CAST(value AS VARCHAR)) AS summary, run_start
           FROM runs JOIN alert_rules a USING (rule))"""


# The payload of each deduplicated event, when it is exactly one JSON object.
PAYLOAD = DEDUP_EVENTS + """,
p AS (SELECT item_id, ts_ns, url_by_media,
        coalesce(json_valid(data) AND json_type(CASE WHEN json_valid(data) THEN data END) = 'OBJECT', false) AS ok,
        data FROM dedup),
j AS (SELECT item_id, ts_ns, url_by_media, ok, CASE WHEN ok THEN CAST(data AS JSON) END AS d FROM p),
u AS (SELECT item_id, ts_ns, url_by_media, ok AS payload_ok,
        CASE WHEN json_type(d, '$.info') = 'VARCHAR' THEN json_extract_string(d, '$.info') END AS info,
        CASE WHEN json_type(d, '$.company_id') IN ('BIGINT', 'UBIGINT')
          THEN TRY_CAST(json_extract(d, '$.company_id') AS BIGINT) END AS payload_company_id,
        CASE WHEN json_type(d, '$.production_country') = 'VARCHAR'
          THEN json_extract_string(d, '$.production_country') END AS production_country,
        CASE WHEN json_type(d, '$.media_files') = 'ARRAY' AND coalesce(list_bool_and(list_transform(
            CAST(json_extract(d, '$.media_files') AS JSON[]), lambda x: json_type(x) IN ('VARCHAR', 'NULL'))), true)
          THEN list_transform(CAST(json_extract(d, '$.media_files') AS JSON[]),
                              lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN json_extract_string(x, '$') END)
          END AS media_files
      FROM j)"""


SERIES_START_US = "1772409600000000"

# The seven gauges at every ten-second tick of 2026-03-02, each computed directly from its definition.
GAUGE_SERIES = ATTEMPT_FACTS + """,
ticks AS (SELECT k, make_timestamp(""" + SERIES_START_US + """ + k * 10000000) AS tick,
            (""" + SERIES_START_US + """ + k * 10000000) * 1000 AS tick_ns FROM range(1, 8641) r(k)),
sellers AS (SELECT t.k, count(DISTINCT e.company_id) AS v FROM ticks t LEFT JOIN upload_events e
            ON e.ts_ns >= (t.tick_ns // """ + DAY_NS + ") * " + DAY_NS + """ AND e.ts_ns < t.tick_ns GROUP BY t.k),
stats AS (SELECT t.k, avg(f.attempt) AS a, stddev_pop(f.attempt) AS sd FROM ticks t
          LEFT JOIN facts f ON f.date_create < t.tick GROUP BY t.k),
win AS (SELECT t.k, count(f.item_id) AS n, count(f.item_id) FILTER (WHERE NOT f.is_created) AS failed,
          count(DISTINCT f.item_id) FILTER (WHERE f.is_created AND f.country IS NOT NULL AND f.country != 'RU') AS g,
          count(DISTINCT f.item_id) FILTER (WHERE f.is_created AND (f.country IS NULL OR f.country = 'RU')) AS ru
        FROM ticks t LEFT JOIN facts f ON f.date_create >= t.tick - INTERVAL 1 MINUTE AND f.date_create < t.tick
        GROUP BY t.k),
series AS (
  SELECT k, 'unique_sellers' AS metric, CAST(NULL AS VARCHAR) AS segment, CAST(v AS DOUBLE) AS value FROM sellers
  UNION ALL SELECT k, 'avg_attempt', NULL, a FROM stats
  UNION ALL SELECT k, 'stddev_attempt', NULL, sd FROM stats
  UNION ALL SELECT k, 'upper_bound_attempt', NULL, a + 3 * sd FROM stats
  UNION ALL SELECT k, 'failure_rate', NULL, CASE WHEN n > 0 THEN 100.0 * failed / n END FROM win
  UNION ALL SELECT k, 'created_items', 'Global', CAST(g AS DOUBLE) FROM win
  UNION ALL SELECT k, 'created_items', 'RU', CAST(ru AS DOUBLE) FROM win)"""

EVAL_ORIGIN_US = "1772409615000000"

# Rules over the series on the 15-second grid: at tick T the value of the latest gauge tick at or before T.
ALERTS_FROM_EVENTS = GAUGE_SERIES + """,
evals AS (SELECT make_timestamp(""" + SERIES_START_US + """ + 15000000 * j) AS tick, (15 * j) // 10 AS k
          FROM range(1, 5761) r(j)),
grid AS (SELECT e.tick, s.metric, s.segment, s.value FROM evals e JOIN series s USING (k)),
plain AS (SELECT r.rule, g.tick, g.value, r.hold_seconds FROM grid g JOIN alert_rules r
          ON r.metric = g.metric AND len(r.segments) = 0 AND g.segment IS NULL
          WHERE g.value IS NOT NULL AND NOT isnan(g.value) AND CASE r.op WHEN '>' THEN g.value > r.threshold
                WHEN '<' THEN g.value < r.threshold WHEN '==' THEN g.value = r.threshold END),
rs AS (SELECT rule, metric, op, threshold, hold_seconds, unnest(segments) AS segment FROM alert_rules
       WHERE len(segments) > 0),
seg AS (SELECT rs.rule, g.tick, min(g.value) AS value, rs.hold_seconds FROM grid g JOIN rs
          ON rs.metric = g.metric AND rs.segment = g.segment
        GROUP BY rs.rule, rs.op, rs.threshold, rs.hold_seconds, g.tick
        HAVING bool_or(g.value IS NOT NULL AND NOT isnan(g.value) AND CASE rs.op WHEN '>' THEN g.value > rs.threshold
               WHEN '<' THEN g.value < rs.threshold WHEN '==' THEN g.value = rs.threshold END)),
tt AS (SELECT * FROM plain UNION ALL SELECT * FROM seg)""" + _runs("tt", "rule", "hold_seconds", EVAL_ORIGIN_US) + """
SELECT runs.rule, tick, state, value, a.severity FROM runs JOIN alert_rules a USING (rule)"""


# First copies of each event, unless late: a row is late when its ts_ns is more than a day older than
# the newest ts_ns among rows that arrived strictly before it.
FIRST_COPIES = """
WITH a AS (SELECT *, epoch_us(arrived_at) AS at_us FROM upload_events),
s AS (SELECT *, max(ts_ns) OVER (ORDER BY at_us RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest FROM a),
f AS (SELECT *, min(at_us) OVER (PARTITION BY item_id, ts_ns) AS first_at FROM s),
k AS (SELECT * FROM f WHERE at_us = first_at AND (newest IS NULL OR ts_ns >= newest - """ + DAY_NS + """)),
r AS (SELECT *, row_number() OVER (PARTITION BY item_id, ts_ns ORDER BY up_ts DESC, is_created DESC,
        request_id DESC) AS rn FROM k)
SELECT ts_ns, item_id, company_id, category_id, origin, media, country, url_by_media, event, attempt_id, request_id,
  up_ts, is_created, origin_id, data, arrived_at FROM r WHERE rn = 1"""


CYCLES = """,
numbered AS (SELECT *, 1 + coalesce(sum(CAST(is_created AS INT)) OVER (PARTITION BY item_id ORDER BY ts_ns
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS cycle FROM dedup),
cycles AS (SELECT item_id, CAST(cycle AS BIGINT) AS cycle, arg_min(company_id, ts_ns) AS company_id,
    (list(country ORDER BY ts_ns))[1] AS country, arg_min(origin, ts_ns) AS origin, min(ts_ns) AS first_ts, max(ts_ns) AS last_ts,
    count(*) AS tries, bool_or(is_created) AS is_created, max(up_ts) FILTER (WHERE is_created) AS up
  FROM numbered GROUP BY item_id, cycle)"""

CREATION_TIME_PERCENTILES = CYCLES + """,
ranked AS (SELECT CAST(make_timestamp(first_ts // 1000) AS DATE) AS day, origin, greatest((up - first_ts) / 1e9, 0) AS t FROM cycles WHERE up > 0),
lists AS (SELECT day, origin, count(*) AS n, list(t ORDER BY t) AS ts FROM ranked GROUP BY day, origin)
SELECT day, origin, n AS cycles, ts[(50 * n + 99) // 100] AS p50, ts[(95 * n + 99) // 100] AS p95, ts[(99 * n + 99) // 100] AS p99 FROM lists"""

SURVIVAL_CURVE = CYCLES + """,
lengths AS (SELECT origin, is_created, greatest(((CASE WHEN is_created THEN up ELSE 1773100800000000000 END) - first_ts) // 1000000000, 0) AS s
  FROM cycles WHERE CASE WHEN is_created THEN up > 0 ELSE first_ts < 1773100800000000000 END),
steps AS (SELECT DISTINCT origin, s FROM lengths WHERE is_created),
risks AS (SELECT t.origin, t.s, count(*) AS at_risk, count(*) FILTER (WHERE l.is_created AND l.s = t.s) AS created
  FROM steps t JOIN lengths l ON l.origin = t.origin AND l.s >= t.s GROUP BY ALL)
SELECT origin, CAST(s AS BIGINT) AS seconds, at_risk, created,
  product(1 - created / at_risk) OVER (PARTITION BY origin ORDER BY s) AS open_share FROM risks"""

# An incident is a run of ticks at which a component has a firing alert.
ALERT_INCIDENTS = """,
firing AS (SELECT component, rule, instance, segment, states.severity, tick FROM states JOIN alert_rules USING (rule) WHERE state = 'firing'),
open_ticks AS (SELECT *, epoch(tick) // 15 - row_number() OVER (PARTITION BY component ORDER BY tick) AS run
  FROM (SELECT component, tick, count(*) AS n FROM firing GROUP BY ALL))
SELECT component, min(tick) AS started_at, max(tick) AS ended_at, list_sort(list(DISTINCT rule)) AS rules, bool_or(severity = 'critical') AS critical,
  count(DISTINCT (rule, coalesce(instance, '-'), coalesce(segment, '-'))) AS alerts, max(n) AS peak_alerts
FROM open_ticks JOIN firing USING (component, tick) GROUP BY component, run"""

MEDIA_HOSTS = """,
files AS (SELECT item_id, ts_ns, unnest(media_files) AS url FROM u),
hosts AS (SELECT item_id, ts_ns, nullif(translate(regexp_extract(url, '^(?s:.*?)://([^/?#]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS host FROM files),
per_event AS (SELECT host, item_id, ts_ns, count(*) AS files FROM hosts GROUP BY ALL)
SELECT host, sum(files) AS files, count(*) AS events, count(DISTINCT item_id) AS items, count(*) FILTER (WHERE is_created) AS created_events,
  count(*) FILTER (WHERE is_created) / count(*) AS created_share
FROM per_event JOIN (SELECT item_id, ts_ns, is_created FROM dedup) USING (item_id, ts_ns) GROUP BY host"""

# All versions of upload events with corrections; the deduplication then reads both.
CORRECTED_EVENTS = "(SELECT * FROM upload_events UNION ALL BY NAME SELECT * FROM event_corrections)"


def _corrected(cte: str) -> str:
    """The same statement over landed events and corrections, with the tie rules that these need."""
    return cte.replace("FROM upload_events)", f"FROM {CORRECTED_EVENTS})").replace(
        "request_id DESC)", "request_id DESC, company_id DESC, country DESC NULLS LAST, origin DESC)")


CHANGED_FACTS = "WITH was AS (WITH " + ATTEMPT_FACTS.strip() + " SELECT * FROM facts), now AS (WITH " + _corrected(ATTEMPT_FACTS).strip() + """ SELECT * FROM facts)
SELECT coalesce(n.item_id, w.item_id) AS item_id, coalesce(n.company_id, w.company_id) AS company_id, coalesce(n.country, w.country) AS country,
  coalesce(n.origin, w.origin) AS origin, CASE WHEN n.item_id IS NULL THEN 'removed' WHEN w.item_id IS NULL THEN 'added' ELSE 'changed' END AS change,
  coalesce(n.date_create, w.date_create) AS date_create, coalesce(n.is_created, w.is_created) AS is_created,
  coalesce(n.attempt, w.attempt) AS attempt, coalesce(n.full_time, w.full_time) AS full_time
FROM now n FULL JOIN was w ON n.item_id = w.item_id AND n.company_id = w.company_id AND n.country IS NOT DISTINCT FROM w.country AND n.origin = w.origin
WHERE n.item_id IS NULL OR w.item_id IS NULL
  OR (n.date_create, n.is_created, n.attempt, n.full_time) IS DISTINCT FROM (w.date_create, w.is_created, w.attempt, w.full_time)"""

# Rows and control totals of the stored tables per partition.
TABLE_REPORT = """,
e AS (SELECT *, make_timestamp(ts_ns // 1000) AS t, coalesce(list_sum(map_values(media)), 0) AS files FROM dedup),
report AS (
  SELECT 'attributes' AS table_name, strftime(t, '%Y%m') AS k, count(*) AS rows, sum(files) AS total FROM e GROUP BY ALL
  UNION ALL SELECT 'statuses', strftime(t, '%Y%m%d'), count(*), count(*) FILTER (WHERE is_created) FROM e GROUP BY ALL
  UNION ALL SELECT 'attempt_facts', strftime(date_create, '%Y%m%d'), count(*), count(*) FILTER (WHERE is_created) FROM facts GROUP BY ALL
  UNION ALL SELECT name, k, count(*), sum(files) FROM (
    SELECT strftime(t, '%Y%m') AS k, company_id, country, sum(files) AS files FROM e GROUP BY ALL), (VALUES ('monthly'), ('yearly')) v(name) GROUP BY ALL
  UNION ALL SELECT 'change_log', k, count(*), sum(n) FROM (
    SELECT strftime(t, '%Y%m') AS k, CAST(t AS DATE) AS d, company_id, country, count(DISTINCT (origin, item_id)) AS n FROM e GROUP BY ALL) GROUP BY ALL),
stored AS (SELECT table_name, CAST(k AS INTEGER) AS partition_key, rows, CAST(total AS BIGINT) AS total FROM report)"""

ERASED_SELLER = "WITH was AS (WITH " + _corrected(ATTEMPT_FACTS + TABLE_REPORT).strip() + " SELECT * FROM stored), now AS (WITH " + _corrected(
    ATTEMPT_FACTS + TABLE_REPORT).strip().replace("WHERE rn = 1)", "WHERE rn = 1 AND company_id <> 1001)", 1) + """ SELECT * FROM stored)
SELECT table_name, partition_key, w.rows AS rows_before, coalesce(n.rows, 0) AS rows_after, w.total AS total_before, coalesce(n.total, 0) AS total_after
FROM was w LEFT JOIN now n USING (table_name, partition_key)"""

RETENTION = """,
r AS (SELECT DISTINCT ON (table_name, t, id) * FROM (
  SELECT 'attributes' AS table_name, strftime(t, '%Y%m') AS k, t, item_id || ' ' || ts_ns AS id, ts_ns + 86400000000000 > 1773057600000000000 AS stays FROM e
  UNION ALL SELECT 'statuses', strftime(t, '%Y%m%d'), t, item_id || ' ' || ts_ns, ts_ns + 86400000000000 > 1773057600000000000 FROM e
  UNION ALL SELECT 'monthly', strftime(m, '%Y%m'), m, company_id || coalesce(country, '-'), m + INTERVAL 1 MONTH > TIMESTAMP '2026-03-09 12:00:00' FROM e
  UNION ALL SELECT 'yearly', strftime(m, '%Y%m'), m, company_id || coalesce(country, '-'), m + INTERVAL 1 YEAR > TIMESTAMP '2026-03-09 12:00:00' FROM e))
SELECT table_name, CAST(k AS INTEGER) AS partition_key, count(*) AS rows_before, count(*) FILTER (WHERE stays) AS rows_after,
  CASE WHEN count(*) FILTER (WHERE stays) = 0 THEN 'removed' WHEN bool_and(stays) THEN 'untouched' ELSE 'rewritten' END AS action
FROM r GROUP BY ALL"""


# Every threshold and hold time tried tick by tick, for the rules without segments and the one with.
BACKTEST = "WITH " + RESAMPLED.strip() + """,
p AS (SELECT CAST(50 + 10 * i AS INTEGER) AS percent FROM range(16) t(i)), h AS (SELECT CAST(60 * i AS INTEGER) AS hold_seconds FROM range(31) t(i)),
per_series AS (SELECT rule, op, threshold, instance, segment, tick, value FROM resampled JOIN alert_rules USING (metric) WHERE len(segments) = 0),
grid AS (SELECT rule, op, threshold, metric, tick, unnest(segments) AS segment FROM alert_rules, (SELECT DISTINCT tick FROM resampled) WHERE len(segments) > 0),
sums AS (SELECT tick, metric, segment, sum(value) AS value FROM resampled GROUP BY ALL),
per_segment AS (SELECT g.rule, g.op, g.threshold, NULL AS instance, NULL AS segment, g.tick, coalesce(s.value, 0) AS value FROM grid g LEFT JOIN sums s USING (tick, metric, segment)),
t AS (SELECT DISTINCT rule, percent, instance, segment, tick FROM (SELECT * FROM per_series UNION ALL SELECT * FROM per_segment), p
  WHERE NOT isnan(value) AND CASE op WHEN '>' THEN value > threshold * percent / 100 WHEN '<' THEN value < threshold * percent / 100 ELSE value = threshold * percent / 100 END),
i AS (SELECT *, epoch(tick) // 15 - row_number() OVER (PARTITION BY rule, percent, instance, segment ORDER BY tick) AS run FROM t),
f AS (SELECT *, epoch(tick) - epoch(min(tick) OVER (PARTITION BY rule, percent, instance, segment, run)) AS held FROM i),
c AS (SELECT rule, percent, hold_seconds, count(DISTINCT (coalesce(instance, ''), coalesce(segment, ''), run)) AS episodes, count(*) AS firing_ticks
  FROM f JOIN h ON held >= hold_seconds GROUP BY ALL)
SELECT r.rule, p.percent, h.hold_seconds, r.threshold * p.percent / 100 AS threshold, coalesce(episodes, 0) AS episodes, coalesce(firing_ticks, 0) AS firing_ticks
FROM alert_rules r CROSS JOIN p CROSS JOIN h LEFT JOIN c ON c.rule = r.rule AND c.percent = p.percent AND c.hold_seconds = h.hold_seconds"""

FAILURE_DRIVERS = """,
f AS (SELECT CAST(date_create AS DATE) AS day, * FROM facts),
g AS (SELECT day, company_id, country, origin, grouping(company_id) AS gc, grouping(country) AS gk, grouping(origin) AS go, count(*) AS n,
        count(*) FILTER (WHERE NOT is_created) AS failed FROM f GROUP BY day, CUBE (company_id, country, origin)),
d AS (SELECT a.day, a.n, sum(b.n) AS n7 FROM g a JOIN g b ON b.day BETWEEN a.day - 7 AND a.day - 1 WHERE a.gc + a.gk + a.go = 3 AND b.gc + b.gk + b.go = 3 GROUP BY ALL),
k AS (SELECT g.*, coalesce((SELECT sum(o.failed) FROM g o WHERE o.day BETWEEN g.day - 7 AND g.day - 1 AND (o.gc, o.gk, o.go) = (g.gc, g.gk, g.go)
          AND o.company_id IS NOT DISTINCT FROM g.company_id AND o.country IS NOT DISTINCT FROM g.country AND o.origin IS NOT DISTINCT FROM g.origin), 0) AS failed7
  FROM g WHERE gc + gk + go < 3 AND NOT EXISTS (SELECT 1 FROM g w WHERE w.day = g.day AND w.n = g.n AND w.gc + w.gk + w.go = g.gc + g.gk + g.go + 1 AND w.gc + w.gk + w.go < 3
    AND w.gc >= g.gc AND w.gk >= g.gk AND w.go >= g.go AND (w.gc = 1 OR w.company_id IS NOT DISTINCT FROM g.company_id)
    AND (w.gk = 1 OR w.country IS NOT DISTINCT FROM g.country) AND (w.go = 1 OR w.origin IS NOT DISTINCT FROM g.origin))),
r AS (SELECT k.day, concat_ws(',', CASE WHEN gc = 0 THEN 'company_id' END, CASE WHEN gk = 0 THEN 'country' END, CASE WHEN go = 0 THEN 'origin' END) AS grouped_by,
    company_id, country, origin, k.n AS facts, failed, k.failed * d.n7 - failed7 * d.n AS rise, 100 * (failed / d.n - failed7 / d.n7) AS change
  FROM k JOIN d USING (day))
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY rise DESC, grouped_by, company_id NULLS FIRST, country NULLS FIRST, origin NULLS FIRST) AS INTEGER) AS rank,
  grouped_by, company_id, country, origin, facts, failed, change FROM r WHERE rise > 0 QUALIFY rank <= 10"""


def oracles() -> dict[str, str]:
    """Reference SQL per query name."""
    streams = {
        "stream_attempt_facts": _facts("SELECT * FROM facts"),
        "stream_rollups": _monthly("month_ts, company_id, country"),
        "stream_alerts": ALERT_STATES + """
SELECT rule, instance, segment, tick, state, value, severity, summary FROM states""",
        "stream_dedup_events": FIRST_COPIES,
    }
    return streams | {
        "upload_cycles": _dedup(CYCLES + """
SELECT * EXCLUDE (up), CASE WHEN up > 0 THEN greatest((up - first_ts) / 1e9, 0) ELSE 0 END AS full_time FROM cycles"""),
        "creation_time_percentiles": _dedup(CREATION_TIME_PERCENTILES),
        "upload_survival_curve": _dedup(SURVIVAL_CURVE),
        "alert_incidents": ALERT_STATES + ALERT_INCIDENTS,
        "media_host_outcomes": _with(PAYLOAD, MEDIA_HOSTS),
        "apply_event_corrections": CHANGED_FACTS,
        "backtest_alert_rules": BACKTEST,
        "explain_failure_rate": _facts(FAILURE_DRIVERS),
        "compact_stream_tables": _facts(TABLE_REPORT + " SELECT * FROM stored"),
        "erase_seller": ERASED_SELLER,
        "retention_partitions": _dedup(""",
e AS (SELECT *, make_timestamp(ts_ns // 1000) AS t, date_trunc('month', make_timestamp(ts_ns // 1000)) AS m FROM dedup)""" + RETENTION),
        "gauge_series": "WITH " + GAUGE_SERIES.strip() + """
SELECT t.tick, s.metric, s.segment, s.value FROM series s JOIN ticks t USING (k)""",
        "alerts_from_events": "WITH " + ALERTS_FROM_EVENTS.strip(),
        "unpack_event_payload": _with(PAYLOAD, "SELECT item_id, ts_ns, payload_ok, info, payload_company_id, "
                                               "production_country, media_files FROM u"),
        "url_counts_from_payload": _with(PAYLOAD, """,
k AS (SELECT item_id, ts_ns, url_by_media, list_transform(list_filter(coalesce(media_files, []), lambda x: x IS NOT NULL),
        lambda x: string_split(x, '.')[-1] || ':' || x) AS keys FROM u),
c AS (SELECT item_id, ts_ns, url_by_media, map_from_entries(coalesce(list_transform(list_distinct(keys),
        lambda y: {'k': y, 'v': CAST(len(list_filter(keys, lambda x: x = y)) AS BIGINT)}), [])) AS url_counts FROM k)
SELECT item_id, ts_ns, url_counts,
  coalesce(list_sort(map_entries(url_counts)) = list_sort(map_entries(url_by_media)), false) AS matches FROM c"""),
        "seller_yearly_totals": _facts(MONTHLY_PAIRS + """,
y AS (SELECT year(make_timestamp(month_ts // 1000)) AS year, company_id, count(*) AS n, avg(a) AS am,
        stddev_pop(a) AS asd, avg(t) AS tm, stddev_pop(t) AS tsd FROM pairs GROUP BY 1, 2),
f AS (SELECT year(make_timestamp(month_ts // 1000)) AS year, company_id, sum(ft) AS first_time FROM (
        SELECT month_ts, company_id, country, count(DISTINCT item_id) FILTER (WHERE is_created) AS ft
        FROM ev GROUP BY ALL) GROUP BY 1, 2),
m AS (SELECT year(make_timestamp(month_ts // 1000)) AS year, company_id, k, sum(v) AS v FROM (
        SELECT month_ts, company_id, unnest(map_keys(media)) AS k, unnest(map_values(media)) AS v FROM ev)
      GROUP BY ALL)
SELECT CAST(y.year AS INTEGER) AS year, y.company_id, f.first_time,
  map_from_entries(coalesce((SELECT list((m.k, m.v)) FROM m WHERE m.year = y.year AND m.company_id = y.company_id),
                            [])) AS media,
  y.am AS attempt_time_mean, y.asd AS attempt_time_stddev, y.tm AS full_time_mean, y.tsd AS full_time_stddev
FROM y JOIN f USING (year, company_id)"""),
        "expire_rollup_rows": _dedup(""",
k AS (SELECT DISTINCT """ + MONTH_OF + """ AS month_ts, company_id, country FROM dedup)
SELECT 'monthly' AS table_name, * FROM k
WHERE make_timestamp(month_ts // 1000) + INTERVAL 1 MONTH > TIMESTAMP '2026-02-15 00:00:00'
UNION ALL
SELECT 'yearly', * FROM k WHERE make_timestamp(month_ts // 1000) + INTERVAL 1 YEAR > TIMESTAMP '2026-02-15 00:00:00'"""),
        "build_monthly_rollup": _monthly("month_ts, company_id, country"),
        "build_yearly_rollup": _monthly("month_ts, company_id, country"),
        "compact_monthly_states": _monthly("month_ts, company_id, country"),
        "monthly_rollup_by_seller": _monthly("month_ts, company_id"),
        "resample_gauges": "WITH " + RESAMPLED.strip() + "\nSELECT * FROM resampled",
        "alert_high_failure_rate": _single_rule("failure_rate", ">", "50", "300"),
        "alert_high_avg_attempt": _single_rule("avg_attempt", ">", "30", "300"),
        "alert_high_attempt_stddev": _single_rule("stddev_attempt", ">", "20", "600"),
        "alert_few_unique_sellers": _single_rule("unique_sellers", "<", "100", "600"),
        "alert_high_upper_bound": _single_rule("upper_bound_attempt", ">", "60", "300"),
        "alert_empty_segment": EMPTY_SEGMENT,
        "evaluate_alert_rules": ALERT_STATES + """
SELECT rule, instance, segment, tick, state, value, severity, summary FROM states""",
        "alert_episodes": ALERT_STATES + """
SELECT rule, instance, segment, run_start, min(tick) FILTER (WHERE state = 'firing') AS fired_at,
  max(tick) AS last_tick, count(*) AS ticks, max(value) AS max_value, any_value(severity) AS severity
FROM states GROUP BY rule, instance, segment, run_start HAVING count(*) FILTER (WHERE state = 'firing') > 0""",
        "approx_daily_active_items": (
            "SELECT CAST(make_timestamp(ts_ns // 1000) AS DATE) AS day, company_id, count(DISTINCT item_id) AS items "
            "FROM upload_events GROUP BY 1, 2"),
        "duplicate_delivery_report": """
WITH r AS (SELECT *, CAST(make_timestamp(ts_ns // 1000) AS DATE) AS day FROM upload_events),
per_event AS (
  SELECT day, item_id, ts_ns, count(*) AS n,
    count(DISTINCT (company_id, category_id, origin, media, country, url_by_media, event, attempt_id, request_id,
                    up_ts, is_created, origin_id, data, arrived_at)) AS full_rows,
    count(DISTINCT (company_id, category_id, origin, media, country, url_by_media, event, attempt_id, request_id,
                    up_ts, is_created, origin_id, data)) AS versions
  FROM r GROUP BY day, item_id, ts_ns)
SELECT day, sum(n) AS rows, count(*) AS events, sum(n) - sum(full_rows) AS repeated_rows,
  sum(n) - sum(versions) AS same_payload_repeats, count(*) FILTER (WHERE versions >= 2) AS conflicting_events
FROM per_event GROUP BY day""",
        "dedup_upload_events": _dedup("SELECT * FROM dedup"),
        "route_events_to_tables": _dedup(
            "SELECT ts_ns AS ts, item_id, company_id, category_id, origin, media, country, url_by_media, "
            "is_created, up_ts FROM dedup"),
        "expire_event_rows": _dedup(
            "SELECT ts_ns AS ts, item_id, company_id, category_id, origin, media, country, url_by_media, "
            "is_created, up_ts FROM dedup WHERE ts_ns > 1773057600000000000 - " + DAY_NS),
        "build_attempt_facts": _facts("SELECT * FROM facts"),
        "upsert_attempt_facts": _facts("SELECT * FROM facts"),
        "attempt_facts_first_status": "WITH " + ATTEMPT_FACTS_FIRST_STATUS.strip(),
        "preview_attempt_facts": _facts(
            "SELECT * FROM facts ORDER BY item_id, company_id, country ASC NULLS FIRST, origin LIMIT 10"),
        "item_try_summary": _dedup(
            "SELECT item_id, count(*) AS tries, count(*) FILTER (WHERE is_created) AS creations, "
            "min(ts_ns) AS first_ts, max(ts_ns) AS last_ts, min(ts_ns) FILTER (WHERE is_created) AS first_created_ts, "
            "count(DISTINCT company_id) AS sellers FROM dedup GROUP BY item_id"),
        "never_created_items": _dedup(
            "SELECT item_id, count(*) AS tries, min(ts_ns) AS first_ts, max(ts_ns) AS last_ts FROM dedup "
            "GROUP BY item_id HAVING count(*) FILTER (WHERE is_created) = 0"),
        "attempt_numbers": _dedup(""",
numbered AS (
  SELECT item_id, ts_ns, is_created,
    1 + coalesce(count(*) FILTER (WHERE is_created) OVER (PARTITION BY item_id ORDER BY ts_ns
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS cycle
  FROM dedup)
SELECT item_id, ts_ns, is_created, cycle,
  row_number() OVER (PARTITION BY item_id, cycle ORDER BY ts_ns) AS attempt_number FROM numbered"""),
        "tries_to_create_histogram": _dedup(""",
numbered AS (
  SELECT item_id, ts_ns, is_created,
    1 + coalesce(count(*) FILTER (WHERE is_created) OVER (PARTITION BY item_id ORDER BY ts_ns
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS cycle
  FROM dedup),
attempts AS (
  SELECT is_created, row_number() OVER (PARTITION BY item_id, cycle ORDER BY ts_ns) AS attempt_number
  FROM numbered)
SELECT attempt_number, count(*) AS creations,
  count(*) / (SELECT count(*) FROM attempts WHERE is_created) AS share
FROM attempts WHERE is_created GROUP BY attempt_number"""),
        "clock_skew_report": _facts(
            "SELECT CAST(date_create AS DATE) AS day, count(*) AS facts, count(*) FILTER (WHERE attempt < 0) "
            "AS negative, count(*) FILTER (WHERE attempt < 0) / count(*) AS share FROM facts GROUP BY 1"),
        "seller_daily_health": _facts(
            "SELECT company_id, CAST(date_create AS DATE) AS day, count(*) AS facts, "
            "count(*) FILTER (WHERE NOT is_created) AS failed, "
            "100.0 * count(*) FILTER (WHERE NOT is_created) / count(*) AS failure_rate, avg(attempt) AS avg_attempt, "
            "stddev_pop(attempt) AS stddev_attempt, avg(attempt) + 3 * stddev_pop(attempt) AS upper_bound_attempt "
            "FROM facts GROUP BY 1, 2"),
        "seller_attempt_stats": _facts(
            "SELECT company_id, count(*) AS facts, count(*) FILTER (WHERE is_created) AS created, "
            "avg(attempt) AS avg_attempt, stddev_pop(attempt) AS stddev_attempt, "
            "avg(attempt) + 3 * stddev_pop(attempt) AS upper_bound_attempt FROM facts GROUP BY company_id"),
        "attempt_time_stats": _facts(
            "SELECT count(*) AS facts, avg(attempt) AS avg_attempt, stddev_pop(attempt) AS stddev_attempt, "
            "avg(attempt) + 3 * stddev_pop(attempt) AS upper_bound_attempt FROM facts "
            "WHERE date_create < " + AS_OF),
        "failure_rate_last_minute": _facts(
            "SELECT count(*) AS facts, count(*) FILTER (WHERE NOT is_created) AS failed, "
            "CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE NOT is_created) / count(*) END "
            "AS failure_rate FROM facts WHERE date_create >= " + AS_OF + " - INTERVAL 1 MINUTE "
            "AND date_create < " + AS_OF),
        "created_items_by_segment": _facts(
            ", seg AS (SELECT * FROM (VALUES ('Global'), ('RU')) t(segment))\n"
            "SELECT seg.segment, count(DISTINCT f.item_id) AS created_items FROM seg LEFT JOIN facts f "
            "ON f.is_created AND f.date_create >= " + AS_OF + " - INTERVAL 1 MINUTE AND f.date_create < " + AS_OF +
            " AND (CASE WHEN f.country IS NULL OR f.country = 'RU' THEN 'RU' ELSE 'Global' END) = seg.segment "
            "GROUP BY seg.segment"),
        "unique_sellers_today": (
            "SELECT count(DISTINCT company_id) AS unique_sellers FROM upload_events "
            "WHERE ts_ns >= " + MIDNIGHT_NS + " AND ts_ns < " + AS_OF_NS),
        "gauge_snapshot": _facts(""",
w AS (SELECT * FROM facts WHERE date_create < """ + AS_OF + """),
m AS (SELECT * FROM w WHERE date_create >= """ + AS_OF + """ - INTERVAL 1 MINUTE),
seg AS (SELECT * FROM (VALUES ('Global'), ('RU')) t(segment))
SELECT 'unique_sellers' AS metric, CAST(NULL AS VARCHAR) AS segment,
  CAST((SELECT count(DISTINCT company_id) FROM upload_events WHERE ts_ns >= """ + MIDNIGHT_NS +
            """ AND ts_ns < """ + AS_OF_NS + """) AS DOUBLE) AS value
UNION ALL SELECT 'avg_attempt', NULL, (SELECT avg(attempt) FROM w)
UNION ALL SELECT 'stddev_attempt', NULL, (SELECT stddev_pop(attempt) FROM w)
UNION ALL SELECT 'upper_bound_attempt', NULL, (SELECT avg(attempt) + 3 * stddev_pop(attempt) FROM w)
UNION ALL SELECT 'failure_rate', NULL,
  (SELECT CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE NOT is_created) / count(*) END FROM m)
UNION ALL SELECT 'created_items', seg.segment, CAST(count(DISTINCT m.item_id) AS DOUBLE)
  FROM seg LEFT JOIN m ON m.is_created
   AND (CASE WHEN m.country IS NULL OR m.country = 'RU' THEN 'RU' ELSE 'Global' END) = seg.segment
  GROUP BY seg.segment"""),
        "live_upload_metrics": _facts(
            "SELECT date_trunc('minute', date_create) AS minute_start, count(*) AS facts, "
            "count(*) FILTER (WHERE NOT is_created) AS failed, "
            "100.0 * count(*) FILTER (WHERE NOT is_created) / count(*) AS failure_rate, "
            "avg(attempt) AS avg_attempt, count(DISTINCT item_id) FILTER (WHERE is_created) AS created_items "
            "FROM facts GROUP BY 1"),
        "latency_histogram": _facts(""",
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(0, 14)),
c AS (SELECT CASE WHEN full_time < 0 THEN 0 WHEN full_time >= 60 THEN 13
             ELSE CAST(floor(full_time / 5) AS INTEGER) + 1 END AS bin, count(*) AS n
      FROM facts WHERE is_created GROUP BY 1)
SELECT bins.bin, CASE WHEN bins.bin > 0 THEN 5.0 * (bins.bin - 1) END AS bin_lo,
  CASE WHEN bins.bin < 13 THEN 5.0 * bins.bin END AS bin_hi, coalesce(c.n, 0) AS facts
FROM bins LEFT JOIN c USING (bin)"""),
        "attempt_control_chart": _facts(""",
lim AS (SELECT avg(attempt) AS center, avg(attempt) + 3 * stddev_pop(attempt) AS upper FROM facts)
SELECT date_trunc('hour', date_create) AS hour_start, count(*) AS facts, avg(attempt) AS mean_attempt,
  any_value(center) AS center, any_value(upper) AS upper, avg(attempt) > any_value(upper) AS breach
FROM facts, lim GROUP BY 1"""),
        "daily_created_by_segment": _facts(""",
days AS (SELECT DISTINCT CAST(date_create AS DATE) AS day FROM facts),
seg AS (SELECT * FROM (VALUES ('Global'), ('RU')) t(segment))
SELECT days.day, seg.segment, count(DISTINCT f.item_id) AS created_items
FROM days CROSS JOIN seg LEFT JOIN facts f ON CAST(f.date_create AS DATE) = days.day AND f.is_created
  AND (CASE WHEN f.country IS NULL OR f.country = 'RU' THEN 'RU' ELSE 'Global' END) = seg.segment
GROUP BY 1, 2"""),
        "daily_unique_sellers": (
            "SELECT CAST(make_timestamp(ts_ns // 1000) AS DATE) AS day, count(DISTINCT company_id) AS sellers "
            "FROM upload_events GROUP BY 1"),
        "monthly_items_by_category": (
            "SELECT epoch_us(date_trunc('month', make_timestamp(ts_ns // 1000))) * 1000 AS month_ts, category_id, "
            "count(DISTINCT item_id) AS items FROM upload_events GROUP BY 1, 2"),
        "daily_origin_outcomes": _dedup(""",
flags AS (SELECT item_id, bool_or(is_created) AS created, bool_or(NOT is_created) AS tried FROM dedup GROUP BY 1)
SELECT (ts_ns // """ + DAY_NS + ") * " + DAY_NS + """ AS day_ts, origin, count(DISTINCT item_id) AS items,
  count(DISTINCT item_id) FILTER (WHERE created) AS created_items,
  count(DISTINCT item_id) FILTER (WHERE tried) AS tried_items
FROM dedup JOIN flags USING (item_id) GROUP BY 1, 2"""),
        "rows_per_partition_key": _dedup("""
SELECT 'attributes' AS table_name, CAST(strftime(make_timestamp(ts_ns // 1000), '%Y%m') AS INTEGER)
  AS partition_key, count(*) AS rows FROM dedup GROUP BY 2
UNION ALL
SELECT 'statuses', CAST(strftime(make_timestamp(ts_ns // 1000), '%Y%m%d') AS INTEGER), count(*)
FROM dedup GROUP BY 2"""),
        "late_arrival_report": """
WITH d AS (SELECT CAST(make_timestamp(ts_ns // 1000) AS DATE) AS day,
             (epoch_us(arrived_at) - ts_ns // 1000) / 1e6 AS delay FROM upload_events)
SELECT day, count(*) AS rows, count(*) FILTER (WHERE delay > 60) AS late_minute,
  count(*) FILTER (WHERE delay > 3600) AS late_hour, count(*) FILTER (WHERE delay > 86400) AS late_day,
  count(*) FILTER (WHERE delay < 0) AS early, max(delay) AS max_delay_seconds FROM d GROUP BY day""",
        "ingest_progress": """
SELECT polled_at, host, consumer_id, a.topic, a.partition_id, a.current_offset, last_poll_time, num_messages_read
FROM (SELECT *, unnest(assignments) AS a FROM consumer_status WHERE table_name = 'upload_events_consumer')
ORDER BY host, a.partition_id, polled_at""",
        "consumer_restarts": """
WITH s AS (
  SELECT host, consumer_id, polled_at,
    lag(polled_at) OVER (PARTITION BY host, consumer_id ORDER BY polled_at) AS previous_polled_at,
    lag(num_messages_read) OVER (PARTITION BY host, consumer_id ORDER BY polled_at) AS previous_read,
    num_messages_read
  FROM consumer_status WHERE table_name = 'upload_events_consumer')
SELECT * FROM s WHERE num_messages_read < previous_read""",
        "messages_per_partition": """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day
           FROM event_messages)
SELECT topic, "partition", day, count(*) AS messages, min("offset") AS first_offset, max("offset") AS last_offset,
  max("offset") - min("offset") + 1 - count(*) AS missing_offsets FROM m GROUP BY 1, 2, 3""",
        "scrape_gaps": """
WITH t AS (SELECT DISTINCT instance, scraped_at FROM gauge_samples),
g AS (SELECT instance, scraped_at AS gap_start,
        lead(scraped_at) OVER (PARTITION BY instance ORDER BY scraped_at) AS gap_end FROM t)
SELECT instance, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM g WHERE gap_end IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 > 30""",
        "latest_item_stats": """
SELECT item_id, arg_max(stat, (written_at, stat)) AS stat, max(written_at) AS written_at,
  item_id // 10000000 AS id_range FROM item_stat_writes GROUP BY item_id""",
        "consumer_lag": """
WITH a AS (SELECT polled_at, consumer_id, x.partition_id, x.current_offset
           FROM (SELECT *, unnest(assignments) AS x FROM consumer_status WHERE table_name = 'upload_events_consumer')
           WHERE x.topic = 'uploads'),
l AS (SELECT partition_id, arg_max(polled_at, (polled_at, current_offset)) AS polled_at,
        arg_max(consumer_id, (polled_at, current_offset)) AS consumer_id,
        arg_max(current_offset, (polled_at, current_offset)) AS current_offset FROM a GROUP BY partition_id),
e AS (SELECT l.partition_id, max(m."offset") + 1 AS end_offset FROM l JOIN event_messages m
        ON m.topic = 'uploads' AND m."partition" = l.partition_id AND m.received_at <= l.polled_at
      GROUP BY l.partition_id)
SELECT l.partition_id, l.polled_at, l.consumer_id, l.current_offset, e.end_offset,
  e.end_offset - l.current_offset AS lag FROM l LEFT JOIN e USING (partition_id)""",
        "monthly_latency_by_country": _facts(""",
pairs AS (
  SELECT epoch_us(date_trunc('month', make_timestamp(d.ts_ns // 1000))) * 1000 AS month_ts, d.country,
    coalesce(f.attempt, 0) AS attempt, coalesce(f.full_time, 0) AS full_time
  FROM dedup d LEFT JOIN facts f ON f.item_id = d.item_id
    AND CAST(f.date_create AS DATE) = CAST(make_timestamp(d.ts_ns // 1000) AS DATE))
SELECT month_ts, country, count(*) AS pairs, avg(attempt) AS attempt_mean, stddev_pop(attempt) AS attempt_stddev,
  avg(full_time) AS full_time_mean, stddev_pop(full_time) AS full_time_stddev FROM pairs GROUP BY 1, 2"""),
        "restate_rollups_after_late_rows": _dedup(""",
flags AS (SELECT item_id, bool_or(is_created) AS created, bool_or(NOT is_created) AS tried FROM dedup GROUP BY 1),
per AS (
  SELECT (ts_ns // """ + DAY_NS + ") * " + DAY_NS + """ AS day_ts, company_id, country, origin,
    count(DISTINCT item_id) AS n, count(DISTINCT item_id) FILTER (WHERE created) AS c,
    count(DISTINCT item_id) FILTER (WHERE tried) AS t
  FROM dedup JOIN flags USING (item_id) GROUP BY 1, 2, 3, 4)
SELECT day_ts, company_id, country,
  map_from_entries(list((origin, n) ORDER BY origin)) AS origins,
  map_from_entries(coalesce(list((origin, c) ORDER BY origin) FILTER (WHERE c > 0), [])) AS item_origins,
  map_from_entries(coalesce(list((origin, t) ORDER BY origin) FILTER (WHERE t > 0), [])) AS try_item_origins
FROM per GROUP BY 1, 2, 3"""),
        "build_change_log": _dedup(""",
flags AS (SELECT item_id, bool_or(is_created) AS created, bool_or(NOT is_created) AS tried FROM dedup GROUP BY 1),
per AS (
  SELECT (ts_ns // """ + DAY_NS + ") * " + DAY_NS + """ AS day_ts, company_id, country, origin,
    count(DISTINCT item_id) AS n, count(DISTINCT item_id) FILTER (WHERE created) AS c,
    count(DISTINCT item_id) FILTER (WHERE tried) AS t
  FROM dedup JOIN flags USING (item_id) GROUP BY 1, 2, 3, 4)
SELECT day_ts, company_id, country,
  map_from_entries(list((origin, n) ORDER BY origin)) AS origins,
  map_from_entries(coalesce(list((origin, c) ORDER BY origin) FILTER (WHERE c > 0), [])) AS item_origins,
  map_from_entries(coalesce(list((origin, t) ORDER BY origin) FILTER (WHERE t > 0), [])) AS try_item_origins
FROM per GROUP BY 1, 2, 3"""),
    }
