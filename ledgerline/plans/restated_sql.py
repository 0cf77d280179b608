"""Plain-SQL statements of what the main reports return, for testing.

Each constant is one DuckDB query over the raw tables registered as views
under their own names (``load_log``, ``tracked_raw``, ...). They restate the
reports row by row, the straightforward way (for instance, clicks are joined
unsummed and multiply tracked rows, the counter grid is a cross join), so a
test comparing them with the Spark jobs checks the plan rewrites too.

Formula evaluation in SQL handles formulas without parentheses: terms
separated by ``+``/``-``, each a product of measures and integers.
"""

from __future__ import annotations

_FEED_DATE = "CAST(substr(replace(coalesce({t}.date, substr(c.file_name, 1, 10)), '/', '-'), 1, 10) AS DATE)"


def _measure(expr: str) -> str:
    return f"CAST(trim({expr}) AS INTEGER)"


_BASE = f"""
latest AS (
  SELECT max(id) AS id FROM load_log GROUP BY dataset, file_name
),
cur AS (
  SELECT g.id, g.file_name, g.loaded_at FROM load_log g JOIN latest l ON g.id = l.id
),
tracked AS (
  SELECT {_FEED_DATE.format(t='t')} AS date, t.marketing_source, t.operator, t.country,
         {_measure('t.raw_earnings')} AS raw_earnings, {_measure('t.visits')} AS visits,
         {_measure('t.signups')} AS signups, c.loaded_at
  FROM tracked_raw t JOIN cur c ON t.file_id = c.id
),
manual AS (
  SELECT {_FEED_DATE.format(t='t')} AS date, t.marketing_source, t.operator,
         {_measure('t.raw_earnings')} AS raw_earnings, {_measure('t.visits')} AS visits,
         {_measure('t.signups')} AS signups, t.file_id, c.loaded_at
  FROM manual_raw t JOIN cur c ON t.file_id = c.id
),
counters AS (
  SELECT {_FEED_DATE.format(t='t')} AS date, t.marketing_source, t.operator, t.country,
         {_measure('t.total_earnings')} AS total_earnings, {_measure('t.visits')} AS visits, t.file_id
  FROM counter_raw t JOIN cur c ON t.file_id = c.id
),
clicks AS (
  SELECT {_FEED_DATE.format(t='t')} AS date, t.brand, {_measure('t.clicks')} AS clicks,
         t.file_id, c.loaded_at
  FROM click_raw t JOIN cur c ON t.file_id = c.id
),
brand_map AS (
  SELECT b.brand, b.marketing_source FROM brand_map_raw b JOIN cur c ON b.file_id = c.id
),
aliases AS (
  SELECT a.variants, a.std_operator FROM operator_alias_raw a JOIN cur c ON a.file_id = c.id
),
deals AS (
  SELECT d.marketing_source, replace(d.comments, 'total commision=', '') AS calc_formula
  FROM deal_raw d JOIN cur c ON d.file_id = c.id
),
rules AS (
  SELECT marketing_source,
         CASE WHEN count(calc_formula) < count(*) THEN NULL ELSE min(calc_formula) END AS formula
  FROM deals GROUP BY marketing_source
),
mapped AS (
  SELECT k.date, m.marketing_source, k.clicks FROM clicks k LEFT JOIN brand_map m ON k.brand = m.brand
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


LATEST_LOADS_SQL = """
SELECT g.id, g.dataset, g.file_name, g.loaded_at
FROM load_log g JOIN (SELECT max(id) AS id FROM load_log GROUP BY dataset, file_name) l ON g.id = l.id
"""

CLEAN_TRACKED_SQL = _with(_BASE) + " SELECT * FROM tracked"
CLEAN_MANUAL_SQL = _with(_BASE) + " SELECT * FROM manual"
CLEAN_COUNTERS_SQL = _with(_BASE) + " SELECT * FROM counters"
CLEAN_CLICKS_SQL = _with(_BASE) + " SELECT * FROM clicks"
MAPPED_CLICKS_SQL = _with(_BASE) + " SELECT * FROM mapped"


# Report name -> SQL restating it.
RESTATED_SQL = {
    "latest_loads": LATEST_LOADS_SQL,
    "clean_tracked": CLEAN_TRACKED_SQL,
    "clean_manual": CLEAN_MANUAL_SQL,
    "clean_counters": CLEAN_COUNTERS_SQL,
    "clean_clicks": CLEAN_CLICKS_SQL,
    "mapped_clicks": MAPPED_CLICKS_SQL,
}

# Load bookkeeping and lookups ------------------------------------------------------

LOAD_LOG_VIEW_SQL = "SELECT id, dataset, file_name, loaded_at FROM load_log"

LOAD_HISTORY_SQL = """
SELECT id, dataset, file_name, loaded_at,
       lead(loaded_at) OVER (PARTITION BY dataset, file_name ORDER BY loaded_at NULLS LAST, id) AS overwritten_at
FROM load_log
"""

CHANGED_DATASETS_SQL = """
SELECT dataset, count(*) AS loads, max(loaded_at) AS latest_loaded_at
FROM load_log WHERE loaded_at > TIMESTAMP '2024-04-25 00:00:00' GROUP BY dataset
"""

CALENDAR_DAYS_SQL = _with(_BASE) + """
SELECT CAST(unnest(generate_series((SELECT min(date) FROM counters), (SELECT max(date) FROM counters),
                                   INTERVAL 1 DAY)) AS DATE) AS date
"""

CLEAN_BRAND_MAP_SQL = """
SELECT b.brand, b.marketing_source, b.file_id, g.loaded_at
FROM brand_map_raw b JOIN load_log g ON b.file_id = g.id
WHERE g.id IN (SELECT max(id) FROM load_log GROUP BY dataset, file_name)
"""

CLEAN_OPERATOR_MAP_SQL = """
SELECT a.variants, a.std_operator, a.country, a.file_id, g.loaded_at
FROM operator_alias_raw a JOIN load_log g ON a.file_id = g.id
WHERE g.id IN (SELECT max(id) FROM load_log GROUP BY dataset, file_name)
"""

CLEAN_DEALS_SQL = """
SELECT d.marketing_source, d.deal, replace(d.comments, 'total commision=', '') AS calc_formula,
       d.file_id, g.loaded_at
FROM deal_raw d JOIN load_log g ON d.file_id = g.id
WHERE g.id IN (SELECT max(id) FROM load_log GROUP BY dataset, file_name)
"""

# Counter series -----------------------------------------------------------------------

SERIES_KEYS_SQL = _with(_BASE) + """
SELECT operator, marketing_source, min(date) AS first_date, max(date) AS last_date,
       count(*) AS readings, count(DISTINCT date) AS days,
       CAST(date_diff('day', min(date), max(date)) + 1 - count(DISTINCT date) AS BIGINT) AS missing_days
FROM counters GROUP BY operator, marketing_source
"""

MONTHLY_COUNTER_PEAKS_SQL = _with(_BASE) + """
SELECT CAST(date_trunc('month', date) AS DATE) AS month, operator, marketing_source,
       max(total_earnings) AS max_total_earnings, count(*) AS readings
FROM counters GROUP BY ALL
"""

DUPLICATE_COUNTER_READINGS_SQL = _with(_BASE) + """
SELECT date, operator, marketing_source, count(*) AS readings,
       count(DISTINCT (coalesce(CAST(total_earnings AS VARCHAR), '<null>'), coalesce(CAST(visits AS VARCHAR), '<null>')))
         AS distinct_values,
       min(total_earnings) AS min_total_earnings, max(total_earnings) AS max_total_earnings
FROM counters GROUP BY date, operator, marketing_source HAVING count(*) >= 2
"""


COUNTER_RESETS_SQL = _with(_BASE) + """
SELECT date, operator, marketing_source, previous_date, previous_total, total_earnings,
       CAST(previous_total AS BIGINT) - total_earnings AS "drop"
FROM (SELECT date, operator, marketing_source, total_earnings,
             lag(date) OVER w AS previous_date, lag(total_earnings) OVER w AS previous_total
      FROM counters WHERE total_earnings IS NOT NULL
      WINDOW w AS (PARTITION BY operator, marketing_source ORDER BY date, total_earnings, visits NULLS LAST)) x
WHERE previous_date < date AND total_earnings < previous_total
"""

COUNTER_GAPS_SQL = _with(_BASE) + """,
cal AS (
  SELECT CAST(unnest(generate_series((SELECT min(date) FROM counters), (SELECT max(date) FROM counters),
                                     INTERVAL 1 DAY)) AS DATE) AS date
),
grid AS (
  SELECT s.operator, s.marketing_source, c.date,
         EXISTS (SELECT 1 FROM counters r WHERE r.operator = s.operator
                 AND r.marketing_source = s.marketing_source AND r.date = c.date) AS present
  FROM (SELECT DISTINCT operator, marketing_source FROM counters) s CROSS JOIN cal c
),
runs AS (
  SELECT *, date - CAST(row_number() OVER (PARTITION BY operator, marketing_source, present ORDER BY date) AS INTEGER)
         AS island
  FROM grid
),
gaps AS (
  SELECT operator, marketing_source, min(date) AS gap_start, max(date) AS gap_end, CAST(count(*) AS INTEGER) AS days
  FROM runs WHERE NOT present GROUP BY operator, marketing_source, island
)
SELECT operator, marketing_source, gap_start, gap_end, days,
       CASE WHEN gap_start = (SELECT min(date) FROM cal) THEN 'leading'
            WHEN gap_end = (SELECT max(date) FROM cal) THEN 'trailing' ELSE 'interior' END AS kind,
       (gap_start <> (SELECT min(date) FROM cal) AND gap_end <> (SELECT max(date) FROM cal) AND days = 1) AS fillable
FROM gaps
"""

# Lookup maintenance -------------------------------------------------------------------

UNKNOWN_CLICK_BRANDS_SQL = _with(_BASE) + """
SELECT brand, count(*) AS click_rows, CAST(sum(clicks) AS BIGINT) AS clicks,
       min(date) AS first_date, max(date) AS last_date
FROM clicks
WHERE brand IS NOT NULL
  AND brand NOT IN (SELECT brand FROM brand_map WHERE marketing_source IS NOT NULL AND brand IS NOT NULL)
GROUP BY brand
"""

DUPLICATE_CLICK_KEYS_SQL = _with(_BASE) + """
SELECT k.date, m.marketing_source, count(*) AS click_rows, count(DISTINCT k.brand) AS brands,
       CAST(sum(k.clicks) AS BIGINT) AS clicks
FROM clicks k JOIN brand_map m ON k.brand = m.brand
WHERE m.marketing_source IS NOT NULL
GROUP BY k.date, m.marketing_source HAVING count(*) >= 2
"""

CONFLICTING_DEAL_RULES_SQL = _with(_BASE) + """
SELECT d.marketing_source, d.calc_formula, count(*) AS rows,
       d.calc_formula IS NOT DISTINCT FROM
         (SELECT calc_formula FROM deals x WHERE x.marketing_source = d.marketing_source
          ORDER BY calc_formula NULLS FIRST LIMIT 1) AS applied
FROM deals d
WHERE d.marketing_source IS NOT NULL AND d.marketing_source IN (SELECT marketing_source FROM deals WHERE calc_formula IS NOT NULL
                             GROUP BY marketing_source HAVING count(DISTINCT calc_formula) >= 2)
GROUP BY d.marketing_source, d.calc_formula
"""

_SPELLINGS = """
spellings AS (
  SELECT 'tracked' AS feed, operator, CAST(raw_earnings AS BIGINT) AS amount FROM tracked
  UNION ALL SELECT 'manual', operator, CAST(raw_earnings AS BIGINT) FROM manual
  UNION ALL SELECT 'counters', operator, CAST(total_earnings AS BIGINT) FROM counters
)"""

STANDARDIZE_OPERATORS_SQL = _with(_BASE, _SPELLINGS) + """
SELECT DISTINCT c.operator, a.std_operator, c.rows
FROM (SELECT operator, count(*) AS rows FROM spellings GROUP BY operator) c
LEFT JOIN aliases a ON c.operator = a.variants
"""

UNMAPPED_OPERATORS_SQL = _with(_BASE, _SPELLINGS) + """
SELECT feed, operator, count(*) AS rows,
       CAST(CASE WHEN feed = 'counters' THEN max(amount) ELSE sum(amount) END AS BIGINT) AS earnings
FROM spellings
WHERE operator IS NOT NULL AND operator NOT IN (SELECT variants FROM aliases WHERE variants IS NOT NULL)
GROUP BY feed, operator
"""

SOURCE_OPERATOR_MONTHLY_SQL = _with(_BASE) + """
SELECT CAST(date_trunc('month', t.date) AS DATE) AS month, t.marketing_source,
       coalesce(a.std_operator, t.operator) AS operator,
       CAST(sum(t.raw_earnings) AS BIGINT) AS raw_earnings, CAST(sum(t.visits) AS BIGINT) AS visits,
       CAST(sum(t.signups) AS BIGINT) AS signups, count(*) AS rows
FROM (SELECT date, marketing_source, operator, raw_earnings, visits, signups FROM tracked
      UNION ALL SELECT date, marketing_source, operator, raw_earnings, visits, signups FROM manual) t
LEFT JOIN aliases a ON t.operator = a.variants
GROUP BY ALL
"""

# Feed timing and lineage ----------------------------------------------------------------

FEED_FRESHNESS_SQL = """
WITH feed AS (
  SELECT *, CAST(substr(file_name, 1, 10) AS DATE) AS file_day FROM load_log
  WHERE dataset IN ('tracked', 'manual', 'counters', 'clicks')
    AND regexp_full_match(substr(file_name, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
),
firsts AS (
  SELECT dataset, file_name, file_day, arg_min(loaded_at, id) AS first_at FROM feed GROUP BY ALL
)
SELECT f.dataset, f.files, l.loads, l.last_day, l.last_loaded_at, f.late_files, f.max_delay_hours
FROM (SELECT dataset, count(*) AS files,
             count(*) FILTER (WHERE epoch(first_at) - epoch(CAST(file_day AS TIMESTAMP)) > 48 * 3600) AS late_files,
             CAST(floor(max(epoch(first_at) - epoch(CAST(file_day AS TIMESTAMP))) / 3600) AS BIGINT) AS max_delay_hours
      FROM firsts GROUP BY dataset) f
JOIN (SELECT dataset, count(*) AS loads, max(file_day) AS last_day, max(loaded_at) AS last_loaded_at
      FROM feed GROUP BY dataset) l ON f.dataset = l.dataset
"""

LATE_ROWS_SQL = _with(_BASE) + """,
feed_rows AS (
  SELECT 'tracked' AS feed, c.file_name, t.date FROM tracked_raw r JOIN cur c ON r.file_id = c.id
    JOIN LATERAL (SELECT CAST(substr(replace(coalesce(r.date, substr(c.file_name, 1, 10)), '/', '-'), 1, 10) AS DATE) AS date) t ON TRUE
  UNION ALL
  SELECT 'manual', c.file_name, CAST(substr(replace(coalesce(r.date, substr(c.file_name, 1, 10)), '/', '-'), 1, 10) AS DATE)
    FROM manual_raw r JOIN cur c ON r.file_id = c.id
  UNION ALL
  SELECT 'counters', c.file_name, CAST(substr(replace(coalesce(r.date, substr(c.file_name, 1, 10)), '/', '-'), 1, 10) AS DATE)
    FROM counter_raw r JOIN cur c ON r.file_id = c.id
  UNION ALL
  SELECT 'clicks', c.file_name, CAST(substr(replace(coalesce(r.date, substr(c.file_name, 1, 10)), '/', '-'), 1, 10) AS DATE)
    FROM click_raw r JOIN cur c ON r.file_id = c.id
)
SELECT feed, file_name, date, count(*) AS rows,
       CAST(date_diff('day', date, CAST(substr(file_name, 1, 10) AS DATE)) AS INTEGER) AS days_late
FROM feed_rows WHERE date < CAST(substr(file_name, 1, 10) AS DATE)
GROUP BY feed, file_name, date
"""

_RAW_COUNTS = """
raw_counts AS (
  SELECT 'tracked' AS dataset, file_id, count(*) AS rows FROM tracked_raw GROUP BY file_id
  UNION ALL SELECT 'manual', file_id, count(*) FROM manual_raw GROUP BY file_id
  UNION ALL SELECT 'counters', file_id, count(*) FROM counter_raw GROUP BY file_id
  UNION ALL SELECT 'clicks', file_id, count(*) FROM click_raw GROUP BY file_id
  UNION ALL SELECT 'deals', file_id, count(*) FROM deal_raw GROUP BY file_id
  UNION ALL SELECT 'brand_map', file_id, count(*) FROM brand_map_raw GROUP BY file_id
  UNION ALL SELECT 'operator_aliases', file_id, count(*) FROM operator_alias_raw GROUP BY file_id
)"""

EMPTY_CURRENT_FILES_SQL = "WITH " + _RAW_COUNTS + """
SELECT g.dataset, g.file_name, max(g.id) AS current_id, count(*) AS loads,
       CAST(coalesce(sum(rc.rows) FILTER (WHERE g.id <> (SELECT max(id) FROM load_log x
            WHERE x.dataset = g.dataset AND x.file_name = g.file_name)), 0) AS BIGINT) AS hidden_rows
FROM load_log g LEFT JOIN raw_counts rc ON rc.dataset = g.dataset AND rc.file_id = g.id
GROUP BY g.dataset, g.file_name
HAVING NOT EXISTS (SELECT 1 FROM raw_counts r WHERE r.dataset = g.dataset AND r.file_id = max(g.id))
"""

LINEAGE_INTEGRITY_SQL = "WITH " + _RAW_COUNTS + """,
named AS (
  SELECT CASE dataset WHEN 'tracked' THEN 'tracked_raw' WHEN 'manual' THEN 'manual_raw'
              WHEN 'counters' THEN 'counter_raw' WHEN 'clicks' THEN 'click_raw' WHEN 'deals' THEN 'deal_raw'
              WHEN 'brand_map' THEN 'brand_map_raw' ELSE 'operator_alias_raw' END AS "table", *
  FROM raw_counts
)
SELECT n."table", n.file_id,
       CASE WHEN n.file_id IS NULL THEN 'null_id' WHEN g.id IS NULL THEN 'unlogged' ELSE 'wrong_dataset' END AS problem,
       n.rows
FROM named n LEFT JOIN load_log g ON n.file_id = g.id
WHERE n.file_id IS NULL OR g.id IS NULL OR g.dataset <> n.dataset
"""

# Reports on the final daily report ------------------------------------------------------


RESTATED_SQL.update({
    "load_log_view": LOAD_LOG_VIEW_SQL,
    "load_history": LOAD_HISTORY_SQL,
    "changed_datasets": CHANGED_DATASETS_SQL,
    "calendar_days": CALENDAR_DAYS_SQL,
    "clean_brand_map": CLEAN_BRAND_MAP_SQL,
    "clean_operator_map": CLEAN_OPERATOR_MAP_SQL,
    "clean_deals": CLEAN_DEALS_SQL,
    "series_keys": SERIES_KEYS_SQL,
    "monthly_counter_peaks": MONTHLY_COUNTER_PEAKS_SQL,
    "duplicate_counter_readings": DUPLICATE_COUNTER_READINGS_SQL,
    "counter_resets": COUNTER_RESETS_SQL,
    "counter_gaps": COUNTER_GAPS_SQL,
    "unknown_click_brands": UNKNOWN_CLICK_BRANDS_SQL,
    "duplicate_click_keys": DUPLICATE_CLICK_KEYS_SQL,
    "conflicting_deal_rules": CONFLICTING_DEAL_RULES_SQL,
    "standardize_operators": STANDARDIZE_OPERATORS_SQL,
    "unmapped_operators": UNMAPPED_OPERATORS_SQL,
    "source_operator_monthly": SOURCE_OPERATOR_MONTHLY_SQL,
    "feed_freshness": FEED_FRESHNESS_SQL,
    "late_rows": LATE_ROWS_SQL,
    "empty_current_files": EMPTY_CURRENT_FILES_SQL,
    "lineage_integrity": LINEAGE_INTEGRITY_SQL,
})

# Quarantine, rules, corrections and snapshots ----------------------------------------

_CUR_IDS = "(SELECT max(id) FROM load_log GROUP BY dataset, file_name)"
_DATE_OK = ("(regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}})?') "
            "AND try_cast(substr({x}, 1, 10) AS DATE) IS NOT NULL)")
_MEASURE_OK = "({x} IS NULL OR (regexp_full_match({x}, ' *-?[0-9]+ *') AND try_cast(trim({x}) AS INTEGER) IS NOT NULL))"


def _feed_cells(table: str, measures: list[str]) -> str:
    text = "replace(coalesce(r.date, substr(g.file_name, 1, 10)), '/', '-')"
    parts = [f"SELECT '{table}' AS tbl, r.file_id, 'date' AS col, r.date AS value, g.file_name "
             f"FROM {table} r LEFT JOIN load_log g ON r.file_id = g.id "
             f"WHERE {text} IS NOT NULL AND NOT {_DATE_OK.format(x=text)}"]
    for m in measures:
        parts.append(f"SELECT '{table}', r.file_id, '{m}', r.{m}, g.file_name "
                     f"FROM {table} r LEFT JOIN load_log g ON r.file_id = g.id "
                     f"WHERE NOT {_MEASURE_OK.format(x='r.' + m)}")
    return " UNION ALL ".join(parts)


VALIDATE_FEED_VALUES_SQL = "WITH cells AS (" + " UNION ALL ".join([
    _feed_cells("tracked_raw", ["raw_earnings", "visits", "signups"]),
    _feed_cells("manual_raw", ["raw_earnings", "visits", "signups"]),
    _feed_cells("counter_raw", ["total_earnings", "visits"]),
    _feed_cells("click_raw", ["clicks"]),
]) + f""")
SELECT tbl AS "table", file_id, col AS "column", value, any_value(file_name) AS file_name,
       count(*) AS bad_cells, file_id IN {_CUR_IDS} AS is_current
FROM cells GROUP BY tbl, file_id, col, value
"""

_CHAIN_SQL = "(raw_earnings|clicks|signups|[0-9]+|#)( *[-+*] *(raw_earnings|clicks|signups|[0-9]+|#))*"
_ALLOWED = ("(NOT contains({x}, '#') AND "
            "regexp_full_match(regexp_replace(regexp_replace(trim({x}), '\\\\( *" + _CHAIN_SQL + " *\\\\)', '#', 'g'), "
            "'\\\\( *" + _CHAIN_SQL + " *\\\\)', '#', 'g'), '" + _CHAIN_SQL + "'))")

VALIDATE_DEAL_RULES_SQL = f"""
WITH d AS (
  SELECT file_id, marketing_source, replace(comments, 'total commision=', '') AS calc_formula,
         file_id IN {_CUR_IDS} AS is_current
  FROM deal_raw
),
loads AS (SELECT id AS file_id FROM load_log WHERE dataset = 'deals' UNION SELECT file_id FROM deal_raw)
SELECT file_id, marketing_source, calc_formula,
       CASE WHEN calc_formula IS NULL THEN 'null_formula'
            WHEN NOT {_ALLOWED.format(x='calc_formula')} THEN 'bad_formula'
            ELSE 'uses_signups' END AS problem, is_current
FROM d
WHERE calc_formula IS NULL OR NOT {_ALLOWED.format(x='calc_formula')} OR contains(calc_formula, 'signups')
UNION ALL
SELECT file_id, marketing_source, NULL, 'duplicate_key', any_value(is_current)
FROM d GROUP BY file_id, marketing_source HAVING count(DISTINCT calc_formula) >= 2
UNION ALL
SELECT l.file_id, NULL, NULL, 'no_default', l.file_id IN {_CUR_IDS}
FROM loads l WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.file_id = l.file_id AND d.marketing_source = 'Default')
"""


def _content_sql(table: str, columns: list[str]) -> str:
    cols = ", ".join(columns)
    return f"SELECT file_id, ({cols}) AS content FROM {table}"


_CONTENTS = " UNION ALL ".join([
    f"SELECT '{d}' AS dataset, file_id, to_json(content) AS content FROM ({_content_sql(t, c)})"
    for d, t, c in [
        ("tracked", "tracked_raw", ["date", "marketing_source", "operator", "country", "countryCode",
                                     "raw_earnings", "visits", "signups"]),
        ("manual", "manual_raw", ["date", "marketing_source", "operator", "raw_earnings", "visits", "signups"]),
        ("counters", "counter_raw", ["date", "marketing_source", "operator", "country", "total_earnings", "visits"]),
        ("clicks", "click_raw", ["date", "brand", "clicks"]),
        ("deals", "deal_raw", ["marketing_source", "deal", "comments"]),
        ("brand_map", "brand_map_raw", ["brand", "marketing_source"]),
        ("operator_aliases", "operator_alias_raw", ["variants", "std_operator", "country"]),
    ]])

DUPLICATE_LOADS_SQL = f"""
WITH contents AS ({_CONTENTS}),
counts AS (SELECT dataset, file_id, content, count(*) AS n FROM contents GROUP BY ALL),
pairs AS (
  SELECT id, dataset, file_name, loaded_at, lag(id) OVER w AS previous_id, lag(loaded_at) OVER w AS prev_at
  FROM load_log WINDOW w AS (PARTITION BY dataset, file_name ORDER BY id)
),
diff AS (
  SELECT p.id FROM pairs p
  JOIN (SELECT dataset, file_id, content, n FROM counts) a ON a.dataset = p.dataset AND a.file_id IN (p.id, p.previous_id)
  GROUP BY p.id, a.content
  HAVING sum(CASE WHEN a.file_id = p.id THEN n ELSE 0 END) <> sum(CASE WHEN a.file_id = p.previous_id THEN n ELSE 0 END)
)
SELECT p.id, p.previous_id, p.dataset, p.file_name,
       CAST(coalesce((SELECT sum(n) FROM counts c WHERE c.dataset = p.dataset AND c.file_id = p.id), 0) AS BIGINT) AS rows,
       CAST(floor((epoch(p.loaded_at) - epoch(p.prev_at)) / 60) AS BIGINT) AS minutes_apart
FROM pairs p WHERE p.previous_id IS NOT NULL AND p.id NOT IN (SELECT id FROM diff)
"""

RAW_TABLE_AUDIT_SQL = " UNION ALL ".join([f"""
SELECT '{t}' AS "table",
       count(DISTINCT r.file_id) AS loads,
       count(DISTINCT (g.dataset, g.file_name)) AS files,
       count(*) FILTER (WHERE r.file_id IN {_CUR_IDS}) AS current_rows,
       count(*) FILTER (WHERE g.id IS NOT NULL AND r.file_id NOT IN {_CUR_IDS}) AS superseded_rows,
       count(*) FILTER (WHERE g.id IS NULL) AS orphan_rows,
       (SELECT count(*) FROM {t} WHERE file_id IN {_CUR_IDS})
         - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t} WHERE file_id IN {_CUR_IDS})) AS repeated_rows
FROM {t} r LEFT JOIN load_log g ON r.file_id = g.id""" for t in [
    "tracked_raw", "manual_raw", "counter_raw", "click_raw", "deal_raw", "brand_map_raw", "operator_alias_raw"]])

SNAPSHOT_CHANGES_SQL = " UNION ALL ".join([f"""
SELECT '{d}' AS dataset, key, value, detail,
       CAST(count(*) FILTER (WHERE v = 2) AS BIGINT) AS old_count,
       CAST(count(*) FILTER (WHERE v = 1) AS BIGINT) AS new_count
FROM (SELECT r.{k} AS key, r.{val} AS value, {det} AS detail, g.v
      FROM {t} r JOIN (SELECT id, row_number() OVER (ORDER BY id DESC) AS v FROM load_log WHERE dataset = '{d}') g
        ON r.file_id = g.id WHERE g.v <= 2) x
WHERE (SELECT count(*) FROM load_log WHERE dataset = '{d}') >= 2
GROUP BY key, value, detail HAVING count(*) FILTER (WHERE v = 2) <> count(*) FILTER (WHERE v = 1)"""
    for d, t, k, val, det in [("deals", "deal_raw", "marketing_source", "comments", "r.deal"),
                              ("brand_map", "brand_map_raw", "brand", "marketing_source", "CAST(NULL AS VARCHAR)"),
                              ("operator_aliases", "operator_alias_raw", "variants", "std_operator", "r.country")]])

CORRECTION_IMPACT_SQL = f"""
WITH contents AS ({_CONTENTS}),
pairs AS (
  SELECT dataset, file_name, max(id) AS current_id, max(id) FILTER (WHERE rn = 2) AS previous_id
  FROM (SELECT *, row_number() OVER (PARTITION BY dataset, file_name ORDER BY id DESC) AS rn, 
               count(*) OVER (PARTITION BY dataset, file_name) AS loads FROM load_log
        WHERE dataset IN ('tracked', 'manual', 'counters', 'clicks')) x
  WHERE loads >= 2 GROUP BY dataset, file_name
),
amounts AS (
  SELECT 'tracked' AS dataset, file_id, count(*) AS rows,
         sum(CASE WHEN {_MEASURE_OK.format(x='raw_earnings')} THEN try_cast(trim(raw_earnings) AS INTEGER) END) AS amount
  FROM tracked_raw GROUP BY file_id
  UNION ALL SELECT 'manual', file_id, count(*),
         sum(CASE WHEN {_MEASURE_OK.format(x='raw_earnings')} THEN try_cast(trim(raw_earnings) AS INTEGER) END)
  FROM manual_raw GROUP BY file_id
  UNION ALL SELECT 'counters', file_id, count(*),
         sum(CASE WHEN {_MEASURE_OK.format(x='total_earnings')} THEN try_cast(trim(total_earnings) AS INTEGER) END)
  FROM counter_raw GROUP BY file_id
  UNION ALL SELECT 'clicks', file_id, count(*),
         sum(CASE WHEN {_MEASURE_OK.format(x='clicks')} THEN try_cast(trim(clicks) AS INTEGER) END)
  FROM click_raw GROUP BY file_id
),
changed AS (
  SELECT p.dataset, p.file_name FROM pairs p JOIN contents c
    ON c.dataset = p.dataset AND c.file_id IN (p.current_id, p.previous_id)
  GROUP BY p.dataset, p.file_name, c.content
  HAVING count(*) FILTER (WHERE c.file_id = p.current_id) <> count(*) FILTER (WHERE c.file_id = p.previous_id)
)
SELECT p.dataset, p.file_name, p.previous_id, p.current_id,
       CAST(coalesce(a2.rows, 0) AS BIGINT) AS previous_rows, CAST(coalesce(a1.rows, 0) AS BIGINT) AS current_rows,
       CAST(a2.amount AS BIGINT) AS previous_amount, CAST(a1.amount AS BIGINT) AS current_amount,
       EXISTS (SELECT 1 FROM changed c WHERE c.dataset = p.dataset AND c.file_name = p.file_name) AS changed
FROM pairs p
LEFT JOIN amounts a1 ON a1.dataset = p.dataset AND a1.file_id = p.current_id
LEFT JOIN amounts a2 ON a2.dataset = p.dataset AND a2.file_id = p.previous_id
"""


BRAND_MAP_CHANGE_IMPACT_SQL = _with(_BASE) + """,
versions AS (SELECT id, row_number() OVER (ORDER BY id DESC) AS v FROM load_log WHERE dataset = 'brand_map'),
maps AS (SELECT r.brand, r.marketing_source, g.v FROM brand_map_raw r JOIN versions g ON r.file_id = g.id WHERE g.v <= 2),
monthly AS (
  SELECT v.v, CAST(date_trunc('month', k.date) AS DATE) AS month, m.marketing_source,
         CAST(sum(k.clicks) AS BIGINT) AS clicks
  FROM (SELECT 1 AS v UNION ALL SELECT 2) v CROSS JOIN clicks k
  LEFT JOIN maps m ON m.v = v.v AND k.brand = m.brand
  GROUP BY ALL
),
cmp AS (
  SELECT coalesce(p.month, c.month) AS month, coalesce(p.marketing_source, c.marketing_source) AS marketing_source,
         p.clicks AS previous_clicks, c.clicks AS current_clicks
  FROM (SELECT * FROM monthly WHERE v = 2) p FULL JOIN (SELECT * FROM monthly WHERE v = 1) c
    ON p.month = c.month AND p.marketing_source IS NOT DISTINCT FROM c.marketing_source
)
SELECT month, marketing_source, previous_clicks, current_clicks,
       CAST(coalesce(current_clicks, 0) - coalesce(previous_clicks, 0) AS BIGINT) AS difference
FROM cmp
WHERE (SELECT count(*) FROM versions) >= 2
  AND NOT (previous_clicks IS NOT NULL AND current_clicks IS NOT NULL AND previous_clicks = current_clicks)
"""

ALIAS_CHANGE_IMPACT_SQL = _with(_BASE) + """,
versions AS (SELECT id, row_number() OVER (ORDER BY id DESC) AS v FROM load_log WHERE dataset = 'operator_aliases'),
alias_rows AS (SELECT r.variants, r.std_operator, g.v FROM operator_alias_raw r JOIN versions g ON r.file_id = g.id
               WHERE g.v <= 2),
terms AS (SELECT date, operator, raw_earnings FROM tracked UNION ALL SELECT date, operator, raw_earnings FROM manual),
monthly AS (
  SELECT v.v, CAST(date_trunc('month', t.date) AS DATE) AS month,
         coalesce(a.std_operator, t.operator) AS operator,
         CAST(sum(t.raw_earnings) AS BIGINT) AS commission
  FROM (SELECT 1 AS v UNION ALL SELECT 2) v CROSS JOIN terms t
  LEFT JOIN alias_rows a ON a.v = v.v AND t.operator = a.variants
  GROUP BY ALL
),
cmp AS (
  SELECT coalesce(p.month, c.month) AS month, coalesce(p.operator, c.operator) AS operator,
         p.commission AS previous_commission, c.commission AS current_commission
  FROM (SELECT * FROM monthly WHERE v = 2) p FULL JOIN (SELECT * FROM monthly WHERE v = 1) c
    ON p.month = c.month AND p.operator IS NOT DISTINCT FROM c.operator
)
SELECT month, operator, previous_commission, current_commission,
       CAST(coalesce(current_commission, 0) - coalesce(previous_commission, 0) AS BIGINT) AS difference
FROM cmp
WHERE (SELECT count(*) FROM versions) >= 2
  AND NOT (previous_commission IS NOT NULL AND current_commission IS NOT NULL
           AND previous_commission = current_commission)
"""

RESTATED_SQL.update({
    "validate_feed_values": VALIDATE_FEED_VALUES_SQL,
    "validate_deal_rules": VALIDATE_DEAL_RULES_SQL,
    "duplicate_loads": DUPLICATE_LOADS_SQL,
    "raw_table_audit": RAW_TABLE_AUDIT_SQL,
    "snapshot_changes": SNAPSHOT_CHANGES_SQL,
    "correction_impact": CORRECTION_IMPACT_SQL,
    "brand_map_change_impact": BRAND_MAP_CHANGE_IMPACT_SQL,
    "alias_change_impact": ALIAS_CHANGE_IMPACT_SQL,
})

# Restatements at a past moment and under earlier deals -------------------------------


RESTATED_SQL.update({
})
