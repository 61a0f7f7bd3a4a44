"""Reference SQL for DuckDB, used by the tests to check the Spark jobs.

Each constant states, in DuckDB's dialect, what one ready-made job returns
over the export tables registered as views under their table names. They are
written independently of the Spark plans (DuckDB's own regex, casts, hashing
and window functions), so agreement is evidence that both are right. The key
is the documented check key. Upper-casing maps 'ß' to 'SS' explicitly because
DuckDB's ``upper`` does not apply that special casing.
"""

from __future__ import annotations

import hashlib

CHECK_KEY = b"test-salt"
NEXT_CHECK_KEY = b"next-salt"

# The 29 white-space characters as DuckDB chr() calls.
_WS_CODES = [9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288]
WS = "(" + " || ".join(f"chr({c})" for c in _WS_CODES) + ")"


def _pads(key: bytes) -> tuple[str, str]:
    k = hashlib.sha256(key).digest() if len(key) > 64 else key
    k = k.ljust(64, b"\0")
    return bytes(b ^ 0x36 for b in k).hex(), bytes(b ^ 0x5C for b in k).hex()


def hmac(expr: str, key: bytes = CHECK_KEY) -> str:
    inner, outer = _pads(key)
    return f"sha256(unhex('{outer}') || unhex(sha256(unhex('{inner}') || encode({expr}))))"


def render_ts(expr: str) -> str:
    return (
        f"(strftime({expr}, '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond({expr}) % 1000000 <> 0 "
        f"THEN '.' || lpad(CAST(microsecond({expr}) % 1000000 AS VARCHAR), 6, '0') ELSE '' END)"
    )


def trim(expr: str) -> str:
    return f"trim({expr}, {WS})"


def upper(expr: str) -> str:
    return f"upper(replace({trim(expr)}, 'ß', 'SS'))"


def to_int(t: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.0*)?') "
        f"THEN TRY_CAST(regexp_replace({t}, '\\.0*$', '') AS BIGINT) "
        f"WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)[eE][+-]?[0-9]+') "
        f"THEN CASE WHEN TRY_CAST({t} AS DOUBLE) = floor(TRY_CAST({t} AS DOUBLE)) "
        f"AND abs(TRY_CAST({t} AS DOUBLE)) < 9.0e18 THEN CAST(TRY_CAST({t} AS DOUBLE) AS BIGINT) END END"
    )


def to_float(t: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({t} AS DOUBLE) "
        f"WHEN regexp_full_match(lower({t}), '\\+?inf(inity)?') THEN 'inf'::DOUBLE "
        f"WHEN regexp_full_match(lower({t}), '-inf(inity)?') THEN '-inf'::DOUBLE END"
    )


_ISO = (
    "^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])"
    "(?::([0-5][0-9])(?:\\.([0-9]{1,6}))?)?(?:Z|([+-])([01][0-9]|2[0-3]):?([0-5][0-9]))?)?$"
)
_MDY = "^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?: ([01]?[0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9]))?)?$"
_MON = "^(?i)(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) ([0-9]{1,2}), ([0-9]{4})$"
_MONTHS = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"


def _canon(y: str, m: str, d: str, h: str = "'0'", mi: str = "'0'", s: str = "'0'", f: str = "''") -> str:
    def two(x: str) -> str:
        return f"lpad(CASE WHEN {x} = '' THEN '0' ELSE {x} END, 2, '0')"

    return (
        f"TRY_CAST({y} || '-' || {two(m)} || '-' || {two(d)} || ' ' || {two(h)} || ':' || {two(mi)} "
        f"|| ':' || {two(s)} || '.' || rpad({f}, 6, '0') AS TIMESTAMP)"
    )


def to_ts(t: str) -> str:
    """Mixed-format parse: ISO (optional offset), M/d/yyyy, 'Mon d, yyyy'."""
    iso = f"regexp_extract({t}, '{_ISO}', ['y','m','d','h','mi','s','f','sg','oh','om'])"
    mdy = f"regexp_extract({t}, '{_MDY}', ['m','d','y','h','mi','s'])"
    mon = f"regexp_extract({t}, '{_MON}', ['mon','d','y'])"
    iso_ts = _canon(f"{iso}.y", f"{iso}.m", f"{iso}.d", f"{iso}.h", f"{iso}.mi", f"{iso}.s", f"{iso}.f")
    east = f"(CASE {iso}.sg WHEN '-' THEN -1 ELSE 1 END) * (TRY_CAST({iso}.oh AS INT) * 60 + TRY_CAST({iso}.om AS INT))"
    return (
        f"CASE WHEN regexp_full_match({t}, '{_ISO}') THEN "
        f"CASE WHEN {iso}.sg = '' THEN {iso_ts} ELSE {iso_ts} - to_minutes({east}) END "
        f"WHEN regexp_full_match({t}, '{_MDY}') THEN "
        f"{_canon(f'{mdy}.y', f'{mdy}.m', f'{mdy}.d', f'{mdy}.h', f'{mdy}.mi', f'{mdy}.s')} "
        f"WHEN regexp_full_match({t}, '{_MON}') THEN "
        f"{_canon(f'{mon}.y', f'CAST(list_position({_MONTHS}, lower({mon}.mon)) AS VARCHAR)', f'{mon}.d')} END"
    )


_FIXED = "^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])(?:Z|([+-])([01][0-9]|2[0-3]):?([0-5][0-9]))$"


def to_ts_fixed(t: str) -> str:
    """'%Y-%m-%d %H:%M:%S%z' only."""
    x = f"regexp_extract({t}, '{_FIXED}', ['y','m','d','h','mi','s','sg','oh','om'])"
    base = _canon(f"{x}.y", f"{x}.m", f"{x}.d", f"{x}.h", f"{x}.mi", f"{x}.s")
    east = f"(CASE {x}.sg WHEN '-' THEN -1 ELSE 1 END) * (TRY_CAST({x}.oh AS INT) * 60 + TRY_CAST({x}.om AS INT))"
    return (
        f"CASE WHEN regexp_full_match({t}, '{_FIXED}') THEN "
        f"CASE WHEN {x}.sg = '' THEN {base} ELSE {base} - to_minutes({east}) END END"
    )


def tagged_cte(table: str, has_status: bool = True, chunk_rows: int | None = None,
               key: tuple[str, ...] = ("order_status", "order_date"), scope: tuple[str, ...] = ()) -> str:
    """CTEs 'typed', 'tagged', 'valid', 'kept' and 'events' over one export table.

    ``scope`` columns (such as a batch id) are carried along and added to the
    deduplication key.
    """
    status = f"{upper('order_status')}" if has_status else "NULL"
    dedup_key = [*scope, *(key if has_status else tuple(k for k in key if k != "order_status"))]
    if chunk_rows:
        dedup_key.append(f"_source_pos // {chunk_rows}")
    carried = "".join(f"{c}, " for c in scope)
    return f"""
typed AS (
  SELECT {carried}_source_pos,
    order_id AS r_order_id, session_id AS r_session_id, product_department AS r_product_department,
    item_price AS r_item_price, cart_action_count AS r_cart_action_count,
    {'order_status' if has_status else 'CAST(NULL AS VARCHAR)'} AS r_order_status, order_date AS r_order_date,
    {to_int(trim('order_id'))} AS order_id,
    {trim('session_id')} AS session_id,
    {upper('product_department')} AS product_department,
    {to_float(trim('item_price'))} AS item_price,
    {to_int(trim('cart_action_count'))} AS cart_action_count,
    {status} AS order_status,
    {to_ts(trim('order_date'))} AS order_date
  FROM {table}
), tagged AS (
  SELECT *,
    CASE
      WHEN (r_order_id IS NOT NULL AND order_id IS NULL) OR (r_item_price IS NOT NULL AND item_price IS NULL)
        OR (r_cart_action_count IS NOT NULL AND cart_action_count IS NULL)
        OR (r_order_date IS NOT NULL AND order_date IS NULL) THEN 'schema_dtype_mismatch'
      WHEN order_id IS NULL OR session_id IS NULL OR session_id = '' OR order_date IS NULL
        THEN 'missing_required_identifier'
      WHEN item_price < 0 OR cart_action_count < 0 THEN 'negative_numeric_value'
    END AS reason
  FROM typed
), tagged2 AS (
  SELECT *,
    CASE reason WHEN 'schema_dtype_mismatch' THEN 'validate_schema'
      WHEN 'missing_required_identifier' THEN 'check_missing_identifiers'
      WHEN 'negative_numeric_value' THEN 'check_negative_values' END AS stage
  FROM tagged
), valid AS (
  SELECT * FROM tagged2 WHERE reason IS NULL
), kept AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY {', '.join(dedup_key)} ORDER BY _source_pos) = 1
), events AS (
  SELECT {carried}_source_pos, order_id, {hmac('session_id')} AS session_id, product_department, item_price,
    cart_action_count, {'order_status, ' if has_status else ''}{hmac(render_ts('order_date'))} AS order_date,
    coalesce(order_status = 'ABANDONED', false) AS is_abandoned
  FROM kept
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ", ".join(c.strip() for c in ctes)


_EXPORT = tagged_cte("cart_export")
_CHUNKED = tagged_cte("cart_export", chunk_rows=5000)
_LEGACY = tagged_cte("cart_export_legacy", has_status=False)

COERCE_INTEGER_SQL = (
    f"SELECT _source_pos, {to_int(trim('order_id'))} AS order_id, "
    f"{to_int(trim('cart_action_count'))} AS cart_action_count FROM cart_export"
)
COERCE_FLOAT_SQL = f"SELECT _source_pos, {to_float(trim('item_price'))} AS item_price FROM cart_export"
COERCE_TIMESTAMP_MIXED_SQL = f"SELECT _source_pos, {to_ts(trim('order_date'))} AS order_date FROM cart_export"
COERCE_TIMESTAMP_FORMAT_SQL = f"SELECT _source_pos, {to_ts_fixed(trim('order_date'))} AS order_date FROM cart_export"
COERCE_OTHER_SQL = "SELECT _source_pos, session_id, product_department, order_status FROM cart_export"
TRIM_TEXT_SQL = (
    f"SELECT _source_pos, {trim('session_id')} AS session_id, {trim('product_department')} AS product_department, "
    f"{trim('order_status')} AS order_status FROM cart_export"
)
UPPER_CATEGORIES_SQL = (
    f"SELECT _source_pos, {upper('product_department')} AS product_department, "
    f"{upper('order_status')} AS order_status FROM cart_export"
)
DEPARTMENT_VALUES_SQL = (
    f"SELECT product_department AS raw_value, {upper('product_department')} AS normalised, count(*) AS rows "
    f"FROM cart_export GROUP BY product_department"
)
SCHEMA_PROJECTION_SQL = (
    "SELECT _source_pos, order_id, session_id, product_department, item_price, cart_action_count, order_date "
    "FROM cart_export_legacy"
)
TAGGED_ROWS_SQL = _with(_EXPORT) + (
    " SELECT _source_pos, order_id, session_id, product_department, item_price, cart_action_count, order_status, "
    "order_date, reason AS _quarantine_reason, stage AS _quarantine_stage FROM tagged2"
)
TYPE_MISMATCH_ROWS_SQL = _with(_EXPORT) + (
    " SELECT _source_pos, reason AS _quarantine_reason, stage AS _quarantine_stage FROM tagged2 "
    "WHERE reason = 'schema_dtype_mismatch'"
)
MISSING_IDENTIFIER_ROWS_SQL = _with(_EXPORT) + (
    " SELECT _source_pos, reason AS _quarantine_reason, stage AS _quarantine_stage FROM tagged2 "
    "WHERE reason = 'missing_required_identifier'"
)
NEGATIVE_VALUE_ROWS_SQL = _with(_EXPORT) + (
    " SELECT _source_pos, reason AS _quarantine_reason, stage AS _quarantine_stage FROM tagged2 "
    "WHERE reason = 'negative_numeric_value'"
)
MISMATCH_COLUMNS_SQL = _with(_EXPORT) + """
 SELECT 'order_id' AS column_name, count(*) FILTER (WHERE r_order_id IS NOT NULL AND order_id IS NULL) AS mismatch_count FROM typed
 UNION ALL SELECT 'item_price', count(*) FILTER (WHERE r_item_price IS NOT NULL AND item_price IS NULL) FROM typed
 UNION ALL SELECT 'cart_action_count', count(*) FILTER (WHERE r_cart_action_count IS NOT NULL AND cart_action_count IS NULL) FROM typed
 UNION ALL SELECT 'order_date', count(*) FILTER (WHERE r_order_date IS NOT NULL AND order_date IS NULL) FROM typed"""
STAGE_COUNTS_SQL = _with(_EXPORT) + (
    " SELECT stage AS _quarantine_stage, reason AS _quarantine_reason, count(*) AS rows FROM tagged2 "
    "WHERE reason IS NOT NULL GROUP BY ALL"
)
RUN_SUMMARY_SQL = _with(_EXPORT) + """
 SELECT (SELECT count(*) FROM tagged2) AS total_in, (SELECT count(*) FROM kept) AS total_out,
   (SELECT count(*) FROM tagged2 WHERE reason IS NOT NULL) AS quarantined,
   (SELECT count(*) FROM valid) - (SELECT count(*) FROM kept) AS duplicates"""
CHUNK_COUNTS_SQL = _with(_EXPORT) + """
 SELECT t._source_pos // 5000 AS chunk_id, count(*) AS rows_in, count(k._source_pos) AS rows_out,
   count(*) FILTER (WHERE t.reason IS NOT NULL) AS quarantined,
   count(*) FILTER (WHERE t.reason IS NULL AND k._source_pos IS NULL) AS duplicates
 FROM tagged2 t LEFT JOIN kept k USING (_source_pos) GROUP BY 1"""
DEDUP_GLOBAL_SQL = _with(_EXPORT) + f" SELECT _source_pos, order_status, {hmac(render_ts('order_date'))} AS order_date FROM kept"
DEDUP_PER_CHUNK_SQL = _with(_CHUNKED) + (
    f" SELECT _source_pos, _source_pos // 5000 AS chunk_id, order_status, {hmac(render_ts('order_date'))} AS order_date FROM kept"
)
DEDUP_BY_SESSION_SQL = _with(tagged_cte("cart_export", key=("session_id", "order_status", "order_date"))) + (
    f" SELECT _source_pos, {hmac('session_id')} AS session_id, order_status, "
    f"{hmac(render_ts('order_date'))} AS order_date FROM kept"
)
DUPLICATE_GROUPS_SQL = _with(_EXPORT) + (
    f" SELECT order_status, {hmac(render_ts('order_date'))} AS order_date, count(*) AS rows, min(_source_pos) AS kept_pos "
    "FROM valid GROUP BY order_status, order_date HAVING count(*) > 1"
)
DEDUP_CHUNK_SWEEP_SQL = _with(_EXPORT) + """
 SELECT c.chunk_rows, (SELECT count(*) FROM (SELECT DISTINCT CASE WHEN c.chunk_rows = 0 THEN 0 ELSE _source_pos // c.chunk_rows END,
     order_status, order_date FROM valid)) AS rows_out
 FROM (VALUES (2), (5000), (100000), (0)) c(chunk_rows)"""
ABANDONED_FLAG_SQL = _with(_EXPORT) + " SELECT _source_pos, is_abandoned FROM events"
ABANDONED_ROWS_SQL = _with(_EXPORT) + " SELECT _source_pos, product_department, order_status FROM events WHERE is_abandoned"
ABANDONED_BY_DEPARTMENT_SQL = _with(_EXPORT) + (
    " SELECT product_department, count(*) AS abandoned_count FROM events WHERE is_abandoned GROUP BY product_department"
)
ABANDONED_BY_DEPARTMENT_CHUNKED_SQL = _with(_CHUNKED) + (
    " SELECT product_department, count(*) AS abandoned_count FROM events WHERE is_abandoned GROUP BY product_department"
)
ABANDONED_BY_DEPARTMENT_PRICE_SQL = _with(_EXPORT) + (
    " SELECT product_department, item_price + 0.0 AS item_price, count(*) AS abandoned_count FROM events "
    "WHERE is_abandoned GROUP BY product_department, item_price + 0.0"
)
ABANDONMENT_RATE_BY_DEPARTMENT_SQL = _with(_EXPORT) + (
    " SELECT product_department, count(*) AS events_rows, count(*) FILTER (WHERE is_abandoned) AS abandoned_count, "
    "(count(*) FILTER (WHERE is_abandoned)) / count(*) AS abandoned_share FROM events GROUP BY product_department"
)
ABANDONED_BY_DAY_SQL = _with(_EXPORT) + (
    " SELECT CAST(order_date AS DATE) AS order_day, product_department, count(*) AS abandoned_count FROM kept "
    "WHERE order_status = 'ABANDONED' GROUP BY 1, 2"
)
ABANDONED_BY_SESSION_SQL = _with(_EXPORT) + (
    " SELECT session_id, count(*) AS abandoned_count, count(DISTINCT coalesce(product_department, chr(0))) AS departments "
    "FROM events WHERE is_abandoned GROUP BY session_id"
)
EVENTS_SQL = _with(_EXPORT) + " SELECT * FROM events"
CHUNKED_EVENTS_SQL = _with(_CHUNKED) + " SELECT * FROM events"
LEGACY_EVENTS_SQL = _with(_LEGACY) + " SELECT * FROM events"
LAKE_EVENTS_SQL = _with(_EXPORT) + (
    " SELECT * REPLACE (CASE WHEN product_department = '' THEN NULL ELSE product_department END AS product_department) FROM events"
)
EVENTS_FOR_TOYS_SQL = _with(_EXPORT) + " SELECT * FROM events WHERE product_department = 'TOYS'"
LAKE_PARTITION_COUNTS_SQL = _with(_EXPORT) + (
    " SELECT nullif(product_department, '') AS product_department, count(*) AS rows FROM events GROUP BY 1"
)
ABANDONED_METRICS_READ_BACK_SQL = _with(_EXPORT) + (
    " SELECT nullif(product_department, '') AS product_department, count(*) AS abandoned_count FROM events "
    "WHERE is_abandoned GROUP BY product_department"
)
UNION_CLEAN_SOURCES_SQL = (
    "WITH cur AS (" + EVENTS_SQL + "), leg AS (" + LEGACY_EVENTS_SQL + ") "
    "SELECT 'cart_export' AS source_table, * FROM cur UNION ALL "
    "SELECT 'cart_export_legacy', _source_pos, order_id, session_id, product_department, item_price, cart_action_count, "
    "NULL, order_date, is_abandoned FROM leg"
)
HMAC_DIGEST_SQL = (
    f"SELECT DISTINCT {trim('session_id')} AS value, {hmac(trim('session_id'))} AS digest FROM cart_export "
    "WHERE session_id IS NOT NULL"
)
MASK_PII_SQL = _with(_EXPORT) + (
    f" SELECT _source_pos, {hmac('session_id')} AS session_id, {hmac(render_ts('order_date'))} AS order_date FROM valid"
)
QUARANTINE_MASKED_SQL = _with(_EXPORT) + (
    f" SELECT _source_pos, {hmac(trim('r_session_id'))} AS session_id, {hmac(trim('r_order_date'))} AS order_date, "
    "reason AS _quarantine_reason FROM tagged2 WHERE reason IS NOT NULL"
)
PII_LEAK_CHECK_SQL = _with(_EXPORT) + f"""
 , clear AS (SELECT session_id AS v FROM cart_export UNION SELECT {trim('session_id')} FROM cart_export
             UNION SELECT customer_email FROM cart_export)
 SELECT count(*) AS rows_checked,
   count(*) FILTER (WHERE NOT (coalesce(regexp_full_match(session_id, '[0-9a-f]{{64}}'), false)
                         AND coalesce(regexp_full_match(order_date, '[0-9a-f]{{64}}'), false))) AS bad_digest,
   count(*) FILTER (WHERE session_id IN (SELECT v FROM clear WHERE v IS NOT NULL)) AS clear_matches
 FROM events"""
ABANDONED_CART_RECOVERY_SQL = _with(_EXPORT) + """
 , carts AS (SELECT order_id, product_department, max(order_date) AS left_at FROM valid WHERE order_status = 'ABANDONED' GROUP BY ALL),
   judged AS (SELECT *, EXISTS (SELECT 1 FROM valid v WHERE v.order_id = carts.order_id AND v.order_status = 'COMPLETED'
                                AND v.order_date > left_at) AS recovered FROM carts)
 SELECT product_department, count(*) AS abandoned_carts, count(*) FILTER (WHERE recovered) AS recovered_carts,
   count(*) FILTER (WHERE recovered) / count(*) AS recovery_rate FROM judged GROUP BY 1"""
QUARANTINE_TREND_SQL = (
    "SELECT CAST(timezone('UTC', CAST(_quarantine_ts AS TIMESTAMPTZ)) AS DATE) AS quarantine_day, "
    "split_part(_quarantine_reason, ':', 1) AS reason_kind, count(*) AS rows FROM quarantine_history GROUP BY 1, 2"
)
UNUSUAL_REJECT_DAYS_SQL = f"""
 WITH medians AS (SELECT *, median(rows) OVER (PARTITION BY reason_kind) AS median_rows FROM ({QUARANTINE_TREND_SQL})),
   deviations AS (SELECT *, median(abs(rows - median_rows)) OVER (PARTITION BY reason_kind) AS deviation FROM medians)
 SELECT quarantine_day, reason_kind, rows, median_rows, deviation, rows > median_rows + 5 * greatest(deviation, 1) AS is_unusual FROM deviations"""
SESSIONS_28_DAYS_SQL = _with(_EXPORT) + """
 , seen AS (SELECT DISTINCT CAST(order_date AS DATE) AS order_day, product_department, session_id FROM valid WHERE order_status = 'ABANDONED'),
   days AS (SELECT DISTINCT order_day, product_department FROM seen)
 SELECT d.order_day, d.product_department, CAST(count(DISTINCT s.session_id) AS DOUBLE) AS approx_sessions
 FROM days d JOIN seen s ON s.product_department IS NOT DISTINCT FROM d.product_department AND s.order_day BETWEEN d.order_day - 27 AND d.order_day
 GROUP BY ALL"""
QUARANTINE_COMPACT_SQL = "SELECT *, count(*) AS copies FROM quarantine_history GROUP BY ALL"
QUARANTINE_HISTORY_SQL = "SELECT * FROM quarantine_history"
REPLAY_FAILED_BATCHES_SQL = "WITH failed AS (SELECT DISTINCT order_id, session_id, product_department, item_price, " \
    "cart_action_count, order_status, order_date FROM quarantine_history " \
    "WHERE starts_with(_quarantine_reason, 'unhandled_batch_error:')), " + tagged_cte("failed").strip().replace(
        "typed AS (\n  SELECT _source_pos,", "typed AS (\n  SELECT 0 AS _source_pos,") + (
    " SELECT r_order_id AS order_id, r_session_id AS session_id, r_product_department AS product_department, "
    "r_item_price AS item_price, r_cart_action_count AS cart_action_count, r_order_status AS order_status, "
    "r_order_date AS order_date, coalesce(reason, 'clean') AS fate FROM tagged2"
)

_DELIVERED = (
    "delivered AS (SELECT * FROM cart_batches "
    "QUALIFY row_number() OVER (PARTITION BY batch_id, _source_pos ORDER BY delivery_id) = 1)"
)
_BATCHED = _with(_DELIVERED, tagged_cte("delivered", scope=("batch_id",)))
BATCH_EVENTS_SQL = _BATCHED + " SELECT * FROM events"
_COLUMNS = "_source_pos, order_id, session_id, product_department, item_price, cart_action_count, order_status, order_date, is_abandoned"
LOADED_EVENTS_SQL = f"""
 WITH stored AS ({EVENTS_SQL}), arrived AS ({BATCH_EVENTS_SQL}),
   added AS (SELECT * FROM arrived a WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.order_date IS NOT DISTINCT FROM a.order_date
                                                       AND s.order_status IS NOT DISTINCT FROM a.order_status)
             QUALIFY row_number() OVER (PARTITION BY order_status, order_date ORDER BY batch_id, _source_pos) = 1)
 SELECT 'cart_export' AS source_table, NULL AS batch_id, {_COLUMNS.replace("product_department", "nullif(product_department, '') AS product_department")} FROM stored
 UNION ALL SELECT 'cart_batches', batch_id, {_COLUMNS.replace("product_department", "nullif(product_department, '')")} FROM added"""
def _rotated(column: str) -> str:
    return f"coalesce({column}_known.new, {hmac('e.' + column, NEXT_CHECK_KEY)}) AS {column}"


def _known(column: str, text: str) -> str:
    return f"{column}_known AS (SELECT DISTINCT {hmac(text)} AS old, {hmac(text, NEXT_CHECK_KEY)} AS new FROM tagged2 WHERE {column} IS NOT NULL)"


KEY_ROTATION_SQL = _with(_EXPORT, _known("session_id", "session_id"), _known("order_date", render_ts("order_date"))) + f"""
 SELECT e.* REPLACE ({_rotated("session_id")}, {_rotated("order_date")}), session_id_known.old IS NOT NULL AS session_translated,
   order_date_known.old IS NOT NULL AS date_translated
 FROM ({LOADED_EVENTS_SQL}) e LEFT JOIN session_id_known ON e.session_id = session_id_known.old
 LEFT JOIN order_date_known ON e.order_date = order_date_known.old"""
LAKE_VERSIONS_SQL = f"""
 WITH all_versions AS (
   SELECT 1 AS version, nullif(product_department, '') AS product_department, is_abandoned FROM ({LEGACY_EVENTS_SQL})
   UNION ALL SELECT unnest([2, 4]), nullif(product_department, ''), is_abandoned FROM ({EVENTS_SQL})
   UNION ALL SELECT 3, product_department, is_abandoned FROM ({LOADED_EVENTS_SQL}))
 SELECT version, product_department, count(*) AS rows, count(*) FILTER (WHERE is_abandoned) AS abandoned_rows
 FROM all_versions GROUP BY ALL"""
STREAM_METRIC_SQL = _BATCHED + (
    " SELECT product_department, count(*) AS abandoned_count FROM events WHERE is_abandoned GROUP BY product_department"
)
STREAM_BATCH_COUNTS_SQL = _BATCHED + """
 SELECT d.batch_id, d.deliveries, t.rows_in, t.quarantined, t.rows_in - t.quarantined - coalesce(e.rows_out, 0) AS duplicates,
   coalesce(e.rows_out, 0) AS rows_out
 FROM (SELECT batch_id, count(*) AS deliveries FROM cart_batches GROUP BY batch_id) d
 LEFT JOIN (SELECT batch_id, count(*) AS rows_in, count(*) FILTER (WHERE reason IS NOT NULL) AS quarantined
            FROM tagged2 GROUP BY batch_id) t USING (batch_id)
 LEFT JOIN (SELECT batch_id, count(*) AS rows_out FROM events GROUP BY batch_id) e USING (batch_id)"""

_ON_TIME = (
    "on_time AS (SELECT * FROM cart_batches QUALIFY arrived_at <= min(arrived_at) OVER (PARTITION BY batch_id) + INTERVAL 12 HOUR), "
    "delivered AS (SELECT * FROM on_time QUALIFY row_number() OVER (PARTITION BY batch_id, _source_pos ORDER BY delivery_id) = 1)"
)
STREAM_RETENTION_SQL = _with(_ON_TIME, tagged_cte("delivered", scope=("batch_id",))) + """
 , late AS (SELECT batch_id, EXISTS (SELECT 1 FROM delivered d WHERE d.batch_id = b.batch_id AND d._source_pos = b._source_pos) AS known
            FROM cart_batches b WHERE delivery_id NOT IN (SELECT delivery_id FROM on_time))
 SELECT batch_id, rows_in, coalesce(events, 0) AS events, coalesce(late_repeats, 0) AS late_repeats, coalesce(late_new, 0) AS late_new
 FROM (SELECT batch_id, count(*) AS rows_in FROM delivered GROUP BY 1)
 LEFT JOIN (SELECT batch_id, count(*) AS events FROM events GROUP BY 1) USING (batch_id)
 LEFT JOIN (SELECT batch_id, count(*) FILTER (WHERE known) AS late_repeats, count(*) FILTER (WHERE NOT known) AS late_new
            FROM late GROUP BY 1) USING (batch_id)"""

IDLE_CARTS_SQL = _with(tagged_cte("cart_batches", scope=("batch_id", "arrived_at"))) + """
 , steps AS (SELECT order_id, order_date, order_status, coalesce(order_date > lag(order_date) OVER cart + INTERVAL 24 HOUR, true) AS apart
             FROM valid WHERE order_date >= arrived_at - INTERVAL 30 DAY WINDOW cart AS (PARTITION BY order_id ORDER BY order_date)),
   numbered AS (SELECT *, sum(CAST(apart AS INT)) OVER (PARTITION BY order_id ORDER BY order_date) AS visit FROM steps)
 SELECT order_id, min(order_date) AS first_action, max(order_date) AS last_action FROM numbered GROUP BY order_id, visit
 HAVING count(*) FILTER (WHERE order_status = 'COMPLETED') = 0
   AND max(order_date) + INTERVAL 31 DAY < (SELECT max(arrived_at) FROM cart_batches)"""

# Reference SQL per ready-made job, keyed by the job's name.
BY_JOB = {
    "coerce_integer": COERCE_INTEGER_SQL,
    "coerce_float": COERCE_FLOAT_SQL,
    "coerce_timestamp_mixed": COERCE_TIMESTAMP_MIXED_SQL,
    "coerce_timestamp_format": COERCE_TIMESTAMP_FORMAT_SQL,
    "coerce_other": COERCE_OTHER_SQL,
    "trim_text": TRIM_TEXT_SQL,
    "upper_categories": UPPER_CATEGORIES_SQL,
    "department_values": DEPARTMENT_VALUES_SQL,
    "schema_projection": SCHEMA_PROJECTION_SQL,
    "tagged_rows": TAGGED_ROWS_SQL,
    "type_mismatch_rows": TYPE_MISMATCH_ROWS_SQL,
    "missing_identifier_rows": MISSING_IDENTIFIER_ROWS_SQL,
    "negative_value_rows": NEGATIVE_VALUE_ROWS_SQL,
    "mismatch_columns": MISMATCH_COLUMNS_SQL,
    "stage_counts": STAGE_COUNTS_SQL,
    "run_summary": RUN_SUMMARY_SQL,
    "chunk_counts": CHUNK_COUNTS_SQL,
    "dedup_global": DEDUP_GLOBAL_SQL,
    "dedup_per_chunk": DEDUP_PER_CHUNK_SQL,
    "dedup_by_session": DEDUP_BY_SESSION_SQL,
    "duplicate_groups": DUPLICATE_GROUPS_SQL,
    "dedup_chunk_sweep": DEDUP_CHUNK_SWEEP_SQL,
    "abandoned_flag": ABANDONED_FLAG_SQL,
    "abandoned_rows": ABANDONED_ROWS_SQL,
    "abandoned_by_department": ABANDONED_BY_DEPARTMENT_SQL,
    "abandoned_by_department_chunked": ABANDONED_BY_DEPARTMENT_CHUNKED_SQL,
    "abandoned_by_department_price": ABANDONED_BY_DEPARTMENT_PRICE_SQL,
    "abandonment_rate_by_department": ABANDONMENT_RATE_BY_DEPARTMENT_SQL,
    "abandoned_by_day": ABANDONED_BY_DAY_SQL,
    "abandoned_by_session": ABANDONED_BY_SESSION_SQL,
    "abandoned_cart_recovery": ABANDONED_CART_RECOVERY_SQL,
    "cart_clean_job": EVENTS_SQL,
    "cart_clean_job_chunked": CHUNKED_EVENTS_SQL,
    "legacy_clean_job": LEGACY_EVENTS_SQL,
    "spec_driven_clean": EVENTS_SQL,
    "lake_write_events": LAKE_EVENTS_SQL,
    "events_for_department": EVENTS_FOR_TOYS_SQL,
    "lake_partition_counts": LAKE_PARTITION_COUNTS_SQL,
    "lake_overwrite_rerun": LAKE_PARTITION_COUNTS_SQL,
    "lake_incremental_load": LOADED_EVENTS_SQL,
    "pseudonym_key_rotation": KEY_ROTATION_SQL,
    "abandoned_metrics_write": ABANDONED_METRICS_READ_BACK_SQL,
    "union_clean_sources": UNION_CLEAN_SOURCES_SQL,
    "hmac_digest": HMAC_DIGEST_SQL,
    "mask_pii": MASK_PII_SQL,
    "quarantine_masked": QUARANTINE_MASKED_SQL,
    "pii_leak_check": PII_LEAK_CHECK_SQL,
    "quarantine_trend": QUARANTINE_TREND_SQL,
    "quarantine_compact": QUARANTINE_COMPACT_SQL,
    "unusual_reject_days": UNUSUAL_REJECT_DAYS_SQL,
    "quarantine_csv_roundtrip": QUARANTINE_HISTORY_SQL,
    "replay_failed_batches": REPLAY_FAILED_BATCHES_SQL,
    "batch_events": BATCH_EVENTS_SQL,
    "stream_batch_counts": STREAM_BATCH_COUNTS_SQL,
}
