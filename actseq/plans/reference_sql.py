"""Reference SQL (DuckDB dialect) for the jobs in ``actseq.plans.jobs``.

Each constant states, over views named as the raw tables, what one job returns
with its default parameters (K = 1000, L = 365, S = 3, D = the earliest
impression day). They are plain statements such as range joins, written for
test-sized tables; tests compare the Spark jobs with them.
"""

from __future__ import annotations

from actseq.operators.actions import (
    ACTION_LOG_SQL,
    INVALID_ACTIONS_SQL,
    NORMALIZED_CARTS_SQL,
    NORMALIZED_CLICKS_SQL,
    NORMALIZED_ORDERS_SQL,
    ORDER_TIME_SQL,
    TAGGED_ACTIONS_SQL,
)
from actseq.plans.training import (
    ANCHOR_HISTORY_ENTRIES_SQL,
    POINT_IN_TIME_HISTORY_SQL,
    SHOWN_ITEMS_SQL,
    TRAINING_SET_SQL,
)

SNAPSHOT_DAY_SQL = "(SELECT CAST(min(dt) AS DATE) FROM impression_rankings)"

ANCHORS_SQL = """
SELECT DISTINCT customer_id, dt FROM impression_rankings
WHERE customer_id IS NOT NULL AND len(impressions) > 0
"""

SOURCE_NAME_SQL = (
    "CASE action_type WHEN 1 THEN 'click_events' WHEN 2 THEN 'cart_adds' ELSE 'order_items' END"
)

TYPED_SOURCES_SQL = f"""
SELECT 'impression_rankings' AS table_name, count(*)::BIGINT AS rows,
       coalesce(sum(
         (customer_id IS NOT NULL AND try_cast(customer_id AS BIGINT) IS NULL)::INT
         + coalesce(list_sum(list_transform(impressions, lambda e: (e.item_id IS NOT NULL AND try_cast(e.item_id AS BIGINT) IS NULL)::INT
             + (e.is_order IS NOT NULL AND try_cast(e.is_order AS BOOLEAN) IS NULL)::INT)), 0)
       ), 0)::BIGINT AS bad_values
FROM impression_rankings
UNION ALL
SELECT 'click_events', count(*)::BIGINT,
       coalesce(sum((customer_id IS NOT NULL AND try_cast(customer_id AS BIGINT) IS NULL)::INT
                  + (item_id IS NOT NULL AND try_cast(item_id AS BIGINT) IS NULL)::INT
                  + (click_time IS NOT NULL AND try_cast(click_time AS TIMESTAMP) IS NULL)::INT),
                0)::BIGINT
FROM click_events
UNION ALL
SELECT 'cart_adds', count(*)::BIGINT,
       coalesce(sum((customer_id IS NOT NULL AND try_cast(customer_id AS BIGINT) IS NULL)::INT
                  + (config_id IS NOT NULL AND try_cast(config_id AS BIGINT) IS NULL)::INT
                  + (simple_id IS NOT NULL AND try_cast(simple_id AS BIGINT) IS NULL)::INT
                  + (occurred_at IS NOT NULL AND try_cast(occurred_at AS TIMESTAMP) IS NULL)::INT),
                0)::BIGINT
FROM cart_adds
UNION ALL
SELECT 'order_items', count(*)::BIGINT,
       coalesce(sum((customer_id IS NOT NULL AND try_cast(customer_id AS BIGINT) IS NULL)::INT
                  + (config_id IS NOT NULL AND try_cast(config_id AS BIGINT) IS NULL)::INT
                  + (simple_id IS NOT NULL AND try_cast(simple_id AS BIGINT) IS NULL)::INT
                  + (occurred_at IS NOT NULL AND ({ORDER_TIME_SQL}) IS NULL)::INT),
                0)::BIGINT
FROM order_items
"""

PARTITION_PRUNED_ACTIONS_SQL = f"""
WITH b AS (SELECT CAST(min(dt) AS DATE) AS f, CAST(max(dt) AS DATE) AS l FROM impression_rankings)
SELECT a.customer_id, a.item_id, a.timestamp, a.dt, a.action_type
FROM ({ACTION_LOG_SQL}) a, b
WHERE CAST(a.dt AS DATE) BETWEEN b.f - 365 AND b.l + 3
  AND a.timestamp >= CAST(b.f - 365 AS TIMESTAMP) AND a.timestamp < CAST(b.l AS TIMESTAMP)
"""

ACTION_VOLUME_BY_DAY_SQL = f"""
SELECT dt, action_type, count(*)::BIGINT AS actions, count(DISTINCT customer_id)::BIGINT AS customers
FROM ({ACTION_LOG_SQL}) GROUP BY dt, action_type
"""

TRAINING_ROW_COUNT_SQL = f"SELECT count(*)::BIGINT AS total_records FROM ({SHOWN_ITEMS_SQL})"

STAGE_VOLUMES_SQL = f"""
WITH t AS ({TAGGED_ACTIONS_SQL}),
v AS (SELECT action_type, count(*) AS n_in,
             count(*) FILTER (WHERE customer_id IS NOT NULL AND item_id IS NOT NULL
                              AND timestamp IS NOT NULL) AS n_out
      FROM t GROUP BY action_type),
r AS (SELECT count(*) AS raw, count(*) FILTER (WHERE len(impressions) > 0) AS kept,
             coalesce(sum(len(impressions)) FILTER (WHERE len(impressions) > 0), 0) AS shown
      FROM impression_rankings)
SELECT {SOURCE_NAME_SQL} AS stage, n_in::BIGINT AS rows_in, n_out::BIGINT AS rows_out FROM v
UNION ALL SELECT 'action_log', sum(n_out)::BIGINT, sum(n_out)::BIGINT FROM v
UNION ALL SELECT 'impression_rankings', raw::BIGINT, kept::BIGINT FROM r
UNION ALL SELECT 'impression_items', kept::BIGINT, shown::BIGINT FROM r
UNION ALL SELECT 'training_set', shown::BIGINT, (SELECT count(*) FROM ({TRAINING_SET_SQL}))::BIGINT
FROM r
"""

LATE_ACTIONS_SQL = f"""
SELECT {SOURCE_NAME_SQL} AS source,
       (CAST(dt AS DATE) - CAST(timestamp AS DATE))::INTEGER AS lag_days, count(*)::BIGINT AS rows
FROM ({ACTION_LOG_SQL})
WHERE dt IS NOT NULL AND CAST(dt AS DATE) - CAST(timestamp AS DATE) <> 0
GROUP BY 1, 2
"""

TRAINING_SET_CHECKS_SQL = f"""
WITH t AS ({TRAINING_SET_SQL}),
s AS (SELECT count(*) AS n FROM ({SHOWN_ITEMS_SQL})),
c AS (
  SELECT
    count(*) FILTER (WHERE len(action_items) <> 1000 OR len(action_types) <> 1000) AS length,
    count(*) FILTER (WHERE list_contains(
        action_types[1:len(list_filter(action_types, lambda x: x <> 0))], 0)) AS pad_suffix,
    coalesce(sum(list_sum(list_transform(range(1, len(action_types) + 1),
        lambda i: CASE WHEN action_types[i] = 0 AND action_items[i] <> 0 THEN 1 ELSE 0 END))), 0)
      AS pad_item,
    coalesce(sum(len(list_filter(action_types, lambda x: x < 0 OR x > 3))), 0) AS type_domain,
    count(*) FILTER (WHERE is_order IS NULL OR is_order NOT IN (0, 1)) AS label_domain,
    count(*) AS rows
  FROM t
)
SELECT 'length' AS "check", length::BIGINT AS violations FROM c
UNION ALL SELECT 'pad_suffix', pad_suffix::BIGINT FROM c
UNION ALL SELECT 'pad_item', pad_item::BIGINT FROM c
UNION ALL SELECT 'type_domain', type_domain::BIGINT FROM c
UNION ALL SELECT 'label_domain', label_domain::BIGINT FROM c
UNION ALL SELECT 'row_count', abs(c.rows - s.n)::BIGINT FROM c, s
"""

TRAINING_DAY_SUMMARY_SQL = f"""
WITH t AS (SELECT *, len(list_filter(action_types, lambda x: x <> 0)) AS n FROM ({TRAINING_SET_SQL})),
d AS (SELECT dt, count(*) AS rankings, count(DISTINCT customer_id) AS anchors
      FROM impression_rankings WHERE len(impressions) > 0 GROUP BY dt)
SELECT t.dt, coalesce(any_value(d.rankings), 0)::BIGINT AS rankings,
       coalesce(any_value(d.anchors), 0)::BIGINT AS anchors,
       count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE is_order = 1)::BIGINT AS positive_labels,
       count(*) FILTER (WHERE n = 0)::BIGINT AS cold_rows,
       sum(n)::BIGINT AS history_entries, max(n)::INTEGER AS longest_history
FROM t LEFT JOIN d ON d.dt = t.dt GROUP BY t.dt
"""

TRUNCATED_HISTORIES_SQL = f"""
WITH actions AS ({ACTION_LOG_SQL}), anchors AS ({ANCHORS_SQL})
SELECT a.customer_id, a.dt, count(*)::BIGINT AS window_actions, (count(*) - 1000)::BIGINT AS dropped
FROM anchors a JOIN actions x
  ON x.customer_id = a.customer_id
 AND x.timestamp >= CAST(CAST(a.dt AS DATE) - 365 AS TIMESTAMP)
 AND x.timestamp < CAST(CAST(a.dt AS DATE) AS TIMESTAMP)
GROUP BY a.customer_id, a.dt HAVING count(*) > 1000
"""

FUTURE_LEAK_SQL = f"""
WITH actions AS ({ACTION_LOG_SQL}), anchors AS ({ANCHORS_SQL}),
c AS (
  SELECT a.customer_id, a.dt, count(x.customer_id) AS n
  FROM anchors a LEFT JOIN actions x
    ON x.customer_id = a.customer_id AND x.timestamp >= CAST(CAST(a.dt AS DATE) AS TIMESTAMP)
  GROUP BY a.customer_id, a.dt
)
SELECT dt, count(*)::BIGINT AS anchors, count(*) FILTER (WHERE n > 0)::BIGINT AS leaking_anchors,
       sum(n)::BIGINT AS leaked_actions
FROM c GROUP BY dt
"""


HOT_CUSTOMERS_SQL = f"""
WITH a AS ({ACTION_LOG_SQL}),
d AS (SELECT customer_id, CAST(timestamp AS DATE) AS day, count(*) AS n FROM a GROUP BY 1, 2),
c AS (SELECT customer_id, sum(n)::BIGINT AS actions, count(*)::BIGINT AS active_days,
             max(n)::BIGINT AS busiest_day_actions FROM d GROUP BY 1)
SELECT customer_id, actions, round(actions / (SELECT count(*) FROM a), 6) AS share_of_actions,
       active_days, busiest_day_actions
FROM c ORDER BY actions DESC, customer_id LIMIT 20
"""


def _duplicates(table: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {table})::BIGINT AS rows,"
        f" (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))::BIGINT AS distinct_rows,"
        f" ((SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM"
        f" {table})))::BIGINT AS repeated_rows"
    )


DUPLICATE_ROWS_SQL = "\nUNION ALL\n".join(
    _duplicates(t) for t in ("impression_rankings", "click_events", "cart_adds", "order_items")
)

# Actions of the snapshot window [D - 365, D), ranked newest first per customer.
SNAPSHOT_RANKED_SQL = f"""
SELECT x.customer_id, x.timestamp, x.item_id, x.action_type,
       row_number() OVER (PARTITION BY x.customer_id
                          ORDER BY x.timestamp DESC, x.action_type DESC, x.item_id DESC)::INTEGER AS rank
FROM ({ACTION_LOG_SQL}) x
WHERE x.timestamp >= CAST({SNAPSHOT_DAY_SQL} - 365 AS TIMESTAMP)
  AND x.timestamp < CAST({SNAPSHOT_DAY_SQL} AS TIMESTAMP)
"""

RECENCY_RANK_SQL = SNAPSHOT_RANKED_SQL

TOP_K_ACTIONS_SQL = f"SELECT * FROM ({SNAPSHOT_RANKED_SQL}) WHERE rank <= 1000"

SNAPSHOT_HISTORY_SQL = f"""
SELECT customer_id,
       list({{'item_id': item_id, 'action_type': action_type}} ORDER BY rank) AS recent_actions
FROM ({TOP_K_ACTIONS_SQL}) GROUP BY customer_id
"""

PADDED_SNAPSHOT_SQL = f"""
SELECT customer_id,
       list_resize(list(item_id ORDER BY rank), 1000, 0::BIGINT) AS action_items,
       list_resize(list(action_type ORDER BY rank), 1000, 0::INTEGER) AS action_types
FROM ({TOP_K_ACTIONS_SQL}) GROUP BY customer_id
"""

LOOKBACK_FILTER_SQL = f"""
SELECT * FROM ({ACTION_LOG_SQL})
WHERE timestamp >= CAST({SNAPSHOT_DAY_SQL} - 365 AS TIMESTAMP)
"""

STRICT_CUTOFF_SQL = f"""
SELECT * FROM ({ACTION_LOG_SQL}) WHERE timestamp < CAST({SNAPSHOT_DAY_SQL} AS TIMESTAMP)
"""

IMPRESSION_ANCHORS_SQL = """
SELECT customer_id, dt, count(*)::BIGINT AS rankings, sum(len(impressions))::BIGINT AS shown_items
FROM impression_rankings WHERE customer_id IS NOT NULL AND len(impressions) > 0
GROUP BY customer_id, dt
"""

TYPED_IMPRESSIONS_SQL = "SELECT dt, ranking_id, customer_id, impressions FROM impression_rankings"

NON_EMPTY_IMPRESSIONS_SQL = f"SELECT * FROM ({TYPED_IMPRESSIONS_SQL}) WHERE len(impressions) > 0"

ATTACHED_SNAPSHOT_SQL = f"""
SELECT i.dt, i.ranking_id, i.customer_id, i.item_id, i.is_order, h.recent_actions
FROM ({SHOWN_ITEMS_SQL}) i LEFT JOIN ({SNAPSHOT_HISTORY_SQL}) h ON h.customer_id = i.customer_id
"""


def _snapshot_training(strict: bool, zeros: bool, int_label: bool) -> str:
    upper = f"AND x.timestamp < CAST({SNAPSHOT_DAY_SQL} AS TIMESTAMP)" if strict else ""
    pad = (
        "list_resize(coalesce(h.items, []::BIGINT[]), 1000, 0::BIGINT)",
        "list_resize(coalesce(h.types, []::INTEGER[]), 1000, 0::INTEGER)",
    )
    if not zeros:
        pad = (
            "list_resize(h.items, 1000, 0::BIGINT)",
            "list_resize(h.types, 1000, 0::INTEGER)",
        )
    label = "CASE WHEN i.is_order THEN 1 ELSE 0 END" if int_label else "i.is_order"
    return f"""
WITH ranked AS (
  SELECT x.customer_id, x.item_id, x.action_type,
         row_number() OVER (PARTITION BY x.customer_id
                            ORDER BY x.timestamp DESC, x.action_type DESC, x.item_id DESC) AS rn
  FROM ({ACTION_LOG_SQL}) x
  WHERE x.timestamp >= CAST({SNAPSHOT_DAY_SQL} - 365 AS TIMESTAMP) {upper}
),
h AS (SELECT customer_id, list(item_id ORDER BY rn) AS items, list(action_type ORDER BY rn) AS types
      FROM ranked WHERE rn <= 1000 GROUP BY customer_id)
SELECT i.dt, i.customer_id, i.ranking_id, i.item_id AS impression_item, {label} AS is_order,
       {pad[0]} AS action_items, {pad[1]} AS action_types
FROM ({SHOWN_ITEMS_SQL}) i LEFT JOIN h ON h.customer_id = i.customer_id
"""


SNAPSHOT_TRAINING_SET_SQL = _snapshot_training(strict=True, zeros=True, int_label=True)
LEGACY_TRAINING_SET_SQL = _snapshot_training(strict=False, zeros=False, int_label=False)

COMPACT_TRAINING_SET_SQL = f"""
SELECT dt, customer_id, ranking_id, impression_item, is_order,
       action_items[1:n] AS action_items, action_types[1:n] AS action_types, n::INTEGER AS history_len
FROM (SELECT *, len(list_filter(action_types, lambda x: x <> 0)) AS n FROM ({TRAINING_SET_SQL}))
"""

TRAINING_SET_DELTAS_SQL = f"""
WITH e AS ({ANCHOR_HISTORY_ENTRIES_SQL}),
p AS (SELECT customer_id, dt, lag(dt) OVER (PARTITION BY customer_id ORDER BY dt) AS prev_dt
      FROM ({ANCHORS_SQL}))
SELECT p.customer_id, p.dt, p.prev_dt,
       coalesce(list(e.timestamp ORDER BY e.rn) FILTER (WHERE e.rn IS NOT NULL), []::TIMESTAMP[])
         AS delta_times,
       coalesce(list(e.item_id ORDER BY e.rn) FILTER (WHERE e.rn IS NOT NULL), []::BIGINT[])
         AS delta_items,
       coalesce(list(e.action_type ORDER BY e.rn) FILTER (WHERE e.rn IS NOT NULL), []::INTEGER[])
         AS delta_types
FROM p LEFT JOIN e
  ON e.customer_id = p.customer_id AND e.dt = p.dt
 AND (p.prev_dt IS NULL OR e.timestamp >= CAST(CAST(p.prev_dt AS DATE) AS TIMESTAMP))
GROUP BY p.customer_id, p.dt, p.prev_dt
"""


def _pruned_training(first_day_sql: str, last_day_sql: str) -> str:
    """The training set for impression days in a range, seeing only pruned action partitions."""
    return f"""
WITH b AS (SELECT {first_day_sql} AS f, {last_day_sql} AS l),
actions AS (
  SELECT a.* FROM ({ACTION_LOG_SQL}) a, b
  WHERE CAST(a.dt AS DATE) BETWEEN b.f - 365 AND b.l + 3
),
imp AS (SELECT r.* FROM impression_rankings r, b
        WHERE CAST(r.dt AS DATE) BETWEEN b.f AND b.l AND len(r.impressions) > 0),
items AS (SELECT dt, ranking_id, customer_id, e.item_id AS item_id, e.is_order AS is_order
          FROM (SELECT dt, ranking_id, customer_id, unnest(impressions) AS e FROM imp)),
anchors AS (SELECT DISTINCT customer_id, dt FROM imp WHERE customer_id IS NOT NULL),
ranked AS (
  SELECT a.customer_id, a.dt, x.item_id, x.action_type,
         row_number() OVER (PARTITION BY a.customer_id, a.dt
                            ORDER BY x.timestamp DESC, x.action_type DESC, x.item_id DESC) AS rn
  FROM anchors a JOIN actions x
    ON x.customer_id = a.customer_id
   AND x.timestamp >= CAST(CAST(a.dt AS DATE) - 365 AS TIMESTAMP)
   AND x.timestamp < CAST(CAST(a.dt AS DATE) AS TIMESTAMP)
),
h AS (SELECT customer_id, dt, list(item_id ORDER BY rn) AS items, list(action_type ORDER BY rn) AS types
      FROM ranked WHERE rn <= 1000 GROUP BY customer_id, dt)
SELECT i.dt, i.customer_id, i.ranking_id, i.item_id AS impression_item,
       CASE WHEN i.is_order THEN 1 ELSE 0 END AS is_order,
       list_resize(coalesce(h.items, []::BIGINT[]), 1000, 0::BIGINT) AS action_items,
       list_resize(coalesce(h.types, []::INTEGER[]), 1000, 0::INTEGER) AS action_types
FROM items i LEFT JOIN h ON h.customer_id = i.customer_id AND h.dt = i.dt
"""


DAY_RANGE_TRAINING_SET_SQL = _pruned_training(
    "(SELECT CAST(min(dt) AS DATE) FROM impression_rankings)",
    "(SELECT CAST(max(dt) AS DATE) FROM impression_rankings)",
)
DAILY_RUN_TRAINING_SET_SQL = _pruned_training(
    "(SELECT CAST(max(dt) AS DATE) FROM impression_rankings)",
    "(SELECT CAST(max(dt) AS DATE) FROM impression_rankings)",
)

LAST_RAW_ACTION_DAY_SQL = """
(SELECT max(d) FROM (
   SELECT CAST(dt AS DATE) AS d FROM click_events
   UNION ALL SELECT CAST(dt AS DATE) FROM cart_adds
   UNION ALL SELECT try_cast(order_date AS DATE) FROM order_items))
"""

ROLLING_STATE_SQL = f"""
WITH ranked AS (
  SELECT x.customer_id, x.item_id, x.action_type,
         row_number() OVER (PARTITION BY x.customer_id
                            ORDER BY x.timestamp DESC, x.action_type DESC, x.item_id DESC) AS rn
  FROM ({ACTION_LOG_SQL}) x
  WHERE x.timestamp >= CAST({LAST_RAW_ACTION_DAY_SQL} + 1 - 365 AS TIMESTAMP)
    AND x.timestamp < CAST({LAST_RAW_ACTION_DAY_SQL} + 1 AS TIMESTAMP)
)
SELECT customer_id,
       list({{'item_id': item_id, 'action_type': action_type}} ORDER BY rn) AS recent_actions
FROM ranked WHERE rn <= 1000 GROUP BY customer_id
"""

ITEM_COVERAGE_SQL = f"""
WITH known AS (SELECT DISTINCT config_id FROM product_catalogue),
s AS (
  SELECT dt, count(*) AS shown_items,
         count_if(item_id IS NULL OR item_id NOT IN (SELECT config_id FROM known)) AS unknown_shown_items
  FROM ({SHOWN_ITEMS_SQL}) GROUP BY dt
), h AS (
  SELECT dt, count(*) AS history_items,
         count_if(item_id NOT IN (SELECT config_id FROM known)) AS unknown_history_items
  FROM ({ANCHOR_HISTORY_ENTRIES_SQL}) GROUP BY dt
)
SELECT dt, shown_items, unknown_shown_items::BIGINT AS unknown_shown_items,
       coalesce(history_items, 0)::BIGINT AS history_items,
       coalesce(unknown_history_items, 0)::BIGINT AS unknown_history_items
FROM s LEFT JOIN h USING (dt)
"""

RAW_ROWS_BY_DAY_SQL = """
SELECT 'impression_rankings' AS table_name, dt AS day, count(*) AS rows FROM impression_rankings GROUP BY dt
UNION ALL SELECT 'click_events', dt, count(*) FROM click_events GROUP BY dt
UNION ALL SELECT 'cart_adds', dt, count(*) FROM cart_adds GROUP BY dt
UNION ALL SELECT 'order_items', order_date, count(*) FROM order_items GROUP BY order_date
"""

MORNING_RUNS_SQL = f"""
WITH actions AS (
  SELECT customer_id, item_id, click_time AS ts, 1 AS kind, dt AS landed FROM click_events
  UNION ALL SELECT customer_id, config_id, occurred_at, 2, dt FROM cart_adds
  UNION ALL SELECT customer_id, config_id, {ORDER_TIME_SQL}, 3, order_date FROM order_items
), days AS (
  SELECT * FROM impression_rankings
  WHERE CAST(dt AS DATE) > (SELECT max(CAST(dt AS DATE)) - 7 FROM impression_rankings)
), entries AS (
  SELECT a.customer_id, a.dt, x.item_id, x.kind,
         row_number() OVER (PARTITION BY a.customer_id, a.dt ORDER BY x.ts DESC, x.kind DESC, x.item_id DESC) AS rn
  FROM (SELECT DISTINCT customer_id, dt FROM days WHERE len(impressions) > 0) a
  JOIN actions x ON x.customer_id = a.customer_id AND x.item_id IS NOT NULL
   AND x.ts >= CAST(CAST(a.dt AS DATE) - 365 AS TIMESTAMP) AND x.ts < CAST(CAST(a.dt AS DATE) AS TIMESTAMP)
   AND coalesce(try_cast(x.landed AS DATE) < CAST(a.dt AS DATE), true)
), hist AS (
  SELECT customer_id, dt, list(item_id ORDER BY rn) AS items, list(kind ORDER BY rn) AS types
  FROM entries WHERE rn <= 1000 GROUP BY ALL
)
SELECT i.dt, i.customer_id, i.ranking_id, i.e.item_id AS impression_item,
       CASE WHEN i.e.is_order THEN 1 ELSE 0 END AS is_order,
       list_resize(coalesce(h.items, []::BIGINT[]), 1000, 0::BIGINT) AS action_items,
       list_resize(coalesce(h.types, []::INTEGER[]), 1000, 0::INTEGER) AS action_types
FROM (SELECT dt, ranking_id, customer_id, unnest(impressions) AS e FROM days) i
LEFT JOIN hist h ON h.customer_id = i.customer_id AND h.dt = i.dt
"""

ORDER_ATTRIBUTION_SQL = f"""
WITH lines AS (
  SELECT row_number() OVER () AS line, customer_id, config_id AS item_id, {ORDER_TIME_SQL} AS order_time FROM order_items
), shown AS (
  SELECT DISTINCT customer_id, item_id, dt, try_cast(dt AS DATE) AS day, ranking_id FROM ({SHOWN_ITEMS_SQL})
  WHERE regexp_full_match(dt, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
), credited AS (
  SELECT l.line, s.dt, s.day, s.ranking_id, rank() OVER (PARTITION BY l.line ORDER BY s.day DESC) AS r
  FROM lines l JOIN shown s ON s.customer_id = l.customer_id AND s.item_id = l.item_id AND s.day <= CAST(l.order_time AS DATE)
)
SELECT l.customer_id, l.item_id, l.order_time, any_value(c.dt) AS shown_dt,
       coalesce(list(c.ranking_id ORDER BY c.ranking_id) FILTER (c.ranking_id IS NOT NULL), []::VARCHAR[]) AS ranking_ids,
       (CAST(l.order_time AS DATE) - any_value(c.day))::INTEGER AS days_to_order
FROM lines l LEFT JOIN credited c ON c.line = l.line AND c.r = 1
WHERE l.customer_id IS NOT NULL AND l.item_id IS NOT NULL AND l.order_time IS NOT NULL
GROUP BY l.line, l.customer_id, l.item_id, l.order_time
"""

CAROUSEL_QUALITY_SQL = f"""
WITH actions AS ({ACTION_LOG_SQL}),
rankings AS (
  SELECT row_number() OVER () AS ranking, dt, impressions FROM impression_rankings
  WHERE len(list_filter(impressions, lambda e: coalesce(e.is_order, false))) > 0
), shown AS (
  SELECT ranking, dt, unnest(range(1, len(impressions) + 1)) AS place, unnest(impressions) AS e FROM rankings
), asked AS (SELECT DISTINCT dt, e.item_id AS item_id FROM shown),
popularity AS (
  SELECT q.dt, q.item_id, count(*) AS n FROM asked q JOIN actions a ON a.item_id = q.item_id
   AND a.timestamp >= CAST(CAST(q.dt AS DATE) - 365 AS TIMESTAMP) AND a.timestamp < CAST(CAST(q.dt AS DATE) AS TIMESTAMP)
  GROUP BY ALL
), placed AS (
  SELECT s.ranking, s.dt, s.place, coalesce(s.e.is_order, false) AS bought,
         row_number() OVER (PARTITION BY s.ranking ORDER BY coalesce(p.n, 0) DESC, s.place) AS popular_place,
         row_number() OVER (PARTITION BY s.ranking ORDER BY coalesce(s.e.is_order, false) DESC, s.place) AS best_place
  FROM shown s LEFT JOIN popularity p ON p.dt = s.dt AND p.item_id = s.e.item_id
), quality AS (
  SELECT ranking, dt, sum(1 / log2(place + 1)) / sum(1 / log2(best_place + 1)) AS shown_quality,
         sum(1 / log2(popular_place + 1)) / sum(1 / log2(best_place + 1)) AS popular_quality
  FROM placed WHERE bought GROUP BY ALL
)
SELECT dt, count(*) AS rankings, avg(shown_quality) AS shown_quality, avg(popular_quality) AS popular_quality
FROM quality GROUP BY dt
"""
