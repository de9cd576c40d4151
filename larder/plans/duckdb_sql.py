"""Independent DuckDB statements of what the warehouse tables and reports contain.

They run over the staged tables registered as views under their own names and serve
as test oracles: each is written from the rules directly, with window functions and
plain joins, not from the Spark code.
"""

from __future__ import annotations

# A payload is usable when it is well-formed JSON whose top level is an object. Tables
# are read through _checked, which blanks malformed payloads before any extraction.
_VALID = "({c} IS NOT NULL AND json_type({c}) = 'OBJECT')"


def _valid(col: str) -> str:
    return _VALID.format(c=col)


def _checked(table: str, col: str = "object_value") -> str:
    return f"(SELECT * REPLACE (CASE WHEN json_valid({col}) THEN {col} END AS {col}) FROM {table})"


_INT_TEXT = "CASE WHEN regexp_full_match(trim({v}), '[+-]?[0-9]+') THEN CAST(trim({v}) AS INTEGER) END"

USERS_CTE = f"""
users_v AS (
  SELECT id, object_id, update_ts, object_value->>'$.name' AS name, object_value->>'$.login' AS login
  FROM {_checked('ordersystem_users', 'object_value')} WHERE {_valid('object_value')}
),
dim_users AS (
  SELECT object_id AS user_id, name AS user_name, login AS user_login, update_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC, id DESC) AS rn FROM users_v
  ) WHERE rn = 1
)"""

RESTAURANTS_CTE = f"""
rest_v AS (
  SELECT id, object_id, update_ts, object_value->>'$._id' AS rid, object_value->>'$.name' AS name,
         TRY_CAST(object_value->>'$.update_ts' AS TIMESTAMP) AS vts,
         json_transform(object_value->'$.menu',
           '[{{"_id":"VARCHAR","name":"VARCHAR","price":"DECIMAL(14,2)","category":"VARCHAR"}}]') AS menu
  FROM {_checked('ordersystem_restaurants', 'object_value')} WHERE {_valid('object_value')}
),
dim_restaurants AS (
  SELECT object_id AS restaurant_id,
         arg_max(name, (update_ts, id)) AS restaurant_name,
         min(update_ts) AS active_from,
         TIMESTAMP '2099-12-31 00:00:00' AS active_to
  FROM rest_v GROUP BY object_id
),
menu_rows AS (
  SELECT id, update_ts, rid, name AS restaurant_name, vts,
         generate_subscripts(menu, 1) AS position, unnest(menu) AS item
  FROM rest_v WHERE menu IS NOT NULL AND len(menu) > 0
),
dim_products AS (
  SELECT rid AS restaurant_id, pid AS product_id, product_name, product_price, vts AS active_from,
         TIMESTAMP '2099-12-31 00:00:00' AS active_to FROM (
    SELECT rid, item._id AS pid, item.name AS product_name, item.price AS product_price, vts,
           row_number() OVER (PARTITION BY rid, item._id
                              ORDER BY vts DESC NULLS LAST, update_ts DESC, id DESC, position ASC) AS rn
    FROM menu_rows WHERE rid IS NOT NULL AND item._id IS NOT NULL
  ) WHERE rn = 1
)"""

ORDERS_V_CTE = f"""
orders_v AS (
  SELECT id, object_id, update_ts AS staged_ts, object_value->>'$._id' AS order_key,
         object_value->>'$.final_status' AS final_status,
         object_value->>'$.user.id' AS user_id, object_value->>'$.restaurant.id' AS restaurant_id,
         TRY_CAST(object_value->>'$.update_ts' AS TIMESTAMP) AS update_ts,
         TRY_CAST(object_value->>'$.date' AS TIMESTAMP) AS order_date,
         TRY_CAST(object_value->>'$.cost' AS DECIMAL(14,2)) AS cost
  FROM {_checked('ordersystem_orders', 'object_value')} WHERE {_valid('object_value')}
)"""

def orders_cte(where: str = "TRUE", suffix: str = "") -> str:
    """First final versions and the order dimension over candidates passing ``where``."""
    return f"""
first_final{suffix} AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_key
                                 ORDER BY update_ts ASC NULLS LAST, staged_ts ASC, id ASC) AS rn
    FROM orders_v WHERE final_status IN ('CLOSED', 'CANCELLED') AND order_key IS NOT NULL AND ({where})
  ) WHERE rn = 1
),
resolved{suffix} AS (
  SELECT f.*, f.user_id IN (SELECT user_id FROM dim_users) AS user_known,
         f.restaurant_id IN (SELECT restaurant_id FROM dim_restaurants) AS restaurant_known
  FROM first_final{suffix} f
),
dim_orders{suffix} AS (
  SELECT order_key, final_status AS order_status, user_id, restaurant_id, update_ts AS order_ts, cost
  FROM resolved{suffix} WHERE coalesce(user_known, false) AND coalesce(restaurant_known, false)
)"""


ORDERS_CTE = ORDERS_V_CTE + "," + orders_cte()

LINES_CTE = f"""
bonus_v AS (
  SELECT id AS event_id, event_ts, event_value->>'$.order_id' AS order_key, event_value->>'$.user_id' AS user_id,
         json_transform(event_value->'$.product_payments',
           '[{{"product_id":"VARCHAR","price":"DECIMAL(14,2)","quantity":"VARCHAR","product_cost":"DECIMAL(14,2)",
              "bonus_payment":"DECIMAL(14,2)","bonus_grant":"DECIMAL(14,2)"}}]') AS pp
  FROM {_checked('bonussystem_events', 'event_value')} WHERE event_type = 'bonus_transaction' AND {_valid('event_value')}
),
bonus_lines AS (
  SELECT event_id, event_ts, order_key, user_id, generate_subscripts(pp, 1) AS position, unnest(pp) AS l
  FROM bonus_v WHERE pp IS NOT NULL AND len(pp) > 0
),
lines AS (
  SELECT event_id, event_ts, order_key, user_id, position, l.product_id AS product_id, l.price AS price,
         {_INT_TEXT.format(v='l.quantity')} AS quantity, l.bonus_payment AS bonus_payment, l.bonus_grant AS bonus_grant
  FROM bonus_lines
)"""


def sales_cte(where: str = "TRUE", suffix: str = "", orders: str = "dim_orders") -> str:
    """The product sales fact over bonus lines passing ``where``."""
    return f"""
fact_sales{suffix} AS (
  SELECT order_key, product_id, restaurant_id, quantity AS "count", price,
         CAST(quantity * price AS DECIMAL(18,2)) AS total_sum, bonus_payment, bonus_grant, event_ts FROM (
    SELECT l.*, p.restaurant_id,
           row_number() OVER (PARTITION BY l.order_key, l.product_id ORDER BY l.event_ts, l.event_id, l.position) AS rn
    FROM lines l JOIN dim_products p ON p.product_id = l.product_id
    WHERE l.order_key IN (SELECT order_key FROM {orders}) AND ({where})
  ) WHERE rn = 1
)"""


SALES_CTE = LINES_CTE + "," + sales_cte()

COURIERS_CTE = f"""
dim_couriers AS (
  SELECT courier_id, arg_max(object_value->>'$.name', id) AS courier_name
  FROM {_checked('couriers', 'object_value')} WHERE {_valid('object_value')} AND courier_id IS NOT NULL GROUP BY courier_id
)"""

DELIV_V_CTE = f"""
deliv_v AS (
  SELECT order_ts AS env_ts, object_value, object_value->>'$.delivery_id' AS delivery_id,
         object_value->>'$.order_id' AS order_id, object_value->>'$.courier_id' AS courier_id,
         TRY_CAST(object_value->>'$.order_ts' AS TIMESTAMP) AS order_ts,
         {_INT_TEXT.format(v="(object_value->>'$.rate')")} AS rate,
         TRY_CAST(object_value->>'$.tip_sum' AS DECIMAL(14,2)) AS tip_sum
  FROM {_checked('deliveries', 'object_value')} WHERE {_valid('object_value')}
)"""


def deliveries_cte(where: str = "TRUE", suffix: str = "") -> str:
    """The delivery fact over valid delivery records passing ``where``."""
    return f"""
first_deliv{suffix} AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY delivery_id ORDER BY env_ts, object_value) AS rn
    FROM deliv_v WHERE delivery_id IS NOT NULL AND ({where})
  ) WHERE rn = 1
),
fact_deliveries{suffix} AS (
  SELECT delivery_id,
         CASE WHEN order_id IN (SELECT order_key FROM dim_orders) THEN order_id END AS order_key,
         CASE WHEN courier_id IN (SELECT courier_id FROM dim_couriers) THEN courier_id END AS courier_id,
         order_ts, rate, tip_sum, order_id AS raw_order_id, courier_id AS raw_courier_id
  FROM first_deliv{suffix}
)"""


DELIVERIES_CTE = DELIV_V_CTE + "," + deliveries_cte()

SETTLEMENT_CTE = """
settlement AS (
  SELECT s.restaurant_id, r.restaurant_name, CAST(o.order_ts AS DATE) AS settlement_date,
         count(DISTINCT s.order_key) AS orders_count,
         CAST(sum(s.total_sum) AS DECIMAL(18,2)) AS orders_total_sum,
         CAST(sum(s.bonus_payment) AS DECIMAL(18,2)) AS orders_bonus_payment_sum,
         CAST(sum(s.bonus_grant) AS DECIMAL(18,2)) AS orders_bonus_granted_sum,
         CAST(sum(s.total_sum) * 0.25 AS DECIMAL(20,4)) AS order_processing_fee,
         CAST(sum(s.total_sum) * 0.75 - sum(s.bonus_payment) AS DECIMAL(20,4)) AS restaurant_reward_sum
  FROM fact_sales s JOIN dim_orders o ON o.order_key = s.order_key AND o.order_status = 'CLOSED'
  LEFT JOIN dim_restaurants r ON r.restaurant_id = s.restaurant_id
  GROUP BY s.restaurant_id, r.restaurant_name, CAST(o.order_ts AS DATE)
)"""

LEDGER_CTE = """
order_total AS (
  SELECT order_key, sum(total_sum) AS total FROM fact_sales GROUP BY order_key
),
paid AS (
  SELECT d.courier_id, year(o.order_ts) AS y, month(o.order_ts) AS m, d.rate, d.tip_sum, t.total
  FROM fact_deliveries d JOIN dim_orders o ON o.order_key = d.order_key AND o.order_status = 'CLOSED'
  LEFT JOIN order_total t ON t.order_key = d.order_key
  WHERE d.courier_id IS NOT NULL
),
ledger_base AS (
  SELECT courier_id, CAST(y AS INTEGER) AS settlement_year, CAST(m AS INTEGER) AS settlement_month,
         count(*) AS orders_count, sum(rate) AS rs, count(rate) AS rc, avg(rate) AS rate_avg,
         CAST(sum(tip_sum) AS DECIMAL(18,2)) AS courier_tips_sum, CAST(sum(total) AS DECIMAL(18,2)) AS orders_total_sum
  FROM paid GROUP BY courier_id, y, m
),
ledger AS (
  SELECT b.courier_id, c.courier_name, settlement_year, settlement_month, orders_count, orders_total_sum, rate_avg,
         CAST(orders_total_sum * 0.25 AS DECIMAL(20,4)) AS order_processing_fee,
         CAST(CASE WHEN rc > 0 AND rs < 4 * rc THEN greatest(coalesce(orders_total_sum * 0.05, 100), 100)
                   WHEN rc > 0 AND rs * 2 < 9 * rc THEN greatest(coalesce(orders_total_sum * 0.07, 150), 150)
                   WHEN rc > 0 AND rs * 10 < 49 * rc THEN greatest(coalesce(orders_total_sum * 0.08, 175), 175)
                   ELSE greatest(coalesce(orders_total_sum * 0.10, 200), 200) END AS DECIMAL(20,4)) AS courier_order_sum,
         courier_tips_sum,
         CASE WHEN rc > 0 AND rs < 4 * rc THEN 1 WHEN rc > 0 AND rs * 2 < 9 * rc THEN 2
              WHEN rc > 0 AND rs * 10 < 49 * rc THEN 3 ELSE 4 END AS tier
  FROM ledger_base b LEFT JOIN dim_couriers c ON c.courier_id = b.courier_id
)"""

_ALL = ",".join([USERS_CTE, RESTAURANTS_CTE, ORDERS_CTE, SALES_CTE, COURIERS_CTE, DELIVERIES_CTE, SETTLEMENT_CTE, LEDGER_CTE])

USER_DIMENSION = f"WITH {USERS_CTE} SELECT user_id, user_name, user_login FROM dim_users"
RESTAURANT_DIMENSION = f"WITH {RESTAURANTS_CTE} SELECT * FROM dim_restaurants"
PRODUCT_DIMENSION = f"WITH {RESTAURANTS_CTE} SELECT * FROM dim_products"
COURIER_DIMENSION = f"WITH {COURIERS_CTE} SELECT * FROM dim_couriers"
TIME_DIMENSION = f"""WITH {ORDERS_V_CTE}
SELECT DISTINCT update_ts AS ts, CAST(year(update_ts) AS INTEGER) AS year, CAST(month(update_ts) AS INTEGER) AS month,
       CAST(update_ts AS DATE) AS date
FROM orders_v WHERE final_status IN ('CLOSED', 'CANCELLED') AND update_ts IS NOT NULL"""
ORDER_DIMENSION = f"WITH {USERS_CTE},{RESTAURANTS_CTE},{ORDERS_CTE} SELECT order_key, order_status, user_id, restaurant_id, order_ts FROM dim_orders"
UNMATCHED_ORDERS = f"""WITH {USERS_CTE},{RESTAURANTS_CTE},{ORDERS_CTE}
SELECT order_key, user_id, restaurant_id,
       CASE WHEN NOT coalesce(user_known, false) AND NOT coalesce(restaurant_known, false) THEN 'both'
            WHEN NOT coalesce(user_known, false) THEN 'user' ELSE 'restaurant' END AS reason
FROM resolved WHERE NOT (coalesce(user_known, false) AND coalesce(restaurant_known, false))"""
PRODUCT_SALES_FACT = f"""WITH {USERS_CTE},{RESTAURANTS_CTE},{ORDERS_CTE},{SALES_CTE}
SELECT order_key, product_id, restaurant_id, "count", price, total_sum, bonus_payment, bonus_grant FROM fact_sales"""
DELIVERY_FACT = f"""WITH {USERS_CTE},{RESTAURANTS_CTE},{ORDERS_CTE},{COURIERS_CTE},{DELIVERIES_CTE}
SELECT delivery_id, order_key, courier_id, order_ts, rate, tip_sum FROM fact_deliveries"""
RESTAURANT_SETTLEMENT = f"WITH {_ALL} SELECT * FROM settlement"
COURIER_LEDGER = f"""WITH {_ALL}
SELECT courier_id, courier_name, settlement_year, settlement_month, orders_count, orders_total_sum, rate_avg,
       order_processing_fee, courier_order_sum, courier_tips_sum,
       CAST(courier_order_sum + courier_tips_sum * 0.95 AS DECIMAL(20,4)) AS courier_reward_sum
FROM ledger"""
COURIER_LEDGER_MARCH_2024 = f"SELECT * FROM ({COURIER_LEDGER}) WHERE settlement_year = 2024 AND settlement_month = 3"
COURIER_TIERS_PER_MONTH = f"""WITH {_ALL}
SELECT settlement_year, settlement_month, tier, count(*) AS couriers,
       count(*) FILTER (WHERE courier_order_sum = CASE tier WHEN 1 THEN 100 WHEN 2 THEN 150 WHEN 3 THEN 175 ELSE 200 END)
         AS floor_paid
FROM ledger GROUP BY settlement_year, settlement_month, tier"""
SETTLEMENT_PER_MONTH = f"""WITH {_ALL}
SELECT restaurant_id, max(restaurant_name) AS restaurant_name, CAST(year(settlement_date) AS INTEGER) AS year,
       CAST(month(settlement_date) AS INTEGER) AS month, sum(orders_count) AS orders_count,
       CAST(sum(orders_total_sum) AS DECIMAL(18,2)) AS orders_total_sum,
       CAST(sum(orders_bonus_payment_sum) AS DECIMAL(18,2)) AS orders_bonus_payment_sum,
       CAST(sum(orders_bonus_granted_sum) AS DECIMAL(18,2)) AS orders_bonus_granted_sum,
       CAST(sum(order_processing_fee) AS DECIMAL(20,4)) AS order_processing_fee,
       CAST(sum(restaurant_reward_sum) AS DECIMAL(20,4)) AS restaurant_reward_sum
FROM settlement GROUP BY restaurant_id, year(settlement_date), month(settlement_date)"""
PLATFORM_TOTALS_PER_DAY = f"""WITH {_ALL}
SELECT settlement_date, count(*) AS restaurants, sum(orders_count) AS orders_count,
       CAST(sum(orders_total_sum) AS DECIMAL(18,2)) AS orders_total_sum,
       CAST(sum(orders_bonus_payment_sum) AS DECIMAL(18,2)) AS orders_bonus_payment_sum,
       CAST(sum(orders_bonus_granted_sum) AS DECIMAL(18,2)) AS orders_bonus_granted_sum,
       CAST(sum(order_processing_fee) AS DECIMAL(20,4)) AS order_processing_fee,
       CAST(sum(restaurant_reward_sum) AS DECIMAL(20,4)) AS restaurant_reward_sum
FROM settlement GROUP BY settlement_date"""
UNMATCHED_DELIVERY_FACTS = f"""WITH {USERS_CTE},{RESTAURANTS_CTE},{ORDERS_CTE},{COURIERS_CTE},{DELIVERIES_CTE}
SELECT delivery_id, raw_order_id AS order_id, raw_courier_id AS courier_id,
       CASE WHEN order_key IS NULL AND courier_id IS NULL THEN 'both' WHEN order_key IS NULL THEN 'order'
            ELSE 'courier' END AS missing
FROM fact_deliveries WHERE order_key IS NULL OR courier_id IS NULL"""
CANCELLATIONS_PER_RESTAURANT_MONTH = f"""WITH {USERS_CTE},{RESTAURANTS_CTE},{ORDERS_CTE}
SELECT restaurant_id, CAST(year(order_ts) AS INTEGER) AS year, CAST(month(order_ts) AS INTEGER) AS month,
       count(*) FILTER (WHERE order_status = 'CLOSED') AS closed,
       count(*) FILTER (WHERE order_status = 'CANCELLED') AS cancelled,
       count(*) FILTER (WHERE order_status = 'CANCELLED') / count(*) AS cancel_rate
FROM dim_orders GROUP BY restaurant_id, year(order_ts), month(order_ts)"""
EVENT_TYPES_PER_DAY = """
SELECT CAST(event_ts AS DATE) AS day, event_type, count(*) AS events,
       count(DISTINCT (event_ts, event_value)) AS distinct_events
FROM bonussystem_events GROUP BY CAST(event_ts AS DATE), event_type"""
COURIER_WORK_PER_DAY = f"""WITH {USERS_CTE},{RESTAURANTS_CTE},{ORDERS_CTE},{COURIERS_CTE},{DELIVERIES_CTE}
SELECT d.courier_id, c.courier_name, CAST(d.order_ts AS DATE) AS day, count(*) AS deliveries,
       CAST(sum(d.tip_sum) AS DECIMAL(18,2)) AS tips
FROM fact_deliveries d LEFT JOIN dim_couriers c ON c.courier_id = d.courier_id
WHERE d.courier_id IS NOT NULL GROUP BY d.courier_id, c.courier_name, CAST(d.order_ts AS DATE)"""

FEED_CTE = f"""
feed AS (
  SELECT order_ts, object_value, object_value->>'$.delivery_id' AS delivery_id,
         object_value->>'$.order_id' AS order_id, object_value->>'$.courier_id' AS courier_id,
         {_INT_TEXT.format(v="(object_value->>'$.rate')")} AS rate,
         TRY_CAST(object_value->>'$.tip_sum' AS DECIMAL(14,2)) AS tip_sum
  FROM (SELECT DISTINCT order_ts, object_value FROM {_checked('deliveries')}) WHERE {_valid('object_value')}
)"""
FEED_FIRST_APRIL_WEEK = f"""WITH {FEED_CTE}
SELECT delivery_id, order_id, courier_id, order_ts, rate, tip_sum FROM feed
WHERE order_ts >= TIMESTAMP '2024-04-01 00:00:00' AND order_ts < TIMESTAMP '2024-04-08 00:00:00'"""
FEED_PAGE_101_TO_150 = f"""WITH {FEED_CTE}
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY order_ts, delivery_id, object_value) AS position, delivery_id, order_ts FROM feed
) WHERE position BETWEEN 101 AND 150"""
FEED_DAY_2024_02_18 = f"""WITH {FEED_CTE}
SELECT order_ts, delivery_id, object_value FROM feed
WHERE order_ts >= TIMESTAMP '2024-02-18 00:00:00' AND order_ts < TIMESTAMP '2024-02-19 00:00:00'"""
FEED_PAGE_AFTER_STORED_CURSOR = f"""WITH {FEED_CTE},
cursor AS (
  SELECT coalesce(max(CAST(settings->>'$.next_load_ts' AS TIMESTAMP)), TIMESTAMP '2022-01-01 00:00:00') AS c
  FROM wf_settings WHERE entity_name = 'deliveries'
)
SELECT order_ts, delivery_id, object_value FROM feed, cursor WHERE order_ts >= c
ORDER BY order_ts, delivery_id, object_value LIMIT 50"""
COURIERS_AFTER_STORED_OFFSET = f"""
WITH latest AS (
  SELECT courier_id, arg_max(object_value, id) AS object_value FROM {_checked('couriers')} GROUP BY courier_id
),
feed AS (
  SELECT courier_id, object_value->>'$.name' AS courier_name, row_number() OVER (ORDER BY courier_id) AS position
  FROM latest WHERE {_valid('object_value')}
),
stored AS (
  SELECT coalesce(max(CAST(settings->>'$.offset' AS BIGINT)), 0) AS o FROM wf_settings WHERE entity_name = 'couriers'
)
SELECT courier_id, courier_name FROM feed, stored WHERE position > o"""

ALL_STAGED_DELIVERY_RECORDS = f"WITH {FEED_CTE} SELECT order_ts, delivery_id, object_value FROM feed"
LATEST_ORDER_STATE = f"""WITH {ORDERS_V_CTE}
SELECT order_key, final_status, user_id, restaurant_id, update_ts, cost FROM (
  SELECT *, row_number() OVER (PARTITION BY order_key ORDER BY update_ts DESC NULLS LAST, staged_ts DESC, id DESC) AS rn
  FROM orders_v WHERE order_key IS NOT NULL
) WHERE rn = 1"""

PRICE_HISTORY = f"""WITH {RESTAURANTS_CTE},
versions AS (
  SELECT rid, vts, arg_max(menu, (update_ts, id)) AS menu FROM rest_v
  WHERE rid IS NOT NULL AND vts IS NOT NULL GROUP BY rid, vts
),
seq AS (
  SELECT rid, vts, menu, lag(vts) OVER (PARTITION BY rid ORDER BY vts) AS prev_ts FROM versions
),
listed AS (
  SELECT rid, vts, prev_ts, item._id AS pid, item.name AS nm, item.price AS pr, position FROM (
    SELECT rid, vts, prev_ts, generate_subscripts(menu, 1) AS position, unnest(menu) AS item
    FROM seq WHERE menu IS NOT NULL AND len(menu) > 0
  )
),
items AS (
  SELECT rid, vts, prev_ts, pid, arg_min(nm, position) AS nm, arg_min(pr, position) AS pr
  FROM listed WHERE pid IS NOT NULL GROUP BY rid, vts, prev_ts, pid
),
states AS (
  -- every (version, product) pair of products the restaurant ever listed: listed or not
  SELECT s.rid, s.vts, p.pid, i.nm, i.pr, i.pid IS NOT NULL AS is_listed
  FROM seq s JOIN (SELECT DISTINCT rid, pid FROM items) p ON p.rid = s.rid
  LEFT JOIN items i ON i.rid = s.rid AND i.vts = s.vts AND i.pid = p.pid
),
marked AS (
  SELECT *, lag(is_listed) OVER w AS prev_listed, lag(nm) OVER w AS prev_nm, lag(pr) OVER w AS prev_pr
  FROM states WINDOW w AS (PARTITION BY rid, pid ORDER BY vts)
),
bounds AS (
  SELECT rid, pid, vts, nm, pr, is_listed AND (NOT coalesce(prev_listed, false)
         OR nm IS DISTINCT FROM prev_nm OR pr IS DISTINCT FROM prev_pr) AS is_start,
         NOT is_listed AND coalesce(prev_listed, false) AS is_drop
  FROM marked
),
events AS (SELECT * FROM bounds WHERE is_start OR is_drop)
SELECT rid AS restaurant_id, pid AS product_id, vts AS valid_from,
       coalesce(lead(vts) OVER (PARTITION BY rid, pid ORDER BY vts), TIMESTAMP '2099-12-31 00:00:00') AS valid_to,
       nm AS product_name, pr AS price,
       lead(vts) OVER (PARTITION BY rid, pid ORDER BY vts) IS NULL AS is_current
FROM events QUALIFY is_start"""


_BASE = ",".join([USERS_CTE, RESTAURANTS_CTE, ORDERS_CTE, SALES_CTE, COURIERS_CTE, DELIVERIES_CTE])


def _cursor(entity: str) -> str:
    return f"(SELECT max(update_ts) FROM wf_settings WHERE entity_name = '{entity}')"


TOP_THREE_PRODUCTS = f"""WITH {_BASE},
per_product AS (
  SELECT s.restaurant_id, CAST(year(o.order_ts) AS INTEGER) AS year, CAST(month(o.order_ts) AS INTEGER) AS month,
         s.product_id, CAST(sum(s.total_sum) AS DECIMAL(18,2)) AS revenue, sum(s."count") AS quantity
  FROM fact_sales s JOIN dim_orders o ON o.order_key = s.order_key AND o.order_status = 'CLOSED'
  GROUP BY ALL
)
SELECT p.restaurant_id, year, month, CAST(rank AS INTEGER) AS rank, p.product_id, d.product_name, revenue, quantity FROM (
  SELECT *, row_number() OVER (PARTITION BY restaurant_id, year, month ORDER BY revenue DESC, product_id) AS rank
  FROM per_product
) p LEFT JOIN dim_products d ON d.restaurant_id = p.restaurant_id AND d.product_id = p.product_id
WHERE rank <= 3"""

CUSTOMER_SUMMARY = f"""WITH {_BASE},
per_order AS (
  SELECT order_key, sum(total_sum) AS t, sum(bonus_payment) AS b, sum(bonus_grant) AS g FROM fact_sales GROUP BY order_key
)
SELECT o.user_id, u.user_name, count(*) AS closed_orders, CAST(sum(p.t) AS DECIMAL(18,2)) AS total_spent,
       CAST(sum(p.b) AS DECIMAL(18,2)) AS bonus_paid, CAST(sum(p.g) AS DECIMAL(18,2)) AS bonus_granted,
       min(o.order_ts) AS first_order_ts, max(o.order_ts) AS last_order_ts
FROM dim_orders o LEFT JOIN per_order p ON p.order_key = o.order_key LEFT JOIN dim_users u ON u.user_id = o.user_id
WHERE o.order_status = 'CLOSED' GROUP BY o.user_id, u.user_name"""

LOYALTY_BALANCES = f"""
WITH ev AS (
  SELECT DISTINCT event_ts, event_value FROM {_checked('bonussystem_events', 'event_value')}
  WHERE event_type = 'bonus_transaction' AND {_valid('event_value')}
),
parsed AS (
  SELECT row_number() OVER () AS k, event_value->>'$.user_id' AS user_id,
         json_transform(event_value->'$.product_payments', '[{{"bonus_payment":"DECIMAL(14,2)","bonus_grant":"DECIMAL(14,2)"}}]') AS pp
  FROM ev
),
per_event AS (
  SELECT k, user_id, coalesce(sum(l.bonus_grant), 0) AS g, coalesce(sum(l.bonus_payment), 0) AS p
  FROM (SELECT k, user_id, unnest(coalesce(pp, [])) AS l FROM parsed) GROUP BY k, user_id
  UNION ALL
  SELECT k, user_id, 0, 0 FROM parsed WHERE pp IS NULL OR len(pp) = 0
)
SELECT user_id, count(*) AS transactions, CAST(sum(g) AS DECIMAL(18,2)) AS granted, CAST(sum(p) AS DECIMAL(18,2)) AS spent,
       CAST(sum(g) - sum(p) AS DECIMAL(18,2)) AS balance
FROM per_event WHERE user_id IS NOT NULL GROUP BY user_id"""

# Each grant line takes the part of the user's spending that older grants leave, line by line.
UNSPENT_BONUSES_BY_MONTH = f"""
WITH ev AS (
  SELECT DISTINCT event_ts, event_value FROM {_checked('bonussystem_events', 'event_value')}
  WHERE event_type = 'bonus_transaction' AND {_valid('event_value')}
),
lines AS (
  SELECT event_ts, event_value->>'$.user_id' AS user_id,
         unnest(json_transform(event_value->'$.product_payments', '[{{"bonus_payment":"DECIMAL(14,2)","bonus_grant":"DECIMAL(14,2)"}}]')) AS l
  FROM ev
),
moves AS (
  SELECT user_id, event_ts, unnest([l.bonus_grant, -l.bonus_payment]) AS amount FROM lines WHERE user_id IS NOT NULL
),
spending AS (SELECT user_id, coalesce(-sum(amount) FILTER (WHERE amount < 0), 0) AS spent FROM moves GROUP BY user_id),
grants AS (
  SELECT user_id, event_ts, amount,
         coalesce(sum(amount) OVER (PARTITION BY user_id ORDER BY event_ts, amount ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS older
  FROM moves WHERE amount > 0
)
SELECT user_id, CAST(date_trunc('month', event_ts) AS DATE) AS grant_month, CAST(sum(amount) AS DECIMAL(18,2)) AS granted,
       CAST(sum(amount - least(amount, greatest(spent - older, 0))) AS DECIMAL(18,2)) AS unspent
FROM grants JOIN spending USING (user_id) GROUP BY ALL"""

DELIVERY_RATINGS_PER_RESTAURANT_MONTH = f"""WITH {_BASE}
SELECT o.restaurant_id, CAST(year(o.order_ts) AS INTEGER) AS year, CAST(month(o.order_ts) AS INTEGER) AS month,
       count(*) AS deliveries, count(d.rate) AS rated, avg(d.rate) AS rate_avg, count(*) FILTER (WHERE d.rate <= 2) AS low_rated
FROM fact_deliveries d JOIN dim_orders o ON o.order_key = d.order_key AND o.order_status = 'CLOSED'
GROUP BY ALL"""

CURRENT_MENUS = f"""WITH {RESTAURANTS_CTE},
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY rid ORDER BY vts DESC NULLS LAST, update_ts DESC, id DESC) AS rn
    FROM rest_v WHERE rid IS NOT NULL
  ) WHERE rn = 1
),
items AS (
  SELECT rid, name, generate_subscripts(menu, 1) AS position, unnest(menu) AS item FROM latest
  WHERE menu IS NOT NULL AND len(menu) > 0
)
SELECT rid AS restaurant_id, name AS restaurant_name, item._id AS product_id,
       arg_min(item.name, position) AS product_name, arg_min(item.price, position) AS price
FROM items WHERE item._id IS NOT NULL GROUP BY rid, name, item._id"""

ORDER_COST_VS_SALES = f"""WITH {_BASE},
per_order AS (SELECT order_key, sum(total_sum) AS t, count(*) AS n FROM fact_sales GROUP BY order_key)
SELECT o.order_key, o.cost AS order_cost, CAST(p.t AS DECIMAL(18,2)) AS sales_total, coalesce(p.n, 0) AS sales_lines,
       CAST(o.cost - p.t AS DECIMAL(18,2)) AS difference
FROM dim_orders o LEFT JOIN per_order p ON p.order_key = o.order_key WHERE o.order_status = 'CLOSED'"""

CLOSED_WITHOUT_SALES = f"""WITH {_BASE}
SELECT order_key, restaurant_id, order_ts,
       order_key IN (SELECT order_key FROM fact_deliveries WHERE order_key IS NOT NULL) AS delivered
FROM dim_orders WHERE order_status = 'CLOSED' AND order_key NOT IN (SELECT order_key FROM fact_sales)"""

LATE_SALES = f"""WITH {_BASE}
SELECT s.order_key, o.order_ts, min(s.event_ts) AS first_event_ts, count(*) AS late_lines,
       CAST(sum(s.total_sum) AS DECIMAL(18,2)) AS late_total
FROM fact_sales s JOIN dim_orders o ON o.order_key = s.order_key AND o.order_status = 'CLOSED'
WHERE o.order_ts <= {_cursor('dm_settlement_report')} AND s.event_ts > {_cursor('dm_settlement_report')}
GROUP BY s.order_key, o.order_ts"""

CURSOR_LAG = f"""WITH {_BASE},
times AS (
  SELECT 'dm_users' AS e, update_ts AS t FROM users_v
  UNION ALL SELECT 'dm_restaurants', update_ts FROM rest_v
  UNION ALL SELECT 'dm_products', vts FROM rest_v
  UNION ALL SELECT 'dm_orders', update_ts FROM orders_v WHERE final_status IN ('CLOSED', 'CANCELLED')
  UNION ALL SELECT 'fct_product_sales', event_ts FROM bonus_v
  UNION ALL SELECT 'fct_deliveries', order_ts FROM deliv_v
  UNION ALL SELECT 'dm_settlement_report', order_ts FROM dim_orders WHERE order_status = 'CLOSED'
)
SELECT w.entity_name, w.update_ts AS cursor_ts, max(t.t) AS max_source_ts, count(t.t) FILTER (WHERE t.t > w.update_ts) AS pending_rows
FROM wf_settings w LEFT JOIN times t ON t.e = w.entity_name
WHERE w.update_ts IS NOT NULL GROUP BY w.entity_name, w.update_ts"""

MART_TOTALS_PER_MONTH = f"""WITH {_ALL},
s AS (SELECT CAST(year(settlement_date) AS INTEGER) AS year, CAST(month(settlement_date) AS INTEGER) AS month,
             sum(orders_count) AS so, sum(orders_total_sum) AS st FROM settlement GROUP BY ALL),
l AS (SELECT settlement_year AS year, settlement_month AS month, sum(orders_count) AS lo, sum(orders_total_sum) AS lt
      FROM ledger_base GROUP BY ALL)
SELECT coalesce(s.year, l.year) AS year, coalesce(s.month, l.month) AS month, coalesce(so, 0) AS settlement_orders,
       CAST(coalesce(st, 0) AS DECIMAL(18,2)) AS settlement_total, coalesce(lo, 0) AS ledger_orders,
       CAST(coalesce(lt, 0) AS DECIMAL(18,2)) AS ledger_total, CAST(coalesce(lt, 0) - coalesce(st, 0) AS DECIMAL(18,2)) AS difference
FROM s FULL JOIN l ON s.year = l.year AND s.month = l.month"""

COURIER_RENAMES = f"""
WITH c AS (
  SELECT courier_id, id, object_value->>'$.name' AS name,
         lag(object_value->>'$.name') OVER (PARTITION BY courier_id ORDER BY id) AS old_name,
         lag(id) OVER (PARTITION BY courier_id ORDER BY id) AS prev_id
  FROM {_checked('couriers')} WHERE {_valid('object_value')} AND courier_id IS NOT NULL
)
SELECT courier_id, id AS load_id, old_name, name AS new_name FROM c
WHERE prev_id IS NOT NULL AND name IS DISTINCT FROM old_name"""

ORDERS_PER_DAY_AND_STATUS = f"""WITH {ORDERS_V_CTE}
SELECT CAST(order_date AS DATE) AS day, final_status AS status, count(*) AS orders FROM (
  SELECT *, row_number() OVER (PARTITION BY order_key ORDER BY update_ts DESC NULLS LAST, staged_ts DESC, id DESC) AS rn
  FROM orders_v WHERE order_key IS NOT NULL
) WHERE rn = 1 GROUP BY ALL"""

UNLINKED_SALE_LINES = f"""WITH {USERS_CTE},{RESTAURANTS_CTE},{ORDERS_CTE},{LINES_CTE}
SELECT event_id, CAST(position AS INTEGER) AS position, order_key, product_id,
       CASE WHEN NOT ok_o AND NOT ok_p THEN 'both' WHEN NOT ok_o THEN 'order' ELSE 'product' END AS reason FROM (
  SELECT *, coalesce(order_key IN (SELECT order_key FROM dim_orders), false) AS ok_o,
            coalesce(product_id IN (SELECT product_id FROM dim_products), false) AS ok_p
  FROM lines
) WHERE NOT (ok_o AND ok_p)"""

SHREDDED_ORDERS = f"""
SELECT id, object_value->>'$._id' AS order_key, object_value->>'$.final_status' AS final_status,
       object_value->>'$.user.id' AS user_id, object_value->>'$.restaurant.id' AS restaurant_id,
       TRY_CAST(object_value->>'$.date' AS TIMESTAMP) AS order_date, TRY_CAST(object_value->>'$.update_ts' AS TIMESTAMP) AS update_ts,
       update_ts AS staged_ts, TRY_CAST(object_value->>'$.cost' AS DECIMAL(14,2)) AS cost,
       TRY_CAST(object_value->>'$.payment' AS DECIMAL(14,2)) AS payment,
       TRY_CAST(object_value->>'$.bonus_payment' AS DECIMAL(14,2)) AS bonus_payment,
       TRY_CAST(object_value->>'$.bonus_grant' AS DECIMAL(14,2)) AS bonus_grant,
       CAST(coalesce(json_array_length(object_value, '$.order_items'), 0) AS INTEGER) AS item_count
FROM {_checked('ordersystem_orders')}"""

SHREDDED_BONUS_LINES = f"""WITH {LINES_CTE}
SELECT l.event_id, CAST(l.position AS INTEGER) AS position, l.event_ts, l.order_key, l.product_id, l.price, l.quantity,
       b.l.product_cost AS product_cost, l.bonus_payment, l.bonus_grant
FROM lines l JOIN bonus_lines b ON b.event_id = l.event_id AND b.position = l.position"""

SHREDDED_MENUS = f"""WITH {RESTAURANTS_CTE}
SELECT id, CAST(position AS INTEGER) AS position, rid AS restaurant_id, vts AS version_ts, item._id AS product_id,
       item.name AS product_name, item.price AS price, item.category AS category
FROM menu_rows"""

USERS_AFTER_CURSOR = f"""WITH users_v AS (
  SELECT id, object_id, update_ts, object_value->>'$.name' AS name, object_value->>'$.login' AS login
  FROM {_checked('ordersystem_users')} WHERE {_valid('object_value')}
    AND ({_cursor('dm_users')} IS NULL OR update_ts > {_cursor('dm_users')})
)
SELECT object_id AS user_id, name AS user_name, login AS user_login, update_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC, id DESC) AS rn FROM users_v
) WHERE rn = 1"""

RESTAURANTS_AFTER_CURSOR = f"""WITH {RESTAURANTS_CTE},
delta AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC, id DESC) AS rn FROM rest_v
    WHERE {_cursor('dm_restaurants')} IS NULL OR update_ts > {_cursor('dm_restaurants')}
  ) WHERE rn = 1
)
SELECT object_id AS restaurant_id, name AS restaurant_name, update_ts,
       CASE WHEN object_id IN (SELECT object_id FROM rest_v WHERE update_ts <= {_cursor('dm_restaurants')})
            THEN 'update' ELSE 'insert' END AS action
FROM delta"""

MENU_ITEMS_AFTER_CURSOR = f"""WITH {RESTAURANTS_CTE},
delta AS (
  SELECT rid, item._id AS pid, item.name AS product_name, item.price AS product_price, vts FROM (
    SELECT *, row_number() OVER (PARTITION BY rid, item._id ORDER BY vts DESC, update_ts DESC, id DESC, position) AS rn
    FROM menu_rows WHERE rid IS NOT NULL AND item._id IS NOT NULL AND vts > {_cursor('dm_products')}
  ) WHERE rn = 1
),
stored AS (
  SELECT DISTINCT rid, item._id AS pid FROM menu_rows WHERE vts <= {_cursor('dm_products')}
)
SELECT d.rid AS restaurant_id, d.pid AS product_id, product_name, product_price, vts AS active_from,
       CASE WHEN s.pid IS NULL THEN 'insert' ELSE 'update' END AS action
FROM delta d LEFT JOIN stored s ON s.rid = d.rid AND s.pid = d.pid"""

ORDERS_AFTER_CURSOR = f"""WITH {USERS_CTE},{RESTAURANTS_CTE},{ORDERS_V_CTE},
{orders_cte(f"{_cursor('dm_orders')} IS NOT NULL AND update_ts <= {_cursor('dm_orders')}", "_stored")},
{orders_cte(f"{_cursor('dm_orders')} IS NULL OR update_ts > {_cursor('dm_orders')}", "_delta")}
SELECT order_key, order_status, user_id, restaurant_id, order_ts FROM dim_orders_delta
WHERE order_key NOT IN (SELECT order_key FROM dim_orders_stored)"""

DELIVERIES_AFTER_CURSOR = f"""WITH {USERS_CTE},{RESTAURANTS_CTE},{ORDERS_CTE},{COURIERS_CTE},{DELIV_V_CTE},
{deliveries_cte(f"{_cursor('fct_deliveries')} IS NULL OR order_ts > {_cursor('fct_deliveries')}", "_delta")}
SELECT delivery_id, order_key, courier_id, order_ts, rate, tip_sum FROM fact_deliveries_delta
WHERE delivery_id NOT IN (
  SELECT delivery_id FROM deliv_v WHERE delivery_id IS NOT NULL AND order_ts <= {_cursor('fct_deliveries')})"""

SALES_AFTER_CURSOR = f"""WITH {USERS_CTE},{RESTAURANTS_CTE},{ORDERS_CTE},{LINES_CTE},
{sales_cte(f"{_cursor('fct_product_sales')} IS NOT NULL AND l.event_ts <= {_cursor('fct_product_sales')}", "_stored")},
{sales_cte(f"{_cursor('fct_product_sales')} IS NULL OR l.event_ts > {_cursor('fct_product_sales')}", "_delta")}
SELECT order_key, product_id, restaurant_id, "count", price, total_sum, bonus_payment, bonus_grant FROM fact_sales_delta d
WHERE NOT EXISTS (SELECT 1 FROM fact_sales_stored s WHERE s.order_key = d.order_key AND s.product_id = d.product_id)"""

SETTLEMENT_AFTER_CURSOR = f"""WITH {_ALL}
SELECT s.restaurant_id, r.restaurant_name, CAST(o.order_ts AS DATE) AS settlement_date,
       count(DISTINCT s.order_key) AS orders_count,
       CAST(sum(s.total_sum) AS DECIMAL(18,2)) AS orders_total_sum,
       CAST(sum(s.bonus_payment) AS DECIMAL(18,2)) AS orders_bonus_payment_sum,
       CAST(sum(s.bonus_grant) AS DECIMAL(18,2)) AS orders_bonus_granted_sum,
       CAST(sum(s.total_sum) * 0.25 AS DECIMAL(20,4)) AS order_processing_fee,
       CAST(sum(s.total_sum) * 0.75 - sum(s.bonus_payment) AS DECIMAL(20,4)) AS restaurant_reward_sum
FROM fact_sales s JOIN dim_orders o ON o.order_key = s.order_key AND o.order_status = 'CLOSED'
LEFT JOIN dim_restaurants r ON r.restaurant_id = s.restaurant_id
WHERE {_cursor('dm_settlement_report')} IS NULL OR o.order_ts > {_cursor('dm_settlement_report')}
GROUP BY ALL"""

STAGED_COPIES = f"""
WITH t AS (
  SELECT 'ordersystem_users' AS tbl, object_value AS payload, object_id AS k FROM ordersystem_users
  UNION ALL SELECT 'ordersystem_restaurants', object_value, object_id FROM ordersystem_restaurants
  UNION ALL SELECT 'ordersystem_orders', object_value, object_id FROM ordersystem_orders
  UNION ALL SELECT 'couriers', object_value, courier_id FROM couriers
  UNION ALL SELECT 'deliveries', object_value,
    CASE WHEN json_valid(object_value) AND json_type(CASE WHEN json_valid(object_value) THEN object_value END) = 'OBJECT'
         THEN (CASE WHEN json_valid(object_value) THEN object_value END)->>'$.delivery_id' END FROM deliveries
  UNION ALL SELECT 'bonussystem_events', event_value,
    CASE WHEN event_type = 'bonus_transaction' AND json_valid(event_value)
         THEN (CASE WHEN json_valid(event_value) THEN event_value END)->>'$.order_id' END FROM bonussystem_events
),
v AS (SELECT tbl, count(*) AS versioned_keys FROM (
        SELECT tbl, k FROM t WHERE k IS NOT NULL GROUP BY tbl, k HAVING count(DISTINCT payload) > 1) GROUP BY tbl)
SELECT t.tbl AS table_name, count(*) AS total_rows, count(DISTINCT payload) AS distinct_payloads,
       count(*) - count(DISTINCT payload) AS extra_copies, coalesce(max(v.versioned_keys), 0) AS versioned_keys
FROM t LEFT JOIN v ON v.tbl = t.tbl GROUP BY t.tbl"""



def _num_ok(x: str) -> str:
    """A JSON value (text) that is absent, null, a number, or integer text."""
    t = f"json_type({x})"
    return (
        f"({x} IS NULL OR {t} IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE') "
        f"OR ({t} = 'VARCHAR' AND regexp_full_match(trim({x}->>'$'), '[+-]?[0-9]+')))"
    )


def _problem_sql(table: str, col: str, key: str, numbers: tuple, arrays: tuple) -> str:
    checks = [_num_ok(f"json_extract(j, '$.{f}')") for f in numbers]
    for array, fields in arrays:
        for f in fields:
            checks.append(
                f"coalesce(list_bool_and(list_transform(json_extract(j, '$.{array}[*].{f}'), lambda x: {_num_ok('x')})), true)"
            )
    bad = "NOT (" + " AND ".join(checks) + ")" if checks else "false"
    return f"""
  SELECT '{table}' AS table_name,
         CASE WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'invalid_json'
              WHEN {key} IS NULL THEN 'missing_key'
              WHEN {bad} THEN 'bad_number' END AS problem
  FROM (SELECT *, CASE WHEN json_valid({col}) THEN {col} END AS j FROM {table})"""


PAYLOAD_PROBLEMS = (
    "SELECT table_name, problem, count(*) AS row_count FROM ("
    + " UNION ALL ".join(
        [
            _problem_sql("ordersystem_users", "object_value", "j->>'$._id'", (), ()),
            _problem_sql("ordersystem_restaurants", "object_value", "j->>'$._id'", (), (("menu", ("price",)),)),
            _problem_sql(
                "ordersystem_orders",
                "object_value",
                "j->>'$._id'",
                ("bonus_grant", "bonus_payment", "cost", "payment"),
                (("order_items", ("price", "quantity")),),
            ),
            _problem_sql(
                "bonussystem_events",
                "event_value",
                "(CASE WHEN event_type = 'bonus_transaction' THEN j->>'$.order_id' ELSE j->>'$.user_id' END)",
                ("balance_delta",),
                (("product_payments", ("price", "quantity", "product_cost", "bonus_payment", "bonus_grant")),),
            ),
            _problem_sql("couriers", "object_value", "j->>'$._id'", (), ()),
            _problem_sql("deliveries", "object_value", "j->>'$.delivery_id'", ("rate", "sum", "tip_sum"), ()),
        ]
    )
    + ") WHERE problem IS NOT NULL GROUP BY table_name, problem"
)

CATEGORY_SALES_PER_MONTH = f"""WITH {_BASE}, listing AS (
  SELECT rid, item._id AS pid, item.category AS category FROM menu_rows WHERE rid IS NOT NULL AND item._id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY rid, item._id ORDER BY vts DESC NULLS LAST, update_ts DESC, id DESC, position) = 1
)
SELECT s.restaurant_id, l.category, CAST(year(o.order_ts) AS INTEGER) AS year, CAST(month(o.order_ts) AS INTEGER) AS month,
       CAST(sum(s.total_sum) AS DECIMAL(18,2)) AS revenue, CAST(sum(s."count") AS BIGINT) AS quantity
FROM fact_sales s JOIN dim_orders o ON o.order_key = s.order_key AND o.order_status = 'CLOSED'
LEFT JOIN listing l ON l.rid = s.restaurant_id AND l.pid = s.product_id
GROUP BY ALL"""

PRODUCT_PAIRS = f"""WITH {_BASE}, sold AS (
  SELECT s.restaurant_id, s.order_key, s.product_id FROM fact_sales s
  JOIN dim_orders o ON o.order_key = s.order_key AND o.order_status = 'CLOSED'
),
singles AS (SELECT restaurant_id, product_id, count(*) AS n FROM sold GROUP BY ALL),
totals AS (SELECT restaurant_id, count(DISTINCT order_key) AS n FROM sold GROUP BY ALL),
pairs AS (
  SELECT a.restaurant_id, a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
  FROM sold a JOIN sold b ON a.order_key = b.order_key AND a.restaurant_id = b.restaurant_id AND a.product_id < b.product_id
  GROUP BY ALL
)
SELECT p.*, a.n AS orders_a, b.n AS orders_b, CAST(orders_together * t.n AS DOUBLE) / (a.n * b.n) AS lift
FROM pairs p JOIN totals t USING (restaurant_id)
JOIN singles a ON a.restaurant_id = p.restaurant_id AND a.product_id = product_a
JOIN singles b ON b.restaurant_id = p.restaurant_id AND b.product_id = product_b"""

COHORTS = f"""WITH {_BASE}, active AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', order_ts) AS DATE) AS m FROM dim_orders
  WHERE order_status = 'CLOSED' AND order_ts IS NOT NULL
),
first_month AS (SELECT user_id, min(m) AS cohort_month FROM active GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM first_month GROUP BY cohort_month)
SELECT cohort_month, CAST(datediff('month', cohort_month, m) AS INTEGER) AS months_since, cohort_size,
       count(*) AS customers, count(*) / cohort_size AS retention
FROM active JOIN first_month USING (user_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, m, cohort_size"""

SALES_VS_MENU_PRICES = f"""WITH {_BASE}, history AS (SELECT * FROM ({PRICE_HISTORY}))
SELECT s.order_key, s.product_id, s.restaurant_id, o.order_date AS ordered_at, s."count", s.price, h.price AS menu_price,
       CAST((s.price - h.price) * s."count" AS DECIMAL(18,2)) AS overcharge
FROM fact_sales s JOIN resolved o ON o.order_key = s.order_key
LEFT JOIN history h ON h.restaurant_id = s.restaurant_id AND h.product_id = s.product_id
  AND h.valid_from <= o.order_date AND o.order_date < h.valid_to"""

PAID_DELIVERIES = f"""WITH {_BASE}, totals AS (SELECT order_key, CAST(sum(total_sum) AS DECIMAL(18,2)) AS order_total FROM fact_sales GROUP BY order_key)
SELECT d.courier_id, c.courier_name, CAST(year(o.order_ts) AS INTEGER) AS settlement_year,
       CAST(month(o.order_ts) AS INTEGER) AS settlement_month, d.delivery_id, d.order_key, o.order_ts, d.rate, d.tip_sum, t.order_total
FROM fact_deliveries d JOIN dim_orders o ON o.order_key = d.order_key AND o.order_status = 'CLOSED'
JOIN dim_couriers c ON c.courier_id = d.courier_id LEFT JOIN totals t ON t.order_key = d.order_key"""

STAGE_TIMES_PER_RESTAURANT_MONTH = f"""WITH {_BASE}, history AS (
  SELECT id, unnest(json_transform(object_value->'$.statuses', '[{{"status":"VARCHAR","dttm":"VARCHAR"}}]')) AS s
  FROM {_checked('ordersystem_orders', 'object_value')}
),
times AS (
  SELECT id, {", ".join(f"min(TRY_CAST(s.dttm AS TIMESTAMP)) FILTER (WHERE s.status = '{x}') AS {x}_ts" for x in ("OPEN", "COOKING", "DELIVERING", "CLOSED"))}
  FROM history GROUP BY id
)
SELECT o.restaurant_id, CAST(year(update_ts) AS INTEGER) AS year, CAST(month(update_ts) AS INTEGER) AS month, count(*) AS orders,
       avg(epoch_us(COOKING_ts) - epoch_us(OPEN_ts)) / 1e6 AS waiting_avg,
       avg(epoch_us(DELIVERING_ts) - epoch_us(COOKING_ts)) / 1e6 AS cooking_avg,
       avg(epoch_us(CLOSED_ts) - epoch_us(DELIVERING_ts)) / 1e6 AS travelling_avg
FROM resolved o LEFT JOIN times USING (id)
WHERE o.user_known AND o.restaurant_known AND o.final_status = 'CLOSED' GROUP BY ALL"""


def _staged_before(deadline: str) -> str:
    """Orders and sales as they were staged before each order's deadline."""
    in_time = "l.event_id NOT IN (SELECT event_id FROM late_events)"
    return f"""known_orders AS (
  SELECT o.* FROM dim_orders o JOIN resolved r USING (order_key) WHERE r.staged_ts < {deadline.format(ts="o.order_ts")}
),
late_events AS (
  SELECT DISTINCT l.event_id FROM lines l JOIN known_orders o ON o.order_key = l.order_key
  JOIN bonussystem_event_arrivals a ON a.event_id = l.event_id WHERE a.staged_ts >= {deadline.format(ts="o.order_ts")}
),{sales_cte(in_time, "_known", "known_orders")}"""


_MEASURES = ["orders_count", "orders_total_sum", "orders_bonus_payment_sum", "orders_bonus_granted_sum", "order_processing_fee", "restaurant_reward_sum"]
CHANGED_STATEMENTS = f"""WITH {_ALL}, {_staged_before("CAST({ts} AS DATE) + INTERVAL 1 DAY")},
{SETTLEMENT_CTE.replace("settlement AS", "issued AS").replace("fact_sales", "fact_sales_known").replace("dim_orders", "known_orders")}
SELECT n.restaurant_id, n.restaurant_name, n.settlement_date, {", ".join(f"o.{m} AS old_{m}, n.{m} AS new_{m}" for m in _MEASURES)}
FROM settlement n LEFT JOIN issued o USING (restaurant_id, settlement_date)
WHERE {" OR ".join(f"o.{m} IS DISTINCT FROM n.{m}" for m in _MEASURES)}"""

_MONTH_END = "date_trunc('month', {ts}) + INTERVAL 1 MONTH"
_KNOWN_LEDGER = LEDGER_CTE
for _name in ("fact_sales", "dim_orders", "fact_deliveries", "order_total ", "paid ", "ledger_base", "ledger "):
    _KNOWN_LEDGER = _KNOWN_LEDGER.replace(_name, _name.strip() + "_known" + " " * _name.endswith(" "))
COURIER_ARREARS = f"""WITH {_ALL}, {_staged_before(_MONTH_END)},
dim_orders_known AS (SELECT * FROM known_orders),
fact_deliveries_known AS (
  SELECT d.* FROM fact_deliveries d JOIN known_orders o USING (order_key)
  LEFT JOIN (SELECT delivery_id, min(staged_ts) AS seen FROM delivery_arrivals GROUP BY delivery_id) a USING (delivery_id)
  WHERE a.seen IS NULL OR a.seen < {_MONTH_END.format(ts="o.order_ts")}
),
{_KNOWN_LEDGER},
both_sums AS (
  SELECT courier_id, n.courier_name, settlement_year, settlement_month,
         CAST(o.courier_order_sum + o.courier_tips_sum * 0.95 AS DECIMAL(20,4)) AS paid_reward_sum,
         CAST(n.courier_order_sum + n.courier_tips_sum * 0.95 AS DECIMAL(20,4)) AS due_reward_sum
  FROM ledger n LEFT JOIN ledger_known o USING (courier_id, settlement_year, settlement_month)
)
SELECT *, CAST(coalesce(due_reward_sum, 0) - coalesce(paid_reward_sum, 0) AS DECIMAL(20,4)) AS difference
FROM both_sums WHERE coalesce(due_reward_sum, 0) <> coalesce(paid_reward_sum, 0)"""

FACTS_LOADED_AFTER_THEIR_ORDER = f"""WITH {_ALL},
sale_facts AS (
  SELECT order_key, product_id AS item_key, event_id FROM (
    SELECT l.*, row_number() OVER (PARTITION BY l.order_key, l.product_id ORDER BY l.event_ts, l.event_id, l.position) AS rn
    FROM lines l WHERE l.order_key IN (SELECT order_key FROM dim_orders) AND l.product_id IN (SELECT product_id FROM dim_products)
  ) WHERE rn = 1
),
arrived AS (
  SELECT 'sale' AS fact, order_key, item_key, CAST(staged_ts AS DATE) AS first_run
  FROM sale_facts JOIN bonussystem_event_arrivals USING (event_id)
  UNION ALL
  SELECT 'delivery', order_key, delivery_id, CAST(min(staged_ts) AS DATE)
  FROM fact_deliveries JOIN delivery_arrivals USING (delivery_id) WHERE order_key IS NOT NULL GROUP BY order_key, delivery_id
)
SELECT a.*, CAST(o.staged_ts AS DATE) AS loaded_run FROM arrived a JOIN resolved o USING (order_key)
WHERE CAST(o.staged_ts AS DATE) > first_run"""

FEED_RECORDS_AFTER_STORED_CURSORS = f"""WITH {FEED_CTE},
latest AS (SELECT courier_id, arg_max(object_value, id) AS object_value FROM couriers GROUP BY courier_id),
numbered AS (SELECT *, row_number() OVER (ORDER BY courier_id) AS position FROM latest),
stored AS (
  SELECT coalesce(max(CASE entity_name WHEN 'deliveries' THEN CAST(settings->>'$.next_load_ts' AS TIMESTAMP) END), TIMESTAMP '2022-01-01 00:00:00') AS since,
         coalesce(max(CASE entity_name WHEN 'couriers' THEN CAST(settings->>'$.offset' AS BIGINT) END), 0) AS passed
  FROM wf_settings
)
SELECT 'deliveries' AS feed, delivery_id AS record_key, order_ts, object_value FROM feed, stored WHERE order_ts >= since
UNION ALL
SELECT 'couriers', courier_id, NULL, object_value FROM numbered, stored WHERE position > passed"""

# Query name -> oracle statement.
# Every day's settlement report built anew from what was staged by its end, then compared with the day before.
SETTLEMENT_CHANGES_PER_DAY = f"""WITH {USERS_CTE},{RESTAURANTS_CTE},{ORDERS_V_CTE},{LINES_CTE},
owners AS (SELECT product_id, min(restaurant_id) AS restaurant_id FROM dim_products GROUP BY product_id),
arrivals AS (SELECT event_id, CAST(min(staged_ts) AS DATE) AS seen FROM bonussystem_event_arrivals GROUP BY event_id),
days AS (
  SELECT CAST(staged_ts AS DATE) AS book FROM orders_v UNION SELECT seen FROM arrivals WHERE seen IS NOT NULL
),
book_orders AS (
  SELECT book, order_key, final_status, user_id, restaurant_id, update_ts AS order_ts
  FROM days JOIN orders_v ON CAST(staged_ts AS DATE) <= book
  WHERE final_status IN ('CLOSED', 'CANCELLED') AND order_key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY book, order_key ORDER BY update_ts NULLS LAST, staged_ts, id) = 1
),
closed AS (
  SELECT book, order_key, CAST(order_ts AS DATE) AS settlement_date FROM book_orders
  WHERE final_status = 'CLOSED' AND user_id IN (SELECT user_id FROM dim_users) AND restaurant_id IN (SELECT restaurant_id FROM dim_restaurants)
),
book_sales AS (
  SELECT c.book, c.settlement_date, c.order_key, w.restaurant_id, CAST(l.quantity * l.price AS DECIMAL(18,2)) AS total, l.bonus_payment, l.bonus_grant
  FROM closed c JOIN lines l USING (order_key) JOIN owners w USING (product_id) LEFT JOIN arrivals a ON a.event_id = l.event_id
  WHERE a.seen IS NULL OR a.seen <= c.book
  QUALIFY row_number() OVER (PARTITION BY c.book, c.order_key, l.product_id ORDER BY l.event_ts, l.event_id, l.position) = 1
),
books AS (
  SELECT book, restaurant_id, settlement_date, count(DISTINCT order_key) AS n, coalesce(sum(total), 0) AS t, coalesce(sum(bonus_payment), 0) AS b,
         coalesce(sum(bonus_grant), 0) AS g, coalesce(sum(total) * 0.25, 0) AS f, coalesce(sum(total) * 0.75 - sum(bonus_payment), 0) AS r
  FROM book_sales GROUP BY ALL
),
every AS (SELECT book, restaurant_id, settlement_date FROM days, (SELECT DISTINCT restaurant_id, settlement_date FROM books)),
filled AS (
  SELECT e.*, coalesce(n, 0) AS n, coalesce(t, 0) AS t, coalesce(b, 0) AS b, coalesce(g, 0) AS g, coalesce(f, 0) AS f, coalesce(r, 0) AS r
  FROM every e LEFT JOIN books k ON k.book = e.book AND k.restaurant_id = e.restaurant_id AND k.settlement_date IS NOT DISTINCT FROM e.settlement_date
),
entries AS (
  SELECT restaurant_id, settlement_date, book AS posting_date,
         {", ".join(f"{m} - lag({m}, 1, 0) OVER days_of AS {m}" for m in "ntbgfr")}
  FROM filled WINDOW days_of AS (PARTITION BY restaurant_id, settlement_date ORDER BY book)
)
SELECT restaurant_id, settlement_date, posting_date, n AS orders_count, t AS orders_total_sum, b AS orders_bonus_payment_sum,
       g AS orders_bonus_granted_sum, f AS order_processing_fee, r AS restaurant_reward_sum
FROM entries WHERE n <> 0 OR t <> 0 OR b <> 0 OR g <> 0 OR f <> 0 OR r <> 0"""

ORACLE_SQL = {
    "settlement_journal": SETTLEMENT_CHANGES_PER_DAY,
    "stream_menu_history": PRICE_HISTORY,
    "dim_users": USER_DIMENSION,
    "dim_restaurants": RESTAURANT_DIMENSION,
    "dim_products": PRODUCT_DIMENSION,
    "dim_couriers": COURIER_DIMENSION,
    "dim_timestamps": TIME_DIMENSION,
    "dim_orders": ORDER_DIMENSION,
    "unmatched_orders": UNMATCHED_ORDERS,
    "fact_product_sales": PRODUCT_SALES_FACT,
    "fact_deliveries": DELIVERY_FACT,
    "mart_restaurant_settlement": RESTAURANT_SETTLEMENT,
    "mart_courier_ledger": COURIER_LEDGER,
    "mart_courier_ledger_month": COURIER_LEDGER_MARCH_2024,
    "courier_tier_distribution": COURIER_TIERS_PER_MONTH,
    "settlement_monthly_rollup": SETTLEMENT_PER_MONTH,
    "daily_platform_totals": PLATFORM_TOTALS_PER_DAY,
    "unmatched_deliveries": UNMATCHED_DELIVERY_FACTS,
    "cancellation_rate_by_restaurant_month": CANCELLATIONS_PER_RESTAURANT_MONTH,
    "bonus_event_type_daily": EVENT_TYPES_PER_DAY,
    "courier_delivery_counts_daily": COURIER_WORK_PER_DAY,
    "warehouse_refresh": RESTAURANT_SETTLEMENT,
    "mart_backfill": COURIER_LEDGER,
    "mart_ledger_refresh": COURIER_LEDGER,
    "feed_range": FEED_FIRST_APRIL_WEEK,
    "feed_offset_page": FEED_PAGE_101_TO_150,
    "stage_deliveries_day": FEED_DAY_2024_02_18,
    "stage_deliveries_since": FEED_PAGE_AFTER_STORED_CURSOR,
    "stage_couriers": COURIERS_AFTER_STORED_OFFSET,
    "stream_incremental_load": DELIVERY_FACT,
    "stream_daily_settlement": RESTAURANT_SETTLEMENT,
    "stream_product_sales": PRODUCT_SALES_FACT,
    "stream_courier_ledger": COURIER_LEDGER,
    "stream_stage_deliveries": ALL_STAGED_DELIVERY_RECORDS,
    "stream_order_latest_state": LATEST_ORDER_STATE,
    "product_price_history": PRICE_HISTORY,
    "top_products_per_restaurant_month": TOP_THREE_PRODUCTS,
    "user_order_summary": CUSTOMER_SUMMARY,
    "user_bonus_balance": LOYALTY_BALANCES,
    "bonus_liability_ageing": UNSPENT_BONUSES_BY_MONTH,
    "restaurant_delivery_rating_month": DELIVERY_RATINGS_PER_RESTAURANT_MONTH,
    "restaurant_current_menu": CURRENT_MENUS,
    "order_sales_reconciliation": ORDER_COST_VS_SALES,
    "closed_orders_without_sales": CLOSED_WITHOUT_SALES,
    "late_sales_missed": LATE_SALES,
    "cursor_lag": CURSOR_LAG,
    "ledger_settlement_reconciliation": MART_TOTALS_PER_MONTH,
    "courier_name_changes": COURIER_RENAMES,
    "order_status_daily": ORDERS_PER_DAY_AND_STATUS,
    "unmatched_sales": UNLINKED_SALE_LINES,
    "shred_orders": SHREDDED_ORDERS,
    "shred_bonus_transactions": SHREDDED_BONUS_LINES,
    "shred_restaurant_menus": SHREDDED_MENUS,
    "dim_users_incremental": USERS_AFTER_CURSOR,
    "dim_restaurants_incremental": RESTAURANTS_AFTER_CURSOR,
    "dim_products_change_set": MENU_ITEMS_AFTER_CURSOR,
    "dim_orders_incremental": ORDERS_AFTER_CURSOR,
    "fact_deliveries_incremental": DELIVERIES_AFTER_CURSOR,
    "fact_product_sales_incremental": SALES_AFTER_CURSOR,
    "mart_settlement_incremental": SETTLEMENT_AFTER_CURSOR,
    "staging_duplicates_report": STAGED_COPIES,
    "staging_validation": PAYLOAD_PROBLEMS,
    "restaurant_category_sales_month": CATEGORY_SALES_PER_MONTH,
    "products_bought_together": PRODUCT_PAIRS,
    "customer_cohort_retention": COHORTS,
    "sales_menu_price_audit": SALES_VS_MENU_PRICES,
    "courier_payout_statement": PAID_DELIVERIES,
    "restaurant_stage_times_month": STAGE_TIMES_PER_RESTAURANT_MONTH,
    "settlement_statement_reissue": CHANGED_STATEMENTS,
    "courier_payout_arrears": COURIER_ARREARS,
    "facts_retry_daily": FACTS_LOADED_AFTER_THEIR_ORDER,
    "feed_ingestion_catchup": FEED_RECORDS_AFTER_STORED_CURSORS,
}
