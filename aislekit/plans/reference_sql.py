"""Reference SQL (DuckDB dialect) for the deterministic jobs of ``queries``.

Each constant states, as plain SQL over the six raw tables registered as
views under their own names, what one job returns.  Tests run the SQL in
DuckDB and compare it with the Spark job.  Where a job leaves a choice open
(which repeated row survives, ties in rankings), the SQL pins the same choice
as the Spark code: smallest by the remaining columns with nulls first for
dedupes, and ids ascending for ties.
"""

_LINES = """
lines AS (
  SELECT order_id, product_id, add_to_cart_order, reordered FROM order_products_prior
  UNION ALL
  SELECT order_id, product_id, add_to_cart_order, reordered FROM order_products_train
)"""

_CLEANED_ORDERS = """
cleaned_orders AS (
  SELECT order_id, user_id, eval_set, order_number, order_dow, order_hour_of_day,
         coalesce(days_since_prior_order, 0.0) AS days_since_prior_order, 'CLEAN' AS quality_status
  FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY user_id NULLS FIRST, eval_set NULLS FIRST,
             order_number NULLS FIRST, order_dow NULLS FIRST, order_hour_of_day NULLS FIRST,
             days_since_prior_order NULLS FIRST) AS rn
    FROM grocery_orders WHERE order_id IS NOT NULL) t
  WHERE rn = 1 AND user_id IS NOT NULL AND order_number IS NOT NULL
    AND order_dow BETWEEN 0 AND 6 AND order_hour_of_day BETWEEN 0 AND 23
)"""

_PRODUCTS_ENRICHED = """
products_enriched AS (
  SELECT p.product_id, p.product_name, trim(p.product_name, ' ') AS product_name_clean, p.aisle_id,
         a.aisle AS aisle_name, p.department_id, d.department AS department_name
  FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY product_name NULLS FIRST,
             aisle_id NULLS FIRST, department_id NULLS FIRST) AS rn
    FROM products WHERE product_id IS NOT NULL) p
  LEFT JOIN aisles a ON p.aisle_id = a.aisle_id
  LEFT JOIN departments d ON p.department_id = d.department_id
  WHERE p.rn = 1
)"""

_LINES_ENRICHED = """
lines_enriched AS (
  SELECT l.order_id, o.user_id, l.product_id, p.product_name, p.aisle_id, p.aisle_name, p.department_id,
         p.department_name, l.add_to_cart_order, l.reordered, o.order_number, o.order_dow,
         o.order_hour_of_day, o.days_since_prior_order
  FROM lines l
  JOIN cleaned_orders o ON l.order_id = o.order_id
  JOIN products_enriched p ON l.product_id = p.product_id
)"""

_ORDER_STATS = """
order_stats AS (
  SELECT user_id, count(*) AS total_orders, max(order_number) AS max_order_number,
         min(order_dow) AS first_order_dow, max(order_dow) AS last_order_dow,
         avg(order_dow) AS avg_order_dow, avg(order_hour_of_day) AS avg_order_hour,
         max(days_since_prior_order) AS max_days_between_orders,
         avg(days_since_prior_order) AS avg_days_between_orders,
         arg_max(days_since_prior_order, order_number) AS last_gap
  FROM cleaned_orders GROUP BY user_id
)"""

_USER_ORDER_HISTORY = """
user_order_history AS (
  SELECT user_id, total_orders, max_order_number, first_order_dow, last_order_dow, avg_order_hour,
         max_days_between_orders, avg_days_between_orders,
         CASE WHEN total_orders >= 20 THEN 'VERY_ACTIVE' WHEN total_orders >= 10 THEN 'ACTIVE'
              WHEN total_orders >= 5 THEN 'MODERATE' ELSE 'LOW' END AS user_activity_level,
         CASE WHEN avg_order_hour < 10 THEN 'MORNING' WHEN avg_order_hour < 17 THEN 'AFTERNOON'
              ELSE 'EVENING' END AS ordering_preference
  FROM order_stats
)"""

_USER_FEATURES = """
user_lines AS (
  SELECT user_id, count(*) AS total_items, count(DISTINCT order_id) AS orders_with_lines,
         count(DISTINCT product_id) AS unique_products_ordered,
         count(DISTINCT aisle_id) AS unique_aisles_shopped,
         count(DISTINCT department_id) AS unique_departments_shopped,
         CAST(coalesce(sum(reordered), 0) AS BIGINT) AS total_reorders
  FROM lines_enriched GROUP BY user_id
),
fav_dept AS (
  SELECT user_id, department_name AS favorite_department FROM (
    SELECT user_id, department_name,
           row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, department_name ASC NULLS LAST) AS rn
    FROM lines_enriched GROUP BY user_id, department_name) t WHERE rn = 1
),
fav_aisle AS (
  SELECT user_id, aisle_name AS favorite_aisle FROM (
    SELECT user_id, aisle_name,
           row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, aisle_name ASC NULLS LAST) AS rn
    FROM lines_enriched GROUP BY user_id, aisle_name) t WHERE rn = 1
),
scored AS (
  SELECT s.*, l.*,
         coalesce(s.last_gap, 7.0) AS recency_days,
         l.total_items / l.orders_with_lines AS avg_basket_size,
         CAST(CASE WHEN coalesce(s.last_gap, 7.0) <= 7 THEN 5 WHEN coalesce(s.last_gap, 7.0) <= 14 THEN 4
              WHEN coalesce(s.last_gap, 7.0) <= 21 THEN 3 WHEN coalesce(s.last_gap, 7.0) <= 30 THEN 2
              ELSE 1 END AS INTEGER) AS r,
         CAST(CASE WHEN s.total_orders >= 50 THEN 5 WHEN s.total_orders >= 30 THEN 4
              WHEN s.total_orders >= 15 THEN 3 WHEN s.total_orders >= 5 THEN 2 ELSE 1 END AS INTEGER) AS f,
         CAST(CASE WHEN l.total_items / l.orders_with_lines >= 20 THEN 5
              WHEN l.total_items / l.orders_with_lines >= 15 THEN 4
              WHEN l.total_items / l.orders_with_lines >= 10 THEN 3
              WHEN l.total_items / l.orders_with_lines >= 5 THEN 2 ELSE 1 END AS INTEGER) AS m
  FROM order_stats s JOIN user_lines l USING (user_id)
),
user_rfm AS (
  SELECT user_id, last_gap AS days_since_last_order, recency_days, total_orders, avg_days_between_orders,
         total_items AS total_items_ever_ordered, avg_basket_size,
         r AS rfm_recency_score, f AS rfm_frequency_score, m AS rfm_monetary_score,
         CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'CHAMPIONS' WHEN r >= 4 AND f >= 3 THEN 'LOYAL'
              WHEN r >= 4 THEN 'PROMISING' WHEN r <= 2 AND f >= 4 THEN 'AT_RISK'
              WHEN r <= 2 AND f >= 3 THEN 'NEED_ATTENTION' WHEN r <= 2 THEN 'HIBERNATING'
              ELSE 'POTENTIAL' END AS rfm_segment,
         total_items AS total_products_ordered, unique_products_ordered, unique_aisles_shopped,
         unique_departments_shopped, unique_products_ordered / total_items AS product_diversity_score,
         total_reorders, total_items, total_reorders / total_items AS user_reorder_ratio,
         avg_order_dow, avg_order_hour
  FROM scored
),
user_features AS (
  SELECT u.user_id, days_since_last_order, recency_days, total_orders, avg_days_between_orders,
         total_items_ever_ordered, avg_basket_size, rfm_recency_score, rfm_frequency_score, rfm_monetary_score,
         rfm_segment, total_products_ordered, unique_products_ordered, unique_aisles_shopped,
         unique_departments_shopped, product_diversity_score, total_reorders, total_items, user_reorder_ratio,
         d.favorite_department, a.favorite_aisle, avg_order_dow, avg_order_hour,
         CASE WHEN avg_order_dow < 5 THEN 'WEEKDAY' ELSE 'WEEKEND' END AS preferred_order_day_type,
         CASE WHEN avg_order_hour < 10 THEN 'MORNING' WHEN avg_order_hour < 17 THEN 'AFTERNOON'
              ELSE 'EVENING' END AS preferred_order_time
  FROM user_rfm u LEFT JOIN fav_dept d USING (user_id) LEFT JOIN fav_aisle a USING (user_id)
)"""

_PRODUCT_FEATURES = """
product_agg AS (
  SELECT product_id, count(*) AS total_times_ordered, count(DISTINCT user_id) AS unique_users_ordered,
         count(DISTINCT order_id) AS unique_orders_with_product,
         CAST(coalesce(sum(reordered), 0) AS BIGINT) AS times_reordered,
         avg(add_to_cart_order) AS avg_cart_position,
         count(*) FILTER (WHERE order_number = 1) AS first_order_count
  FROM lines_enriched GROUP BY product_id
),
product_features AS (
  SELECT f.product_id, p.product_name, p.aisle_name, p.department_name, f.total_times_ordered,
         f.unique_users_ordered, f.unique_orders_with_product, f.times_reordered,
         f.total_times_ordered AS total_orders, f.times_reordered / f.total_times_ordered AS product_reorder_rate,
         f.avg_cart_position, f.first_order_count / f.total_times_ordered AS first_order_ratio,
         f.first_order_count,
         CAST(row_number() OVER (ORDER BY f.total_times_ordered DESC, f.product_id) AS INTEGER) AS popularity_rank
  FROM product_agg f JOIN products_enriched p USING (product_id)
)"""

_USER_PRODUCT_FEATURES = """
up AS (
  SELECT user_id, product_id, count(*) AS cnt, CAST(coalesce(sum(reordered), 0) AS BIGINT) AS reorders,
         avg(add_to_cart_order) AS avg_cart, max(order_number) AS last_on
  FROM lines_enriched GROUP BY user_id, product_id
),
user_product_features AS (
  SELECT up.product_id, up.user_id, cnt AS user_product_order_count, reorders AS user_product_reorders,
         avg_cart AS user_product_avg_cart_position, last_on AS user_product_last_order_number,
         reorders / cnt AS user_product_reorder_rate,
         CAST(row_number() OVER (PARTITION BY up.user_id ORDER BY cnt DESC, up.product_id) AS INTEGER)
           AS product_rank_for_user,
         CASE WHEN row_number() OVER (PARTITION BY up.user_id ORDER BY cnt DESC, up.product_id) <= 3
              THEN 1 ELSE 0 END AS is_favorite_product,
         pf.product_name, pf.aisle_name, pf.department_name, pf.product_reorder_rate
  FROM up LEFT JOIN product_features pf USING (product_id)
)"""

_BASKETS = """
sets AS (SELECT DISTINCT order_id, product_id FROM lines_enriched),
n AS (SELECT count(DISTINCT order_id) AS n FROM lines_enriched),
items AS (SELECT product_id, count(*) AS product_count FROM sets GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a_id, b.product_id AS product_b_id, count(*) AS pair_count
  FROM sets a JOIN sets b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY 1, 2
),
pair_counts AS (
  SELECT p.product_a_id, pa.product_name AS product_a, p.product_b_id, pb.product_name AS product_b,
         p.pair_count, p.pair_count / n.n AS support
  FROM pairs p CROSS JOIN n
  LEFT JOIN products_enriched pa ON pa.product_id = p.product_a_id
  LEFT JOIN products_enriched pb ON pb.product_id = p.product_b_id
),
frequent_pairs AS (SELECT * FROM pair_counts WHERE support >= 0.001),
rules AS (
  SELECT f.*, ia.product_count AS product_a_count, ia.product_count / n.n AS product_a_support,
         f.pair_count / ia.product_count AS confidence_a_to_b, ib.product_count / n.n AS product_b_support,
         (f.pair_count / ia.product_count) / (ib.product_count / n.n) AS lift
  FROM frequent_pairs f CROSS JOIN n
  JOIN items ia ON ia.product_id = f.product_a_id
  JOIN items ib ON ib.product_id = f.product_b_id
),
actionable AS (
  SELECT * FROM rules WHERE support >= 0.0005 AND confidence_a_to_b >= 0.2 AND lift >= 1.5
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


_SILVER = (_LINES, _CLEANED_ORDERS, _PRODUCTS_ENRICHED, _LINES_ENRICHED)
_GOLD = _SILVER + (_ORDER_STATS, _USER_FEATURES, _PRODUCT_FEATURES, _USER_PRODUCT_FEATURES)
_RULES = _SILVER + (_BASKETS,)

CLEANED_ORDERS_SQL = _with(_CLEANED_ORDERS) + "SELECT * FROM cleaned_orders"

PRODUCTS_ENRICHED_SQL = _with(_PRODUCTS_ENRICHED) + "SELECT * FROM products_enriched"

USER_ORDER_HISTORY_SQL = _with(_CLEANED_ORDERS, _ORDER_STATS, _USER_ORDER_HISTORY) + \
    "SELECT * FROM user_order_history"

ENRICHED_ORDER_LINES_SQL = _with(*_SILVER) + "SELECT * FROM lines_enriched"

USER_RFM_SEGMENTS_SQL = _with(*_GOLD) + """
SELECT user_id, days_since_last_order, recency_days, total_orders, avg_days_between_orders,
       total_items_ever_ordered, avg_basket_size, rfm_recency_score, rfm_frequency_score, rfm_monetary_score,
       rfm_segment
FROM user_features"""

USER_FEATURES_SQL = _with(*_GOLD) + "SELECT * FROM user_features"

PRODUCT_FEATURES_SQL = _with(*_GOLD) + "SELECT * FROM product_features"

USER_PRODUCT_FEATURES_SQL = _with(*_GOLD) + "SELECT * FROM user_product_features"

TOP_USERS_BY_ORDERS_SQL = _with(_CLEANED_ORDERS, _ORDER_STATS, _USER_ORDER_HISTORY) + """
SELECT user_id, total_orders, user_activity_level FROM user_order_history
ORDER BY total_orders DESC, user_id LIMIT 10"""

TOP_PRODUCTS_BY_LINES_SQL = _with(*_GOLD) + """
SELECT product_id, product_name, department_name, total_times_ordered, unique_users_ordered, product_reorder_rate
FROM product_features ORDER BY total_times_ordered DESC, product_id LIMIT 20"""

USER_FAVORITE_PRODUCTS_SQL = _with(*_GOLD) + """
SELECT user_id, product_id, product_name, user_product_order_count, product_rank_for_user
FROM user_product_features WHERE is_favorite_product = 1"""

USER_ACTIVITY_MIX_SQL = _with(_CLEANED_ORDERS, _ORDER_STATS, _USER_ORDER_HISTORY) + """
SELECT dimension, value, count(*) AS users,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY dimension) AS share_pct
FROM (SELECT 'user_activity_level' AS dimension, user_activity_level AS value FROM user_order_history
      UNION ALL SELECT 'ordering_preference', ordering_preference FROM user_order_history) t
GROUP BY dimension, value"""

DEPARTMENT_PRODUCT_COUNTS_SQL = _with(_PRODUCTS_ENRICHED) + """
SELECT department_name, count(*) AS products,
       count(*) * 100.0 / (SELECT count(*) FROM products_enriched) AS share_pct
FROM products_enriched GROUP BY department_name
ORDER BY products DESC, department_name ASC NULLS LAST LIMIT 10"""

MARKETING_EXPORT_SQL = _with(*_GOLD) + """
SELECT user_id, rfm_segment, rfm_recency_score, rfm_frequency_score, rfm_monetary_score, total_orders,
       avg_basket_size, user_reorder_ratio, favorite_department, preferred_order_time
FROM user_features"""

SEGMENT_DISTRIBUTION_SQL = _with(*_GOLD) + """
SELECT rfm_segment, count(*) AS customer_count, 100.0 * count(*) / sum(count(*)) OVER () AS percentage
FROM user_features GROUP BY rfm_segment"""

SEGMENT_PROFILE_SQL = _with(*_GOLD) + """
SELECT rfm_segment, count(*) AS customers, avg(rfm_recency_score) AS avg_recency,
       avg(rfm_frequency_score) AS avg_frequency, avg(rfm_monetary_score) AS avg_monetary,
       avg(total_orders) AS avg_orders, avg(avg_basket_size) AS avg_basket,
       avg(user_reorder_ratio) AS avg_reorder_rate
FROM user_features GROUP BY rfm_segment"""

RFM_SCORE_HISTOGRAM_SQL = _with(*_GOLD) + """
SELECT score_name, score, count(*) AS users FROM (
  SELECT 'recency' AS score_name, rfm_recency_score AS score FROM user_features
  UNION ALL SELECT 'frequency', rfm_frequency_score FROM user_features
  UNION ALL SELECT 'monetary', rfm_monetary_score FROM user_features) t
GROUP BY score_name, score"""

CUSTOMER_HEALTH_SQL = _with(*_GOLD) + """
SELECT total_users,
       at_risk_users, CASE WHEN total_users = 0 THEN 0.0 ELSE 100.0 * at_risk_users / total_users END AS at_risk_pct,
       champion_users, CASE WHEN total_users = 0 THEN 0.0 ELSE 100.0 * champion_users / total_users END AS champion_pct,
       loyal_users, CASE WHEN total_users = 0 THEN 0.0 ELSE 100.0 * loyal_users / total_users END AS loyal_pct,
       promising_users,
       CASE WHEN total_users = 0 THEN 0.0 ELSE 100.0 * promising_users / total_users END AS promising_pct
FROM (SELECT count(*) AS total_users,
             count(*) FILTER (WHERE rfm_segment IN ('HIBERNATING', 'AT_RISK', 'NEED_ATTENTION')) AS at_risk_users,
             count(*) FILTER (WHERE rfm_segment = 'CHAMPIONS') AS champion_users,
             count(*) FILTER (WHERE rfm_segment = 'LOYAL') AS loyal_users,
             count(*) FILTER (WHERE rfm_segment = 'PROMISING') AS promising_users
      FROM user_features) t"""

SEGMENT_PLAYBOOK_SQL = _with(*_GOLD) + """
SELECT u.user_id, u.rfm_segment, p.action, p.priority
FROM user_features u LEFT JOIN (VALUES
  ('CHAMPIONS', 'retain', 'critical'), ('AT_RISK', 'save', 'urgent'), ('LOYAL', 'upsell', 'high'),
  ('PROMISING', 'nurture', 'high'), ('NEED_ATTENTION', 're-engage', 'medium'), ('POTENTIAL', 'grow', 'medium'),
  ('HIBERNATING', 'win-back or sunset', 'low')) AS p(rfm_segment, action, priority)
ON u.rfm_segment = p.rfm_segment"""

SEGMENT_EXAMPLES_SQL = _with(*_GOLD) + """
SELECT user_id, rfm_segment, rfm_recency_score, rfm_frequency_score, rfm_monetary_score, total_orders,
       avg_basket_size, user_reorder_ratio, favorite_department, preferred_order_time
FROM (SELECT *, row_number() OVER (PARTITION BY rfm_segment ORDER BY user_id) AS rn FROM user_features
      WHERE rfm_segment IN ('CHAMPIONS', 'AT_RISK', 'LOYAL', 'PROMISING', 'HIBERNATING')) t
WHERE rn <= 3"""

SEGMENT_SUMMARY_SQL = _with(*_GOLD) + """
SELECT rfm_segment, count(*) AS customers, avg(total_orders) AS avg_orders, avg(avg_basket_size) AS avg_basket,
       avg(user_reorder_ratio) AS avg_reorder_rate
FROM user_features GROUP BY rfm_segment"""

SEGMENT_SHOPPING_TIMES_SQL = _with(*_GOLD) + """
SELECT rfm_segment, preferred_order_day_type, preferred_order_time, count(*) AS users,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY rfm_segment) AS segment_share_pct
FROM user_features GROUP BY rfm_segment, preferred_order_day_type, preferred_order_time"""

BASKET_SIZE_DISTRIBUTION_SQL = _with(*_SILVER) + """
SELECT CAST(basket_size AS INTEGER) AS basket_size, count(*) AS orders
FROM (SELECT order_id, count(*) AS basket_size FROM lines_enriched GROUP BY order_id) t
GROUP BY 1 ORDER BY 1"""

MULTI_ITEM_BASKET_SHARE_SQL = _with(*_SILVER) + """
SELECT count(*) AS total_orders, count(*) FILTER (WHERE k >= 2) AS multi_item_orders,
       count(*) FILTER (WHERE k = 1) AS single_item_orders,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE k >= 2) / count(*) END AS multi_item_pct,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE k = 1) / count(*) END AS single_item_pct
FROM (SELECT order_id, count(*) AS k FROM lines_enriched GROUP BY order_id) t"""

PRODUCT_PAIR_COUNTS_SQL = _with(*_RULES) + "SELECT * FROM pair_counts"

FREQUENT_PRODUCT_PAIRS_SQL = _with(*_RULES) + "SELECT * FROM frequent_pairs"

ITEM_SUPPORT_SQL = _with(*_RULES) + """
SELECT i.product_id, p.product_name, i.product_count, i.product_count / n.n AS product_support
FROM items i CROSS JOIN n LEFT JOIN products_enriched p USING (product_id)"""

ASSOCIATION_RULES_SQL = _with(*_RULES) + "SELECT * FROM rules"

ACTIONABLE_RULES_SQL = _with(*_RULES) + "SELECT * FROM actionable"

TOP_RULES_BY_LIFT_SQL = _with(*_RULES) + \
    "SELECT * FROM actionable ORDER BY lift DESC, product_a_id, product_b_id LIMIT 20"

TOP_RULES_BY_CONFIDENCE_SQL = _with(*_RULES) + \
    "SELECT * FROM actionable ORDER BY confidence_a_to_b DESC, product_a_id, product_b_id LIMIT 20"

BUNDLE_CANDIDATES_SQL = _with(*_RULES) + """
SELECT * FROM actionable WHERE confidence_a_to_b >= 0.30 AND lift >= 2.0
ORDER BY confidence_a_to_b DESC, product_a_id, product_b_id LIMIT 10"""

PLACEMENT_SUGGESTIONS_SQL = _with(*_RULES) + \
    "SELECT * FROM actionable ORDER BY support DESC, product_a_id, product_b_id LIMIT 10"

CROSS_SELL_CANDIDATES_SQL = _with(*_RULES) + """
SELECT * FROM actionable WHERE confidence_a_to_b BETWEEN 0.25 AND 0.40 AND lift >= 2.0
ORDER BY lift DESC, product_a_id, product_b_id LIMIT 5"""

RULE_SUMMARY_SQL = _with(*_RULES) + """
SELECT (SELECT count(*) FROM rules) AS frequent_rules, count(*) AS actionable_rules,
       CASE WHEN (SELECT count(*) FROM rules) = 0 THEN 0.0
            ELSE 100.0 * count(*) / (SELECT count(*) FROM rules) END AS kept_pct,
       avg(confidence_a_to_b) AS avg_confidence, avg(lift) AS avg_lift, avg(support) AS avg_support
FROM actionable"""

TOP_PAIRS_BY_COUNT_SQL = _with(*_RULES) + \
    "SELECT * FROM frequent_pairs ORDER BY pair_count DESC, product_a_id, product_b_id LIMIT 20"

PRODUCT_RECOMMENDATIONS_SQL = _with(*_RULES) + """
SELECT term, CAST(rn AS INTEGER) AS rec_rank, product_b_id, product_b, confidence_a_to_b, lift FROM (
  SELECT t.term, a.*, row_number() OVER (PARTITION BY t.term ORDER BY a.lift DESC, a.product_a_id,
                                         a.product_b_id) AS rn
  FROM (VALUES ('Granola'), ('Café'), ('Smoky'), ('Carrier Bag')) AS t(term)
  JOIN actionable a ON contains(a.product_a, t.term)) x
WHERE rn <= 5"""

USER_RULE_RECOMMENDATIONS_SQL = _with(*_RULES) + """,
bought AS (SELECT DISTINCT user_id, product_id FROM lines_enriched),
cand AS (
  SELECT b.user_id, r.product_b_id AS product_id, max(r.lift) AS score,
         count(DISTINCT r.product_a_id) AS support_orders
  FROM bought b JOIN actionable r ON b.product_id = r.product_a_id
  WHERE NOT EXISTS (SELECT 1 FROM bought x WHERE x.user_id = b.user_id AND x.product_id = r.product_b_id)
  GROUP BY 1, 2
)
SELECT c.user_id, CAST(c.rn AS INTEGER) AS rec_rank, c.product_id, p.product_name, c.score, c.support_orders
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS rn FROM cand) c
LEFT JOIN products_enriched p USING (product_id)
WHERE c.rn <= 5"""

DEPARTMENT_PAIR_AFFINITY_SQL = _with(*_SILVER) + """,
dsets AS (SELECT DISTINCT order_id, department_id FROM lines_enriched WHERE department_id IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM lines_enriched),
per_dept AS (SELECT department_id, count(*) AS k FROM dsets GROUP BY 1),
dpairs AS (
  SELECT a.department_id AS department_a_id, b.department_id AS department_b_id, count(*) AS pair_orders
  FROM dsets a JOIN dsets b ON a.order_id = b.order_id AND a.department_id < b.department_id GROUP BY 1, 2
)
SELECT p.department_a_id, da.department AS department_a, p.department_b_id, db.department AS department_b,
       p.pair_orders, p.pair_orders / n.n AS support,
       (p.pair_orders / n.n) / ((ka.k / n.n) * (kb.k / n.n)) AS lift
FROM dpairs p CROSS JOIN n
JOIN per_dept ka ON ka.department_id = p.department_a_id
JOIN per_dept kb ON kb.department_id = p.department_b_id
LEFT JOIN departments da ON da.department_id = p.department_a_id
LEFT JOIN departments db ON db.department_id = p.department_b_id"""

ORDER_NULL_PROFILE_SQL = """
SELECT column_name, null_count,
       CASE WHEN total = 0 THEN 0.0 ELSE 100.0 * null_count / total END AS null_pct
FROM (SELECT count(*) AS total,
             count(*) FILTER (WHERE order_id IS NULL) AS order_id,
             count(*) FILTER (WHERE user_id IS NULL) AS user_id,
             count(*) FILTER (WHERE eval_set IS NULL) AS eval_set,
             count(*) FILTER (WHERE order_number IS NULL) AS order_number,
             count(*) FILTER (WHERE order_dow IS NULL) AS order_dow,
             count(*) FILTER (WHERE order_hour_of_day IS NULL) AS order_hour_of_day,
             count(*) FILTER (WHERE days_since_prior_order IS NULL) AS days_since_prior_order
      FROM grocery_orders) t
UNPIVOT (null_count FOR column_name IN (order_id, user_id, eval_set, order_number, order_dow,
                                         order_hour_of_day, days_since_prior_order))"""

DUPLICATE_ORDER_KEYS_SQL = """
SELECT CAST(sum(k) AS BIGINT) AS total_rows, count(*) AS distinct_order_ids,
       CAST(sum(k) - count(*) AS BIGINT) AS duplicate_rows, count(*) FILTER (WHERE k > 1) AS duplicate_ids
FROM (SELECT order_id, count(*) AS k FROM grocery_orders GROUP BY order_id) t"""

ORDER_RANGE_VIOLATIONS_SQL = """
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE order_dow NOT BETWEEN 0 AND 6) AS bad_dow,
       count(*) FILTER (WHERE order_hour_of_day NOT BETWEEN 0 AND 23) AS bad_hour,
       count(*) FILTER (WHERE order_dow NOT BETWEEN 0 AND 6 OR order_hour_of_day NOT BETWEEN 0 AND 23)
         AS bad_either
FROM grocery_orders"""

ORDER_CARDINALITY_PROFILE_SQL = _with(_LINES) + """
SELECT 'grocery_orders' AS table_name, count(*) AS row_count, count(DISTINCT order_id) AS distinct_orders,
       count(DISTINCT user_id) AS distinct_users, CAST(NULL AS BIGINT) AS distinct_products,
       count(*) / count(DISTINCT order_id) AS rows_per_order,
       count(DISTINCT order_id) / count(DISTINCT user_id) AS orders_per_user
FROM grocery_orders
UNION ALL
SELECT 'order_lines', count(*), count(DISTINCT order_id), CAST(NULL AS BIGINT), count(DISTINCT product_id),
       count(*) / count(DISTINCT order_id), CAST(NULL AS DOUBLE)
FROM lines"""

ENRICHMENT_GAPS_SQL = _with(*_SILVER) + """
SELECT table_name, column_name, total_rows, null_count,
       CASE WHEN total_rows = 0 THEN 0.0 ELSE 100.0 * null_count / total_rows END AS null_pct
FROM (
  SELECT 'products_enriched' AS table_name, count(*) AS total_rows,
         count(*) FILTER (WHERE product_name IS NULL) AS product_name,
         count(*) FILTER (WHERE aisle_name IS NULL) AS aisle_name,
         count(*) FILTER (WHERE department_name IS NULL) AS department_name
  FROM products_enriched
  UNION ALL
  SELECT 'order_lines_enriched', count(*), count(*) FILTER (WHERE product_name IS NULL),
         count(*) FILTER (WHERE aisle_name IS NULL), count(*) FILTER (WHERE department_name IS NULL)
  FROM lines_enriched) t
UNPIVOT (null_count FOR column_name IN (product_name, aisle_name, department_name))"""

ORDERS_CLEANING_FUNNEL_SQL = """
WITH g AS (
  SELECT * FROM (
    SELECT *, count(*) OVER (PARTITION BY order_id) AS k,
           row_number() OVER (PARTITION BY order_id ORDER BY user_id NULLS FIRST, eval_set NULLS FIRST,
             order_number NULLS FIRST, order_dow NULLS FIRST, order_hour_of_day NULLS FIRST,
             days_since_prior_order NULLS FIRST) AS rn
    FROM grocery_orders) t WHERE rn = 1
), f AS (
  SELECT CAST(sum(k) AS BIGINT) AS input_rows, count(*) AS groups,
         count(*) FILTER (WHERE order_id IS NULL OR user_id IS NULL OR order_number IS NULL) AS removed_null_ids,
         count(*) FILTER (WHERE NOT (order_id IS NULL OR user_id IS NULL OR order_number IS NULL)
                          AND NOT coalesce(order_dow BETWEEN 0 AND 6 AND order_hour_of_day BETWEEN 0 AND 23,
                                           false)) AS removed_out_of_range,
         count(*) FILTER (WHERE NOT (order_id IS NULL OR user_id IS NULL OR order_number IS NULL)
                          AND coalesce(order_dow BETWEEN 0 AND 6 AND order_hour_of_day BETWEEN 0 AND 23,
                                       false)) AS output_rows
  FROM g
)
SELECT input_rows, input_rows - groups AS removed_duplicates, removed_null_ids, removed_out_of_range,
       output_rows, CASE WHEN input_rows = 0 THEN 0.0 ELSE 100.0 * output_rows / input_rows END AS clean_rate_pct
FROM f"""

SAMPLING_PLAN_SQL = _with(_LINES) + """,
b AS (SELECT (SELECT count(*) FROM lines) AS total_lines, count(DISTINCT user_id) AS total_users
      FROM grocery_orders),
p AS (SELECT *, total_lines / total_users AS mean_lines_per_user,
             least(1.0, 7000000.0 / total_lines) AS f1, least(1.0, 7700000.0 / total_lines) AS f2 FROM b),
q AS (SELECT *, CAST(floor(total_users * f1) AS BIGINT) AS u1, CAST(floor(total_users * f2) AS BIGINT) AS u2
      FROM p)
SELECT total_lines, total_users, mean_lines_per_user,
       CASE WHEN u1 * mean_lines_per_user < 5000000 THEN f2 ELSE f1 END AS fraction,
       CASE WHEN u1 * mean_lines_per_user < 5000000 THEN u2 ELSE u1 END AS users_to_sample,
       CASE WHEN u1 * mean_lines_per_user < 5000000 THEN u2 * mean_lines_per_user
            ELSE u1 * mean_lines_per_user END AS expected_lines,
       (CASE WHEN u1 * mean_lines_per_user < 5000000 THEN u2 * mean_lines_per_user
             ELSE u1 * mean_lines_per_user END) BETWEEN 5000000 AND 10000000 AS within_target
FROM q"""

USER_SAMPLE_SQL = _with(_LINES) + """
SELECT l.order_id, l.product_id, l.add_to_cart_order, l.reordered, 42 AS sampling_seed, CAST(0.21 AS DOUBLE) AS sampling_fraction
FROM lines l
WHERE l.order_id IN (
  SELECT order_id FROM grocery_orders
  WHERE ('0x' || substr(md5('42:users:' || coalesce(CAST(user_id AS VARCHAR), 'null')), 1, 8))::BIGINT
        / 4294967296.0 < 0.21)"""

_TRAINING_SET = """
training_set AS (
  SELECT l.user_id, l.product_id, l.order_id, coalesce(l.order_number, 0) AS order_number,
         coalesce(CAST(l.reordered AS DOUBLE), 0.0) AS label,
         coalesce(up.user_product_order_count, 0) AS user_product_order_count,
         coalesce(up.user_product_avg_cart_position, 0.0) AS user_product_avg_cart_position,
         coalesce(up.is_favorite_product, 0) AS is_favorite_product,
         coalesce(u.total_orders, 0) AS total_orders, coalesce(u.avg_basket_size, 0.0) AS avg_basket_size,
         coalesce(u.rfm_recency_score, 0) AS rfm_recency_score,
         coalesce(u.rfm_frequency_score, 0) AS rfm_frequency_score,
         coalesce(u.rfm_monetary_score, 0) AS rfm_monetary_score,
         coalesce(u.product_diversity_score, 0.0) AS product_diversity_score,
         coalesce(u.user_reorder_ratio, 0.0) AS user_reorder_ratio,
         coalesce(u.avg_order_dow, 0.0) AS avg_order_dow, coalesce(u.avg_order_hour, 0.0) AS avg_order_hour,
         coalesce(p.total_times_ordered, 0) AS total_times_ordered,
         coalesce(p.unique_users_ordered, 0) AS unique_users_ordered,
         coalesce(p.product_reorder_rate, 0.0) AS product_reorder_rate,
         coalesce(p.avg_cart_position, 0.0) AS avg_cart_position,
         coalesce(p.popularity_rank, 0) AS popularity_rank
  FROM lines_enriched l
  LEFT JOIN user_product_features up ON up.user_id = l.user_id AND up.product_id = l.product_id
  LEFT JOIN user_features u ON u.user_id = l.user_id
  LEFT JOIN product_features p ON p.product_id = l.product_id
)"""

REORDER_TRAINING_SET_SQL = _with(*_GOLD, _TRAINING_SET) + "SELECT * FROM training_set"

_STAND_IN_COUNTS = """,
stand_in AS (
  SELECT label, CASE WHEN user_product_order_count > 1 THEN 1.0 ELSE 0.0 END AS prediction FROM training_set
),
c AS (
  SELECT CAST(count(*) FILTER (WHERE label = 1.0 AND prediction = 1.0) AS DOUBLE) AS tp,
         CAST(count(*) FILTER (WHERE label <> 1.0 AND prediction <> 1.0) AS DOUBLE) AS tn,
         CAST(count(*) FILTER (WHERE label <> 1.0 AND prediction = 1.0) AS DOUBLE) AS fp,
         CAST(count(*) FILTER (WHERE label = 1.0 AND prediction <> 1.0) AS DOUBLE) AS fn
  FROM stand_in
)
"""

REORDER_CONFUSION_MATRIX_SQL = _with(*_GOLD, _TRAINING_SET) + """,
stand_in AS (
  SELECT label, CASE WHEN user_product_order_count > 1 THEN 1.0 ELSE 0.0 END AS prediction FROM training_set
)
SELECT label, count(*) FILTER (WHERE prediction = 0.0) AS pred_0, count(*) FILTER (WHERE prediction = 1.0) AS pred_1
FROM stand_in GROUP BY label"""

REORDER_EVALUATION_METRICS_SQL = _with(*_GOLD, _TRAINING_SET) + _STAND_IN_COUNTS + """,
r AS (
  SELECT *, tp + tn + fp + fn AS n,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS tpr,
         CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS tnr,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1,
         CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0
  FROM c
),
w AS (
  SELECT *, CASE WHEN n = 0 THEN 0.0 ELSE (tp + fn) / n END AS w1,
         CASE WHEN n = 0 THEN 0.0 ELSE (tn + fp) / n END AS w0,
         CASE WHEN p1 + tpr = 0 THEN 0.0 ELSE 2 * p1 * tpr / (p1 + tpr) END AS f1_1,
         CASE WHEN p0 + tnr = 0 THEN 0.0 ELSE 2 * p0 * tnr / (p0 + tnr) END AS f1_0
  FROM r
)
SELECT metric, value FROM (
  SELECT (tpr + tnr) / 2 AS auc, CASE WHEN n = 0 THEN 0.0 ELSE (tp + tn) / n END AS accuracy,
         w1 * p1 + w0 * p0 AS weighted_precision, w1 * tpr + w0 * tnr AS weighted_recall,
         w1 * f1_1 + w0 * f1_0 AS weighted_f1, tp, tn, fp, fn,
         CASE WHEN n = 0 THEN 0.0 ELSE tp / n END AS tp_share, CASE WHEN n = 0 THEN 0.0 ELSE tn / n END AS tn_share,
         CASE WHEN n = 0 THEN 0.0 ELSE fp / n END AS fp_share, CASE WHEN n = 0 THEN 0.0 ELSE fn / n END AS fn_share
  FROM w) t
UNPIVOT (value FOR metric IN (auc, accuracy, weighted_precision, weighted_recall, weighted_f1, tp, tn, fp, fn,
                              tp_share, tn_share, fp_share, fn_share))"""

RAW_ORDER_LINES_SQL = """
SELECT order_id, product_id, add_to_cart_order, reordered, 'order_products_prior' AS source_file
FROM order_products_prior
UNION ALL
SELECT order_id, product_id, add_to_cart_order, reordered, 'order_products_train' FROM order_products_train"""

RAW_LAYER_SUMMARY_SQL = """
WITH t AS (
  SELECT 'departments' AS table_name, count(*) AS row_count, 2 AS column_count FROM departments
  UNION ALL SELECT 'aisles', count(*), 2 FROM aisles
  UNION ALL SELECT 'products', count(*), 4 FROM products
  UNION ALL SELECT 'grocery_orders', count(*), 7 FROM grocery_orders
  UNION ALL SELECT 'order_products_prior', count(*), 4 FROM order_products_prior
  UNION ALL SELECT 'order_products_train', count(*), 4 FROM order_products_train
)
SELECT table_name, row_count, CAST(column_count AS INTEGER) AS column_count FROM t
UNION ALL SELECT 'TOTAL', CAST(sum(row_count) AS BIGINT), CAST(NULL AS INTEGER) FROM t"""

STREAM_PRODUCT_POPULARITY_SQL = _with(_LINES) + """
SELECT product_id, count(*) AS lines, count(DISTINCT order_id) AS orders,
       count(*) FILTER (WHERE reordered = 1) AS reorders
FROM lines GROUP BY product_id"""

STREAM_PAIR_COUNTS_SQL = _with(_LINES) + """,
sets AS (SELECT DISTINCT order_id, product_id FROM lines)
SELECT a.product_id AS product_a_id, b.product_id AS product_b_id, count(*) AS pair_count
FROM sets a JOIN sets b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2"""

AISLE_PAIR_AFFINITY_SQL = _with(*_SILVER) + """,
asets AS (SELECT DISTINCT order_id, aisle_id FROM lines_enriched WHERE aisle_id IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM lines_enriched),
per_aisle AS (SELECT aisle_id, count(*) AS k FROM asets GROUP BY 1),
apairs AS (
  SELECT a.aisle_id AS aisle_a_id, b.aisle_id AS aisle_b_id, count(*) AS pair_orders
  FROM asets a JOIN asets b ON a.order_id = b.order_id AND a.aisle_id < b.aisle_id GROUP BY 1, 2
)
SELECT p.aisle_a_id, aa.aisle AS aisle_a, p.aisle_b_id, ab.aisle AS aisle_b, p.pair_orders,
       p.pair_orders / n.n AS support, (p.pair_orders / n.n) / ((ka.k / n.n) * (kb.k / n.n)) AS lift
FROM apairs p CROSS JOIN n
JOIN per_aisle ka ON ka.aisle_id = p.aisle_a_id
JOIN per_aisle kb ON kb.aisle_id = p.aisle_b_id
LEFT JOIN aisles aa ON aa.aisle_id = p.aisle_a_id
LEFT JOIN aisles ab ON ab.aisle_id = p.aisle_b_id"""

HOURLY_DEMAND_PROFILE_SQL = _with(*_SILVER) + """,
basket AS (SELECT order_id, count(*) AS k FROM lines_enriched GROUP BY order_id)
SELECT o.order_dow, o.order_hour_of_day, count(*) AS orders, CAST(coalesce(sum(b.k), 0) AS BIGINT) AS lines,
       count(*) * 100.0 / (SELECT count(*) FROM cleaned_orders) AS order_share_pct
FROM cleaned_orders o LEFT JOIN basket b USING (order_id)
GROUP BY o.order_dow, o.order_hour_of_day"""

REJECTED_ORDER_LINES_SQL = _with(_CLEANED_ORDERS) + """,
tagged AS (
  SELECT order_id, product_id, add_to_cart_order, reordered, 'order_products_prior' AS source_file FROM order_products_prior
  UNION ALL
  SELECT order_id, product_id, add_to_cart_order, reordered, 'order_products_train' FROM order_products_train
),
reasons AS (
  SELECT t.*, CASE WHEN NOT EXISTS (SELECT 1 FROM grocery_orders o WHERE o.order_id = t.order_id) THEN 'missing_order'
                   WHEN NOT EXISTS (SELECT 1 FROM cleaned_orders c WHERE c.order_id = t.order_id) THEN 'rejected_order'
                   WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = t.product_id) THEN 'unknown_product' END AS reason
  FROM tagged t
)
SELECT * FROM reasons WHERE reason IS NOT NULL"""

_TIMELINE = """
timeline AS (
  SELECT *, total - day AS age FROM (
    SELECT *, sum(days_since_prior_order) OVER (PARTITION BY user_id ORDER BY order_number
                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS day,
           sum(days_since_prior_order) OVER (PARTITION BY user_id) AS total
    FROM cleaned_orders)
)"""

RESTOCK_REMINDERS_SQL = _with(*_SILVER, _TIMELINE) + """,
bought AS (
  SELECT l.user_id, l.product_id, any_value(l.product_name) AS product_name, count(DISTINCT l.order_id) AS purchase_orders,
         min(t.day) AS first_day, max(t.day) AS last_day, max(t.total) AS today
  FROM lines_enriched l JOIN timeline t USING (order_id) GROUP BY l.user_id, l.product_id
),
gaps AS (
  SELECT *, (last_day - first_day) / (purchase_orders - 1) AS avg_days_between, today - last_day AS days_since_purchase
  FROM bought WHERE purchase_orders >= 2
)
SELECT user_id, product_id, product_name, purchase_orders, avg_days_between, days_since_purchase,
       days_since_purchase >= avg_days_between AS due FROM gaps"""

SEGMENT_MIGRATION_SQL = _with(*_SILVER, _TIMELINE) + """,
basket AS (SELECT order_id, count(*) AS k FROM lines_enriched GROUP BY order_id),
moments AS (
  SELECT 'now' AS moment, * FROM timeline LEFT JOIN basket USING (order_id)
  UNION ALL SELECT 'before', * FROM timeline LEFT JOIN basket USING (order_id) WHERE age >= 30
),
measures AS (
  SELECT user_id, moment, arg_max(days_since_prior_order, order_number * 1000 + days_since_prior_order) AS gap, count(*) AS orders, avg(k) AS items
  FROM moments GROUP BY user_id, moment HAVING count(k) > 0
),
segments AS (
  SELECT user_id, moment,
         CASE WHEN gap <= 14 AND orders >= 30 AND items >= 15 THEN 'CHAMPIONS' WHEN gap <= 14 AND orders >= 15 THEN 'LOYAL'
              WHEN gap <= 14 THEN 'PROMISING' WHEN gap <= 21 THEN 'POTENTIAL' WHEN orders >= 30 THEN 'AT_RISK'
              WHEN orders >= 15 THEN 'NEED_ATTENTION' ELSE 'HIBERNATING' END AS segment
  FROM measures
)
SELECT n.user_id, b.segment AS previous_segment, n.segment AS current_segment
FROM segments n LEFT JOIN segments b ON b.user_id = n.user_id AND b.moment = 'before'
WHERE n.moment = 'now'"""

PLANNED_SAMPLE_SQL = f"""
WITH plan AS ({SAMPLING_PLAN_SQL})
SELECT l.order_id, l.product_id, l.add_to_cart_order, l.reordered, 42 AS sampling_seed, CAST(fraction AS DOUBLE) AS sampling_fraction
FROM (SELECT * FROM order_products_prior UNION ALL SELECT * FROM order_products_train) l, plan
WHERE l.order_id IN (
  SELECT order_id FROM grocery_orders, plan
  WHERE ('0x' || substr(md5('42:users:' || coalesce(CAST(user_id AS VARCHAR), 'null')), 1, 8))::BIGINT
        / 4294967296.0 < fraction)"""

SALES_DASHBOARD_SQL = _with(*_GOLD) + """
SELECT coalesce(nullif(concat_ws(',', CASE WHEN grouping(rfm_segment) = 0 THEN 'rfm_segment' END,
                                      CASE WHEN grouping(department_name) = 0 THEN 'department_name' END,
                                      CASE WHEN grouping(order_dow) = 0 THEN 'order_dow' END), ''), 'total') AS grouped_by,
       rfm_segment, department_name, order_dow, count(*) AS lines, count(DISTINCT order_id) AS orders,
       count(DISTINCT user_id) AS shoppers, CAST(coalesce(sum(reordered), 0) AS BIGINT) AS reorders,
       coalesce(sum(reordered), 0) / count(*) AS reorder_rate
FROM lines_enriched JOIN (SELECT user_id, rfm_segment FROM user_features) USING (user_id)
GROUP BY CUBE (rfm_segment, department_name, order_dow)"""


def _rule(table: str, column: str, rule: str, failed: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule,
       count(*) AS rows_checked, CAST({failed} AS BIGINT) AS rows_failed FROM {table}"""


def _not_null(table: str, *columns: str) -> list[str]:
    return [_rule(table, c, "not_null", f"count(*) - count({c})") for c in columns]


def _in_range(table: str, column: str, valid: str) -> str:
    return _rule(table, column, "in_range", f"count(*) FILTER (NOT ({column} {valid}))")


def _known(table: str, column: str, other: str) -> str:
    return _rule(table, column, "known", f"(SELECT count({column}) FROM {table} ANTI JOIN {other} USING ({column}))")


_LINE_TABLES = ("order_products_prior", "order_products_train")

DATA_QUALITY_SQL = "\nUNION ALL\n".join([
    *[_rule(t, "*", "not_repeated", f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))")
      for t in ("departments", "aisles", "products", "grocery_orders", *_LINE_TABLES)],
    *[_rule(t, k, "unique", f"count({k}) - count(DISTINCT {k})")
      for t, k in (("departments", "department_id"), ("aisles", "aisle_id"), ("products", "product_id"), ("grocery_orders", "order_id"))],
    *_not_null("departments", "department_id", "department"),
    *_not_null("aisles", "aisle_id", "aisle"),
    *_not_null("products", "product_id", "product_name", "aisle_id", "department_id"),
    *_not_null("grocery_orders", "order_id", "user_id", "eval_set", "order_number", "order_dow", "order_hour_of_day"),
    _rule("grocery_orders", "days_since_prior_order", "not_null",
          "count(*) FILTER (days_since_prior_order IS NULL AND order_number IS DISTINCT FROM 1)"),
    _in_range("grocery_orders", "order_number", ">= 1"),
    _in_range("grocery_orders", "order_dow", "BETWEEN 0 AND 6"),
    _in_range("grocery_orders", "order_hour_of_day", "BETWEEN 0 AND 23"),
    _in_range("grocery_orders", "days_since_prior_order", "BETWEEN 0 AND 30"),
    _known("products", "aisle_id", "aisles"),
    _known("products", "department_id", "departments"),
    *[sql for t in _LINE_TABLES for sql in (
        *_not_null(t, "order_id", "product_id", "add_to_cart_order", "reordered"),
        _in_range(t, "add_to_cart_order", ">= 1"), _in_range(t, "reordered", "BETWEEN 0 AND 1"),
        _known(t, "order_id", "grocery_orders"), _known(t, "product_id", "products"))],
])
