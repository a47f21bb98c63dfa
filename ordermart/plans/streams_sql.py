"""DuckDB SQL batch queries that reproduce the final results of the streaming queries."""

from ordermart.plans.sales_sql import (
    FEED_CTES,
    CUSTOMER_AS_OF_JOIN,
    CUSTOMER_VERSION_CTES,
    day,
    title,
    build_validity_columns_sql,
)

_CUSTOMER_ORDER_WINDOW = "PARTITION BY customer_id ORDER BY order_date, feed_id"

STREAM_MONTHLY_REVENUE = f"""WITH {FEED_CTES}
SELECT strftime(order_date_key, '%Y-%m') AS sales_month, count(DISTINCT order_id) AS order_count,
    sum(usd)::DOUBLE AS total_revenue_usd
FROM last_lines WHERE status = 'Delivered' GROUP BY 1"""

STREAM_ORDER_STATE = f"""WITH {FEED_CTES}
SELECT order_id, feed_id, updated_at, status, customer_id,
    count(*) OVER (PARTITION BY order_id) AS copy_count,
    min(batch_date) OVER (PARTITION BY order_id) AS first_batch_date
FROM copies WHERE order_id IS NOT NULL
QUALIFY 1 = row_number()
    OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, feed_id DESC)"""

STREAM_STATUS_WINDOWS = f"""WITH {FEED_CTES}
SELECT {day("updated_at")} - back::INT AS window_start, coalesce(channel, 'Unknown') AS channel,
    coalesce(status, 'Unknown') AS status, count(*) AS update_count
FROM (SELECT *, unnest(range(7)) AS back FROM copies)
WHERE updated_at IS NOT NULL AND order_id IS NOT NULL GROUP BY 1, 2, 3"""

STREAM_QUALITY_MONITOR = f"""WITH {FEED_CTES}
SELECT c.batch_date, count(DISTINCT feed_id) AS copy_count,
    count(DISTINCT feed_id) FILTER (c.order_id IS NULL) AS null_id_count,
    count(line_pos) AS line_count,
    count(*) FILTER (category != {title("category")}) AS casing_drift,
    count(*) FILTER (unit_price IS NULL AND product_id != '') AS missing_price
FROM copies c LEFT JOIN feed_lines USING (feed_id) GROUP BY 1"""

STREAM_CUSTOMER_HISTORY = f"""WITH {FEED_CTES},
starts AS (
    SELECT * FROM (SELECT customer_id, customer_segment AS segment, order_date, feed_id FROM copies)
    WHERE COLUMNS(*) IS NOT NULL
    QUALIFY segment IS DISTINCT FROM lag(segment) OVER ({_CUSTOMER_ORDER_WINDOW}))
SELECT customer_id, row_number() OVER ({_CUSTOMER_ORDER_WINDOW}) AS version_no, segment,
    {build_validity_columns_sql("order_date", _CUSTOMER_ORDER_WINDOW)}
FROM starts"""

STREAM_SEGMENT_LOOKUP = f"""WITH {FEED_CTES}, {CUSTOMER_VERSION_CTES}
SELECT feed_id, order_id, f.customer_id, customer_segment AS feed_segment,
    segment AS stored_segment,
    coalesce(customer_segment != segment, false) AS differs
FROM (SELECT *, {day("order_date")} AS order_date_key FROM copies) f {CUSTOMER_AS_OF_JOIN}"""
