"""DuckDB SQL equivalents of the report and dashboard queries."""

from ordermart.plans.ingest_sql import EXPORTS
from ordermart.plans.sales_sql import (
    FACT_CTES,
    CUSTOMER_AS_OF_JOIN,
    PRODUCT_CTES,
    CUSTOMER_VERSION_CTES,
    dollars,
    share,
    build_customer_versions_sql,
)

_REVENUE_SHARE_EXPR = share("sum(usd)", "sum(sum(usd)) OVER ()")

# CTEs for the four published reports. They depend on `delivered`, `products` and `current_versions`.
REPORT_CTES = f"""
by_month AS (
    SELECT strftime(order_date_key, '%Y-%m') AS sales_month, sum(usd) AS amount
    FROM delivered GROUP BY ALL),
by_product AS (
    SELECT product_id, p.product_name, sum(usd) AS amount, {_REVENUE_SHARE_EXPR} AS pct_share
    FROM delivered LEFT JOIN products p USING (product_id) GROUP BY 1, 2),
by_segment AS (
    SELECT coalesce(segment, 'Unknown') AS segment, coalesce(channel, 'Unknown') AS channel,
        sum(usd) AS amount
    FROM delivered LEFT JOIN current_versions USING (customer_id) GROUP BY 1, 2),
by_customer AS (
    SELECT customer_id, full_name, count(DISTINCT order_id) AS order_count, sum(usd) AS amount,
        dense_rank() OVER (ORDER BY sum(usd) DESC) AS revenue_rank
    FROM delivered LEFT JOIN current_versions USING (customer_id) GROUP BY 1, 2),
stacked AS (
    SELECT 'monthly_revenue' AS report, sales_month AS item, NULL AS detail, amount AS revenue,
        NULL AS pct_share, NULL AS order_count, NULL AS revenue_rank FROM by_month
    UNION ALL SELECT 'top_products', *, NULL, NULL FROM by_product
    UNION ALL SELECT 'revenue_by_segment_channel', *, NULL, NULL, NULL FROM by_segment
    UNION ALL SELECT 'customer_rank', customer_id, full_name, amount, NULL, order_count,
        revenue_rank
    FROM by_customer)"""

_WITH_CLAUSE = (
    f"WITH {FACT_CTES}, {PRODUCT_CTES}, {CUSTOMER_VERSION_CTES}, {REPORT_CTES}"
)

MONTHLY_REVENUE = f"""{_WITH_CLAUSE}
SELECT sales_month, amount::DOUBLE AS total_revenue_usd FROM by_month ORDER BY 1 NULLS FIRST"""

MONTHLY_REVENUE_ALL_YEARS = f"""WITH {FACT_CTES}
SELECT strftime(order_date_key, '%Y-%m') AS sales_month, sum(usd)::DOUBLE AS total_revenue_usd
FROM (
    SELECT order_date_key, usd FROM delivered
    UNION ALL SELECT order_date_key, line_revenue_usd
    FROM legacy_facts ANTI JOIN order_headers USING (order_id) WHERE status = 'Delivered')
GROUP BY 1 ORDER BY 1 NULLS FIRST"""

TOP_PRODUCTS = f"""{_WITH_CLAUSE}
SELECT product_id, product_name, amount::DOUBLE AS revenue, pct_share
FROM by_product ORDER BY amount DESC"""

REVENUE_BY_SEGMENT_CHANNEL = f"""{_WITH_CLAUSE}
SELECT segment, channel, amount::DOUBLE AS revenue FROM by_segment ORDER BY amount DESC"""

CUSTOMER_RANK = f"""{_WITH_CLAUSE}
SELECT customer_id, full_name, order_count, amount::DOUBLE AS total_revenue, revenue_rank
FROM by_customer ORDER BY amount DESC"""

PRODUCT_SHARE_ALL_STATUSES = f"""WITH {FACT_CTES}
SELECT product_id, sum(usd)::DOUBLE AS product_revenue, {_REVENUE_SHARE_EXPR} AS pct_share
FROM facts GROUP BY 1"""

REVENUE_BY_HISTORICAL_SEGMENT = f"""WITH {FACT_CTES}, {CUSTOMER_VERSION_CTES}
SELECT coalesce(segment, 'Unknown') AS segment, coalesce(channel, 'Unknown') AS channel,
    sum(usd)::DOUBLE AS revenue
FROM delivered f {CUSTOMER_AS_OF_JOIN} GROUP BY 1, 2"""

DATE_DRILLDOWN = f"""WITH {FACT_CTES}
SELECT CASE WHEN y IS NULL THEN 'total' WHEN q IS NULL THEN 'year' WHEN m IS NULL THEN 'quarter'
        ELSE 'month' END AS level,
    y::INT AS year, q::INT AS quarter, m::INT AS month, sum(usd)::DOUBLE AS revenue,
    count(DISTINCT order_id) AS order_count
FROM (
    SELECT *, year(order_date_key) AS y, quarter(order_date_key) AS q, month(order_date_key) AS m
    FROM delivered WHERE order_date_key IS NOT NULL)
GROUP BY ROLLUP (y, q, m) HAVING count(*) > 0"""

HISTORY_REPORT_EXPORT = f"""WITH {EXPORTS},
delivered AS (FROM loaded_lines WHERE status = 'Delivered'),
versions AS ({build_customer_versions_sql("loaded_orders")}),
periods AS (
    SELECT order_id, usd, unnest(['total', 'year', 'quarter', 'month']) AS item,
        unnest([NULL, strftime(d, '%Y'), strftime(d, '%Y-Q') || quarter(d), strftime(d, '%Y-%m')])
            AS detail
    FROM (SELECT order_id, usd, order_date_key AS d FROM delivered) WHERE d IS NOT NULL)
SELECT 'revenue_by_historical_segment' AS report, coalesce(segment, 'Unknown') AS item,
    coalesce(channel, 'Unknown') AS detail, sum(usd)::DOUBLE AS revenue
FROM delivered f {CUSTOMER_AS_OF_JOIN} GROUP BY 2, 3
UNION ALL BY NAME SELECT 'date_drilldown' AS report, item, detail, sum(usd)::DOUBLE AS revenue,
    count(DISTINCT order_id) AS order_count
FROM periods GROUP BY 2, 3
UNION ALL BY NAME SELECT 'customers_as_of' AS report, customer_id AS item, segment AS detail,
    full_name, effective_date, expiration_date
FROM versions WHERE '2024-06-30' BETWEEN effective_date AND coalesce(expiration_date, 'infinity')"""

TOP_TEN_PRODUCTS = f"""{_WITH_CLAUSE}
SELECT row_number() OVER (ORDER BY amount DESC, product_id NULLS FIRST)::INT AS position,
    product_id, product_name, amount::DOUBLE AS revenue, {dollars("amount")} AS revenue_label,
    printf('%.2f%%', coalesce(pct_share, 0)) AS share_label
FROM by_product QUALIFY position <= 10"""

TOP_TEN_CUSTOMERS = f"""{_WITH_CLAUSE}
SELECT row_number() OVER (ORDER BY amount DESC, customer_id NULLS FIRST)::INT AS position,
    customer_id, full_name, amount::DOUBLE AS total_revenue
FROM by_customer QUALIFY position <= 10"""

SEGMENT_CHANNEL_PIVOT = f"""{_WITH_CLAUSE},
shown AS (SELECT * FROM by_segment WHERE segment != '' AND channel != ''),
segments AS (SELECT segment, rank() OVER (ORDER BY segment)::INT AS segment_pos
    FROM shown GROUP BY 1),
channels AS (
    SELECT channel, rank() OVER (ORDER BY max(amount) DESC, channel)::INT AS channel_pos
    FROM by_segment SEMI JOIN shown USING (channel) GROUP BY 1),
grid AS (SELECT *, unnest((SELECT list(channel) FROM channels)) AS channel FROM segments)
SELECT segment, channel, coalesce(amount, 0)::DOUBLE AS revenue, segment_pos, channel_pos
FROM grid JOIN channels USING (channel) LEFT JOIN shown USING (segment, channel)"""

SEGMENT_TOTALS = f"""{_WITH_CLAUSE}
SELECT if(segment = '', 'Unknown', segment) AS segment, sum(amount)::DOUBLE AS revenue
FROM by_segment GROUP BY 1"""

CUSTOMER_LEADERBOARD = f"""{_WITH_CLAUSE}
SELECT customer_id,
    '#' || revenue_rank || ' ' || coalesce(nullif(full_name, ''), customer_id) AS label,
    order_count, amount::DOUBLE AS total_revenue, {dollars("amount")} AS revenue_label
FROM by_customer WHERE (customer_id != '' OR full_name != '') AND (amount > 0 OR order_count > 0)
ORDER BY amount DESC"""

REPORT_TOTALS = f"""{_WITH_CLAUSE},
shown AS (SELECT * FROM stacked WHERE report != 'customer_rank' OR item != '' OR detail != '')
SELECT report, count(revenue) AS row_count, coalesce(sum(revenue), 0)::DOUBLE AS total_revenue,
    abs(coalesce(sum(revenue), 0) - (SELECT coalesce(sum(amount), 0) FROM by_month)) <= 0.005
        AS matches_monthly
FROM (VALUES ('monthly_revenue'), ('top_products'), ('revenue_by_segment_channel'),
    ('customer_rank')) panels (report)
LEFT JOIN shown USING (report) GROUP BY report"""

REPORT_EXPORT = (
    f"{_WITH_CLAUSE} SELECT * REPLACE (revenue::DOUBLE AS revenue) FROM stacked"
)

DASHBOARD_REFRESH = f"""{_WITH_CLAUSE}
SELECT total::DOUBLE AS total_revenue, {dollars("total")} AS revenue_label,
    (SELECT if(count(*) = 0, '—', first(coalesce(nullif(product_name, ''), product_id)
        ORDER BY amount DESC, product_id NULLS FIRST)) FROM by_product) AS top_product,
    coalesce((SELECT if(segment = '', 'Unknown', segment) FROM by_segment
        GROUP BY 1 ORDER BY sum(amount) DESC, 1 LIMIT 1), '—') AS top_segment,
    coalesce((SELECT coalesce(nullif(full_name, ''), customer_id) FROM by_customer
        WHERE customer_id != '' OR full_name != '' ORDER BY amount DESC, customer_id LIMIT 1), '—')
        AS top_customer
FROM (SELECT coalesce(sum(amount), 0) AS total FROM by_month)"""
