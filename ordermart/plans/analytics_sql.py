"""DuckDB reference SQL for the analytics queries."""

from ordermart.plans.facts_sql import ORDER_TOTALS
from ordermart.plans.sales_sql import (
    FACT_CTES,
    CUSTOMER_AS_OF_JOIN,
    PRODUCT_CTES,
    CUSTOMER_VERSION_CTES,
    day,
)

_ITEMS = f"""{FACT_CTES},
items AS (SELECT DISTINCT order_id, product_id FROM delivered WHERE product_id != ''),
baskets AS (SELECT count(DISTINCT order_id) AS total FROM items)"""

SEGMENT_RESTATEMENT = f"""WITH {FACT_CTES}, {CUSTOMER_VERSION_CTES},
views AS (
    SELECT order_date_key, segment, usd AS historical, 0 AS today FROM delivered f {CUSTOMER_AS_OF_JOIN}
    UNION ALL SELECT order_date_key, segment, 0, usd
    FROM delivered LEFT JOIN current_versions USING (customer_id))
SELECT year(order_date_key)::INT AS year, quarter(order_date_key)::INT AS quarter,
    coalesce(segment, 'Unknown') AS segment, sum(historical)::DOUBLE AS historical_revenue,
    sum(today)::DOUBLE AS current_revenue
FROM views WHERE order_date_key IS NOT NULL GROUP BY 1, 2, 3"""

SEGMENT_MIGRATION = f"""WITH {CUSTOMER_VERSION_CTES}
SELECT year(b.effective_date)::INT AS year, a.segment AS from_segment, b.segment AS to_segment,
    count(*) AS move_count, count(DISTINCT a.customer_id) AS customer_count,
    avg(b.effective_date - a.effective_date) AS avg_days_before
FROM versions a JOIN versions b ON b.customer_key = a.customer_key + 1
WHERE a.customer_id = b.customer_id AND a.segment != b.segment GROUP BY ALL"""

SEGMENT_HEADCOUNT_MONTHLY = f"""WITH {CUSTOMER_VERSION_CTES},
month_ends AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min({day("order_date")})),
        max({day("order_date")}), INTERVAL 1 MONTH))) AS month_end
    FROM order_headers)
SELECT month_end, segment, count(*) AS customer_count FROM month_ends
JOIN versions ON month_end BETWEEN effective_date AND coalesce(expiration_date, 'infinity')
GROUP BY ALL"""

CATEGORY_TOP_PRODUCTS = f"""WITH {FACT_CTES}, {PRODUCT_CTES},
yearly AS (
    SELECT year(order_date_key)::INT AS year, product_id, sum(usd) AS amount
    FROM delivered WHERE order_date_key IS NOT NULL GROUP BY ALL)
SELECT year, category,
    row_number() OVER (PARTITION BY year, category ORDER BY amount DESC, product_id)::INT
        AS position,
    product_id, product_name, amount::DOUBLE AS revenue,
    100 * revenue / nullif(sum(amount) OVER (PARTITION BY year, category), 0) AS pct_of_category
FROM yearly JOIN products USING (product_id) QUALIFY position <= 3"""

REVENUE_GROWTH = f"""WITH {FACT_CTES},
monthly AS (
    SELECT product_id, date_trunc('month', order_date_key) AS month, sum(usd) AS amount
    FROM delivered WHERE order_date_key IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL)
SELECT m.product_id, strftime(m.month, '%Y-%m') AS sales_month, m.amount::DOUBLE AS revenue,
    a.amount::DOUBLE AS previous_month_revenue, b.amount::DOUBLE AS previous_year_revenue,
    sum(m.amount) OVER (PARTITION BY m.product_id, year(m.month) ORDER BY m.month)::DOUBLE
        AS ytd_revenue
FROM monthly m
LEFT JOIN monthly a ON a.product_id = m.product_id AND a.month = m.month - INTERVAL 1 MONTH
LEFT JOIN monthly b ON b.product_id = m.product_id AND b.month = m.month - INTERVAL 12 MONTH"""

CUSTOMER_COHORTS = f"""WITH {FACT_CTES},
aged AS (
    SELECT *, date_trunc('month', min(order_date_key) OVER (PARTITION BY customer_id)) AS cohort
    FROM delivered WHERE order_date_key IS NOT NULL AND customer_id IS NOT NULL),
sizes AS (SELECT cohort, count(DISTINCT customer_id) AS size FROM aged GROUP BY 1)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
    date_diff('month', cohort, order_date_key)::INT AS months_since,
    count(DISTINCT customer_id) AS customer_count, sum(usd)::DOUBLE AS revenue,
    customer_count / max(size) AS retention
FROM aged JOIN sizes USING (cohort) GROUP BY 1, 2"""

PRODUCT_PARETO = f"""WITH {FACT_CTES}
SELECT product_id, sum(usd)::DOUBLE AS revenue, row_number() OVER best_first AS position,
    100 * (sum(sum(usd)) OVER best_first)::DOUBLE / sum(sum(usd)) OVER () AS cumulative_pct
FROM delivered WHERE product_id IS NOT NULL GROUP BY 1 HAVING sum(usd) > 0
WINDOW best_first AS (ORDER BY sum(usd) DESC, product_id)"""

CATEGORY_DISCOUNTS_RETURNS = f"""WITH {FACT_CTES}, {PRODUCT_CTES}
SELECT coalesce(p.category, 'Unknown') AS category, coalesce(channel, 'Unknown') AS channel,
    sum(quantity * unit_price_local * exchange_rate_usd)::DOUBLE AS gross_usd,
    sum(quantity * unit_price_local * exchange_rate_usd * discount_pct * 0.01)::DOUBLE
        AS discount_usd,
    sum(if(status = 'Delivered', usd, 0))::DOUBLE AS delivered_usd,
    sum(if(status = 'Returned', usd, 0))::DOUBLE AS returned_usd,
    sum(if(status = 'Cancelled', usd, 0))::DOUBLE AS cancelled_usd,
    sum(if(status IN ('Delivered', 'Returned', 'Cancelled'), 0, usd))::DOUBLE AS other_usd
FROM facts LEFT JOIN products p USING (product_id) GROUP BY 1, 2"""

SALES_REP_RANKING = f"""WITH {FACT_CTES}
SELECT year, quarter, sales_rep_id,
    any_value(sales_rep_name ORDER BY order_date DESC, order_id DESC) AS sales_rep_name,
    count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count,
    sum(usd)::DOUBLE AS revenue,
    dense_rank() OVER (PARTITION BY year, quarter ORDER BY sum(usd) DESC) AS revenue_rank
FROM (
    SELECT *, year(order_date_key)::INT AS year, quarter(order_date_key)::INT AS quarter
    FROM delivered WHERE order_date IS NOT NULL AND sales_rep_id IS NOT NULL)
GROUP BY 1, 2, 3"""

GEOGRAPHY_ROLLUP = f"""
SELECT CASE WHEN region IS NULL THEN 'total' WHEN country IS NULL THEN 'region'
        WHEN city IS NULL THEN 'country' ELSE 'city' END AS level,
    region, country, city, count(*) AS order_count, count(DISTINCT customer_id) AS customer_count,
    fsum(revenue_usd) AS revenue, fsum(shipping_usd) AS shipping_usd
FROM (
    SELECT *, coalesce(customer_region, 'Unknown') AS region,
        coalesce(customer_country, 'Unknown') AS country, coalesce(customer_city, 'Unknown') AS city
    FROM order_headers JOIN ({ORDER_TOTALS}) USING (order_id, status) WHERE status = 'Delivered')
GROUP BY ROLLUP (region, country, city) HAVING count(*) > 0"""

BASKET_PAIRS = f"""WITH {_ITEMS},
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS orders FROM items)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
    a.orders AS orders_a, b.orders AS orders_b,
    count(*) * (FROM baskets) / (a.orders * b.orders) AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2, 4, 5 HAVING count(*) >= 3"""

FREQUENT_BUNDLES = f"""WITH RECURSIVE {_ITEMS},
contained (order_id, products) AS (
    SELECT order_id, [product_id] FROM items
    UNION ALL
    SELECT order_id, list_append(products, product_id) FROM contained JOIN items USING (order_id)
    WHERE product_id > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, product_id)
        >= (SELECT greatest(ceil(total / 1000), 5) FROM baskets))
SELECT products, len(products)::INT AS product_count, count(*) AS order_count
FROM contained WHERE len(products) > 1 GROUP BY 1"""

CATEGORY_LABEL_GROUPS = f"""WITH RECURSIVE {PRODUCT_CTES},
uses AS (SELECT DISTINCT * FROM labelled
    WHERE product_id != '' AND category NOT IN ('Unknown', '')),
links AS (
    SELECT DISTINCT a.category AS member, b.category AS neighbour
    FROM uses a JOIN uses b USING (product_id)),
reached (category, member) AS (
    SELECT category, category FROM uses
    UNION SELECT category, neighbour FROM reached JOIN links USING (member)),
counts AS (SELECT category, count(*) AS product_count FROM uses GROUP BY 1)
SELECT own.category, own.product_count,
    first(member ORDER BY other.product_count DESC, member) AS group_label, count(*) AS group_size
FROM counts own JOIN reached USING (category) JOIN counts other ON other.category = member
GROUP BY 1, 2"""
