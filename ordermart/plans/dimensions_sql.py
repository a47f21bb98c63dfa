"""DuckDB reference SQL for the dimension queries."""

from ordermart.plans.sales_sql import (
    FACT_CTES,
    CUSTOMER_AS_OF_JOIN,
    PRODUCT_CTES,
    CUSTOMER_VERSION_CTES,
    clean,
    title,
    build_validity_columns_sql,
    build_customer_versions_sql,
)

DIMENSION_BUILD = f"""WITH {FACT_CTES}, {CUSTOMER_VERSION_CTES}
SELECT line_id, order_id, f.customer_id, product_id, order_date_key AS order_date,
    usd::DOUBLE AS line_revenue_usd, status, channel, customer_key
FROM facts f {CUSTOMER_AS_OF_JOIN}"""

WAREHOUSE_GEOGRAPHY_UPGRADE = f"""WITH {FACT_CTES},
versions AS ({build_customer_versions_sql("order_headers", "region", "city", "country")})
SELECT region, country, city, count(customer_key) AS version_count,
    count(*) FILTER (is_current = 1) AS current_customers,
    coalesce(sum(back_then), 0)::DOUBLE AS historical_revenue,
    coalesce(sum(today), 0)::DOUBLE AS current_revenue
FROM (
    FROM versions
    UNION ALL BY NAME SELECT region, country, city, usd AS back_then FROM delivered f {CUSTOMER_AS_OF_JOIN}
    UNION ALL BY NAME SELECT region, country, city, usd AS today
    FROM delivered LEFT JOIN (FROM versions WHERE is_current = 1) USING (customer_id)
    UNION ALL BY NAME SELECT 0 AS today)
GROUP BY ALL"""

DIM_DATE = f"""WITH {FACT_CTES}
SELECT DISTINCT order_date_key AS date_key, order_date_key AS full_date,
    month(date_key)::INT AS month, quarter(date_key)::INT AS quarter, year(date_key)::INT AS year
FROM facts WHERE order_date_key IS NOT NULL"""

CATEGORY_CLEANUP = f"""
SELECT raw_category, {clean("raw_category")} AS category,
    coalesce(raw_category != {title("raw_category")}, false) AS casing_drift, line_count
FROM (SELECT category AS raw_category, count(*) AS line_count FROM order_lines GROUP BY ALL)"""

DIM_PRODUCT = f"WITH {PRODUCT_CTES} SELECT * FROM products"

DIM_PRODUCT_FROM_FACTS = """
SELECT DISTINCT product_id, product_id AS product_name, 'Unknown' AS category
FROM legacy_facts WHERE product_id IS NOT NULL"""

DIM_CUSTOMER_SCD2 = build_customer_versions_sql("order_headers")

DIM_CUSTOMER_GEOGRAPHY = build_customer_versions_sql(
    "order_headers", "region", "city", "country"
)

DIM_CUSTOMER_ON_CHANGE = f"""WITH
seen AS (
    SELECT customer_id, customer_full_name AS full_name, customer_segment AS segment, order_date,
        order_id
    FROM order_headers),
marked AS (
    SELECT *, [full_name, segment] IS DISTINCT FROM lag([full_name, segment])
        OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS opens
    FROM seen WHERE COLUMNS(*) IS NOT NULL),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY customer_id ORDER BY order_date, order_id)::BIGINT
        AS version_no
    FROM marked)
SELECT customer_id, version_no, full_name, segment,
    {build_validity_columns_sql("min(order_date)", "PARTITION BY customer_id ORDER BY version_no")},
    count(*) AS order_count
FROM numbered GROUP BY customer_id, version_no, full_name, segment"""

CUSTOMERS_CURRENT = f"""WITH {CUSTOMER_VERSION_CTES}
SELECT customer_id, full_name, segment, effective_date FROM versions WHERE is_current = 1"""

CUSTOMERS_AS_OF = f"""WITH {CUSTOMER_VERSION_CTES}
SELECT customer_id, full_name, segment, effective_date, expiration_date FROM versions
WHERE effective_date <= '2024-06-30'
QUALIFY customer_key = max(customer_key) OVER (PARTITION BY customer_id)"""

CUSTOMER_PREVIOUS_SEGMENT = f"""WITH {CUSTOMER_VERSION_CTES}
SELECT customer_id, segment,
    lag(segment) OVER (PARTITION BY customer_id ORDER BY customer_key) AS previous_segment,
    effective_date
FROM versions QUALIFY is_current = 1"""

LEGACY_VERSION_LOOKUP = f"""WITH versions AS (FROM legacy_customers)
SELECT fact_sales_id, f.customer_id, order_date_key, min(v.customer_key) AS customer_key,
    first(segment ORDER BY v.customer_key) AS segment, count(v.customer_key) AS match_count
FROM legacy_facts f {CUSTOMER_AS_OF_JOIN} GROUP BY ALL"""

LEGACY_CUSTOMERS_MENDED = """
SELECT * EXCLUDE (holds, next_start) REPLACE ((holds AND next_start IS NULL)::INT AS is_current,
    if(holds, next_start, effective_date) - 1 AS expiration_date)
FROM (
    SELECT *, customer_id IS NOT NULL AND effective_date IS NOT NULL
            AND customer_key = min(customer_key) OVER (PARTITION BY customer_id, effective_date)
            AS holds,
        (SELECT min(effective_date) FROM legacy_customers later
            WHERE later.customer_id = v.customer_id AND later.effective_date > v.effective_date)
            AS next_start
    FROM legacy_customers v)"""
