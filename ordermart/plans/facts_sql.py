"""DuckDB reference SQL for the fact queries."""

from ordermart.plans.sales_sql import (
    FACT_CTES,
    MEASURE_COLUMNS,
    PRODUCT_CTES,
    CUSTOMER_VERSION_CTES,
)

_KEYED_MODEL = """order_id, product_id, customer_id, order_date_key,
    (usd + shipping_cost_usd)::DOUBLE AS total_order_line_value_usd"""

# Omits `fact_sales_id`, which may be any unique positive number.
FACT_SALES_BUILD = f"""WITH {FACT_CTES}
SELECT line_id, order_id, customer_id, product_id, order_date_key, {MEASURE_COLUMNS}, status, channel
FROM facts"""

FACT_HASH_KEY_MODEL = f"""WITH {FACT_CTES}
SELECT line_id,
    md5(array_to_string([coalesce(part, '_dbt_utils_surrogate_key_null_')
        FOR part IN [order_id, product_id, customer_id, order_date_key::VARCHAR]], '-'))
        AS fact_sales_id,
    {_KEYED_MODEL}
FROM facts"""

FACT_SEQUENCE_KEY = f"""WITH {FACT_CTES}
SELECT line_id,
    row_number() OVER (ORDER BY order_id, product_id NULLS FIRST, customer_id NULLS FIRST,
        order_date_key NULLS FIRST, line_id) AS fact_sales_id,
    {_KEYED_MODEL}
FROM facts"""

ORDER_TOTALS = f"""WITH {FACT_CTES}
SELECT order_id, h.status, count(line_id) AS line_count,
    count(DISTINCT product_id) AS product_count,
    coalesce(sum(usd), 0)::DOUBLE AS revenue_usd, shipping::DOUBLE AS shipping_usd,
    (coalesce(sum(usd), 0) + shipping)::DOUBLE AS order_value_usd
FROM (
    SELECT *, coalesce(shipping_cost, 0) * if(upper(currency) = 'EUR', 1.08, 1) AS shipping
    FROM order_headers) h
LEFT JOIN facts USING (order_id)
GROUP BY order_id, h.status, shipping"""

STAR_FLAT_EXTRACT = f"""WITH {FACT_CTES}, {PRODUCT_CTES}, {CUSTOMER_VERSION_CTES}
SELECT line_id, order_id, order_date_key AS full_date, year(full_date)::INT AS year,
    quarter(full_date)::INT AS quarter, month(full_date)::INT AS month, product_id, p.product_name,
    p.category, customer_id, full_name, segment, status, channel, usd::DOUBLE AS line_revenue_usd
FROM facts LEFT JOIN products p USING (product_id) LEFT JOIN current_versions USING (customer_id)"""
