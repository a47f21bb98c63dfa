"""DuckDB SQL equivalents of the data quality queries."""

from ordermart.plans.sales_sql import FACT_CTES, FEED_CTES, PRODUCT_CTES, title

DQ_CATEGORY_CONFLICTS = f"""WITH {PRODUCT_CTES}
SELECT product_id, list_sort(list(DISTINCT category)) AS category_variants,
    count(DISTINCT category)::INT AS variant_count
FROM labelled GROUP BY 1 HAVING variant_count > 1"""

DEDUPE_LINES = """
SELECT line_id, order_id, product_id, quantity, unit_price, discount_pct,
    if(order_id IS NULL, 0, count(*) OVER alike - 1) AS removed_count
FROM order_lines WINDOW alike AS (PARTITION BY order_id, product_id, unit_price)
QUALIFY order_id IS NULL OR line_id = min(line_id) OVER alike"""

DQ_DUPLICATE_IMPACT = f"""WITH {FACT_CTES}
SELECT strftime(order_date_key, '%Y-%m') AS sales_month,
    count(*) - count(removed_count) AS duplicate_lines, sum(usd)::DOUBLE AS revenue_as_loaded,
    (sum(usd) FILTER (removed_count IS NOT NULL))::DOUBLE AS revenue_deduplicated
FROM delivered LEFT JOIN ({DEDUPE_LINES}) USING (line_id) GROUP BY 1"""

DQ_CURRENCY_EXPOSURE = f"""WITH {FACT_CTES}
SELECT currency, currency IN ('USD', 'EUR') AS is_rated,
    exchange_rate_usd::DOUBLE AS exchange_rate_usd, count(DISTINCT order_id) AS order_count,
    sum(line_revenue_local)::DOUBLE AS revenue_local, sum(usd)::DOUBLE AS revenue_usd
FROM delivered GROUP BY ALL"""

DQ_KEY_INTEGRITY = f"""WITH {FEED_CTES},
faults (rule, key_value) AS (
    SELECT 'line_null_order', order_id FROM order_lines WHERE order_id IS NULL
    UNION ALL SELECT 'line_unknown_order', order_id
    FROM order_lines ANTI JOIN order_headers USING (order_id) WHERE order_id IS NOT NULL
    UNION ALL SELECT 'feed_null_order', order_id FROM copies WHERE order_id IS NULL
    UNION ALL SELECT 'feed_repeated_order', order_id FROM copies WHERE order_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY order_id, batch_date) > 1
    UNION ALL SELECT 'fact_unknown_customer', customer_id
    FROM legacy_facts ANTI JOIN legacy_customers USING (customer_id) WHERE customer_id IS NOT NULL
    UNION ALL SELECT 'customer_several_current', customer_id
    FROM legacy_customers WHERE is_current = 1 AND customer_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY customer_id) > 1)
SELECT *, count(*) AS row_count FROM faults GROUP BY ALL"""

DQ_CURRENCY_DISCOUNT = """
SELECT if(currency != '', 'currency_unrated', 'currency_missing') AS rule, order_id,
    NULL AS line_id, currency, NULL AS discount_pct
FROM order_headers WHERE upper(coalesce(currency, '')) NOT IN ('USD', 'EUR')
UNION ALL SELECT if(discount_pct IS NULL, 'discount_missing', 'discount_out_of_range'), order_id,
    line_id, NULL, discount_pct
FROM order_lines WHERE discount_pct IS NULL OR discount_pct < 0 OR discount_pct > 100"""

DQ_VERSION_INTERVALS = """WITH
spans AS (
    SELECT customer_key, customer_id, effective_date AS lo,
        coalesce(expiration_date, '9999-12-31') AS hi
    FROM legacy_customers WHERE lo <= hi),
overlapping AS (
    SELECT a.customer_key FROM spans a JOIN spans b USING (customer_id)
    WHERE a.customer_key != b.customer_key AND a.lo <= b.hi AND b.lo <= a.hi),
days AS (
    SELECT customer_id, unnest(range(min(lo), max(lo), INTERVAL 1 DAY))::DATE AS day
    FROM spans GROUP BY 1),
gaps AS (
    SELECT d.customer_id, count(*) AS uncovered FROM days d
    ANTI JOIN spans s ON s.customer_id = d.customer_id AND day BETWEEN lo AND hi GROUP BY 1)
SELECT customer_id, count(*) AS version_count, count(*) FILTER (is_current = 1) AS current_count,
    count(*) FILTER (customer_key NOT IN (SELECT customer_key FROM spans)) AS empty_count,
    count(*) FILTER (customer_key IN (FROM overlapping)) AS overlap_count,
    coalesce(max(uncovered), 0) AS gap_days
FROM legacy_customers LEFT JOIN gaps USING (customer_id) WHERE customer_id IS NOT NULL
GROUP BY 1 HAVING current_count != 1 OR empty_count + overlap_count + gap_days > 0"""

DQ_MONTHLY_SCORECARD = f"""WITH {FACT_CTES}
SELECT strftime(order_date_key, '%Y-%m') AS sales_month, count(*) AS line_count,
    count(*) FILTER (category != {title("category")}) AS casing_drift,
    count(*) FILTER (product_id IN (SELECT product_id FROM ({DQ_CATEGORY_CONFLICTS})))
        AS category_conflict,
    count(*) FILTER (unit_price IS NULL AND product_id != '') AS missing_price,
    count(*) - count(DISTINCT (order_id, product_id, unit_price)) AS duplicate_line,
    count(*) FILTER (order_id NOT IN (
        SELECT order_id FROM order_headers WHERE upper(currency) IN ('USD', 'EUR')))
        AS bad_currency,
    count(*) FILTER (line_id NOT IN (
        SELECT line_id FROM order_lines WHERE discount_pct BETWEEN 0 AND 100)) AS bad_discount
FROM facts GROUP BY 1"""

DQ_PRICE_OUTLIERS = """
SELECT line_id, order_id, product_id, price::DOUBLE AS unit_price, usual::DOUBLE AS median_price
FROM (
    SELECT *, unit_price::DECIMAL(20, 6) AS price,
        median(price) OVER (PARTITION BY product_id) AS usual
    FROM order_lines WHERE product_id IS NOT NULL AND unit_price > 0)
WHERE price > 2 * usual OR 2 * price < usual"""

MISSING_PRICE_REVIEW = """
SELECT l.line_id, l.order_id, l.product_id, p.line_id AS source_line_id,
    p.unit_price::DOUBLE AS last_price,
    coalesce(nullif(l.quantity, 0), 1) * last_price * (1 - coalesce(l.discount_pct, 0) / 100)
        AS revenue_at_stake
FROM (FROM order_lines WHERE unit_price IS NULL AND product_id != '') l
ASOF LEFT JOIN (FROM order_lines WHERE unit_price > 0) p
    ON l.product_id = p.product_id AND l.line_id > p.line_id"""
