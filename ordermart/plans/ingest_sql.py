"""DuckDB SQL equivalents of the ingest queries."""

from ordermart.plans.sales_sql import FEED_CTES, MEASURE_COLUMNS, day, title

_DOCUMENTS = r"""
listed AS (
    SELECT export_id, if(json_valid(body), body, NULL)::JSON AS doc,
        if(json_type(doc) = 'ARRAY', doc, doc -> 'orders') AS orders
    FROM order_exports),
readable AS (
    SELECT * FROM listed WHERE json_type(orders) = 'ARRAY'
        AND len([t FOR t IN json_type(orders, '$[*]') IF t != 'OBJECT']) = 0),
raw_orders AS (
    SELECT export_id, unnest(elements) AS o,
        (generate_subscripts(elements, 1) - 1)::INT AS order_pos
    FROM (SELECT export_id, json_extract(orders, '$[*]') AS elements FROM readable)),
objects AS (
    SELECT export_id, 'order' AS level, o AS object FROM raw_orders
    UNION ALL SELECT export_id, 'customer', o -> 'customer' FROM raw_orders
    UNION ALL SELECT export_id, 'sales_rep', o -> 'sales_rep' FROM raw_orders
    UNION ALL SELECT export_id, 'line', unnest(list_concat(json_extract(o, '$.lines[*]'),
        json_extract(o, '$.order_lines[*]'), json_extract(o, '$.line_items[*]'))) FROM raw_orders),
fields AS (
    SELECT export_id, level, field, json_extract(object, '/' || field) AS value
    FROM (SELECT *, unnest(json_keys(object)) AS field FROM objects)),
bad AS (
    SELECT DISTINCT export_id FROM fields
    WHERE (level = 'order' AND field = 'shipping_cost' OR level = 'line'
            AND field IN ('quantity', 'unit_price', 'unit_price_local', 'discount_pct'))
        AND NOT regexp_full_match(value ->> '$', '([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)?'))"""

EXPORTS = rf"""{_DOCUMENTS},
export_orders AS (
    SELECT export_id, order_pos, coalesce(nullif(o ->> 'order_id', ''), o ->> 'id') AS order_id,
        coalesce(nullif(o ->> '$.customer.customer_id', ''), o ->> 'customer_id') AS customer_id,
        o ->> '$.customer.full_name' AS customer_full_name,
        o ->> '$.customer.segment' AS customer_segment,
        o ->> '$.customer.region' AS customer_region, o ->> '$.customer.city' AS customer_city,
        o ->> '$.customer.country' AS customer_country,
        coalesce(nullif(o ->> 'order_date', ''), o ->> 'created_at') AS written,
        try_cast(CASE WHEN len(written) = 10 THEN written || 'T00:00:00Z'
            WHEN regexp_matches(written, '(Z|[+-]\d\d:\d\d)$') THEN written
            ELSE written || 'Z' END AS TIMESTAMPTZ) AS order_date,
        upper(coalesce(nullif(o ->> 'currency', ''), 'USD')) AS currency,
        coalesce(try_cast(o ->> 'shipping_cost' AS DECIMAL(14, 4)), 0) AS shipping_cost,
        o ->> 'status' AS status, o ->> 'channel' AS channel,
        o ->> '$.sales_rep.rep_id' AS sales_rep_id, o ->> '$.sales_rep.name' AS sales_rep_name,
        coalesce(nullif(json_extract(o, '$.lines[*]'), []),
            nullif(json_extract(o, '$.order_lines[*]'), []),
            json_extract(o, '$.line_items[*]')) AS items
    FROM raw_orders ANTI JOIN bad USING (export_id)),
export_lines AS (
    SELECT *, item ->> 'product_id' AS product_id, item ->> 'product_name' AS product_name,
        item ->> 'category' AS category,
        try_cast(item ->> 'quantity' AS DECIMAL(38, 2)) AS stated,
        coalesce(if(json_type(item, 'quantity') = 'VARCHAR', stated, nullif(stated, 0)), 1)
            AS quantity,
        coalesce(try_cast(if(json_exists(item, 'unit_price'), item ->> 'unit_price',
            item ->> 'unit_price_local') AS DECIMAL(14, 4)), 0) AS unit_price_local,
        coalesce(try_cast(item ->> 'discount_pct' AS DECIMAL(6, 2)), 0) AS discount_pct,
        quantity * unit_price_local * (1 - discount_pct * 0.01) AS line_revenue_local,
        if(currency = 'EUR', 1.08, 1) AS exchange_rate_usd,
        line_revenue_local * exchange_rate_usd AS usd,
        shipping_cost * exchange_rate_usd AS shipping_cost_usd,
        {day("order_date")} AS order_date_key
    FROM (
        SELECT * EXCLUDE (items), unnest(items) AS item,
            (generate_subscripts(items, 1) - 1)::INT AS line_pos
        FROM export_orders)),
loaded_orders AS (
    SELECT * FROM export_orders WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY export_id DESC, order_pos DESC) = 1),
loaded_lines AS (
    SELECT *, row_number() OVER (ORDER BY export_id, order_pos, line_pos) AS line_id
    FROM export_lines SEMI JOIN loaded_orders USING (export_id, order_pos))"""

EXPORT_VALIDATION = f"""WITH {_DOCUMENTS}
SELECT export_id, CASE json_type(doc) WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'envelope' END
        AS shape,
    CASE WHEN doc IS NULL THEN 'unreadable' WHEN export_id IN (FROM bad) THEN 'bad_amount'
        ELSE 'accepted' END AS verdict,
    json_array_length(orders)::BIGINT AS order_count,
    doc ->> '$.export_metadata.source_system' AS source_system,
    (doc ->> '$.export_metadata.record_count')::BIGINT AS record_count,
    order_count = record_count AS count_matches
FROM order_exports LEFT JOIN readable USING (export_id)"""

EXPORT_ORDER_HEADERS = f"""WITH {EXPORTS}
SELECT * EXCLUDE (written, items) REPLACE (shipping_cost::DOUBLE AS shipping_cost)
FROM export_orders"""

EXPORT_ORDER_LINES = f"""WITH {EXPORTS}
SELECT export_id, order_pos, line_pos, order_id, product_id, product_name, category, {MEASURE_COLUMNS}
FROM export_lines"""

EXPORT_FIELD_CENSUS = f"""WITH {_DOCUMENTS}
SELECT level, field,
    CASE WHEN json_type(value) IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT')
            THEN lower(json_type(value))
        WHEN json_type(value) = 'VARCHAR' THEN 'string' ELSE 'number' END AS json_type,
    count(*) AS occurrences, count(DISTINCT export_id) AS document_count
FROM fields GROUP BY ALL"""

EXPORT_OVERLAP = f"""WITH {EXPORTS}
SELECT export_id, count(*) AS order_count, count(*) FILTER (earlier IS NULL) AS new_count,
    count(later) AS superseded_count, count(*) FILTER (copies > 1) AS repeated_count
FROM (
    SELECT export_id, count(*) AS copies, lag(export_id) OVER deliveries AS earlier,
        lead(export_id) OVER deliveries AS later
    FROM export_orders WHERE order_id IS NOT NULL GROUP BY order_id, export_id
    WINDOW deliveries AS (PARTITION BY order_id ORDER BY export_id))
GROUP BY 1"""

DQ_LOG = f"""WITH {EXPORTS},
issues AS (
    SELECT 'casing_drift' AS rule, 'Category casing drift' AS what, * FROM export_lines
    WHERE category != {title("category")}
    UNION ALL SELECT 'missing_price', 'Missing price for', * FROM export_lines
    WHERE product_id != '' AND (item ->> 'unit_price') IS NULL)
SELECT rule, export_id, order_pos, line_pos, order_id, product_id,
    what || ' product ' || coalesce(product_id, 'None')
        || ' in order ' || coalesce(order_id, 'None') AS detail
FROM issues"""

ARCHIVE_LOAD = f"""WITH {EXPORTS}
SELECT line_id AS fact_sales_id, order_id, line_pos, customer_id, product_id, order_date_key,
    {MEASURE_COLUMNS}, status, channel
FROM loaded_lines"""

FEED_PRICED_LINES = f"""WITH {FEED_CTES}
SELECT feed_id, line_pos, order_id, product_id, product_name, category, {MEASURE_COLUMNS}
FROM feed_lines"""
