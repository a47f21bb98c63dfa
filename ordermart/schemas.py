"""Input schemas for the JSON exports and source tables."""

CUSTOMER_SCHEMA = """STRUCT<customer_id: STRING, full_name: STRING, segment: STRING, region: STRING,
    city: STRING, country: STRING>"""
SALES_REP_SCHEMA = "STRUCT<rep_id: STRING, name: STRING>"

# Maps flattened header columns to their field paths in a nested order.
NESTED_HEADER_FIELDS = {
    "customer_id": "customer.customer_id",
    "customer_full_name": "customer.full_name",
    "customer_segment": "customer.segment",
    "customer_region": "customer.region",
    "customer_city": "customer.city",
    "customer_country": "customer.country",
    "sales_rep_id": "sales_rep.rep_id",
    "sales_rep_name": "sales_rep.name",
}

# Fields that may hold an exported order's line items, in order of precedence.
LINE_ARRAY_FIELDS = ("lines", "order_lines", "line_items")
LINE_NUMERIC_FIELDS = ("quantity", "unit_price", "unit_price_local", "discount_pct")

# Amounts stay STRING until validated. VARIANT is used where the default depends on distinguishing
# a missing field from null, or a quoted value from an unquoted one.
_EXPORT_LINES_SCHEMA = """ARRAY<STRUCT<product_id: STRING, product_name: STRING, category: STRING,
    quantity: VARIANT, unit_price: VARIANT, unit_price_local: STRING, discount_pct: STRING>>"""
EXPORT_ORDER_SCHEMA = f"""STRUCT<order_id: STRING, id: STRING, order_date: STRING, created_at: STRING,
    updated_at: STRING, status: STRING, channel: STRING, customer: {CUSTOMER_SCHEMA},
    customer_id: STRING, sales_rep: {SALES_REP_SCHEMA}, lines: {_EXPORT_LINES_SCHEMA},
    order_lines: {_EXPORT_LINES_SCHEMA}, line_items: {_EXPORT_LINES_SCHEMA}, shipping_cost: STRING,
    currency: STRING, payment_method: STRING>"""
EXPORT_METADATA_SCHEMA = "STRUCT<source_system: STRING, record_count: BIGINT>"

SOURCE_SCHEMAS = {
    "order_exports": "export_id BIGINT, file_name STRING, received_at TIMESTAMP, body STRING",
    "order_headers": """order_id STRING, customer_id STRING, customer_full_name STRING,
        customer_segment STRING, customer_region STRING, customer_city STRING,
        customer_country STRING, order_date TIMESTAMP, currency STRING,
        shipping_cost DECIMAL(14,4), status STRING, channel STRING, sales_rep_id STRING,
        sales_rep_name STRING, payment_method STRING, updated_at TIMESTAMP""",
    "order_lines": """line_id BIGINT, order_id STRING, product_id STRING, product_name STRING,
        category STRING, quantity DECIMAL(10,2), unit_price DECIMAL(14,4),
        discount_pct DECIMAL(5,2)""",
    "order_feed": f"""feed_id BIGINT, batch_date DATE, order_id STRING, order_date TIMESTAMP,
        updated_at TIMESTAMP, status STRING, channel STRING, customer {CUSTOMER_SCHEMA},
        sales_rep {SALES_REP_SCHEMA}, line_items ARRAY<STRUCT<product_id: STRING, product_name: STRING,
        category: STRING, quantity: DECIMAL(10,2), unit_price: DECIMAL(14,4),
        discount_pct: DECIMAL(5,2)>>, shipping_cost DECIMAL(14,4), currency STRING,
        payment_method STRING""",
    "legacy_facts": """fact_sales_id BIGINT, order_id STRING, customer_id STRING,
        product_id STRING, order_date_key DATE, quantity DECIMAL(10,2),
        unit_price_local DECIMAL(14,4), line_revenue_usd DECIMAL(18,4),
        shipping_cost_usd DECIMAL(14,4), status STRING, channel STRING""",
    "legacy_customers": """customer_key BIGINT, customer_id STRING, full_name STRING,
        segment STRING, region STRING, city STRING, country STRING, is_current INT,
        effective_date DATE, expiration_date DATE""",
}
