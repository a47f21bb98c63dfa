"""Warehouse table definitions: the star schema and its supporting log and staging tables."""

from ordermart.functions.money import RATE_TYPE, USD_AMOUNT_TYPE
from ordermart.sources.warehouse import Table

_ORDER_SCHEMA = f"""order_id STRING, customer_id STRING, customer_full_name STRING,
    customer_segment STRING, customer_region STRING, customer_city STRING,
    customer_country STRING, order_date TIMESTAMP, currency STRING,
    shipping_cost {USD_AMOUNT_TYPE}, status STRING, channel STRING"""
# Exported amounts can have any magnitude and precision. Those that are summed are stored as decimals.
_FACT_SCHEMA = f"""fact_sales_id BIGINT, order_id STRING, line_pos INT, customer_id STRING,
    product_id STRING, order_date_key DATE, quantity DOUBLE, unit_price_local DOUBLE,
    discount_pct DOUBLE, line_revenue_local DOUBLE, currency STRING, exchange_rate_usd {RATE_TYPE},
    line_revenue_usd {USD_AMOUNT_TYPE}, shipping_cost_usd {USD_AMOUNT_TYPE}, status STRING, channel STRING"""

ORDERS = Table("orders", _ORDER_SCHEMA, month_of="order_date")
FACT_SALES = Table("fact_sales", _FACT_SCHEMA, month_of="order_date_key")
DIM_DATE = Table(
    "dim_date", "date_key DATE, full_date DATE, month INT, quarter INT, year INT"
)
DIM_PRODUCT = Table(
    "dim_product", "product_id STRING, product_name STRING, category STRING"
)
DIM_CUSTOMER = Table(
    "dim_customer",
    """customer_key BIGINT, customer_id STRING, full_name STRING, segment STRING, region STRING,
    city STRING, country STRING, is_current INT, effective_date DATE, expiration_date DATE""",
)
STAR_SCHEMA = (ORDERS, FACT_SALES, DIM_DATE, DIM_PRODUCT, DIM_CUSTOMER)

# Product attributes of each order line, retained to maintain the product dimension across loads.
ORDER_LINES = Table(
    "order_lines",
    """line_id BIGINT, order_id STRING, line_pos INT, order_date_key DATE, product_id STRING,
    product_name STRING, category STRING""",
    month_of="order_date_key",
)
FACT_SALES_ENRICHED = Table(
    "fact_sales_enriched",
    f"{_FACT_SCHEMA}, order_date DATE, customer_key BIGINT",
    month_of="order_date_key",
)

# Orders and priced lines from the latest load.
ORDERS_STAGING = Table("orders_staging", _ORDER_SCHEMA)
ORDER_LINES_STAGING = Table("order_lines_staging", _FACT_SCHEMA)

# Large documents are split across rows. Concatenate `body` in `piece` order to reassemble them.
REJECTED_EXPORTS = Table(
    "rejected_exports",
    "export_id BIGINT, file_name STRING, verdict STRING, piece INT, body STRING",
)
# Orders from the latest load for which the warehouse already had a newer version.
STALE_EXPORT_COPIES = Table(
    "stale_export_copies",
    "order_id STRING, export_id BIGINT, file_name STRING, kept_from STRING",
)
DQ_ISSUES = Table(
    "dq_issues",
    """rule STRING, export_id BIGINT, order_pos INT, line_pos INT, order_id STRING,
    product_id STRING, detail STRING""",
)
DQ_DUPLICATE_LINES = Table(
    "dq_duplicate_lines",
    "rule STRING, line_id BIGINT, order_id STRING, product_id STRING, detail STRING",
)
DQ_CATEGORY_CONFLICTS = Table(
    "dq_category_conflicts",
    "product_id STRING, category_variants ARRAY<STRING>, variant_count INT",
)

# One row per completed sync; the latest row holds the checkpoint.
SYNC_LOG = Table(
    "sync_log", "sync_no INT, synced_through TIMESTAMP, order_count BIGINT"
)
# Audit tables for the daily load: one row per processed batch date, and the records it skipped.
DELIVERY_LEDGER = Table(
    "delivery_ledger",
    f"""batch_date DATE, new_count BIGINT, replacing_count BIGINT, stale_count BIGINT,
    rejected_count BIGINT, fact_count BIGINT, delivered_revenue {USD_AMOUNT_TYPE}""",
)
SKIPPED_COPIES = Table(
    "skipped_copies",
    "feed_id BIGINT, batch_date DATE, order_id STRING, updated_at TIMESTAMP, reason STRING",
    month_of="batch_date",
)
# Keys affected by loads since the last dimension refresh.
UNMODELLED_KEYS = Table(
    "unmodelled_keys",
    "order_id STRING, customer_id STRING, product_id STRING, order_date_key DATE",
)

# Version history of each order and its facts. The first version may have a null `feed_id`.
ORDER_VERSIONS = Table(
    "order_versions",
    "order_id STRING, version_no BIGINT, feed_id BIGINT, loaded_on DATE, replaced_on DATE",
    month_of="loaded_on",
)
FACT_VERSIONS = Table(
    "fact_versions",
    f"""order_id STRING, feed_id BIGINT, line_pos INT, product_id STRING, order_date_key DATE,
    status STRING, line_revenue_usd {USD_AMOUNT_TYPE}, loaded_on DATE""",
    month_of="loaded_on",
)

MONTHLY_CUSTOMER_SKETCHES = Table(
    "monthly_customer_sketches",
    "year INT, quarter INT, month INT, order_count BIGINT, customers BINARY",
)

QUERYABLE = (
    *STAR_SCHEMA,
    ORDER_LINES,
    FACT_SALES_ENRICHED,
    ORDERS_STAGING,
    ORDER_LINES_STAGING,
    REJECTED_EXPORTS,
    STALE_EXPORT_COPIES,
    DQ_ISSUES,
    DQ_DUPLICATE_LINES,
    DQ_CATEGORY_CONFLICTS,
    SYNC_LOG,
    DELIVERY_LEDGER,
    SKIPPED_COPIES,
    ORDER_VERSIONS,
    FACT_VERSIONS,
)
