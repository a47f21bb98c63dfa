"""Shared DuckDB SQL fragments for the reference queries, favouring clarity over performance.

Upper-case names are CTEs and other fixed fragments; functions build SQL expressions or queries.
"""

_LETTER = r"\p{Lu}\p{Ll}\p{Lt}"
_SPACE = r"[\t-\r\x{85}\p{Z}]"


def day(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def title(text: str) -> str:
    """Return SQL that title-cases text, treating each sequence of cased letters as a word."""
    tokens = f"regexp_extract_all({text}, '[{_LETTER}]+|[^{_LETTER}]+')"
    return f"array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN {tokens}], '')"


def clean(category: str) -> str:
    """Return SQL that trims and title-cases a category, defaulting nulls to 'Unknown'."""
    label = f"coalesce({category}, 'Unknown')"
    return title(f"regexp_replace({label}, '^{_SPACE}+|{_SPACE}+$', '', 'g')")


def dollars(amount: str) -> str:
    """Return SQL that formats an amount as whole dollars."""
    return f"'$' || format('{{:,}}', round({amount})::BIGINT)"


def share(numerator: str, denominator: str) -> str:
    """Return SQL for a percentage, computed with exact integer arithmetic.

    The result is rounded to two decimals, half away from zero.
    """
    scaled_num, scaled_denom = (
        f"(({amount}) * 1000000000000)::HUGEINT" for amount in (numerator, denominator)
    )
    basis_points = f"(20000 * abs({scaled_num}) + abs({scaled_denom})) // nullif(2 * abs({scaled_denom}), 0)"
    return f"sign({scaled_num}) * sign({scaled_denom}) * ({basis_points}) / 100"


def build_priced_lines_sql(lines_relation: str) -> str:
    """Build a query that prices line items from a relation with raw line and header columns."""
    return f"""
    SELECT * EXCLUDE (q, d, c) REPLACE (q AS quantity, d AS discount_pct, c AS currency),
        q * unit_price_local * (1 - d * 0.01) AS line_revenue_local,
        line_revenue_local * exchange_rate_usd AS usd,
        coalesce(shipping_cost, 0) * exchange_rate_usd AS shipping_cost_usd
    FROM (
        SELECT *, coalesce(nullif(quantity, 0), 1)::DECIMAL(38, 2) AS q,
            coalesce(unit_price, 0) AS unit_price_local, coalesce(discount_pct, 0) AS d,
            upper(coalesce(nullif(currency, ''), 'USD')) AS c,
            if(c = 'EUR', 1.08, 1) AS exchange_rate_usd, {day("order_date")} AS order_date_key
        FROM {lines_relation})"""


def build_validity_columns_sql(start_column: str, window_spec: str) -> str:
    """Build the SCD Type 2 validity dates and current flag over `window_spec`."""
    return f"""{day(start_column)} AS effective_date,
        lead({day(start_column)}) OVER ({window_spec}) - 1 AS expiration_date,
        (lead({start_column}) OVER ({window_spec}) IS NULL)::INT AS is_current"""


def build_customer_versions_sql(orders_relation: str, *extra_attributes: str) -> str:
    """Build a query for distinct customer versions, each effective from its earliest order."""
    tracked_columns = ", ".join(("full_name", "segment", *extra_attributes))
    aliased_columns = ", ".join(
        f"customer_{name} AS {name}" for name in tracked_columns.split(", ")
    )
    return f"""
    SELECT row_number() OVER (ORDER BY customer_id, started, {tracked_columns}) AS customer_key,
        customer_id, {tracked_columns},
        {build_validity_columns_sql("started", f"PARTITION BY customer_id ORDER BY started, {tracked_columns}")}
    FROM (SELECT customer_id, {aliased_columns}, min(order_date) AS started FROM {orders_relation} GROUP BY ALL)
    WHERE COLUMNS(*) IS NOT NULL"""


MEASURE_COLUMNS = """quantity::DOUBLE AS quantity, unit_price_local::DOUBLE AS unit_price_local,
    discount_pct::DOUBLE AS discount_pct, line_revenue_local::DOUBLE AS line_revenue_local,
    currency, exchange_rate_usd::DOUBLE AS exchange_rate_usd, usd::DOUBLE AS line_revenue_usd,
    shipping_cost_usd::DOUBLE AS shipping_cost_usd"""

FACT_CTES = f"""
facts AS ({build_priced_lines_sql("order_lines JOIN order_headers USING (order_id)")}),
delivered AS (SELECT * FROM facts WHERE status = 'Delivered')"""

CUSTOMER_VERSION_CTES = f"""
versions AS ({build_customer_versions_sql("order_headers")}),
current_versions AS (SELECT customer_id, full_name, segment FROM versions WHERE is_current = 1)"""

# Point-in-time join from rows aliased `f` to the customer version `v` valid on the order date.
CUSTOMER_AS_OF_JOIN = """LEFT JOIN versions v ON v.customer_id = f.customer_id
    AND f.order_date_key BETWEEN v.effective_date AND coalesce(v.expiration_date, 'infinity')"""

PRODUCT_CTES = f"""
labelled AS (
    SELECT product_id, {clean("category")} AS category
    FROM (SELECT DISTINCT product_id, product_name, category FROM order_lines)
    WHERE product_id IS NOT NULL),
products AS (
    SELECT * FROM (
        SELECT product_id, coalesce(first(product_name ORDER BY line_id), product_id)
            AS product_name
        FROM order_lines GROUP BY product_id)
    JOIN (
        SELECT product_id, first(category ORDER BY votes DESC, category) AS category
        FROM (SELECT *, count(*) AS votes FROM labelled GROUP BY ALL) GROUP BY product_id
    ) USING (product_id))"""

_FEED_ITEMS = """(
    SELECT * EXCLUDE (line_items), unnest(line_items, recursive := true),
        (generate_subscripts(line_items, 1) - 1)::INT AS line_pos
    FROM copies)"""

FEED_CTES = f"""
copies AS (
    SELECT DISTINCT ON (feed_id) * EXCLUDE (customer, sales_rep), customer.customer_id,
        customer.full_name AS customer_full_name, customer.segment AS customer_segment,
        customer.region AS customer_region, customer.city AS customer_city,
        customer.country AS customer_country
    FROM order_feed),
last_copies AS (
    SELECT * FROM copies WHERE order_id IS NOT NULL
    QUALIFY feed_id = max(feed_id) OVER (PARTITION BY order_id)),
feed_lines AS ({build_priced_lines_sql(_FEED_ITEMS)}),
last_lines AS (SELECT * FROM feed_lines SEMI JOIN last_copies USING (feed_id))"""
