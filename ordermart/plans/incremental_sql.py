"""DuckDB SQL equivalents of the incremental queries."""

from ordermart.plans.sales_sql import (
    FACT_CTES,
    FEED_CTES,
    CUSTOMER_AS_OF_JOIN,
    MEASURE_COLUMNS,
    PRODUCT_CTES,
    clean,
    day,
    build_validity_columns_sql,
    build_customer_versions_sql,
)

_LAST_SYNC = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"

_POSITIONED = """positioned AS (
    SELECT *, (row_number() OVER (PARTITION BY order_id ORDER BY line_id) - 1)::INT AS line_pos
    FROM facts)"""

_MERGED_ORDERS = """merged AS (
    SELECT *, 'kept' AS action FROM order_headers ANTI JOIN last_copies USING (order_id)
    UNION ALL BY NAME
    SELECT *, if(order_id IN (SELECT order_id FROM order_headers), 'replaced', 'inserted') AS action
    FROM last_copies)"""

ORDERS_UPSERT = f"""WITH {FEED_CTES}, {_MERGED_ORDERS}
SELECT order_id, customer_id, customer_full_name, customer_segment, customer_region, customer_city,
    customer_country, order_date, upper(coalesce(nullif(currency, ''), 'USD')) AS currency,
    coalesce(shipping_cost, 0) AS shipping_cost, status, channel, action
FROM merged"""

FACT_RELOAD = f"""WITH {FACT_CTES}, {FEED_CTES}, {_POSITIONED}
SELECT order_id, line_pos, customer_id, product_id, order_date_key, status,
    usd::DOUBLE AS line_revenue_usd, feed_id IS NOT NULL AS reloaded
FROM (FROM positioned ANTI JOIN last_copies USING (order_id) UNION ALL BY NAME FROM last_lines)"""

FACT_SCHEMA_MIGRATION = f"""WITH {FEED_CTES}
SELECT fact_sales_id, order_id, customer_id, product_id, order_date_key, {MEASURE_COLUMNS}, status, channel
FROM (
    SELECT *, line_revenue_usd AS usd FROM legacy_facts ANTI JOIN last_copies USING (order_id)
    UNION ALL BY NAME
    SELECT *, (SELECT coalesce(max(fact_sales_id), 0) FROM legacy_facts)
        + row_number() OVER (ORDER BY order_id, line_pos) AS fact_sales_id
    FROM last_lines)"""


def _upsert_sql(target: str, source: str) -> str:
    immutable_columns = (
        "order_id, line_pos, s.customer_id, s.order_date_key, s.product_id, s.channel"
    )
    return f"""
    SELECT {immutable_columns}, i.status, i.usd, i.shipping_cost_usd, i.updated_at, 'updated' AS action
    FROM {target} s JOIN {source} i USING (order_id, line_pos)
    UNION ALL SELECT {immutable_columns}, status, usd, shipping_cost_usd, updated_at, 'kept'
    FROM {target} s ANTI JOIN {source} USING (order_id, line_pos)
    UNION ALL SELECT {immutable_columns}, status, usd, shipping_cost_usd, updated_at, 'inserted'
    FROM {source} s ANTI JOIN {target} USING (order_id, line_pos)"""


_MUTABLE = """status, usd::DOUBLE AS line_revenue_usd,
    shipping_cost_usd::DOUBLE AS shipping_cost_usd, updated_at"""

FACT_PARTIAL_UPSERT = f"""WITH {FACT_CTES}, {FEED_CTES}, {_POSITIONED}
SELECT order_id, line_pos, product_id, channel, {_MUTABLE}, action
FROM ({_upsert_sql("positioned", "last_lines")})"""

CHANGED_ORDERS = f"""WITH {FEED_CTES}
SELECT order_id,
    if(order_id IN (SELECT order_id FROM order_headers), 'updated', 'new') AS change_type,
    count(*) OVER (PARTITION BY order_id) AS change_count, feed_id, updated_at, status,
    max(updated_at) OVER () AS next_sync
FROM copies WHERE order_id IS NOT NULL AND updated_at > {_LAST_SYNC}
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, feed_id DESC) = 1"""

NEW_ORDERS_APPEND = f"""WITH {FEED_CTES},
firsts AS (
    SELECT * FROM copies ANTI JOIN order_headers USING (order_id) WHERE order_id IS NOT NULL
    QUALIFY feed_id = min(feed_id) OVER (PARTITION BY order_id))
SELECT c.order_id, feed_id, c.batch_date, c.status, count(line_pos) AS line_count,
    coalesce(sum(usd), 0)::DOUBLE AS revenue_usd
FROM firsts c LEFT JOIN feed_lines USING (feed_id) GROUP BY ALL"""

_SYNCED = f"""
first_night AS (
    SELECT *, 1 AS sync_no FROM copies
    WHERE order_id IS NOT NULL AND batch_date <= '2025-02-14' AND updated_at > {_LAST_SYNC}),
second_night AS (
    SELECT *, 2 AS sync_no FROM copies WHERE order_id IS NOT NULL
        AND updated_at > (SELECT coalesce(max(updated_at), {_LAST_SYNC}) FROM first_night)),
synced AS (
    SELECT * FROM (FROM first_night UNION ALL FROM second_night) QUALIFY row_number()
        OVER (PARTITION BY order_id ORDER BY sync_no DESC, updated_at DESC, feed_id DESC) = 1)"""

NIGHTLY_SYNC = f"""WITH {FACT_CTES}, {FEED_CTES}, {_SYNCED}
SELECT s.order_id, s.status, count(line_pos) AS line_count,
    coalesce(sum(usd), 0)::DOUBLE AS revenue_usd, sync_no
FROM synced s LEFT JOIN feed_lines USING (feed_id) GROUP BY ALL
UNION ALL SELECT order_id, h.status, count(line_id), coalesce(sum(usd), 0)::DOUBLE, 0
FROM order_headers h ANTI JOIN synced USING (order_id) LEFT JOIN facts USING (order_id)
GROUP BY 1, 2"""


def _customer_versions_sql(target: str, source: str) -> str:
    return f"""WITH
seen AS (
    SELECT customer_id, customer_full_name AS full_name, customer_segment AS segment, order_date,
        feed_id, (SELECT first(segment ORDER BY customer_key DESC) FROM {target} l
            WHERE l.customer_id = c.customer_id AND is_current = 1) AS stored_segment
    FROM {source} c
    WHERE customer_id IS NOT NULL AND customer_segment IS NOT NULL AND order_date IS NOT NULL
        AND NOT EXISTS (FROM {target} l
            WHERE l.customer_id = c.customer_id AND effective_date >= {day("order_date")})),
changes AS (
    SELECT * FROM seen QUALIFY segment IS DISTINCT FROM
        lag(segment, 1, stored_segment)
            OVER (PARTITION BY customer_id ORDER BY order_date, feed_id)),
opened AS (
    SELECT (SELECT coalesce(max(customer_key), 0) FROM {target})
            + row_number() OVER (ORDER BY customer_id, order_date, feed_id) AS customer_key,
        customer_id, full_name, segment,
        {build_validity_columns_sql("order_date", "PARTITION BY customer_id ORDER BY order_date, feed_id")}
    FROM changes)
SELECT * FROM opened
UNION ALL SELECT customer_key, l.customer_id, full_name, segment, effective_date,
    coalesce(last_day, expiration_date), if(last_day IS NULL, is_current, 0)
FROM {target} l
LEFT JOIN (SELECT customer_id, min(effective_date) - 1 AS last_day FROM opened GROUP BY 1) o
    ON o.customer_id = l.customer_id AND is_current = 1"""


CUSTOMER_SCD2_MERGE = (
    f"WITH {FEED_CTES} FROM ({_customer_versions_sql('legacy_customers', 'copies')})"
)


def _product_corrections_sql(target: str, lines: str) -> str:
    return f"""WITH
changes AS (
    SELECT product_id,
        any_value(product_name ORDER BY feed_id DESC, line_pos DESC) AS sent_name,
        any_value(category ORDER BY feed_id DESC, line_pos DESC) AS sent_category
    FROM {lines} WHERE product_id IS NOT NULL GROUP BY 1),
merged AS (
    SELECT product_id, product_name AS old_name, category AS old_category,
        coalesce(sent_name, product_name, product_id) AS new_name,
        if(sent_category IS NULL, coalesce(category, 'Unknown'), {clean("sent_category")})
            AS new_category
    FROM {target} FULL JOIN changes USING (product_id))
SELECT product_id, new_name AS product_name, new_category AS category,
    CASE WHEN old_name IS NULL THEN 'inserted'
        WHEN old_name = new_name AND old_category = new_category THEN 'kept'
        ELSE 'updated' END AS action
FROM merged"""


PRODUCT_SCD1_MERGE = f"WITH {PRODUCT_CTES}, {FEED_CTES} FROM ({_product_corrections_sql('products', 'feed_lines')})"

MONTHLY_REVENUE_RESTATEMENT = f"""WITH {FACT_CTES}, {FEED_CTES},
states AS (
    SELECT order_date_key, usd AS earlier, 0 AS later FROM delivered
    UNION ALL SELECT order_date_key, 0, usd FROM delivered ANTI JOIN last_copies USING (order_id)
    UNION ALL SELECT order_date_key, 0, usd FROM last_lines WHERE status = 'Delivered')
SELECT strftime(order_date_key, '%Y-%m') AS sales_month, sum(earlier)::DOUBLE AS revenue_before,
    sum(later)::DOUBLE AS revenue_after, sum(earlier) != sum(later) AS restated
FROM states GROUP BY 1"""

LATE_HISTORY_REPAIR = f"""WITH {FEED_CTES}, {_MERGED_ORDERS}
SELECT customer_id, full_name, segment,
    CASE WHEN a.customer_key IS NULL THEN 'added' WHEN b.customer_key IS NULL THEN 'removed'
        ELSE 'redated' END AS change,
    a.effective_date AS old_effective_date, a.expiration_date AS old_expiration_date,
    b.effective_date AS new_effective_date, b.expiration_date AS new_expiration_date
FROM ({build_customer_versions_sql("order_headers")}) a
FULL JOIN ({build_customer_versions_sql("merged")}) b USING (customer_id, full_name, segment)
WHERE a.effective_date IS DISTINCT FROM b.effective_date
    OR a.expiration_date IS DISTINCT FROM b.expiration_date"""

ORDER_STATUS_HISTORY = f"""WITH {FEED_CTES},
starts AS (
    SELECT * FROM (FROM order_headers UNION ALL BY NAME FROM copies)
    WHERE order_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY [status] IS DISTINCT FROM
        lag([status]) OVER (PARTITION BY order_id ORDER BY updated_at, feed_id NULLS FIRST))
SELECT order_id, (row_number() OVER timeline)::INT AS step, status, updated_at AS valid_from,
    lead(updated_at) OVER timeline AS valid_to
FROM starts WINDOW timeline AS (PARTITION BY order_id ORDER BY updated_at, feed_id NULLS FIRST)"""


def _merge_run_sql(run: int, batch_filter: str) -> str:
    return f"""
copies_{run} AS (FROM copies WHERE {batch_filter}),
lines_{run} AS (FROM feed_lines WHERE {batch_filter}),
latest_{run} AS (FROM lines_{run} WHERE feed_id IN (
    SELECT max(feed_id) FROM copies_{run} WHERE order_id IS NOT NULL GROUP BY order_id)),
facts_{run} AS ({_upsert_sql(f"facts_{run - 1}", f"latest_{run}")}),
versions_{run} AS ({_customer_versions_sql(f"versions_{run - 1}", f"copies_{run}")}),
products_{run} AS ({_product_corrections_sql(f"products_{run - 1}", f"lines_{run}")})"""


WAREHOUSE_MERGE = f"""WITH {FACT_CTES}, {FEED_CTES}, {PRODUCT_CTES}, {_POSITIONED},
facts_0 AS (FROM positioned), products_0 AS (FROM products),
versions_0 AS ({build_customer_versions_sql("order_headers")}),
{_merge_run_sql(1, "batch_date <= '2025-02-14'")}, {_merge_run_sql(2, "batch_date > '2025-02-14'")},
versions AS (FROM versions_2)
SELECT order_id, line_pos, f.customer_id, order_date_key, product_id, {_MUTABLE}, product_name,
    category, customer_key, segment
FROM facts_2 f LEFT JOIN products_2 USING (product_id) {CUSTOMER_AS_OF_JOIN}"""

# Every version of each order with its lines. Versions from stored headers have a null `feed_id`.
_STATES = f"""{_POSITIONED},
all_lines AS (FROM positioned UNION ALL BY NAME FROM feed_lines),
states AS (
    SELECT s.*, coalesce(line_count, 0) AS line_count, coalesce(revenue, 0) AS revenue
    FROM (FROM order_headers UNION ALL BY NAME FROM copies) s LEFT JOIN (
        SELECT order_id, feed_id, count(*) AS line_count, sum(usd) AS revenue
        FROM all_lines GROUP BY ALL
    ) l ON l.order_id = s.order_id AND l.feed_id IS NOT DISTINCT FROM s.feed_id)"""

INCREMENTAL_LOAD = f"""WITH {FACT_CTES}, {FEED_CTES}, {_STATES},
judged AS (
    SELECT *, CASE WHEN order_id IS NULL THEN 'rejected' WHEN count(*) OVER earlier = 0 THEN 'new'
        WHEN coalesce(updated_at, '-infinity') < max(updated_at) OVER earlier THEN 'stale'
        ELSE 'replacing' END AS kind
    FROM states WINDOW earlier AS (PARTITION BY order_id ORDER BY batch_date NULLS FIRST, feed_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
days AS (
    SELECT batch_date, count(*) FILTER (kind = 'new') AS new_count,
        count(*) FILTER (kind = 'replacing') AS replacing_count,
        count(*) FILTER (kind = 'stale') AS stale_count,
        count(*) FILTER (kind = 'rejected') AS rejected_count
    FROM judged WHERE feed_id IS NOT NULL GROUP BY 1),
standing AS (
    SELECT d.batch_date, line_count, if(status = 'Delivered', revenue, 0) AS revenue
    FROM days d JOIN judged j ON coalesce(j.batch_date <= d.batch_date, true)
    WHERE kind IN ('new', 'replacing') QUALIFY row_number()
        OVER (PARTITION BY d.batch_date, order_id ORDER BY j.batch_date DESC, feed_id DESC) = 1)
SELECT days.*, coalesce(sum(line_count), 0)::BIGINT AS fact_count,
    coalesce(sum(revenue), 0)::DOUBLE AS delivered_revenue
FROM days LEFT JOIN standing USING (batch_date) GROUP BY ALL"""

SYNC_BACKFILL = f"""WITH {FACT_CTES}, {FEED_CTES}, {_STATES}, {_SYNCED},
kept AS (
    FROM states WHERE feed_id IN (SELECT feed_id FROM synced)
        OR feed_id IS NULL AND order_id NOT IN (SELECT order_id FROM synced)),
newest AS (
    FROM states WHERE order_id IS NOT NULL AND feed_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, feed_id DESC) = 1)
SELECT n.order_id, if(k.order_id IS NULL, 'missing', 'outdated') AS reason, n.feed_id,
    k.status AS status_before, n.status AS status_after, k.revenue::DOUBLE AS revenue_before,
    n.revenue::DOUBLE AS revenue_after
FROM newest n LEFT JOIN kept k ON k.order_id = n.order_id
WHERE k.order_id IS NULL OR n.updated_at > coalesce(k.updated_at, '-infinity')"""

FACT_AUDIT_HISTORY = f"""WITH {FACT_CTES}, {FEED_CTES}, {_STATES},
numbered AS (
    SELECT order_id, feed_id, row_number() OVER timeline AS version_no,
        lead(batch_date) OVER timeline AS replaced_on
    FROM states WINDOW timeline AS (PARTITION BY order_id ORDER BY feed_id NULLS FIRST))
SELECT l.order_id, version_no, line_pos, product_id, order_date_key, status,
    usd::DOUBLE AS line_revenue_usd, batch_date AS loaded_on, replaced_on
FROM all_lines l
JOIN numbered n ON n.order_id = l.order_id AND n.feed_id IS NOT DISTINCT FROM l.feed_id"""

_COMPARED = (
    """channel currency customer_city customer_country customer_full_name customer_id
    customer_region customer_segment order_date shipping_cost status""".split()
)
_DIFFERING = ", ".join(
    f"if({name} IS DISTINCT FROM lag({name}, 1, {name}) OVER timeline, '{name}', NULL)"
    for name in _COMPARED
)

ORDER_CHANGE_CAPTURE = f"""WITH {FEED_CTES},
written AS (
    SELECT order_id, feed_id, to_json(row(product_id, quantity, unit_price, discount_pct)) AS line
    FROM (FROM order_lines UNION ALL BY NAME
        SELECT order_id, feed_id, unnest(line_items, recursive := true) FROM copies)),
bags AS (
    SELECT order_id, feed_id, list(line || repeat_no) AS bag
    FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, feed_id, line) AS repeat_no
        FROM written)
    GROUP BY ALL),
states AS (
    SELECT s.* REPLACE (upper(coalesce(nullif(currency, ''), 'USD')) AS currency,
        coalesce(shipping_cost, 0) AS shipping_cost), coalesce(bag, []) AS bag
    FROM (FROM order_headers UNION ALL BY NAME FROM copies) s
    LEFT JOIN bags b ON b.order_id = s.order_id AND b.feed_id IS NOT DISTINCT FROM s.feed_id
    WHERE s.order_id IS NOT NULL),
compared AS (
    SELECT feed_id, order_id, bag, lag(bag) OVER timeline AS earlier, [{_DIFFERING}] AS fields
    FROM states WINDOW timeline AS (PARTITION BY order_id ORDER BY feed_id NULLS FIRST)),
counted AS (
    SELECT *, [name FOR name IN fields IF name IS NOT NULL] AS changed_fields,
        len(list_intersect(bag, coalesce(earlier, []))) AS paired, len(bag) - paired AS lines_added,
        coalesce(len(earlier), 0) - paired AS lines_removed
    FROM compared WHERE feed_id IS NOT NULL)
SELECT feed_id, order_id,
    CASE WHEN earlier IS NULL THEN 'new'
        WHEN len(changed_fields) + lines_added + lines_removed = 0 THEN 'unchanged'
        ELSE 'changed' END AS change_type,
    changed_fields, lines_added, lines_removed
FROM counted"""
