"""Primary and foreign key checks for the star schema, since Parquet does not enforce constraints."""

from pyspark.sql import DataFrame

from ordermart import star
from ordermart.operators.customers import current
from ordermart.operators.integrity import (
    audit,
    find_null_keys,
    find_duplicate_keys,
    find_orphan_keys,
)
from ordermart.sources.warehouse import Warehouse

PRIMARY_KEYS = {
    star.ORDERS: "order_id",
    star.FACT_SALES: "fact_sales_id",
    star.DIM_DATE: "date_key",
    star.DIM_PRODUCT: "product_id",
    star.DIM_CUSTOMER: "customer_key",
}


def audit_warehouse(warehouse: Warehouse) -> DataFrame:
    """Return one row per violated constraint and key; empty for a valid, fully modeled warehouse."""
    table_dfs = {table: warehouse.read(table) for table in PRIMARY_KEYS}
    facts = table_dfs[star.FACT_SALES]
    dim_customer = table_dfs[star.DIM_CUSTOMER]
    dim_date = table_dfs[star.DIM_DATE].withColumnRenamed("date_key", "order_date_key")
    enriched_facts = warehouse.read(star.FACT_SALES_ENRICHED)
    violations = {
        "fact_null_order": find_null_keys(facts, "order_id"),
        "fact_unknown_order": find_orphan_keys(
            facts, "order_id", table_dfs[star.ORDERS]
        ),
        "fact_unknown_product": find_orphan_keys(
            facts, "product_id", table_dfs[star.DIM_PRODUCT]
        ),
        "fact_unknown_date": find_orphan_keys(facts, "order_date_key", dim_date),
        "fact_unknown_version": find_orphan_keys(
            enriched_facts, "customer_key", dim_customer
        ),
        "customer_several_current": find_duplicate_keys(
            current(dim_customer), "customer_id"
        ),
    }
    for table, key in PRIMARY_KEYS.items():
        violations[f"{table.name}_null_key"] = find_null_keys(table_dfs[table], key)
        violations[f"{table.name}_repeated_key"] = find_duplicate_keys(
            table_dfs[table], key
        )
    return audit(violations)
