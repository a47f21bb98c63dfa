"""Validate JSON order exports, flatten their orders and price their line items.

A document is a row with an `export_id`, a `file_name` and the JSON text in `body`: either an array
of orders or an envelope with that array under `orders`. Additional columns are passed through.
Large documents are split into pieces and parsed in parallel. Amounts are doubles, to match JSON
numbers.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.functions import money
from ordermart.functions.dates import parse_timestamp
from ordermart.functions.money import USD_RATES, Rates
from ordermart.functions.text import non_empty_or
from ordermart.operators import export_pieces, facts
from ordermart.session import materialize

ACCEPTED = "accepted"
BAD_AMOUNT = "bad_amount"
UNREADABLE = "unreadable"

_NUMBER_OR_EMPTY = r"\A(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?)?\z"

# Columns added by parsing. `first_pos` is the position of a piece's first order in its document.
_PARSED_COLUMNS = (
    "piece",
    "first_pos",
    "orders",
    "order_count",
    "metadata",
    "shape",
    "verdict",
)

# Maps the first character of a JSON value to its type. Any other character indicates a number.
_JSON_TYPES = {
    "n": "null",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}


def parse(documents: DataFrame) -> DataFrame:
    """Return one row per `piece`, with its `orders` and its document's `shape` and `verdict`."""
    verdict = F.when(F.exists("orders", _has_invalid_amount), BAD_AMOUNT).otherwise(
        ACCEPTED
    )
    return _read(documents, f"ARRAY<{schemas.EXPORT_ORDER_SCHEMA}>", verdict)


def validate(parsed: DataFrame) -> DataFrame:
    """Return each document's shape and verdict, and compare actual and declared order counts."""
    return parsed.where("piece = 0").select(
        "export_id",
        "shape",
        "verdict",
        "order_count",
        "metadata.source_system",
        "metadata.record_count",
        (F.col("order_count") == F.col("metadata.record_count")).alias("count_matches"),
    )


def drop_accepted_bodies(parsed: DataFrame) -> DataFrame:
    """Set `body` to null for accepted documents, since it is not needed after parsing."""
    return parsed.withColumn(
        "body", F.when(F.col("verdict") != ACCEPTED, F.col("body"))
    )


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the documents that failed validation, with their raw text and rejection reason."""
    invalid_documents = parsed.where(F.col("verdict") != ACCEPTED)
    return invalid_documents.select(
        "export_id", "file_name", "verdict", "piece", "body"
    )


def orders(parsed: DataFrame) -> DataFrame:
    """Return one header per order in the accepted documents, with raw lines in `line_items`."""
    # Avoid a filter: predicate pushdown would repeat the parsing for every reference to its result.
    accepted_orders = F.when(F.col("verdict") == ACCEPTED, F.col("orders"))
    passthrough_cols = parsed.drop("body", *_PARSED_COLUMNS).columns
    raw = parsed.select(
        *passthrough_cols,
        "first_pos",
        F.posexplode(accepted_orders).alias("order_pos", "raw"),
    )
    fields = {
        name: F.col(f"raw.{path}")
        for name, path in schemas.NESTED_HEADER_FIELDS.items()
    }
    non_empty_arrays = [
        F.when(F.array_size(f"raw.{name}") > 0, F.col(f"raw.{name}"))
        for name in schemas.LINE_ARRAY_FIELDS
    ]
    fields |= {
        "order_pos": (F.col("first_pos") + F.col("order_pos")).cast("int"),
        "order_id": non_empty_or("raw.order_id", "raw.id"),
        "customer_id": non_empty_or("raw.customer.customer_id", "raw.customer_id"),
        "order_date": parse_timestamp(non_empty_or("raw.order_date", "raw.created_at")),
        "updated_at": parse_timestamp("raw.updated_at"),
        "currency": F.col("raw.currency"),
        "shipping_cost": _amount(F.col("raw"), "shipping_cost"),
        "status": F.col("raw.status"),
        "channel": F.col("raw.channel"),
        "payment_method": F.col("raw.payment_method"),
        "line_items": F.coalesce(*non_empty_arrays),
    }
    return facts.with_order_defaults(raw.withColumns(fields).drop("raw", "first_pos"))


def priced_lines(headers: DataFrame, rates: Rates = USD_RATES) -> DataFrame:
    """Return one priced fact per line item from `orders`, with `price_given` for the quality log.

    Two defaults depend on the JSON representation. A numeric quantity of 0 is treated as missing,
    while the string "0" is not. `unit_price` falls back to `unit_price_local` only when the key is
    absent, not when it is explicitly null.
    """
    item = F.col("item")
    raw_quantity = F.col("stated")
    is_numeric_zero = (raw_quantity == 0) & ~F.to_json(item["quantity"]).startswith('"')
    quantity = F.when(raw_quantity.isNull() | is_numeric_zero, 1.0).otherwise(
        raw_quantity
    )
    price = F.when(
        item["unit_price"].isNull(), _amount(item, "unit_price_local")
    ).otherwise(_amount(item, "unit_price"))
    fields = {
        "product_id": item["product_id"],
        "product_name": item["product_name"],
        "category": item["category"],
        "quantity": quantity,
        "unit_price_local": money.or_zero(price),
        "discount_pct": money.or_zero(_amount(item, "discount_pct")),
        "price_given": item["unit_price"].cast("string").isNotNull(),
    }
    revenue_inputs = (
        "quantity",
        "unit_price_local",
        "discount_pct",
        "exchange_rate_usd",
    )
    shipping = money.revenue_as_doubles(
        F.lit(1.0), F.col("shipping_cost"), F.lit(0.0), F.col("exchange_rate_usd")
    )
    return (
        facts.price_orders(headers, rates)
        .withColumn("shipping_cost_usd", shipping["usd"])
        .select("*", F.posexplode("line_items").alias("line_pos", "item"))
        .withColumn("stated", _amount(item, "quantity"))
        .withColumns(fields)
        .withColumn("revenue", money.revenue_as_doubles(*map(F.col, revenue_inputs)))
        .withColumns(
            {
                f"line_revenue_{unit}": F.col("revenue")[unit]
                for unit in ("local", "usd")
            }
        )
        .drop("line_items", "item", "stated", "revenue")
    )


def profile_fields(documents: DataFrame) -> DataFrame:
    """Count occurrences of each field by JSON type, including fields that are not in the schema."""
    object_type = "MAP<STRING, VARIANT>"

    def tag_level(level: str, entries: Column) -> Column:
        return F.struct(F.lit(level).alias("level"), entries.alias("entries"))

    def get_nested(key: str, data_type: str) -> Column:
        return F.try_variant_get(F.try_element_at("raw", F.lit(key)), "$", data_type)

    header_objects = F.array(
        tag_level("order", F.col("raw")),
        tag_level("customer", get_nested("customer", object_type)),
        tag_level("sales_rep", get_nested("sales_rep", object_type)),
    )
    line_arrays = F.array(
        *(
            get_nested(name, f"ARRAY<{object_type}>")
            for name in schemas.LINE_ARRAY_FIELDS
        )
    )
    lines = F.transform(
        F.flatten(F.array_compact(line_arrays)), lambda line: tag_level("line", line)
    )
    type_map = F.create_map(
        *(F.lit(text) for pair in _JSON_TYPES.items() for text in pair)
    )
    first_char = F.to_json("value").substr(1, 1)
    json_type = F.coalesce(F.try_element_at(type_map, first_char), F.lit("number"))
    return (
        _read(documents, f"ARRAY<{object_type}>", F.lit(ACCEPTED))
        .select("export_id", F.explode_outer("orders").alias("raw"))
        .select("export_id", F.inline(F.concat(header_objects, lines)))
        .select("export_id", "level", F.explode("entries").alias("field", "value"))
        .groupBy("level", "field", json_type.alias("json_type"))
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("export_id").alias("document_count"),
        )
    )


def delivery_overlap(headers: DataFrame) -> DataFrame:
    """Count each export's distinct orders: total, new, later superseded and duplicated in it."""
    copy_counts = (
        headers.groupBy("order_id", "export_id").count().where("order_id IS NOT NULL")
    )
    export_orders = materialize(copy_counts)
    export_ranges = export_orders.groupBy("order_id").agg(
        F.min("export_id").alias("first"), F.max("export_id").alias("last")
    )
    first_last_flags = export_ranges.selectExpr(
        "stack(2, first, 1, 0, last, 0, 1) AS (export_id, new, final)"
    )
    return (
        export_orders.unionByName(first_last_flags, allowMissingColumns=True)
        .groupBy("export_id")
        .agg(
            F.count("order_id").alias("order_count"),
            F.zeroifnull(F.sum("new")).alias("new_count"),
            (F.count("order_id") - F.zeroifnull(F.sum("final"))).alias(
                "superseded_count"
            ),
            F.count_if(F.col("count") > 1).alias("repeated_count"),
        )
    )


def _read(documents: DataFrame, orders_type: str, verdict: Column) -> DataFrame:
    """Add `_PARSED_COLUMNS`, using `verdict` to validate the `orders` of each readable piece."""

    def parse_and_validate(df: DataFrame, text: Column) -> DataFrame:
        return _unwrap(df.drop("large_size"), text, orders_type).withColumns(
            {
                "verdict": F.when(F.isnull("shape"), UNREADABLE).otherwise(verdict),
                "order_count": F.array_size("orders").cast("bigint"),
            }
        )

    if "large_size" not in documents.columns:
        size = F.octet_length("body")
        large_size = F.when(size > export_pieces.LARGE_BYTES, size)
        documents = documents.withColumn("large_size", large_size)
    small_docs = parse_and_validate(
        documents.where("large_size IS NULL"), F.col("body")
    )
    small_docs = small_docs.withColumns({"piece": F.lit(0), "first_pos": F.lit(0)})
    large_docs = documents.where("large_size IS NOT NULL")
    if large_docs.isEmpty():
        return small_docs
    pieces = parse_and_validate(
        export_pieces.split_into_pieces(large_docs), export_pieces.piece_as_document()
    )
    return small_docs.unionByName(
        _merge_piece_validation(materialize(pieces.drop("opening", "closing")))
    )


def _merge_piece_validation(pieces: DataFrame) -> DataFrame:
    """Propagate each document's most severe verdict and total order count to all its pieces."""
    doc_window = Window.partitionBy("export_id", "file_name")
    preceding_window = doc_window.orderBy("piece").rowsBetween(
        Window.unboundedPreceding, -1
    )
    severity = F.array_position(
        F.lit([ACCEPTED, BAD_AMOUNT, UNREADABLE]), F.col("verdict")
    )
    worst_verdict = F.max_by("verdict", severity).over(doc_window)
    is_readable = worst_verdict != UNREADABLE
    join_key = F.struct("export_id", "file_name", "piece")
    validation = pieces.select(
        join_key.alias("_piece"),
        worst_verdict.alias("verdict"),
        F.when(is_readable, F.max("shape").over(doc_window)).alias("shape"),
        F.when(is_readable, F.max("metadata").over(doc_window)).alias("metadata"),
        F.when(is_readable, F.sum("order_count").over(doc_window)).alias("order_count"),
        F.zeroifnull(F.sum("order_count").over(preceding_window)).alias("first_pos"),
    )
    joined = (
        pieces.drop(*validation.columns)
        .withColumn("_piece", join_key)
        .join(validation, "_piece")
    )
    return joined.withColumn(
        "orders", F.when(F.isnotnull("shape"), F.col("orders"))
    ).drop("_piece")


def _unwrap(documents: DataFrame, text: Column, orders_type: str) -> DataFrame:
    """Add `orders`, `metadata` and `shape`, all null unless `text` holds an array of objects."""
    # The parser stops after the first JSON value. Wrap the body in a two-element array so that
    # trailing text is also detected.
    wrapped = F.concat(F.lit("["), F.try_validate_utf8(text), F.lit(",0]"))
    second, third = (
        F.variant_get("_json", f"$[{index}]", "VARIANT") for index in (1, 2)
    )
    is_single_value = second.isNotNull() & third.isNull()
    is_array = text.rlike(r"\A\s*\[")
    orders_array = F.when(
        is_array, F.try_variant_get("_json", "$[0]", orders_type)
    ).otherwise(F.try_variant_get("_json", "$[0].orders", orders_type))
    is_readable = F.col("_readable")
    metadata = F.try_variant_get(
        "_json", "$[0].export_metadata", schemas.EXPORT_METADATA_SCHEMA
    )
    return (
        documents.withColumn("_json", F.try_parse_json(wrapped))
        .withColumn("_listed", orders_array)
        .withColumn("_readable", is_single_value & F.forall("_listed", F.isnotnull))
        .select(
            *documents.columns,
            F.when(is_readable, F.col("_listed")).alias("orders"),
            F.when(is_readable, metadata).alias("metadata"),
            F.when(is_readable, F.when(is_array, "array").otherwise("envelope")).alias(
                "shape"
            ),
        )
    )


def _amount(record: Column, field: str) -> Column:
    """Cast a numeric or string amount to double, returning null if it is missing."""
    return record[field].cast("string").try_cast("double")


def _is_invalid_amount(record: Column, field: str) -> Column:
    return ~record[field].cast("string").rlike(_NUMBER_OR_EMPTY)


def _has_invalid_amount(order: Column) -> Column:
    """Check an order for invalid amounts, including in line arrays that are not loaded."""
    lines = F.flatten(
        F.array_compact(F.array(*(order[name] for name in schemas.LINE_ARRAY_FIELDS)))
    )
    has_invalid_line = F.exists(
        lines,
        lambda line: reduce(
            or_,
            (_is_invalid_amount(line, name) for name in schemas.LINE_NUMERIC_FIELDS),
        ),
    )
    return _is_invalid_amount(order, "shipping_cost") | has_invalid_line
