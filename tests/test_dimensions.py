"""Test the business rules of the product and customer dimensions on small inputs."""

from datetime import date

from ordermart.operators import customers, products
from ordermart.operators.integrity import find_interval_violations
from tests.support import at, frame, collect_tuples


def lines(spark, *product_attributes):
    rows = [
        (line_id, "P", name, category)
        for line_id, (name, category) in enumerate(product_attributes)
    ]
    return frame(
        spark,
        "line_id BIGINT, product_id STRING, product_name STRING, category STRING",
        rows,
    )


def orders(spark, *observations):
    ddl = """order_id STRING, customer_id STRING, customer_full_name STRING,
        customer_segment STRING, order_date TIMESTAMP"""
    return frame(
        spark, ddl, [(ts, "C", "Ann", segment, at(ts)) for ts, segment in observations]
    )


def collect_validity_intervals(versions):
    return sorted(
        collect_tuples(versions, "effective_date", "segment", "expiration_date")
    )


def january(day):
    return date(2024, 1, day)


def test_category_is_chosen_by_distinct_spellings_not_line_count(spark):
    product_attributes = [("Kite", "Toys")] * 5 + [("Kite", "games"), ("Kite", "GAMES")]
    assert collect_tuples(products.dim_product(lines(spark, *product_attributes))) == [
        ("P", "Kite", "Games")
    ]


def test_product_name_falls_back_to_id_when_first_line_has_null_name(spark):
    lines_df = lines(spark, (None, None), ("Kite", "Zoo"))
    assert collect_tuples(products.dim_product(lines_df)) == [("P", "P", "Unknown")]
    assert collect_tuples(products.product_names(lines_df)) == [("P", "P")]


def test_reverting_to_previous_segment_appears_only_in_change_history(spark):
    orders_df = orders(
        spark, ("2024-01-01", "A"), ("2024-01-10", "B"), ("2024-01-20", "A")
    )
    first_interval = (january(1), "A", january(9))
    assert collect_validity_intervals(customers.dim_customer(orders_df)) == [
        first_interval,
        (january(10), "B", None),
    ]
    observations = customers.extract_observations(orders_df, ["segment"], "order_id")
    assert collect_validity_intervals(
        customers.change_history(observations, ["segment"], "order_id")
    ) == [
        first_interval,
        (january(10), "B", january(19)),
        (january(20), "A", None),
    ]


def test_latest_same_day_version_is_effective_for_entire_day(spark):
    orders_df = orders(
        spark,
        ("2024-01-05T08:00", "Z"),
        ("2024-01-05T09:00", "A"),
        ("2024-01-01", None),
    )
    versions = customers.dim_customer(orders_df)
    assert collect_validity_intervals(versions) == [
        (january(5), "A", None),
        (january(5), "Z", january(4)),
    ]
    fact_rows = [
        (1, "C", january(4)),
        (2, "C", january(5)),
        (3, "C", None),
        (4, None, january(5)),
    ]
    facts_df = frame(
        spark, "id INT, customer_id STRING, order_date_key DATE", fact_rows
    )
    result_df = customers.with_version(facts_df, versions, ["segment"], "id").orderBy(
        "id"
    )
    assert collect_tuples(result_df, "segment", "match_count") == [
        (None, 0),
        ("A", 1),
        (None, 0),
        (None, 0),
    ]


def test_expiration_date_is_inclusive(spark):
    versions = customers.dim_customer(
        orders(spark, ("2024-01-01", "A"), ("2024-01-10", "B"))
    )
    segments = [
        collect_tuples(customers.as_of(versions, january(day)), "segment")
        for day in (9, 10)
    ]
    assert segments == [[("A",)], [("B",)]]
