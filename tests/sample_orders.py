"""Twelve sample orders from one year, with known report results. All names are fictional."""

# Order date, status, channel, customer ID, segment, currency, shipping cost, and line items as
# (product ID, quantity, unit price, discount percentage).
ORDERS = [
    (
        "2024-01-05",
        "Delivered",
        "Online",
        "1042",
        "Premium",
        "USD",
        9.99,
        [("501", 2, 149.99, 10), ("318", 1, 49.99, 0)],
    ),
    (
        "2024-01-08",
        "Delivered",
        "In-Store",
        "2187",
        "Business",
        "USD",
        0,
        [("102", 4, 299.99, 15)],
    ),
    (
        "2024-02-12",
        "Returned",
        "Online",
        "0893",
        "Standard",
        "USD",
        4.99,
        [("207", 1, 59.99, 5), ("214", 2, 24.99, 5)],
    ),
    (
        "2024-02-20",
        "Delivered",
        "Online",
        "1042",
        "Premium",
        "USD",
        9.99,
        [("620", 1, 399.99, 0)],
    ),
    (
        "2024-03-03",
        "Delivered",
        "Partner",
        "3301",
        "Business",
        "EUR",
        49.99,
        [("501", 10, 149.99, 20), ("620", 5, 399.99, 25)],
    ),
    (
        "2024-03-14",
        "Delivered",
        "Online",
        "4455",
        "Standard",
        "USD",
        4.99,
        [("415", 1, 89.99, 0), ("416", 1, 44.99, 10)],
    ),
    (
        "2024-04-01",
        "Cancelled",
        "Online",
        "5512",
        "Standard",
        "USD",
        0,
        [("102", 2, 299.99, 0)],
    ),
    (
        "2024-04-18",
        "Delivered",
        "In-Store",
        "6671",
        "Business",
        "USD",
        0,
        [("102", 6, 299.99, 20), ("318", 6, 49.99, 10)],
    ),
    (
        "2024-05-22",
        "Delivered",
        "Online",
        "7780",
        "Premium",
        "EUR",
        19.99,
        [("620", 2, 399.99, 5), ("207", 2, 149.99, 5)],
    ),
    (
        "2024-07-09",
        "Delivered",
        "Partner",
        "2187",
        "Business",
        "USD",
        0,
        [("102", 10, 299.99, 25)],
    ),
    (
        "2024-09-30",
        "Processing",
        "Online",
        "8891",
        "Standard",
        "USD",
        7.99,
        [("207", 1, 59.99, 0), ("415", 1, 89.99, 0)],
    ),
    (
        "2024-11-15",
        "Delivered",
        "In-Store",
        "1042",
        "VIP",
        "USD",
        0,
        [("416", 1, 44.99, 0), ("214", 3, 24.99, 0)],
    ),
]
CATEGORIES = {
    "102": "Furniture",
    "207": "Sports",
    "214": "Sports",
    "318": "Electronics",
    "415": "Home Appliances",
    "416": "Home Appliances",
    "501": "Electronics",
    "620": "Electronics",
}
# Alternative category spellings, keyed by (order number, product ID).
CATEGORY_VARIANTS = {
    (3, "207"): "Sports & Fitness",
    (3, "214"): "Sports & Fitness",
    (6, "416"): "home appliances",
}


def build_export_orders():
    """Return the sample orders as JSON-serializable dicts."""
    return [
        _build_order(order_number, *fields)
        for order_number, fields in enumerate(ORDERS, start=1)
    ]


def _build_order(
    order_number,
    order_date,
    status,
    channel,
    customer_id,
    segment,
    currency,
    shipping_cost,
    line_items,
):
    return {
        "order_id": f"order-{order_number:02}",
        "order_date": f"{order_date}T10:00:00Z",
        "status": status,
        "channel": channel,
        "customer": {
            "customer_id": customer_id,
            "full_name": f"Buyer {customer_id}",
            "segment": segment,
        },
        "currency": currency,
        "shipping_cost": shipping_cost,
        "line_items": [
            {
                "product_id": product_id,
                "product_name": f"Article {product_id}",
                "category": CATEGORY_VARIANTS.get(
                    (order_number, product_id), CATEGORIES[product_id]
                ),
                "quantity": quantity,
                "unit_price": unit_price,
                "discount_pct": discount_pct,
            }
            for product_id, quantity, unit_price, discount_pct in line_items
        ],
    }
