"""Explicit schemas for the input tables, so reads need no schema inference pass."""

LINE_TYPES = {
    "order_id": "bigint",
    "customer_id": "bigint",
    "created": "timestamp_ntz",
    "product_id": "bigint",
    "quantity": "decimal(12,3)",
    "unit_price": "decimal(14,4)",
    "market": "string",
}
LINE_COLUMNS = tuple(LINE_TYPES)

# Maps each order-line column to its name in the order system's workbook, CSV and JSON exports.
EXPORT_NAMES = {
    "order_id": "order_id",
    "customer_id": "customer_id",
    "created": "created",
    "product_id": "ordereditem_product_id",
    "quantity": "ordereditem_quantity",
    "unit_price": "ordereditem_unit_price_net",
    "market": "group",
}

LINE_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in LINE_TYPES.items())

ORDER_LINES = f"{LINE_SCHEMA}, loaded_at timestamp_ntz"
ORDER_WORKBOOKS = (
    "file_id bigint, file_path string, modified_at timestamp_ntz, file_bytes binary"
)
EXPORT_RECORDS = "record_id bigint, file_name string, line_no int, body string"
SCORE_REQUESTS = "request_id bigint, received_at timestamp_ntz, recency string, frequency string, revenue string, segment string"
PAST_PREDICTIONS = "example_id bigint, model_name string, data_split string, true_tier int, predicted_tier int, predicted_value double"
