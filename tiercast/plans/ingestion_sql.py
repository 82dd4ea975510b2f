"""DuckDB reference queries for ``plans.ingestion``."""

from tiercast.plans.shared_sql import (
    IN_FEATURE_PERIOD,
    IN_LABEL_PERIOD,
    LINE_COLUMNS,
    SALES,
)

CLEAN_ORDER_LINES = f"SELECT {LINE_COLUMNS}, year_month, line_revenue FROM {SALES}"

WRITE_MARKET_SLICES = f"SELECT {LINE_COLUMNS} FROM {SALES} WHERE market IN ('Karnovel', 'Imbrath', 'Sulvane-West ')"

SPLIT_PERIODS = f"""
SELECT if({IN_FEATURE_PERIOD}, 'feature', 'label') AS period, order_id, customer_id, created,
       created::DATE AS order_date, line_revenue
FROM {SALES} WHERE market = 'Karnovel' AND ({IN_FEATURE_PERIOD} OR {IN_LABEL_PERIOD})"""
