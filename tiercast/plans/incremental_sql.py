"""DuckDB reference queries that compute the final tables of ``plans.incremental`` in a single batch."""

from tiercast.plans.shared_sql import (
    IN_LABEL_PERIOD,
    REVENUE,
    SALES,
    SEGMENT_COLUMNS,
    measures,
    scoring_sql,
    segments_cte,
)

_TOTALS = (
    f"max(created) AS last_purchase, count(created) AS frequency, {REVENUE} AS revenue"
)

UPSERT_CUSTOMER_TOTALS = f"""
SELECT market, customer_id, {_TOTALS},
       coalesce(sum(line_revenue) FILTER ({IN_LABEL_PERIOD}), 0)::DECIMAL(38,7) AS label_revenue
FROM {SALES} WHERE market IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL"""

STREAM_CLEAN_LINES = f"SELECT * FROM {SALES}"

STREAM_ORDER_TOTALS = (
    f"SELECT order_id, {_TOTALS} FROM {SALES} WHERE order_id IS NOT NULL GROUP BY ALL"
)

STREAM_MONTHLY_REVENUE = f"""
SELECT market, year_month, count(*) AS n_lines, {REVENUE} AS revenue, max(loaded_at) AS last_loaded
FROM {SALES} WHERE market IS NOT NULL AND created IS NOT NULL GROUP BY ALL"""

STREAM_CUSTOMER_SEGMENTS = f"""{segments_cte(where="loaded_at < DATE '2018-10-01'")},
    everybody AS {measures()}
SELECT entity AS customer_id, {SEGMENT_COLUMNS} FROM {scoring_sql("everybody")}"""
