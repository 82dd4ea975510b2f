"""DuckDB reference queries for ``plans.profiling``."""

from tiercast.plans.shared_sql import LINE_COLUMNS, SALES, statistics

NULL_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, count(*) - count({name}) AS null_rows, count(*) AS total_rows FROM order_lines"
    for name in (*LINE_COLUMNS.split(", "), "loaded_at")
)

DESCRIBE_NUMERIC = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count({name}) AS n_values, {statistics(f"{name}::DOUBLE")}
    FROM (SELECT *, year(created) * 100 + month(created) AS year_month FROM order_lines)"""
    for name in ("quantity", "unit_price", "year_month")
)

DESCRIBE_TIMESTAMP = f"""
SELECT market, sum(n)::BIGINT AS n_values, count(*) AS distinct_values,
       first(created ORDER BY n DESC, created) AS commonest, max(n) AS commonest_lines,
       min(created) AS first_created, max(created) AS last_created
FROM (SELECT market, created, count(*) AS n FROM {SALES}
      WHERE market IS NOT NULL AND created IS NOT NULL GROUP BY ALL)
GROUP BY market"""

COUNT_ENTITIES = f"""
SELECT count(*) AS n_lines, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       max(created) AS last_purchase, max(year_month) AS last_year_month
FROM {SALES}"""

MARKET_LINE_COUNTS = f"""
SELECT market, count(*) AS n_lines, row_number() OVER (ORDER BY count(*) DESC, market)::INT AS place
FROM {SALES} WHERE market IS NOT NULL GROUP BY market"""

TOP_MARKETS = f"""
SELECT market, count(DISTINCT order_id) AS orders,
       row_number() OVER (ORDER BY count(DISTINCT order_id) DESC, market)::INT AS place
FROM {SALES} WHERE market IS NOT NULL AND order_id IS NOT NULL GROUP BY market QUALIFY place <= 10"""

PREVIEW_LINES = f"""
WITH numbered AS (
    SELECT *, count(*) OVER () AS n,
           row_number() OVER (ORDER BY created, order_id, customer_id, product_id, quantity, unit_price, market) AS i
    FROM order_lines WHERE created IS NOT NULL)
SELECT 'first' AS side, i::INT AS place, {LINE_COLUMNS} FROM numbered WHERE i <= 5
UNION ALL
SELECT 'last', (n - i + 1)::INT, {LINE_COLUMNS} FROM numbered WHERE i > n - 5"""
