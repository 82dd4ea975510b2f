"""DuckDB reference queries for ``plans.trends``."""

from tiercast.plans.shared_sql import (
    IN_FEATURE_PERIOD,
    REVENUE,
    SALES,
    measures,
    scoring_sql,
    segments_cte,
)

MONTHLY_MARKET_REVENUE = f"""
SELECT market, year_month, count(*) AS n_lines, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS customers, {REVENUE} AS revenue
FROM {SALES} WHERE market IS NOT NULL AND created IS NOT NULL GROUP BY ALL"""

SEGMENT_MONTHLY_REVENUE = f"""{segments_cte()}
SELECT *, revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY year_month), 0)::DOUBLE AS revenue_share
FROM (SELECT segment, year_month, count(DISTINCT customer_id) AS customers, count(*) AS n_lines, {REVENUE} AS revenue
      FROM {SALES} JOIN segments ON customer_id = entity WHERE created IS NOT NULL GROUP BY ALL)"""

RFM_MONTHLY_SNAPSHOTS = f"""
SELECT as_of, customer_id, (epoch_us(as_of::TIMESTAMP) - epoch_us(max(created))) // 86400000000 AS recency,
       count(*) AS frequency, {REVENUE} AS revenue
FROM {SALES} JOIN (SELECT make_date(2018, range, 1) AS as_of FROM range(1, 13)) ON created < as_of
WHERE customer_id IS NOT NULL GROUP BY as_of, customer_id"""

SEGMENT_MIGRATION = f"""{segments_cte(where=IN_FEATURE_PERIOD)},
    later AS {measures(where="created >= DATE '2018-06-01' AND created < DATE '2018-09-01'")}
SELECT coalesce(a.segment, 'Inactive') AS from_segment, coalesce(b.segment, 'Inactive') AS to_segment,
       count(*) AS customers
FROM segments a FULL JOIN {scoring_sql("later")} b USING (entity) GROUP BY ALL"""
