"""DuckDB reference queries for ``plans.segments``."""

from tiercast.plans.shared_sql import (
    REVENUE,
    SALES,
    SEGMENT_COLUMNS,
    measures,
    statistics,
    segments_cte,
)


def _repeat_purchases_sql(period: str) -> str:
    end = f"date_trunc('{period}', DATE '2018-12-01')"
    return f"""
    SELECT '{period}' AS period, customer_id, count(*) - 1 AS frequency,
           date_sub('{period}', min(start), max(start)) AS recency, date_sub('{period}', min(start), {end}) AS age,
           coalesce(avg(revenue) FILTER (start > first_start), 0) AS monetary_value
    FROM (SELECT customer_id, start, {REVENUE} AS revenue, min(start) OVER (PARTITION BY customer_id) AS first_start
          FROM (SELECT *, date_trunc('{period}', created) AS start FROM {SALES})
          WHERE customer_id IS NOT NULL AND start <= {end} GROUP BY customer_id, start)
    GROUP BY customer_id"""


RFM_MEASURES = f"SELECT entity AS customer_id, last_purchase, recency, frequency, orders, revenue FROM {measures()}"

REPEAT_PURCHASE_SUMMARY = (
    f"SELECT * EXCLUDE (period) FROM ({_repeat_purchases_sql('day')})"
)

REPEAT_PURCHASE_BY_PERIOD = (
    f"{_repeat_purchases_sql('month')} UNION ALL {_repeat_purchases_sql('week')}"
)

RFM_SEGMENTS = (
    f"{segments_cte()} SELECT entity AS customer_id, {SEGMENT_COLUMNS} FROM segments"
)

RFM_SEGMENTS_BY_ORDER = f"""{segments_cte("order_id", "market = 'Karnovel'")}
SELECT entity AS order_id, {SEGMENT_COLUMNS} FROM segments"""

RFM_SEGMENTS_PER_MARKET = f"""{segments_cte(group="market")}
SELECT grp AS market, entity AS customer_id, {SEGMENT_COLUMNS} FROM segments"""

RFM_CLUSTER_CENTRES = f"""{segments_cte()}
SELECT measure, cluster_id, centre, members AS customers, min_value, max_value FROM centres"""

RFM_CLUSTER_PROFILE = segments_cte() + " UNION ALL ".join(
    f"""SELECT '{name}' AS measure, {name}_cluster AS cluster_id, count(*) AS customers,
        {statistics(f"{name}::DOUBLE")} FROM segments GROUP BY cluster_id"""
    for name in ("recency", "frequency", "revenue")
)

OVERALL_SCORE_MEANS = f"""{segments_cte()}
SELECT overall_score, segment, count(*) AS customers, avg(recency) AS mean_recency,
       avg(frequency) AS mean_frequency, avg(revenue) AS mean_revenue
FROM segments GROUP BY ALL"""
