"""DuckDB reference queries for the ``plans.scoring`` results that do not depend on the model."""

from tiercast.plans.shared_sql import (
    IN_FEATURE_PERIOD,
    SEGMENT_COLUMNS,
    scoring_sql,
    segments_cte,
)


def _number(field: str, data_type: str, fraction_pattern: str = "") -> str:
    pattern = rf"^[ \t\r\n]*([+-]?[0-9]{{1,18}}{fraction_pattern})[ \t\r\n]*$"
    return f"nullif(regexp_extract({field}, '{pattern}', 1), '')::{data_type}"


_REVENUE = _number("revenue", "DECIMAL(38,7)", r"(\.[0-9]{1,7})?")

PARSE_REQUESTS = f"""
SELECT request_id, recency, frequency, revenue, if(code BETWEEN 0 AND 2, code, NULL)::INT AS segment_code,
       CASE WHEN recency IS NULL THEN 'recency' WHEN frequency IS NULL THEN 'frequency'
            WHEN revenue IS NULL THEN 'revenue' WHEN segment_code IS NULL THEN 'segment' END AS error
FROM (SELECT DISTINCT request_id, {_number("recency", "BIGINT")} AS recency,
             {_number("frequency", "BIGINT")} AS frequency, {_REVENUE} AS revenue,
             {_number("segment", "BIGINT")} AS code
      FROM score_requests)"""

ASSIGN_REQUEST_CLUSTERS = f"""{segments_cte(where=IN_FEATURE_PERIOD)},
    valid AS (SELECT 0 AS grp, * FROM ({PARSE_REQUESTS}) WHERE error IS NULL)
SELECT request_id, {SEGMENT_COLUMNS.replace("segment", "segment_code")} FROM {scoring_sql("valid")}"""
