"""DuckDB reference queries for ``plans.lifetime_value``."""

from tiercast.plans.shared_sql import (
    IN_FEATURE_PERIOD,
    IN_LABEL_PERIOD,
    SEGMENT_COLUMNS,
    measures,
    reclustering_sql,
    statistics,
    upper_fence_sql,
    training_cte,
)

_SCORES = SEGMENT_COLUMNS.removesuffix(", segment")
_TRAINING_COLUMNS = f"{SEGMENT_COLUMNS}, segment_code, ltv_revenue, ltv_cluster"
_ONE_HOT = f"""
SELECT entity AS customer_id, {_SCORES}, (segment = 'Low-Value')::INT AS segment_low,
       (segment = 'Mid-Value')::INT AS segment_mid, (segment = 'High-Value')::INT AS segment_high,
       ltv_revenue, ltv_cluster
FROM training"""
_NUMERIC = [
    *_SCORES.split(", "),
    "segment_low",
    "segment_mid",
    "segment_high",
    "ltv_revenue",
    "ltv_cluster",
]
_WITH_CORRELATIONS = f"""{training_cte()},
    numbers AS (UNPIVOT (SELECT customer_id, COLUMNS(* EXCLUDE (customer_id))::DOUBLE FROM ({_ONE_HOT}))
                ON COLUMNS(* EXCLUDE (customer_id)) INTO NAME name VALUE v),
    found AS (
        SELECT a.name AS column_a, b.name AS column_b, corr(a.v, b.v) AS r
        FROM numbers a JOIN numbers b USING (customer_id)
        GROUP BY ALL HAVING min(a.v) < max(a.v) AND min(b.v) < max(b.v)),
    correlations AS (
        SELECT * FROM (SELECT column_a, unnest({_NUMERIC}) AS column_b FROM unnest({_NUMERIC}) t(column_a))
        LEFT JOIN found USING (column_a, column_b))"""

PERIOD_REVENUE = f"SELECT entity AS customer_id, frequency AS n_lines, revenue FROM {measures(where=IN_LABEL_PERIOD)}"

WINSORIZE_LTV = f"""
SELECT customer_id, revenue, cap, least(revenue::DOUBLE, cap) AS ltv_revenue
FROM (SELECT *, (SELECT {upper_fence_sql("revenue")} FROM ({PERIOD_REVENUE})) AS cap FROM ({PERIOD_REVENUE}))"""

_WITH_STAGES = f"""WITH stages AS (
    SELECT unnest(['raw', 'capped']) AS stage, unnest([revenue::DOUBLE, ltv_revenue]) AS v FROM ({WINSORIZE_LTV}))"""

LTV_HISTOGRAM = f"""{_WITH_STAGES},
    ranges AS (SELECT stage, min(v) AS low, max(v) AS high, if(low < high, 20, 1) AS bins FROM stages GROUP BY stage),
    bounds AS (
        SELECT stage, bin_no::INT AS bin_no, bin_no = bins - 1 AS is_last,
               low + bin_no * (high - low) / 20 AS lower_bound,
               if(is_last, high, low + (bin_no + 1) * (high - low) / 20) AS upper_bound
        FROM (SELECT *, unnest(range(bins)) AS bin_no FROM ranges))
SELECT stage, bin_no, lower_bound, upper_bound,
       count(*) FILTER (v >= lower_bound AND (v < upper_bound OR is_last)) AS customers
FROM bounds JOIN stages USING (stage) GROUP BY ALL"""

LTV_BOX_STATS = f"""{_WITH_STAGES},
    fences AS (SELECT stage, {statistics("v")}, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
               FROM stages GROUP BY stage)
SELECT stage, count(*) AS customers, q1, median, q3, min(v) FILTER (v BETWEEN low AND high) AS low_whisker,
       max(v) FILTER (v BETWEEN low AND high) AS high_whisker, count(*) FILTER (v < low) AS low_outliers,
       count(*) FILTER (v > high) AS high_outliers
FROM stages JOIN fences USING (stage) GROUP BY ALL"""

LTV_TRAINING_SET = (
    f"{training_cte()} SELECT entity AS customer_id, {_TRAINING_COLUMNS} FROM training"
)

LTV_TRAINING_SET_BY_ORDER = f"""{training_cte("order_id", "market = 'Karnovel'", features="true")}
SELECT entity AS order_id, {_TRAINING_COLUMNS} FROM training"""

LTV_TRAINING_SET_PER_MARKET = f"""{training_cte(group="market")}
SELECT grp AS market, entity AS customer_id, {_TRAINING_COLUMNS} FROM training"""


def _ltv_window_sql(cutoff: str) -> str:
    features_sql = measures(
        where=f"created >= {cutoff} - INTERVAL 3 MONTH AND created < {cutoff}"
    )
    labels_sql = measures(
        where=f"created >= {cutoff} AND created < {cutoff} + INTERVAL 6 MONTH"
    )
    return f"""
    SELECT {cutoff} AS cutoff, entity AS customer_id, b.recency, b.frequency, b.revenue,
           if(a.revenue IS NULL, 0, least(a.revenue::DOUBLE, (SELECT {upper_fence_sql("revenue")} FROM {labels_sql})))
           AS ltv_revenue
    FROM {features_sql} b LEFT JOIN {labels_sql} a USING (entity)"""


ROLLING_LTV_WINDOWS = " UNION ALL ".join(
    _ltv_window_sql(f"DATE '2018-0{month}-01'") for month in (4, 5, 6)
)

LTV_TIER_PROFILE = f"""{training_cte()}
SELECT ltv_cluster, count(*) AS customers, {statistics("ltv_revenue")} FROM training GROUP BY ltv_cluster"""

SEGMENT_SCATTER = f"""{training_cte()}
SELECT segment, overall_score, floor(ltv_revenue / 100)::BIGINT AS ltv_bin, count(*) AS customers
FROM training WHERE ltv_revenue < 3446 GROUP BY ALL"""

SEGMENT_TIER_AGREEMENT = f"""{training_cte()}
SELECT segment, ltv_cluster, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY segment) AS segment_share,
       avg(ltv_revenue) AS mean_ltv, segment_code = ltv_cluster AS agrees
FROM training GROUP BY segment, segment_code, ltv_cluster"""

ONE_HOT_SEGMENTS = training_cte() + _ONE_HOT

CORRELATION_MATRIX = f"""{_WITH_CORRELATIONS}
SELECT * FROM correlations WHERE column_a NOT LIKE 'segment%' AND column_b NOT LIKE 'segment%'"""

LABEL_CORRELATIONS = f"""{_WITH_CORRELATIONS}
SELECT column_a AS column_name, r, row_number() OVER (ORDER BY round(r, 9) DESC NULLS LAST, column_a)::INT AS place
FROM correlations WHERE column_b = 'ltv_cluster'"""

SPLIT_TRAIN_TEST = f"""
SELECT entity AS customer_id, (('0x' || md5('56:' || entity)[:8])::BIGINT % 10000)::INT AS bucket,
       if(bucket < 500, 'test', 'train') AS data_split
FROM {measures(where=IN_FEATURE_PERIOD)}"""

FEATURE_TABLE = f"""{training_cte()}
SELECT customer_id, data_split, {_SCORES}, segment_code, ltv_cluster
FROM training JOIN ({SPLIT_TRAIN_TEST}) ON entity = customer_id"""

COMPARE_SEGMENT_SETTINGS = training_cte() + " UNION ALL ".join(
    f"SELECT '{name}' AS setting, entity AS customer_id, {_TRAINING_COLUMNS} FROM {reclustering_sql(*params)}"
    for name, *params in [
        ("elbow", (3, 4, 3), 1, 3, 3),
        ("coarse", (2, 2, 2), 0, 1, 2),
        ("fine", (6, 5, 5), 4, 6, 5),
    ]
)
