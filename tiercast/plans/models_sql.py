"""DuckDB reference query for brute-force k-nearest neighbours, the only ``plans.models`` result expressible in SQL."""

from tiercast.plans.lifetime_value_sql import SPLIT_TRAIN_TEST
from tiercast.plans.shared_sql import SEGMENT_COLUMNS, training_cte

_FEATURES = SEGMENT_COLUMNS.replace("segment", "segment_code").split(", ")
_IN_UNITS = ", ".join(f"({name} * 10000000)::DOUBLE AS {name}" for name in _FEATURES)
_SQUARED_DISTANCE = " + ".join(
    f"(a.{name} - b.{name}) * (a.{name} - b.{name})" for name in _FEATURES
)

KNN_CLASSIFIER = f"""{training_cte()},
    points AS MATERIALIZED (
        SELECT customer_id, data_split, ltv_cluster, {_IN_UNITS}
        FROM training JOIN ({SPLIT_TRAIN_TEST}) ON entity = customer_id),
    neighbours AS (
        SELECT a.customer_id,
               unnest(min({{'squared': {_SQUARED_DISTANCE}, 'id': b.customer_id, 'tier': b.ltv_cluster}}, 5)) AS n
        FROM points a JOIN points b ON b.data_split = 'train' GROUP BY a.customer_id),
    votes AS (
        SELECT customer_id, n.tier AS tier, count(*) AS votes, max(n.squared) AS squared FROM neighbours GROUP BY ALL)
SELECT customer_id, data_split, ltv_cluster, first(tier ORDER BY votes DESC, tier) AS prediction,
       sqrt(max(squared)) / 10000000 AS farthest
FROM points LEFT JOIN votes USING (customer_id) GROUP BY ALL"""
