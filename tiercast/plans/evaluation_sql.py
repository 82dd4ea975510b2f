"""DuckDB reference queries for ``plans.evaluation``."""

_PREDICTIONS_CTE = """
WITH answers AS (
        SELECT * FROM past_predictions
        WHERE data_split IS NOT NULL AND true_tier IS NOT NULL AND predicted_tier IS NOT NULL),
    tiers AS (SELECT DISTINCT model_name, data_split, unnest([true_tier, predicted_tier]) AS tier FROM answers)"""

MODEL_ACCURACY = f"""{_PREDICTIONS_CTE}
SELECT model_name, data_split, count(*) AS n_rows, count(*) FILTER (true_tier = predicted_tier) AS correct,
       correct / n_rows AS accuracy
FROM answers GROUP BY model_name, data_split"""

R_SQUARED = """
SELECT model_name, data_split, count(*) AS n_rows, sum((true_tier - predicted_value) ^ 2) AS sse,
       1 - sse / nullif(sum((true_tier - mean) ^ 2), 0) AS r2
FROM (SELECT *, avg(true_tier) OVER (PARTITION BY model_name, data_split) AS mean FROM past_predictions
      WHERE data_split IS NOT NULL AND true_tier IS NOT NULL AND isfinite(predicted_value))
GROUP BY model_name, data_split"""

CLASSIFICATION_REPORT = f"""{_PREDICTIONS_CTE},
    scores AS (
        SELECT model_name, data_split, tier, count(*) FILTER (true_tier = tier) AS support,
               count(*) FILTER (true_tier = tier AND predicted_tier = tier) AS correct,
               coalesce(correct / nullif(count(*) FILTER (predicted_tier = tier), 0), 0) AS p,
               coalesce(correct / nullif(support, 0), 0) AS r, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
        FROM tiers JOIN answers USING (model_name, data_split) GROUP BY model_name, data_split, tier)
SELECT model_name, data_split, tier::VARCHAR AS entry, p AS precision_score, r AS recall_score, f AS f1_score, support
FROM scores
UNION ALL
SELECT model_name, data_split, 'macro', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM scores GROUP BY ALL
UNION ALL
SELECT model_name, data_split, 'weighted', sum(p * support) / sum(support), sum(r * support) / sum(support),
       sum(f * support) / sum(support), sum(support)::BIGINT
FROM scores GROUP BY ALL
UNION ALL
SELECT model_name, data_split, 'accuracy', sum(correct) / sum(support), sum(correct) / sum(support),
       sum(correct) / sum(support), sum(support)::BIGINT
FROM scores GROUP BY ALL"""

CONFUSION_MATRIX = f"""{_PREDICTIONS_CTE}
SELECT model_name, data_split, a.tier AS true_tier, b.tier AS predicted_tier,
       count(*) FILTER (x.true_tier = a.tier AND x.predicted_tier = b.tier) AS n_rows
FROM tiers a JOIN tiers b USING (model_name, data_split) JOIN answers x USING (model_name, data_split)
GROUP BY ALL"""
