"""DuckDB reference queries for the jobs in ``forecasts``."""

from matchform.plans.shared_sql import GRADED_CTE


def _roc_auc(group_keys: str) -> str:
    """Build a query for per-group ROC AUC using the rank-sum formula, with mean ranks for ties."""
    return f"""
    SELECT {group_keys}, count(*) AS graded, sum(actual)::BIGINT AS positives,
        avg((actual = predicted)::INT) AS accuracy,
        (sum(actual * mean_rank) - positives * (positives + 1) / 2)
            / nullif(positives * (count(*) - positives), 0) AS roc_auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {group_keys} ORDER BY probability)
            + (count(*) OVER (PARTITION BY {group_keys}, probability) - 1) / 2 AS mean_rank
        FROM graded)
    GROUP BY {group_keys}"""


FORECAST_ACCURACY_AUC = f"WITH {GRADED_CTE} {_roc_auc('model_name')}"

# The exact values that approx_roc_auc estimates.
SEASON_ROC_AUC = f"""
WITH {GRADED_CTE} SELECT * EXCLUDE (accuracy) FROM ({_roc_auc("model_name, season")})"""

FORECAST_SEASON_STABILITY = f"""
SELECT model_name, count(*)::INT AS folds, count(roc_auc)::INT AS valid_folds,
    CASE WHEN folds = valid_folds THEN avg(roc_auc) END AS auc_mean,
    CASE WHEN folds = valid_folds THEN stddev_pop(roc_auc) END AS auc_std
FROM ({SEASON_ROC_AUC}) GROUP BY model_name"""

FORECAST_CLASS_REPORT = f"""
WITH {GRADED_CTE},
classes AS (
    SELECT model_name, class, count(*) FILTER (actual = class) AS n,
        count(*) FILTER (actual = class AND predicted = class) AS hits,
        hits / greatest(count(*) FILTER (predicted = class), 1) AS p, hits / greatest(n, 1) AS r,
        if(hits = 0, 0, 2 * p * r / (p + r)) AS f
    FROM graded, unnest([0, 1]) AS c(class) GROUP BY model_name, class)
SELECT model_name, class::VARCHAR AS report_row, p AS precision_score, r AS recall_score,
    f AS f1_score, n AS support FROM classes
UNION ALL SELECT model_name, 'accuracy', NULL, NULL, sum(hits) / sum(n), sum(n)::BIGINT
    FROM classes GROUP BY model_name
UNION ALL SELECT model_name, 'macro_avg', avg(p), avg(r), avg(f), sum(n)::BIGINT
    FROM classes GROUP BY model_name
UNION ALL SELECT model_name, 'weighted_avg', sum(p * n) / sum(n), sum(r * n) / sum(n),
    sum(f * n) / sum(n), sum(n)::BIGINT FROM classes GROUP BY model_name"""

FORECAST_CONFUSION_MATRIX = f"""
WITH {GRADED_CTE}
SELECT model_name, a AS actual, p AS predicted,
    count(*) FILTER (graded.actual = a AND graded.predicted = p) AS forecast_count
FROM graded, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells(a, p) GROUP BY model_name, a, p"""

FORECAST_ROC_CURVE = f"""
WITH {GRADED_CTE}
SELECT DISTINCT model_name, probability AS threshold,
    (sum(actual) OVER above)::BIGINT AS true_positives,
    (sum(1 - actual) OVER above)::BIGINT AS false_positives,
    true_positives / nullif(sum(actual) OVER (PARTITION BY model_name), 0) AS tpr,
    false_positives / nullif(sum(1 - actual) OVER (PARTITION BY model_name), 0) AS fpr
FROM graded WINDOW above AS (PARTITION BY model_name ORDER BY probability DESC)"""

FORECAST_CALIBRATION = f"""
WITH {GRADED_CTE}
SELECT model_name, least(floor(10 * probability), 9)::INT AS band, count(*) AS graded,
    avg(probability) AS mean_prob, avg(actual) AS home_win_share,
    avg((probability - actual) ** 2) AS brier
FROM graded GROUP BY ALL"""
