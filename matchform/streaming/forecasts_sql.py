"""DuckDB reference query for the streaming job in ``forecasts``."""

from matchform.plans.shared_sql import GRADED_CTE

STREAM_FORECAST_ACCURACY = f"""
WITH {GRADED_CTE}
SELECT model_name, make_timestamp(epoch_us(issued_at))::DATE - days_in::INT AS period_start,
    count(*) AS graded, count(*) FILTER (actual = predicted) AS correct,
    correct / count(*) AS accuracy
FROM graded, range(7) AS r(days_in) GROUP BY model_name, period_start"""
