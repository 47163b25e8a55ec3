"""DuckDB SQL equivalent of the only model with a closed-form solution."""

from rollbook.operators.sql import WEEKLY

COURSE_ATTENDANCE_FORECAST = f"""
WITH {WEEKLY}
SELECT semester_id, course_name, count(DISTINCT week_id) AS weeks_seen, regr_slope(is_present::INT, week_id) AS slope,
       max(week_id) + 1 AS next_week,
       greatest(0, least(1, regr_intercept(is_present::INT, week_id) + slope * next_week)) AS forecast_rate
FROM weekly_marks WHERE week_id >= 1 AND course_name IS NOT NULL GROUP BY 1, 2 HAVING weeks_seen >= 3
"""
