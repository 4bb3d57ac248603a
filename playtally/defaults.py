"""Default dates and timestamps for reports.

Named queries take the current time as an argument rather than reading the wall clock, so their
results are reproducible.
"""

from datetime import UTC, date, datetime

AS_OF = datetime(2026, 10, 26, 21, 0, tzinfo=UTC)
PANEL_TIMESTAMPS = (datetime(2026, 10, 26, 3, 40, tzinfo=UTC), AS_OF)
BATCH_CUTOFF = datetime(2026, 10, 26, tzinfo=UTC)

REPORT_FIRST_DAY = date(2026, 10, 17)
REPORT_LAST_DAY = date(2026, 10, 23)

# Train/test cutoffs: models are trained on earlier data and evaluated on later data.
RECOMMENDER_CUTOFF = datetime(2026, 10, 12, tzinfo=UTC)
CHURN_CUTOFF = datetime(2026, 10, 12, tzinfo=UTC)
SKIP_MODEL_CUTOFF = datetime(2026, 10, 26, tzinfo=UTC)
FORECAST_FIRST_DAY = date(2026, 10, 19)
