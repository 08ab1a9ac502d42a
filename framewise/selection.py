"""Date and query filters that the preconfigured queries pass to the jobs as parameters."""

from datetime import UTC, datetime

SELECTED_DAY = "2021_8_19"
SECOND_DELIVERY_START = datetime(2021, 8, 20, tzinfo=UTC)
SELECTED_QUERIES = ("q1", "q2", "q3", "q4", "q5", "q6", "q7", "q8")
EXCLUDED_QUERIES = ("q3", "q9")
REANALYZED_QUERIES = ("q1", "q2", "q7", "q999")
