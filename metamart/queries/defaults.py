"""Default timestamps and dates for point-in-time queries."""

from datetime import UTC, date, datetime

# Exclusive cutoff for the uploads included in the previous build.
PREVIOUS_BUILD_TIME = datetime(2025, 12, 1, tzinfo=UTC)
# Reference date for calculating dataset age.
REPORT_DATE = date(2026, 1, 1)
