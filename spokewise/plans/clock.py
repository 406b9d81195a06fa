"""Default timestamps for the predefined queries, based on the August 2025 extract."""

from datetime import UTC, datetime

# Time range of the telemetry table, and end times of the two tables that follow it.
HISTORY_START = datetime(2025, 8, 1, tzinfo=UTC)
HISTORY_END = datetime(2025, 8, 8, 21, tzinfo=UTC)
SNAPSHOTS_END = datetime(2025, 8, 8, 23, tzinfo=UTC)
RAW_FILES_END = datetime(2025, 8, 9, 1, tzinfo=UTC)
# Start of the last day of history, which is the test set for models.
LAST_DAY = datetime(2025, 8, 8, tzinfo=UTC)
# End time of the second installation's polls.
ARCHIVE_END = datetime(2025, 8, 7, 18, tzinfo=UTC)
# A day whose polls were backfilled late, and the cutoff before which history expires.
BACKFILLED_DAY = datetime(2025, 8, 4, tzinfo=UTC)
RETENTION_CUTOFF = datetime(2025, 8, 5, tzinfo=UTC)
