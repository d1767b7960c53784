"""Default report parameters. They are fixed so that a run without options is reproducible.

Jobs that publish a day have no default date, and monitoring jobs use the current time.
"""

from datetime import date

# The last day of the stored series, and the day on which the raw responses were fetched.
LAST_SERIES_DAY = date(2025, 6, 29)
PROCESSING_DAY = date(2025, 7, 7)

PROTOCOL_HISTORY_START = date(2020, 1, 1)
REBUILD_DAY = date(2025, 6, 25)
INSPECTED_DAY = date(2025, 6, 27)
PREVIEW_DAY = date(2025, 6, 28)

RANGE_START = "2025-03-01"
RANGE_END = "2025-06-01"
LEGACY_ID = "0x7c41e9a05bd2f8361ac4907e5d13b6f28a09c7d4"
SLUG_PATTERN = "tidewick|marlowix|veldrith"

# Training cutoff dates for the models (inclusive).
FORECAST_ORIGIN = date(2025, 6, 22)
CLASSIFIER_TRAINED_THROUGH = date(2025, 5, 18)
