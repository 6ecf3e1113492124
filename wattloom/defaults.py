"""Constants for business rules, stored labels and default dates."""

from datetime import date

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168

# Load patterns follow local time in this zone. All timestamps are stored in UTC.
LOCAL_ZONE = "Europe/Paris"

# Meters report every 15 minutes, so an hour with fewer readings than this is incomplete.
READINGS_PER_HOUR = 4

# Metering service settings: the source tag for its rows, the maximum date range per request,
# the fixed UTC offset used for request bounds regardless of DST, and the first day with data.
SOURCE_TAG = "RTE"
REQUEST_DAYS = 180
REQUEST_OFFSET = "+02:00"
FIRST_DAY = date(2020, 1, 1)

# Forecasts use a one-week context window and a two-day horizon, with the 10%, 50% and 90% quantiles.
CONTEXT_HOURS = 168
HORIZON_HOURS = 48
HORIZON_LABEL = "H+48"
QUANTILE_LEVELS = (0.1, 0.5, 0.9)

# Train/test cutoff: hours before local midnight at the start of this day are for training, the rest for testing.
TEST_START = date(2025, 1, 1)
