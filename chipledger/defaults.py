"""Default settings for the clinic chain. Jobs accept overrides as keyword arguments."""

from datetime import date, datetime

# The last day of the reporting period. Jobs use it as "today" instead of the system clock,
# so reruns are reproducible.
AS_OF = date(2024, 8, 31)
# The point in time that history reports compare with the latest state.
PINNED_TIMESTAMP = datetime(2024, 8, 25)

DOGS = "Caninos"
CATS = "Felinos"

BREZAL = "Clínica Brezal"
TORDEN = "Clínica Tordén"
ALMIZAR = "Clínica Almizar"

# Age range for implanting a chip, in days. For a younger pet the chip is only reserved.
MIN_IMPLANT_AGE = 60
MAX_IMPLANT_AGE = 259
