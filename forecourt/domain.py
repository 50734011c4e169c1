"""Fuel market constants: codes, thresholds and shared column names."""

# The fuel codes and states that the price feed is expected to send.
FUEL_TYPES = ("U91", "P95", "P98", "E10", "E85", "DL", "PDL", "B20", "LPG", "EV")
STATES = ("NSW", "TAS", "ACT")
STATE_NAMES = ("NEW SOUTH WALES", "TASMANIA", "AUSTRALIAN CAPITAL TERRITORY")

REGULAR_UNLEADED = "U91"
# Fuels that follow price cycles. Diesel and gas prices drift without cycling.
PETROL_GRADES = ("U91", "P95", "P98", "E10", "E85")
# EV charging is not sold by the litre, so it is excluded from cents-per-litre rules.
ELECTRIC = "EV"

# In cents per litre. Prices outside this range are likely data entry errors.
MIN_PLAUSIBLE_PRICE = 50
MAX_PLAUSIBLE_PRICE = 400
# Minimum single increase, in cents, that starts a new price cycle.
HIKE_CENTS = 10

# Stations within this distance of each other are considered competitors.
NEIGHBOUR_KM = 2.0

# Time zone for business dates and hours, regardless of the session time zone.
MARKET_TIMEZONE = "Australia/Sydney"

PRICE_TYPE = "decimal(38,9)"

PRICE = "price_cents_per_litre"
AVG_PRICE = "avg_price_cents_per_litre"
MIN_PRICE = "min_price_cents_per_litre"
MAX_PRICE = "max_price_cents_per_litre"
UPDATED_AT = "last_updated_at"

STATION_FUEL_KEYS = ["stationcode", "fueltype"]
SUBURB_FUEL_KEYS = ["suburb", "fueltype"]
SUBURB_DAY_KEYS = ["report_date", "suburb", "fueltype"]
