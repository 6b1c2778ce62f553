"""Code lists: curve ids, feed keys and contract names with their labels.

These are the market's published identifiers. Every job takes its map as an
argument defaulting to the value here, so another region or vendor key set
needs no code change.
"""

from __future__ import annotations

# The four main settlement hubs and the column prefix each gets.
HUBS = {"HB_NORTH": "north", "HB_WEST": "west", "HB_SOUTH": "south", "HB_HOUSTON": "houston"}

# Settlement points that count as hubs: SQL LIKE pattern, case-sensitive.
HUB_PATTERN = "HB_%"

# Market type and interval length of the day-ahead and real-time price curves.
DAY_AHEAD = ("DAM", 60)
REAL_TIME = ("RTM", 15)

# Vendor settlement feed: curve key to hub label.
SETTLEMENT_FEED_HUBS = {"qh4ra": "HB_Houston", "zt8wm": "HB_North",
                        "pb2ne": "HB_South", "vk7sd": "HB_West"}

# Vendor renewable feed: actual wind generation keys to labels.
WIND_ACTUAL_KEYS = {"wn5gq": "HB_North", "ws2hb": "HB_South",
                    "ww8ke": "HB_West", "wt4pc": "Total"}
# Short-term wind and solar forecast keys of the same feed.
WIND_FORECAST_KEYS = ["fw1sy", "fw6nr", "fw3so", "fw9we"]
# Forecast and actual wind key of each region.
WIND_KEY_PAIRS = {"total": ("fw1sy", "wt4pc"), "north": ("fw6nr", "wn5gq"),
                  "south": ("fw3so", "ws2hb"), "west": ("fw9we", "ww8ke")}
SOLAR_FORECAST_KEYS = ["fs2sy", "fs5we", "fs8fw"]

# Actual load curves: ids 110-117 are weather zones, 119-123 load zones.
LOAD_ACTUAL_LABELS = {
    110: "wz_coast", 111: "wz_east", 112: "wz_far_west", 113: "wz_north",
    114: "wz_north_c", 115: "wz_southern", 116: "wz_south_c", 117: "wz_west",
    119: "north", 120: "south", 121: "west", 122: "houston", 123: "total",
}

# Load forecast curves; ids 9 and 16 both carry the north label and are pooled.
LOAD_FORECAST_LABELS = {
    9: "north", 10: "south", 11: "west", 12: "houston", 13: "coast", 14: "east",
    15: "far_west", 16: "north", 17: "north_central", 18: "south_central",
    19: "southern", 21: "system",
}

# Zones compared in the forecast error: zone, actual column, forecast column.
LOAD_ERROR_PAIRS = [
    ("north", "north", "north"), ("south", "south", "south"), ("west", "west", "west"),
    ("houston", "houston", "houston"), ("far_west", "wz_far_west", "far_west"),
    ("total", "total", "system"),
]

# Wind and solar forecast curves by region.
RENEWABLE_FORECAST_LABELS = {
    32: "panhandle", 33: "panhandle", 35: "coastal", 36: "coastal", 38: "south",
    39: "south", 41: "west", 42: "west", 44: "north", 45: "north",
    108: "system_wide", 109: "system_wide",
}

# Actual wind and solar curves by region; 22 and 106 share the system-wide label.
RENEWABLE_ACTUAL_LABELS = {
    22: "system_wide", 23: "panhandle", 24: "coastal", 25: "south", 26: "west",
    27: "north", 46: "system_wide_1", 106: "system_wide",
}

# Temperature forecast curves of the eight weather zones.
TEMPERATURE_LABELS = {
    1: "coast", 2: "east", 3: "far_west", 4: "north", 5: "north_central",
    6: "south_central", 7: "southern", 8: "west",
}

# Series types of the actual wind and solar curves.
WIND_ACTUALS = "WindPowerActuals"
SOLAR_ACTUALS = "SolarPowerActuals"

# Forward contracts.
NORTH_POWER_CONTRACTS = ["END", "NED", "FSP", "TPO", "XPC", "XPD"]
WEEKDAY_DAILY = "END"
WEEKEND_DAILY = "NED"
NORTH_HEAT_RATE = "XPR"
WEST_HEAT_RATE = "XQH"
GAS_PRODUCT = "NG LD1 Futures"
GAS_HUB = "Henry"

# Constant tags carried by the forward datasets.
CURVE_SOURCE = "ICE-NGX"
POWER_MARKET = "ERCOT"
GAS_MARKET = "HENRYHUB"
CURRENT_LABEL = "Current"

# The six kinds of forward code list and the id column each decodes.
FORWARD_CODE_KINDS = {
    "hub": "hub_id", "commodity": "commodity_id", "contract": "contract_id",
    "contract_type": "contract_type_id", "exchange": "exchange_id",
    "product": "product_id",
}
