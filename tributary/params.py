"""Default parameters of the naturalisation workflow.

Every operator takes these as keyword arguments; the values here are the
defaults of the published workflow.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

# Naturalisation period, inclusive.
PERIOD_START = _dt.date(2007, 7, 31)
PERIOD_END = _dt.date(2018, 6, 30)

# Flow estimation.
MIN_GAUGINGS = 8
SEARCH_RADIUS_M = 50_000.0
GAP_LIMIT_ROWS = 10
NONPOSITIVE_STANDIN = 0.001
REPORT_DECIMALS = 3

# Consent statuses that count a WAP as consented, compared exactly.
CONSENT_STATUSES = (
    "Issued - Active",
    "Terminated - Surrendered",
    "Terminated - Expired",
    "Terminated - Replaced",
    "Terminated - Cancelled",
)

# Water-use recoding applied before water-year totals.
USE_RECODING = {"industrial": "other", "municipal": "other"}

# Plausible metered usage: water-year ratio bounds and minimum month ratio.
YEAR_RATIO_MIN = 0.04
YEAR_RATIO_MAX = 2.0
MONTH_RATIO_MIN = 0.001

# Climate stations: study box in degrees and the elevation used for all.
STATION_BOX = {"lon_min": 169.0, "lon_max": 174.2, "lat_min": -45.5, "lat_max": -41.7}
STATION_ELEVATION_M = 500.0
ETO_GAP_LIMIT_MONTHS = 10
WIND_SENSOR_HEIGHT_M = 10.0

# Climate summary properties used for evapotranspiration: source property
# name, standard variable name, and the multiplier to standard units
# (None marks the sunshine total, divided by the days in the month).
MET_PROPERTIES = (
    ("air_temperature_max_mean", "tmax", 1.0),
    ("air_temperature_min_mean", "tmin", 1.0),
    ("vapour_pressure_mean", "ea", 0.1),
    ("wind_speed_mean", "u10", 1.0),
    ("sunshine_duration_total", "n", None),
    ("global_radiation_mean", "rs", 1.0),
    ("relative_humidity_mean", "rh", 1.0),
)
MET_VARIABLES = tuple(v for _, v, _ in MET_PROPERTIES)


@dataclass(frozen=True)
class Settings:
    """What a user chooses for one naturalisation run.

    ``axis`` sets which dates gap filling counts: those that any recorder has ('observed') or every date of the period
    ('calendar'). ``missing_months`` sets what a WAP took in months without a rate between its first and last one: what
    the months around them suggest ('interpolate') or nothing ('zero').
    """

    start: _dt.date = PERIOD_START
    end: _dt.date = PERIOD_END
    radius: float = SEARCH_RADIUS_M
    min_gaugings: int = MIN_GAUGINGS
    statuses: tuple[str, ...] = CONSENT_STATUSES
    axis: str = "observed"
    missing_months: str = "interpolate"

    def __post_init__(self) -> None:
        for name, allowed in (("axis", ("observed", "calendar")), ("missing_months", ("interpolate", "zero"))):
            if getattr(self, name) not in allowed:
                raise ValueError(f"{name} must be one of {', '.join(allowed)}")
