"""Measures, periods, ranges, presets and other study parameters.

These are plain values passed to the operators.  The defaults below are the
ones the shipped studies use.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Measure:
    """A clean observation column with the label and aggregate used in results."""

    label: str
    column: str
    agg: str  # "avg", "sum", "min" or "max"
    unit: str = ""

    def __post_init__(self):
        if self.agg.lower() not in AGGREGATES:
            raise ValueError(f"unsupported aggregate {self.agg!r}; use one of {AGGREGATES}")
        object.__setattr__(self, "agg", self.agg.lower())


AGGREGATES = ("avg", "sum", "min", "max")

# The six study measures: label, clean column, yearly aggregate, unit.
TEMP = Measure("temp", "temp", "avg", "°C")
PREC = Measure("prec", "prec", "sum", "mm")
WIND_VEL = Measure("wind_vel", "wind_vel", "avg", "m/s")
PRESS = Measure("press", "press_max", "avg", "hPa")
SUN_RAD = Measure("sun_rad", "sun_rad", "avg", "h")
REL_HUM = Measure("rel_hum", "rel_hum", "avg", "%")
MEASURES = (TEMP, PREC, WIND_VEL, PRESS, SUN_RAD, REL_HUM)
MEASURES_BY_LABEL = {m.label: m for m in MEASURES}


@dataclass(frozen=True)
class Period:
    """An inclusive date range.  ``Period.year(y)`` is one calendar year."""

    start: dt.date
    end: dt.date

    @staticmethod
    def year(y: int) -> "Period":
        return Period(dt.date(y, 1, 1), dt.date(y, 12, 31))

    @staticmethod
    def years(y0: int, y1: int) -> "Period":
        return Period(dt.date(y0, 1, 1), dt.date(y1, 12, 31))

    @staticmethod
    def parse(start: str, end: str | None = None) -> "Period":
        s = dt.date.fromisoformat(start)
        if end is None:
            return Period.year(s.year)
        return Period(s, dt.date.fromisoformat(end))


@dataclass(frozen=True)
class Range:
    """A closed range on one column; ``None`` leaves that end open."""

    column: str
    lo: float | None = None
    hi: float | None = None


@dataclass(frozen=True)
class Preset:
    """A named weather condition: every range must hold on the same row."""

    name: str
    ranges: tuple[Range, ...] = field(default_factory=tuple)


# The nine named conditions; bounds are inclusive and apply to single days.
CONDITION_PRESETS = (
    Preset("better_wind_power", (Range("wind_vel", 6, 9), Range("rel_hum", 0, 70))),
    Preset("better_sun_power", (Range("sun_rad", 6, None), Range("prec", 0, 1.5))),
    Preset("torrential_rains", (Range("prec", 100, None),)),
    Preset("storms", (Range("temp_max", 20, None), Range("rel_hum_max", 60, 100),
                      Range("press_min", None, 1010), Range("prec", 1, None))),
    Preset("agriculture", (Range("temp", 15, 25), Range("prec", 5, 10))),
    Preset("droughts", (Range("temp_max", 28, None), Range("prec", 0, 0), Range("sun_rad", 10, None))),
    Preset("fires", (Range("temp_max", 30, None), Range("rel_hum", 0, 30), Range("wind_vel", 5.5, None),
                     Range("prec", 0, 0), Range("sun_rad", 10, None))),
    Preset("heat_waves", (Range("temp_max", 35, None), Range("rel_hum", 0, 40), Range("prec", 0, 0),
                          Range("press_max", 1015, None), Range("sun_rad", 10, None),
                          Range("wind_vel", None, 3))),
    Preset("frosts", (Range("temp_max", None, 0),)),
)

# Landed province spellings and the clean name each maps to.
STATE_ALIASES = {
    "STA. CRUZ DE TENERIFE": "SANTA CRUZ DE TENERIFE",
    "BALEARES": "ILLES BALEARS",
    "ALMERÍA": "ALMERIA",
}

# Altitude bands of the network study, in metres; the last band is open above.
ALTITUDE_BANDS = ((0.0, 500.0), (500.0, 1000.0), (1000.0, 1500.0), (1500.0, 2000.0),
                  (2000.0, 2500.0), (2500.0, None))

# Study periods.
FIRST_YEAR = 1973
LAST_YEAR = 2024
FULL_RECORD = Period.years(FIRST_YEAR, LAST_YEAR)
STUDY_YEAR = 2024
CONDITIONS_PERIOD = Period.years(2014, 2024)
DECADE = Period.years(2014, 2024)

# Download windows of the primary provider.
WINDOW_DAYS = 15


@dataclass(frozen=True)
class Grid:
    """A regular lon/lat grid with both ends included."""

    region: str
    lon0: float
    lon1: float
    lat0: float
    lat1: float
    nx: int
    ny: int

    @property
    def dlon(self) -> float:
        return (self.lon1 - self.lon0) / (self.nx - 1)

    @property
    def dlat(self) -> float:
        return (self.lat1 - self.lat0) / (self.ny - 1)


# Map grids: the mainland with the Balearic Islands, and the Canary Islands.
MAINLAND_GRID = Grid("mainland", -9.5, 4.5, 35.0, 44.0, 1000, 1000)
CANARY_GRID = Grid("canary", -18.25, -13.25, 27.5, 29.5, 2000, 2000)
GRIDS = (MAINLAND_GRID, CANARY_GRID)
# Provinces drawn on the Canary map; every other province goes on the mainland map.
CANARY_STATES = ("LAS PALMAS", "SANTA CRUZ DE TENERIFE")


@dataclass(frozen=True)
class Variogram:
    """Spherical variogram: total sill, range (degrees) and nugget."""

    sill: float = 10.0
    range: float = 2.0
    nugget: float = 0.1


DEFAULT_VARIOGRAM = Variogram()
THINNING_RADIUS = 0.05
