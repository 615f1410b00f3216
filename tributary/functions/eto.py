"""FAO-56 Penman-Monteith reference evapotranspiration as column expressions.

Allen, Pereira, Raes and Smith (1998), *Crop evapotranspiration*, FAO
Irrigation and Drainage Paper 56: eq. 6 for grass reference ETo, with the
saturation vapour pressure (eqs. 11-13), psychrometric constant (eqs. 7-8),
extraterrestrial radiation and daylight hours (eqs. 21-25, 34), net
radiation (eqs. 37-40) and monthly soil heat flux (eqs. 43-44).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# FAO-56 constants: solar constant (MJ m-2 min-1), Stefan-Boltzmann
# constant (MJ K-4 m-2 day-1), albedo of the grass reference, Angstrom
# coefficients, and the Hargreaves radiation coefficient for inland sites.
SOLAR_CONSTANT = 0.0820
STEFAN_BOLTZMANN = 4.903e-9
ALBEDO = 0.23
ANGSTROM_A = 0.25
ANGSTROM_B = 0.50
HARGREAVES_KRS = 0.16


def sat_vapour_pressure(t: Column) -> Column:
    """e°(T) in kPa (eq. 11)."""
    return 0.6108 * F.exp(17.27 * t / (t + 237.3))


def atmospheric_pressure(z: Column) -> Column:
    """P in kPa at elevation z metres (eq. 7)."""
    return 101.3 * F.pow((293.0 - 0.0065 * z) / 293.0, 5.26)


def extraterrestrial_radiation(lat_deg: Column, doy: Column) -> tuple[Column, Column]:
    """(Ra in MJ m-2 day-1, daylight hours N) for latitude and day of year (eqs. 21-25, 34)."""
    phi = F.radians(lat_deg)
    dr = 1 + 0.033 * F.cos(2 * math.pi * doy / 365.0)
    dec = 0.409 * F.sin(2 * math.pi * doy / 365.0 - 1.39)
    arg = -F.tan(phi) * F.tan(dec)
    ws = F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), arg)))
    ra = (
        24 * 60 / math.pi * SOLAR_CONSTANT * dr
        * (ws * F.sin(phi) * F.sin(dec) + F.cos(phi) * F.cos(dec) * F.sin(ws))
    )
    return ra, 24 * ws / math.pi


def wind_at_2m(uz: Column, height: float) -> Column:
    """Wind speed at 2 m from a sensor at ``height`` metres (eq. 47)."""
    return uz * 4.87 / math.log(67.8 * height - 5.42)


def penman_monteith(
    tmax: Column,
    tmin: Column,
    ea: Column,
    u2: Column,
    rs: Column,
    ra: Column,
    z: Column,
    g: Column,
) -> tuple[Column, Column]:
    """(ETo in mm/day, net radiation Rn) from daily-mean terms (eq. 6, eqs. 37-40)."""
    t = (tmax + tmin) / 2
    es = (sat_vapour_pressure(tmax) + sat_vapour_pressure(tmin)) / 2
    delta = 4098 * sat_vapour_pressure(t) / ((t + 237.3) * (t + 237.3))
    gamma = 0.000665 * atmospheric_pressure(z)
    rso = (0.75 + 2e-5 * z) * ra
    ratio = F.least(F.lit(1.0), rs / rso)
    tk4 = (F.pow(tmax + 273.16, 4) + F.pow(tmin + 273.16, 4)) / 2
    rnl = STEFAN_BOLTZMANN * tk4 * (0.34 - 0.14 * F.sqrt(ea)) * (1.35 * ratio - 0.35)
    rn = (1 - ALBEDO) * rs - rnl
    eto = (0.408 * delta * (rn - g) + gamma * 900 / (t + 273) * u2 * (es - ea)) / (delta + gamma * (1 + 0.34 * u2))
    return eto, rn


def solar_radiation(rs: Column, n_hours: Column, daylight: Column, ra: Column, tmax: Column, tmin: Column) -> Column:
    """Measured Rs, else Angstrom from sunshine hours (eq. 35), else Hargreaves (eq. 50)."""
    angstrom = (ANGSTROM_A + ANGSTROM_B * n_hours / daylight) * ra
    hargreaves = HARGREAVES_KRS * F.sqrt(F.greatest(tmax - tmin, F.lit(0.0))) * ra
    return F.coalesce(rs, angstrom, hargreaves)


def actual_vapour_pressure(ea: Column, rh: Column, tmax: Column, tmin: Column) -> Column:
    """Measured ea, else from mean relative humidity, else e°(Tmin) (eqs. 19, 48)."""
    es = (sat_vapour_pressure(tmax) + sat_vapour_pressure(tmin)) / 2
    return F.coalesce(ea, rh / 100.0 * es, sat_vapour_pressure(tmin))
