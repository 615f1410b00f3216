"""Transverse Mercator projection as column expressions.

Forward projection by the Krüger series in the third flattening
(Karney 2011, eqs. 7-11), to fourth order, which is accurate to well
under a millimetre within a few thousand kilometres of the central meridian.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# GRS80 ellipsoid and the national transverse Mercator grid (EPSG:2193).
GRS80_A = 6_378_137.0
GRS80_INV_F = 298.257222101
NZTM = {"lon0": 173.0, "k0": 0.9996, "false_easting": 1_600_000.0, "false_northing": 10_000_000.0}


def _series(inv_f: float) -> tuple[float, float, list[float]]:
    f = 1.0 / inv_f
    n = f / (2.0 - f)
    e = math.sqrt(f * (2.0 - f))
    n2, n3, n4 = n * n, n**3, n**4
    rectifying = (1.0 + n2 / 4.0 + n4 / 64.0) / (1.0 + n)
    alpha = [
        n / 2.0 - 2.0 * n2 / 3.0 + 5.0 * n3 / 16.0 + 41.0 * n4 / 180.0,
        13.0 * n2 / 48.0 - 3.0 * n3 / 5.0 + 557.0 * n4 / 1440.0,
        61.0 * n3 / 240.0 - 103.0 * n4 / 140.0,
        49561.0 * n4 / 161280.0,
    ]
    return e, rectifying, alpha


def transverse_mercator(
    lat: Column | str,
    lon: Column | str,
    lon0: float = NZTM["lon0"],
    k0: float = NZTM["k0"],
    false_easting: float = NZTM["false_easting"],
    false_northing: float = NZTM["false_northing"],
    a: float = GRS80_A,
    inv_f: float = GRS80_INV_F,
) -> tuple[Column, Column]:
    """(easting, northing) in metres of geographic degrees on the given grid."""
    lat_c = F.col(lat) if isinstance(lat, str) else lat
    lon_c = F.col(lon) if isinstance(lon, str) else lon
    e, rect, alpha = _series(inv_f)
    phi = F.radians(lat_c)
    lam = F.radians(lon_c - F.lit(lon0))
    sin_phi = F.sin(phi)
    tau = F.sinh(F.atanh(sin_phi) - F.lit(e) * F.atanh(F.lit(e) * sin_phi))
    xi_p = F.atan2(tau, F.cos(lam))
    eta_p = F.atanh(F.sin(lam) / F.sqrt(F.lit(1.0) + tau * tau))
    xi, eta = xi_p, eta_p
    for j, aj in enumerate(alpha, start=1):
        xi = xi + F.lit(aj) * F.sin(2 * j * xi_p) * F.cosh(2 * j * eta_p)
        eta = eta + F.lit(aj) * F.cos(2 * j * xi_p) * F.sinh(2 * j * eta_p)
    scale = k0 * a * rect
    easting = F.lit(false_easting) + F.lit(scale) * eta
    northing = F.lit(false_northing) + F.lit(scale) * xi
    return easting, northing
