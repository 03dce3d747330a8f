"""Geodesic distance on the WGS-84 ellipsoid, vectorised with NumPy.

Distances use Vincenty's inverse formula (Survey Review 23(176), 1975), iterated to
convergence. Near-antipodal pairs, where that iteration does not converge, are solved
by bisection on the starting azimuth over the auxiliary sphere, with the longitude and
length integrals of Karney ("Algorithms for geodesics", J. Geodesy 87, 2013) evaluated
by Gauss-Legendre quadrature. Invalid input (null, NaN, latitude outside [-90, 90] or
longitude outside [-180, 180]) gives NaN, which Spark receives as null.

This module is shipped to Python workers by value, so it must only import modules that
every worker has (NumPy, pandas, PySpark).
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

# WGS-84 semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563

_B = WGS84_A * (1 - WGS84_F)
_E2 = WGS84_F * (2 - WGS84_F)
_EP2 = _E2 / (1 - _E2)
_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(64)


def _valid(lat1, lon1, lat2, lon2):
    ok = np.ones(lat1.shape, dtype=bool)
    for lat in (lat1, lat2):
        ok &= np.isfinite(lat) & (np.abs(lat) <= 90.0)
    for lon in (lon1, lon2):
        ok &= np.isfinite(lon) & (np.abs(lon) <= 180.0)
    return ok


def _wrap_pi(x):
    """Wrap radians into [-pi, pi]."""
    return np.arctan2(np.sin(x), np.cos(x))


def _vincenty(lat1, lon1, lat2, lon2, max_iter=200, tol=1e-12):
    """Return (metres, converged) for arrays of degrees."""
    f = WGS84_F
    phi1, phi2 = np.radians(lat1), np.radians(lat2)
    big_l = _wrap_pi(np.radians(lon2 - lon1))
    u1 = np.arctan((1 - f) * np.tan(phi1))
    u2 = np.arctan((1 - f) * np.tan(phi2))
    su1, cu1, su2, cu2 = np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2)

    lam = big_l.copy()
    converged = np.zeros(lam.shape, dtype=bool)
    sin_sigma = cos_sigma = sigma = cos2_alpha = cos_2sm = np.zeros_like(lam)
    for _ in range(max_iter):
        sl, cl = np.sin(lam), np.cos(lam)
        sin_sigma = np.hypot(cu2 * sl, cu1 * su2 - su1 * cu2 * cl)
        cos_sigma = su1 * su2 + cu1 * cu2 * cl
        sigma = np.arctan2(sin_sigma, cos_sigma)
        with np.errstate(invalid="ignore", divide="ignore"):
            sin_alpha = np.where(sin_sigma == 0, 0.0, cu1 * cu2 * sl / sin_sigma)
            cos2_alpha = 1 - sin_alpha**2
            cos_2sm = np.where(cos2_alpha == 0, 0.0, cos_sigma - 2 * su1 * su2 / cos2_alpha)
        c = f / 16 * cos2_alpha * (4 + f * (4 - 3 * cos2_alpha))
        lam_prev = lam
        lam = big_l + (1 - c) * f * sin_alpha * (
            sigma + c * sin_sigma * (cos_2sm + c * cos_sigma * (-1 + 2 * cos_2sm**2))
        )
        converged = np.abs(lam - lam_prev) < tol
        if converged.all():
            break
    converged &= np.abs(lam) <= np.pi

    u_sq = cos2_alpha * (WGS84_A**2 - _B**2) / _B**2
    big_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    big_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    delta_sigma = big_b * sin_sigma * (
        cos_2sm
        + big_b
        / 4
        * (
            cos_sigma * (-1 + 2 * cos_2sm**2)
            - big_b / 6 * cos_2sm * (-3 + 4 * sin_sigma**2) * (-3 + 4 * cos_2sm**2)
        )
    )
    return _B * big_a * (sigma - delta_sigma), converged


def _integrals(sig1, sig12, k2):
    """Integrals over sigma in [sig1, sig1 + sig12] of the length and longitude terms."""
    half = sig12[:, None] / 2
    s = sig1[:, None] + half * (_NODES[None, :] + 1)
    root = np.sqrt(1 + k2[:, None] * np.sin(s) ** 2)
    length = (half * _WEIGHTS[None, :] * root).sum(axis=1)
    lon_term = (half * _WEIGHTS[None, :] * (2 - WGS84_F) / (1 + (1 - WGS84_F) * root)).sum(axis=1)
    return length, lon_term


def _norm(s, c):
    r = np.hypot(s, c)
    return s / r, c / r


def _azimuth_search(lat1, lon1, lat2, lon2, iterations=80):
    """Metres between points by bisection on the starting azimuth; robust everywhere."""
    f = WGS84_F
    lon12 = np.abs(np.degrees(_wrap_pi(np.radians(lon2 - lon1))))
    swap = np.abs(lat1) < np.abs(lat2)
    la1 = np.where(swap, lat2, lat1)
    la2 = np.where(swap, lat1, lat2)
    flip = la1 > 0
    la1 = np.where(flip, -la1, la1)
    la2 = np.where(flip, -la2, la2)

    p1, p2 = np.radians(la1), np.radians(la2)
    sbet1, cbet1 = _norm((1 - f) * np.sin(p1), np.cos(p1))
    sbet2, cbet2 = _norm((1 - f) * np.sin(p2), np.cos(p2))
    cbet1 = np.maximum(cbet1, 1e-300)
    cbet2 = np.maximum(cbet2, 1e-300)
    target = np.radians(lon12)

    def evaluate(alp1):
        salp1, calp1 = np.sin(alp1), np.cos(alp1)
        salp0 = salp1 * cbet1
        calp0 = np.hypot(calp1, salp1 * sbet1)
        ssig1, csig1 = _norm(sbet1, calp1 * cbet1)
        somg1, comg1 = salp0 * sbet1, calp1 * cbet1
        same = (cbet2 == cbet1) & (np.abs(sbet2) == -sbet1)
        with np.errstate(invalid="ignore"):
            calp2 = np.where(
                same,
                np.abs(calp1),
                np.sqrt(np.maximum((calp1 * cbet1) ** 2 + (cbet2 - cbet1) * (cbet1 + cbet2), 0.0))
                / cbet2,
            )
        ssig2, csig2 = _norm(sbet2, calp2 * cbet2)
        somg2, comg2 = salp0 * sbet2, calp2 * cbet2
        # Adding 0.0 turns a negative zero into +0.0 so atan2 stays in [0, pi].
        sig12 = np.arctan2(np.maximum(0.0, csig1 * ssig2 - ssig1 * csig2) + 0.0, csig1 * csig2 + ssig1 * ssig2)
        omg12 = np.arctan2(np.maximum(0.0, comg1 * somg2 - somg1 * comg2) + 0.0, comg1 * comg2 + somg1 * somg2)
        k2 = _EP2 * calp0**2
        length, lon_term = _integrals(np.arctan2(ssig1, csig1), sig12, k2)
        return omg12 - f * salp0 * lon_term, length

    lo = np.zeros_like(target)
    hi = np.full_like(target, np.pi)
    for _ in range(iterations):
        mid = (lo + hi) / 2
        lam, _ = evaluate(mid)
        below = lam < target
        lo = np.where(below, mid, lo)
        hi = np.where(below, hi, mid)
    _, length = evaluate((lo + hi) / 2)
    return _B * length


def geodesic_km(lat1, lon1, lat2, lon2) -> np.ndarray:
    """WGS-84 geodesic distance in km for arrays of degrees; NaN where input is invalid."""
    lat1, lon1, lat2, lon2 = (np.asarray(a, dtype=np.float64) for a in (lat1, lon1, lat2, lon2))
    out = np.full(lat1.shape, np.nan)
    ok = _valid(lat1, lon1, lat2, lon2)
    if not ok.any():
        return out
    a, b, c, d = lat1[ok], lon1[ok], lat2[ok], lon2[ok]
    metres, converged = _vincenty(a, b, c, d)
    near_antipodal = np.abs(_wrap_pi(np.radians(d - b))) > np.pi * 0.99
    bad = ~converged | ~np.isfinite(metres) | (metres < 0) | near_antipodal
    if bad.any():
        metres[bad] = _azimuth_search(a[bad], b[bad], c[bad], d[bad])
    out[ok] = metres / 1000.0
    return out


@pandas_udf(DoubleType())
def geodesic_km_udf(
    lat1: pd.Series, lon1: pd.Series, lat2: pd.Series, lon2: pd.Series
) -> pd.Series:
    arrays = [s.to_numpy(dtype=float, na_value=np.nan) for s in (lat1, lon1, lat2, lon2)]
    return pd.Series(geodesic_km(*arrays))


def geodesic_distance_km(lat1, lon1, lat2, lon2) -> Column:
    """Column of the WGS-84 geodesic distance in km (double), null for invalid input."""
    cols = [F.col(c) if isinstance(c, str) else c for c in (lat1, lon1, lat2, lon2)]
    return geodesic_km_udf(*[c.cast("double") for c in cols])


# Workers may not have this package installed: ship the module's code with the UDF.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
