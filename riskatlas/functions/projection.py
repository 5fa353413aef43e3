"""Coordinate conversions between WGS84 longitude/latitude and the British
National Grid (EPSG:27700), and from a rotated-pole grid to true latitude and
longitude, as column expressions.

The forward path is: WGS84 latitude/longitude at height 0 -> Cartesian ->
seven-parameter Helmert shift to OSGB36 -> latitude/longitude on the Airy
1830 ellipsoid -> National Grid transverse Mercator. The inverse runs the
same steps backwards with the Helmert signs reversed.

Each step binds its intermediate values once, as the argument of a one-element
array lambda (``let``), and the next step reads them from there. The whole
conversion is therefore one compact expression: when the optimizer pushes a
filter on the result below a projection and substitutes the expression, the
tree grows linearly, not exponentially as it would with shared
sub-expressions written out in full.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ellipsoids (semi-major axis a, semi-minor axis b, in metres).
WGS84_A, WGS84_B = 6378137.0, 6356752.314245
AIRY_A, AIRY_B = 6377563.396, 6356256.909

# Helmert shift WGS84 -> OSGB36: translations in metres, scale in ppm,
# rotations in arc-seconds. OSGB36 -> WGS84 uses the same values negated.
HELMERT_TO_OSGB36 = {
    "tx": -446.448, "ty": 125.157, "tz": -542.060,
    "s_ppm": 20.4894,
    "rx": -0.1502, "ry": -0.2470, "rz": -0.8421,
}

# National Grid transverse Mercator.
NG_F0 = 0.9996012717
NG_LAT0, NG_LON0 = 49.0, -2.0
NG_E0, NG_N0 = 400000.0, -100000.0

# Rotated pole of the climate grid, in degrees.
ROTATED_POLE_LAT, ROTATED_POLE_LON = 37.5, 177.5


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _lit(v: float) -> Column:
    return F.lit(float(v))


def _struct(**fields: Column) -> Column:
    return F.struct(*[v.alias(k) for k, v in fields.items()])


def _helmert(sign: float) -> dict[str, float]:
    h = HELMERT_TO_OSGB36
    arcsec = math.pi / (180.0 * 3600.0)
    return {
        "tx": sign * h["tx"], "ty": sign * h["ty"], "tz": sign * h["tz"],
        "s": 1.0 + sign * h["s_ppm"] * 1e-6,
        "rx": sign * h["rx"] * arcsec, "ry": sign * h["ry"] * arcsec, "rz": sign * h["rz"] * arcsec,
    }


def _geodetic_to_cartesian(phi: Column, lam: Column, a: float, b: float) -> Column:
    """Radians on an ellipsoid at height 0 to Cartesian (x, y, z)."""
    e2 = 1.0 - (b * b) / (a * a)
    return let(_struct(phi=phi, lam=lam), lambda s: let(
        _struct(phi=s.phi, lam=s.lam, nu=_lit(a) / F.sqrt(_lit(1.0) - _lit(e2) * F.pow(F.sin(s.phi), 2))),
        lambda t: _struct(
            x=t.nu * F.cos(t.phi) * F.cos(t.lam),
            y=t.nu * F.cos(t.phi) * F.sin(t.lam),
            z=t.nu * _lit(1.0 - e2) * F.sin(t.phi),
        )))


def _apply_helmert(xyz: Column, sign: float) -> Column:
    t = _helmert(sign)
    return let(xyz, lambda c: _struct(
        x=_lit(t["tx"]) + c.x * _lit(t["s"]) - c.y * _lit(t["rz"]) + c.z * _lit(t["ry"]),
        y=_lit(t["ty"]) + c.x * _lit(t["rz"]) + c.y * _lit(t["s"]) - c.z * _lit(t["rx"]),
        z=_lit(t["tz"]) - c.x * _lit(t["ry"]) + c.y * _lit(t["rx"]) + c.z * _lit(t["s"]),
    ))


def _cartesian_to_geodetic(xyz: Column, a: float, b: float) -> Column:
    """Bowring's closed form to (phi, lam) in radians; sub-millimetre on Earth."""
    e2 = (a * a - b * b) / (a * a)
    eps2 = (a * a - b * b) / (b * b)

    def from_p(c: Column) -> Column:
        return let(_struct(x=c.x, y=c.y, z=c.z, p=F.sqrt(c.x * c.x + c.y * c.y)), lambda s: let(
            _struct(x=s.x, y=s.y, z=s.z, p=s.p,
                    tanb=(_lit(b) * s.z) / (_lit(a) * s.p)
                    * (_lit(1.0) + _lit(eps2 * b) / F.sqrt(s.p * s.p + s.z * s.z))),
            lambda t: let(
                _struct(x=t.x, y=t.y, z=t.z, p=t.p, tanb=t.tanb,
                        cosb=_lit(1.0) / F.sqrt(_lit(1.0) + t.tanb * t.tanb)),
                lambda u: _struct(
                    phi=F.atan2(u.z + _lit(eps2 * b) * F.pow(u.tanb * u.cosb, 3), u.p - _lit(e2 * a) * F.pow(u.cosb, 3)),
                    lam=F.atan2(u.y, u.x),
                ))))

    return let(xyz, from_p)


def _meridional_arc(phi: Column) -> Column:
    a, b, f0 = AIRY_A, AIRY_B, NG_F0
    n = (a - b) / (a + b)
    phi0 = math.radians(NG_LAT0)
    return let(_struct(d=phi - _lit(phi0), s=phi + _lit(phi0)), lambda v: _lit(b * f0) * (
        _lit(1 + n + 1.25 * n**2 + 1.25 * n**3) * v.d
        - _lit(3 * n + 3 * n**2 + 21.0 / 8 * n**3) * F.sin(v.d) * F.cos(v.s)
        + _lit(15.0 / 8 * n**2 + 15.0 / 8 * n**3) * F.sin(v.d * 2) * F.cos(v.s * 2)
        - _lit(35.0 / 24 * n**3) * F.sin(v.d * 3) * F.cos(v.s * 3)
    ))


def _transverse_mercator(geo: Column) -> Column:
    """Airy (phi, lam) radians to National Grid (east, north)."""
    a, b, f0 = AIRY_A, AIRY_B, NG_F0
    e2 = 1.0 - (b * b) / (a * a)

    def with_trig(g: Column) -> Column:
        return let(_struct(phi=g.phi, s1=F.sin(g.phi), c1=F.cos(g.phi), t1=F.tan(g.phi),
                           dl=g.lam - _lit(math.radians(NG_LON0))), with_radii)

    def with_radii(t: Column) -> Column:
        w = _lit(1.0) - _lit(e2) * t.s1 * t.s1
        return let(_struct(s1=t.s1, c1=t.c1, t2=t.t1 * t.t1, dl=t.dl, m=_meridional_arc(t.phi),
                           nu=_lit(a * f0) / F.sqrt(w), rho=_lit(a * f0 * (1 - e2)) / F.pow(w, 1.5)), with_terms)

    def with_terms(r: Column) -> Column:
        eta2 = r.nu / r.rho - _lit(1.0)
        return let(_struct(
            dl=r.dl,
            k1=r.m + _lit(NG_N0),
            k2=r.nu / 2 * r.s1 * r.c1,
            k3=r.nu / 24 * r.s1 * F.pow(r.c1, 3) * (_lit(5.0) - r.t2 + eta2 * 9),
            k3a=r.nu / 720 * r.s1 * F.pow(r.c1, 5) * (_lit(61.0) - r.t2 * 58 + r.t2 * r.t2),
            k4=r.nu * r.c1,
            k5=r.nu / 6 * F.pow(r.c1, 3) * (r.nu / r.rho - r.t2),
            k6=r.nu / 120 * F.pow(r.c1, 5) * (_lit(5.0) - r.t2 * 18 + r.t2 * r.t2 + eta2 * 14 - r.t2 * eta2 * 58),
        ), lambda k: _struct(
            east=_lit(NG_E0) + k.k4 * k.dl + k.k5 * F.pow(k.dl, 3) + k.k6 * F.pow(k.dl, 5),
            north=k.k1 + k.k2 * F.pow(k.dl, 2) + k.k3 * F.pow(k.dl, 4) + k.k3a * F.pow(k.dl, 6),
        ))

    return let(geo, with_trig)


def _inverse_transverse_mercator(east: Column, north: Column, iterations: int = 6) -> Column:
    """National Grid (east, north) to Airy (phi, lam) radians."""
    a, b, f0 = AIRY_A, AIRY_B, NG_F0
    e2 = 1.0 - (b * b) / (a * a)
    phi0 = math.radians(NG_LAT0)

    def iterate(v: Column, left: int) -> Column:
        # Fixed-point iteration on the meridional arc; each pass shrinks the
        # error by a factor of about 5e-4, so six passes are far below a micrometre.
        if left == 0:
            return let(v, finish)
        nxt = _struct(de=v.de, dn=v.dn, phi=v.phi + (v.dn - _meridional_arc(v.phi)) / _lit(a * f0))
        return let(nxt, lambda u: iterate(u, left - 1))

    def finish(v: Column) -> Column:
        return let(_struct(de=v.de, phi=v.phi, s1=F.sin(v.phi), t1=F.tan(v.phi), sec=_lit(1.0) / F.cos(v.phi)),
                   radii)

    def radii(t: Column) -> Column:
        w = _lit(1.0) - _lit(e2) * t.s1 * t.s1
        return let(_struct(de=t.de, phi=t.phi, t1=t.t1, sec=t.sec, t2=t.t1 * t.t1,
                           nu=_lit(a * f0) / F.sqrt(w), rho=_lit(a * f0 * (1 - e2)) / F.pow(w, 1.5)), terms)

    def terms(r: Column) -> Column:
        eta2 = r.nu / r.rho - _lit(1.0)
        return let(_struct(
            de=r.de, phi=r.phi,
            k7=r.t1 / (r.rho * r.nu * 2),
            k8=r.t1 / (r.rho * F.pow(r.nu, 3) * 24) * (_lit(5.0) + r.t2 * 3 + eta2 - r.t2 * eta2 * 9),
            k9=r.t1 / (r.rho * F.pow(r.nu, 5) * 720) * (_lit(61.0) + r.t2 * 90 + r.t2 * r.t2 * 45),
            k10=r.sec / r.nu,
            k11=r.sec / (F.pow(r.nu, 3) * 6) * (r.nu / r.rho + r.t2 * 2),
            k12=r.sec / (F.pow(r.nu, 5) * 120) * (_lit(5.0) + r.t2 * 28 + r.t2 * r.t2 * 24),
            k12a=r.sec / (F.pow(r.nu, 7) * 5040) * (_lit(61.0) + r.t2 * 662 + F.pow(r.t2, 2) * 1320
                                                   + F.pow(r.t2, 3) * 720),
        ), lambda k: _struct(
            phi=k.phi - k.k7 * F.pow(k.de, 2) + k.k8 * F.pow(k.de, 4) - k.k9 * F.pow(k.de, 6),
            lam=_lit(math.radians(NG_LON0)) + k.k10 * k.de - k.k11 * F.pow(k.de, 3)
            + k.k12 * F.pow(k.de, 5) - k.k12a * F.pow(k.de, 7),
        ))

    start = let(_struct(de=east - _lit(NG_E0), dn=north - _lit(NG_N0)),
                lambda s: _struct(de=s.de, dn=s.dn, phi=s.dn / _lit(a * f0) + _lit(phi0)))
    return let(start, lambda v: iterate(v, iterations))


def wgs84_to_bng_struct(lat_deg: Column, lon_deg: Column) -> Column:
    """STRUCT<x, y>: National Grid easting and northing of WGS84 degrees."""
    xyz = _geodetic_to_cartesian(F.radians(lat_deg), F.radians(lon_deg), WGS84_A, WGS84_B)
    airy = _cartesian_to_geodetic(_apply_helmert(xyz, 1.0), AIRY_A, AIRY_B)
    return let(_transverse_mercator(airy), lambda en: _struct(x=en.east, y=en.north))


def bng_to_wgs84_struct(x: Column, y: Column) -> Column:
    """STRUCT<lon, lat>: WGS84 degrees of National Grid metres."""
    airy = _inverse_transverse_mercator(x, y)
    xyz = let(airy, lambda g: _geodetic_to_cartesian(g.phi, g.lam, AIRY_A, AIRY_B))
    wgs = _cartesian_to_geodetic(_apply_helmert(xyz, -1.0), WGS84_A, WGS84_B)
    return let(wgs, lambda g: _struct(lon=F.degrees(g.lam), lat=F.degrees(g.phi)))


def airy_to_bng_struct(lat_deg: Column, lon_deg: Column) -> Column:
    """STRUCT<x, y>: the transverse Mercator step alone, for OSGB36 degrees."""
    geo = _struct(phi=F.radians(lat_deg), lam=F.radians(lon_deg))
    return let(_transverse_mercator(geo), lambda en: _struct(x=en.east, y=en.north))


def rotated_to_true_struct(grid_lat: Column, grid_lon: Column, pole_lat: float = ROTATED_POLE_LAT,
                           pole_lon: float = ROTATED_POLE_LON) -> Column:
    """STRUCT<lat, lon>: true degrees of rotated-pole degrees.

    With the pole at (37.5 N, 177.5 E), rotated (0, 0) is 52.5 N, 2.5 W.
    """
    php = math.radians(pole_lat)
    return let(_struct(phi=F.radians(grid_lat), lam=F.radians(grid_lon)), lambda r: _struct(
        lat=F.degrees(F.asin(F.sin(r.phi) * _lit(math.sin(php)) + F.cos(r.phi) * F.cos(r.lam) * _lit(math.cos(php)))),
        lon=_lit(pole_lon - 180.0) + F.degrees(F.atan2(
            F.cos(r.phi) * F.sin(r.lam),
            _lit(math.sin(php)) * F.cos(r.phi) * F.cos(r.lam) - _lit(math.cos(php)) * F.sin(r.phi))),
    ))


def _add_struct(df: DataFrame, value: Column, names: dict[str, str]) -> DataFrame:
    tmp = "__proj"
    out = df.withColumn(tmp, value)
    return out.withColumns({new: F.col(f"{tmp}.{field}") for field, new in names.items()}).drop(tmp)


def wgs84_to_bng(df: DataFrame, lat: str, lon: str, x: str = "x", y: str = "y") -> DataFrame:
    """Add National Grid easting ``x`` and northing ``y`` for WGS84 columns."""
    return _add_struct(df, wgs84_to_bng_struct(F.col(lat), F.col(lon)), {"x": x, "y": y})


def bng_to_wgs84(df: DataFrame, x: str, y: str, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Add WGS84 ``lon`` and ``lat`` in degrees for National Grid columns."""
    return _add_struct(df, bng_to_wgs84_struct(F.col(x), F.col(y)), {"lon": lon, "lat": lat})


def rotated_to_true(df: DataFrame, grid_lat: str, grid_lon: str, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Add true latitude/longitude in degrees for rotated-pole columns."""
    return _add_struct(df, rotated_to_true_struct(F.col(grid_lat), F.col(grid_lon)), {"lat": lat, "lon": lon})
