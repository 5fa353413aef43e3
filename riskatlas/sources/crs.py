"""Definitions of the written coordinate systems as PROJJSON, which GeoParquet readers need in full."""

from __future__ import annotations

from riskatlas.functions import projection as P

BNG = "EPSG:27700"
WGS84 = "EPSG:4326"

#: Least x and y of the area a coordinate system is used in, and the side of a square around it.
COVERED = {BNG: (0.0, 0.0, 2.0**21), WGS84: (-180.0, -180.0, 360.0)}


def _named(kind: str, name: str, code: int | None = None, **more) -> dict:
    out = {"type": kind, "name": name, **more}
    return out if code is None else out | {"id": {"authority": "EPSG", "code": code}}


def _axes(subtype: str, *axes: tuple[str, str, str, str]) -> dict:
    return {"subtype": subtype, "axis": [{"name": n, "abbreviation": a, "direction": d, "unit": u} for n, a, d, u in axes]}


def _geographic(name: str, code: int, datum: str, ellipsoid: str, major: float, minor: float) -> dict:
    frame = _named("GeodeticReferenceFrame", datum, ellipsoid={"name": ellipsoid, "semi_major_axis": major, "semi_minor_axis": minor})
    degrees = _axes("ellipsoidal", ("Geodetic latitude", "Lat", "north", "degree"), ("Geodetic longitude", "Lon", "east", "degree"))
    return _named("GeographicCRS", name, code, datum=frame, coordinate_system=degrees)


def _national_grid() -> dict:
    values = [("Latitude of natural origin", P.NG_LAT0, "degree", 8801), ("Longitude of natural origin", P.NG_LON0, "degree", 8802),
              ("Scale factor at natural origin", P.NG_F0, "unity", 8805), ("False easting", P.NG_E0, "metre", 8806), ("False northing", P.NG_N0, "metre", 8807)]
    conversion = {"name": "British National Grid", "method": {"name": "Transverse Mercator", "id": {"authority": "EPSG", "code": 9807}},
                  "parameters": [{"name": n, "value": v, "unit": u, "id": {"authority": "EPSG", "code": c}} for n, v, u, c in values]}
    return _named("ProjectedCRS", "OSGB36 / British National Grid", 27700,
                  base_crs=_geographic("OSGB36", 4277, "Ordnance Survey of Great Britain 1936", "Airy 1830", P.AIRY_A, P.AIRY_B),
                  conversion=conversion, coordinate_system=_axes("Cartesian", ("Easting", "E", "east", "metre"), ("Northing", "N", "north", "metre")))


def projjson(crs: str) -> dict:
    """The whole definition of ``crs``; a system without one stops the job rather than leave a file that can't be placed."""
    if crs == BNG:
        return _national_grid()
    if crs == WGS84:
        return _geographic("WGS 84", 4326, "World Geodetic System 1984", "WGS 84", P.WGS84_A, P.WGS84_B)
    raise ValueError(f"no definition of coordinate system {crs}; known are {', '.join(COVERED)}")
