import math

from pyspark.sql import functions as F

from riskatlas.functions import projection as P


def test_transverse_mercator_worked_example(spark):
    # Ordnance Survey's worked example: the projection step alone, on OSGB36.
    lat = 52 + 39 / 60 + 27.2531 / 3600
    lon = 1 + 43 / 60 + 4.5177 / 3600
    df = spark.createDataFrame([(lat, lon)], "lat double, lon double")
    r = df.select(P.airy_to_bng_struct(F.col("lat"), F.col("lon")).alias("p")).first()["p"]
    assert abs(r["x"] - 651409.903) < 0.001
    assert abs(r["y"] - 313177.270) < 0.001


def test_round_trip_within_a_few_millimetres(spark):
    pts = [(50.5, -4.2), (52.48, -1.6), (55.0, -2.9), (51.5, 1.2)]
    df = spark.createDataFrame(pts, "la double, lo double")
    back = P.bng_to_wgs84(P.wgs84_to_bng(df, "la", "lo"), "x", "y").collect()
    for r in back:
        assert abs(r["lat"] - r["la"]) < 1e-6 and abs(r["lon"] - r["lo"]) < 1e-6


def _scalar_wgs84_to_bng(lat, lon):
    """Plain-Python version of the published conversion, for comparison."""
    a, b = 6378137.0, 6356752.314245
    e2 = 1 - b * b / (a * a)
    phi, lam = math.radians(lat), math.radians(lon)
    nu = a / math.sqrt(1 - e2 * math.sin(phi) ** 2)
    x, y, z = nu * math.cos(phi) * math.cos(lam), nu * math.cos(phi) * math.sin(lam), nu * (1 - e2) * math.sin(phi)
    sec = math.pi / 180 / 3600
    tx, ty, tz, s = -446.448, 125.157, -542.060, 1 + 20.4894e-6
    rx, ry, rz = -0.1502 * sec, -0.2470 * sec, -0.8421 * sec
    x, y, z = tx + s * x - rz * y + ry * z, ty + rz * x + s * y - rx * z, tz - ry * x + rx * y + s * z
    a, b = 6377563.396, 6356256.909
    e2 = 1 - b * b / (a * a)
    p = math.hypot(x, y)
    phi = math.atan2(z, p * (1 - e2))
    for _ in range(20):  # iterative latitude, independent of the closed form
        nu = a / math.sqrt(1 - e2 * math.sin(phi) ** 2)
        phi = math.atan2(z + e2 * nu * math.sin(phi), p)
    lam = math.atan2(y, x)
    f0, phi0, lam0 = 0.9996012717, math.radians(49), math.radians(-2)
    n = (a - b) / (a + b)
    nu = a * f0 / math.sqrt(1 - e2 * math.sin(phi) ** 2)
    rho = a * f0 * (1 - e2) / (1 - e2 * math.sin(phi) ** 2) ** 1.5
    eta2 = nu / rho - 1
    dp, sp = phi - phi0, phi + phi0
    m = b * f0 * ((1 + n + 5 / 4 * n ** 2 + 5 / 4 * n ** 3) * dp - (3 * n + 3 * n ** 2 + 21 / 8 * n ** 3) * math.sin(dp)
                  * math.cos(sp) + (15 / 8 * n ** 2 + 15 / 8 * n ** 3) * math.sin(2 * dp) * math.cos(2 * sp)
                  - 35 / 24 * n ** 3 * math.sin(3 * dp) * math.cos(3 * sp))
    s1, c1, t = math.sin(phi), math.cos(phi), math.tan(phi)
    d = lam - lam0
    north = (m - 100000 + nu / 2 * s1 * c1 * d ** 2 + nu / 24 * s1 * c1 ** 3 * (5 - t * t + 9 * eta2) * d ** 4
             + nu / 720 * s1 * c1 ** 5 * (61 - 58 * t * t + t ** 4) * d ** 6)
    east = (400000 + nu * c1 * d + nu / 6 * c1 ** 3 * (nu / rho - t * t) * d ** 3
            + nu / 120 * c1 ** 5 * (5 - 18 * t * t + t ** 4 + 14 * eta2 - 58 * t * t * eta2) * d ** 5)
    return east, north


def test_forward_matches_scalar_reference(spark, small):
    rows = spark.read.parquet(f"{small}/postcode_directory.parquet").where("lat < 90 AND long IS NOT NULL").select("lat", "long").collect()
    df = spark.createDataFrame(rows, "lat double, long double")
    for r in P.wgs84_to_bng(df, "lat", "long").collect():
        ex, ny = _scalar_wgs84_to_bng(r["lat"], r["long"])
        assert abs(r["x"] - ex) < 0.01 and abs(r["y"] - ny) < 0.01


def test_rotated_pole_origin(spark):
    df = spark.createDataFrame([(0.0, 0.0), (1.0, 0.0)], "glat double, glon double")
    rows = P.rotated_to_true(df, "glat", "glon").collect()
    assert math.isclose(rows[0]["lat"], 52.5, abs_tol=1e-9) and math.isclose(rows[0]["lon"], -2.5, abs_tol=1e-9)
    assert math.isclose(rows[1]["lat"], 53.5, abs_tol=1e-9)
