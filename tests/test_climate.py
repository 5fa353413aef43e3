import pytest

from riskatlas.operators.climate import cube_from_columns, temperature_variable
from riskatlas.plans.heat import heat_days_of_cubes


@pytest.mark.parametrize(("columns", "name"), [(["cell_id", "rsds_1", "TAS_1"], "TAS"), (["rsds_1", "airTemp_4", "tasmin_4"], "airTemp"), (["t2m_1", "rsds_1"], "t2m")])
def test_temperature_variable_is_found_by_name(columns, name):
    assert temperature_variable(columns) == name


def test_a_cube_without_variables_fails():
    with pytest.raises(ValueError, match="cell_id"):
        temperature_variable(["cell_id", "tas"])


def test_members_become_rows_and_hot_days_are_counted(spark):
    rows = [(1, 2041, 7, d, "K", 0.0, 304.15 if d <= 2 else 280.0, 303.15 if d == 1 else None) for d in (1, 2, 3)] + [(2, 2041, 7, 1, "K", 0.0, None, 303.15)]
    wide = spark.createDataFrame(rows, "cell_id long, year int, month int, day int, units string, rsds_1 double, tas_1 float, tas_4 float")
    long = cube_from_columns(wide)
    assert long.count() == 8 and {r.ensemble_member for r in long.collect()} == {1, 4}
    got = [tuple(r) for r in heat_days_of_cubes({"x": wide}).orderBy("cell_id").collect()]
    # Exactly 30 degrees isn't hot: the second cell has no hot day.
    assert got == [("x", 1, "tas", 2, 0.1, "negligible"), ("x", 2, "tas", 0, 0.0, "negligible")]
