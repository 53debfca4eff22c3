"""Check that every query, job and stream with an exact result matches its reference SQL."""

import pytest

from sunledger.catalog import entry_points
from tests.helpers import assert_matches_sql, get_reference_sql

ENTRY_POINTS = entry_points()
REFERENCE_SQL = {
    name: get_reference_sql(function) for name, function in ENTRY_POINTS.items()
}


@pytest.mark.parametrize("fleet", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("name", [name for name in ENTRY_POINTS if REFERENCE_SQL[name]])
def test_result_matches_reference_sql(spark, request, name, fleet):
    data_dir = request.getfixturevalue(fleet)
    assert_matches_sql(
        ENTRY_POINTS[name](spark, data_dir), data_dir, REFERENCE_SQL[name]
    )


@pytest.mark.parametrize(
    "name", [name for name in ENTRY_POINTS if not REFERENCE_SQL[name]]
)
def test_estimates_are_finite_on_edge_case_input(spark, awkward_dir, name):
    result = ENTRY_POINTS[name](spark, awkward_dir)
    double_cols = [column for column, dtype in result.dtypes if dtype == "double"]
    not_finite = " OR ".join(
        ["false", *(f"abs({name}) >= double('inf')" for name in double_cols)]
    )
    assert result.selectExpr(f"count_if({not_finite})").first()[0] == 0


@pytest.mark.parametrize("name", ENTRY_POINTS)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert ENTRY_POINTS[name](spark, empty_dir).collect() == []
