"""Further services by a column mapping, and every stage as a view."""

import pytest

from tripflow.operators.services import ServiceMapping, mapped_to_trips
from tripflow.plans import views


def test_mapping_with_a_missing_column_is_refused(spark):
    mapping = ServiceMapping("t", "t", "lat", "lon", "lat", "lon", service="van")
    with pytest.raises(ValueError, match="lon"):
        mapped_to_trips(spark.createDataFrame([], "t string, lat double"), mapping)


def test_stage_views_agree(spark, sf001):
    rows = {r.view_name: r for r in views.stage_views_overview(spark, sf001).collect()}
    assert set(rows) == set(views.STAGES)
    assert rows["trip_weather"][1:] == rows["zoned_trips"][1:] == rows["demand"][1:]
    for name, row in rows.items():
        if name != "demand":
            assert spark.table(name).count() == row.num
