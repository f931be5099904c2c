from __future__ import annotations

import pytest

from starmart import jobs
from starmart.operators.kpi_cube import KPI_CUBE_SQL, kpi_cube
from starmart.sources.tables import ANALYTICS_EVENTS
from tests.compare import diff, duck, rows_of_duck, rows_of_spark
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference(spark, scale):
    source = data_dir(scale)
    assert not diff(rows_of_spark(jobs.kpi_cube(spark, source)), rows_of_duck(duck(source), KPI_CUBE_SQL))


def test_empty_table_has_a_grand_total(spark):
    assert [tuple(r) for r in kpi_cube(spark.createDataFrame([], ANALYTICS_EVENTS)).collect()] == [(False,) * 3 + (None,) * 3 + (0,) * 6]
