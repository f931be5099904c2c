"""Every query with reference SQL returns exactly the reference rows.

Runs at sf0.001 and sf0.01 and over the small copy with NULLs, repeated rows
and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from starmart import jobs
from starmart.operators.reference_sql import REFERENCE_SQL
from tests.compare import diff, duck, rows_of_duck, rows_of_spark
from tests.conftest import data_dir

SCALES = [s for s in ("sf0.001", "sf0.01", "odd") if os.path.isdir(data_dir(s))]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference(spark, name, scale):
    source = data_dir(scale)
    got = rows_of_spark(getattr(jobs, name)(spark, source))
    want = rows_of_duck(duck(source), REFERENCE_SQL[name])
    problem = diff(got, want)
    assert not problem, f"{name} at {scale}:\n{problem}"
