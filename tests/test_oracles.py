"""Every job that has reference SQL returns exactly what the SQL returns, on two table sets.

``sf0.01`` holds ordinary data; ``odd`` holds NULLs, repeated rows and repeated keys.
"""

import pytest

from supportlake import oracles
from supportlake.plans import jobs

from compare import assert_same

JOBS = {name: getattr(jobs, f"{name}_job") for name in oracles.available()}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, data_root, name, tables):
    folder = f"{data_root}/{tables}"
    result = JOBS[name](spark, folder)
    assert_same(result, folder, oracles.load(name))
