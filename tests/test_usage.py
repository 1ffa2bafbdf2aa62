import os

import pytest

from fleetlens.plans import usage
from tests.conftest import assert_same, data_root, duck


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["edge_traffic", "fleet_utilisation", "detection_under_load"])
def test_usage_equals_sql(spark, sf, name):
    folder = os.path.join(data_root(), sf)
    want = duck(folder).execute(getattr(usage, f"{name.upper()}_SQL")).fetchall()
    assert_same(getattr(usage, name)(spark, folder), want)
