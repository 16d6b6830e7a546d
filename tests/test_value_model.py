import math
import os

import pytest
from pyspark.sql import functions as F

from landscore.plans import spatial
from landscore.plans import value_model as vm
from landscore.plans.parcels import current_parcels


def test_holdout_quality(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.01")
    pred = vm.parcel_value_model(spark, root, model_path=str(tmp_path / "model"))
    rows = vm.model_rows(spark, root)
    held = rows.where(vm.holdout()).count()
    assert pred.count() == held > 0
    assert pred.where(F.col("predicted") <= 0).count() == 0
    q = vm.holdout_quality(pred)
    assert q["r2_log"] >= 0.7 and q["median_rel_error"] <= 0.25
    assert pred.where(F.pmod("clip", F.lit(5)) != 0).count() == 0
    assert os.path.exists(tmp_path / "model" / "pipeline")
    assert math.isfinite(q["r2_log"])


@pytest.mark.parametrize("features", [vm.model_rows, vm.parcel_model_features])
def test_features_share_one_table_of_current_parcels(spark, data_dir, monkeypatch, features):
    merged = []

    def counted(*args):
        merged.append(args)
        return current_parcels(*args)

    monkeypatch.setattr(spatial, "current_parcels", counted)
    rows = features(spark, os.path.join(data_dir, "sf0.001"))
    assert rows.count() > 0 and len(merged) == 1
