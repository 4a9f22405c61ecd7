"""Synthetic rows and exact neighbours against all pairs."""

import numpy as np
import pytest

from sqlcheck import data_dir
from wardstat.plans import model_input


def far_ones(found: dict, places: dict, k: int = 5) -> list:
    """Rows with a neighbour farther than their k-th nearest."""
    ids = np.array(list(places))
    where = np.array([places[i] for i in ids])
    wrong = []
    for i, near in found.items():
        apart = np.sort(((where[ids != i] - places[i]) ** 2).sum(axis=1))
        if any(((places[i] - places[j]) ** 2).sum() > apart[min(k, len(apart)) - 1] + 1e-12 or i == j for j in near):
            wrong.append(i)
    return wrong


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_training_rows_become_balanced(spark, scale):
    folder = data_dir(scale)
    rows = [r for r in model_input.model_input(spark, folder).where("split = 'train'").collect() if None not in r.features]
    places = {r.encounter_id: np.array(r.features_scaled) for r in rows if r.label == 1}
    made = model_input.smote_training_rows(spark, folder).collect()
    missing = len(rows) - 2 * len(places)
    assert sorted(r.synthetic_id for r in made) == list(range(1, missing + 1))
    times = np.unique([r.base_id for r in made], return_counts=True)[1]
    assert len(times) == min(missing, len(places)) and times.max() - times.min() <= 1
    assert not far_ones({r.base_id: [r.neighbour_id] for r in made}, places)
    for r in made:
        assert 0 <= r.gap < 1
        base, end = places[r.base_id], places[r.neighbour_id]
        assert np.allclose(r.features, base + r.gap * (end - base))
