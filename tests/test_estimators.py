"""The owner-band estimator beats the majority band on held-out apps and fills only invalid labels."""

from __future__ import annotations

import os
from pathlib import Path

from sluice import catalog
from sluice.plans.estimators import evaluate_owner_estimator, owners_band_estimator

FOLDER = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


def test_held_out_accuracy_beats_majority_band(spark):
    m = evaluate_owner_estimator(spark, FOLDER)
    assert m["test_rows"] > 0
    assert m["accuracy"] > m["majority_baseline"]
    assert m["within_one_band"] >= m["accuracy"]


def test_estimates_only_invalid_labels(spark):
    rows = owners_band_estimator(spark, FOLDER).collect()
    assert rows
    for r in rows:
        assert r["owners"] not in catalog.OWNER_BANDS
        assert r["estimated_owners"] == catalog.OWNER_BANDS[r["estimated_band"]]
        assert 0.0 < r["confidence"] <= 1.0
