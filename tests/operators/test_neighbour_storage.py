"""Tests for the intermediate data that neighbour search and SMOTE checkpoint to shared storage."""

import numpy as np
import pytest

from quakesift.operators import smote
from quakesift.runtime import materialize


def capture_checkpoints(module, monkeypatch) -> list:
    """Patch the module's ``materialize`` and return a list that collects each DataFrame it materializes."""
    checkpoints = []

    def materialize_spy(df):
        checkpoints.append(result := materialize(df))
        return result

    monkeypatch.setattr(module, "materialize", materialize_spy)
    return checkpoints


def test_smote_does_not_checkpoint_majority_class_vectors(spark, monkeypatch):
    checkpoints = capture_checkpoints(smote, monkeypatch)
    df = spark.range(100).selectExpr(
        "id", "int(id < 10) AS y", "array(double(id)) AS features"
    )
    assert smote.smote(df, "id", "y").count() == 180
    assert [
        checkpoint.count()
        for checkpoint in checkpoints
        if "features" in checkpoint.columns
    ] == [10]
