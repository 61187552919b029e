"""Tests for model file round trips, model type validation and overwrite protection."""

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError

from keelbook.llm.model_files import read_model, write_model


@pytest.fixture
def path(spark, tmp_path):
    path = f"file://{tmp_path}/new folder/model.npz"
    arrays = {
        "weights": np.array([[0.1, -np.inf]], np.float32),
        "none": np.zeros((3, 0)),
    }
    write_model(spark, path, "scale", {"names": ["é", None]}, **arrays)
    return path


def test_metadata_and_arrays_round_trip(spark, path):
    loaded = read_model(spark, path, "scale")
    assert loaded["names"] == ["é", None] and loaded["none"].shape == (3, 0)
    assert loaded["weights"].tobytes() == np.array([0.1, -np.inf], np.float32).tobytes()


def test_read_raises_on_model_type_mismatch(spark, path):
    with pytest.raises(ValueError, match="holds a scale"):
        read_model(spark, path, "language model")


def test_write_raises_if_file_exists(spark, path):
    with pytest.raises(Py4JJavaError, match="already exists"):
        write_model(spark, path, "scale", {})
