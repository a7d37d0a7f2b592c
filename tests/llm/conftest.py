"""Fixtures specific to the corpus tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.helpers import get_physical_plan


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail("set TOKENIZER_DIR to the folder with the tokenizer definitions")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written to Parquet during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return plans
