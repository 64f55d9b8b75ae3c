"""A folder for the small tables that the tests of this package write."""

import tempfile

import pytest


@pytest.fixture
def scratch_folder() -> str:
    return tempfile.mkdtemp(prefix="ventaflow-test-llm-")
