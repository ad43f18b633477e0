"""Register the shared fixtures for all tests."""

import pytest

pytest.register_assert_rewrite("tests.support.results")

pytest_plugins = ["tests.support.fixtures"]
