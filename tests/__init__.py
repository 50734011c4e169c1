"""Tests for the library. All stations, prices and responses that they build are synthetic."""

import pytest

pytest.register_assert_rewrite("tests.support")
