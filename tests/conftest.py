import os
import time
from pathlib import Path

import pytest

from forecourt.session import build_session
from tests import odd_market


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Collected timestamps use Python's time zone. The session time zone is deliberately neither
    # UTC nor Sydney, so that every test also verifies that results do not depend on it.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = build_session(
        "forecourt-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_location(spark, tmp_path_factory) -> str:
    return odd_market.write(tmp_path_factory.mktemp("odd"), seed=1)
