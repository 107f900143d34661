import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def build_session(*args, **kwargs):
    from nimbusql.session import build_session as build

    return build(*args, **kwargs)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="nimbusql-tests-")
    session = build_session(
        "local[4]",
        spark__sql__shuffle__partitions="8",
        spark__checkpoint__dir=checkpoints,
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """The sf0.01 folder of the test tables, under ``TEST_DATA_DIR``."""
    return f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/sf0.01"
