import tempfile

import pytest

from rows import data_root


@pytest.fixture(scope="session")
def spark():
    from mirrorscan.session import build_session
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[4]", app="mirrorscan-tests", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": folder,
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_root("odd")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def root(request):
    """The folder of a small registry, and of one with nulls and repeated rows."""
    return data_root(request.param)
