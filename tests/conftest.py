import os
from collections.abc import Callable
from pathlib import Path
from urllib.parse import urlparse

import pytest

from driftcut import workspace
from driftcut.session import build_local_session
from driftcut.settings import configured
from driftcut.sources.folders import Folder
from tests import awkward_tables
from tests.helpers import LOW_THRESHOLD_CONF, thorough


def pytest_addoption(parser):
    parser.addoption(
        "--thorough",
        action="store_true",
        help="also repeat slow tests on further inputs",
    )


def pytest_collection_modifyitems(config, items):
    if not config.getoption("--thorough"):
        config.hook.pytest_deselected(
            items=[item for item in items if item.get_closest_marker("thorough")]
        )
        items[:] = [item for item in items if not item.get_closest_marker("thorough")]


@pytest.fixture(scope="session")
def spark():
    session = build_local_session("driftcut-tests")
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), awkward_tables.rows()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def tight_limits(spark):
    with configured(spark, LOW_THRESHOLD_CONF):
        yield


@pytest.fixture(params=["awkward", thorough("sample"), thorough("empty")])
def data_dir(request) -> str:
    """Parametrize over the test datasets. The edge-case dataset runs with ``LOW_THRESHOLD_CONF``."""
    if request.param == "awkward":
        request.getfixturevalue("tight_limits")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture
def shared_files(spark, monkeypatch) -> Callable[[], set[Path]]:
    """Return a function that lists the data files in the shared folder.

    The folder is patched to this session's checkpoint directory to isolate it from other sessions.
    """
    workspace.shared_folder(spark)
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    monkeypatch.setattr(workspace, "shared_folder", lambda _: checkpoint_dir)
    return lambda: set(Path(urlparse(checkpoint_dir).path).rglob("part-*"))
