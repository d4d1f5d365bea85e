import pytest

from tests.odd_shop import write_edge_case_shop
from tests.support import (
    TINY_BLOCK_SETTINGS,
    database,
    create_test_session,
    settings,
    get_tables_dir,
)


def pytest_addoption(parser):
    parser.addoption(
        "--scale", default="sf0.01", help="folder of tables below TEST_DATA_DIR"
    )


def pytest_sessionfinish():
    database.cache_clear()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_test_session(tmp_path_factory.mktemp("checkpoints"))


@pytest.fixture(scope="module", params=["given tables", "odd rows"])
def shop(request, tmp_path_factory) -> str:
    """Run a test twice: on the shop fixture tables, and on small generated edge-case tables."""
    if request.param == "odd rows":
        return write_edge_case_shop(tmp_path_factory.mktemp("odd-shop"))
    return get_tables_dir(request.config.getoption("--scale", "sf0.01"))


@pytest.fixture(params=["whole groups", "tiny blocks"])
def any_blocks(request, spark):
    """Run a test twice: with unsplit groups, and with groups split into blocks of a few rows."""
    with settings(spark, TINY_BLOCK_SETTINGS if request.param == "tiny blocks" else {}):
        yield
