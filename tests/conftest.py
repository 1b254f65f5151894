import os

import pytest

from hoodreach.session import build_session
from tests.support import samples
from tests.support.world import World


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="rough",
        help="comma-separated sets of tables for the job tests: folders in TEST_DATA_DIR, 'rough' or 'empty'",
    )


def pytest_generate_tests(metafunc):
    if "world" in metafunc.fixturenames:
        metafunc.parametrize(
            "world", metafunc.config.getoption("tables").split(","), indirect=True
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[4]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "3",
            "spark.checkpoint.dir": str(folder / "shared"),
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            # A fractional-hour UTC offset exposes any accidental use of local days or hours.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def worlds(data_root, tmp_path_factory):
    """Return a function that looks up a test dataset by name, building and caching it on first use."""
    cache = {}

    def get_dataset(name):
        if name not in cache:
            folder = f"{data_root}/{name}"
            if name in ("rough", "empty"):
                tables = (
                    samples.tables_with_edge_cases(World(f"{data_root}/sf0.001"))
                    if name == "rough"
                    else {}
                )
                folder = samples.write_tables(tmp_path_factory.mktemp(name), tables)
            cache[name] = World(folder)
        return cache[name]

    return get_dataset


@pytest.fixture
def world(request, worlds):
    return worlds(request.param)


@pytest.fixture
def rough(worlds):
    return worlds("rough")


@pytest.fixture
def configured(spark):
    """Yield a function that overrides Spark session options, restoring the original values after the test."""
    original_options = {}

    def set_options(options):
        for key, value in options.items():
            original_options.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_options
    for key, value in original_options.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)
