"""Shared Spark session and dataset fixtures."""

import pytest

from tallyhouse.session import get_or_create_session
from tests.messy_store import make_word_list_rows, write_messy_store
from tests.support import (
    LARGE_CLUSTER_CONF,
    TABLE_SCHEMAS,
    add_file,
    get_sample_folder,
    settings,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_or_create_session(
        "tallyhouse tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.codegen.cache.maxEntries": "3000",
        },
    )
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture
def large_cluster(spark):
    """Yield the Spark session configured to treat small tables as if they were very large."""
    with settings(spark, LARGE_CLUSTER_CONF):
        yield spark


@pytest.fixture(scope="session")
def sample_store():
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def messy_store(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("messy")
    write_messy_store(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_store(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table in TABLE_SCHEMAS:
        add_file(
            data_dir, table, make_word_list_rows() if table == "word_lists" else []
        )
    return str(data_dir)


@pytest.fixture(params=["sample_store", "messy_store"])
def store(request):
    """Parametrize over the sample and messy datasets, using the large-cluster config for the messy one."""
    if request.param == "messy_store":
        request.getfixturevalue("large_cluster")
    return request.getfixturevalue(request.param)
