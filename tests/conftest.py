import os

import pytest

from wellspring.session import local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark")
    session = local_session(cores=8, shuffle_partitions=8, warehouse_dir=str(scratch / "warehouse"),
                            checkpoint_dir=str(scratch / "checkpoints"))
    session.conf.set("wellspring.layers.dir", str(scratch / "layers"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data():
    """Folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)


@pytest.fixture(params=[True, False], ids=["ansi", "legacy"])
def ansi(spark, request):
    """Run a test under both settings of the session's ANSI mode."""
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", str(request.param).lower())
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)
