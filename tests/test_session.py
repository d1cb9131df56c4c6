"""Session helpers: where checkpoints and layers go."""

from wellspring.session import checkpoint_root, layer_locations, table_path


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, folder=None):
        self.folder = folder

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


class _Session:
    def __init__(self, folder=None, conf=None):
        self.sparkContext = _Context(folder)
        self.conf = _Conf(conf or {"spark.sql.warehouse.dir": "/shared/warehouse"})


def test_checkpoint_folder_comes_from_the_session():
    assert checkpoint_root(_Session("/shared/checkpoints/")) == "/shared/checkpoints"


def test_checkpoint_folder_is_registered_when_unset():
    session = _Session()
    assert checkpoint_root(session) == "/shared/warehouse/_checkpoints"
    assert session.sparkContext.getCheckpointDir() == "/shared/warehouse/_checkpoints"


def test_layers_and_tables():
    assert layer_locations(_Session(conf={"spark.sql.warehouse.dir": "/w/", "wellspring.layers.dir": "/l"})) == (
        "/l/processed", "/l/presentation")
    assert layer_locations(_Session()) == ("/shared/warehouse/processed", "/shared/warehouse/presentation")
    assert table_path("/zone/", "geo_areas") == "/zone/geo_areas.parquet"
