import os
import tempfile

import pytest

from eventide.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app="eventide-tests", shuffle_partitions=4)
    if not s.conf.get("spark.checkpoint.dir", None):
        s.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="eventide-tests-"))
    yield s


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")


@pytest.fixture
def tables(spark, tmp_path):
    """Write small frames as ``<name>.parquet`` in a fresh folder; returns the folder."""
    def make(**frames):
        for name, df in frames.items():
            df.write.mode("overwrite").parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)
    return make


@pytest.fixture
def default_store(spark, tmp_path):
    """A folder of the default file system whose path means nothing on the local disk."""
    link = "fs.viewfs.mounttable.shared.link./store"
    spark.conf.set("fs.defaultFS", "viewfs://shared/")
    spark.conf.set(link, tmp_path.as_uri())
    yield "/store"
    spark.conf.unset("fs.defaultFS")
    spark.conf.unset(link)
