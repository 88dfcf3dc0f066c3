import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("starloom-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="starloom-test-")


def _key(r):
    return tuple((x is None, str(x)) for x in r)


class Rows(list):
    """Result rows that compare equal to a list holding the same rows in any order."""

    def __eq__(self, other):
        return sorted(self, key=_key) == sorted((tuple(o) for o in other), key=_key)

    __hash__ = None


def rows(df, *cols):
    """Tuples of ``cols`` (all columns by default), compared in any order."""
    sel = df.select(*cols) if cols else df
    return Rows(sorted((tuple(r) for r in sel.collect()), key=_key))
