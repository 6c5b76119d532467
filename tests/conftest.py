"""Shared fixtures: one local session with a checkpoint folder, and the table folders."""

import os
import tempfile

import pytest

from plumewatch.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session(master="local[4]", shuffle_partitions=4)
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="plumewatch-test-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dirs(data_dir):
    """The small scale and the odd-rows copy of the tables."""
    dirs = [os.path.join(data_dir, "sf0.01")]
    odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        dirs.append(odd)
    return dirs
