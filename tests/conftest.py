import os
import tempfile

import pytest

from sigfuse.session import build_session


@pytest.fixture(scope="session")
def spark():
    return build_session("local[4]", shuffle_partitions=4,
                         checkpoint_dir=tempfile.mkdtemp(prefix="sigfuse-test-"))


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_dir):
    return os.path.join(data_dir, "odd")
