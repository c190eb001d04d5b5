import os
import uuid

import pytest

from souqflow.session import local_session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 tables."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    ckpt = tmp_path_factory.mktemp("checkpoints")
    session = local_session(master="local[4]", shuffle_partitions=4, checkpoint_dir=str(ckpt))
    # A workspace of its own, so a test run never reads outputs of an earlier one.
    session.conf.set("souqflow.workspace", f"tests-{uuid.uuid4().hex}")
    return session


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    return f"{data_root}/odd"


@pytest.fixture(scope="session")
def odd_dataset(spark, odd_dir):
    from souqflow.plans.dataset import clean_dataset

    return clean_dataset(spark, odd_dir)
