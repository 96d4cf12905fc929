import os

import pytest


@pytest.fixture(scope="session")
def small_corpus():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_corpus():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
