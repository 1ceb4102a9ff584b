"""Folder with enough documents to measure accuracy on."""

import os

import pytest


@pytest.fixture(scope="session")
def corpus_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
