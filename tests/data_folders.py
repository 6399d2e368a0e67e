"""Where the test tables lie: the folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from
``TEST_DATA_DIR``."""

from __future__ import annotations

import os


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
