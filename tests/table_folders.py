"""Where the tests find their tables."""

from __future__ import annotations

import os


def data_dir(sf: str) -> str:
    """Folder of the test tables at scale factor ``sf``; the root comes from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], f"sf{sf}")
