"""Where the test tables are."""

from __future__ import annotations

import os

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    """A folder of test tables: 'sf0.001', 'sf0.01', 'sf0.1' or 'odd'."""
    return os.path.join(DATA_ROOT, name)
