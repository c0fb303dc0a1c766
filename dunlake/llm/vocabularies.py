"""Tokenizer file loading. Files are read on the driver and sent to the executors."""

import os
from pathlib import Path


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file. A bare file name is resolved against the ``TOKENIZER_DIR`` environment variable."""
    base_dir = "" if os.path.dirname(path) else os.environ.get("TOKENIZER_DIR", "")
    return Path(base_dir, path).read_bytes()
