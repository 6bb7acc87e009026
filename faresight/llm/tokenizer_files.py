"""Public tokenizer files. They are read on the driver and sent to the tasks."""

from __future__ import annotations

import os
from pathlib import Path


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A file in `folder`, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    return Path(path).read_text("utf-8")


def read_model(path: str) -> bytes:
    return Path(path).read_bytes()
