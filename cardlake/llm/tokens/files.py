"""Path resolution for vocabulary files, which are read on the driver and broadcast to executors."""

from __future__ import annotations

import os

from cardlake.errors import MissingDataError

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path to ``filename`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise MissingDataError(
            f"pass the folder that holds {filename}, or set TOKENIZER_DIR"
        )
    return os.path.join(folder, filename)
