"""Read tokenizer files on the driver so that executors do not need local copies."""

import os
from pathlib import Path

# Vocabularies are broadcast, so their size is capped. Public vocabularies are typically a few megabytes.
MAX_VOCABULARY_BYTES = 64 << 20


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of `name` in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(folder, name)


def read_vocabulary(path: str) -> bytes:
    if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"{path} has more than {MAX_VOCABULARY_BYTES} bytes, too many for a vocabulary."
        )
    return Path(path).read_bytes()
