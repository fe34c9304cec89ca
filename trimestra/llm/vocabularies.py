"""Loaders for public tokenizer files. Only the driver reads them; tasks receive a broadcast."""

import base64
import os
from pathlib import Path


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path to ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return Path(folder) / name


def read_ranked_pieces(path: str | Path) -> list[bytes]:
    """Read the non-empty pieces from a rank file with one Base64 piece and its rank per line."""
    pieces = (
        base64.b64decode(line.split()[0])
        for line in Path(path).read_bytes().splitlines()
    )
    return [piece for piece in pieces if piece]
