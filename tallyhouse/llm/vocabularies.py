"""Load tokenizer files and broadcast them to the executors."""

import hashlib
import json
import os
from dataclasses import dataclass, field
from importlib.metadata import version
from pathlib import Path
from typing import Self

from pyspark import Broadcast
from pyspark.sql import SparkSession

MAX_FILE_BYTES = 64 << 20
_LIBRARY_BY_EXTENSION = {".json": "tokenizers", ".model": "sentencepiece"}


@dataclass(frozen=True)
class TokenizerFile:
    """A broadcast tokenizer file. Instances are equal if their content and library version match."""

    library: str
    digest: str
    content: Broadcast = field(compare=False)

    @classmethod
    def load(cls, spark: SparkSession, path: str | Path) -> Self:
        """Read and broadcast a ``tokenizers`` .json or ``sentencepiece`` .model file. Only the driver needs the file."""
        path = Path(path)
        if (
            path.suffix not in _LIBRARY_BY_EXTENSION
            or path.stat().st_size > MAX_FILE_BYTES
        ):
            raise ValueError(
                f"{path} is not a .json or .model file of at most {MAX_FILE_BYTES} bytes."
            )
        library = _LIBRARY_BY_EXTENSION[path.suffix]
        content = path.read_bytes()
        digest = hashlib.sha256(
            f"{library} {version(library)}\n".encode() + content
        ).hexdigest()
        return cls(library, digest, spark.sparkContext.broadcast(content))

    def settings(self) -> dict:
        """Return the parsed config of a .json tokenizer, or an empty dict for other formats."""
        return json.loads(self.content.value) if self.library == "tokenizers" else {}


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path to ``name`` in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def has_plain_added_tokens(settings: dict) -> bool:
    """Return whether every added token is matched literally and neither contains nor strips whitespace."""
    options = ("single_word", "lstrip", "rstrip", "normalized")
    tokens = settings["added_tokens"]
    return all(
        token["content"].split() == [token["content"]]
        and not any(map(token.get, options))
        for token in tokens
    )


def get_stage_steps(settings: dict, stage: str) -> list[dict]:
    """Return the ``normalizer`` or ``pre_tokenizer`` config as a list of zero or more steps."""
    step = settings.get(stage)
    return step.get("normalizers", step.get("pretokenizers", [step])) if step else []
