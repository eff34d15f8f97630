"""Vocabulary file lookup and encoders for the ``tokenizers`` library's JSON format."""

from __future__ import annotations

import json
import os
import string
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
from pyspark import TaskContext
from tokenizers import Tokenizer

from churnlight.errors import ConfigError
from churnlight.llm.fragments import FragmentEncoder, empty_split_table

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Last UTF-8 byte of each whitespace character. U+3000 is the highest whitespace code point.
_WHITESPACE_LAST_BYTES = {
    chr(codepoint).encode()[-1]
    for codepoint in range(0x3001)
    if chr(codepoint).isspace()
}


def vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ConfigError(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return Path(folder, name)


def configure_tokenizer_threads() -> None:
    """Set the ``tokenizers`` thread count for batch encoding to ``spark.task.cpus``."""
    if task_context := TaskContext.get():
        os.environ["RAYON_NUM_THREADS"] = str(task_context.cpus())
        os.environ["TOKENIZERS_PARALLELISM"] = str(task_context.cpus() > 1).lower()


def encode_batch(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    """Encode texts as token IDs without adding BOS, EOS or other special tokens."""
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def json_encoder(content: bytes) -> FragmentEncoder:
    """Build an encoder from JSON vocabulary bytes, with truncation and padding disabled."""
    configure_tokenizer_threads()
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return FragmentEncoder(
        partial(encode_batch, tokenizer), _byte_level_split_table(json.loads(content))
    )


def _byte_level_split_table(config: dict) -> np.ndarray:
    """Build a lookup table of byte pairs that the ByteLevel pre-tokenizer always splits.

    Unsupported tokenizer configurations get no split points, so their texts are encoded whole.
    """
    split_table = empty_split_table()
    added_tokens = config.get("added_tokens") or []
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space", True)
        or not pre_tokenizer.get("use_regex", True)
        or config.get("normalizer")
        or config["model"].get("dropout")
        or any(
            token.get(flag)
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
    ):
        return split_table
    alphanumeric = list((string.ascii_letters + string.digits).encode())
    punctuation = list(string.punctuation.encode())
    whitespace = list(b" \t\n\r")
    split_table[np.ix_(alphanumeric, punctuation + whitespace)] = True
    split_table[np.ix_(punctuation, whitespace)] = True
    # These UTF-8 continuation bytes end most accented letters but never a whitespace character.
    split_table[
        np.ix_(
            [byte for byte in range(0x80, 0xC0) if byte not in _WHITESPACE_LAST_BYTES],
            whitespace,
        )
    ] = True
    for token in added_tokens:
        for prev_byte, next_byte in pairwise(token["content"].encode()):
            split_table[prev_byte, next_byte] = False
    return split_table
