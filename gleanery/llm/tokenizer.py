"""Encode text as token ids using a tokenizer file in the Hugging Face `tokenizers` format."""

import json
import os
from collections.abc import Callable
from functools import cached_property, partial

import numpy as np
import tiktoken
import tokenizers
from pyspark.sql import SparkSession

from gleanery.sources.files import Folder

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")

# Pattern that a byte-level tokenizer uses to split text before applying BPE merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to themselves in a byte-level vocabulary. The rest map to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def _is_plain_byte_bpe(config: dict) -> bool:
    """Check whether a tokenizer is plain byte-level BPE with merges ordered by resulting token id."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        model.get("dropout"),
    ]
    unsupported_options += [
        model.get("continuing_subword_prefix"),
        model.get("end_of_word_suffix"),
    ]
    unsupported_options += [
        t["lstrip"] or t["rstrip"] or t["single_word"] for t in config["added_tokens"]
    ]
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return pre_tokenizer.get("use_regex", True) and merged_ids == sorted(
        set(merged_ids)
    )


class Tokenizer:
    """A tokenizer that ships its definition with tasks, so executors need no copy of the file."""

    def __init__(self, definition: str):
        self._definition = definition

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "Tokenizer":
        """Load from a local path or URI. Defaults to `DEFAULT_TOKENIZER_FILE` in `$TOKENIZER_DIR`."""
        path = path or os.path.join(
            os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_TOKENIZER_FILE
        )
        directory, filename = (
            path if "://" in path else f"file://{os.path.abspath(path)}"
        ).rsplit("/", 1)
        return cls(Folder(spark, directory).read_text(filename))

    @cached_property
    def _general(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _fast(self) -> Callable[[str], np.ndarray] | None:
        """A `tiktoken` encoder (same ids, about 4x as fast) for plain byte-level BPE, else None."""
        config = json.loads(self._definition)
        if not _is_plain_byte_bpe(config):
            return None
        unicode_to_byte = dict(
            enumerate(sorted(set(range(256)).difference(_PRINTABLE_BYTES)), 0x100)
        )
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        ranks = {
            token.translate(unicode_to_byte).encode("latin-1"): rank
            for token, rank in config["model"]["vocab"].items()
            if token not in added_tokens
        }
        encoder = tiktoken.Encoding(
            "",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=added_tokens,
        )
        return partial(
            encoder.encode_to_numpy, allowed_special="all", disallowed_special=()
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode `text` as token ids, without truncating it or adding special tokens."""
        try:
            if self._fast:
                return self._fast(text).astype(TOKEN_ID_DTYPE, copy=False)
        except ValueError:
            # The tiktoken regex engine fails on runs of about a million whitespace characters.
            pass
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
        )
