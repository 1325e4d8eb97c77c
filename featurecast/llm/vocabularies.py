"""Load the JSON files of the ``tokenizers`` library. Files are read on the driver."""

import json
import os
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Pre-tokenization regex that a byte-level tokenizer applies before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Pass the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder) / name


def byte_level_ids(config: dict) -> dict[bytes, int]:
    """Map the raw bytes of each token in a byte-level vocabulary to its id, skipping added tokens.

    These files encode each visible Latin-1 byte as itself, and the others from U+0100 upward.
    """
    escaped_bytes = [
        byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
    ]
    byte_decoder = {256 + i: byte for i, byte in enumerate(escaped_bytes)}
    added_tokens = {token["content"] for token in config["added_tokens"]}
    return {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in config["model"]["vocab"].items()
        if token not in added_tokens
    }


def load_word_pieces(path: str | Path) -> list[bytes]:
    """Load a WordPiece or byte-level vocabulary. Word-initial pieces start with a space."""
    config = json.loads(Path(path).read_text("utf-8"))
    model = config["model"]
    if model["type"] == "WordPiece":
        prefix = model["continuing_subword_prefix"]
        return [
            (
                token.removeprefix(prefix) if token.startswith(prefix) else f" {token}"
            ).encode()
            for token in model["vocab"]
        ]
    if (config["pre_tokenizer"] or {}).get("type") == "ByteLevel":
        return list(byte_level_ids(config))
    raise ValueError(f"{path} holds neither a WordPiece nor a byte-level vocabulary")


class TextEncoder:
    """Encodes text to the same ids as ``tokenizers`` with ``add_special_tokens=False``.

    Plain byte-level BPE uses ``tiktoken``, which produces the same ids in a fifth of the time.
    """

    def __init__(self, tokenizer_json: str):
        # Parse the config once here. Each task initializes its tokenizer backend lazily.
        self._json = tokenizer_json
        self._general = None
        self._fast = None
        config = json.loads(tokenizer_json)
        self._ranks = byte_level_ids(config) if _is_plain_byte_level(config) else None
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids as unsigned 32-bit integers."""
        if self._ranks is None:
            return self._encode_generally(text)
        self._fast = self._fast or tiktoken.Encoding(
            "bpe",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=self._special,
        )
        try:
            return self._fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # tiktoken's regex engine fails on a run of about a million whitespace characters.
            return self._encode_generally(text)

    def _encode_generally(self, text: str) -> np.ndarray:
        if self._general is None:
            self._general = Tokenizer.from_str(self._json)
            self._general.no_truncation()
            self._general.no_padding()
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )


def _is_plain_byte_level(config: dict) -> bool:
    """Check for byte-level BPE with only standard pre-tokenization and ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if model["type"] != "BPE" or pre_tokenizer.get("type") != "ByteLevel":
        return False
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer["add_prefix_space"] or not pre_tokenizer["use_regex"],
        model["dropout"]
        or model["continuing_subword_prefix"]
        or model["end_of_word_suffix"],
        *(
            t["single_word"] or t["lstrip"] or t["rstrip"]
            for t in config["added_tokens"]
        ),
    ]
    if any(unsupported_options):
        return False
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merge_ids == sorted(merge_ids) and len(byte_level_ids(config)) == 256 + len(
        merge_ids
    )
