"""Read the vocabulary files of public tokenizers. They are read once and sent to the tasks."""

import base64
import json
import os
from collections.abc import Callable
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

# Pre-tokenization pattern for byte-level BPE. Each pre-token is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

Ranks = dict[bytes, int]


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "Set TOKENIZER_DIR to the folder that holds the vocabulary files"
        )
    return os.path.join(folder, name)


def read_ranks(path: str) -> Ranks:
    """Read token ranks from a `.tiktoken` file. A token's rank is both its id and its merge priority."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def read_tokenizer(path: str) -> Ranks | str:
    """Read a `tokenizers` JSON file, returning ranks for plain byte-level BPE and the raw JSON otherwise.

    Ranks give the same ids and encode several times faster.
    """
    raw_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(raw_json)
    if not _is_plain_byte_level(config):
        return raw_json
    # Byte-level vocabularies map printable bytes to themselves and the rest to code points starting at U+0100.
    non_printable = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    codepoint_to_byte = {
        256 + offset: byte for offset, byte in enumerate(non_printable)
    }
    n_tokens = 256 + len(config["model"]["merges"])
    tokens = config["model"]["vocab"].items()
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): rank
        for token, rank in tokens
        if rank < n_tokens
    }


def _is_plain_byte_level(config: dict) -> bool:
    """Check for byte-level BPE with the standard split pattern, no extra options and token ids in merge order."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel"):
        return False
    extra_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(not token["special"] for token in config.get("added_tokens", [])),
    ]
    merged_token_ids = [
        model["vocab"].get("".join(merge).replace(" ", "")) for merge in model["merges"]
    ]
    return not any(extra_options) and merged_token_ids == list(
        range(256, 256 + len(merged_token_ids))
    )


def make_text_encoder(tokenizer: Ranks | str) -> Callable[[str], np.ndarray]:
    """Return a function that encodes a full text to token ids. Special token strings are encoded as ordinary text."""
    if isinstance(tokenizer, dict):
        return _make_rank_encoder(tokenizer)
    hf_tokenizer = Tokenizer.from_str(tokenizer)
    hf_tokenizer.encode_special_tokens = True
    hf_tokenizer.no_truncation()
    hf_tokenizer.no_padding()
    return lambda text: np.array(
        hf_tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
    )


def _make_rank_encoder(ranks: Ranks) -> Callable[[str], np.ndarray]:
    make_encoding = partial(
        tiktoken.Encoding, "ranks", mergeable_ranks=ranks, special_tokens={}
    )
    encoding = make_encoding(pat_str=SPLIT_PATTERN)

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # tiktoken's pre-tokenizer fails on about a million consecutive whitespace characters.
            ids_per_pre_token = map(
                make_encoding(pat_str="(?s).+").encode_ordinary,
                regex.findall(SPLIT_PATTERN, text),
            )
            return np.fromiter(chain.from_iterable(ids_per_pre_token), np.uint32)

    return encode
