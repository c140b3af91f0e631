"""Tokenizer loading, pre-tokenization and checks for whether text can safely be encoded word by word."""

import json
import os
import re
from pathlib import Path

from tokenizers import Tokenizer

MAX_FILE_BYTES = 64 << 20

# Latin, Greek and Cyrillic letters that lowercase to a single letter and do not compose with others under NFC.
_LETTER = "[A-Za-zÀ-ÖØ-öø-įı-ɏΑ-ΡΣ-ώЀ-џ]"
_PLAIN_WORD = re.compile(f" ?{_LETTER}+")

# Split pattern for lowercase BPE vocabularies with end-of-word markers. Matches never contain whitespace.
_WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Normalizers and pre-tokenizers that never cross a ``DictionaryEncodedWords`` word boundary.
# Those in ``_SPLITTING_STEPS`` also split at these boundaries.
_SPLITTING_STEPS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_END_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "Whitespace"},
]
_LOCAL_STEPS = [
    *_SPLITTING_STEPS,
    {"type": "ByteLevel", "add_prefix_space": False},
    {"type": "Lowercase"},
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file. ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_file(path: str) -> bytes:
    """Read a file on the submitting machine, after checking that it is small enough to broadcast."""
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(
            f"{path} is larger than the {MAX_FILE_BYTES} bytes that a tokenizer may take"
        )
    return Path(path).read_bytes()


def load_tokenizer(tokenizer_json: bytes) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled."""
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def supports_per_word_encoding(tokenizer_json: bytes) -> bool:
    """Return whether encoding a text's ``DictionaryEncodedWords`` separately is known to preserve its token IDs."""
    config = json.loads(tokenizer_json)
    steps = _flatten_steps(config["normalizer"]) + _flatten_steps(
        config["pre_tokenizer"]
    )
    added_tokens = config["added_tokens"]
    return (
        all(_matches_any(step, _LOCAL_STEPS) for step in steps)
        and any(
            _matches_any(step, _SPLITTING_STEPS)
            for step in _flatten_steps(config["pre_tokenizer"])[:1]
        )
        and not any(
            token[option]
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word")
        )
        and not any(re.search(r"[\s.,]", token["content"]) for token in added_tokens)
        and not config["model"].get("dropout")
    )


class PreTokenizer:
    """Normalizes and pre-tokenizes single words for a tokenizer that supports per-word encoding.

    A run of plain letters is a single pre-token, and each letter maps to the same output regardless of position.
    Precomputing a per-letter translation table is much faster than calling the library for every word.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._find_added = re.compile(
            "|".join(map(re.escape, {*added, *map(self._normalize, added)})) or "(?!)"
        ).search
        self._spelling = {}
        if not any(map(_PLAIN_WORD.fullmatch, added)):
            letters = re.findall(_LETTER, "".join(map(chr, range(0x500))))
            space_marker = self.parts(" a")[0].removesuffix("a")
            self._spelling = {
                ord(letter): self.parts(letter)[0] for letter in letters
            } | {ord(" "): space_marker}

    def parts(self, word: str) -> list[str] | None:
        """Return the word's pre-tokens, or None if it may contain an added token and needs the full tokenizer."""
        if self._spelling and _PLAIN_WORD.fullmatch(word):
            return [word.translate(self._spelling)]
        normalized = self._normalize(word)
        if self._find_added(word) or self._find_added(normalized):
            return None
        return [pre_token for pre_token, _ in self._split(normalized)]


def _flatten_steps(step: dict | None) -> list[dict]:
    if step is None:
        return []
    if step["type"] != "Sequence":
        return [step]
    return [
        leaf
        for child in step.get("normalizers", step.get("pretokenizers"))
        for leaf in _flatten_steps(child)
    ]


def _matches_any(step: dict, specs: list[dict]) -> bool:
    return any(spec.items() <= step.items() for spec in specs)
