"""Text encoding with the tokenizers library, with a cache for repeated words.

Many tokenizers discard whitespace and never merge across it. For those, a text's token ids are the concatenation
of its words' ids, so each distinct word needs encoding only once. All other tokenizers encode the full text.
"""

import json
import re
from array import array
from collections.abc import Callable

import numpy as np
from tokenizers import Tokenizer

_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 40

# Tokenizer pipeline steps that are known to process each word independently.
_LETTER_RUN_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": False,
}
_PER_WORD_PRE_TOKENIZERS = (
    [_LETTER_RUN_PRE_TOKENIZER, _BYTE_LEVEL_PRE_TOKENIZER],
    [{"type": "Whitespace"}],
    [{"type": "WhitespaceSplit"}],
)
_LOWERCASE = {"type": "Lowercase"}
_PER_WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    _LOWERCASE,
)

_LATIN_WORD_PATTERN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")


def text_encoder(tokenizer_json: str, end_id: int) -> Callable[[str], np.ndarray]:
    """Return a function that encodes text with the given tokenizer and appends ``end_id`` to the token ids."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Disable the model's own word cache. It outlives the model, so a worker would leak memory with each tokenizer.
    if hasattr(tokenizer.model, "_resize_cache"):
        tokenizer.model._resize_cache(0)
    token_cache = _create_token_cache(tokenizer, json.loads(tokenizer_json))
    if token_cache is None:
        return lambda text: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, end_id], np.uint32
        )
    encode_word = token_cache.__getitem__
    end_bytes = array("I", [end_id]).tobytes()
    return lambda text: np.frombuffer(
        b"".join(map(encode_word, text.replace("\n", " ").split(" "))) + end_bytes,
        np.uint32,
    )


class _WordTokenCache(dict):
    """A bounded cache of each word's token ids as bytes. It never evicts, as frequent words tend to appear early."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def __missing__(self, word: str) -> bytes:
        token_ids = self._encode(word)
        if len(self) < _MAX_CACHED_WORDS and len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = token_ids
        return token_ids

    def _encode(self, word: str) -> bytes:
        return array(
            "I", self._tokenizer.encode(word, add_special_tokens=False).ids
        ).tobytes()


class _LetterRunTokenCache(_WordTokenCache):
    """A token cache for tokenizers that lowercase text and split after every run of letters.

    Normalization and pre-tokenization cost more than the model itself, yet only reduce a plain Latin word to its
    lowercase bytes. Such words go directly to the model, and their case and punctuation variants reuse the result.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        self._tokenize = tokenizer.model.tokenize
        letters = filter(_LATIN_WORD_PATTERN.fullmatch, map(chr, range(256)))
        self._as_bytes = {
            ord(letter): tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]
            for letter in letters
        }

    def _encode(self, word: str) -> bytes:
        latin_match = _LATIN_WORD_PATTERN.fullmatch(word)
        if not latin_match:
            return super()._encode(word)
        if (letters := latin_match[1].lower()) != word:
            return self[letters] + self[latin_match[2]]
        return array(
            "I", [token.id for token in self._tokenize(word.translate(self._as_bytes))]
        ).tobytes()


def _create_token_cache(tokenizer: Tokenizer, config: dict) -> _WordTokenCache | None:
    """Create a token cache, or return ``None`` if the tokenizer is not known to process words independently."""
    normalizers = _steps(config["normalizer"], "normalizers")
    pre_tokenizers = _steps(config["pre_tokenizer"], "pretokenizers")
    added_tokens = [token["content"] for token in config["added_tokens"]]
    if (
        pre_tokenizers not in _PER_WORD_PRE_TOKENIZERS
        or any(step not in _PER_WORD_NORMALIZERS for step in normalizers)
        or any(token.split() != [token] for token in added_tokens)
        or config["model"].get("dropout")
    ):
        return None
    has_subword_added_token = any(
        _LATIN_WORD_PATTERN.fullmatch(f"a{token}") for token in added_tokens
    )
    use_letter_run_cache = (
        _LETTER_RUN_PRE_TOKENIZER in pre_tokenizers
        and _LOWERCASE in normalizers
        and not has_subword_added_token
    )
    return (
        _LetterRunTokenCache(tokenizer)
        if use_letter_run_cache
        else _WordTokenCache(tokenizer)
    )


def _steps(step: dict | None, sequence_key: str) -> list[dict]:
    return step.get(sequence_key, [step]) if step else []
