"""Batch encoding and decoding within a Spark task, using the ``tokenizers`` library."""

import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from layerlake.llm.arrays import sizes_to_offsets, pack, unpack

ID_DTYPE = np.dtype("<u4")
_CACHED_WORDS, _CACHED_CHARS = 100_000, 40

# Split pattern used by tokenizers that mark word endings and drop whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Pipeline steps that never cross a word boundary, with the settings required for that to hold.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_PRE_TOKENIZERS = (
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
)
_BYTE_LEVEL_PRE_TOKENIZER = {"type": "ByteLevel", "add_prefix_space": False}
# Second-to-last UTF-8 byte of each non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
# Latin, Greek and Cyrillic letters, none of which combines with an adjacent letter.
_PLAIN_LETTERS = [letter for letter in map(chr, range(0x500)) if letter.isalpha()]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Load a tokenizer from a JSON file and broadcast it with truncation and padding disabled.

    The broadcast size is independent of the corpus. Each worker loads the tokenizer once for all
    its tasks, which matters because the library never frees a tokenizer's word cache.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return spark.sparkContext.broadcast(tokenizer)


def _supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether encoding word by word is guaranteed to match encoding the whole text.

    Each word includes its leading space. A period or comma after a letter also starts a new word.
    """

    def get_steps(stage, key: str) -> list[dict]:
        config = json.loads(stage.__getstate__()) if stage is not None else {key: []}
        return config.get(key, [config])

    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(key) == value for key, value in spec.items()) for spec in specs
        )

    splitter, *remaining_steps = get_steps(
        tokenizer.pre_tokenizer, "pretokenizers"
    ) or [{}]
    normalizers = get_steps(tokenizer.normalizer, "normalizers")
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        all(matches_any(step, _LOCAL_NORMALIZERS) for step in normalizers)
        and matches_any(splitter, _WORD_PRE_TOKENIZERS)
        and all(
            matches_any(step, (_BYTE_LEVEL_PRE_TOKENIZER,)) for step in remaining_steps
        )
        and not any(
            t.rstrip or t.single_word or re.search(r"[\s.,]", t.content)
            for t in added_tokens
        )
    )


def _build_plain_char_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map plain letters and a leading space to their normalized, pre-tokenized form.

    Expects a word-splitting tokenizer. Returns an empty map if an added token is purely alphabetic,
    since it could occur inside a plain word.
    """

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    if any(
        token.content.isalpha()
        for token in tokenizer.get_added_tokens_decoder().values()
    ):
        return {}
    letters = (
        letter for letter in _PLAIN_LETTERS if len(pre_tokenize(f"a{letter}a")) == 1
    )
    return {ord(letter): pre_tokenize(letter)[0] for letter in letters} | {
        32: pre_tokenize(" a")[0][:-1]
    }


class Encoder:
    """Encode texts to token ids, caching per-word results when the tokenizer supports it."""

    def __init__(self, tokenizer: Tokenizer, parse_special_tokens: bool = True):
        self._tokenizer = tokenizer
        self._tokenizer.encode_special_tokens = not parse_special_tokens
        self._by_word = _supports_per_word_encoding(self._tokenizer)
        self._cache: dict[str, bytes] = {}
        self._spellings = (
            _build_plain_char_map(self._tokenizer) if self._by_word else {}
        )

    def encode_each(self, texts: list[str]) -> list[np.ndarray]:
        """Encode a small list of texts directly with the tokenizer, bypassing the word cache."""
        encode = self._tokenizer.encode
        return [
            np.array(encode(text, add_special_tokens=False).ids, ID_DTYPE)
            for text in texts
        ]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids, packed as little-endian 32-bit integers."""
        if not self._by_word:
            encoded = self.encode_each(texts.to_pylist())
            return pa.array([ids.tobytes() for ids in encoded], pa.large_binary())
        data, offsets = unpack(texts, np.uint8)
        is_whitespace = (data == ord(" ")) | (data == ord("\n"))
        word_ends = np.flatnonzero(is_whitespace[1:] & (data[:-1] > ord(" "))) + 1
        maybe_unicode_space = (data[word_ends - 1] >= 0x80) & np.isin(
            data[word_ends - 2], _UNICODE_SPACE_BYTES
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        after_letter = (data[:-1] | 32) - ord("a") < 26
        is_boundary[1:-1] = after_letter & (
            (data[1:] == ord(".")) | (data[1:] == ord(","))
        )
        is_boundary[word_ends[~maybe_unicode_space]] = is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pack(data, boundaries).view(pa.large_string()).dictionary_encode()
        ids, word_offsets = unpack(
            self._known(words.dictionary).take(words.indices), ID_DTYPE
        )
        return pack(ids, word_offsets[np.searchsorted(boundaries, offsets)])

    def _known(self, distinct_words: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct words, encoding only the cache misses.

        A full cache never evicts entries, because frequent words tend to be seen early.
        """
        words = distinct_words.to_numpy(zero_copy_only=False)
        cached_ids = pa.array(list(map(self._cache.get, words)), pa.large_binary())
        cache_misses = words[cached_ids.is_null().to_numpy(zero_copy_only=False)]
        encoded = self._encode_words(cache_misses)
        if len(self._cache) < _CACHED_WORDS:
            entries = zip(cache_misses, encoded.to_numpy(zero_copy_only=False))
            self._cache.update(
                entry for entry in entries if len(entry[0]) <= _CACHED_CHARS
            )
        return pc.replace_with_mask(cached_ids, cached_ids.is_null(), encoded)

    def _encode_words(self, words: np.ndarray) -> pa.Array:
        """Encode words, passing plain-letter words directly to the model for a 4x speedup."""
        letters = "".join(map(chr, self._spellings.keys() - {32}))
        is_plain = re.compile(f" ?[{letters}]+" if letters else "(?!)").fullmatch
        tokenize = self._tokenizer.model.tokenize
        ids = []
        sizes = []
        for word in words:
            if is_plain(word):
                token_ids = [
                    token.id for token in tokenize(word.translate(self._spellings))
                ]
            else:
                token_ids = self._tokenizer.encode(word, add_special_tokens=False).ids
            ids += token_ids
            sizes.append(len(token_ids))
        return pack(np.array(ids, ID_DTYPE), sizes_to_offsets(sizes))


class Decoder:
    """Decode token ids to texts, keeping special tokens and skipping out-of-vocabulary ids."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        vocab_size = max(self._tokenizer.get_vocab().values()) + 1
        self._tokens = pa.array(
            map(self._tokenizer.id_to_token, range(vocab_size)), pa.string()
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each row of token ids to a string."""
        all_in_vocab = not self._tokens.null_count and (ids < len(self._tokens)).all()
        if self._tokenizer.decoder is None and all_in_vocab:
            # Without a decoder the library joins tokens with spaces, which Arrow does much faster.
            tokens = pa.ListArray.from_arrays(
                offsets.astype(np.int32), self._tokens.take(ids)
            )
            return pc.binary_join(tokens, " ")
        rows = (row.tolist() for row in np.split(ids, offsets[1:-1]))
        texts = [self._tokenizer.decode(row, skip_special_tokens=False) for row in rows]
        return pa.array(texts, pa.string())
