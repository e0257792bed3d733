"""Vectorized tokenization and hashing of texts packed into a single byte or code point array."""

import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import xxhash

from tallyweek.llm.arrays import mix, lengths_to_offsets, lengths_to_segment_ids

HASH_BASE = 0x9E3779B97F4A7C15
# Adversarial strings of about a thousand symbols collide under every polynomial hash modulo 2**64.
_MAX_POLYNOMIAL_LENGTH = 256
# Kana and CJK ideographs are written without spaces, so each character is treated as a word.
UNSPACED_SCRIPTS = (
    (0x3040, 0x3100),
    (0x3400, 0xA000),
    (0xF900, 0xFB00),
    (0x20000, 0x32400),
)
# Unicode has no letters or digits above the last CJK ideograph.
_LETTER_CODE_POINT_LIMIT = 0x32400


@dataclass
class TokenizedTexts:
    """A tokenized batch of texts: word ``counts`` per text, plus the span and hash of each word."""

    counts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    @cached_property
    def offsets(self) -> np.ndarray:
        return lengths_to_offsets(self.counts)

    @cached_property
    def owners(self) -> np.ndarray:
        return lengths_to_segment_ids(self.counts)

    def of_text(self, text_index: int) -> np.ndarray:
        return self.hashes[self.offsets[text_index] : self.offsets[text_index + 1]]


@dataclass
class Texts:
    """Concatenated texts, each terminated by a newline that is included in ``lengths``."""

    symbols: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of_bytes(cls, texts: Sequence[bytes]) -> "Texts":
        return cls(
            np.frombuffer(b"\n".join([*texts, b""]), np.uint8),
            _terminated_lengths(texts),
        )

    @classmethod
    def of_strings(cls, texts: Sequence[str]) -> "Texts":
        return cls(
            np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32),
            _terminated_lengths(texts),
        )

    @classmethod
    def of_characters(cls, texts: Sequence[bytes]) -> "Texts":
        """Decode UTF-8 texts to code points, replacing malformed sequences with U+FFFD."""
        return cls.of_strings([text.decode(errors="replace") for text in texts])

    def __len__(self) -> int:
        return len(self.lengths)

    @cached_property
    def offsets(self) -> np.ndarray:
        return lengths_to_offsets(self.lengths)

    @cached_property
    def _prefix_hashes(self) -> np.ndarray:
        sums = np.zeros(len(self.symbols) + 1, np.uint64)
        np.add(self.symbols, np.uint64(1), out=sums[1:])
        sums[1:] *= powers(HASH_BASE, len(self.symbols))
        return np.cumsum(sums, out=sums)

    def polynomials(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return each span's polynomial hash: the sum of ``(symbol + 1) * HASH_BASE ** position`` modulo 2**64."""
        inverse_powers = powers(pow(HASH_BASE, -1, 2**64), len(self.symbols) + 1)
        return (
            self._prefix_hashes[ends] - self._prefix_hashes[starts]
        ) * inverse_powers[starts]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit content hash for each span."""
        hashes = mix(self.polynomials(starts, ends))
        for span in np.flatnonzero(ends - starts > _MAX_POLYNOMIAL_LENGTH):
            hashes[span] = xxhash.xxh3_64_intdigest(
                self.symbols[starts[span] : ends[span]]
            )
        return hashes

    def translated(self, table: np.ndarray) -> "Texts":
        return Texts(table.take(self.symbols), self.lengths)

    def folded(self) -> "Texts":
        """Lowercase the texts and replace every character that is not a letter, mark or digit with a space."""
        return self.translated(_build_case_folding_table())

    def words(self) -> TokenizedTexts:
        """Split the texts into words on spaces. Newlines must already have been translated to spaces."""
        is_word_char = self.symbols != ord(" ")
        same_word = is_word_char[1:] & is_word_char[:-1]
        if self.symbols.max(initial=0) >= np.uint32(UNSPACED_SCRIPTS[0][0]):
            for range_start, range_end in UNSPACED_SCRIPTS:
                outside_range = (self.symbols < range_start) | (
                    self.symbols >= range_end
                )
                same_word &= outside_range[1:] & outside_range[:-1]
        starts = np.flatnonzero(is_word_char & ~np.append(False, same_word))
        ends = np.flatnonzero(is_word_char & ~np.append(same_word, False)) + 1
        return TokenizedTexts(
            np.diff(np.searchsorted(starts, self.offsets)),
            starts,
            ends,
            self.hashes(starts, ends),
        )


def tokenize_words(texts: Sequence[bytes]) -> TokenizedTexts:
    """Tokenize UTF-8 texts into words, ignoring case and punctuation."""
    return Texts.of_characters(texts).folded().words()


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each sliding window of ``n`` consecutive hashes."""
    ngrams = hashes[: max(len(hashes) - n + 1, 0)].copy()
    for offset in range(1, n):
        ngrams *= HASH_BASE
        ngrams += hashes[offset : offset + len(ngrams)]
    return mix(ngrams)


def powers(base: int, count: int) -> np.ndarray:
    """Return the first ``count`` powers ``1, base, base ** 2, ...`` modulo 2**64."""
    if len(_powers_cache.get(base, ())) < max(count, 1):
        factors = np.full(count + count // 4 + 1, base, np.uint64)
        factors[0] = 1
        _powers_cache[base] = np.cumprod(factors, out=factors)
    return _powers_cache[base][:count]


_powers_cache: dict[int, np.ndarray] = {}


@cache
def categories() -> np.ndarray:
    """Return a lookup table from code point to Unicode category, such as ``b"Lu"``."""
    table = np.full(sys.maxunicode + 1, b"Cn")
    table[:_LETTER_CODE_POINT_LIMIT] = [
        unicodedata.category(chr(code)) for code in range(_LETTER_CODE_POINT_LIMIT)
    ]
    return table


@cache
def _build_case_folding_table() -> np.ndarray:
    table = np.full(sys.maxunicode + 1, ord(" "), np.uint32)
    word_chars = np.flatnonzero(np.isin(categories().astype("S1"), [b"L", b"M", b"N"]))
    table[word_chars] = word_chars
    uppercase_chars = np.flatnonzero(np.isin(categories(), [b"Lu", b"Lt"]))
    table[uppercase_chars] = [ord(chr(code).lower()[0]) for code in uppercase_chars]
    return table


def _terminated_lengths(texts: Sequence[bytes | str]) -> np.ndarray:
    return np.fromiter(map(len, texts), np.int64, len(texts)) + 1
