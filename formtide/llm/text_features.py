"""Feature extraction for the quality classifier: named quality signals and hashed features.

Both use the surface form of words and are language-agnostic. Non-ASCII bytes count as letters.
"""

import re
import string

import numpy as np
import xxhash

from formtide.llm.arrays import dictionary_encode, sizes_to_offsets, mix64, sum_by_range
from formtide.llm.texts import Words

_UPPER = string.ascii_uppercase.encode()
_LOWER = string.ascii_lowercase.encode() + bytes(range(0x80, 0x100))
_DIGITS = string.digits.encode()
_SENTENCE_TERMINATORS = b".!?"
_SYMBOLS = b"#$%&*<=>\\^_`{|}~"

_SHAPE_TRANSLATION = bytes.maketrans(
    _UPPER + _LOWER + _DIGITS,
    b"A" * len(_UPPER) + b"a" * len(_LOWER) + b"0" * len(_DIGITS),
)
_REPEATED_CHAR_PATTERN = re.compile(rb"(.)\1\1+")

_LENGTH_SMOOTHING_WORDS = 10


def compute_quality_signals(words: Words) -> dict[str, np.ndarray]:
    """Compute ``n_words`` and quality ratios per text. Ratios are zero for a text with no words."""
    vocab, n_words = words.spellings(), words.counts()
    n_bytes = np.diff(vocab.offsets)
    n_letters = vocab.count(_UPPER + _LOWER)
    n_punctuation = n_bytes - n_letters - vocab.count(_DIGITS)
    last_bytes = vocab.data[vocab.offsets[1:] - 1]
    ends_sentence = np.isin(last_bytes, list(_SENTENCE_TERMINATORS)) & (
        n_punctuation == 1
    )
    word_gaps, bigram_gaps = _compute_repeat_distances(words)

    def safe_divide(
        numerator: np.ndarray, denominator: np.ndarray = n_words
    ) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    return {
        "n_words": n_words,
        "letters": safe_divide(words.total(n_letters), words.total(n_bytes)),
        "capitals": safe_divide(
            words.total(vocab.count(_UPPER)), words.total(n_letters)
        ),
        "symbol_words": safe_divide(words.total(vocab.count(_SYMBOLS) > 0)),
        "lettered_words": safe_divide(words.total(n_letters > 0)),
        "plain_words": safe_divide(
            words.total((n_punctuation <= 1) & (n_punctuation < n_bytes))
        ),
        "sentence_ends": safe_divide(words.total(ends_sentence)),
        "close_repeats": safe_divide(
            sum_by_range((word_gaps > 0) & (word_gaps <= 2), words.offsets)
        ),
        "repeated_pairs": safe_divide(sum_by_range(bigram_gaps > 0, words.offsets)),
        # In prose, vocabulary size grows roughly as this power of text length (Heaps' law).
        "vocabulary": safe_divide(
            sum_by_range(word_gaps == 0, words.offsets), n_words**0.7
        ),
    }


def hash_word_features(words: Words, n_features: int) -> np.ndarray:
    """Hash each word to four feature indices below ``n_features``, one row per feature type.

    The types are the word itself, its shape (``Aaa,`` for ``Hello,``), and the log-bucketed
    distances to the previous occurrence of the word and of the bigram that it ends.
    """
    vocab = words.spellings()
    shapes = [word.translate(_SHAPE_TRANSLATION) for word in vocab]
    hash_by_shape = {
        shape: xxhash.xxh3_64_intdigest(_REPEATED_CHAR_PATTERN.sub(rb"\1\1", shape))
        for shape in set(shapes)
    }
    shape_hashes = np.fromiter(map(hash_by_shape.get, shapes), np.uint64, len(shapes))
    buckets = np.arange(64, dtype=np.uint64)
    word_buckets, bigram_buckets = (
        np.frexp(gaps)[1] for gaps in _compute_repeat_distances(words)
    )
    feature_types = (
        (vocab.hashes(), words.codes),
        (shape_hashes, words.codes),
        (buckets, word_buckets),
        (buckets, bigram_buckets),
    )
    return np.stack(
        [
            (mix64(values + np.uint64(type_id << 32)) % n_features).astype(np.int32)[
                indices
            ]
            for type_id, (values, indices) in enumerate(feature_types)
        ]
    )


def compute_smoothed_lengths(words: Words) -> np.ndarray:
    """Return smoothed word counts for normalizing features. Smoothing down-weights short texts."""
    return words.counts() + _LENGTH_SMOOTHING_WORDS


def compute_feature_frequencies(
    words: Words, n_features: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return feature indices, normalized frequencies and per-text offsets in CSR layout."""
    flat_indices = words.owners() * n_features + hash_word_features(words, n_features)
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    text_indices, features = np.divmod(flat_indices, n_features)
    offsets = sizes_to_offsets(np.bincount(text_indices, minlength=len(words.counts())))
    return features, counts / compute_smoothed_lengths(words)[text_indices], offsets


def _compute_repeat_distances(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the distance in words to each word's and bigram's previous occurrence in its text."""
    word_codes = dictionary_encode(words.owners() * len(words.distinct) + words.codes)
    bigram_codes = dictionary_encode(
        word_codes * (len(word_codes) + 1)
        + np.concatenate([[len(word_codes)], word_codes])[:-1]
    )
    return _gaps(word_codes), _gaps(bigram_codes)


def _gaps(codes: np.ndarray) -> np.ndarray:
    """Return the distance from each code to its previous occurrence, or 0 if there is none."""
    sorted_keys = np.sort(codes << 32 | np.arange(len(codes)))
    repeats = np.flatnonzero(sorted_keys[1:] >> 32 == sorted_keys[:-1] >> 32)
    gaps = np.zeros(len(codes), np.int64)
    gaps[sorted_keys[repeats + 1] & 0xFFFFFFFF] = (
        sorted_keys[repeats + 1] - sorted_keys[repeats]
    )
    return gaps
