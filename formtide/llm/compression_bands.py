"""Reject text whose compression ratio is outside the expected range for prose.

Repetitive text compresses to almost nothing under zstandard, while encoded or random data barely
compresses. Prose falls in a band between the two, with lower ratios for longer texts. Each document
is checked against the band for its length. Each fixed-size chunk is also checked against the band
for the chunk size, so that a long document's overall ratio cannot mask a low-quality section.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from formtide.llm.arrays import dictionary_encode, sum_by_range
from formtide.llm.tasks import with_text_columns
from formtide.llm.texts import TextBlock, Words

SYMBOLS = b"#*$%&|<>"

# Expected ranges for prose: (length in bytes, min compression ratio, max compression ratio).
PROSE_BANDS = (
    (1, 0.50, 16.0),
    (64, 0.50, 1.30),
    (128, 0.42, 1.10),
    (256, 0.38, 0.94),
    (512, 0.33, 0.83),
    (1_024, 0.28, 0.77),
    (4_096, 0.22, 0.70),
    (16_384, 0.17, 0.66),
    (65_536, 0.14, 0.64),
    (1_048_576, 0.10, 0.62),
)

_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, reason string, ratio double, "
    "n_chunks long, n_repetitive_chunks long, n_incompressible_chunks long"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. ``bands`` are sorted by length and interpolated over log length."""

    bands: tuple[tuple[int, float, float], ...] = PROSE_BANDS
    level: int = 3
    chunk_bytes: int = 1_024
    max_odd_chunk_share: float = 0.3
    min_words: int = 50
    max_repeat_percent: int = 50

    def band(self, n_bytes: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the min and max ratio for a length. The last band also covers all longer texts."""
        lengths, min_ratios, max_ratios = zip(*self.bands)
        log_bytes = np.log(np.maximum(n_bytes, 1))
        log_lengths = np.log(lengths)
        return np.interp(log_bytes, log_lengths, min_ratios), np.interp(
            log_bytes, log_lengths, max_ratios
        )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Add word statistics, compression metrics and a ``kept`` flag to every document.

    The statistics are ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    in any trigram that occurs more than once). ``base_failed`` flags too few words or too many
    repeated words. ``ratio`` is compressed size divided by raw size, and ``reason`` is the first
    failed rule. A value exactly at a threshold passes.

    Null or empty text has zero counts and a null ratio, and is rejected as ``too_short``. Texts are
    processed without truncation, in one pass with no shuffle. Duplicate rows get the same result,
    and output columns overwrite input columns of the same name.
    """
    return with_text_columns(
        docs, text_col, _RESULT_SCHEMA, partial(_evaluate_rules, rules=rules)
    )


def _evaluate_rules(texts: TextBlock, rules: QualityRules) -> dict:
    stats = _compute_word_stats(texts) | _compute_compression_stats(texts, rules)
    min_ratio, max_ratio = rules.band(np.diff(texts.offsets))
    n_outlier_chunks = stats["n_repetitive_chunks"] + stats["n_incompressible_chunks"]
    scaled_repeat_limit = rules.max_repeat_percent * stats["n_words"]
    violations = {
        "too_short": stats["n_words"] < rules.min_words,
        "repeated_words": 100 * stats["n_repeat_words"] > scaled_repeat_limit,
        "repetitive": stats["ratio"].filled(np.nan) < min_ratio,
        "incompressible": stats["ratio"].filled(np.nan) > max_ratio,
        "odd_chunks": n_outlier_chunks > rules.max_odd_chunk_share * stats["n_chunks"],
    }
    return stats | {
        "base_failed": violations["too_short"] | violations["repeated_words"],
        "kept": ~np.any(list(violations.values()), axis=0),
        "reason": np.select(list(violations.values()), list(violations), None),
    }


def _compute_word_stats(texts: TextBlock) -> dict:
    words = texts.words()
    vocabulary = words.spellings()
    return {
        "n_words": words.counts(),
        "word_chars": words.total(vocabulary.code_points()),
        "n_symbols": words.total(vocabulary.count(SYMBOLS)),
        "n_dup_lines": [_count_duplicate_lines(text) for text in texts],
        "n_repeat_words": _count_repeated_trigram_words(words),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_trigram_words(words: Words) -> np.ndarray:
    """Count the words covered by repeated trigrams in each text, using collision-free ids."""
    codes = words.codes
    text_indices = words.owners()
    vocab_size = len(words.distinct)
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    bigram_ids = dictionary_encode(
        (text_indices[starts] * vocab_size + codes[starts]) * vocab_size
        + codes[starts + 1]
    )
    trigram_ids = dictionary_encode(bigram_ids * vocab_size + codes[starts + 2])
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    is_covered = np.zeros(len(codes), bool)
    is_covered[repeated_starts[:, None] + np.arange(3)] = True
    return sum_by_range(is_covered, words.offsets)


def _compute_compression_stats(texts: TextBlock, rules: QualityRules) -> dict:
    compress = zstandard.ZstdCompressor(level=rules.level).compress
    chunk_size = rules.chunk_bytes
    min_size, max_size = (float(ratio) * chunk_size for ratio in rules.band(chunk_size))
    stats = []
    for text in texts:
        # The last chunk may overlap the previous one so that all chunks have the same length.
        starts = range(0, len(text), chunk_size) if len(text) >= chunk_size else ()
        chunks = (
            text[min(start, len(text) - chunk_size) : start + chunk_size]
            for start in starts
        )
        sizes = [len(compress(chunk)) for chunk in chunks]
        n_below = sum(n < min_size for n in sizes)
        n_above = sum(n > max_size for n in sizes)
        stats.append((len(compress(text)), len(sizes), n_below, n_above))
    compressed_sizes, n_chunks, n_repetitive, n_incompressible = np.array(stats).T
    return {
        "ratio": np.ma.divide(compressed_sizes, np.diff(texts.offsets)),
        "n_chunks": n_chunks,
        "n_repetitive_chunks": n_repetitive,
        "n_incompressible_chunks": n_incompressible,
    }
