"""Document-level features that separate prose from junk in any whitespace-delimited language.

Counts are log-transformed and ratios are converted to log-odds to make them approximately normal.
Ratios are smoothed toward priors for ordinary prose, so that sampling noise in short texts is not
mistaken for low quality.
"""

import string

import numpy as np
import pyarrow as pa

from tillwatch.llm.texts import Words, iter_slices, sort_unique_segments

# Ratio features and their priors (typical values in prose).
_BYTE_RATIOS = {
    "upper_case": 0.02,
    "digits": 0.005,
    "punctuation": 0.03,
    "symbols": 0.005,
}
_WORD_RATIOS = {
    "short_words": 0.35,
    "long_words": 0.05,
    "echoed_words": 0.01,
    "repeated_words": 0.3,
}

FEATURE_NAMES = ("words", "word_length", "line_length", *_BYTE_RATIOS, *_WORD_RATIOS)

# Strength of the priors, as pseudocounts of bytes and words.
_PRIOR_BYTES, _PRIOR_WORDS = 60, 10

# Keeps log-odds from amplifying meaningless differences between ratios below this value.
_LOG_ODDS_SMOOTHING = 0.02

_SHORT_WORD_BYTES, _LONG_WORD_BYTES = 3, 12
_PUNCTUATION = ".,;:'\"-()"
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    _PUNCTUATION,
    "".join(char for char in string.punctuation if char not in _PUNCTUATION),
    "\n",
)
_BYTE_CLASS_LOOKUP = bytes(
    sum(
        class_id
        for class_id, chars in enumerate(_BYTE_CLASSES, 1)
        if chr(value) in chars
    )
    for value in range(256)
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of finite ``FEATURE_NAMES`` values per text, treating null as empty."""
    batches = [
        _compute_features(Words.of(text_slice)) for text_slice in iter_slices(texts)
    ]
    return np.concatenate([np.empty((0, len(FEATURE_NAMES))), *batches])


def _compute_features(words: Words) -> np.ndarray:
    def count_per_text(word_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], word_mask.cumsum()])[words.bounds])

    n_bytes = np.diff(words.text_starts) - 1
    n_words = np.diff(words.bounds)
    *byte_counts, n_newlines = _byte_class_counts(words)
    repeats_previous = np.zeros(len(words.hashes) + 1, bool)
    repeats_previous[1:-1] = words.hashes[1:] == words.hashes[:-1]
    repeats_previous[words.bounds] = False
    word_counts = [
        count_per_text(words.lengths <= _SHORT_WORD_BYTES),
        count_per_text(words.lengths >= _LONG_WORD_BYTES),
        count_per_text(repeats_previous),
        n_words - np.diff(sort_unique_segments(words.hashes, words.bounds)[1]),
    ]
    columns = [
        np.log1p(n_words),
        np.log((n_bytes + _PRIOR_BYTES) / (n_words + _PRIOR_WORDS)),
        np.log1p(n_words / (n_newlines + 1)),
    ]
    for counts, prior in zip(byte_counts, _BYTE_RATIOS.values()):
        columns.append(
            _log_odds((counts + prior * _PRIOR_BYTES) / (n_bytes + _PRIOR_BYTES))
        )
    for counts, prior in zip(word_counts, _WORD_RATIOS.values()):
        columns.append(
            _log_odds((counts + prior * _PRIOR_WORDS) / (n_words + _PRIOR_WORDS))
        )
    return np.column_stack(columns)


def _byte_class_counts(words: Words) -> list[np.ndarray]:
    classes = np.frombuffer(
        words.data.tobytes().translate(_BYTE_CLASS_LOOKUP), np.uint8
    )
    return [
        np.diff(np.searchsorted(np.flatnonzero(classes == class_id), words.text_starts))
        for class_id in range(1, len(_BYTE_CLASSES) + 1)
    ]


def _log_odds(ratios: np.ndarray) -> np.ndarray:
    return np.log((ratios + _LOG_ODDS_SMOOTHING) / (1 - ratios + _LOG_ODDS_SMOOTHING))
