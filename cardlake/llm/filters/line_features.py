"""Extract language-agnostic numeric features from lines of text."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardlake.llm.support.batches import to_utf8_buffer, split_words

# The fraction of a line's bytes in each class is a feature. Unlisted ASCII characters count as symbols.
_BYTE_CLASSES = {
    "symbol": b"",
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "stop": b".",
    "pause": b",;:'\"()-",
    "exclamation": b"!?",
    "beyond_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS_NAMES = list(_BYTE_CLASSES)
_BYTE_TO_CLASS = np.uint8(
    [
        max(
            i * (byte in _BYTE_CLASSES[name])
            for i, name in enumerate(_BYTE_CLASS_NAMES)
        )
        for byte in range(256)
    ]
)

# Pseudocount that smooths the repetition ratios, since one repeat in a short line is weak evidence.
_PRIOR_WORDS = 8

N_FEATURES = len(_BYTE_CLASS_NAMES) + 8


@dataclass(frozen=True)
class Lines:
    """The lines of a batch of texts. ``features``, ``lengths`` and ``text_of`` cover non-blank lines only."""

    offsets: np.ndarray
    is_blank: np.ndarray
    text_of: np.ndarray
    lengths: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Lines:
        line_lists = pc.split_pattern(texts.fill_null(""), "\n")
        trimmed = pc.ascii_trim_whitespace(line_lists.values)
        is_blank = pc.binary_length(trimmed).to_numpy() == 0
        lines = trimmed.filter(~is_blank)
        text_indices = line_lists.value_parent_indices().to_numpy()[~is_blank]
        return cls(
            line_lists.offsets.to_numpy(),
            is_blank,
            text_indices,
            pc.utf8_length(lines).to_numpy(),
            _extract_features(lines),
        )

    def per_text(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Count the non-blank lines in each text, or sum their ``weights`` if given."""
        return np.bincount(self.text_of, weights, minlength=len(self.offsets) - 1)


def _extract_features(lines: pa.Array) -> np.ndarray:
    data, offsets = to_utf8_buffer(lines)
    n_lines = len(lines)
    n_bytes = np.diff(offsets)
    byte_classes = _BYTE_TO_CLASS.take(data)
    flat_indices = (
        np.repeat(np.arange(n_lines) * len(_BYTE_CLASS_NAMES), n_bytes) + byte_classes
    )
    class_counts = np.bincount(
        flat_indices, minlength=n_lines * len(_BYTE_CLASS_NAMES)
    ).reshape(n_lines, len(_BYTE_CLASS_NAMES))

    words, line_indices = split_words(lines)
    n_words = np.bincount(line_indices, minlength=n_lines)
    line_word_keys = line_indices << 32 | words.indices.to_numpy()
    is_single_byte = (pc.binary_length(words.dictionary).to_numpy() == 1)[
        words.indices.to_numpy()
    ]

    def compute_repetition_ratio(keys: np.ndarray) -> np.ndarray:
        n_repeats = np.bincount(
            line_indices[1:][keys[1:] == keys[:-1]], minlength=n_lines
        )
        return n_repeats / (n_words + _PRIOR_WORDS)

    return np.column_stack(
        [
            class_counts / n_bytes[:, None],
            np.log(n_bytes),
            np.log(n_bytes / n_words),
            1 / n_words,
            compute_repetition_ratio(line_word_keys),
            compute_repetition_ratio(np.sort(line_word_keys)),
            np.bincount(line_indices[is_single_byte], minlength=n_lines) / n_words,
            byte_classes[offsets[:-1]] == _BYTE_CLASS_NAMES.index("lower"),
            byte_classes[offsets[1:] - 1] == _BYTE_CLASS_NAMES.index("stop"),
        ]
    )
