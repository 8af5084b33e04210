"""Language-agnostic text statistics for distinguishing prose from low-quality content."""

import math
import operator
import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from chartlake.llm.arrays import map_texts

_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,",
    "exclamations": "!?",
    "quotes_and_brackets": "\"'()[]-:;",
    "symbols": "#$%&*+/<=>@\\^_`{}~",
    "bars": "|",
    "line_breaks": "\n",
    "spaces": " \t",
}
_BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in _BYTE_CLASSES.values()],
    float,
)
_WORD_RATIO_SIGNALS = (
    "stutters",
    "repeated_words",
    "repeated_triples",
    "commonest_word",
    "short_words",
)
SIGNALS = (*_BYTE_CLASSES, *_WORD_RATIO_SIGNALS, "log_word_length", "log_words")


def text_signals(text: Column) -> Column:
    """Compute the `SIGNALS` values over the full text. All are 0 for empty or null text."""

    def compute_batch(texts: list[bytes]) -> pa.Array:
        return pa.array(map(_compute_signals, texts), pa.list_(pa.float64()))

    return map_texts(compute_batch, "array<double>", text)


def _compute_signals(text: bytes) -> list[float]:
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.lower().split()
    word_counts = Counter(words)
    total_words = max(len(words), 1)
    lengths = np.fromiter(map(len, words), np.int64)
    signal_counts = (
        sum(map(operator.eq, words, words[1:])),
        len(words) - len(word_counts),
        len(words[2:]) - len(set(zip(words, words[1:], words[2:]))),
        max(word_counts.values(), default=1) - 1,
        np.count_nonzero(lengths <= 3),
    )
    return [
        *(_BYTE_CLASS_MATRIX @ byte_counts / max(len(text), 1)),
        *(count / total_words for count in signal_counts),
        math.log1p(lengths.sum() / total_words),
        math.log1p(len(words)),
    ]
