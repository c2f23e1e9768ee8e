"""Fixed-length numeric features of whole texts, for linear classifiers."""

from __future__ import annotations

import numpy as np

GRAM_BINS = 4096
STYLE_FEATURES = 52

#: ASCII letters in lower case, other letters' bytes as they are, white space as
#: one space; digits and punctuation are dropped.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else 32 if b in b"\t\n\r\x0b\x0c" else b for b in range(256))
_DROP = bytes(b for b in range(33, 127) if not chr(b).isalpha())


def has_letter(text: str | None) -> bool:
    return bool(text) and any(c.isalpha() for c in text)


def byte_grams(text: str) -> np.ndarray:
    """Unit vector of hashed three-byte counts of the letters, damped by square root."""
    data = np.frombuffer(b" " + text.encode("utf-8", "replace").translate(_FOLD, _DROP) + b" ", np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.zeros(GRAM_BINS, np.float32)
    keys = (data[:-2] * 65536 + data[1:-1] * 256 + data[2:]) * np.uint32(2654435761) >> np.uint32(20)
    counts = np.sqrt(np.bincount(keys, minlength=GRAM_BINS)).astype(np.float32)
    return counts / np.linalg.norm(counts)


def style(text: str | None) -> np.ndarray:
    """How a text is written, whatever it says: shares of characters, words and lines.

    An empty or null text has zeros and a bias of one.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    if not len(data):
        return np.eye(1, STYLE_FEATURES, dtype=np.float32)[0]
    counts = np.bincount(data, minlength=256)
    upper, lower = counts[65:91].sum(), counts[97:123].sum() + counts[128:].sum()
    marks = np.concatenate([counts[32:65], counts[91:97], counts[123:128]])
    words, lines = text.split(), text.split("\n")
    rest = [1, upper / max(upper + lower, 1), lower / len(data), counts[10] / len(data),
            len(set(words)) / max(len(words), 1), len(set(lines)) / len(lines),
            min(len(text) / max(len(words), 1), 50) / 50, np.log1p(len(text)) / 15]
    return np.concatenate([rest, np.sqrt(marks / len(data))]).astype(np.float32)
