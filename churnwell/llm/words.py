"""Text normalization and word splitting."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np

# Table for bytes.translate: lowercases ASCII letters and replaces non-alphanumeric ASCII characters with spaces.
NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

_CHUNK_PATTERN = re.compile(rb".{1,1048576}\S*", re.DOTALL)


def split_into_chunks(text: bytes) -> Iterator[bytes]:
    """Split text at whitespace into chunks of about 1 MiB, to avoid holding all words of a long text in memory."""
    return (match[0] for match in _CHUNK_PATTERN.finditer(text))


class WordStream:
    """A buffer of words normalized with ``NORMALIZATION_TABLE``, single-space delimited, with a newline per text.

    Word ``n`` lies between the spaces at ``gaps[n]`` and ``gaps[n + 1]``. Text ``t`` has ``counts[t]`` words, starting
    at word ``firsts[t]`` and followed by the newline.
    """

    def __init__(self, texts: Iterable[bytes]) -> None:
        raw = np.frombuffer(
            b"".join(
                [
                    b" ",
                    *(text.translate(NORMALIZATION_TABLE) + b" \n " for text in texts),
                ]
            ),
            np.uint8,
        )
        is_non_space = raw != ord(" ")
        collapsed = raw[np.concatenate(([True], is_non_space[1:] | is_non_space[:-1]))]
        self.data = collapsed.tobytes()
        self.gaps = np.flatnonzero(collapsed == ord(" "))
        text_ends = self.gaps.searchsorted(np.flatnonzero(collapsed == ord("\n"))) - 1
        self.counts = np.diff(text_ends, prepend=-1) - 1
        self.firsts = text_ends - self.counts
