r"""Byte-level pre-tokenization: split texts into words with vectorized operations on their bytes.

The splits match the standard pattern, which a regex engine would apply one match at a time:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

# One sample per character class in the pattern: letter, number, other (such as punctuation) and whitespace.
_CHAR_CLASS_SAMPLES = "a1.\n"
_WHITE = _CHAR_CLASS_SAMPLES.index("\n")
_UNKNOWN = len(_CHAR_CLASS_SAMPLES)


class PreTokenizer:
    """Finds word boundaries in UTF-8 text.

    Character classes vary between Unicode versions, so each new character is classified by the
    ``tokenizers`` library and cached. This keeps the token ids consistent with that library.
    """

    def __init__(self) -> None:
        self._kinds = np.full(0x110000, _UNKNOWN, np.uint8)

    def _learn(self, code_points: np.ndarray) -> None:
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in code_points.tolist():
            self._kinds[code_point] = next(
                i
                for i, sample in enumerate(_CHAR_CLASS_SAMPLES)
                if len(pre_tokenize(sample + chr(code_point))) == 1
            )

    def word_starts(self, data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        """Return a mask of word starts, with one entry per byte of UTF-8 ``data`` plus one for its end.

        ``boundaries`` holds the byte offsets between texts, including both ends of ``data``.
        """
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
        char_classes = self._kinds[code_points]
        if (unclassified := code_points[char_classes == _UNKNOWN]).size:
            self._learn(np.unique(unclassified))
            char_classes = self._kinds[code_points]
        is_char_start = np.append(data & 0xC0 != 0x80, True)
        byte_mask = np.zeros(len(data) + 1, bool)
        byte_mask[boundaries] = True
        is_boundary = byte_mask[is_char_start]

        is_word_start = np.zeros(len(code_points) + 1, bool)
        is_word_start[1:-1] = (char_classes[1:] != char_classes[:-1]) & (
            code_points[:-1] != ord(" ")
        )
        is_word_start[:-2] |= (
            (char_classes[:-1] == _WHITE)
            & (char_classes[1:] != _WHITE)
            & ~is_boundary[1:-1]
        )
        is_word_start |= is_boundary
        apostrophes = np.flatnonzero(is_word_start[:-1] & (code_points == ord("'")))
        for contraction in _CONTRACTIONS:
            matches = apostrophes
            for offset in range(1, len(contraction)):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == contraction[offset]]
            is_word_start[matches + 1], is_word_start[matches + len(contraction)] = (
                False,
                True,
            )
        byte_mask[is_char_start] = is_word_start
        return byte_mask
