"""Fast token ids for vocabularies that cut text into words before they merge letters.

Most of a corpus repeats words, so a word is given to the tokenizer once and its ids are
looked up afterwards. Text is cut only where such a tokenizer cuts it whatever stands
around: at ASCII white space, and between an ASCII letter or digit and an ASCII sign. All
other neighbours stay together and are left to the tokenizer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from feedpulse.llm.words import text_bytes

SPACE, LETTER, DIGIT, SIGN, QUOTE, OTHER = range(6)
#: Known words take about 200 bytes each; beyond this number they are forgotten and met again.
MOST_WORDS = 500_000


def byte_kinds(kept_whole: str) -> np.ndarray:
    """The kind of every byte; signs in ``kept_whole`` count as ``OTHER``, which is never cut off."""
    kinds = np.full(256, OTHER, np.uint8)
    for byte in range(0x21, 0x7F):
        letter = chr(byte)
        kinds[byte] = LETTER if letter.isalpha() else DIGIT if letter.isdigit() else OTHER if letter in kept_whole else SIGN
    kinds[ord("'")] = QUOTE
    kinds[[0x20, *range(0x09, 0x0E)]] = SPACE
    return kinds


def _borders() -> np.ndarray:
    """Whether text is cut between two kinds of bytes. A quote stays with letters behind it, as in 's."""
    cut = np.zeros((6, 6), bool)
    cut[SPACE, 1:] = cut[1:, SPACE] = True
    cut[LETTER, [DIGIT, SIGN, QUOTE]] = True
    cut[DIGIT, [LETTER, DIGIT, SIGN, QUOTE]] = True
    cut[SIGN, [LETTER, DIGIT]] = True
    cut[QUOTE, DIGIT] = True
    return cut.ravel()


BORDERS = _borders()


class WordTokenizer:
    """Encodes texts with a tokenizer file's content and remembers the ids of their words."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        added = (token.content for token in self.tokenizer.get_added_tokens_decoder().values())
        self.kinds = byte_kinds("".join(added))
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        tokens = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(tokens.values()) + 1, bool)
        self.closes[[i for token, i in tokens.items() if suffix and token.endswith(suffix)]] = True
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.empty(0, np.int32)
        self.ends = np.zeros(1, np.int64)

    def learn(self, words: list[str]) -> None:
        """Encode new words together and remember each one's ids."""
        if not words:
            return
        found = self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0]
        ids = np.array(found.ids, np.int32)
        ends = np.flatnonzero(self.closes[ids]) + 1
        if len(ends) != len(words):
            # Some word is more than one to the tokenizer; it then has to tell which token is whose.
            found = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(found.ids, np.int32)
            ends = np.cumsum(np.bincount(np.array(found.word_ids, np.int64), minlength=len(words)))
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.ends = np.append(self.ends, self.ends[-1] + ends)
        self.ids = np.append(self.ids, ids)

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """The words' places among the known ones; new words are encoded first."""
        if len(self.known) > MOST_WORDS:
            self.forget()
        found = np.array([self.known.get(w, -1) for w in words], np.int64)
        new = words[found < 0].tolist()
        # A run of letters is always one word.
        self.learn([w for w in new if w.isalpha()])
        self.learn([w for w in new if not w.isalpha()])
        found[found < 0] = [self.known[w] for w in new]
        return found

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in one array, each text closed by ``end_id``, and their offsets; nulls are empty."""
        data, offsets = text_bytes(texts)
        data, offsets = data[offsets[0]:offsets[-1]], offsets - offsets[0]
        kinds = self.kinds[data]
        cut = np.ones(len(data) + 1, bool)
        cut[1:-1] = BORDERS[6 * kinds[:-1] + kinds[1:]]
        cut[offsets] = True
        # White space has no tokens: it goes, once it has cut the text.
        full = kinds != SPACE
        cut[:-1] &= full
        offsets = np.append(0, np.cumsum(full))[offsets]
        data, borders = data[full], np.flatnonzero(np.append(cut[:-1][full], True))
        words = pa.LargeStringArray.from_buffers(len(borders) - 1, pa.py_buffer(borders), pa.py_buffer(data)).dictionary_encode()
        numbers = self.numbers(words.dictionary.to_numpy(zero_copy_only=False))[words.indices.to_numpy()]
        sizes = self.ends[numbers + 1] - self.ends[numbers]
        # Every text's end follows its last word.
        before = np.append(0, np.cumsum(sizes))
        ends = before[np.searchsorted(borders, offsets)] + np.arange(len(offsets))
        at = np.repeat(self.ends[numbers] - before[:-1], sizes) + np.arange(before[-1])
        ids = np.full(ends[-1], end_id, np.int32)
        inside = np.ones(len(ids), bool)
        inside[ends[1:] - 1] = False
        ids[inside] = self.ids[at]
        return ids, ends
