"""Token ids of whole texts, fast enough for a corpus."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Most words whose ids an encoder remembers, and bytes of text that it works on at once.
REMEMBERED = 500_000
BYTES_AT_ONCE = 1 << 22
#: Marks at the end of a word, which never share a token with a letter or digit before them.
MARKS = ".,;:!?"
#: The letters by which byte-level vocabularies write bytes: printable ones stand for themselves.
PLAIN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
LETTERS = {b: 0x100 + k for k, b in enumerate(sorted({*range(256)} - {*PLAIN}))}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file's path; the folder defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _parted(word: str) -> tuple[str, str]:
    """The word and the marks after it, in a form that more words share and that gives the same ids."""
    core = word.rstrip(MARKS)
    core, marks = (core, word[len(core) :]) if core and core[-1].isalnum() else (word, "")
    return core.lower() if core.isascii() and "|" not in core else core, marks  # special tokens hold a |


class Encoder:
    """Encodes each distinct word once and remembers the ids.

    Only for byte-level tokenizers that ignore case, drop white space and keep letters and marks
    apart, so that no token spans two parts; the ids are then those of the whole text.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.forget()

    def forget(self) -> None:
        self.words: dict[str, int] = {}  # where the word's core and marks are among the parts, in one number
        self.parts = {"": 0}
        self.ids, self.starts, self.sizes = np.empty(0, "<u4"), np.zeros(1, np.int64), np.zeros(1, np.int64)

    def _part_ids(self, part: str) -> list[int]:
        if part.isalpha():  # one run of letters: the model alone gives its ids, in a third of the time
            if part.isascii():
                return [t.id for t in self.tokenizer.model.tokenize(part)]
            if (plain := self.tokenizer.normalizer.normalize_str(part)).isalpha():
                return [t.id for t in self.tokenizer.model.tokenize(plain.encode().decode("latin-1").translate(LETTERS))]
        return self.tokenizer.encode(part, add_special_tokens=False).ids

    def learn(self, words: list[str]) -> None:
        parted = [_parted(w) for w in words]
        parts = list(set(chain.from_iterable(parted)).difference(self.parts))
        found = [self._part_ids(p) for p in parts]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.parts.update(zip(parts, range(len(self.parts), len(self.parts) + len(parts))))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), "<u4", int(sizes.sum()))])
        self.words.update((w, self.parts[core] << 32 | self.parts[marks]) for w, (core, marks) in zip(words, parted))

    def _encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = pc.dictionary_encode(split.flatten())
        words = coded.dictionary.to_pylist()
        if len(self.words) > REMEMBERED:
            self.forget()
        if new := [w for w in words if w not in self.words]:
            self.learn(new)
        both = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))[coded.indices.to_numpy()]
        place = np.stack([both >> 32, both & 0xFFFFFFFF], axis=1).ravel()
        sizes = self.sizes[place]
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.starts[place] - ends + sizes, sizes) + np.arange(ends[-1])]
        bounds = np.concatenate([[0], ends[1::2]])[np.cumsum([0, *pc.list_value_length(split).to_numpy()])]
        for a, b in zip(bounds, bounds[1:]):
            yield ids[a:b]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, in order; a missing text counts as empty."""
        texts = texts.fill_null("")
        step = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64)) // BYTES_AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(step)) + 1), len(texts)]
        for a, b in zip(cuts, cuts[1:]):
            if a < b:
                yield from self._encode(texts[a:b])
