"""Token ids of whole texts by a public tokenizer file.

Tokenizers split a text before they merge characters, and never across the
border between a character and the space or line break after it.  So the ids of a
text are the ids of its units in a row, and each worker encodes a unit once and
remembers its ids as packed bytes.  A line break before a word and the signs after
its last letter are tokens of their own, so a word is encoded once for all signs
that follow it, and once for both cases if the tokenizer ignores case.  The new
words of a text are encoded in one call.
"""

from __future__ import annotations

import array
import itertools
import os
import re
import string

import numpy as np

from eventlens.llm.text_blocks import remembered

REMEMBERED_UNITS = 1_000_000
LONGEST_REMEMBERED = 48
UNITS_AT_ONCE = 10_000

_TWO_SPACES = re.compile(r"\s\s")
_UNIT_BORDER = re.compile(r"(?<=\S) (?=\S)|(?<=\S)(?=[ \n])")
_SIGNS = string.punctuation
_AFTER_LATIN = "\u0250"


class _Units(dict):
    """Packed ids of units met before.

    A unit stands for itself if it starts with white space, and otherwise for itself
    after ``before``.  The table remembers the first ``REMEMBERED_UNITS``, among which
    common ones are, and starts afresh once it has missed as many since.  So both
    tables of an encoder take about 370 MB at most.
    """

    def __init__(self, tokenizer, before: str, signs: _Units | None = None):
        self.tokenizer, self.before, self.signs = tokenizer, before, self if signs is None else signs
        self.missed = 0
        whole = [re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
        self.holds_whole_token = re.compile("|".join(whole) or r"(?!)").search
        self.any_case = self.encoded("ABC'S XYZ") == self.encoded("abc's xyz")
        self.between = before or "\n"
        self.suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        space = tuple(tokenizer.encode(self.between, add_special_tokens=False).tokens[:1])
        vocabulary = tokenizer.get_vocab()
        self.at_border = np.zeros(max(vocabulary.values()) + 1, bool)
        self.at_border[[number for token, number in vocabulary.items() if (
            token.endswith(self.suffix) if self.suffix else token.startswith(space))]] = True
        self.latin = self.for_latin_words()

    def for_latin_words(self):
        """The tokenizer without the steps that leave lower-case Latin words as they are, if it agrees on some."""
        from tokenizers import Tokenizer, pre_tokenizers
        words = Tokenizer(self.tokenizer.model)
        words.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split(self.between, "removed" if self.suffix else "merged_with_next"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        some = self.between + self.between.join(["words", "größe", "déjà", "ŝanĝo", "xqzj"])
        same = words.encode(some).ids == self.tokenizer.encode(some, add_special_tokens=False).ids
        return words if same else self.tokenizer

    def encoded(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return array.array("I", ids).tobytes()

    def __missing__(self, unit: str) -> bytes:
        packed = self.new(unit)
        if len(unit) <= LONGEST_REMEMBERED:
            self.remember({unit: packed})
        return packed

    def remember(self, found: dict[str, bytes]) -> None:
        if len(self) + len(found) > REMEMBERED_UNITS:
            self.missed += len(found)
            if self.missed < REMEMBERED_UNITS or len(found) > REMEMBERED_UNITS:
                return
            self.missed = 0
            self.clear()
        self.update(found)

    def all_of(self, units: list[str]) -> list[bytes]:
        """The ids of each unit."""
        found = [*map(self.get, units)]
        gaps = [i for i, packed in enumerate(found) if packed is None]
        if gaps:
            new = self.words_of({units[i] for i in gaps})
            for i in gaps:
                unit = units[i]
                found[i] = new[unit] if unit in new else self[unit]
        return found

    def words_of(self, units: set[str]) -> dict[str, bytes]:
        """The ids of those new units that are a word, perhaps with signs after it."""
        if self.holds_whole_token(" ".join(units)):
            return {}
        if self.signs is not self:
            self.signs.all_of([unit[1:] for unit in units if unit[:1] == "\n" and unit[1:2].strip()])
        plain = {unit for unit in units if unit.isalpha() and (unit.islower() or not self.any_case)
                 and len(unit) <= LONGEST_REMEMBERED}
        stems = {}
        for unit in units - plain:
            stem = unit.rstrip(_SIGNS)
            if (len(unit) <= LONGEST_REMEMBERED and stem.lower().isalpha()
                    and (len(stem) == len(unit) or stem[-1] < _AFTER_LATIN)):
                stems[unit] = stem.lower() if self.any_case and (stem.isascii() or max(stem) < _AFTER_LATIN) else stem
        new = self.encoded_together([*plain, *(stem for stem in {*stems.values()} - plain if stem not in self)])
        for unit, stem in stems.items():
            packed = new[stem] if stem in new else self[stem]
            new[unit] = packed if len(stem) == len(unit) else packed + self.signs[unit[len(stem):]]
        self.remember(new)
        return new

    def encoded_together(self, words: list[str]) -> dict[str, bytes]:
        """The ids of words by one call, which takes less time than one by one; none if their borders aren't clear."""
        if not words:
            return {}
        text = self.between + self.between.join(words)
        tokenizer = self.latin if max(text) < _AFTER_LATIN else self.tokenizer
        numbers = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        ids, borders = numbers.tobytes(), (4 * np.flatnonzero(self.at_border[numbers])).tolist()
        if len(borders) != len(words):
            return {}
        if self.suffix:
            borders = [0, *(b + 4 for b in borders)]
            return {w: ids[a:b] for w, a, b in zip(words, borders, borders[1:])}
        skipped = 0 if self.before else 4
        return {w: ids[a + skipped:b] for w, a, b in zip(words, borders, [*borders[1:], len(ids)])}

    def new(self, unit: str) -> bytes:
        """The ids of a unit, put together from those of its parts where it has any."""
        before = "" if unit[:1].isspace() else self.before
        if self.holds_whole_token(unit):
            return self.encoded(before + unit)
        if unit[:1] == "\n" and unit[1:2].strip():
            return self.signs["\n"] + self.signs[unit[1:]]
        stem = unit.rstrip(_SIGNS)
        if len(stem) < len(unit) and stem[-1:].isascii() and stem[-1:].isalpha():
            return self[stem] + self.signs[unit[len(stem):]]
        if self.any_case and unit.isascii() and (lower := unit.lower()) != unit:
            return self[lower]
        return self.encoded(before + unit)


class TextEncoder:
    """Encodes whole texts to little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_file(path)
        self.vocabulary_size = tokenizer.get_vocab_size()
        self.first = _Units(tokenizer, "")
        self.later = _Units(tokenizer, " ", self.first)

    def encode(self, text: str) -> bytes:
        units = _UNIT_BORDER.split(text) if _TWO_SPACES.search(text) else text.replace("\n", " \n").split(" ")
        parts = [self.first[units[0]]]
        for start in range(1, len(units), UNITS_AT_ONCE):
            parts += self.later.all_of(units[start:start + UNITS_AT_ONCE])
        return b"".join(parts)


def encoder(path: str) -> TextEncoder:
    """This process's encoder for a tokenizer file, with the words of earlier tasks that encoded with it."""
    return remembered(path, lambda: TextEncoder(path))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
