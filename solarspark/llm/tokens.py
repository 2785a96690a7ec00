"""Token ids of whole texts by a public tokenizer file, each distinct word encoded once per worker."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from solarspark.llm.text import buffer_of, give_back, ranges, slices

#: Words that a worker remembers at most, which bounds its memory: those it met first, as common words
#: turn up early.
REMEMBERED = 600_000
#: Bytes of text that are encoded together; a longer text stands alone.
SLICE = 1 << 22
#: White space other than one space or line break between two words.
UNEVEN = r"^[ \n]|[ \n]$|[ \n][ \n]|[\t\v\f\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
#: Marks that may follow a word. Tokenizers cut a word of letters alone before them and nowhere else.
MARKS = "!#$%&*,.:;?"
#: How byte-level vocabularies write each byte: as itself if that can be seen, else as a character from 256 on.
_SEEN = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTES = dict(zip([b for b in range(256) if b not in _SEEN], range(256, 512)))
#: The same by byte, as code points.
WRITTEN = np.array([BYTES.get(b, b) for b in range(256)], "<u4")
#: Words that go to the model in one call.
TOGETHER = 20
#: Fewer words than this are encoded sooner one by one.
FEW = 200
#: Words that must come out alike either way before an encoder takes the short one.
SAMPLES = ["a", "The", "tokenizers", "word.", "\u00dcber,", "\u0441\u043b\u043e\u0432\u043e?!", "\u8a9e$$", "\u0130d"]


def _binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A column of the pieces of ``data`` between byte offsets."""
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))])


class Encoder:
    """Encodes texts as little-endian unsigned 32-bit ids, equal to those of the tokenizer itself.

    ``space_leads`` says that a space belongs to the word after it, as in byte-level vocabularies;
    else white space separates words and gives no ids. No token spans the gap between two words,
    so the ids of a text are those of its words in a row.
    """

    def __init__(self, path: str, space_leads: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one worker per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.space_leads = space_leads
        self.words, self.ids = pa.array([""], pa.large_string()), pa.array([b""], pa.large_binary())
        self.model, self.marks = self.tokenizer.model, {"": b""}
        samples = SAMPLES + [" " + w for w in SAMPLES if space_leads]
        self.short = not (space_leads and self.tokenizer.normalizer)
        self.short = self.short and self._word_ids(samples) == self._ids(samples)
        self.leads = self._leading() if self.short and space_leads else None

    def _leading(self) -> np.ndarray | None:
        """Which ids begin with a space; None if a token could span two words of letters."""
        space, byte = chr(BYTES[32]), {chr(c): b for b, c in enumerate(WRITTEN.tolist())}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        for token in vocabulary:
            if space in token[1:]:
                try:
                    if bytes(byte[c] for c in token if c != space).decode().isalpha():
                        return None
                except (KeyError, UnicodeDecodeError):
                    return None
        leads = np.zeros(max(vocabulary.values()) + 1, bool)
        leads[[i for token, i in vocabulary.items() if token[0] == space]] = True
        return leads

    def _letters(self, word: str) -> tuple[str, str] | None:
        """A word of letters alone, with the space before it, and its marks; None for other words."""
        letters = word.rstrip(MARKS)
        return (letters, word[len(letters):]) if letters.removeprefix(" ").isalpha() else None

    def _mark_ids(self, marks: str) -> bytes:
        if marks not in self.marks:
            self.marks[marks] = self._ids([marks])[0]
        return self.marks[marks]

    def _letter_ids(self, letters: str) -> bytes:
        written = letters.replace(" ", chr(BYTES[32])) if letters.isascii() else letters.encode().decode("latin-1").translate(BYTES)
        ids = [t.id for t in self.model.tokenize(written)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """What ``_ids`` gives for single words; those of letters go to the model without the steps before it."""
        normal = words
        if self.tokenizer.normalizer:
            normal = self.tokenizer.normalizer.normalize_str(" ".join(words)).split(" ")
        if not self.short or len(normal) != len(words):
            return self._ids(words)
        parts = [self._letters(w) for w in normal]
        others = iter(self._ids([w for w, p in zip(words, parts) if p is None]))
        letters = {p[0] for p in parts if p}  # many words differ in their marks alone
        known = dict(zip(letters, map(self._letter_ids, letters)))
        return [known[p[0]] + self._mark_ids(p[1]) if p else next(others) for p in parts]

    def _joined_ids(self, letters: pa.Array) -> pa.Array:
        """Ids of words of letters alone, each after a space. Tokens that begin with a space show where words begin."""
        data, at = buffer_of(pc.binary_join_element_wise(pa.scalar(" ", letters.type), letters, pa.scalar("", letters.type)))
        at, ids = at[::TOGETHER].tolist() + [len(data)], []
        text, tokenize = WRITTEN[data].tobytes().decode("utf-32-le"), self.model.tokenize
        for a, b in zip(at, at[1:]):
            if a < b:
                ids += [t.id for t in tokenize(text[a:b])]
        ids = np.array(ids, "<u4")
        return _binary(ids, 4 * np.append(np.flatnonzero(self.leads[ids]), len(ids)))

    def _new_ids(self, keys: pa.Array) -> pa.Array:
        """Ids of the words that ``keys`` stand for."""
        if self.leads is None or len(keys) < FEW:
            return pa.array(self._word_ids([self._source(k) for k in keys.to_pylist()]), pa.large_binary())
        letters = pc.utf8_rtrim(keys, characters=MARKS)
        plain = pc.utf8_is_alpha(letters)
        coded = letters.filter(plain).dictionary_encode()
        if len(coded) and not str(buffer_of(coded.dictionary)[0], "utf-8").isalpha():  # the two may know different letters
            plain = pa.array([w.isalpha() for w in letters.to_pylist()])
            coded = letters.filter(plain).dictionary_encode()
        data, at = buffer_of(keys.filter(plain))
        size = np.diff(at) - pc.binary_length(letters.filter(plain)).to_numpy()
        marks = _binary(data[ranges(at[1:] - size, size)], np.append(0, np.cumsum(size))).dictionary_encode()
        mark_ids = pa.array([self._mark_ids(m.decode()) for m in marks.dictionary.to_pylist()], pa.large_binary())
        words = pc.binary_join_element_wise(self._joined_ids(coded.dictionary).take(coded.indices), mark_ids.take(marks.indices), pa.scalar(b"", pa.large_binary()))
        others = pa.array(self._word_ids([self._source(k) for k in keys.filter(pc.invert(plain)).to_pylist()]), pa.large_binary())
        known = plain.to_numpy(zero_copy_only=False)
        return pa.concat_arrays([words, others]).take(pa.array(np.where(known, np.cumsum(known) - 1, len(words) + np.cumsum(~known) - 1)))

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _source(self, key: str) -> str:
        """The text that a key stands for: words but the first, which a tab marks, take the space before them."""
        return key if not self.space_leads or key[:1] == "\n" else key[1:] if key[:1] == "\t" else " " + key

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Ids of distinct words, encoding those that the worker doesn't remember."""
        at = pc.index_in(words, self.words)
        missing = at.is_null()
        new = words.filter(missing)
        parts = [new[a : a + 20_000] for a in range(0, len(new), 20_000)]  # Python strings take much more room than the column
        found = pa.concat_arrays([self.ids[:0], *map(self._new_ids, parts)])
        place = at.fill_null(0).to_numpy().astype(np.int64)
        place[missing.to_numpy(zero_copy_only=False)] = len(self.words) + np.arange(len(new))
        result = pa.concat_arrays([self.ids, found]).take(pa.array(place))
        if room := max(0, REMEMBERED - len(self.words)):
            self.words, self.ids = pa.concat_arrays([self.words, new[:room]]), pa.concat_arrays([self.ids, found[:room]])
        return result

    def _joined(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of texts whose words stand apart, each distinct word looked up once."""
        if self.space_leads:
            texts = pc.binary_join_element_wise(pa.scalar("\t", texts.type), pc.replace_substring(texts, "\n", " \n"), pa.scalar("", texts.type))
        else:
            texts = pc.replace_substring(texts, "\n", " ")
        words = pc.split_pattern(texts, " ")
        coded = words.flatten().dictionary_encode()
        ids = self._ids_of(coded.dictionary).take(coded.indices)
        _, offsets, data = ids.buffers()
        ends = np.frombuffer(offsets, np.int64)[words.offsets.to_numpy()].tolist()
        data = memoryview(data or b"")
        return (bytes(data[a:b]) for a, b in zip(ends, ends[1:]))

    def encode(self, texts: list[str]) -> list[bytes]:
        return list(self.encode_column(pa.array(texts, pa.string())))

    def encode_column(self, texts: pa.Array, most: int | None = None) -> Iterator[bytes]:
        """The ids of each text in turn, up to ``most`` bytes of text at once; a null text is an empty one."""
        column = pc.fill_null(texts, "").cast(pa.large_string())
        for a, b in slices(np.concatenate([[0], np.cumsum(pc.binary_length(column))]), most or SLICE):
            part = column[a:b]
            # Runs of white space and rarer kinds of it are tokens of their own, which depend on what follows.
            whole = pc.match_substring_regex(part, UNEVEN) if self.space_leads else pa.array(np.zeros(b - a, bool))
            others = iter(self._ids(part.filter(whole).to_pylist()))
            joined = self._joined(part.filter(pc.invert(whole)))
            for w in whole.to_pylist():
                yield next(others) if w else next(joined)
            del joined, others, part
            give_back()


@lru_cache(maxsize=2)
def encoder(path: str, space_leads: bool) -> Encoder:
    """The worker's own encoder, kept from task to task."""
    return Encoder(path, space_leads)


def release() -> None:
    """Free the worker's encoders: with their words they take over 100 MB, which later work may need."""
    encoder.cache_clear()
    give_back()
