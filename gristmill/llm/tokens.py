"""Token ids of whole texts, with the pieces of each word looked up once per worker.

The tokenizer at hand lower-cases a text, cuts it into letter runs, single
digits, punctuation runs and English contractions, and encodes each cut by
itself. The ids of a text are therefore those of its cuts in order. Texts in
Latin letters are cut here over whole arrays, and only cuts that a worker has
not met yet go through the tokenizer. All other texts go through it whole.
"""

from __future__ import annotations

import functools
import os
import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
from tokenizers import Tokenizer

_SPACE, _LETTER, _DIGIT, _MARK = range(4)
#: The pattern that this module reproduces; a file with any other pattern is always encoded whole.
CUTS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
CACHED_CUTS = 1_000_000


def _class_table() -> np.ndarray:
    """The class of each Latin-1 character."""
    def kind(c: str) -> int:
        if c in "\t\n\x0b\x0c\r \x85\xa0":
            return _SPACE
        return {"L": _LETTER, "N": _DIGIT}.get(unicodedata.category(c)[0], _MARK)

    return np.array([kind(chr(i)) for i in range(256)], np.uint8)


_CLASS = _class_table()


def cut_latin(text: str) -> list[bytes] | None:
    """The cuts of a text as Latin-1 bytes, or None if it holds other characters or special tokens."""
    try:
        raw = np.frombuffer(text.lower().encode("latin-1"), np.uint8)
    except UnicodeEncodeError:
        return None
    if "<|" in text:
        return None
    kind = _CLASS[raw]
    ends = np.empty(len(raw), bool)
    np.not_equal(kind[:-1], kind[1:], out=ends[:-1])
    ends[-1:] = True
    ends |= kind == _DIGIT
    for i in np.flatnonzero(raw == 39):  # an apostrophe that starts a run of marks may start a contraction
        if i == 0 or kind[i - 1] != _MARK:
            after = raw[i + 1:i + 3].tobytes()
            n = 2 if after in (b"re", b"ve", b"ll") else 1 if after[:1] in (b"s", b"t", b"m", b"d") else 0
            if n:
                ends[i:i + n] = False
                ends[i + n] = True
    space = kind == _SPACE
    raw = np.where(space, np.uint8(32), raw)
    ends[:-1] &= ~(space[:-1] | space[1:])  # cuts next to a space are apart already
    after = np.flatnonzero(ends[:-1]) + 1
    return np.insert(raw, after, 32).tobytes().split()


def _gaps(parts: list[bytes | None]) -> Iterator[int]:
    """The places of None in a list."""
    at = -1
    for _ in range(parts.count(None)):
        at = parts.index(None, at + 1)
        yield at


class TokenEncoder:
    """Encodes texts to arrays of 32-bit ids, equal to the tokenizer's own ids without added special tokens."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        with open(path, encoding="utf-8") as f:
            definition = f.read()
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for t, i in vocabulary.items() if t.endswith("</w>")]] = True
        self.by_cut = CUTS.replace("\\", "\\\\") in definition and '"end_of_word_suffix": "</w>"' in definition \
            or CUTS.replace("\\", "\\\\") in definition and '"end_of_word_suffix":"</w>"' in definition
        self.known: dict[bytes, bytes] = {b"": b""}

    def _learn(self, cuts: set[bytes]) -> None:
        new = [c for c in cuts if c not in self.known]
        if not new:
            return
        if len(self.known) + len(new) > CACHED_CUTS:
            self.known = {b"": b""}
            new = [c for c in cuts if c]
        text = b" ".join(new).decode("latin-1")
        # The fast call leaves out the place of each token in the text, which is not needed here.
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        stops = np.flatnonzero(self.ends[ids]) + 1
        if len(stops) != len(new):
            raise ValueError("the tokenizer does not encode each cut by itself")
        data, start = ids.tobytes(), 0
        for cut, stop in zip(new, (stops * 4).tolist()):
            self.known[cut] = data[start:stop]
            start = stop

    def encode(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """Ids of each text; a null text has none."""
        cuts = [cut_latin(t or "") if self.by_cut else None for t in texts]
        parts = [None if c is None else list(map(self.known.get, c)) for c in cuts]
        gaps = [(i, at) for i, p in enumerate(parts) if p is not None for at in _gaps(p)]
        if gaps:
            self._learn({cuts[i][at] for i, at in gaps})
            for i, at in gaps:
                parts[i][at] = self.known[cuts[i][at]]
        whole = [i for i, c in enumerate(cuts) if c is None]
        rest = dict(zip(whole, self.tokenizer.encode_batch_fast([texts[i] or "" for i in whole],
                                                                add_special_tokens=False) if whole else []))
        return [np.array(rest[i].ids, "<u4") if p is None else np.frombuffer(b"".join(p), "<u4")
                for i, p in enumerate(parts)]


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> TokenEncoder:
    """One encoder per worker and file."""
    return TokenEncoder(path)


def tokenizer_path(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
