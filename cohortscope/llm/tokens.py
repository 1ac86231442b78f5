"""Token ids of whole texts from a tokenizer file, with the work for a repeated word done once per process."""

from __future__ import annotations

import json
import os
import re
import struct
from functools import reduce
from itertools import pairwise
from operator import add

import numpy as np

SPACE_RUN = re.compile(r" (?:\s|\Z)")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def spaced_words(text: str) -> list[str]:
    """Cut a text at each space that visible text follows; the space belongs to the later part.

    Pre-tokenizers that keep a space with the word after it, or drop spaces, never form a token
    across such a cut, so parts can be encoded one by one. Runs of white space stay in one part.
    """
    parts = text.split(" ")
    if not SPACE_RUN.search(text):
        return parts
    out = [parts[0]]
    for part in parts[1:]:
        if not part or part[0].isspace():
            out[-1] += " " + part
        else:
            out.append(part)
    return out


LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
LETTERS = re.compile(f" ?[{LATIN}]+")
#: Cuts a word where every pre-tokenizer does: between Latin letters, marks and a single line break.
PIECES = re.compile(f" ?[{LATIN}]+| ?[.,;:!?]+|\n(?!\n)")


def _turned(word: str) -> str:
    """A word's key in the memory from its text, or the reverse: nearly all words follow a space, so that one is left out."""
    return word[1:] if word[:1] == " " else " " + word


class WordMemo:
    """Looks values of words up, computing those of new ones in batches; a word's value is the sum over its pieces.

    Words are held in two generations of about ``room`` bytes each. When the recent one is full, words
    that did not come up in it are forgotten, so frequent words stay and long ones cannot pile up.
    """

    #: Bytes that an entry takes besides its characters.
    ENTRY = 200

    def __init__(self, compute, room: int = 200_000_000):
        self.compute, self.room, self.held = compute, room, 0
        self.recent, self.earlier = {}, {}

    def values(self, text: str) -> list:
        """The value of each part of :func:`spaced_words`."""
        words = spaced_words(text)
        words[0] = " " + words[0]
        found = list(map(self.recent.get, words))
        if None in found:
            self._learn({w for w, v in zip(words, found, strict=True) if v is None})
            found = [self.recent[w] if v is None else v for w, v in zip(words, found, strict=True)]
        if self.held > self.room:
            self.recent, self.earlier, self.held = {}, self.recent, 0
        return found

    def _learn(self, missing: set[str]) -> None:
        cut, new, before = {}, {}, len(self.recent)
        for word in missing:
            if word in self.earlier:
                self.recent[word] = self.earlier[word]
                continue
            text = _turned(word)
            pieces = [] if word.isalpha() else PIECES.findall(text)
            if len(pieces) > 1 and sum(map(len, pieces)) == len(text):
                cut[word] = pieces = list(map(_turned, pieces))
                new.update((p, None) for p in pieces if p not in self.recent)
            else:
                new[word] = None
        self.recent.update(zip(new, self.compute(list(map(_turned, new))), strict=True))
        for word, pieces in cut.items():
            self.recent[word] = reduce(add, map(self.recent.__getitem__, pieces))
        self.held += self.ENTRY * (len(self.recent) - before) + 8 * sum(map(len, missing))


class WordEncoder:
    """Ids of words as little-endian unsigned 32-bit integers.

    Runs of plain Latin letters are always a pre-token of their own, so they skip the tokenizer's
    normalizer and pattern search, which take much of its time. Those after a space are encoded many at
    a time, as one text, and told apart by the tokens that only begin or only end a word. Everything
    else goes through all of the tokenizer.
    """

    #: Words encoded as one text.
    TOGETHER = 200

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.whole = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            rules = json.load(f) | {"normalizer": None, "post_processor": None, "decoder": None, "added_tokens": []}
        bare = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = Tokenizer.from_str(json.dumps(rules))
        self.letters.pre_tokenizer = bare
        self.lower = self.whole.normalizer is not None and self.whole.normalizer.normalize_str("A") == "a"
        self.spaced = self.whole.pre_tokenizer.pre_tokenize_str(" a")[0][0] != "a"

        space, suffix = bare.pre_tokenize_str(" ")[0][0], rules["model"].get("end_of_word_suffix")
        vocabulary = self.letters.get_vocab()
        self.edge = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.edge[[i for t, i in vocabulary.items() if (t.startswith(space) if self.spaced else suffix and t.endswith(suffix))]] = True
        letters = {c for code in range(256) if re.match(f"[{LATIN}]", chr(code)) for c in bare.pre_tokenize_str(chr(code))[0][0]}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in rules["model"]["merges"])
        # words need no cut between them if no pair is merged across the space after a letter
        apart = self.spaced and not suffix and not any(b[0] == space and a[-1] != space and letters.issuperset(a.lstrip(space)) for a, b in pairs)
        cut = pre_tokenizers.Split(" ", "merged_with_next" if self.spaced else "removed")
        self.joined = Tokenizer.from_str(json.dumps(rules))
        self.joined.pre_tokenizer = bare if apart else pre_tokenizers.Sequence([cut, bare])

    def __call__(self, words: list[str]) -> list[bytes]:
        plain = [w for w in words if LETTERS.fullmatch(w)]
        texts = [w.lower() for w in plain] if self.lower else plain
        ids = dict(zip(plain, self._plain(texts if self.spaced else [t.lstrip(" ") for t in texts]), strict=True))
        others = [w for w in words if w not in ids]
        ids.update(zip(others, self._ids(self.whole, others), strict=True))
        return [ids[w] for w in words]

    def _plain(self, texts: list[str]) -> list[bytes]:
        """Ids of runs of letters, each with a space before it or not if the tokenizer keeps spaces."""
        if self.spaced and not all(t[0] == " " for t in texts):
            after = [t for t in texts if t[0] == " "]
            first = [t for t in texts if t[0] != " "]
            found = dict(zip(after, self._plain(after), strict=True)) | dict(zip(first, self._ids(self.letters, first), strict=True))
            return [found[t] for t in texts]
        between = "" if self.spaced else " "
        lines = [between.join(texts[at : at + self.TOGETHER]) for at in range(0, len(texts), self.TOGETHER)]
        ids = np.array([i for e in self.joined.encode_batch_fast(lines, add_special_tokens=False) for i in e.ids], dtype="<u4")
        edges = np.flatnonzero(self.edge[ids]).tolist()
        if len(edges) != len(texts):  # the vocabulary lacks some letters or does not mark where words meet
            return self._ids(self.letters, texts)
        cuts = [*edges, len(ids)] if self.spaced else [0, *(e + 1 for e in edges)]
        packed = ids.tobytes()
        return [packed[4 * a : 4 * b] for a, b in pairwise(cuts)]

    @staticmethod
    def _ids(tokenizer, words: list[str]) -> list[bytes]:
        found = (e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False))
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in found]


#: Bytes of encoded words that a process keeps in each of two generations.
ROOM = 200_000_000
_ENCODERS: dict[tuple[str, int], WordMemo] = {}


def encoder(path: str, room: int = ROOM) -> WordMemo:
    """This process's encoder for a tokenizer file."""
    if (path, room) not in _ENCODERS:
        _ENCODERS[path, room] = WordMemo(WordEncoder(path), room)
    return _ENCODERS[path, room]


def highest_id(path: str) -> int:
    """The largest id that a tokenizer file gives."""
    from tokenizers import Tokenizer

    return max(Tokenizer.from_file(path).get_vocab(with_added_tokens=True).values())


def encode(path: str, text: str | None, room: int = ROOM) -> bytes:
    """Ids of a whole text (null counts as empty), without added special tokens, as packed 32-bit integers."""
    return b"".join(encoder(path, room).values(text)) if text else b""
