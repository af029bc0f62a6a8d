"""Token ids of whole texts through a cache of chunks and one of pieces.

The vocabulary drops white space and never merges across it, so the ids of a
text are the ids of its space-separated chunks in order. Within a chunk it cuts
normalised text into pieces (words, digits, signs) and merges inside them only.
Each Python worker keeps the ids of the chunks and pieces it has met, so a new
chunk of known pieces never reaches the tokenizer. The caches are bounded; what
was not used since they were last full is forgotten first.
"""

from __future__ import annotations

import json
import os
from itertools import chain

import numpy as np

VOCABULARY = "word_bpe_49k.json"
CACHED = 500_000  # entries of each half of a cache
JOINT = "\0"  # put between chunks that are normalised together


def read_vocabulary(tokenizer_dir: str | None = None) -> str:
    """The tokenizer file's content, sent to the executors with the tasks that use it."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


class Halves:
    """A bounded dictionary: when its newer half is full, that becomes the older half and the older one goes."""

    def __init__(self) -> None:
        self.newer: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def missing(self, keys: set[str]) -> list[str]:
        """Make room for ``keys``, keep those known, and list the others."""
        if len(self.newer) + len(keys) > CACHED:
            self.older, self.newer = self.newer, {}
        unknown = []
        for key in keys.difference(self.newer):
            if key in self.older:
                self.newer[key] = self.older[key]
            else:
                unknown.append(key)
        return unknown


class ChunkEncoder:
    """Encodes texts; ids are little-endian unsigned 32-bit integers in one bytes object per text."""

    _made: dict[int, "ChunkEncoder"] = {}

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import regex
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit
        self._tokenizer = Tokenizer.from_str(vocabulary)
        rules = json.loads(vocabulary)
        self._split = regex.compile(rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        # The last token of every piece, and no other, carries the vocabulary's suffix for word ends.
        self._last = np.zeros(self._tokenizer.get_vocab_size(), bool)
        self._last[[i for token, i in rules["model"]["vocab"].items() if token.endswith(rules["model"]["end_of_word_suffix"])]] = True
        # The same merges for pieces that are already normalised and cut.
        self._merger = Tokenizer(self._tokenizer.model)
        self._merger.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        self._chunks, self._pieces = Halves(), Halves()

    @classmethod
    def of(cls, vocabulary: str) -> "ChunkEncoder":
        """The worker's encoder for ``vocabulary``, made once per process."""
        key = hash(vocabulary)
        if key not in cls._made:
            cls._made[key] = cls(vocabulary)
        return cls._made[key]

    def _learn_pieces(self, pieces: list[str]) -> None:
        for start in range(0, len(pieces), 2000):
            part = pieces[start:start + 2000]
            ids = np.array(self._merger.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, "<u4")
            packed, begin = ids.tobytes(), 0
            for piece, end in zip(part, (np.flatnonzero(self._last[ids]) + 1).tolist(), strict=True):
                self._pieces.newer[piece] = packed[4 * begin:4 * end]
                begin = end

    def _learn(self, chunks: list[str]) -> None:
        # Special tokens are found before a text is normalised, so chunks that may hold one go the plain way.
        special = [c for c in chunks if "<|" in c or JOINT in c]
        plain = list(set(chunks).difference(special))
        for chunk in special:
            self._chunks.newer[chunk] = np.array(self._tokenizer.encode(chunk, add_special_tokens=False).ids, "<u4").tobytes()
        if plain:
            cut = list(map(self._split, self._tokenizer.normalizer.normalize_str(JOINT.join(plain)).split(JOINT)))
            self._learn_pieces(self._pieces.missing(set(chain.from_iterable(cut))))
            get = self._pieces.newer.__getitem__
            self._chunks.newer.update((chunk, b"".join(map(get, pieces))) for chunk, pieces in zip(plain, cut, strict=True))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        split = [(text or "").replace("\n", " ").split(" ") for text in texts]
        self._learn(self._chunks.missing(set(chain.from_iterable(split))))
        get = self._chunks.newer.__getitem__
        return [b"".join(map(get, chunks)) for chunks in split]
