"""Token ids of many texts, encoding each distinct word once.

Byte-level tokenizers never join a character to the white space after it, so a
text can be cut where a space follows a non-space and the parts encoded alone.
"""

from __future__ import annotations

import os
import re

import numpy as np
from tokenizers import Tokenizer

from spendcast.llm.texthash import SLICE, span_hashes, spaces

#: White space beyond ASCII: texts that hold any are encoded in one go.
_OTHER_SPACES = re.compile("[\x1c-\x1f\x85\xa0  -     　]")
#: Distinct parts whose ids are kept.
_KEPT = 2_000_000

_encoders: dict[int, Encoder] = {}


def shared_encoder(model: str) -> Encoder:
    """This process' encoder for a tokenizer; later tasks go on with the parts it has seen."""
    key = hash(model)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(model)
    return _encoders[key]


class Encoder:
    """Encodes texts with one tokenizer, keeping the ids of parts it has seen (a bounded number)."""

    def __init__(self, model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(model)
        added = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values() if token.content]
        #: Texts that hold an added token are encoded in one go, too.
        self.added = re.compile("|".join(added) or "(?!)")
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        #: Bytes of each token: byte-level tokenizers write every byte as one character.
        self.bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self.bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self._clear()

    def _clear(self) -> None:
        """Forgets all parts. Part k has the ids ``pool[ends[k]:ends[k + 1]]``; ``keys`` are sorted hashes of parts."""
        self.keys, self.part = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        self.pool, self.ends = np.zeros(1 << 16, dtype=np.uint32), np.zeros(1 << 14, dtype=np.int64)

    def _encode_parts(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all parts, one after another, and the number of ids of each.

        Parts that start with white space and end without are encoded as one
        text; the tokens' lengths in bytes tell where each part ends.
        """
        lengths = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
        text = b"".join(parts)
        data, after = np.frombuffer(text, dtype=np.uint8), np.cumsum(lengths)
        if spaces(data[after - lengths]).all() and not spaces(data[after - 1]).any():
            ids = np.array(self.tokenizer.encode_batch_fast([text.decode("utf-8", "surrogatepass")], add_special_tokens=False)[0].ids, dtype=np.uint32)
            reached = np.cumsum(self.bytes[ids])
            last = np.searchsorted(reached, after)
            if reached[-1] == len(text) and (reached[last] == after).all():
                return ids, np.diff(last + 1, prepend=0)
        texts = [part.decode("utf-8", "surrogatepass") for part in parts]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], dtype=np.uint32), np.array([len(ids) for ids in found], dtype=np.int64)

    def _learn(self, keys: np.ndarray, parts: list[bytes]) -> None:
        """Adds parts whose sorted ``keys`` are new."""
        ids, sizes = self._encode_parts(parts)
        known = len(self.keys)
        used = self.ends[known]
        while used + len(ids) > len(self.pool):
            self.pool = np.append(self.pool, np.zeros_like(self.pool))
        while known + len(keys) >= len(self.ends):
            self.ends = np.append(self.ends, np.zeros_like(self.ends))
        self.pool[used : used + len(ids)] = ids
        self.ends[known + 1 : known + len(keys) + 1] = used + np.cumsum(sizes)
        at = np.searchsorted(self.keys, keys)
        self.keys, self.part = np.insert(self.keys, at, keys), np.insert(self.part, at, known + np.arange(len(keys)))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text, as unsigned 32-bit numbers; none for a null text."""
        out: list[np.ndarray] = [np.zeros(0, dtype=np.uint32)] * len(texts)
        group: list[tuple[int, bytes]] = []
        held = 0
        for i, text in enumerate(texts):
            if not text:
                continue
            if _OTHER_SPACES.search(text) or self.added.search(text):
                out[i] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
                continue
            raw = text.encode("utf-8", "surrogatepass")
            if group and held + len(raw) > SLICE:
                self._group(group, out)
                group, held = [], 0
            group.append((i, raw))
            held += len(raw)
        if group:
            self._group(group, out)
        return out

    def _group(self, group: list[tuple[int, bytes]], out: list[np.ndarray]) -> None:
        if len(self.keys) > _KEPT:
            self._clear()
        raw = b"".join(r for _, r in group)
        data = np.frombuffer(raw, dtype=np.uint8)
        begins = np.concatenate(([0], np.cumsum([len(r) for _, r in group])))
        space = spaces(data)
        cut = np.append(space & ~np.concatenate(([True], space[:-1])), True)
        cut[begins] = True
        starts = np.flatnonzero(cut)
        keys, first, inverse = np.unique(
            span_hashes(data, starts[:-1], starts[1:]), return_index=True, return_inverse=True
        )
        at = np.searchsorted(self.keys, keys)
        new = np.flatnonzero(np.append(self.keys, np.uint64(0))[at] != keys) if len(self.keys) else np.arange(len(keys))
        new = np.union1d(new, np.flatnonzero(at == len(self.keys)))
        bare = ~space[starts[first[new]]] | space[starts[first[new] + 1] - 1]
        for some in (new[bare], new[~bare]):  # texts' first words and trailing spaces apart
            if len(some):
                spans = zip(starts[first[some]].tolist(), starts[first[some] + 1].tolist())
                self._learn(keys[some], [raw[a:b] for a, b in spans])
        known = self.part[np.searchsorted(self.keys, keys)][inverse]
        begin = self.ends[known]
        size = self.ends[known + 1] - begin
        ends = np.cumsum(size)
        ids = self.pool[np.repeat(begin - (ends - size), size) + np.arange(ends[-1])]
        bounds = np.append(0, ends)[np.searchsorted(starts, begins)]
        for (i, _), a, b in zip(group, bounds, bounds[1:]):
            out[i] = ids[a:b]
