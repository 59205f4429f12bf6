"""A lexicon of words and their token ids as a minimal acyclic transducer in one memory-mapped file.

Words share their first letters and, where the rest of their ids agrees, their last letters too.
Each arc carries the ids that are certain once it is taken, so a word's ids are those of its arcs.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

Ids = tuple[int, ...]


class State:
    """A state under construction: arcs by byte, each a pair [target, ids], and the ids left at a word's end."""

    __slots__ = ("arcs", "final")

    def __init__(self):
        self.arcs: dict[int, list] = {}
        self.final: Ids | None = None


def shared_length(a: bytes | Ids, b: bytes | Ids) -> int:
    most = min(len(a), len(b))
    return next((i for i in range(most) if a[i] != b[i]), most)


def compile_lexicon(entries: Iterable[tuple[bytes, Ids]]) -> np.ndarray:
    """The transducer of distinct words and their ids, as one array of 32-bit integers for :class:`Lexicon`."""
    known: dict[tuple, int] = {}  # finished states by what they accept
    states: list[tuple] = []

    def finish(state: State) -> int:
        content = (state.final, tuple((byte, *arc) for byte, arc in sorted(state.arcs.items())))
        if content not in known:
            known[content] = len(states)
            states.append(content)
        return known[content]

    path, last = [State()], b""
    for word, ids in sorted(entries):
        same = shared_length(word, last)
        while len(path) > same + 1:  # no later word can change these states
            done = path.pop()
            path[-1].arcs[last[len(path) - 1]][0] = finish(done)
        for depth in range(same):  # leave on shared arcs only what all their words begin with
            arc, below = path[depth].arcs[word[depth]], path[depth + 1]
            agreed = shared_length(arc[1], ids)
            late = arc[1][agreed:]
            arc[1], ids = arc[1][:agreed], ids[agreed:]
            if late:
                for other in below.arcs.values():
                    other[1] = late + other[1]
                if below.final is not None:
                    below.final = late + below.final
        for byte in word[same:]:
            path[-1].arcs[byte] = [None, ids]
            ids = ()
            path.append(State())
        path[-1].final = ids
        last = word
    while len(path) > 1:
        done = path.pop()
        path[-1].arcs[last[len(path) - 1]][0] = finish(done)
    root = finish(path[0])

    outputs: dict[Ids, int] = {(): 0}
    number = lambda ids: outputs.setdefault(ids, len(outputs))
    finals = [-1 if final is None else number(final) for final, _ in states]
    arcs = [(state << 8 | byte, target, number(ids)) for state, (_, own) in enumerate(states) for byte, target, ids in own]
    ends = np.cumsum([0, *map(len, outputs)])
    parts = [*np.array(arcs, np.int32).reshape(-1, 3).T, finals, ends, [i for ids in outputs for i in ids]]
    return np.concatenate([[root], [len(part) for part in parts], *parts]).astype("<i4")


class Lexicon:
    """Looks many words up at once in a compiled transducer, usually a memory-mapped array."""

    def __init__(self, flat: np.ndarray):
        self.root, sizes = int(flat[0]), flat[1:7]
        self.keys, self.targets, self.outputs, self.finals, ends, ids = np.split(flat[7:], np.cumsum(sizes)[:-1])
        self.ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))

    def look_up(self, words: list[bytes]) -> tuple[np.ndarray, pa.ListArray]:
        """Which words are known, and the ids of each word (none for unknown ones)."""
        letters = np.frombuffer(b"".join(words), np.uint8)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(lengths) - lengths
        known = np.zeros(len(words), bool)
        at, state, taken = np.arange(len(words)), np.full(len(words), self.root), []
        for depth in range(int(lengths.max(initial=0)) + 1):
            ended = lengths[at] == depth
            final = self.finals[state[ended]]
            known[at[ended][final >= 0]] = True
            taken.append((at[ended][final > 0], final[final > 0]))
            at, state = at[~ended], state[~ended]
            if not len(at) or not len(self.keys):
                break
            key = state.astype(np.int64) << 8 | letters[starts[at] + depth]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found = self.keys[arc] == key
            at, arc = at[found], arc[found]
            state, output = self.targets[arc], self.outputs[arc]
            taken.append((at[output > 0], output[output > 0]))
        word, output = (np.concatenate(x) for x in zip(*taken, strict=True))
        kept = known[word]
        word, output = word[kept], output[kept]
        order = np.argsort(word, kind="stable")  # a word's arcs stay in the order taken
        pieces = self.ids.take(pa.array(output[order]))
        return known, regrouped(pieces, np.bincount(word, minlength=len(words)))


def regrouped(lists: pa.ListArray, counts: np.ndarray) -> pa.ListArray:
    """Join consecutive lists: the first ``counts[0]`` of them, then the next ``counts[1]``, and so on."""
    ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
    return pa.ListArray.from_arrays(lists.offsets.take(pa.array(ends)).cast(pa.int32()), lists.values)
