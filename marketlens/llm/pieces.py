"""SentencePiece encoding and decoding with a unigram model.

A text is cut into the pieces of a vocabulary whose log scores sum highest (Viterbi). Candidates at
every position come from a double-array trie over the pieces' bytes. A character that no piece
covers becomes its UTF-8 bytes. Blanks are part of the pieces: a vocabulary writes them as ``▁``,
and every text gets one in front, which decoding removes again. Decoding an encoded text gives the
text back, to the byte.

Pieces never span the end of a word, so equal words are cut alike everywhere: each Python worker
solves the words it has not seen, all of a batch at once, and keeps a bounded table of results.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MARK = "▁"
CHUNK = 1 << 18  # characters that are split into words at once
KNOWN_WORDS = 150_000  # a worker forgets its table of words beyond this


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their trie. ``base``, ``check``: the double array; ``found``: the piece that ends at a node, or -1."""

    name: str
    texts: list[bytes]
    scores: np.ndarray
    base: np.ndarray
    check: np.ndarray
    found: np.ndarray
    byte_ids: np.ndarray | None
    unknown: int
    by_word: bool


def double_array(keys: Sequence[tuple[bytes, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``base``, ``check`` and ``found`` of a trie: the child of node s for byte c is t = base[s] + c if check[t] = s."""
    tree: dict = {}
    for key, value in keys:
        node = tree
        for byte in key:
            node = node.setdefault(byte, {})
        node[-1] = value
    size = 1 << 12
    base, check, found = [0] * size, [-1] * size, [-1] * size
    check[0] = 0
    free, wide, todo = 256, 256, [(0, tree)]  # where single children, and where several, are tried first
    while todo:
        at, node = todo.pop()
        found[at] = node.pop(-1, -1)
        if not node:
            continue
        children = sorted(node)
        while free < len(check) and check[free] >= 0:
            free += 1
        start = first = (free if len(children) == 1 else max(free, wide)) - children[0]
        while True:
            if start + 256 >= len(check):
                base += [0] * len(base)
                found += [-1] * len(found)
                check += [-1] * len(check)
            if all(check[start + c] < 0 for c in children):
                break
            start += 1
        if start - first > 64:
            wide = start + children[0]
        base[at] = start
        for c in children:
            check[start + c] = at
            todo.append((start + c, node[c]))
    return np.array(base, np.int32), np.array(check, np.int32), np.array(found, np.int32)


def vocabulary(pieces: Sequence[tuple[str, float]], unknown: int = 0, control: Sequence[int] = (), name: str = "") -> Vocabulary:
    """A vocabulary from (piece, log score) in order of id; ``<0xNN>`` pieces stand for single bytes."""
    silent = {unknown, *control}
    texts, keys, single = [], [], {}
    for i, (piece, _) in enumerate(pieces):
        byte = re.fullmatch(r"<0x([0-9A-F]{2})>", piece)
        texts.append(b"" if i in silent else bytes([int(byte[1], 16)]) if byte else piece.replace(MARK, " ").encode())
        if byte:
            single[int(byte[1], 16)] = i
        elif i not in silent and piece:
            keys.append((texts[-1], i))
    by_word = not any(re.search(rb"[^ ] |.\n|\n.", k, re.S) for k, _ in keys)
    byte_ids = np.array([single[b] for b in range(256)], np.int32) if len(single) == 256 else None
    return Vocabulary(name or str(hash(tuple(pieces))), texts, np.array([s for _, s in pieces], np.float64), *double_array(keys), byte_ids, unknown, by_word)


def load_vocabulary(path: str) -> Vocabulary:
    """The pieces of a SentencePiece ``.model`` file, read where the job starts.

    A unigram model's log scores are used as they are. Other models only rank their pieces; their
    log scores follow from the ranks by Zipf's law.
    """
    from sentencepiece import sentencepiece_model_pb2 as pb

    with open(path, "rb") as f:
        model = pb.ModelProto.FromString(f.read())
    plain = [p.type in (p.NORMAL, p.USER_DEFINED) for p in model.pieces]
    scores = [p.score for p in model.pieces]
    if model.trainer_spec.model_type != model.trainer_spec.UNIGRAM:
        rank = np.cumsum(plain)
        scores = (-np.log(np.maximum(rank, 1)) - np.log((1 / np.arange(1, sum(plain) + 1)).sum())).tolist()
    unknown = next(i for i, p in enumerate(model.pieces) if p.type == p.UNKNOWN)
    control = [i for i, p in enumerate(model.pieces) if p.type in (p.CONTROL, p.UNUSED)]
    return vocabulary([(p.piece, s) for p, s in zip(model.pieces, scores)], unknown, control, path)


def best_pieces(words: list[bytes], v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The best cut of every word: all ids in one array, and the number of each word's. Ties go to the longer last piece."""
    data = np.frombuffer(b"\0".join([*words, b""]) + b"\0", np.uint8)
    sizes = np.array([len(w) for w in words])
    firsts = np.cumsum(sizes + 1) - sizes - 1
    inside = np.ones(len(data), bool)
    inside[firsts + sizes] = inside[-1] = False
    heads = np.flatnonzero(inside & (data & 0xC0 != 0x80))
    word_of = np.repeat(np.arange(len(words)), sizes + 1)
    nexts = np.append(heads[1:], 0)  # where the next character starts
    nexts = np.minimum(np.where(nexts, nexts, len(data)), (firsts + sizes)[word_of[heads]])

    lowest = v.scores.min() - 10
    begin, end, piece = [], [], []
    at, node, depth = heads, np.zeros(len(heads), np.int64), 0
    while len(at):  # all positions walk the trie in step
        to = v.base[node] + data[at + depth]
        on = (v.check[to] == node) & (data[at + depth] > 0)
        at, node, depth = at[on], to[on].astype(np.int64), depth + 1
        hit = v.found[node] >= 0
        begin.append(at[hit])
        end.append(at[hit] + depth)
        piece.append(v.found[node[hit]])
    begin, end, piece = map(np.concatenate, (begin, end, piece)) if begin else (heads, heads, heads)
    alone = np.zeros(len(data) + 1, bool)
    width = np.zeros(len(data) + 1, np.int64)
    width[heads] = nexts - heads
    alone[begin[end - begin == width[begin]]] = True
    lost = ~alone[heads]  # no piece is just this character
    begin, end = np.concatenate([begin, heads[lost]]), np.concatenate([end, nexts[lost]])
    score = np.concatenate([v.scores[piece], np.full(lost.sum(), lowest)])
    piece = np.concatenate([piece, np.full(lost.sum(), -1)])

    depth = end - firsts[word_of[begin]]
    # In order of depth, end and begin, as one number.
    order = np.argsort((depth * (len(data) + 1) + end) * (len(data) + 1) + begin) if len(data) < 1 << 20 else np.lexsort((begin, end, depth))
    begin, end, piece, score, depth = (x[order] for x in (begin, end, piece, score, depth))
    best, back = np.full(len(data) + 1, -np.inf), np.zeros(len(data) + 1, np.int64)
    best[firsts] = 0
    edges = np.flatnonzero(np.diff(depth, prepend=-1, append=-1)).tolist() if len(depth) else []
    for a, b in zip(edges, edges[1:]):  # cells equally far into their words depend on none of each other
        total, ends = best[begin[a:b]] + score[a:b], end[a:b]
        groups = np.flatnonzero(np.diff(ends, prepend=-1))
        top = np.maximum.reduceat(total, groups)
        best[ends[groups]] = top
        won = np.flatnonzero(total == np.repeat(top, np.diff(groups, append=b - a)))[::-1]
        back[ends[won]] = won + a  # the first of equals is written last

    steps, owners = [], []
    owner = np.flatnonzero(sizes)
    at = (firsts + sizes)[owner]
    while len(owner):
        steps.append(back[at])
        owners.append(owner)
        at = begin[steps[-1]]
        more = at > firsts[owner]
        at, owner = at[more], owner[more]
    if not steps:
        return np.empty(0, np.int32), np.zeros(len(words), np.int64)
    step, owner = np.concatenate(steps[::-1]), np.concatenate(owners[::-1])
    step = step[order := np.argsort(owner, kind="stable")]
    owner, piece, begin = owner[order], piece[step], begin[step]
    many = np.where((piece < 0) & (v.byte_ids is not None), end[step] - begin, 1)
    ids = np.repeat(piece, many).astype(np.int32)
    spelt = ids < 0
    if v.byte_ids is None:
        ids[spelt] = v.unknown
    else:
        place = np.arange(len(ids)) - np.repeat(np.cumsum(many) - many, many) + np.repeat(begin, many)
        ids[spelt] = v.byte_ids[data[place[spelt]]]
    return ids, np.bincount(owner, many, len(words)).astype(np.int64)


class WordTable:
    """The cuts of the words a worker has met: word ``w`` has ``ids[start[w]:start[w] + size[w]]``."""

    def __init__(self, v: Vocabulary):
        self.v = v
        self.words = re.compile(r"\n| *[^ \n]+| +" if v.by_word else r"(?s).+")
        self.clear()

    def clear(self) -> None:
        self.at: dict[str, int] = {}
        self.ids, self.start, self.size = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the number of each text's."""
        words, counts = [], []
        for text in texts:
            found = self.words.findall(f" {text}") if text else []
            words += found
            counts.append(len(found))
        if len(self.at) > KNOWN_WORDS:
            self.clear()
        if new := sorted(set(words).difference(self.at)):
            ids, sizes = best_pieces([w.encode("utf-8", "replace") for w in new], self.v)
            self.start = np.concatenate([self.start, np.cumsum(sizes) - sizes + len(self.ids)])
            self.size, self.ids = np.concatenate([self.size, sizes]), np.concatenate([self.ids, ids])
            self.at.update(zip(new, range(len(self.at), len(self.at) + len(new))))
        at = np.fromiter(map(self.at.__getitem__, words), np.int64, len(words))
        size = self.size[at]
        through = np.cumsum(size)
        ids = self.ids[np.repeat(self.start[at] - through + size, size) + np.arange(size.sum())]
        ends = np.concatenate([[0], through])[np.cumsum(counts, dtype=np.int64)]
        return ids, np.diff(ends, prepend=0)


_tables: dict[str, WordTable] = {}


def encode(text: Column, v: Vocabulary) -> Column:
    """The piece ids of each text. An empty text has none; a null text gives null.

    Spark evaluates the column once, however many others build on it.
    """
    @F.arrow_udf("array<int>")
    def cut(texts: pa.Array) -> pa.Array:
        table = _tables.setdefault(v.name, WordTable(v))
        ids, sizes, held, chars = [np.empty(0, np.int32)], [], [], 0
        for text in texts:
            held.append(text.as_py())
            chars += len(held[-1] or "")
            if chars > CHUNK or len(sizes) + len(held) == len(texts):
                found = table.encode(held)
                ids.append(found[0])
                sizes += found[1].tolist()
                held, chars = [], 0
        offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
        return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids)), mask=texts.is_null())

    return cut.asNondeterministic()(text)  # else a column that uses the ids encodes the text again


def decode(ids: Column, v: Vocabulary) -> Column:
    """The text of each list of piece ids: bytes are joined, marks become blanks, the first blank goes.

    Control pieces, null ids and ids outside the vocabulary add nothing; bytes that are not UTF-8 become U+FFFD.
    """
    @F.arrow_udf("string")
    def join(lists: pa.Array) -> pa.Array:
        known = pa.array([*v.texts, b""], pa.large_binary())
        flat = lists.values.fill_null(-1).to_numpy(zero_copy_only=False)
        _, starts, data = known.take(pa.array(np.where((flat < 0) | (flat >= len(v.texts)), len(v.texts), flat))).buffers()
        ends = np.frombuffer(starts, np.int64)[lists.offsets.to_numpy()].tolist() if len(flat) else [0] * (len(lists) + 1)
        data = memoryview(data or b"")
        return pa.array([str(data[a:b], "utf-8", "replace").removeprefix(" ") if whole else None
                         for a, b, whole in zip(ends, ends[1:], lists.is_valid().to_pylist())], pa.string())

    return join(ids)
