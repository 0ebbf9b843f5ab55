"""SentencePiece encoding and decoding of whole texts.

No piece reaches over the start of a marked word, nor over a border between a
letter and another sign that no piece holds side by side.  Texts are cut there
and each distinct part is segmented once.  A Viterbi pass finds the best last piece for every prefix of
a part.  Parts are taken in sorted order, which walks the trie they form depth
first: where one shares a prefix with the one before, the forward scores of
that prefix are kept and only the rest is computed.

Unigram models choose the path with the greatest sum of scores.  BPE models
merge pieces in a fixed order; there a step from one piece to the next is open
only if merging leaves that pair apart, and exactly one path remains: the
pieces that the merges themselves would give.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cached_property, partial
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tidemark.llm.storage import widened

MARK = "▁"
WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
NORMAL, UNKNOWN, USER_DEFINED, UNUSED, BYTE = 1, 2, 4, 5, 6
BPE = 2
TOGETHER = 1 << 20
KEPT, PAIRS = 400_000, 200_000
LONG = 40
#: Code points stay below this, so a node and a letter fit one number.
CODES = 1 << 21
MIX = 0x1E3779B97F4A7C15


class PieceModel:
    """The vocabulary of a SentencePiece model file, able to encode and decode.

    Models whose pieces reach over word starts, or that hold user-defined
    pieces, are refused.
    """

    def __init__(self, model: bytes):
        proto = ModelProto.FromString(model)
        self.model = model
        self.normalize = SentencePieceProcessor(model_proto=model).normalize
        self.prefixed = proto.normalizer_spec.add_dummy_prefix
        self.merges = proto.trainer_spec.model_type == BPE
        self.pieces = {p.piece: (k, p.score) for k, p in enumerate(proto.pieces) if p.type in (NORMAL, UNUSED)}
        if any(p.type == USER_DEFINED or p.type == NORMAL and MARK in p.piece.lstrip(MARK) for p in proto.pieces):
            raise ValueError("the model has user-defined pieces or pieces that span words")
        self.unknown = next(k for k, p in enumerate(proto.pieces) if p.type == UNKNOWN)
        self.of_byte = {int(p.piece[1:-1], 16): k for k, p in enumerate(proto.pieces) if p.type == BYTE}
        self.lowest = min(score for _, score in self.pieces.values()) - 10
        self.bytes = [bytes([int(p.piece[1:-1], 16)]) if p.type == BYTE else p.piece.replace(MARK, " ").encode() if p.type in (NORMAL, UNUSED)
                      else " ⁇ ".encode() if p.type == UNKNOWN else b"" for p in proto.pieces]
        self.names = [p.piece for p in proto.pieces]
        self._grow()
        self.border = self._borders()
        #: Numbers, as 32-bit integers, of the words met lately, and of those met before them.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.edges: dict[tuple[str, bool], list[tuple[str, float, float]]] = {}

    @cached_property
    def tails(self) -> dict[str, float]:
        """Every ending of a piece: its score if it is a piece itself, else 1 (scores are at most 0)."""
        tails = {piece[i:]: 1.0 for piece in self.pieces for i in range(1, len(piece))}
        return tails | {piece: min(score, 0.0) for piece, (_, score) in self.pieces.items()}

    def __reduce__(self):
        return PieceModel, (self.model,)

    def _grow(self) -> None:
        """The trie of all pieces as arrays: its steps (node and letter, sorted), where they lead, and each node's piece and score."""
        steps: dict[int, int] = {}
        ends = {}
        for piece, (number, score) in self.pieces.items():
            node = 0
            for letter in piece:
                node = steps.setdefault(node * CODES + ord(letter), len(steps) + 1)
            ends[node] = number, min(score, 0.0)
        self.steps = np.array(sorted(steps), np.int64)
        self.leads = np.array([steps[x] for x in self.steps.tolist()], np.int32)
        self.piece_at, self.score_at = np.full(len(steps) + 1, -1), np.zeros(len(steps) + 1)
        self.piece_at[[*ends]], self.score_at[[*ends]] = zip(*ends.values(), strict=True)
        self.longest = max(map(len, self.pieces))
        self.apart: dict[int, bool] = {}
        self.asked, self.answers = np.full(1 << 18, -1), np.zeros(1 << 18, bool)

    def _borders(self) -> re.Pattern[str]:
        """Finds places between a letter and another sign, in either order, that no piece reaches over."""
        letters = {piece for piece in self.pieces if len(piece) == 1 and piece.isalpha()}
        inside = set(chain.from_iterable(map(pairwise, self.pieces)))
        after = letters | {b for a, b in inside if a in letters} | {MARK}
        before = letters | {a for a, b in inside if b in letters} | {MARK}
        one, follows, leads = ("".join(map(re.escape, sorted(x))) for x in (letters, after, before))
        return re.compile(f"(?<=[{one}])(?=[^{follows}])|(?<=[^{leads}])(?=[{one}])")

    def merged(self, text: str) -> tuple[list[str], tuple[str, str]]:
        """The pieces that merging leaves, best-scored neighbours first, of equals the leftmost; and the last merge."""
        last = "", ""
        parts, after = list(text), list(range(1, len(text) + 1))
        ahead = list(range(-1, len(text) - 1))
        ready = [(-self.pieces[text[i : i + 2]][1], i, text[i : i + 2]) for i in range(len(text) - 1) if text[i : i + 2] in self.pieces]
        heapify(ready)
        while ready:
            _, i, piece = heappop(ready)
            j = after[i]
            if not parts[i] or j >= len(parts) or parts[i] + parts[j] != piece:
                continue
            last = parts[i], parts[j]
            parts[i], parts[j], after[i] = piece, "", after[j]
            if after[i] < len(parts):
                ahead[after[i]] = i
            for a, b in ((ahead[i], i), (i, after[i])):
                if a >= 0 and b < len(parts) and parts[a] + parts[b] in self.pieces:
                    heappush(ready, (-self.pieces[parts[a] + parts[b]][1], a, parts[a] + parts[b]))
        return [p for p in parts if p], last

    def _edge(self, piece: str, right: bool) -> list[tuple[str, float, float]]:
        """What stands at one edge of ``piece`` while merging builds it: ``(part, made at, used up at)``, latest first.

        Times are scores, as merging goes from high to low ones.  Empty if merging builds something else.
        """
        found = self.edges.get((piece, right))
        if found is None:
            parts, last = self.merged(piece)
            if len(piece) == 1:
                found = [(piece, 1.0, -np.inf)]
            elif len(parts) > 1:
                found = []
            else:
                sides = [self._edge(part, side) for side, part in enumerate(last)], self._edge(last[right], right)
                made = min(self.pieces[piece][1], *(edge[0][1] for edge in sides[0]))
                (part, since, _), *rest = sides[1]
                found = [(piece, made, -np.inf), (part, since, made), *rest]
            self.edges[piece, right] = found
        return found

    def _open(self, last: str, piece: str) -> bool:
        """Whether ``piece`` may follow ``last``: in BPE models, if merging never joins parts across their border.

        Parts are joined if both exist before either is used up otherwise; of equal merges the left one comes first.
        """
        left, right = self._edge(last, True), self._edge(piece, False)
        for x, x_made, x_used in left:
            for y, y_made, y_used in right:
                joined = self.pieces.get(x + y)
                if joined and joined[1] > x_used and joined[1] >= y_used and x_made >= y_used and y_made > x_used:
                    return False
        return bool(left and right)

    def _best(self, word: str, end: int, ends: list[tuple[float, str]]) -> tuple[float, str]:
        """Forward score of the best path to ``word[:end]``, and its last piece."""
        best, tails, pairs, merges = None, self.tails, self.pairs, self.merges
        for start in range(end - 1, -1, -1):
            piece = word[start:end]
            own = tails.get(piece)
            if start == end - 1 and (own is None or own > 0):
                own = self.lowest
            elif own is None:
                break  # no piece ends like this
            if own <= 0:
                before, last = ends[start]
                if merges:
                    if start:
                        joins = pairs.get((last, piece))
                        if joins is None:
                            if len(pairs) >= PAIRS:
                                pairs.clear()
                            joins = pairs[last, piece] = not self._open(last, piece)
                        if joins:
                            continue
                    return before + own, piece
                if best is None or before + own > best[0]:
                    best = before + own, piece
        return best

    def segment(self, words: Iterable[str]) -> Iterator[tuple[str, list[str]]]:
        """Each distinct word with its pieces, sharing forward scores between words with a common prefix."""
        before, ends = "", [(0.0, "")]
        for word in sorted(set(words)):
            if self.merges and word.startswith(MARK * 2):  # merges of marks have equal scores: only their order decides
                yield word, self.merged(word)[0]
                continue
            shared = next((i for i, (a, b) in enumerate(zip(before, word, strict=False)) if a != b), min(len(before), len(word)))
            del ends[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                ends.append(self._best(word, end, ends))
            pieces, at = [], len(word)
            while at:
                pieces.append(ends[at][1])
                at -= len(pieces[-1])
            yield word, pieces[::-1]
            before = word

    def _together(self, last: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """For each pair of piece numbers: whether the second may follow the first.

        Answers are looked up in a table of fixed size; only pairs that lost
        their place there to another one go through the dictionary.
        """
        wide = len(self.names) + CODES
        keys = last * np.int64(wide) + piece
        place = ((keys * MIX) >> 43) & (len(self.asked) - 1)
        found = self.answers[place]
        for i in np.flatnonzero(self.asked[place] != keys).tolist():
            key = int(keys[i])
            open_ = self.apart.get(key)
            if open_ is None:
                if len(self.apart) >= PAIRS:
                    self.apart.clear()
                open_ = self.apart[key] = self._open(*(self.names[x] if x < len(self.names) else chr(x - len(self.names)) for x in divmod(key, wide)))
            self.asked[place[i]], self.answers[place[i]], found[i] = key, open_, open_
        return found

    def segment_all(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Sorted distinct ``words`` of at most ``LONG`` letters, each with its piece numbers as 32-bit integers.

        All nodes of one depth in the words' trie are scored together.  A node
        is the first word with its prefix.
        """
        codes = np.array(words).view(np.uint32).reshape(len(words), -1).astype(np.int64)
        sizes, place = np.fromiter(map(len, words), np.int64, len(words)), np.arange(len(words))
        shared = np.r_[-1, (codes[1:] != codes[:-1]).argmax(axis=1)]
        width = codes.shape[1]
        score = np.zeros((width + 1, len(words)))
        last, size, owner = (np.zeros((width + 1, len(words)), np.int32) for _ in range(3))
        at = np.full((width, len(words)), -1, np.int32)  # for each start: the node of the pieces' trie reached from there
        for end in range(1, width + 1):
            new = np.flatnonzero((shared < end) & (sizes >= end))
            owner[end] = np.maximum.accumulate(np.where((shared < end) & (sizes >= end), place, 0))
            before, letter = owner[end - 1, new], codes[new, end - 1]
            best, final, length = np.full(len(new), -np.inf), letter + len(self.names), np.ones(len(new), np.int64)
            for start in range(end - 1, max(-1, end - 1 - self.longest), -1):
                node = at[start, before] if start < end - 1 else np.zeros(len(new), np.int32)
                live = np.flatnonzero(node >= 0)
                step = node[live] * np.int64(CODES) + letter[live]
                found = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
                node[live] = np.where(self.steps[found] == step, self.leads[found], -1)
                at[start, new] = node
                piece = np.where(node >= 0, self.piece_at[node], -1)
                own = self.score_at[node]
                if start == end - 1:
                    own, piece = np.where(piece < 0, self.lowest, own), np.where(piece < 0, letter + len(self.names), piece)
                tried = np.flatnonzero((piece >= 0) & (np.isinf(best) if self.merges else True))
                root = owner[start, new[tried]]
                if self.merges and start:
                    open_ = self._together(last[start, root], piece[tried])
                    tried, root = tried[open_], root[open_]
                total = score[start, root] + own[tried]
                better = total > best[tried]
                tried, total = tried[better], total[better]
                best[tried], final[tried], length[tried] = total, piece[tried], end - start
            score[end, new], last[end, new], size[end, new] = best, final, length
        left, parts = sizes.copy(), []
        while left.any():
            root = owner[left, place]
            parts.append(np.where(left > 0, last[left, root], -1))
            left -= np.where(left > 0, size[left, root], 0)
        ids = np.array(parts[::-1]).T
        strange, real = (ids >= len(self.names)).any(axis=1), ids >= 0
        flat, ends = ids[real].astype(np.int32).tobytes(), 4 * np.cumsum(real.sum(axis=1))
        for i, (word, lost, a, b) in enumerate(zip(words, strange.tolist(), [0, *ends.tolist()], ends.tolist(), strict=False)):
            if lost:  # letters that are no piece
                names = [self.names[x] if x < len(self.names) else chr(x - len(self.names)) for x in ids[i, real[i]].tolist()]
                yield word, np.fromiter(self._ids(names), np.int32).tobytes()
            else:
                yield word, flat[a:b]

    def _ids(self, pieces: list[str]) -> Iterator[int]:
        lost = False
        for piece in pieces:
            if piece in self.pieces:
                yield self.pieces[piece][0]
            elif self.of_byte:
                yield from map(self.of_byte.__getitem__, piece.encode())
            elif not lost:
                yield self.unknown
            lost = piece not in self.pieces

    def encode_all(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """The numbers of each text's pieces; none for a null or empty text."""
        found = [WORD.findall(self.normalize(text or "")) for text in texts]
        if len(self.known) > KEPT // 2:
            self.known, self.older = {}, self.known
        cut = {word: self.border.split(word) for word in self._unknown(chain.from_iterable(found))}
        parts = self._unknown(chain.from_iterable(cut.values()))
        short = sorted(p for p in parts if 0 < len(p) <= LONG and not p.startswith(MARK * 2) and "\0" not in p)
        if short:
            self.known.update(self.segment_all(short))
        for part, pieces in self.segment(parts.difference(self.known)):
            self.known[part] = np.fromiter(self._ids(pieces), np.int32).tobytes()
        for word, parts in cut.items():
            if len(parts) > 1:
                self.known[word] = b"".join(map(self.known.__getitem__, parts))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in found]

    def _unknown(self, words: Iterable[str]) -> set[str]:
        """The words not in ``known``, after taking over those that ``older`` has."""
        new = set(words).difference(self.known)
        kept = new.intersection(self.older)
        self.known.update((word, self.older[word]) for word in kept)
        return new - kept

    def decode(self, ids: Iterable[int]) -> str:
        """The text of piece numbers; bytes that are no UTF-8 come out as replacement characters."""
        text = b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefixed and text.startswith(" ") else text


def load(path: str) -> PieceModel:
    with open(path, "rb") as file:
        return PieceModel(file.read())


def _encoded(batches: Iterator[pa.RecordBatch], shared: Broadcast, text: int) -> Iterator[pa.RecordBatch]:
    model = shared.value  # one per worker process, so words segmented by earlier tasks stay known
    for batch in batches:
        texts, found, at = batch.column(text), [], 0
        for end in range(1, batch.num_rows + 1):  # many texts at once share more prefixes
            if end == batch.num_rows or texts.slice(at, end - at).nbytes > TOGETHER:
                found += model.encode_all(texts.slice(at, end - at).to_pylist())
                at = end
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        lists = pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *found]))
        yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*map(str, range(batch.num_columns + 1))])


def _decoded(batches: Iterator[pa.RecordBatch], shared: Broadcast, ids: int) -> Iterator[pa.RecordBatch]:
    model = shared.value
    for batch in batches:
        texts = [None if (x := batch.column(ids)[i]).values is None else model.decode(x.values.to_pylist()) for i in range(batch.num_rows)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*map(str, range(batch.num_columns + 1))])


def encode(docs: DataFrame, model: PieceModel, into: str = "pieces") -> DataFrame:
    """``docs`` with the piece numbers of each whole ``text`` in ``into``.

    Null and empty texts give an empty list.  A column already named ``into``
    is replaced; all others pass through unchanged.
    """
    docs = docs.drop(into)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(partial(_encoded, shared=shared, text=docs.columns.index("text")), widened(docs, into, "array<int>"))


def decode(rows: DataFrame, model: PieceModel, pieces: str = "pieces", into: str = "decoded") -> DataFrame:
    """``rows`` with the text of the piece numbers in ``pieces``; null for a null list.

    For models that keep white space, decoding an encoded text gives the text
    back, except that the word mark U+2581 comes back as a space.
    """
    rows = rows.drop(into)
    shared = rows.sparkSession.sparkContext.broadcast(model)
    return rows.mapInArrow(partial(_decoded, shared=shared, ids=rows.columns.index(pieces)), widened(rows, into, "string"))
