"""Encoding into SentencePiece pieces with the n best segmentations, and decoding.

All ways to cut a text into pieces form a lattice. A forward Viterbi pass finds the best score up
to each position; a backward A-star search from the end takes these scores as its exact estimate of
what is left, so it reaches the start along the best segmentation first, then the second best, and
so on. Pieces hold blanks only at their front and never a line break, so a text's lattice falls
apart into those of its words: each distinct word is searched once, and a text's n best
segmentations differ from the best one in the words where that costs least.
"""

from __future__ import annotations

import gc
import marshal
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from heapq import nlargest
from itertools import chain, pairwise
from math import log
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ways to cut a text into parts: line breaks, words with the blanks before them, last blanks. The
# first way also parts letters from other characters; it is for models whose pieces do not mix them.
PARTS = (re.compile(r"\n| *[^\W\d_²]+| *(?:(?![^\W\d_²])[^ \n])+| +"), re.compile(r"\n| *[^ \n]+| +"))
# Words whose segmentations a worker remembers. The first ones, mostly frequent, are ready for use and take
# about 450 bytes each; the others are packed into about 260. Further ones are searched each time; after
# FORGET times as many of these the worker starts anew.
READY, REMEMBERED, FORGET = 100_000, 600_000, 5
# Characters of words searched together (a longer word is searched alone), and what stands between the words.
AT_ONCE, NO_CHARACTER = 30_000, 0x1FFFFF


def _exact(score: float) -> float:
    """Rounded to a multiple of 2 ** -20, so sums of scores are exact in any order and ties are true ties."""
    return round(score * 2**20) / 2**20


def _n_bytes(codes: np.ndarray) -> np.ndarray:
    """Length of each character in UTF-8."""
    return 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)


class PieceModel:
    """Pieces of a SentencePiece model with log-probabilities.

    The file ranks its pieces; as word frequencies do, they are taken to fall with the rank.
    Characters without a piece are spelled in bytes, each less likely than any piece.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.ids: dict[str, int] = {}
        self.scores: dict[int, float] = {}
        self.bytes, self.written = np.zeros(256, np.int64), [b""] * model.get_piece_size()
        for i in range(model.get_piece_size()):
            if model.is_byte(i):
                value = int(model.id_to_piece(i)[3:-1], 16)
                self.bytes[value], self.written[i] = i, bytes([value])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                text = model.id_to_piece(i).replace("▁", " ")
                self.ids[text], self.scores[i], self.written[i] = i, _exact(-log(len(self.ids) + 2)), text.encode()
        self.byte_score = min(self.scores.values()) - 1
        self.parts = next(way for way in PARTS if way is PARTS[-1] or all(map(way.fullmatch, self.ids)))
        # Each beginning of a piece has a number. Found by the number of the beginning before it and its last
        # character: that number, and id and score of the piece if it is a whole one (else -1 and 0).
        known = {"": 0}
        for text in self.ids:
            for end in range(1, len(text) + 1):
                known.setdefault(text[:end], len(known))
        found = sorted((known[text[:-1]] << 21 | ord(text[-1]), number, self.ids.get(text, -1)) for text, number in known.items() if text)
        self.keys, self.numbers, self.found_ids = (np.array(x, np.int64) for x in zip(*found, strict=True))
        self.found_scores = np.array([self.scores.get(i, 0.0) for _, _, i in found])

    def best(self, text: str, n: int) -> list[tuple[float, list[int]]]:
        """The n best segmentations with their scores, best first; fewer if there are fewer."""
        return [(score, array("i", ids).tolist()) for score, ids in self.search([text], n)[0]]

    def _edges(self, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start, end, id and score of every piece in a row of characters; of one end, the longest piece first.

        A character without a piece has -1 - its code for an id."""
        at = np.flatnonzero(codes != NO_CHARACTER)
        number, alone, length, edges = np.zeros(at.size, np.int64), at, 0, []
        while at.size:
            wanted = number << 21 | codes[at + length]
            place = np.minimum(np.searchsorted(self.keys, wanted), self.keys.size - 1)
            hit = self.keys[place] == wanted
            at, place, length = at[hit], place[hit], length + 1
            number, whole = self.numbers[place], self.found_ids[place] >= 0
            edges.append((at[whole], at[whole] + length, self.found_ids[place[whole]], self.found_scores[place[whole]]))
            if length == 1:
                alone = np.setdiff1d(alone, at[whole], assume_unique=True)
        spelled = codes[alone]
        edges.insert(0, (alone, alone + 1, -1 - spelled, self.byte_score * _n_bytes(spelled)))
        return tuple(map(np.concatenate, zip(*reversed(edges), strict=True)))

    def search(self, words: list[str], n: int) -> list[list[tuple[float, bytes]]]:
        """Scores and pieces (as 32-bit numbers) of each word's n best segmentations, best first.

        All words are searched at once: forward one character at each step, backward one piece.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes + 1) - 1
        begins = ends - sizes
        codes = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), np.uint32).astype(np.int64)
        codes[ends] = NO_CHARACTER
        start, end, piece, score = self._edges(codes)
        step = end - np.repeat(begins, sizes + 1)[end]
        order = np.argsort(step * codes.size + end, kind="stable")
        start, end, piece, score, step = (x[order] for x in (start, end, piece, score, step))
        # Edges with the same end lie side by side.
        heads = np.flatnonzero(np.diff(end, prepend=-1))
        bounds = np.append(heads, end.size)
        forward, upto = np.zeros(codes.size), np.empty(end.size)
        for low, high in pairwise(np.searchsorted(step[heads], np.arange(1, sizes.max() + 2)).tolist()):
            edges = slice(bounds[low], bounds[high])
            upto[edges] = forward[start[edges]] + score[edges]
            forward[end[heads[low:high]]] = np.maximum.reduceat(upto[edges], heads[low:high] - bounds[low])
        # The edge that reaches each end best; of equal ones the longest, which is assigned last.
        tied = np.flatnonzero(upto == forward[end])[::-1]
        chosen, head, stop = (np.zeros(codes.size, np.int64) for _ in range(3))
        chosen[end[tied]], head[end[heads]], stop[end[heads]] = tied, heads, bounds[1:]

        # Backward, each word's path of least cost is followed from its end to its begin. Where it passes other edges,
        # the paths that turn off there wait with their exact cost; the least one is followed next.
        # A path is a chain of links: an edge and the link behind it.
        word, at, behind, link, cost = np.arange(len(words)), ends, np.zeros(len(words)), np.full(len(words), -1), -forward[ends]
        scores, waiting, links, n_links, paths = np.full((len(words), n), np.nan), np.empty((8, 0)), [], 0, []
        for rank in range(n):
            scores[word, rank] = -cost
            turns = [waiting]
            while word.size:
                done = at == begins[word]
                if done.any():
                    paths.append((word[done] * n + rank, link[done]))
                    word, at, behind, link = (x[~done] for x in (word, at, behind, link))
                best = chosen[at]
                if rank < n - 1:
                    count = stop[at] - head[at]
                    by = np.repeat(np.arange(at.size), count)
                    edge = np.arange(by.size) + np.repeat(head[at] - np.cumsum(count) + count, count)
                    other = edge != best[by]
                    by, edge = by[other], edge[other]
                    turns.append(np.array([-end[edge], np.full(by.size, rank), start[edge], -upto[edge] - behind[by], word[by],
                                           edge, behind[by] + score[edge], link[by]]))
                links.append((best, link))
                link, n_links = np.arange(n_links, n_links + best.size), n_links + best.size
                at, behind = start[best], behind + score[best]
            if rank == n - 1:
                break
            waiting = np.concatenate(turns, axis=1)
            if rank == n - 2:
                least, owner = np.full(len(words), np.inf), waiting[4].astype(np.int64)
                np.minimum.at(least, owner, waiting[3])
                waiting = waiting[:, waiting[3] == least[owner]]
            # Of a word's equal costs the path nearest to the begin is next, then the one found first.
            waiting = waiting[:, np.lexsort(waiting[:5])]
            first = np.diff(waiting[4], prepend=-1) > 0
            (_, _, at, cost, word, edge, behind, link), waiting = waiting[:, first], waiting[:, ~first]
            at, word, edge, link = (x.astype(np.int64) for x in (at, word, edge, link))
            links.append((edge, link))
            link, n_links = np.arange(n_links, n_links + edge.size), n_links + edge.size
        path, ids = self._ids(piece, *map(np.concatenate, zip(*links, strict=True)), *map(np.concatenate, zip(*paths, strict=True)))
        bounds, packed = (np.searchsorted(path, np.arange(scores.size + 1)) * 4).tolist(), ids.astype(np.int32).tobytes()
        lists = [packed[low:high] for low, high in pairwise(bounds)]
        return [[(score, ids) for score, ids in zip(row, lists[at:at + n], strict=True) if ids]
                for at, row in zip(range(0, len(lists), n), scores.tolist(), strict=True)]

    def _ids(self, piece: np.ndarray, edges: np.ndarray, behind: np.ndarray, path: np.ndarray,
             link: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids along each path's chain of links, path by path, with the path of each."""
        found = []
        while link.size:
            found.append((path, edges[link]))
            link = behind[link]
            path, link = path[link >= 0], link[link >= 0]
        path, edge = map(np.concatenate, zip(*found, strict=True))
        order = np.argsort(path, kind="stable")
        path, ids = path[order], piece[edge[order]]
        if (ids < 0).any():
            spelled = -1 - ids[ids < 0]
            count = np.ones(ids.size, np.int64)
            count[ids < 0] = _n_bytes(spelled)
            path, ids = np.repeat(path, count), np.repeat(ids, count)
            ids[ids < 0] = self.bytes[np.frombuffer(spelled.astype(np.uint32).tobytes().decode("utf-32-le").encode(), np.uint8)]
        return path, ids

    def spelled(self, ids: list[int]) -> str:
        return b"".join(map(self.written.__getitem__, ids)).decode("utf-8", "replace")

    def decode(self, ids: list[int]) -> str:
        """The text that was encoded; its first blank was added by encoding."""
        return self.spelled(ids)[1:]


Word = tuple[float, bytes, tuple[tuple[float, bytes], ...], bool]


class Words:
    """Score and pieces of a word's best segmentation, cost and pieces of each further one, and whether decoding
    gives the word back. Words are searched when first asked for."""

    def __init__(self, model: PieceModel, n: int):
        self.model, self.n, self.not_kept = model, n, 0
        self.ready: dict[str, Word] = {}
        self.packed: dict[str, bytes] = {}

    def __len__(self) -> int:
        return len(self.ready)

    def of(self, words: Iterable[str]) -> dict[str, Word]:
        """The distinct ones of the words; those not remembered are searched together."""
        known, new = {}, []
        for word in dict.fromkeys(words):
            if found := self.ready.get(word):
                known[word] = found
            elif packed := self.packed.get(word):
                known[word] = marshal.loads(packed)
            else:
                new.append(word)
        size, some = 0, []
        for word in new:
            some.append(word)
            size += len(word)
            if size > AT_ONCE:
                self._learn(some, known)
                size, some = 0, []
        if some:
            self._learn(some, known)
        return known

    def _learn(self, words: list[str], known: dict[str, Word]) -> None:
        for word, ((best, ids), *further) in zip(words, self.model.search(words, self.n), strict=True):
            known[word] = found = (best, ids, tuple([(score - best, other) for score, other in further]),
                                   self.model.spelled(array("i", ids)) == word)
            if len(self.ready) < READY:
                self.ready[word] = found
            elif len(self.ready) + len(self.packed) < REMEMBERED:
                self.packed[word] = marshal.dumps(found)
            else:
                self.not_kept += 1


class Encoder:
    """Encodes whole texts and remembers the segmentations of their words."""

    def __init__(self, path: str, n: int):
        self.model, self.n = PieceModel(path), n
        self.words = Words(self.model, n)

    def encode(self, text: str) -> tuple[list[bytes], list[float], bool]:
        """Pieces (as 32-bit numbers) and scores of the n best segmentations, best first, fewer if there are
        fewer; and whether decoding the best one gives the text back."""
        return next(self.encode_all([text]))

    def encode_all(self, texts: list[str]) -> Iterator[tuple[list[bytes], list[float], bool]]:
        """The same for each of several texts, whose new words are searched together."""
        if self.words.not_kept > FORGET * REMEMBERED:
            self.words = Words(self.model, self.n)
        texts = [" " + text for text in texts]
        parts = [self.model.parts.findall(text) for text in texts]
        known = self.words.of(chain.from_iterable(parts))
        return (self._joined(text, words, known) for text, words in zip(texts, parts, strict=True))

    def _joined(self, text: str, parts: list[str], known: dict[str, Word]) -> tuple[list[bytes], list[float], bool]:
        best, ids, further, exact = zip(*map(known.__getitem__, parts), strict=True)
        # Only the n - 1 words where another choice costs least can differ among the n best.
        differing = ([further.index(max(further))] if self.n == 2 else
                     nlargest(self.n - 1, range(len(ids)), key=further.__getitem__) if self.n > 1 else [])
        found: list[tuple[float, dict[int, bytes]]] = [(0.0, {})]
        for place in differing:
            found = nlargest(self.n, [(score + cost, changed | {place: other} if other else changed)
                                      for score, changed in found for cost, other in ((0.0, b""), *further[place])], key=itemgetter(0))
        total, lists = sum(best), []
        for _, changed in found:
            chosen = list(ids) if changed else ids
            for place, other in changed.items():
                chosen[place] = other
            lists.append(b"".join(chosen))
        return lists, [total + score for score, _ in found], all(exact) and "".join(parts) == text


@lru_cache(maxsize=1)
def _encoder(path: str, n: int) -> Encoder:
    """One for all tasks of a worker process, so that words are not searched anew in each."""
    return Encoder(path, n)


def _numbers(lists: list[bytes]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, lists)], dtype=np.int64) // 4
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(np.frombuffer(b"".join(lists), np.int32)))


def _encoded(batches: Iterator[pa.RecordBatch], path: str, n: int) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(path, n)
    for whole in batches:
        for start in range(0, whole.num_rows, 200):
            batch = whole.slice(start, 200)
            # The many small results hold no cycles; searching them for some takes a third of the time.
            gc.disable()
            try:
                lists, scores, restored = zip(*encoder.encode_all([t or "" for t in batch["text"].to_pylist()]), strict=True)
            finally:
                gc.enable()
            further = pa.array(np.cumsum([0, *(len(x) - 1 for x in lists)], dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], _numbers([x[0] for x in lists]),
                 pa.ListArray.from_arrays(further, _numbers([other for x in lists for other in x[1:]])),
                 pa.array(scores, pa.list_(pa.float64())), pa.array(restored)], ["doc_id", "pieces", "further", "scores", "restored"])
    # A worker outlives its tasks, and Arrow would keep the memory of these batches for it.
    pa.default_memory_pool().release_unused()


def encode(docs: DataFrame, model: str, n: int = 2) -> DataFrame:
    """doc_id, n_pieces, pieces (best segmentation), further (pieces of the others), scores (of the n best) and restored.

    ``restored`` says whether decoding the pieces gave back the exact text. Null texts count as
    empty and become the one piece of a blank; repeated rows give equal rows; other columns are ignored; an
    empty table gives an empty result.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    out = docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        partial(_encoded, path=model, n=n),
        f"doc_id {id_type}, pieces array<int>, further array<array<int>>, scores array<double>, restored boolean")
    return out.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", "further", "scores", "restored")
