"""SentencePiece encoding and decoding, with the N best segmentations of each text.

The first segmentation of a text is the tokenizer's own. The others are paths through the lattice
of all vocabulary pieces that fit somewhere in it. A forward Viterbi pass gives the best score of every
prefix. The search for the N best paths then runs backward from the end, and these scores tell exactly
how good the rest of a path can become, so A* finishes the paths in order and looks at little else.

No piece holds certain pairs of neighbouring bytes, such as a letter and a full
stop, so every path has a boundary there. Texts are cut at these places, each distinct
segment is encoded and searched once per task process, and the N best paths of a text are merged from
those of its segments.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from riskatlas.llm.words import Texts, hash_spans, text_slices

#: A process forgets its segments once it holds so many.
KEPT_SEGMENTS = 250_000
ENCODED = ("doc_id long, ids array<int>, exact boolean, score double, "
           "alternatives array<struct<score: double, changes: array<struct<first: int, last: int, ids: array<int>>>>>")


def vocabulary(model_file: str) -> tuple[tuple[bytes, int, int], ...]:
    """Pieces of a model as (UTF-8 bytes with spaces, id, score).

    The pieces of a unigram model have the logarithms of their probabilities as scores. A byte-pair model
    ranks its pieces instead; by Zipf's law, the logarithm of a rank stands for them. Scores are whole
    numbers, so equal paths stay equal. Single bytes, for what no piece covers, come last.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    found: dict[bytes, tuple[int, int]] = {}
    plain = [k for k in range(model.get_piece_size()) if not (model.is_byte(k) or model.is_control(k) or model.is_unknown(k) or model.is_unused(k))]
    scores = np.array([model.get_score(k) for k in plain])
    if np.array_equal(scores, -np.arange(len(plain))):
        scores = -np.log(2 + np.arange(len(plain)))
    scores = np.round(10_000 * scores).astype(np.int64)
    for k, score in zip(plain, scores.tolist(), strict=True):
        found[model.id_to_piece(k).replace("▁", " ").encode()] = k, score
    for k in range(model.get_piece_size()):
        if model.is_byte(k):
            found.setdefault(bytes([int(model.id_to_piece(k)[3:5], 16)]), (k, 2 * int(scores.min())))
    return tuple((piece, *v) for piece, v in found.items())


class Speller:
    """The bytes of every piece, one after the other, and where each id's begin."""

    def __init__(self, pieces: tuple[tuple[bytes, int, int], ...]):
        by_id = {k: piece for piece, k, _ in pieces}
        every = [by_id.get(k, b"") for k in range(max(by_id) + 1)]
        self.data = np.frombuffer(b"".join(every), dtype=np.uint8)
        self.starts = np.concatenate(([0], np.cumsum([len(piece) for piece in every])))

    def spelled(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that ``ids`` stand for, and the offsets of the ids in them."""
        sizes = self.starts[ids + 1] - self.starts[ids]
        upto = np.concatenate(([0], np.cumsum(sizes)))
        return self.data[np.repeat(self.starts[ids] - upto[:-1], sizes) + np.arange(upto[-1])], upto


class Segmenter:
    """Paths of segments, kept by the segments' hashes."""

    def __init__(self, pieces: tuple[tuple[bytes, int, int], ...], model: bytes):
        self.tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.score = {k: score for _, k, score in pieces}
        self.table: dict[bytes, tuple[int, int] | None] = {}
        joined = np.zeros((256, 256), dtype=bool)
        joined[:, 0x80:0xC0] = True  # never cut within a character
        for piece, k, score in pieces:
            for end in range(1, len(piece)):
                self.table.setdefault(piece[:end], None)
                joined[piece[end - 1], piece[end]] = True
            self.table[piece] = k, score
        self.joined = joined.ravel()
        self.recent_choices = lru_cache(maxsize=100_000)(self.choices)
        self.clear()

    def clear(self) -> None:
        self.rows: dict[int, int] = {}
        self.ids, self.starts, self.scores, self.costs = (np.empty(0, np.int64) for _ in range(4))

    def tokenized(self, segments: list[bytes]) -> list[list[int]]:
        """The tokenizer's own ids of each segment.

        It puts a space before every text. That stands for the one a segment begins with; other segments
        come after a line break, which no piece goes across, and whose ids are cut off. The tokenizer takes "▁" for a space.
        Segments that hold it get the best path instead, which spells it by its bytes.
        """
        first = len(self.tokenizer.encode("\n"))
        texts = [s.decode("utf-8", "replace") for s in segments]
        every = self.tokenizer.encode([t[1:] if t[0] == " " and len(t) > 1 else f"\n{t}" for t in texts], num_threads=1)
        return [self.paths(s, 1)[0][1] if "▁" in t else ids if t[0] == " " and len(t) > 1 else ids[first:]
                for s, t, ids in zip(segments, texts, every, strict=True)]

    def choices(self, text: bytes, own: tuple[int, ...], n: int) -> list[tuple[int, int, list[int]]]:
        """``own``, the tokenizer's ids, then the best other paths: cost, score and ids of each. The cost of a
        path is what its score lacks to that of the best one, and nothing for ``own``."""
        paths = self.paths(text, n)
        others = [(paths[0][0] - score, score, ids) for score, ids in paths if tuple(ids) != own]
        return [(0, sum(self.score[k] for k in own), list(own)), *others][:n]

    def paths(self, text: bytes, n: int) -> list[tuple[int, list[int]]]:
        """The ``n`` best paths as (score, piece ids), best first."""
        table, size = self.table, len(text)
        best = [0] + [-(1 << 60)] * size
        into: list[list[tuple[int, int, int]]] = [[] for _ in range(size + 1)]
        for i in range(size):
            so_far = best[i]
            for j in range(i + 1, size + 1):
                part = text[i:j]
                if part not in table:
                    break
                if found := table[part]:
                    k, score = found
                    into[j].append((i, k, score))
                    if so_far + score > best[j]:
                        best[j] = so_far + score
        out: list[tuple[int, list[int]]] = []
        # (minus the best total, position, tie-breaker, score behind the position, path behind it)
        heap: list[tuple] = [(-best[size], size, 0, 0, None)]
        made = 0
        while heap and len(out) < n:
            total, at, _, behind, path = heapq.heappop(heap)
            if at == 0:
                ids = []
                while path:
                    ids.append(path[0])
                    path = path[1]
                out.append((-total, ids))
                continue
            for i, k, score in into[at]:
                made += 1
                heapq.heappush(heap, (-(best[i] + score + behind), i, made, score + behind, (k, path)))
        return out

    def entries(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The row of each segment in this object's arrays; unknown ones are searched."""
        hashes, first, at = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.rows) > KEPT_SEGMENTS:
            self.clear()
        known = self.rows
        keys = hashes.tolist()
        ids, lengths, scores, costs = [], [], [], []
        new = [(key, data[starts[k]:ends[k]].tobytes()) for key, k in zip(keys, first.tolist(), strict=True) if key not in known]
        for (key, text), own in zip(new, self.tokenized([text for _, text in new]), strict=True):
            known[key] = len(known)
            found = self.choices(text, tuple(own), 2)
            ids += own
            lengths.append(len(own))
            scores.append(found[0][1])
            costs.append(found[1][0] if len(found) > 1 else 1 << 60)
        if lengths:
            self.starts = np.concatenate((self.starts[:-1], len(self.ids) + np.concatenate(([0], np.cumsum(lengths)))))
            self.ids = np.concatenate((self.ids, ids))
            self.scores, self.costs = np.concatenate((self.scores, scores)), np.concatenate((self.costs, costs))
        return np.array([known[key] for key in keys], dtype=np.int64)[at]


@lru_cache(maxsize=1)
def segmenter(pieces: tuple[tuple[bytes, int, int], ...], model: bytes) -> Segmenter:
    """One for each task process, so that later tasks find known segments."""
    return Segmenter(pieces, model)


def merged(segments: list[tuple[int, list[tuple[int, int, list[int]]]]], n: int) -> list[tuple[int, int, dict[int, list[int]]]]:
    """The ``n`` cheapest choices of one path for each segment, as (cost, what the score gains, changes
    from the first paths by segment)."""
    combined: list[tuple[int, int, dict[int, list[int]]]] = [(0, 0, {})]
    for at, paths in segments:
        combined = heapq.nsmallest(n, ((total + cost, gain + score - paths[0][1], changes | ({at: ids} if k else {}))
                                       for total, gain, changes in combined for k, (cost, score, ids) in enumerate(paths)), key=lambda c: (c[0], len(c[2])))
    return combined


def encoder(pieces: tuple[tuple[bytes, int, int], ...], model: bytes, n_best: int):
    """Encode ``doc_id, text`` batches to ``ENCODED`` rows."""
    kind = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(pa.struct(
        [("first", pa.int32()), ("last", pa.int32()), ("ids", pa.list_(pa.int32()))])))]))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, speller = segmenter(pieces, model), Speller(pieces)
        for batch in batches:
            text = pc.fill_null(batch.column("text"), "")
            text = pc.if_else(pc.equal(text, ""), "", pc.binary_join_element_wise("", text, " "))
            for part in text_slices(text):
                yield encode_slice(own, speller, part, batch.column("doc_id").slice(part.first, len(part)))

    def encode_slice(own: Segmenter, speller: Speller, part: Texts, doc_ids: pa.Array) -> pa.RecordBatch:
        data, offsets = part.data, part.offsets
        cut = np.ones(len(data), dtype=bool)
        cut[1:] = ~own.joined[data[:-1].astype(np.int64) * 256 + data[1:]]
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data)) if len(starts) else starts
        rows = own.entries(data, starts, ends) if len(starts) else starts
        sizes = own.starts[rows + 1] - own.starts[rows] if len(rows) else rows
        upto = np.concatenate(([0], np.cumsum(sizes)))
        ids = own.ids[np.repeat(own.starts[rows] - upto[:-1], sizes) + np.arange(upto[-1])] if len(rows) else rows
        bounds = np.searchsorted(starts, offsets)
        back, places = speller.spelled(ids)
        places = places[upto[bounds]]
        exact = [np.array_equal(back[places[k]:places[k + 1]], data[offsets[k]:offsets[k + 1]]) for k in range(len(part))]
        del back
        totals = np.concatenate(([0], np.cumsum(own.scores[rows]))) if len(rows) else np.zeros(1)
        costs, others = own.costs[rows] if len(rows) else rows, []
        for a, b, best in zip(bounds[:-1], bounds[1:], totals[bounds[1:]] - totals[bounds[:-1]], strict=True):
            # Only the segments whose second path costs least can differ in the n best.
            few = min(n_best - 1, b - a)
            near = a + np.argpartition(costs[a:b], few - 1)[:few] if few else []
            lists = [(int(k), own.recent_choices(data[starts[k]:ends[k]].tobytes(), tuple(ids[upto[k]:upto[k + 1]].tolist()), n_best)) for k in near]
            others.append([{"score": (best + gain) / 10_000, "changes": [
                {"first": upto[k] - upto[a], "last": upto[k + 1] - upto[a], "ids": new} for k, new in sorted(changes.items())]}
                for _, gain, changes in merged(lists, n_best)[1:]])
        return pa.RecordBatch.from_arrays(
            [doc_ids, pa.ListArray.from_arrays(upto[bounds].astype(np.int32), ids.astype(np.int32)), pa.array(exact, pa.bool_()),
             pa.array((totals[bounds[1:]] - totals[bounds[:-1]]) / 10_000), pa.array(others, type=kind)],
            names=["doc_id", "ids", "exact", "score", "alternatives"])

    return encode


def encoded(docs: DataFrame, model_file: str, n_best: int = 3) -> DataFrame:
    """``doc_id, ids, exact, score, alternatives`` for each row of ``docs`` (``doc_id``, ``text``;
    other columns are ignored).

    ``ids`` are those that the tokenizer itself gives, and ``score`` is the total of their scores. The ids of every text are
    decoded again, and ``exact`` tells whether that gave the same bytes. ``alternatives`` holds the
    next best ``n_best - 1`` segmentations, fewer if the text has no more, each as the changes that lead
    to it: pieces ``first`` to before ``last`` of ``ids`` become the given ones. First come those whose changed parts lack
    least to the best possible score. Null and empty texts have no pieces. As in SentencePiece, a space is put before the
    text, and characters outside the vocabulary become their bytes. The one difference is a literal "▁", which
    also becomes its bytes, or else it would come back as a space. The model file is read once, by the session's own process.
    """
    pieces = vocabulary(model_file)
    with open(model_file, "rb") as file:
        model = file.read()
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encoder(pieces, model, n_best), ENCODED)


def decoded(model_file: str):
    """A column function from piece ids back to the text."""
    speller = Speller(vocabulary(model_file))

    @F.arrow_udf(StringType())
    def decode(ids: pa.Array) -> pa.Array:
        out = []
        for own in ids:
            text = speller.spelled(own.values.to_numpy())[0].tobytes() if own.is_valid else b""
            out.append(text[1:].decode("utf-8", "replace"))
        return pa.array(out, type=pa.string())

    return decode


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Best segmentation and runners-up of every document's text."""
    return encoded(spark.read.parquet(f"{folder}/documents.parquet"), model_file or default_model())
