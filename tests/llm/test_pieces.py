import random
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from riskatlas.llm.pieces import decoded, default_model, document_pieces, encoded, encoder, vocabulary

TEXTS = [None, "", " ", "a", "The house, the house.", "  two  spaces ", "tab\tnew\nline", "naïve 漢字 😀 ѣ", "x.y-z", "=" * 700,
         "z" * 3000, "▁ literal", "The house, the house."]


def every_path(text, pieces):
    """Scores and ids of all segmentations, by recursion."""
    if not text:
        return [(0, [])]
    return [(score + rest, [k, *ids]) for piece, (k, score) in pieces.items() if text.startswith(piece)
            for rest, ids in every_path(text[len(piece):], pieces)]


def changed(row, alternative):
    ids = list(row.ids)
    for c in reversed(alternative.changes):
        ids[c.first:c.last] = c.ids
    return ids


def test_runners_up_equal_all_paths_in_order(spark):
    """Each text is given in the parts that no piece goes across."""
    pieces = {p: (k, s) for p, k, s in vocabulary(default_model())}
    score = {k: s for k, s in pieces.values()}
    texts = [["ab"], ["the", "."], ["to", " be"], ["a", ".", "b", ".", "c"], ["houses"], ["Reorea"]]
    docs = spark.createDataFrame([(k, "".join(parts)) for k, parts in enumerate(texts)], "doc_id long, text string")
    for row in encoded(docs, default_model(), n_best=6).collect():
        own = tuple(row.ids)
        choices = []
        for k, part in enumerate(texts[row.doc_id]):
            paths = every_path(f"{' ' if k == 0 else ''}{part}".encode(), pieces)
            best = max(s for s, _ in paths)
            choices.append([(best - s, tuple(ids)) for s, ids in paths])
        joined = lambda path: sum((ids for _, ids in path), ())
        first = next(path for path in product(*choices) if joined(path) == own)
        # What the tokenizer chose costs nothing.
        costs = {joined(path): sum(c for (c, ids), (_, chosen) in zip(path, first, strict=True) if ids != chosen) for path in product(*choices)}
        others = [tuple(changed(row, a)) for a in row.alternatives]
        assert own not in others and len(set(others)) == len(others)
        assert [costs[x] for x in others] == sorted(c for ids, c in costs.items() if ids != own)[:5]
        assert [a.score for a in row.alternatives] == pytest.approx([sum(score[k] for k in x) / 10_000 for x in others])


def test_ids_are_those_of_the_tokenizer(spark, medium):
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=default_model())
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text").collect()}
    docs |= {-1 - k: t for k, t in enumerate(TEXTS) if "▁" not in (t or "")}
    rows = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    assert {r.doc_id: r.ids for r in encoded(rows, default_model()).select("doc_id", "ids").collect()} == {k: tokenizer.encode(t or "") for k, t in docs.items()}


def test_exact_round_trip(spark):
    rng = random.Random(6)
    texts = TEXTS + ["".join(rng.choice("abcé .,\n漢😀TH") for _ in range(rng.randrange(80))) for _ in range(200)]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, ids int")
    got = encoded(docs, default_model()).withColumn("back", decoded(default_model())("ids")).collect()
    assert {r.doc_id: r.back for r in got} == {k: t or "" for k, t in enumerate(texts)}
    assert encoded(docs.limit(0), default_model()).count() == 0


def test_every_text_is_decoded_and_compared(spark, small):
    assert [r.exact for r in document_pieces(spark, small).select("exact").distinct().collect()] == [True]
    # A vocabulary made up for the test: the piece "b" is spelled wrongly.
    pieces = tuple((b"?" if piece == b"b" else piece, k, score) for piece, k, score in vocabulary(default_model()) if piece != b"?")
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2, 3, 4], "text": ["a a", "\nb", None, "aca"]})
    model = Path(default_model()).read_bytes()
    assert [x for b in encoder(pieces, model, 1)(iter([batch])) for x in b["exact"].to_pylist()] == [True, False, True, True]


def test_whole_corpus_round_trip(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    back = document_pieces(spark, medium).select("doc_id", decoded(default_model())("ids").alias("back"))
    assert docs.join(back, "doc_id").where(~F.coalesce("text", F.lit("")).eqNullSafe(F.col("back"))).count() == 0
