"""Token counts of texts under a SentencePiece model, without tokenizing every text.

No piece of such a vocabulary runs from a word into the space after it, so a text falls
into pre-tokens (spaces and the word behind them) that are split into pieces
independently. Each distinct pre-token of the corpus is split once; a text's count is
the sum over its pre-tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.llm.tables import stored, without
from shopsignal.llm.term_sums import add_term_sums
from shopsignal.llm.words import mix, split_words, text_slices

#: What the model writes for a space; in a text it means the same.
SPACE = "▁"


def pre_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int]], bytes, np.ndarray]:
    """Hashes of all pre-tokens, their spaces, their words' byte ranges in the data, and each text's bounds.

    The model puts a space before every text; it is counted with the first pre-token.
    """
    texts = pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), SPACE, " ")
    words = split_words(texts, b" ")
    begins, stops = words.offsets[:-1], words.offsets[1:]
    before = np.concatenate([[0], words.ends[:-1]])[: len(words.starts)]
    first = words.bounds[:-1][np.diff(words.bounds) > 0]
    before[first] = begins[np.diff(words.bounds) > 0] - 1
    last = np.where(np.diff(words.bounds) > 0, words.ends[np.maximum(words.bounds[1:] - 1, 0)] if len(words.ends) else 0, begins - 1)
    trailing = (stops > last) & (stops > begins)
    at = words.bounds[1:][trailing]
    spaces = np.insert(words.starts - before, at, (stops - last)[trailing])
    starts, ends = np.insert(words.starts, at, 0), np.insert(words.ends, at, 0)
    hashes = mix(np.insert(words.hashes, at, 0) + mix(spaces.astype(np.uint64)))
    bounds = words.bounds + np.concatenate([[0], np.cumsum(trailing)])
    return hashes, spaces, np.stack([starts, ends], 1), words.data.tobytes(), bounds


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        hashes, spaces, ranges, data, _ = pre_tokens(batch.column(0))
        _, first, times = np.unique(hashes, return_index=True, return_counts=True)
        found = [b" " * n + data[a:b] for n, (a, b) in zip(spaces[first].tolist(), ranges[first].tolist())]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()).cast(pa.string()), pa.array(times, pa.int64())], ["part", "times"])


def _split(model: bytes):
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        # A line break is never part of a longer piece: behind one, no space is added.
        extra = len(pieces.encode("\n"))
        for batch in batches:
            parts = batch.column(0).to_pylist()
            counts = [len(x) - extra for x in pieces.encode(["\n" + p for p in parts], num_threads=1)]
            # The space that begins every text is already in the pre-token.
            hashes, _, _, _, bounds = pre_tokens(pa.array([p[1:] for p in parts], pa.string()))
            single = np.diff(bounds) == 0
            terms = np.full(len(parts), mix(mix(np.array([1], np.uint64)))[0], np.uint64)
            terms[~single] = hashes[bounds[:-1][~single]]
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(counts, pa.int64()), batch.column(1)], ["term", "value", "times"])

    return split


def _terms(texts: pa.Array) -> list[np.ndarray]:
    hashes, _, _, _, bounds = pre_tokens(texts)
    return [hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:])]


def count_tokens(df: DataFrame, model: str, text: str = "text", limit: int = 4096) -> DataFrame:
    """Every column but the text, with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``model`` is the path of a SentencePiece model on the machine that starts the job.
    Counts are those of the library for the whole text, without begin and end marks. NULL
    and empty texts have no tokens; repeated rows are counted each. Existing columns of
    these names are replaced.
    """
    with open(model, "rb") as f:
        split = _split(f.read())
    df = without(df, *[c for c in ("n_bytes", "n_tokens", "over_limit") if c != text])
    parts = df.select(text).mapInArrow(_distinct, "part string, times long").groupBy("part").agg(F.sum("times").alias("times"))
    table = stored(parts.mapInArrow(split, "term long, value long, times long"), "pre-tokens")
    columns = [c for c in df.columns if c != text]
    rows = df.select(F.struct(F.lit(0), *columns).alias("_kept"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), F.col(text).alias("_text"))
    summed = add_term_sums(rows, "_text", table, _terms)
    tokens = F.col("total").cast("long")
    return summed.select(*[F.col(f"_kept.`{c}`") for c in columns], "n_bytes", tokens.alias("n_tokens"), (tokens > limit).alias("over_limit"))
