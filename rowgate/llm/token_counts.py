"""Token counts without encoding every text: most words are one token, and that is proved beforehand.

When the model is loaded, each vocabulary string that starts a word is encoded alone. Those that come
back as one token are kept: wherever such a word stands between spaces, it counts one. Only the other
words are merged, each distinct one once. The counts equal those of the library, because no vocabulary
string reaches over a space (see ``sentencepiece_text``).

Null and empty texts count zero tokens.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.llm import sentencepiece_text as S
from rowgate.llm import text_arrays as T


class _Merged(dict):
    """Token counts of words; a word that is missing is merged by the library."""

    def __init__(self, model: S.Model, whole: set[str]) -> None:
        self.model, self.whole = model, whole
        super().__init__(dict.fromkeys(whole, 1))

    def __missing__(self, word: str) -> int:
        if len(self) > len(self.whole) + S.MEMORY:
            self.clear()
            self.update(dict.fromkeys(self.whole, 1))
        self[word] = n = len(self.model.merge.encode(S.SPACE + word))
        return n


def whole_words(model: S.Model) -> set[str]:
    """Vocabulary strings, without their space mark, that encode alone as exactly one token."""
    named = {x: i for i, x in enumerate(model.names) if x.startswith(S.SPACE) and not x.startswith(S.SPACE * 2) and len(x) > 1}
    return {x[1:] for (x, i), ids in zip(named.items(), model.merge.encode(list(named)), strict=True) if ids == [i]}


@lru_cache(2)
def _counter(path: str) -> _Merged:
    model = S.model(path)
    return _Merged(model, whole_words(model))


def count(text: str, counts: _Merged) -> int:
    """Tokens of one text."""
    model = counts.model
    if not (model.separable and model.normalise.plain) or S.SPACE in text or "  " in text or text[:1] in ("", " ") or text[-1] == " ":
        marked = model.normalise(text)[0].decode() if not model.normalise.plain else (S.SPACE + text.replace(" ", S.SPACE)) * bool(text)
        return sum(counts[w[1:]] if w[:1] == S.SPACE and w[1:2] != S.SPACE and len(w) > 1 and model.separable else len(model.merge.encode(w)) for w in model.words(marked))
    return sum(map(counts.__getitem__, text.split(" ")))


def count_tokens(docs: DataFrame, model_file: str | None = None, text: str = "text", limit: int = 4096) -> DataFrame:
    """``docs`` without its text but with n_bytes, n_tokens and over_limit (more than ``limit`` tokens).

    Columns of ``docs`` that bear one of the new names are replaced.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    names = ["n_bytes", "n_tokens", "over_limit"]
    kept = [c for c in docs.columns if c != text and c not in names]
    schema = docs.select(*kept, F.lit(0).cast("long").alias(names[0]), F.lit(0).cast("long").alias(names[1]), F.lit(True).alias(names[2])).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _counter(path)
        for batch in batches:
            tokens = np.fromiter((count(x.as_py() or "", counts) for x in batch.column(text)), np.int64, batch.num_rows)
            size = np.diff(T.text_bytes(batch.column(text))[1])
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [pa.array(size), pa.array(tokens), pa.array(tokens > limit)], names=kept + names)

    return docs.select(*kept, text).mapInArrow(run, schema)
