"""Language identification by unigram piece models that sum over all segmentations.

Every language gives each piece of a fixed public vocabulary a probability. The probability of a
word is the sum over all ways to cut it into pieces, found by a forward pass over its letters; a
text is scored by the sum of its words' log probabilities plus the language's share of the sample.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from uuid import uuid4

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltrace.llm.common import class_counts, sample_per_class

#: What a text without letters, or no text at all, is called.
UNDETERMINED = "und"
#: The mark that the vocabulary puts in front of a word.
WORD_START = "▁"


@lru_cache(1)
def _vocabulary(model: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model)


@dataclass(frozen=True, eq=False)
class PieceModels:
    """``log_prior`` by language and ``probability`` by piece and language.

    Row 0 of ``probability`` is zero, for letters that form no piece; row 1 is for a single letter
    that is no piece by itself, so every word has a segmentation.
    """

    languages: list[str]
    log_prior: np.ndarray
    rows: dict[str, int]
    probability: np.ndarray
    name: str = field(default_factory=lambda: uuid4().hex)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, PieceModels) and self.name == other.name

    def __hash__(self) -> int:
        return hash(self.name)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language."""
        out, by_length = np.empty((len(words), len(self.languages))), defaultdict(list)
        for i, word in enumerate(words):
            by_length[len(word)].append(i)
        longest, row = max(map(len, self.rows), default=1), self.rows.get
        for length, places in by_length.items():
            group = [WORD_START + words[i] for i in places]
            length += 1
            ahead = [np.zeros((len(group), len(self.languages))) for _ in range(longest + 1)]
            ahead[0][:] = 1.0
            scale = np.zeros((len(group), 1))
            for start in range(length):
                here = ahead.pop(0)
                ahead.append(np.zeros_like(here))
                if start % 16 == 15:  # keep long words within the range of a float
                    top = here.max(axis=1, keepdims=True)
                    here = here / top
                    ahead = [a / top for a in ahead]
                    scale += np.log(top)
                for size in range(1, min(longest, length - start) + 1):
                    pieces = [row(w[start : start + size], size == 1) for w in group]
                    if any(pieces):
                        ahead[size - 1] += here * self.probability[pieces]
            out[places] = np.log(ahead[0]) + scale
        return out


class Identifier:
    """Scores whole texts and remembers the scores of up to ``limit`` words."""

    def __init__(self, models: PieceModels, limit: int = 400_000):
        self.models, self.limit = models, limit
        self.known: dict[str, int] = {}
        self.scores = np.empty((0, len(models.languages)))

    def learn(self, texts: list[str | None]) -> None:
        """Score the new words of many texts together, which is far faster than text by text."""
        new = list({w for t in texts if t for w in t.lower().split()}.difference(self.known))
        if len(self.known) + len(new) > self.limit:
            self.known, self.scores = {}, self.scores[:0]
            new = list({w for t in texts if t for w in t.lower().split()})
        if new:
            self.known.update(zip(new, range(len(self.scores), len(self.scores) + len(new)), strict=True))
            self.scores = np.concatenate([self.scores, self.models.word_scores(new)])

    def text_scores(self, text: str) -> np.ndarray:
        """Log probability of a text, whose words are learned, in each language."""
        words = text.lower().split()
        places = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        return self.scores[places].sum(axis=0) + self.models.log_prior

    def identify(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability among all of them."""
        if not text or not self.models.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        scores = self.text_scores(text)
        best = int(scores.argmax())
        return self.models.languages[best], float(1 / np.exp(scores - scores[best]).sum())


def fit(docs: DataFrame, vocabulary: bytes, docs_per_language: int = 3000, smoothing: float = 0.1) -> PieceModels:
    """Piece probabilities from ``docs`` (doc_id, text, lang) for a SentencePiece model's vocabulary.

    About ``docs_per_language`` documents of each language are read, chosen by a hash of doc_id.
    The languages' shares are those among all of ``docs``. Rows with a null text or lang teach nothing. Without any, every text is undetermined.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = _vocabulary(vocabulary)
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                ids = pieces.encode([t.lower() for t in texts], num_threads=1)
                counts = np.bincount(np.concatenate([np.asarray(i, np.int64) for i in ids]), minlength=1)
                used = np.flatnonzero(counts)
                yield pd.DataFrame({"lang": lang, "piece": used, "n": counts[used]})

    learning = docs.where(F.col("text").isNotNull())
    sizes = class_counts(learning, "lang")
    sample = sample_per_class(learning, "lang", "doc_id", docs_per_language, sizes)
    # At most one row for each language and piece of the vocabulary reaches the driver.
    counted = sample.select("lang", "text").mapInPandas(count, "lang string, piece int, n long")
    totals = counted.groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
    totals["docs"] = totals["lang"].map(sizes).where(~totals["lang"].duplicated(), 0)
    return from_counts(totals, _vocabulary(vocabulary), smoothing)


def from_counts(totals: pd.DataFrame, vocabulary, smoothing: float = 0.1) -> PieceModels:
    """Models from how often each piece (its id) occurs in each language's documents."""
    languages = sorted(totals["lang"].unique())
    ids = [i for i in range(vocabulary.vocab_size()) if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i))]
    rows = {vocabulary.id_to_piece(i): r for r, i in enumerate(ids, 2)}
    place = dict(zip(ids, range(2, len(ids) + 2), strict=True))
    counts = np.full((len(ids) + 2, len(languages)), smoothing)
    for lang, piece, n in zip(totals["lang"], totals["piece"], totals["n"], strict=True):
        counts[place.get(piece, 1), languages.index(lang)] += n if piece in place else 0
    probability = counts / counts.sum(axis=0)
    probability[0] = 0
    probability[1] = probability[1:].min() if languages else 0
    docs = totals.groupby("lang")["docs"].sum().reindex(languages).to_numpy(float)
    return PieceModels(languages, np.log(docs / docs.sum()) if languages else docs, rows, probability)


def language(text: Column, models: PieceModels) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1) for a text column, over whole texts.

    A null text and one without a letter are ``und`` with score 0.
    """
    @F.pandas_udf("lang string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        identifier, found = _identifier(models), []
        for i in range(0, len(texts), 500):
            part = texts.iloc[i : i + 500].tolist()
            identifier.learn(part)
            found += map(identifier.identify, part)
        return pd.DataFrame(found, columns=["lang", "score"])

    return identify(text)


@lru_cache(1)
def _identifier(models: PieceModels) -> Identifier:
    """Kept by a worker for its next tasks."""
    return Identifier(models)
