"""Toxicity of texts from a classifier that ignores who a text is about.

A text is toxic when some of its words are, however long it is: every word gets
a score from its affixes and itself, and the text's score is their smooth
maximum.  Weights are fitted to labelled texts.

Labelled data mentions some groups mostly in toxic texts, and a plain classifier
learns the groups instead of the insults.  Here every labelled text that names a
group is scored once more with the name swapped for another of its kind, and
the fit penalises the squared difference of the two scores.  Names of groups
thus lose their weight, and neutral mentions aren't taken for toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from reglens.llm.batches import parts
from reglens.llm.word_features import BITS, Words, affixes, cut_words

#: Terms that name people by the same trait, so that each can stand for another.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("gay", "straight", "lesbian", "bisexual"),
    ("transgender", "cisgender"), ("black", "white", "asian", "latino"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("immigrants", "natives"), ("disabled", "deaf", "blind"), ("old", "young"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("ausländer", "einheimische"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"), ("étrangers", "français"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"), ("extranjeros", "españoles"),
)
PREFIXES, SUFFIXES = (3, 4, 5), (4,)
#: Score of a word that nothing is known about.
UNKNOWN = -6.0


def swapped(text: str, terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> str:
    """``text`` with every identity term replaced by the next of its kind."""
    follower = {t: kind[(i + 1) % len(kind)] for kind in terms for i, t in enumerate(kind)}
    return re.sub(r"\w+", lambda m: follower.get(m[0].lower(), m[0]), text)


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def _word_scores(self, slots: np.ndarray) -> np.ndarray:
        return np.minimum(UNKNOWN + self.weights[slots].sum(axis=1), 30)

    def logits(self, words: Words, first: np.ndarray) -> np.ndarray:
        different, codes = words.distinct()
        force = np.exp(self._word_scores(affixes(different, PREFIXES, SUFFIXES)))[codes]
        return self.bias + np.log(_per_text(force, first) + np.exp(UNKNOWN))

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability of each text being toxic."""
        logits = [self.logits(*cut_words(texts[part])) for part in parts(texts)]
        return 1 / (1 + np.exp(-np.concatenate([*logits, np.empty(0)])))


def _per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))
    return np.maximum(sums[first[1:]] - sums[first[:-1]], 0)


def fit(texts: list[str], toxic: list[int], identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
        penalty: float = 1.0, rounds: int = 60, rate: float = 0.3) -> ToxicityModel:
    """Fit by adaptive gradient steps on logistic loss and the penalty."""
    model = ToxicityModel(np.zeros(1 << BITS), 0.0)
    if not texts:
        return model
    others = [swapped(t, identity_terms) for t in texts]
    pairs = [i for i, (a, b) in enumerate(zip(texts, others)) if a != b]
    words, first = cut_words([*texts, *[others[i] for i in pairs]])
    different, codes = words.distinct()
    slots = affixes(different, PREFIXES, SUFFIXES)
    truth, n = np.array(toxic, float), len(texts)
    text_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
    # Both labels weigh alike, whatever their shares in the sample.
    share = min(max(truth.mean(), 1 / (n + 1)), 1 - 1 / (n + 1))
    balance = np.where(truth == 1, 0.5 / share, 0.5 / (1 - share))
    seen_w, seen_b = np.full(1 << BITS, 1e-4), 1e-4
    for _ in range(rounds):
        force = np.exp(model._word_scores(slots))[codes]
        total = _per_text(force, first) + np.exp(UNKNOWN)
        logit = model.bias + np.log(total)
        error = np.zeros(len(logit))
        error[:n] = balance * (1 / (1 + np.exp(-logit[:n])) - truth)
        gap = 2 * penalty * (logit[pairs] - logit[n:])
        error[pairs] += gap
        error[n:] -= gap
        by_word = np.bincount(codes, error[text_of] * force / total[text_of], len(slots))
        slope = sum(np.bincount(c, by_word, 1 << BITS) for c in slots.T) + 1e-3 * model.weights
        seen_w += slope ** 2
        model.weights -= rate * slope / np.sqrt(seen_w)
        level = error[:n].sum()
        seen_b += level ** 2
        model.bias -= rate * level / np.sqrt(seen_b)
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000, sample_chars: int = 20_000,
                 id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                 identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS, penalty: float = 1.0) -> ToxicityModel:
    """Fit a model on a random sample of labelled documents.

    The sample has at most ``sample_rows`` texts of at most ``sample_chars``
    characters, which bounds what the driver holds.  Documents without a text or
    label are left out, and repeated rows count as often as they occur.  No
    labelled documents give a model that finds nothing toxic.

    ``identity_terms`` are the names of groups, in lower case, each beside others
    of its kind, and ``penalty`` is the weight of score changes when they are swapped.
    """
    labelled = labels.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("__id"), F.col(label_col).cast("int").alias("__toxic"))
    order = F.xxhash64(F.lit("sample"), "__id")
    drawn = labelled.orderBy(order, "__id").limit(2 * sample_rows)
    rows = (docs.where(F.length(text_col).between(1, sample_chars)).join(F.broadcast(drawn), F.col(id_col) == F.col("__id"))
                .select(text_col, "__toxic", order.alias("order")).orderBy("order", text_col).limit(sample_rows).collect())
    return fit([r[0] for r in rows], [r[1] for r in rows], identity_terms, penalty)


def with_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that the text is toxic, and
    ``predicted``, 1 from a half on.  NULL and empty texts get the score of a text
    without toxic words.  Columns of these names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.scores(texts.tolist()))

    return docs.withColumn("score", score(F.col(text_col))).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
