"""Language of texts from a linear-chain conditional random field over words.

Every word gets a label from its affixes, character trigrams and itself (the
lexicon), and from its neighbours through learned transitions, so that a text
that switches between languages is labelled word by word.  Marginals come from
the forward-backward recursions, over whole texts.

The model is fitted on a bounded sample of labelled texts.  Their words are
dealt into sequences that change language between runs of words, from which
the transitions learn how languages switch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from reglens.llm.batches import parts
from reglens.llm.word_features import BITS, SLICE, Words, affixes, cut_words, trigrams

UNDETERMINED = "und"
PREFIXES, SUFFIXES = (1, 2, 3, 4), (1, 2, 3, 4)
#: Words of a training sequence, and of the runs in one language that make it up.
SEQUENCE, RUN = 40, 20


@dataclass
class LanguageModel:
    """Learned labels, feature weights (slots by labels) and transitions."""

    labels: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, words: Words) -> np.ndarray:
        """Scores of each label for each word from the word alone."""
        words, codes = words.distinct()
        scores = np.zeros((len(words.start), len(self.labels)), np.float32)
        for low in range(0, len(scores), SLICE):
            part = words.take(slice(low, low + SLICE))
            slots, begins = trigrams(part)
            scores[low:low + SLICE] = np.add.reduceat(self.weights[slots], begins, axis=0)
            for column in affixes(part, PREFIXES, SUFFIXES).T:
                scores[low:low + SLICE] += self.weights[column]
        return scores[codes]

    def marginals(self, words: Words, first: np.ndarray) -> np.ndarray:
        """Probability of each label for each word, given the whole text.
        ``first`` has the number of each text's first word, and of all words."""
        own = _exponential(self.emissions(words))
        length = np.diff(first)
        order = np.argsort(-length, kind="stable")
        first, length = first[:-1][order], length[order]
        alive = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), side="left")
        step = np.exp(self.transitions).astype(np.float32)
        forward, backward = own.copy(), np.ones_like(own)
        for t, n in enumerate(alive):
            rows = first[:n] + t
            if t:
                forward[rows] *= forward[rows - 1] @ step
            forward[rows] /= forward[rows].sum(axis=1, keepdims=True)
        for t in range(len(alive) - 2, -1, -1):
            rows = first[:alive[t + 1]] + t
            back = (backward[rows + 1] * own[rows + 1]) @ step.T
            backward[rows] = back / back.sum(axis=1, keepdims=True)
        both = forward * backward
        return both / both.sum(axis=1, keepdims=True)

    def languages(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The language of each text and its share of the text's words, as the
        mean of their marginals.

        Texts of like length are worked on together, since the recursions take
        as many steps as the longest of them has words.
        """
        order = sorted(range(len(texts)), key=lambda i: len(texts[i] or ""))
        ordered = [texts[i] for i in order]
        found = {i: x for part in parts(ordered) for i, x in zip(order[part], self._languages(ordered[part]))}
        return [found[i][0] for i in range(len(texts))], [found[i][1] for i in range(len(texts))]

    def _languages(self, texts: list[str | None]) -> Iterator[tuple[str, float]]:
        words, first = cut_words(texts)
        sums = np.concatenate((np.zeros((1, len(self.labels))), np.cumsum(self.marginals(words, first), axis=0, dtype=np.float64)))
        share = (sums[first[1:]] - sums[first[:-1]]) / np.maximum(np.diff(first), 1)[:, None]
        best = share.argmax(axis=1)
        known = [bool(n) and _has_letter(t) for n, t in zip(np.diff(first), texts)]
        for s, b, k in zip(share, best, known):
            yield (self.labels[b], float(min(1.0, s[b]))) if k else (UNDETERMINED, 0.0)


def _has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def _exponential(scores: np.ndarray) -> np.ndarray:
    """exp of each row up to a factor, which no marginal depends on; bounded
    below so that no text can run out of possible labels."""
    return np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30)) if len(scores) else scores


def _dealt(first: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Numbers of the words as sequences by position: runs of words of one text,
    in random order, laid end to end and cut."""
    runs = [(a, min(a + RUN, end)) for begin, end in zip(first, first[1:]) for a in range(begin, end, RUN)]
    rng.shuffle(runs)
    laid = np.concatenate([np.arange(a, b) for a, b in runs])
    if len(laid) < SEQUENCE:
        laid = np.resize(laid, SEQUENCE)
    return laid[:len(laid) // SEQUENCE * SEQUENCE].reshape(-1, SEQUENCE)


def fit(texts: list[str], languages: list[str], rounds: int = 12, rate: float = 0.5) -> LanguageModel:
    """Maximise the likelihood of the labels by adaptive gradient steps."""
    labels = sorted(set(languages))
    n = len(labels)
    words, first = cut_words(texts)
    model = LanguageModel(labels, np.zeros((1 << BITS, n), np.float32), np.zeros((n, n)))
    if n < 2 or not len(words.start):
        return model
    truth = np.repeat([labels.index(x) for x in languages], np.diff(first))
    sequences = _dealt(first, np.random.default_rng(1))
    affix_slots, (tri_slots, begins) = affixes(words, PREFIXES, SUFFIXES), trigrams(words)
    tri_word = np.repeat(np.arange(len(words.start)), np.diff(np.append(begins, len(tri_slots))))
    seen_w, seen_t = np.full_like(model.weights, 1e-6), np.full((n, n), 1e-6)
    dealt_truth = truth[sequences]
    pairs = np.bincount((dealt_truth[:, :-1] * n + dealt_truth[:, 1:]).ravel(), minlength=n * n).reshape(n, n)
    for _ in range(rounds):
        own = _exponential(model.emissions(words))
        step = np.exp(model.transitions)
        forward, backward = own[sequences].astype(np.float64), np.ones((*sequences.shape, n))
        for t in range(SEQUENCE):
            if t:
                forward[:, t] *= forward[:, t - 1] @ step
            forward[:, t] /= forward[:, t].sum(axis=1, keepdims=True)
        expected = np.zeros((n, n))
        for t in range(SEQUENCE - 2, -1, -1):
            ahead = backward[:, t + 1] * own[sequences[:, t + 1]]
            joint = forward[:, t, :, None] * step * ahead[:, None, :]
            expected += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            backward[:, t] = ahead @ step.T
            backward[:, t] /= backward[:, t].sum(axis=1, keepdims=True)
        both = forward * backward
        error = np.zeros((len(words.start), n))
        error[sequences] = np.eye(n)[dealt_truth] - both / both.sum(axis=2, keepdims=True)
        slope = np.stack([sum((np.bincount(c, error[:, k], 1 << BITS) for c in affix_slots.T),
                              np.bincount(tri_slots, error[tri_word, k], 1 << BITS)) for k in range(n)], axis=1)
        seen_w += slope ** 2
        model.weights += (rate * slope / np.sqrt(seen_w)).astype(np.float32)
        seen_t += (pairs - expected) ** 2
        model.transitions += rate * (pairs - expected) / np.sqrt(seen_t)
    return model


def fit_languages(labelled: DataFrame, sample_rows: int = 800, sample_chars: int = 20_000, id_col: str = "doc_id",
                  text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit a model on a random sample of labelled documents.

    The sample has at most ``sample_rows`` texts of at most ``sample_chars``
    characters, which bounds what the driver holds; rows without text or
    language are left out.
    """
    usable = labelled.where(F.col(lang_col).isNotNull() & F.length(text_col).between(1, sample_chars)).select(
        text_col, lang_col, F.xxhash64(F.lit("sample"), id_col).alias("order"))
    # The last number drawn is found first, so that only the sample's texts travel.
    last = usable.select("order").orderBy("order").limit(sample_rows).agg(F.max("order")).first()[0]
    rows = usable.where(F.col("order") <= F.lit(last)).orderBy("order", text_col).limit(sample_rows).collect()
    return fit([r[0] for r in rows], [r[1] for r in rows])


def with_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, a learned language or ``und``, and ``score``,
    the share of the text's words in it (0 to 1).

    Texts that are NULL or have no letter are ``und`` with score 0, as is every
    text when the model knows no language.  Columns of these names are replaced.
    """
    if not model.labels:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            lang, score = shared.value.languages(texts.tolist())
            yield pd.DataFrame({"lang": lang, "score": score})

    found = docs.withColumn("__found", predict(F.col(text_col)))
    return found.withColumns({"lang_pred": F.col("__found.lang"), "score": F.col("__found.score")}).drop("__found")
