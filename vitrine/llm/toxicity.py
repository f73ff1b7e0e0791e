"""Toxicity scores by weak supervision.

Many weak voters look at a sample of documents: lists of common insults, patterns of style,
and word stems that stand out in documents labelled toxic, in any language. A generative
model of the votes estimates how often each voter fires on toxic and on other text and
which voters repeat each other. Its posterior labels train a linear classifier over words
and word stems, which scores every document.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.texts import id_and_text, map_texts, sliced, words_of

# Words that tend to insult, by theme. Each list votes once for a text.
LEXICONS = {
    "intellect": "stupid dumb dumbass brainless imbecile halfwit",
    "fool": "idiot idiots moron morons cretin",
    "worth": "worthless pathetic loser losers",
    "dirt": "trash garbage filth scum scumbag vermin",
    "disgust": "disgusting revolting repulsive vile",
    "ridicule": "clown clowns freak",
    "profanity": "bitch bastard asshole fuck fucking shit bullshit crap",
}
PATTERNS = {
    "shouting": re.compile(r"(?:\b[A-Z]{3,}\b\W+){6}"),
    "exclamations": re.compile(r"!!"),
    "addressed": re.compile(r"\b[Yy]ou(?:'re| are) (?:an?|so|such|nothing)\b"),
}
_LIST_OF = {word.encode(): k for k, words in enumerate(LEXICONS.values()) for word in words.split()}

# Documents that train the model, taken by hashed id: at most about so many with a label, and as many without.
TRAINING_ROWS = 20_000
# Words and stems that the classifier weighs, and how many of them become voters.
VOCABULARY = 300
STEM_VOTERS = 24
# Lengths of the stems, in bytes; a stem ends in * and stands for all words that begin with it.
STEM_BYTES = range(4, 9)
# Voters whose votes correlate beyond this within a class count as one.
MAX_CORRELATION = 0.3
# Share of people's labels that are taken to be right.
REVIEW_ACCURACY = 0.95
HELD_OUT_FOLDS = 5


def is_held_out(doc_id: Column) -> Column:
    """One document in five, by a checksum of its id, never takes part in training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_FOLDS == 0, F.lit(False))


def terms_of(text: str, lengths=STEM_BYTES) -> set[bytes]:
    """The distinct words of a text, and their stems of the given lengths."""
    words = set(words_of(text))
    return words.union(*({word[:n] + b"*" for word in words if len(word) >= n} for n in lengths))


class LabelModel:
    """Posterior chance of toxicity of every row of votes.

    Each voter fires with its own rate on toxic and on other text, estimated by
    expectation maximisation from the given first guess. A voter that does not fire
    abstains: insults of one language say nothing about texts in another. Only that no
    voter fires at all counts, as a vote of its own. Voters that still correlate within a
    class are grouped; those of a group that fire together count once, by their mean.
    ``reviewed`` holds the labels that people gave, 1 or 0, or 0.5 for rows without one:
    a further voter, which is right in ``REVIEW_ACCURACY`` of its votes.
    """

    def __init__(self, votes: np.ndarray, rates: np.ndarray, toxic_share: float, reviewed: np.ndarray, rounds: int = 20):
        self.votes, self.rates, self.share = votes.astype(float), rates, toxic_share
        self.review = (2 * reviewed - 1) * np.log(REVIEW_ACCURACY / (1 - REVIEW_ACCURACY))
        self.groups = np.eye(votes.shape[1])  # one row for each voter, one column for each group
        for _ in range(2):
            for _ in range(rounds):
                self.posterior = self._posterior()
                self.rates = firing_rates(self.votes, self.posterior)
            self.groups = self._correlated()
        self.posterior = self._posterior()

    def _posterior(self) -> np.ndarray:
        evidence = np.log(self.rates[1] / self.rates[0])
        by_group = (self.votes * evidence) @ self.groups / np.maximum(self.votes @ self.groups, 1)
        return sigmoid(np.log(self.share / (1 - self.share)) + by_group.sum(axis=1) + self.review)

    def _correlated(self) -> np.ndarray:
        group = np.arange(self.votes.shape[1])
        for weights in (1 - self.posterior, self.posterior):
            total = max(weights.sum(), 1e-9)
            centred = self.votes - weights @ self.votes / total
            covariance = (centred * weights[:, None]).T @ centred / total
            spread = np.sqrt(np.diag(covariance)).clip(1e-6)
            for a, b in combinations(range(len(group)), 2):
                if covariance[a, b] / spread[a] / spread[b] > MAX_CORRELATION:
                    group[group == group[b]] = group[a]
        return np.eye(len(group))[group]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def firing_rates(votes: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """How often each voter fires on other (row 0) and on toxic text (row 1), never quite 0 or 1."""
    overall = (votes.sum(axis=0) + 0.1) / (len(votes) + 1)
    return np.array([(w @ votes + overall) / (w.sum() + 1) for w in (1 - toxic, toxic)]).clip(1e-4, 1 - 1e-4)


def fit_linear(features: np.ndarray, target: np.ndarray, penalty: float = 1.0, steps: int = 15) -> np.ndarray:
    """Weights of a logistic regression on chances between 0 and 1; the last is the intercept."""
    x = np.column_stack([features, np.ones(len(features))]).astype(float)
    ridge = np.diag(np.r_[np.full(features.shape[1], penalty), 1e-3])
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ weights)
        curvature = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + ridge
        weights -= np.linalg.solve(curvature, x.T @ (p - target) + ridge @ weights)
    return weights


def telling_terms(labelled: DataFrame) -> list[bytes]:
    """Terms most tied to toxic documents, strongest first, from documents with a ``toxic`` label."""
    def count(batches):
        for batch in sliced(batches):
            n, toxic = Counter(), Counter()
            for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                terms = terms_of(text)
                n.update(terms)
                if label:
                    toxic.update(terms)
            yield pa.RecordBatch.from_arrays([pa.array(toxic, pa.binary()), pa.array([n[t] for t in toxic], pa.int64()),
                                              pa.array(toxic.values(), pa.int64())], names=["term", "n", "toxic"])
            rest = [t for t in n if t not in toxic]
            yield pa.RecordBatch.from_arrays([pa.array(rest, pa.binary()), pa.array([n[t] for t in rest], pa.int64()),
                                              pa.array([0] * len(rest), pa.int64())], names=["term", "n", "toxic"])

    share = labelled.agg(F.avg("toxic")).first()[0] or 0.0
    counts = labelled.mapInArrow(count, "term binary, n bigint, toxic bigint").groupBy("term").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    surplus = (F.col("toxic") - share * F.col("n")) / F.sqrt("n")  # in proportion to standard errors
    # Of stems of the same words, the shortest stands for all.
    top = counts.where("toxic >= 3").orderBy(F.desc(surplus), F.length("term"), "term").limit(VOCABULARY)
    return [bytes(row.term) for row in top.collect()]


def choose_voters(present: np.ndarray, toxic: np.ndarray) -> list[int]:
    """Terms, strongest first, that mostly occur in toxic rows and add toxic rows no earlier one has."""
    chosen, covered = [], np.zeros(len(toxic), dtype=bool)
    for k in range(present.shape[1]):
        hits = present[:, k] & toxic
        if 2 * hits.sum() >= present[:, k].sum() and 3 * (hits & ~covered).sum() >= max(hits.sum(), 1):
            chosen.append(k)
            covered |= hits
        if len(chosen) == STEM_VOTERS:
            break
    return chosen


def training_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts to learn from and their ``toxic`` labels, NULL where nobody gave one.

    Labelled and other documents are sampled apart, each up to about ``TRAINING_ROWS``, so
    that a few labels in a large corpus all count. Rows are chosen by a hash of all their
    columns, so that many rows without an id are sampled like any others.
    """
    def chosen(df, total):
        share = int(10 ** 12 * min(1, TRAINING_ROWS / max(total, 1)))
        return df.where(~is_held_out(F.col("doc_id")) & (F.pmod(F.xxhash64(*df.columns), F.lit(10 ** 12)) < share))

    texts, ids = id_and_text(docs), docs.select("doc_id")
    known = (labels.where(F.col("toxic").isNotNull() & ~is_held_out(F.col("doc_id"))).groupBy("doc_id")
             .agg(F.max("toxic").alias("toxic")).join(ids, "doc_id", "left_semi"))
    labelled = texts.join(F.broadcast(chosen(known, known.count())), "doc_id")
    others = chosen(texts, docs.count()).join(known.select("doc_id"), "doc_id", "left_anti")
    return labelled.select("text", "toxic").unionByName(others.select("text"), allowMissingColumns=True)


def learn_terms(docs: DataFrame, labels: DataFrame) -> tuple[dict[bytes, float], float]:
    """Weights of terms, and the intercept, from a sample of bounded size."""
    sample = training_sample(docs, labels)
    terms = telling_terms(sample.where("toxic IS NOT NULL"))
    if not terms:
        return {}, -5.0
    place, n_lists = {term: k for k, term in enumerate(terms)}, len(LEXICONS)

    def look(batches):
        for batch in sliced(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                found = terms_of(text)
                lists = {_LIST_OF[word] for word in _LIST_OF.keys() & found}
                styles = {n_lists + k for k, p in enumerate(PATTERNS.values()) if p.search(text)}
                rows.append(([place[t] for t in place.keys() & found], sorted(lists | styles)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.list_(pa.int32())), pa.array([r[1] for r in rows], pa.list_(pa.int32())),
                 batch.column("toxic").cast(pa.float64())], names=["terms", "fired", "toxic"])

    rows = sample.mapInArrow(look, "terms array<int>, fired array<int>, toxic double").collect()
    present = np.zeros((len(rows), len(terms)), dtype=bool)
    fired = np.zeros((len(rows), n_lists + len(PATTERNS)), dtype=bool)
    for k, row in enumerate(rows):
        present[k, row.terms] = True
        fired[k, row.fired] = True
    labelled = np.array([row.toxic is not None for row in rows])
    toxic = np.array([row.toxic or 0.0 for row in rows])
    stems = choose_voters(present[labelled], toxic[labelled] > 0)
    votes = np.column_stack([fired, present[:, stems]])
    votes = np.column_stack([votes, ~votes.any(axis=1)])
    guess = firing_rates(votes[labelled].astype(float), toxic[labelled])
    share = float(np.clip(toxic[labelled].mean(), 0.001, 0.5))
    weights = fit_linear(present, LabelModel(votes, guess, share, np.where(labelled, toxic, 0.5)).posterior)
    return dict(zip(terms, weights[:-1].tolist())), float(weights[-1])


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: held_out, score (0 to 1, higher is more likely toxic) and predicted (score >= 0.5).

    Scores come from the words of the text alone. Labels are learned only from documents
    that are not held out. NULL and empty texts get the score of a text without telling
    words; repeated rows are scored alike; rows with a NULL id are never held out. With no
    toxic labels all scores are near 0.
    """
    weights, intercept = learn_terms(docs, labels)
    lengths = sorted({len(term) - 1 for term in weights if term.endswith(b"*")})

    def score(batches):
        for batch in sliced(batches):
            sums = [intercept + sum(weights[t] for t in sorted(weights.keys() & terms_of(text, lengths)))
                    for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(sigmoid(np.array(sums)))],
                                             names=["doc", "score"])

    return map_texts(docs, score, "score double").select(
        "doc.doc_id", is_held_out(F.col("doc.doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
