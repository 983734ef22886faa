"""Toxicity scores by weak supervision.

Many weak voters look at each text: words of a mined lexicon, and patterns (shared word
beginnings). A generative label model estimates by expectation-maximisation how often
each voter fires on toxic and on clean texts, treats the given labels as one more
fallible voter, and discounts voters that fire together. A linear classifier is trained
on the model's posterior labels and scores every text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.arrow_text import as_text, coded, owners_of, sliced, words_of
from tarmac.sources.tables import read_table

#: At most this many labelled rows of each label are learned from, the same ones in every run.
SAMPLE_PER_LABEL = 20_000
VOTERS = 400
PREFIX = 4
#: A voter fires in at least this many toxic texts, and this many times as often as in clean ones.
LEAST_TEXTS, LEAST_RATIO = 5, 15
_EDGES = ".,;:!?\"'()[]{}<>*#$%&|-_~`"


def _cues(word: str) -> tuple[str, ...]:
    """What voters may look for in a word: the word itself and its beginning."""
    plain = word.strip(_EDGES).lower()
    return (plain, plain[:PREFIX] + "*") if len(plain) > PREFIX else (plain,) if plain else ()


def _fired(texts: pa.Array, voters: dict[str, int]) -> np.ndarray:
    """Distinct pairs (text, voter) in order."""
    words, edges = words_of(texts)
    codes, distinct = coded(words)
    hits = [(k, voters[c]) for k, word in enumerate(distinct.to_pylist()) for c in _cues(word)
            if c in voters]
    if not hits:
        return np.zeros((0, 2), np.int64)
    hits = np.array(hits)
    first = np.searchsorted(hits[:, 0], np.arange(len(distinct) + 1))
    counts = np.diff(first)[codes]
    found = np.flatnonzero(counts)
    owner = owners_of(edges)[found]
    width = counts[found]
    inner = np.arange(int(width.sum())) - np.repeat(np.cumsum(width) - width, width)
    pairs = np.stack([np.repeat(owner, width), hits[np.repeat(first[codes[found]], width) + inner, 1]], 1)
    return np.unique(pairs, axis=0)


def _count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            counts[toxic].update({c for w in set((text or "").split()) for c in _cues(w)})
    cues = [*counts[0].keys() | counts[1].keys()]
    yield pa.RecordBatch.from_arrays(
        [pa.array(cues, pa.string()), *(pa.array([n[c] for c in cues], pa.int64()) for n in counts)],
        names=["cue", "clean", "toxic"])


@dataclass(frozen=True)
class ToxicityModel:
    """Voters, their weights in the linear classifier, and its bias."""

    voters: dict[str, int]
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        pairs = _fired(texts, self.voters)
        total = np.bincount(pairs[:, 0], self.weights[pairs[:, 1]], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(total + self.bias, -30, 30)))


def posterior_labels(fired: np.ndarray, labels: np.ndarray, steps: int = 25) -> np.ndarray:
    """How likely each row is toxic, by the label model.

    ``fired``: a row per text, a column per voter. ``labels`` start the estimate and then
    count as a voter whose own reliability is estimated.
    """
    votes = np.column_stack([fired, labels]).astype(float)
    belief = np.where(labels > 0, 0.95, 0.05)
    discount = np.ones(votes.shape[1])
    for step in range(steps):
        prior = np.clip(belief.mean(), 1e-4, 1 - 1e-4)
        rates = [np.clip((w @ votes + 0.1) / (w.sum() + 1), 1e-4, 1 - 1e-4) for w in (1 - belief, belief)]
        if step == 2:  # voters that fire together beyond what the label explains share their say
            rest = votes - np.outer(1 - belief, rates[0]) - np.outer(belief, rates[1])
            rest /= np.maximum(rest.std(axis=0), 1e-9)
            together = np.clip(rest.T @ rest / len(rest) - 0.05, 0, 1)
            np.fill_diagonal(together, 0)
            discount = 1 / (1 + together.sum(axis=1))
        present, absent = (np.log(f(rates[1])) - np.log(f(rates[0])) for f in (lambda r: r, lambda r: 1 - r))
        odds = np.log(prior / (1 - prior)) + votes @ (discount * present) + (1 - votes) @ (discount * absent)
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return belief


def _linear(x: np.ndarray, target: np.ndarray, ridge: float = 1.0, steps: int = 15) -> np.ndarray:
    """Logistic regression on soft labels by Newton's method; the last weight is the bias."""
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - target) + penalty * w
        curve = (x * np.maximum(p * (1 - p), 1e-6)[:, None]).T @ x + np.diag(penalty)
        w -= np.linalg.solve(curve, slope)
    return w


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """Mine voters, fit the label model and train the classifier on labelled documents.

    ``labels`` holds doc_id and toxic (0 or 1). Without toxic rows every text scores near 0.
    """
    chosen = None
    for toxic in (0, 1):
        part = (labels.where(F.col("toxic") == toxic).select("doc_id", F.col("toxic").cast("int"))
                .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
        chosen = part if chosen is None else chosen.unionByName(part)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    sizes = {r["toxic"]: r["count"] for r in chosen.groupBy("toxic").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    ratio = (F.col("toxic") / max(1, toxic)) / ((F.col("clean") + 0.5) / max(1, clean))
    mined = (rows.mapInArrow(_count_cues, "cue string, clean long, toxic long")
             .groupBy("cue").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
             .where((F.col("toxic") >= LEAST_TEXTS) & (ratio >= LEAST_RATIO))
             .orderBy(-F.col("toxic") * F.log(ratio), "cue").limit(VOTERS).collect())
    voters = {r["cue"]: k for k, r in enumerate(mined)}
    if not voters:
        return ToxicityModel({}, np.zeros(1), float(np.log((toxic + 0.5) / (clean + toxic + 1))))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            pairs = _fired(as_text(batch.column("text")), voters)
            edges = np.searchsorted(pairs[:, 0], np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(edges, pa.array(pairs[:, 1], pa.int32())), batch.column("toxic")],
                names=["fired", "toxic"])

    votes = rows.mapInArrow(vote, "fired array<int>, toxic int").toPandas()
    fired = np.zeros((len(votes), len(voters)), np.float32)
    for k, hits in enumerate(votes["fired"]):
        fired[k, hits] = 1
    weights = _linear(fired, posterior_labels(fired, votes["toxic"].to_numpy()))
    return ToxicityModel(voters, weights[:-1], float(weights[-1]))


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)``: how likely each whole text is toxic, from 0 to 1; null texts count as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.scores(as_text(batch.column("text"))))],
                names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def held_out() -> Column:
    """A fifth of the documents, by a checksum of their id, is never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of every document, learned from the labels of those not held out."""
    docs = read_table(spark, root, "documents")
    model = train(docs, read_table(spark, root, "labels").where(~held_out()))
    return score_texts(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
