"""Toxicity scores by weak supervision.

1. *Voters.* Words, word beginnings and shapes of a text (its length, and how much of
   it is capitals, digits, symbols or repeated words) that are more frequent in toxic or in clean texts are
   found in the labelled documents and dealt to many lexicon voters (whole words) and
   pattern voters (the others). A general list of insults and the annotators vote too.
2. *Label model.* A generative model with one hidden label per document
   estimates how often each voter fires on toxic and on clean documents, and how
   far voters repeat each other, without treating any single one as the truth.
3. *Classifier.* A logistic regression on the same features is trained on the mean of
   the label model's posterior and the annotators' labels, and scores every text.
"""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdline.llm.arrow_text import byte_slices, text_column
from herdline.operators.joins import checked_broadcast
from herdline.session import reliable_checkpoint
from herdline.sources.tables import read_table

#: Common English insults, for documents that nobody labelled.
INSULTS = (
    "bastard", "bitch", "clown", "cretin", "disgusting", "dumbass", "filth", "garbage", "idiot", "imbecile",
    "jerk", "loser", "moron", "pathetic", "pig", "scum", "shit", "stupid", "trash", "vermin", "worthless",
)
BEGINNINGS = (5, 6, 7)
REMEMBERED_WORDS = 300_000
_WORD = regex.compile(r"\p{L}+")
_KINDS = {"capitals": r"\p{Lu}", "digits": r"\p{Nd}", "symbols": r"[^\pL\pM\pN\s]"}


def word_features(word: str) -> list[str]:
    """The word and its beginnings, these marked with ``*``."""
    return [word, *(word[:n] + "*" for n in BEGINNINGS if len(word) > n)]


@dataclasses.dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    bias: float


def shape_features(texts: pa.Array, words: list[list[str]]) -> list[list[str]]:
    """For each text its length and its shares of some kinds of characters and of repeated ``words``, in steps of a factor of two."""
    lengths = pc.utf8_length(texts).to_numpy(zero_copy_only=False)
    counts = [pc.count_substring_regex(texts, pattern).to_numpy(zero_copy_only=False) for pattern in _KINDS.values()]
    step = lambda part, whole: int(1000 * part // max(1, whole)).bit_length()
    return [
        [f"length {int(n).bit_length()}*", f"repeats {step(len(found) - len(set(found)), len(found))}*"]
        + [f"{kind} {step(count[i], n)}*" for kind, count in zip(_KINDS, counts)]
        for i, (n, found) in enumerate(zip(lengths, words, strict=True))
    ]


def _features(texts: pa.Array) -> list[set[str]]:
    words = [_WORD.findall(t.lower()) for t in texts.to_pylist()]
    return [{*shapes, *(f for w in set(found) for f in word_features(w))} for found, shapes in zip(words, shape_features(texts, words))]


def draw_labelled(labels: DataFrame, max_documents: int, id_col: str = "doc_id") -> DataFrame:
    """About ``max_documents`` of ``labels`` (``id_col``, ``toxic`` 0 or 1) at most, half of them toxic if there are as many.

    The draw depends on a hash of the ID only, so drawing again changes nothing.
    """
    sizes = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    share = F.when(F.col("toxic") == 1, max_documents / 2 / max(1, toxic)).otherwise((max_documents - min(toxic, max_documents / 2)) / max(1, clean))
    return labels.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < share * 1_000_000)


def informative_features(rows: DataFrame, n_toxic: int, n_clean: int, limit: int) -> dict[str, bool]:
    """Of ``rows`` (``text``, ``toxic``), the features most typical of toxic or of clean texts, at most ``limit``, and whether of toxic ones.

    Rare features count if they are much more frequent in toxic texts, others if chance hardly explains the difference.
    """

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in byte_slices(whole, "text")):
            counts: dict[str, list[int]] = {}
            for found, toxic in zip(_features(batch.column("text")), batch.column("toxic").to_pylist()):
                for f in found:
                    counts.setdefault(f, [0, 0])[toxic] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(counts), pa.string()), *(pa.array([c[k] for c in counts.values()], pa.int64()) for k in (1, 0))],
                ["feature", "toxic", "clean"],
            )

    counts = rows.mapInArrow(explode, "feature string, toxic bigint, clean bigint").groupBy("feature")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where("toxic + clean >= 2")
    in_toxic = (F.col("toxic") + 0.5) / (n_toxic + 1)
    in_clean = (F.col("clean") + 0.5) / (n_clean + 1)
    surplus = (in_toxic - in_clean) / F.sqrt(in_toxic / (n_toxic + 1) + in_clean / (n_clean + 1))
    telling = ((F.col("toxic") >= 2) & (in_toxic > 3 * in_clean)) | (F.abs(surplus) > 4)
    best = counts.where(telling).orderBy(F.abs(surplus).desc(), "feature").limit(limit)
    return {r.feature: r.surplus > 0 for r in best.select("feature", surplus.alias("surplus")).collect()}


def label_posterior(votes: np.ndarray, prior: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Probability that each document is toxic, from its row of ``votes`` (1 fired, 0 not, NaN absent).

    Expectation maximisation over the voters' rates of firing on toxic and on
    clean documents, started from ``prior``. Within each label, a voter that is
    correlated with others counts for as much less as they repeat it.
    """
    present = ~np.isnan(votes)
    fired = np.where(present, votes, 0.0)
    posterior = prior.copy()
    for _ in range(rounds):
        rates, spare = [], np.zeros_like(fired)
        for weight in (posterior, 1 - posterior):
            seen = weight @ present + 2
            rate = (weight @ fired + np.where(weight is posterior, 1.0, 0.2)) / seen
            rates.append(np.clip(rate, 1e-3, 1 - 1e-3))
            spare += weight[:, None] * np.where(present, fired - rates[-1], 0.0)
        norm = np.sqrt((spare**2).sum(axis=0)) + 1e-9
        repeated = np.clip((spare.T @ spare) / np.outer(norm, norm), 0, 1)
        worth = 1 / repeated.sum(axis=1).clip(1)
        odds = fired * np.log(rates[0] / rates[1]) + (present - fired) * np.log((1 - rates[0]) / (1 - rates[1]))
        share = np.clip(posterior.mean(), 1e-3, 1 - 1e-3)
        total = math.log(share / (1 - share)) + odds @ worth
        new = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        if np.abs(new - posterior).max() < 1e-4:
            return new
        posterior = new
    return posterior


def _logistic_regression(x: np.ndarray, y: np.ndarray, toxic_weight: float, ridge: float = 0.05) -> np.ndarray:
    """Newton's method on soft labels; the last weight is the bias."""
    worth = 1 + (toxic_weight - 1) * y
    x = np.hstack([x, np.ones((len(x), 1))])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(15):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (worth * p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, x.T @ (worth * (y - p)) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return w


def fit_toxicity_model(
    labelled: DataFrame,
    max_documents: int = 12_000,
    max_features: int = 500,
    voters_of_a_kind: int = 8,
    toxic_weight: float = 4.0,
    id_col: str = "doc_id",
) -> ToxicityModel:
    """Learn from ``labelled`` (``id_col``, ``text``, ``toxic`` 0 or 1); rows without a label are passed over.

    The voters and the classifier learn from the documents that ``draw_labelled``
    takes, and telling features are those that are more frequent among its toxic ones
    than among its clean ones, or the other way round. Missing a toxic document costs the classifier
    ``toxic_weight`` times as much as a false alarm. With labels of one kind only,
    or none, the general list of insults alone decides.
    """
    rows = labelled.where("toxic IN (0, 1)").select(
        F.col(id_col).alias("id"), text_column(labelled).alias("text"), F.col("toxic").cast("int").alias("toxic")
    )
    drawn = reliable_checkpoint(draw_labelled(rows, max_documents, "id"))
    sizes = {r.toxic: r["count"] for r in drawn.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel({word: 4.0 for word in INSULTS}, -3.0)
    telling = dict.fromkeys(INSULTS, True) | informative_features(drawn, sizes[1], sizes[0], max_features)
    features = list(telling)
    shared = drawn.sparkSession.sparkContext.broadcast({f: i for i, f in enumerate(features)})

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in byte_slices(whole, "text")):
            at = [[shared.value[f] for f in found if f in shared.value] for found in _features(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(at, pa.list_(pa.int32()))], ["toxic", "found"])

    seen = drawn.mapInArrow(present, "toxic int, found array<int>").collect()
    x = np.zeros((len(seen), len(features)))
    for i, row in enumerate(seen):
        x[i, row.found] = 1
    gold = np.array([float(r.toxic) for r in seen])
    kinds = np.array([2 * f.endswith("*") + telling[f] for f in features])
    groups = [np.flatnonzero(kinds == kind)[k::voters_of_a_kind] for kind in range(4) for k in range(voters_of_a_kind)]
    groups = [g for g in groups if len(g)] + [np.array([features.index(w) for w in INSULTS])]
    votes = np.column_stack([(x[:, g].sum(axis=1) > 0).astype(float) for g in groups] + [gold])
    posterior = label_posterior(votes, np.where(gold == 1, 0.95, 0.02))
    weights = _logistic_regression(x, (posterior + gold) / 2, toxic_weight)
    return ToxicityModel(dict(zip(features, map(float, weights[:-1]), strict=True)), float(weights[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``id_col`` and ``score``, the probability that its text is toxic.

    Null and empty texts get the score of a text without any telling word.
    Repeated rows give repeated results; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value.weights, shared.value.bias
        known: dict[str, list[str]] = {}
        for batch in (part for whole in batches for part in byte_slices(whole, "text")):
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            scores = []
            texts = [_WORD.findall(text.lower()) for text in batch.column("text").to_pylist()]
            for listed, shapes in zip(texts, shape_features(batch.column("text"), texts)):
                words = set(listed)
                for word in [w for w in words if w not in known]:
                    known[word] = [f for f in word_features(word) if f in weights]
                found = {f for w in words if known[w] for f in known[w]} | {f for f in shapes if f in weights}
                scores.append(1 / (1 + math.exp(-max(-30.0, min(30.0, bias + sum(weights[f] for f in sorted(found)))))))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores, pa.float64())], ["id", "score"])

    source = docs.select(F.col(id_col).cast("bigint").alias("id"), text_column(docs, text_col).alias("text"))
    return source.mapInArrow(score, "id bigint, score double").withColumnRenamed("id", id_col)


def document_toxicity(spark: SparkSession, data_dir: str, max_documents: int = 12_000) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones; ``held_out`` marks the rest.

    At most about ``max_documents`` labelled documents are learned from. They are
    drawn among the labels, so texts are never shuffled.
    """
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = labels.where(~held_out).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    drawn = checked_broadcast(draw_labelled(labels.where("toxic IN (0, 1)"), max_documents))
    model = fit_toxicity_model(docs.select("doc_id", "text").join(drawn, "doc_id"), max_documents)
    scored = score_toxicity(docs, model)
    predicted = (F.col("score") >= 0.7).cast("int")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))
