"""A document quality classifier learned from document labels.

Attention-based multiple-instance learning: a document is a bag of passages
and only the bag has a label.  Each passage is encoded, a gated attention
network weighs the passages, and the weighted mean encoding gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscope.llm.tables import read_table

PASSAGE_BYTES = 1000
FEATURES = 512
# Added to a passage's length, so that a few odd pairs in a short one weigh little.
PRIOR_BYTES = 50
HIDDEN, GATE = 16, 8
# The training sample: documents per class, each with all its passages.
TRAIN_DOCUMENTS = 2000
EPOCHS, BATCH, RATE = 40, 64, 0.01
SLICE_BYTES = 1000 * PASSAGE_BYTES


def passage_features(text: str | None) -> np.ndarray:
    """One row per passage of the whole text: frequencies of hashed byte pairs.

    A null or empty text is one passage without features.
    """
    data = np.frombuffer((text or "").encode() + b"\n", np.uint8)
    counts = []
    for start in range(0, max(1, len(data) - 1), SLICE_BYTES):
        part = data[start : start + SLICE_BYTES + 1].astype(np.int32)
        pairs = (part[:-1] * 31 + part[1:] * 7) % FEATURES
        passages = max(1, -(-len(pairs) // PASSAGE_BYTES))
        place = np.repeat(np.arange(passages, dtype=np.int32) * FEATURES, PASSAGE_BYTES)[: len(pairs)]
        counts.append(np.bincount(place + pairs, minlength=passages * FEATURES).reshape(passages, FEATURES))
    found = np.concatenate(counts).astype(np.float32)
    return np.sqrt(found / (found.sum(axis=1, keepdims=True) + PRIOR_BYTES))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """The weights of the encoder, the gated attention and the classifier."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        shapes = {"encode": (FEATURES, HIDDEN), "shift": (HIDDEN,), "tanh": (HIDDEN, GATE), "gate": (HIDDEN, GATE)}
        shapes |= {"attend": (GATE,), "out": (HIDDEN,), "bias": (1,)}
        self.weights = {
            k: (rng.normal(size=s) / np.sqrt(s[0]) if len(s) == 2 or k == "attend" else np.zeros(s)).astype(np.float32)
            for k, s in shapes.items()
        }

    def forward(self, passages: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Every intermediate value; ``starts`` has each document's first passage."""
        w, bag = self.weights, np.repeat(np.arange(len(starts)), np.diff([*starts, len(passages)]))
        code = np.tanh(passages @ w["encode"] + w["shift"])
        tanh, gate = np.tanh(code @ w["tanh"]), _sigmoid(code @ w["gate"])
        force = (tanh * gate) @ w["attend"]
        share = np.exp(force - np.maximum.reduceat(force, starts)[bag])
        share /= np.add.reduceat(share, starts)[bag]
        mean = np.add.reduceat(share[:, None] * code, starts)
        return {
            "bag": bag, "code": code, "tanh": tanh, "gate": gate, "share": share, "mean": mean,
            "score": _sigmoid(mean @ w["out"] + w["bias"]),
        }

    def gradients(self, passages: np.ndarray, starts: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> dict:
        """Gradients of the weighted mean log loss."""
        w, f = self.weights, self.forward(passages, starts)
        d_logit = (f["score"] - labels) * weight / weight.sum()
        d_mean = (d_logit[:, None] * w["out"])[f["bag"]]
        d_share = (d_mean * f["code"]).sum(axis=1)
        d_force = f["share"] * (d_share - np.add.reduceat(f["share"] * d_share, starts)[f["bag"]])
        d_both = d_force[:, None] * w["attend"]
        d_tanh = d_both * f["gate"] * (1 - f["tanh"] ** 2)
        d_gate = d_both * f["tanh"] * f["gate"] * (1 - f["gate"])
        d_code = f["share"][:, None] * d_mean + d_tanh @ w["tanh"].T + d_gate @ w["gate"].T
        d_code *= 1 - f["code"] ** 2
        return {
            "encode": passages.T @ d_code,
            "shift": d_code.sum(axis=0),
            "tanh": f["code"].T @ d_tanh,
            "gate": f["code"].T @ d_gate,
            "attend": (f["tanh"] * f["gate"]).T @ d_force,
            "out": f["mean"].T @ d_logit,
            "bias": d_logit.sum(keepdims=True),
        }

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, counts: list[int], seed: int = 6) -> AttentionModel:
        """Adam over shuffled batches.

        Each class weighs as much as its ``counts`` among all labels, however
        many of its documents are in the sample, so scores are probabilities.
        """
        rng = np.random.default_rng(seed)
        weight = np.array(counts) / np.maximum(np.bincount(labels, minlength=2), 1)
        weight = (weight / weight.mean())[labels].astype(np.float32)
        mean, spread = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        step = 0
        for _ in range(EPOCHS):
            order = rng.permutation(len(bags))
            for first in range(0, len(order), BATCH):
                own = order[first : first + BATCH]
                starts = np.cumsum([0, *(len(bags[i]) for i in own[:-1])])
                grads = self.gradients(np.concatenate([bags[i] for i in own], dtype=np.float32), starts, labels[own], weight[own])
                step += 1
                for k, g in grads.items():
                    mean[k] += 0.1 * (g - mean[k])
                    spread[k] += 0.001 * (g * g - spread[k])
                    rise = np.sqrt(spread[k] / (1 - 0.999**step)) + 1e-8
                    self.weights[k] -= (RATE * mean[k] / (1 - 0.9**step) / rise).astype(np.float32)
        return self


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def train(documents: DataFrame, labels: DataFrame) -> AttentionModel:
    """Fits on a bounded sample of the labelled documents not held out.

    The sample has at most ``TRAIN_DOCUMENTS`` documents of each class, chosen
    by a hash of the id, and reads their whole texts.  With labels of one class or none the model is
    untrained and scores are near one half.
    """
    usable = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    by_hash = [F.xxhash64("doc_id"), "doc_id"]
    chosen = [usable.where(f"quality = {q}").orderBy(*by_hash).limit(TRAIN_DOCUMENTS) for q in (0, 1)]

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [passage_features(text.as_py()).astype(np.float16).tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.array(found)], ["quality", "bag"])

    # At most 2 * TRAIN_DOCUMENTS ids, so the broadcast has a fixed bound.
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    rows = (
        sample.orderBy(*by_hash, "text")
        .limit(2 * TRAIN_DOCUMENTS)
        .select("text", F.col("quality").cast("int").alias("quality"))
        .mapInArrow(bags, "quality int, bag binary")
        .collect()
    )
    model = AttentionModel()
    quality = np.array([r.quality for r in rows], int)
    if len(set(quality.tolist())) < 2:
        return model
    found = dict(usable.groupBy("quality").count().collect())
    bags_of = [np.frombuffer(r.bag, np.float16).reshape(-1, FEATURES) for r in rows]
    return model.fit(bags_of, quality, [found[0], found[1]])


def with_quality(documents: DataFrame, model: AttentionModel) -> DataFrame:
    """All columns of ``documents`` and ``quality_score`` (0 to 1) of the whole text."""
    kept = documents.drop("quality_score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, bags, waiting = [], [], 0
            for text in batch.column("text"):
                bags.append(passage_features(text.as_py()))
                waiting += len(bags[-1])
                if waiting > 2000:
                    scores.append(_scores(model, bags))
                    bags, waiting = [], 0
            if bags:
                scores.append(_scores(model, bags))
            column = pa.array(np.concatenate(scores) if scores else np.zeros(0), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, "quality_score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(score, f"{schema}, quality_score double")


def _scores(model: AttentionModel, bags: list[np.ndarray]) -> np.ndarray:
    starts = np.cumsum([0, *map(len, bags[:-1])])
    return model.forward(np.concatenate(bags), starts)["score"].astype(np.float64).round(6)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every stored document, learned from the stored labels."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train(documents, read_table(spark, data_dir, "labels"))
    return with_quality(documents, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )
