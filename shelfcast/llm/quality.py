"""Document quality classifier based on supervised subword embeddings.

Words, word bigrams and within-word character n-grams are hashed to slots (rows) of an embedding
table. A document's embeddings are mean-pooled, and a softmax layer outputs class probabilities.
Tasks run stochastic gradient descent on shards of a labelled sample, and their models are averaged.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod

from shelfcast.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    segment_sums,
    hash_spans,
    find_true_runs,
)
from shelfcast.llm.corpus import sample_labelled_docs, materialize
from shelfcast.llm.texts import (
    SPACE,
    Block,
    character_blocks,
    row_slices,
    make_text_udf,
    translate,
    sanitized_text,
)

# The mean of thousands of embeddings is tiny, so large initial output weights speed up training.
OUTPUT_SCALE = 3.0


@dataclass(frozen=True)
class QualitySettings:
    """Model and training hyperparameters.

    Training uses at most ``max_training_rows`` labelled documents and runs ``averagings`` rounds.
    In each round, each of the ``shards`` takes ``steps`` gradient steps, then models are averaged.
    """

    slot_bits: int = 17
    dimensions: int = 8
    shortest_gram: int = 3
    longest_gram: int = 5
    max_training_rows: int = 8_000
    shards: int = 4
    steps: int = 5_000
    averagings: int = 2
    learning_rate: float = 0.5
    seed: int = 0


def feature_slots(block: Block, settings: QualitySettings) -> Iterator[Block]:
    """Yield embedding indices for the texts in ``block``, one feature type at a time."""
    code_points = translate(
        block.symbols, lambda char: SPACE if char.isspace() else ord(char)
    )
    in_word = code_points != SPACE

    def to_slots(hashes: np.ndarray, positions: np.ndarray) -> Block:
        slots = (hashes >> (64 - settings.slot_bits)).view(np.int64)
        return Block(slots, np.searchsorted(positions, block.bounds))

    starts, ends = find_true_runs(in_word)
    word_hashes = hash_spans(code_points, starts, ends)
    yield to_slots(word_hashes, starts)

    # All same-word bigrams share one slot, so repetition is detected even for unseen words.
    bigram_idx = np.flatnonzero(np.diff(block.owners(starts)) == 0)
    yield to_slots(
        mix64(word_hashes[bigram_idx] - word_hashes[bigram_idx + 1]), starts[bigram_idx]
    )

    ngram_hashes = (code_points[:-1] * GOLDEN_GAMMA + code_points[1:]) * GOLDEN_GAMMA
    within_word = np.ones(len(ngram_hashes), bool)
    for length in range(3, settings.longest_gram + 1):
        ngram_hashes = (ngram_hashes[:-1] + code_points[length - 1 :]) * GOLDEN_GAMMA
        within_word = within_word[:-1] & in_word[length - 2 : -1]
        if length >= settings.shortest_gram:
            positions = np.flatnonzero(within_word)
            yield to_slots(ngram_hashes[positions], positions)


@dataclass(frozen=True)
class QualityModel:
    """The embedding table, and the softmax layer's weights and biases for labels 0 and 1."""

    settings: QualitySettings
    embeddings: np.ndarray
    output: np.ndarray
    biases: np.ndarray

    @classmethod
    def untrained(cls, settings: QualitySettings) -> "QualityModel":
        embeddings = np.zeros((2**settings.slot_bits, settings.dimensions), np.float32)
        signs = np.random.default_rng(settings.seed).choice(
            [-1, 1], settings.dimensions
        )
        output = (OUTPUT_SCALE * np.outer(signs, [-1, 1])).astype(np.float32)
        return cls(settings, embeddings, output, np.zeros(2, np.float32))

    def to_vector(self) -> np.ndarray:
        return np.concatenate(
            [self.embeddings.ravel(), self.output.ravel(), self.biases]
        )

    def with_vector(self, vector: np.ndarray) -> "QualityModel":
        embeddings, output, biases = np.split(vector, [self.embeddings.size, -2])
        return QualityModel(
            self.settings,
            embeddings.reshape(self.embeddings.shape),
            output.reshape(-1, 2),
            biases,
        )

    def step(
        self, slots: np.ndarray, frequencies: np.ndarray, label: int, rate: float
    ) -> None:
        """Take an SGD step on one document's cross-entropy, given its relative slot frequencies."""
        embeddings = self.embeddings.take(slots, axis=0)
        hidden = frequencies @ embeddings
        logits = hidden @ self.output + self.biases
        error = np.exp(logits - np.logaddexp(*logits))
        error[label] -= 1
        error *= rate
        self.embeddings[slots] = embeddings - np.outer(frequencies, self.output @ error)
        self.output[:] -= np.outer(hidden, error)
        self.biases[:] -= error


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    If there are no such documents, the model scores every text 0.5.
    """
    sample = materialize(
        sample_labelled_docs(docs, labels, settings.max_training_rows), "quality-sample"
    )
    shards = sample.repartitionById(
        settings.shards, pmod(F.hash("doc_id"), settings.shards)
    )
    model = QualityModel.untrained(settings)
    for round_idx in range(settings.averagings):
        shard_models = shards.mapInArrow(
            _make_shard_trainer(model, round_idx), "vector binary"
        )
        vectors = [
            np.frombuffer(row.vector, np.float32) for row in shard_models.collect()
        ]
        if vectors:
            model = model.with_vector(
                np.mean(vectors, axis=0, dtype=np.float64).astype(np.float32)
            )
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score`` >= 0.5).

    Rows are scored independently on their full text, so ids may be null or duplicated. Null and
    blank texts are scored from the biases alone. Existing output columns are overwritten.
    """
    margins = model.embeddings @ (model.output[:, 1] - model.output[:, 0])
    scorer = partial(
        _predict_probabilities,
        model.settings,
        margins,
        model.biases[1] - model.biases[0],
    )
    scored = docs.withColumn("score", make_text_udf(scorer, "double")(sanitized_text()))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _predict_probabilities(
    settings: QualitySettings, margins: np.ndarray, bias: float, texts: pa.Array
) -> pa.Array:
    """Return the probability of label 1 for each text.

    The logits are linear in the embeddings, so per-slot margins can be averaged instead.
    """
    sums = np.zeros(len(texts))
    counts = np.zeros(len(texts))
    for block in character_blocks(texts):
        for slots in feature_slots(block, settings):
            sums += segment_sums(margins.take(slots.symbols), slots.bounds)
            counts += slots.lengths
    return pa.array(np.exp(-np.logaddexp(0, -bias - sums / np.maximum(counts, 1))))


def _slot_frequencies(texts: pa.Array, settings: QualitySettings) -> Iterator[tuple]:
    """Yield the distinct slots and their relative frequencies for each text in a slice."""
    slot_blocks = [
        part
        for block in character_blocks(texts)
        for part in feature_slots(block, settings)
    ]
    for row in range(len(texts)):
        features = [
            part.symbols[part.bounds[row] : part.bounds[row + 1]]
            for part in slot_blocks
        ]
        slots, counts = np.unique(
            np.concatenate(features, dtype=np.int32), return_counts=True
        )
        yield slots, (counts / max(counts.sum(), 1)).astype(np.float32)


def _make_shard_trainer(initial_model: QualityModel, round_idx: int):
    """Return a function that trains a copy of ``initial_model`` on one shard.

    The learning rate decays linearly to 0 across all rounds.
    """
    settings = initial_model.settings

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = {}
        for batch in batches:
            for rows in row_slices(batch["text"]):
                ids = batch["doc_id"][rows].to_pylist()
                labels = batch["label"][rows].to_pylist()
                features = _slot_frequencies(batch["text"][rows], settings)
                examples.update(
                    zip(ids, zip(features, labels, strict=True), strict=True)
                )
        if not examples:
            return
        model = initial_model.with_vector(initial_model.to_vector())
        order = np.random.default_rng([settings.seed, round_idx]).permutation(
            sorted(examples)
        )
        for step, doc_id in enumerate(
            np.resize(order, settings.steps), round_idx * settings.steps
        ):
            (slots, frequencies), label = examples[doc_id]
            progress = step / (settings.steps * settings.averagings)
            model.step(
                slots, frequencies, label, settings.learning_rate * (1 - progress)
            )
        yield pa.record_batch({"vector": [model.to_vector().tobytes()]})

    return train
