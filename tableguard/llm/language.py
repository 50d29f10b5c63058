"""Language identification with averaged subword embeddings and a linear softmax (Joulin et al., 2016).

The model is trained by stochastic gradient descent on a bounded sample and has a fixed size, so it is
serialized with the tasks. Scores are calibrated on held-out documents, so a score estimates the
probability that the prediction is correct and can be thresholded to reject low-confidence predictions.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableguard.llm.blocks import Batches, map_batches, release_memory
from tableguard.llm.corpus import DOC_ID, TEXT, select_texts, filter_by_ids
from tableguard.llm.totals import uniform_hash
from tableguard.operators.joins import lookup
from tableguard.scratch import materialize

UNDETERMINED = "und"
MAX_DOCUMENTS = 2000
# Each bucket count takes eight bytes. Only a sample of very long documents approaches this limit.
MAX_COUNTS = 2**25
MIN_SCORE = 0.6

_BUCKET_BITS = 17
_DIMENSIONS = 16
_LONGEST_SUBWORD = 4
# Fibonacci hashing: an odd number near 2^32 / golden ratio, which spreads code points across the buckets.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARS_PER_BATCH = 2**18
# Lengths in words of the excerpts used alongside each full text, so the model also trains on short texts.
_EXCERPT_WORDS = (1, 3, 10, 30)
_STEPS_PER_EXAMPLE = 2
_FEWEST_STEPS = 5000
_LEARNING_RATE = 0.5
_CALIBRATION_STRIDE = 5


class SubwordHasher:
    """Hashes the character n-grams (n = 2 to 4) of each word, with a boundary marker at both ends of the word."""

    def __init__(self) -> None:
        code_points = np.arange(0x110000, dtype=np.uint32)
        self._letters = np.where(
            np.strings.isalpha(code_points.view("U1")), code_points, np.uint32(0)
        )

    def buckets(self, text: str) -> Iterator[np.ndarray]:
        """Yield the hash bucket of every subword in the text, in arrays of bounded length."""
        padded = f" {text.lower()} "
        for start in range(0, len(padded), _CHARS_PER_BATCH):
            chunk = padded[start : start + _CHARS_PER_BATCH + _LONGEST_SUBWORD - 1]
            letters = self._letters.take(
                np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
            )
            in_word = letters != 0
            hashes = letters * _HASH_MULTIPLIER
            is_valid = in_word[:-1] | in_word[1:]
            ngram_hashes = []
            for offset in range(1, _LONGEST_SUBWORD):
                hashes = (hashes[:-1] ^ letters[offset:]) * _HASH_MULTIPLIER
                ngram_hashes.append(
                    hashes[:_CHARS_PER_BATCH][is_valid[:_CHARS_PER_BATCH]]
                )
                is_valid = is_valid[:-1] & in_word[offset:-1]
            yield np.concatenate(ngram_hashes) >> 32 - _BUCKET_BITS


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one embedding per subword bucket, a softmax layer and two calibration parameters."""

    languages: Sequence[str]
    embeddings: np.ndarray
    output: np.ndarray
    # Logits are scaled by sharpness * n / (n + doubt) for n subwords, since a mean over few is less reliable.
    sharpness: float = 1.0
    doubt: float = 0.0

    def probabilities(
        self, mean_embeddings: np.ndarray, n_subwords: np.ndarray
    ) -> np.ndarray:
        """Return one row of language probabilities for each mean embedding."""
        logit_scale = (
            self.sharpness * n_subwords / np.maximum(n_subwords + self.doubt, 1)
        )
        return _softmax(mean_embeddings @ self.output * logit_scale[:, None])


class _TrainingExample(NamedTuple):
    language: int
    buckets: np.ndarray
    shares: np.ndarray
    n_subwords: int


def fit_language_model(
    labelled_docs: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    seed: int = 0,
    max_counts: int = MAX_COUNTS,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of at most ``max_documents`` rows, roughly balanced across languages.

    Rows are sampled by a hash of ``doc_id``, so the model does not depend on partitioning. Rows with a
    null id, text or language, and texts with no letters, are ignored; a duplicate id counts once. Only
    bucket counts are collected, so memory per text is bounded by the number of buckets. Texts are never
    truncated: sampling stops once the selected documents could produce ``max_counts`` bucket counts.
    """
    table = _build_examples(
        sample_training_documents(labelled_docs, max_documents, max_counts, seed)
    ).toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("n_words", "ascending")])
    languages, labels = np.unique(table["lang"].to_numpy(), return_inverse=True)
    examples = []
    for label, buckets, counts in zip(labels, table["buckets"], table["counts"]):
        counts = counts.values.to_numpy()
        frequencies = (counts / counts.sum()).astype(np.float32)
        examples.append(
            _TrainingExample(
                label, buckets.values.to_numpy(), frequencies, counts.sum()
            )
        )

    holdout_mask = _calibration_mask(table["doc_id"].to_numpy(), labels)
    model = _train_sgd(
        languages.tolist(),
        [ex for ex, held_out in zip(examples, holdout_mask) if not held_out],
        seed,
    )
    return _calibrate(
        model, [ex for ex, held_out in zip(examples, holdout_mask) if held_out]
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``rejected`` for each row, based only on its full text.

    ``lang_pred`` is the most probable trained language, with ties broken by name, even if the row is
    rejected for scoring below ``min_score``. A null text or one with no letters is labelled ``und``,
    scores 0 and is rejected, as is every text if the model had no training data. Duplicate rows and
    rows with a null id each get a prediction. Other columns are not read, and empty input produces
    no rows.
    """
    lang_codes = pa.array([*model.languages, UNDETERMINED])

    def predict(batches: Batches) -> Batches:
        hasher = SubwordHasher()
        for batch in batches:
            labels, scores, rejected = _predict(batch["text"], model, hasher, min_score)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": lang_codes.take(labels),
                    "score": scores,
                    "rejected": rejected,
                }
            )

    return map_batches(
        select_texts(docs),
        predict,
        "doc_id bigint, lang_pred string, score double, rejected boolean",
    )


def drop_rejected(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that ``identify_languages`` does not reject, with all their columns.

    Each row is filtered map-side on its own text, so no shuffle or id is needed.
    """

    @F.arrow_udf("boolean")
    def is_rejected(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = SubwordHasher()
        for batch in batches:
            *_, rejected = _predict(batch, model, hasher, min_score)
            yield pa.array(rejected)
        release_memory()

    return docs.filter(~is_rejected(F.expr(TEXT)))


def sample_training_documents(
    labelled_docs: DataFrame, max_documents: int, max_counts: int, seed: int = 0
) -> DataFrame:
    """Return the ``doc_id``, ``lang`` and full ``text`` of the training sample for ``fit_language_model``.

    A document's uniform hash times its language's row count approximates its rank within that language,
    so taking the lowest values gives a balanced sample.
    """
    valid_docs = labelled_docs.selectExpr(
        DOC_ID, "CAST(lang AS STRING) AS lang", "CAST(text AS STRING) AS text"
    ).dropna()
    max_buckets_expr = f"least({_LONGEST_SUBWORD - 1}L * octet_length(text), {1 << _BUCKET_BITS}) AS room"
    labels = materialize(
        valid_docs.filter(r"text RLIKE r'\p{L}'").selectExpr(
            "doc_id", "lang", max_buckets_expr
        )
    )
    with_counts = lookup(labels, labels.groupBy("lang").count(), ["lang"])
    sort_keys = F.expr(f"count * {uniform_hash('doc_id', seed)}"), "doc_id"
    prior_total = F.sum("room").over(Window.orderBy(*sort_keys)) - F.col("room")
    sampled = (
        with_counts.orderBy(*sort_keys)
        .limit(max_documents)
        .withColumn("filled", prior_total)
        .filter(f"filled < {max_counts}")
    )
    deduplicated = (
        filter_by_ids(valid_docs, F.broadcast(sampled))
        .groupBy("doc_id")
        .agg(F.expr("min(struct(lang, text)) AS doc"))
    )
    return deduplicated.select("doc_id", "doc.*")


def _predict(
    batch: pa.Array, model: LanguageModel, hasher: SubwordHasher, min_score: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's language index (``len(model.languages)`` if undetermined), score and rejection flag."""
    sums = np.zeros((len(batch), _DIMENSIONS))
    counts = np.zeros(len(batch))
    for row, text in enumerate(batch):
        for buckets in hasher.buckets(text.as_py()):
            sums[row] += np.einsum("ij->j", model.embeddings.take(buckets, axis=0))
            counts[row] += len(buckets)
    labels = np.full(len(batch), len(model.languages))
    scores = np.zeros(len(batch))
    if model.languages:
        has_subwords = counts > 0
        probabilities = model.probabilities(
            sums[has_subwords] / counts[has_subwords, None], counts[has_subwords]
        )
        labels[has_subwords], scores[has_subwords] = probabilities.argmax(
            axis=1
        ), probabilities.max(axis=1)
    return labels, scores, (scores == 0) | (scores < min_score)


def _build_examples(sample: DataFrame) -> DataFrame:
    """Count the subwords of each full text, and of excerpts at offsets derived from its ``doc_id``."""
    list_type = pa.list_(pa.int32())
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "lang": pa.string(),
            "n_words": pa.int64(),
            "buckets": list_type,
            "counts": list_type,
        }
    )

    def count_subwords(batches: Batches) -> Batches:
        hasher = SubwordHasher()
        for batch in batches:
            rows = []
            for doc in batch.to_pylist():
                words = doc.pop("text").split()
                for length in [
                    *(n for n in _EXCERPT_WORDS if n < len(words)),
                    len(words),
                ]:
                    start = doc["doc_id"] * length % (len(words) - length + 1)
                    subword_buckets = np.concatenate(
                        [*hasher.buckets(" ".join(words[start : start + length]))]
                    )
                    if len(subword_buckets):
                        buckets, counts = np.array(
                            np.unique(subword_buckets, return_counts=True), np.int32
                        )
                        rows.append(
                            {
                                **doc,
                                "n_words": length,
                                "buckets": buckets,
                                "counts": counts,
                            }
                        )
            yield pa.RecordBatch.from_pylist(rows, schema)

    return map_batches(
        sample,
        count_subwords,
        "doc_id bigint, lang string, n_words bigint, buckets array<int>, counts array<int>",
    )


def _calibration_mask(doc_ids: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Mark the examples of every fifth document per language as held out. Very rare languages keep all of theirs."""
    holdout_mask = np.zeros(len(labels), bool)
    for label in np.unique(labels):
        _, rank = np.unique(doc_ids[labels == label], return_inverse=True)
        holdout_mask[labels == label] = (rank + 1) % _CALIBRATION_STRIDE == 0
    return holdout_mask


def _train_sgd(
    languages: Sequence[str], examples: Sequence[_TrainingExample], seed: int
) -> LanguageModel:
    """Minimise cross-entropy one example at a time, with a learning rate that decays linearly to zero.

    Embeddings are initialised to zero, so subwords unseen in training do not favour any language.
    """
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((1 << _BUCKET_BITS, _DIMENSIONS), np.float32)
    output_weights = rng.normal(
        0, _DIMENSIONS**-0.5, (_DIMENSIONS, len(languages))
    ).astype(np.float32)
    n_steps = max(_FEWEST_STEPS, _STEPS_PER_EXAMPLE * len(examples)) if examples else 0
    for step, index in enumerate(np.resize(rng.permutation(len(examples)), n_steps)):
        label, buckets, frequencies, _ = examples[index]
        bucket_embeddings = embeddings[buckets]
        mean_embedding = frequencies @ bucket_embeddings
        gradient = _softmax(mean_embedding @ output_weights)
        gradient[label] -= 1
        gradient *= _LEARNING_RATE * (1 - step / n_steps)
        embeddings[buckets] = bucket_embeddings - np.outer(
            frequencies, output_weights @ gradient
        )
        output_weights -= np.outer(mean_embedding, gradient)
    return LanguageModel(languages, embeddings, output_weights)


def _calibrate(
    model: LanguageModel, examples: Sequence[_TrainingExample]
) -> LanguageModel:
    """Grid-search the logit scaling that minimises negative log-likelihood on the held-out examples."""
    if not examples:
        return model
    mean_embeddings = np.array(
        [ex.shares @ model.embeddings[ex.buckets] for ex in examples]
    )
    n_subwords = np.array([ex.n_subwords for ex in examples])
    label_indices = np.arange(len(examples)), [ex.language for ex in examples]

    def loss(candidate: LanguageModel) -> float:
        # The epsilon keeps one mislabelled document from flattening all scores.
        return -np.log(
            candidate.probabilities(mean_embeddings, n_subwords)[label_indices] + 1e-3
        ).mean()

    param_grid = product(np.geomspace(0.25, 4, 13), (0, 4, 8, 16, 32, 64))
    return min(
        (
            replace(model, sharpness=scale, doubt=shrinkage)
            for scale, shrinkage in param_grid
        ),
        key=loss,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
