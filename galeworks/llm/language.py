"""Language identification using sparse multinomial logistic regression on character n-grams.

Features are hashed n-grams weighted by TF-IDF. The model is trained with FTRL-Proximal and L1/L2
regularisation (McMahan et al. 2013) on parallel shards, whose updates are averaged after each
epoch. Probabilities are then calibrated by temperature scaling on a holdout set.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    col,
    count,
    isnotnull,
    lit,
    min_by,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from galeworks.llm.batches import to_numpy_arrays, find_group_starts, runs
from galeworks.llm.columns import sanitize_text
from galeworks.llm.frames import stored

UNDETERMINED = "und"
# Limit on buckets times languages, which bounds the size of every broadcast and collect.
MAX_WEIGHTS = 1 << 25
# 2**32 divided by the golden ratio, for multiplicative hashing.
_HASH_FACTOR = np.uint32(0x9E3779B1)
_CALIBRATE_EVERY = 5
_TEMPERATURES = np.geomspace(0.02, 5, 120)


@dataclass(frozen=True)
class LanguageSettings:
    """Hyperparameters for the language identification model.

    Attributes:
        longest_gram: Maximum n-gram length in characters. The minimum is 1.
        bucket_bits: N-grams are hashed into 2 ** bucket_bits features.
        examples_per_language: Maximum number of whole texts per language used to fit the weights,
            sampled by text hash. Document frequencies are computed over all texts.
        rate, damping, l1, l2: FTRL-Proximal alpha, beta, and L1 and L2 penalties.
        passes, shards: Number of training epochs and of shards trained in parallel.
    """

    longest_gram: int = 3
    bucket_bits: int = 17
    examples_per_language: int = 4_000
    rate: float = 1.0
    damping: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    passes: int = 3
    shards: int = 8


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``weights`` has a row per feature and a column per language."""

    settings: LanguageSettings
    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float


def _count_ngrams(
    text: str, settings: LanguageSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed n-gram indices and counts, collapsing each run of non-letters to one space."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    is_letter = np.strings.isalpha(code_points.view("U1"))
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    keep_mask[0] = is_letter.any()
    code_points = np.where(is_letter, code_points, ord(" "))[keep_mask]
    hashes = [code_points * _HASH_FACTOR]
    for offset in range(1, settings.longest_gram):
        prefixes = hashes[-1][:-1]
        hashes.append(
            ((prefixes ^ (prefixes >> 15)) + code_points[offset:]) * _HASH_FACTOR
        )
    features = np.concatenate(hashes) >> (32 - settings.bucket_bits)
    features.sort()
    bounds = np.append(find_group_starts(features), len(features))
    return features[bounds[:-1]].astype(np.intp), bounds[1:] - bounds[:-1]


def _tf_idf(
    text: str, settings: LanguageSettings, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature indices and L2-normalised TF-IDF values of a text."""
    features, counts = _count_ngrams(text, settings)
    values = (1 + np.log(counts.astype(np.float32))) * idf[features]
    return features, values / np.sqrt(values @ values)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _compute_weights(state: np.ndarray, settings: LanguageSettings) -> np.ndarray:
    """Compute sparse weights from the FTRL sums of adjusted (z) and squared (n) gradients."""
    z, n = state
    thresholded = np.sign(z) * np.maximum(np.abs(z) - settings.l1, 0)
    return -thresholded / (
        (settings.damping + np.sqrt(n)) / settings.rate + settings.l2
    )


def _compute_idf(
    labelled_df: DataFrame, n_docs: int, settings: LanguageSettings
) -> np.ndarray:
    def count_doc_freq(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freq = np.zeros(1 << settings.bucket_bits, np.int64)
        for batch in batches:
            for text in batch["text"]:
                freq[_count_ngrams(text.as_py(), settings)[0]] += 1
        yield pa.record_batch({"feature": freq.nonzero()[0], "texts": freq[freq > 0]})

    counts_df = labelled_df.select("text").mapInArrow(
        count_doc_freq, "feature bigint, texts bigint"
    )
    features, counts = counts_df.groupBy("feature").sum("texts").toArrow().columns
    doc_freq = np.zeros(1 << settings.bucket_bits)
    doc_freq[features.to_numpy()] = counts.to_numpy()
    return (np.log((1 + n_docs) / (1 + doc_freq)) + 1).astype(np.float32)


def _build_examples(
    labelled_df: DataFrame,
    class_sizes: dict[str, int],
    idf: np.ndarray,
    settings: LanguageSettings,
) -> DataFrame:
    """Sample and vectorise texts, keeping at most one per language and hash slot."""
    n_slots = settings.examples_per_language
    label = (array_position(lit([*class_sizes]), col("lang")) - 1).cast("int")
    hashed_df = labelled_df.select(
        "text", label.alias("label"), xxhash64("text").alias("draw")
    )
    # Downsample first so that the shuffle is only as large as the sample.
    sample_rate = lit([n_slots / size for size in class_sizes.values()])[col("label")]
    candidates_df = hashed_df.filter(
        shiftrightunsigned("draw", 11) / 2**53 < sample_rate
    )
    sample_df = candidates_df.groupBy(
        "label", pmod("draw", lit(n_slots)).alias("slot")
    ).agg(F.min("draw").alias("draw"), min_by("text", "draw").alias("text"))

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches):
            features, values = zip(
                *(_tf_idf(text.as_py(), settings, idf) for text in batch["text"])
            )
            batch = batch.drop_columns("text").append_column(
                "features", pa.array(features)
            )
            yield batch.append_column("values", pa.array(values))

    schema = "label int, slot bigint, draw bigint, features array<bigint>, values array<float>"
    return stored(
        sample_df.mapInArrow(vectorise, schema).filter("size(features) > 0"), "examples"
    )


def _train_epoch(
    train_df: DataFrame, state: np.ndarray, settings: LanguageSettings
) -> np.ndarray:
    """Run one epoch of online FTRL on each shard and apply the averaged state updates."""
    broadcast_state = train_df.sparkSession.sparkContext.broadcast(state)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("draw", "ascending"), ("label", "ascending")])
        local_state = broadcast_state.value.copy()
        vectors = zip(
            to_numpy_arrays(shard["features"]), to_numpy_arrays(shard["values"])
        )
        for (features, values), label in zip(vectors, shard["label"].to_pylist()):
            z, n = active_state = local_state.take(features, axis=1)
            weights = _compute_weights(active_state, settings)
            error = _softmax(values @ weights)
            error[label] -= 1
            gradient = np.outer(values, error)
            new_n = n + gradient**2
            sigma = (np.sqrt(new_n) - np.sqrt(n)) / settings.rate
            local_state[0, features], local_state[1, features] = (
                z + gradient - sigma * weights,
                new_n,
            )
        delta = (local_state - broadcast_state.value).ravel()
        return pa.table({"cell": delta.nonzero()[0], "change": delta[delta != 0]})

    shards = train_df.withColumn("shard", col("slot") % settings.shards).groupBy(
        "shard"
    )
    deltas_df = shards.applyInArrow(train_shard, "cell bigint, change float")
    indices, delta_sums = deltas_df.groupBy("cell").sum("change").toArrow().columns
    broadcast_state.unpersist()
    state = state.copy()
    state.ravel()[indices.to_numpy()] += delta_sums.to_numpy() / settings.shards
    return state


def _fit_temperature(holdout_df: DataFrame, weights: np.ndarray) -> float:
    """Return the temperature that minimises log loss on ``holdout_df``, or 1 if it is empty.

    Labels are smoothed as in Platt scaling, so perfect accuracy does not cause overconfidence.
    """
    n_examples = holdout_df.count()
    if not n_examples:
        return 1.0
    broadcast_weights = holdout_df.sparkSession.sparkContext.broadcast(weights)
    smoothing = 1 / (n_examples + 2)

    def compute_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loss = np.zeros(len(_TEMPERATURES))
        for batch in batches:
            vectors = zip(
                to_numpy_arrays(batch["features"]), to_numpy_arrays(batch["values"])
            )
            for (features, values), label in zip(vectors, batch["label"].to_pylist()):
                logits = (values @ broadcast_weights.value[features]) / _TEMPERATURES[
                    :, None
                ]
                target_logit = (1 - smoothing) * logits[
                    :, label
                ] + smoothing * logits.mean(axis=1)
                loss += np.logaddexp.reduce(logits, axis=1) - target_logit
        yield pa.record_batch({"temperature": _TEMPERATURES, "loss": loss})

    losses_df = holdout_df.mapInArrow(compute_losses, "temperature double, loss double")
    total_losses = losses_df.groupBy("temperature").sum("loss").collect()
    return min((loss, temperature) for temperature, loss in total_losses)[1]


def fit_language_model(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, ignoring rows with a null language or no letters.

    Duplicate texts count as one example. If no usable rows remain, the model has no languages.
    """
    labelled_df = docs.select("lang", sanitize_text().alias("text"))
    labelled_df = labelled_df.filter(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    max_languages = MAX_WEIGHTS >> settings.bucket_bits
    counts_df = labelled_df.groupBy("lang").agg(
        count("*"), approx_count_distinct("text")
    )
    language_counts = sorted(counts_df.take(max_languages + 1))
    if len(language_counts) > max_languages:
        raise ValueError(f"more than {max_languages} languages need fewer bucket_bits")
    class_sizes = {
        language: max(n_distinct, 1) for language, _, n_distinct in language_counts
    }
    idf = _compute_idf(
        labelled_df, sum(n_rows for _, n_rows, _ in language_counts), settings
    )
    state = np.zeros((2, len(idf), len(class_sizes)), np.float32)
    if not class_sizes:
        return LanguageModel(settings, (), idf, state[0], 1.0)

    examples_df = _build_examples(labelled_df, class_sizes, idf, settings)
    # Languages with only a few texts need all of them for training, so none are held out.
    can_split = lit([n >= 2 * _CALIBRATE_EVERY for n in class_sizes.values()])[
        col("label")
    ]
    is_holdout = can_split & (col("slot") % _CALIBRATE_EVERY == _CALIBRATE_EVERY - 1)
    for _ in range(settings.passes):
        state = _train_epoch(examples_df.filter(~is_holdout), state, settings)
    weights = _compute_weights(state, settings)
    temperature = _fit_temperature(examples_df.filter(is_holdout), weights)
    return LanguageModel(settings, tuple(class_sizes), idf, weights, temperature)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the predicted language ``lang_pred`` and its probability ``score``.

    Prediction uses only the text and needs no shuffle. Texts that are null or have no letters get
    ``und`` with a score of 0, as do all texts if the model has no languages. Ties go to the
    language that sorts first.
    """
    settings = model.settings
    languages = model.languages
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.idf, model.weights / model.temperature)
    )

    def classify(text: str) -> tuple[str, float]:
        idf, weights = broadcast_model.value
        features, values = _tf_idf(text, settings, idf)
        if not languages or not len(features):
            return UNDETERMINED, 0.0
        probabilities = _softmax(
            (values @ weights.take(features, axis=0)).astype(float)
        )
        return languages[probabilities.argmax()], probabilities.max()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches):
            labels, scores = zip(*map(classify, batch["text"].to_pylist()))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "lang_pred": labels, "score": scores}
            )

    df = docs.select("doc_id", sanitize_text().alias("text"))
    return df.mapInArrow(
        predict, f"doc_id {df.dtypes[0][1]}, lang_pred string, score double"
    )
