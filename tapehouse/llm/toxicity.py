"""Toxicity scoring for deobfuscated documents.

The classifier is a noisy-OR model: the presence or repetition of a word or stem has an independent probability of
making a text toxic. An abusive word therefore has the same weight regardless of text length, and benign words neither
raise nor lower the score. There is no built-in word list. Spark counts all words in the labelled texts to select those
overrepresented in toxic texts, and expectation maximisation (EM) assigns the weight to the few that explain the labels.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, log, make_valid_utf8, when, xxhash64

from tapehouse.llm.arrays import (
    HashLookup,
    to_list_array,
    splitmix64,
    segment_ids,
    sort_segments,
)
from tapehouse.llm.deobfuscation import (
    CharacterModel,
    fit_character_model,
    deobfuscate_text,
)
from tapehouse.llm.tasks import map_text_partitions, map_texts, broadcast_model
from tapehouse.llm.words import ALPHANUMERIC, Words
from tapehouse.llm.workspace import Workspace

THRESHOLD = 0.5
_STEM_BYTES = 5


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for the toxicity classifier.

    Training samples up to `max_examples` labelled documents by a hash of doc_id and selects up to `max_cues`
    word and stem features (cues). A feature needs a log-likelihood ratio of at least `min_evidence` against occurring
    in toxic texts by chance. `harmless_sightings` is a smoothing pseudocount of non-toxic examples per feature.
    """

    max_examples: int = 100_000
    max_cues: int = 20_000
    min_evidence: float = 6.0
    harmless_sightings: float = 2.0
    passes: int = 30


class ToxicityModel:
    """Noisy-OR classifier over deobfuscated text.

    `chances` holds the probability for each feature in `cues`, and `base` the probability for a text with none of them.
    """

    def __init__(
        self,
        characters: CharacterModel,
        cues: HashLookup,
        chances: np.ndarray,
        base: float,
    ):
        self.characters = characters
        self.cues = cues
        self.chances = chances
        self.base = base

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        return pa.array(
            _noisy_or(
                *_lookup_features(self.characters.restore(texts), self.cues),
                self.chances,
                self.base,
            )
        )


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a toxicity model on `documents` (doc_id, text) using the `labels` (doc_id, toxic) for a subset of them.

    The character model is fitted on all documents. Labels other than 0 and 1, or without a matching document, are
    ignored. Identical texts are deduplicated into one example, which is toxic if any of its labels is. If there are
    no toxic examples, nothing scores as toxic.
    """
    spark = documents.sparkSession
    character_model = fit_character_model(documents)
    valid_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels = broadcast(
        valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(config.max_examples)
    )
    labelled = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
    examples = labelled.groupBy("text").agg(F.max("toxic").alias("toxic"))
    with Workspace() as workspace:
        examples = workspace.keep(
            examples.withColumn(
                "text", deobfuscate_text(spark, character_model, col("text"))
            )
        )
        vocabulary, doc_freqs = _select_features(examples, config, workspace)
        vocabulary_bc = broadcast_model(spark, vocabulary)
        feature_ids = map_texts(
            lambda texts: to_list_array(*_lookup_features(texts, vocabulary_bc.value)),
            col("text"),
            "array<long>",
        )
        toxic_features = (
            examples.filter(col("toxic") == 1)
            .select(feature_ids.alias("cues"))
            .orderBy("cues")
        )
        toxic_features = (
            toxic_features.limit(config.max_examples).toArrow()["cues"].combine_chunks()
        )
        return ToxicityModel(
            character_model,
            vocabulary,
            *_fit_noisy_or(toxic_features, doc_freqs, examples.count(), config),
        )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `toxicity` column with the probability that the full `text` is toxic. Requires no shuffle.

    The score depends only on the text. Null or empty text gets the model's base probability. An existing
    `toxicity` column is replaced, and all other columns are preserved.
    """
    return documents.withColumn("toxicity", _score(documents.sparkSession, model))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of `documents` that score below `threshold`, preserving all columns."""
    return documents.filter(_score(documents.sparkSession, model) < threshold)


def _score(spark: SparkSession, model: ToxicityModel) -> Column:
    model_bc = broadcast_model(spark, model)
    return map_texts(
        lambda texts: model_bc.value.scores(texts), make_valid_utf8("text"), "double"
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return feature hashes and per-text offsets: one hash per distinct word or stem, plus one if it repeats."""
    words = Words(texts, ALPHANUMERIC)
    hashes = np.column_stack([words.hashes(), ~words.hashes(_STEM_BYTES)]).ravel()
    valid_idx = np.flatnonzero(
        np.column_stack(
            [words.ends > words.starts, words.ends - words.starts >= _STEM_BYTES]
        )
    )
    features = hashes[valid_idx]
    offsets = np.searchsorted(valid_idx, 2 * words.offsets)
    is_first = sort_segments(features, offsets)
    keep_idx = np.flatnonzero(is_first | np.roll(is_first, 1))
    return np.where(
        is_first[keep_idx], features[keep_idx], splitmix64(features[keep_idx])
    ), np.searchsorted(keep_idx, offsets)


def _lookup_features(
    texts: pa.Array, vocabulary: HashLookup
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `vocabulary` indices of each text's known features, with per-text offsets."""
    features, offsets = _extract_features(texts)
    positions, feature_ids = vocabulary.find(features)
    return feature_ids, np.searchsorted(positions, offsets)


def _select_features(
    examples: DataFrame, config: TrainingConfig, workspace: Workspace
) -> tuple[HashLookup, np.ndarray]:
    """Return the top toxic features by log-likelihood ratio, with their document frequencies."""

    def count_features(batches: Iterator[pa.Array]) -> Iterator[pa.RecordBatch]:
        for texts in batches:
            counts = pc.value_counts(_extract_features(texts)[0].view(np.int64))
            yield pa.record_batch(counts.flatten(), names=["feature", "texts"])

    non_toxic_counts, toxic_counts = (
        map_text_partitions(
            count_features,
            examples.filter(col("toxic") == label).select("text"),
            "feature long, texts long",
        ).withColumn("toxic_texts", label * col("texts"))
        for label in (0, 1)
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("texts", "toxic_texts")]
    counts = workspace.keep(
        non_toxic_counts.union(toxic_counts).groupBy("feature").agg(*sum_exprs)
    )
    totals = counts.agg(*sum_exprs).fillna(0).first()
    toxic_prior = (totals.toxic_texts + 1) / (totals.texts + 2)

    def llr_term(observed: Column, expected_rate: float) -> Column:
        return when(
            observed > 0, observed * log(observed / (col("texts") * expected_rate))
        ).otherwise(0.0)

    toxic_freq = col("toxic_texts")
    llr = llr_term(toxic_freq, toxic_prior) + llr_term(
        col("texts") - toxic_freq, 1 - toxic_prior
    )
    candidates = counts.filter(
        (toxic_freq > col("texts") * toxic_prior) & (llr >= config.min_evidence)
    )
    selected = (
        candidates.orderBy(llr.desc(), "feature").limit(config.max_cues).toArrow()
    )
    features = selected["feature"].to_numpy().view(np.uint64)
    return (
        HashLookup(np.sort(features)),
        selected["texts"].to_numpy()[np.argsort(features)],
    )


def _noisy_or(
    feature_ids: np.ndarray, offsets: np.ndarray, probs: np.ndarray, base_prob: float
) -> np.ndarray:
    return -np.expm1(
        np.log1p(-base_prob)
        + np.bincount(
            segment_ids(offsets), np.log1p(-probs[feature_ids]), len(offsets) - 1
        )
    )


def _fit_noisy_or(
    toxic_features: pa.ListArray,
    doc_freqs: np.ndarray,
    num_examples: int,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Estimate the per-feature and base probabilities by EM from the features of each toxic example.

    Non-toxic examples contribute only through `doc_freqs`, since none of their features can have been activated.
    """
    feature_ids = toxic_features.values.to_numpy()
    offsets = toxic_features.offsets.to_numpy()
    trials = doc_freqs + config.harmless_sightings
    probs = np.bincount(feature_ids, minlength=len(trials)) / trials
    base_prob = len(toxic_features) / (num_examples + 1)
    for _ in range(config.passes):
        inverse_scores = 1 / _noisy_or(feature_ids, offsets, probs, base_prob)
        probs *= (
            np.bincount(feature_ids, inverse_scores[segment_ids(offsets)], len(trials))
            / trials
        )
        base_prob *= inverse_scores.sum() / (num_examples + 1)
    return probs, base_prob
