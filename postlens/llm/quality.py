"""A quality classifier co-trained on text content and page metadata.

Pseudo-labelling follows A. Blum and T. Mitchell, "Combining labeled and unlabeled data with
co-training" (1998). Calibration follows J. Platt, "Probabilistic outputs for support vector machines" (1999).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.binding import with_column_once
from postlens.llm.documents import KEY_TYPE, document_key, drop_rows, text_or_empty
from postlens.llm.lexicon import Lexicon
from postlens.llm.logistic import Logistic, sigmoid
from postlens.llm.quality_views import (
    extract_content_features,
    extract_metadata_features,
    randomize_letters,
)
from postlens.llm.steps import get_top_k, checkpoint_step
from postlens.operators.joins import lookup_join

VIEWS = ("content", "metadata")
_METADATA_COLUMN_TYPES = {"source": "string", "lang": "string", "n_chars": "bigint"}
_FOLDS = 4
# About one in this many positive examples is also randomised to create a synthetic negative (noise).
_NOISE_SAMPLE_INTERVAL = 4


@dataclass(frozen=True)
class TrainingConfig:
    """Co-training settings. Classifiers are fitted on at most ``max_labelled`` labelled rows, sampled by hash.

    In each of the ``exchanges`` rounds, each view scores all unlabelled documents and pseudo-labels about
    ``per_exchange`` of them for the other view. It selects the most confident predictions with a class
    probability of at least ``confidence``, stratified by class and capped at a quarter of the number of
    ground-truth labels. A pseudo-label has a sample weight of ``pseudo_trust``; a ground-truth label has 1.

    Labelled data rarely includes gibberish that looks like prose, so the content view is augmented with
    randomised copies of positive examples as negatives, weighted like pseudo-labels.
    """

    max_labelled: int = 20_000
    exchanges: int = 3
    per_exchange: int = 1000
    confidence: float = 0.9
    pseudo_trust: float = 0.25
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A calibrated classifier per view, the ``blend`` of their log-odds, and each view's pseudo-label count."""

    views: dict[str, Logistic]
    blend: Logistic
    received: dict[str, int]


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = 0.5,
    config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Co-train on the (``doc_id``, ``quality``) labels and the unlabelled documents, then score every document.

    Returns one row per input row: ``doc_id``, ``score`` (the probability of high quality), ``keep``
    (whether the score is at least ``threshold``), ``content_score``, ``metadata_score`` and ``key``.

    Null or blank text scores 0. A null or missing ``source``, ``lang`` or ``n_chars`` is treated
    as unknown. A label is ignored if its id is null or unmatched, if it is neither 0 nor 1, or if it conflicts
    with another label. Training requires both classes; otherwise every non-blank text scores
    0.5. Long texts are not truncated, duplicate rows get the same score, and a score equal to the
    threshold is kept. Other columns are ignored, and empty input returns no rows.
    """
    features = extract_view_features(docs, *fit_lexicon(docs, labels, config))
    return apply_model(features, co_train(features, labels, config), threshold)


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Drop rows that ``score_quality`` scores below ``threshold``, preserving all columns."""
    return drop_rows(
        docs,
        score_quality(docs, labels, threshold).where(~F.col("keep")),
        *_metadata_columns(docs),
    )


def fit_lexicon(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> tuple[Lexicon, DataFrame]:
    """Fit an n-gram lexicon on up to ``max_labelled`` labelled documents; return it with their ``doc_id`` and ``label``."""
    texts = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().cast("binary").alias("text")
    )
    matched_labels = _get_consistent_labels(labels).join(
        texts.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    lexicon_labels = checkpoint_step(
        get_top_k(
            matched_labels,
            config.max_labelled,
            F.xxhash64(F.lit(config.seed), "doc_id"),
        )
    )
    return Lexicon.of(texts.join(F.broadcast(lexicon_labels), "doc_id")), lexicon_labels


def extract_view_features(
    docs: DataFrame, lexicon: Lexicon, lexicon_labels: DataFrame | None = None
) -> DataFrame:
    """Return ``key``, ``has_words`` and the features of both ``VIEWS`` for each document, without shuffling text.

    If the lexicon was fitted on these documents, pass the labels it used as ``lexicon_labels``. A sample of the
    positive examples then also gets the content features of a randomised copy in the ``noise`` column.
    """
    available_columns = _metadata_columns(docs)
    metadata = (
        (F.col(name) if name in available_columns else F.lit(None))
        .try_cast(data_type)
        .alias(name)
        for name, data_type in _METADATA_COLUMN_TYPES.items()
    )
    keyed_docs = docs.select(
        document_key(*available_columns),
        text_or_empty().cast("binary").alias("text"),
        *metadata,
    )
    if lexicon_labels is None:
        with_labels = keyed_docs.withColumn("label", F.lit(None).cast("int"))
    else:
        with_labels = keyed_docs.join(
            F.broadcast(lexicon_labels),
            F.col("key.doc_id") == lexicon_labels["doc_id"],
            "left",
        )
    schema = f"key {KEY_TYPE}, has_words boolean, content array<float>, metadata array<float>, noise array<float>"
    return checkpoint_step(
        with_labels.mapInArrow(partial(_featurize_batches, lexicon=lexicon), schema)
    )


def co_train(
    features: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel | None:
    """Train on the output of ``extract_view_features``. Return None unless the labels include both classes."""
    sample_hash = F.xxhash64(F.lit(config.seed), "key").alias("lot")
    non_blank = features.where("has_words").select(
        "key.doc_id", sample_hash, *VIEWS, "noise"
    )
    examples = checkpoint_step(
        lookup_join(non_blank, _get_consistent_labels(labels), ["doc_id"])
    )
    labelled = get_top_k(
        examples.where(F.isnotnull("label")), config.max_labelled, "lot"
    ).toArrow()
    targets = labelled["label"].to_numpy()
    if len(np.unique(targets)) < 2:
        return None

    trainers = {
        view: _ViewTrainer(
            _to_feature_matrix(labelled, view), targets, config.pseudo_trust
        )
        for view in VIEWS
    }
    noise = labelled.filter(pc.is_valid(labelled["noise"]))
    trainers["content"].add(
        _to_feature_matrix(noise, "noise"), np.zeros(len(noise), int)
    )
    labels_per_round = min(config.per_exchange, len(targets) / 4)
    class_quotas = [
        math.ceil(labels_per_round * np.mean(targets == label)) for label in (0, 1)
    ]
    unlabelled = examples.where(F.isnull("label"))
    for _ in range(config.exchanges):
        models = {view: trainer.fit() for view, trainer in trainers.items()}
        pseudo_labels = _select_pseudo_labels(
            unlabelled, models, class_quotas, config.confidence
        ).sort_by("lot")
        if not len(pseudo_labels):
            break
        for view, trainer in trainers.items():
            from_other_view = pseudo_labels.filter(
                pc.not_equal(pseudo_labels["teacher"], view)
            )
            trainer.receive(
                _to_feature_matrix(from_other_view, view),
                from_other_view["label"].to_numpy(),
            )
        used_hashes = features.sparkSession.createDataFrame(
            pseudo_labels.select(["lot"])
        )
        unlabelled = unlabelled.join(F.broadcast(used_hashes), "lot", "left_anti")
    return _calibrate_model(trainers, targets)


def apply_model(
    features: DataFrame, model: QualityModel | None, threshold: float = 0.5
) -> DataFrame:
    """Score the output of ``extract_view_features``, which need not come from the training corpus."""
    log_odds = {
        view: model.views[view].column(F.col(view)) if model else F.lit(0.0)
        for view in VIEWS
    }
    blended_log_odds = model.blend.column(F.col("odds")) if model else F.lit(0.0)
    score = F.when(F.col("has_words"), sigmoid(blended_log_odds)).otherwise(0.0)
    scored = with_column_once(
        with_column_once(features, "odds", F.array(*log_odds.values())), "score", score
    )
    return scored.select(
        "key.doc_id",
        "score",
        (F.col("score") >= threshold).alias("keep"),
        *(
            sigmoid(F.col("odds")[index]).alias(f"{view}_score")
            for index, view in enumerate(VIEWS)
        ),
        "key",
    )


class _ViewTrainer:
    """Trains one view's classifier. Stores the labelled sample first, followed by the down-weighted examples."""

    def __init__(self, features: np.ndarray, targets: np.ndarray, pseudo_trust: float):
        self.features = features
        self.targets = targets
        self.pseudo_trust = pseudo_trust
        self.labelled, self.received = len(targets), 0

    def receive(self, features: np.ndarray, targets: np.ndarray) -> None:
        """Add examples pseudo-labelled by the other view."""
        self.add(features, targets)
        self.received += len(targets)

    def add(self, features: np.ndarray, targets: np.ndarray) -> None:
        self.features = np.vstack(
            [self.features, features.reshape(-1, self.features.shape[1])]
        )
        self.targets = np.append(self.targets, targets)

    def fit(self, holdout_indices: np.ndarray | None = None) -> Logistic:
        sample_weights = np.where(
            np.arange(len(self.targets)) < self.labelled, 1.0, self.pseudo_trust
        )
        if holdout_indices is not None:
            sample_weights[holdout_indices] = 0.0
        return Logistic.fit(self.features, self.targets, sample_weights)

    def held_out_odds(self) -> np.ndarray:
        """Return the out-of-fold log-odds of each labelled row, using stratified cross-validation."""
        log_odds = np.zeros(self.labelled)
        indices_by_class = self.targets[: self.labelled].argsort(kind="stable")
        for fold in range(_FOLDS):
            holdout_indices = indices_by_class[fold::_FOLDS]
            log_odds[holdout_indices] = self.fit(holdout_indices).log_odds(
                self.features[holdout_indices]
            )
        return log_odds


def _calibrate_model(
    trainers: dict[str, _ViewTrainer], targets: np.ndarray
) -> QualityModel:
    """Fit Platt scaling for each view, then the blend weights, on out-of-fold predictions of ground-truth labels."""
    n_positive = targets.sum()
    n_negative = len(targets) - targets.sum()
    smoothed_targets = np.where(
        targets == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    models, calibrated_log_odds = {}, []
    for view, trainer in trainers.items():
        log_odds = trainer.held_out_odds()[:, None]
        calibrator = Logistic.fit_rising(log_odds, smoothed_targets)
        models[view] = trainer.fit().then(calibrator)
        calibrated_log_odds.append(calibrator.log_odds(log_odds))
    pseudo_label_counts = {view: trainer.received for view, trainer in trainers.items()}
    return QualityModel(
        models,
        Logistic.fit_rising(np.column_stack(calibrated_log_odds), smoothed_targets),
        pseudo_label_counts,
    )


def _select_pseudo_labels(
    unlabelled: DataFrame,
    models: dict[str, Logistic],
    class_quotas: list[int],
    min_confidence: float,
) -> pa.Table:
    """Select the most confident predictions for each ``teacher`` view and class, up to the class quota.

    A single view can detect low quality but cannot rule it out, so a document is pseudo-labelled
    positive only if the other view does not predict negative.
    """
    selections = []
    log_odds = F.array(*(model.column(F.col(view)) for view, model in models.items()))
    scored = with_column_once(unlabelled, "odds", log_odds)
    for index, view in enumerate(models):
        for label, quota in enumerate(class_quotas):
            margin = F.col("odds")[index] * (2 * label - 1)
            is_confident = (sigmoid(margin) >= min_confidence) & (
                F.array_min("odds") * label >= 0
            )
            most_confident = get_top_k(
                scored.where(is_confident), quota, F.desc(margin), "lot"
            )
            selections.append(
                most_confident.select(
                    "lot",
                    *VIEWS,
                    F.lit(view).alias("teacher"),
                    F.lit(label).alias("label"),
                )
            )
    return reduce(DataFrame.union, selections).toArrow()


def _get_consistent_labels(labels: DataFrame) -> DataFrame:
    quality = F.col("quality").cast("int")
    by_document = labels.where(quality.isin(0, 1)).groupBy(
        F.col("doc_id").cast("bigint").alias("doc_id")
    )
    return by_document.agg(
        F.when(F.min(quality) == F.max(quality), F.min(quality)).alias("label")
    ).dropna()


def _to_feature_matrix(table: pa.Table, view: str) -> np.ndarray:
    return pc.list_flatten(table[view]).to_numpy().reshape(len(table) or 1, -1)


def _metadata_columns(docs: DataFrame) -> list[str]:
    return [name for name in _METADATA_COLUMN_TYPES if name in docs.columns]


def _featurize_batches(
    batches: Iterator[pa.RecordBatch], lexicon: Lexicon
) -> Iterator[pa.RecordBatch]:
    def featurize_content(text: bytes, label: int | None) -> np.ndarray:
        return extract_content_features(text, lexicon, label)

    def featurize_noise(text: bytes, label: int | None) -> np.ndarray | None:
        """Return features for a randomised copy of a sampled positive. Skip text that barely changes, e.g. non-Latin."""
        if label != 1 or len(text) % _NOISE_SAMPLE_INTERVAL:
            return None
        noisy_text = randomize_letters(text)
        is_noise = 2 * np.count_nonzero(
            np.frombuffer(noisy_text, np.uint8) != np.frombuffer(text, np.uint8)
        ) > len(text)
        return extract_content_features(noisy_text, lexicon) if is_noise else None

    feature_type = pa.list_(pa.float32())
    for batch in batches:
        texts, labels, *metadata = (
            batch[name].to_pylist()
            for name in ("text", "label", *_METADATA_COLUMN_TYPES)
        )
        yield pa.record_batch(
            {
                "key": batch["key"],
                "has_words": pa.array(
                    [bool(text.strip()) for text in texts], pa.bool_()
                ),
                "content": pa.array(
                    map(featurize_content, texts, labels), feature_type
                ),
                "metadata": pa.array(
                    map(extract_metadata_features, *metadata), feature_type
                ),
                "noise": pa.array(map(featurize_noise, texts, labels), feature_type),
            }
        )
