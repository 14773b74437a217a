"""Quality and toxicity classifiers trained with co-training (Blum and Mitchell, COLT 1998).

For each trait, one model uses text content features and another uses page metadata. In every round, both score
all unlabelled documents, and each is refitted with the other's most confident predictions as pseudo-labels.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    nullifzero,
    xxhash64,
)

from tickloom.llm.documents import NULL_ID_SENTINEL, text_or_empty, with_computed
from tickloom.llm.linear import LinearModel, fit_logistic, sigmoid
from tickloom.llm.parcels import Batches
from tickloom.llm.scratch import ScratchSpace
from tickloom.llm.views import VIEWS, build_views, hash_page_metadata
from tickloom.llm.words import iter_chunks

TRAITS = ("quality", "toxic")

type ViewModels = Mapping[tuple[str, str], LinearModel]


@dataclass(frozen=True)
class CoTrainingConfig:
    """Configuration for :func:`train_classifier`.

    Training uses a seeded sample of at most ``max_labelled`` distinct labelled texts, with every fourth held
    out for calibration. Each round, a view may contribute ``pseudo_labels`` more examples per class and trait,
    provided their calibrated probability is at least ``confidence``. The labelled and pseudo-labelled samples
    are each capped at ``max_sample_bytes``.
    """

    metadata: Sequence[str] = ("source", "lang")
    rounds: int = 2
    confidence: float = 0.95
    pseudo_labels: int = 250
    max_labelled: int = 20_000
    max_sample_bytes: int = 64 << 20
    features: int = 512
    seed: int = 0


def _text() -> Column:
    return make_valid_utf8(text_or_empty()).alias("text")


@dataclass(frozen=True)
class Classifier:
    """A calibrated model per trait and view, plus the per-trait weights and bias that blend the views."""

    models: ViewModels
    blends: Mapping[str, tuple[np.ndarray, float]]
    metadata: Sequence[str]
    pseudo_labelled: int

    def _chances(self, batch: pa.RecordBatch) -> pa.StructArray:
        views, probs = build_views(batch), {}
        for trait, (weights, bias) in self.blends.items():
            probs[trait] = sigmoid(
                _view_logits(self.models, trait, views) @ weights + bias
            )
        return pa.record_batch(probs).to_struct_array()

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``quality_score`` and ``toxic_score`` probabilities and a ``keep`` flag, without a shuffle.

        A document is kept if its quality score is at least 0.5 and its toxicity score is at most 0.5.
        Null, empty and blank texts are never kept. Null metadata is treated as a regular value. IDs are
        ignored, and duplicate rows get the same scores.
        """

        @arrow_udf("quality double, toxic double")
        def predict_proba(texts: pa.Array, metadata_hashes: pa.Array) -> pa.Array:
            batch = pa.record_batch({"text": texts, "facts": metadata_hashes})
            return pa.concat_arrays(
                [self._chances(chunk) for chunk in iter_chunks([batch])]
            )

        def build_columns(probs: Column) -> dict[str, Column]:
            keep = (
                (probs["quality"] >= 0.5)
                & (probs["toxic"] <= 0.5)
                & text_or_empty().rlike(r"\S")
            )
            return {
                "quality_score": probs["quality"],
                "toxic_score": probs["toxic"],
                "keep": keep,
            }

        return with_computed(
            docs,
            predict_proba(_text(), hash_page_metadata(self.metadata)),
            build_columns,
        )


def _view_logits(
    models: ViewModels, trait: str, views: Mapping[str, pa.Array]
) -> np.ndarray:
    return np.column_stack([models[trait, view].logits(views[view]) for view in VIEWS])


def _featurize(batches: Batches) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "draw": chunk["draw"], **build_views(chunk)}
        )


def _predict_batches(batches: Batches, models: ViewModels) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "content", 4 << 20):
        probs = {
            f"{trait}_{view}": sigmoid(model.logits(chunk[view]))
            for (trait, view), model in models.items()
        }
        yield pa.record_batch({"row": chunk["row"], **probs})


def _get_labelled_examples(
    sample: pa.Table, trait: str
) -> tuple[dict[str, pa.Array], np.ndarray]:
    """Return the feature views and targets of the rows labelled for ``trait``."""
    sample = sample.filter(pc.field(trait).is_valid())
    return {view: sample[view].combine_chunks() for view in VIEWS}, sample[
        trait
    ].to_numpy().astype(float)


@dataclass(frozen=True)
class _Trainer:
    """Runs co-training on ``pages``, which holds each document's two views and ``draw``, a seeded text hash."""

    pages: DataFrame
    settings: CoTrainingConfig
    scratch: ScratchSpace

    def fetch(self, sample: DataFrame) -> pa.Table:
        """Collect a bounded sample of rows and their views to the driver, up to ``max_sample_bytes``."""
        sample = sample.toArrow().sort_by("draw")
        sample = sample.filter(
            pc.less_equal(
                pc.cumulative_sum(sample["bytes"]), self.settings.max_sample_bytes
            )
        )
        broadcast_sample = broadcast(self.scratch.spark.createDataFrame(sample))
        return (
            self.pages.select("row", *VIEWS)
            .join(broadcast_sample, "row")
            .toArrow()
            .sort_by("draw")
        )

    def pseudo_labels(
        self, unlabelled: DataFrame, models: ViewModels, top_k: int
    ) -> pa.Table:
        """Return up to ``top_k`` most confident predictions per model and class, with the source view as ``teacher``."""
        schema = ", ".join(
            ["row long", *(f"{trait}_{view} double" for trait, view in models)]
        )
        scored = self.pages.select("row", *VIEWS).mapInArrow(
            partial(_predict_batches, models=models), schema
        )
        scored = self.scratch.table(unlabelled.join(scored, "row"))

        def select_top_k(trait: str, view: str, label: bool) -> DataFrame:
            prob = col(f"{trait}_{view}") if label else 1 - col(f"{trait}_{view}")
            top_rows = (
                scored.filter(prob >= self.settings.confidence)
                .orderBy(prob.desc(), "draw")
                .limit(top_k)
            )
            label_cols = (
                lit(label if name == trait else None).cast("boolean").alias(name)
                for name in TRAITS
            )
            return top_rows.select(
                "row", "draw", "bytes", lit(view).alias("teacher"), *label_cols
            )

        return self.fetch(
            reduce(
                DataFrame.union,
                (select_top_k(*args) for args in product(TRAITS, VIEWS, (False, True))),
            )
        )

    def fit(self, train_sets: Mapping[str, pa.Table], held_out: pa.Table) -> ViewModels:
        models = {}
        for trait, view in product(TRAITS, VIEWS):
            (views, targets), (held_out_views, held_out_targets) = (
                _get_labelled_examples(train_sets[view], trait),
                _get_labelled_examples(held_out, trait),
            )
            model = LinearModel.fit(views[view], targets, self.settings.features)
            models[trait, view] = model.calibrated(
                held_out_views[view], held_out_targets
            )
        return models

    def train(self, texts: DataFrame) -> Classifier:
        has_label = coalesce(*TRAITS).isNotNull()
        sample = self.fetch(
            texts.filter(has_label).orderBy("draw").limit(self.settings.max_labelled)
        )
        sample, is_held_out = (
            sample.select([*VIEWS, *TRAITS]),
            np.arange(sample.num_rows) % 4 == 3,
        )
        labelled = sample.filter(~is_held_out)
        held_out = sample.filter(is_held_out)

        models = self.fit(dict.fromkeys(VIEWS, labelled), held_out)
        num_pseudo_labelled = 0
        for round_idx in range(self.settings.rounds):
            predictions = self.pseudo_labels(
                texts.filter(~has_label),
                models,
                (round_idx + 1) * self.settings.pseudo_labels,
            )
            pseudo_labelled = {
                view: predictions.filter(pc.field("teacher") != view).select(
                    sample.column_names
                )
                for view in VIEWS
            }
            models = self.fit(
                {
                    view: pa.concat_tables([labelled, pseudo_labelled[view]])
                    for view in VIEWS
                },
                held_out,
            )
            num_pseudo_labelled = predictions.num_rows

        blends = {}
        for trait in TRAITS:
            views, targets = _get_labelled_examples(held_out, trait)
            blends[trait] = fit_logistic(_view_logits(models, trait, views), targets)
        return Classifier(models, blends, self.settings.metadata, num_pseudo_labelled)


def train_classifier(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> Classifier:
    """Co-train a classifier on ``docs``, given 0/1 ``quality`` and ``toxic`` labels for a subset, keyed by ``doc_id``.

    Texts are deduplicated so that a large group of duplicates neither dominates training nor leaks into the
    calibration set. Conflicting labels are resolved by majority vote, and ties are left unlabelled. Null labels
    and labels with null or unknown IDs are ignored. With no labels or no documents, every probability is 0.5.
    """
    text_hash = xxhash64(lit(config.seed), _text()).alias("draw")
    pages = docs.select(
        col("doc_id").cast("long"),
        text_hash,
        _text(),
        hash_page_metadata(config.metadata).alias("facts"),
    )
    pages = pages.mapInArrow(
        _featurize, "doc_id long, draw long, content binary, metadata binary"
    )
    size_bytes = (length("content") + length("metadata")).cast("long")
    votes = labels.groupBy("doc_id").agg(
        *(F.sum(2 * col(trait).cast("int") - 1).alias(trait) for trait in TRAITS)
    )
    with ScratchSpace(docs.sparkSession, "classifier") as scratch:
        pages = scratch.table(
            pages.withColumns(
                {"row": monotonically_increasing_id(), "bytes": size_bytes}
            )
        )
        first_doc_cols = (
            min_by(name, coalesce("doc_id", lit(NULL_ID_SENTINEL))).alias(name)
            for name in ("row", "bytes")
        )
        majority_labels = (
            (nullifzero(F.sum(trait)) > 0).alias(trait) for trait in TRAITS
        )
        pages_with_votes = pages.join(scratch.table(votes), "doc_id", "left")
        distinct_texts = scratch.table(
            pages_with_votes.groupBy("draw").agg(*first_doc_cols, *majority_labels)
        )
        return _Trainer(pages, config, scratch).train(distinct_texts)
