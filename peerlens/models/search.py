"""Seeded random hyperparameter search: budgets, trials and trial result tables."""

import logging
import math
import random
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched
from statistics import fmean
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from peerlens.models.inputs import TrainingData
from peerlens.models.ledger import ENTRY_SCHEMA, Entry, Ledger
from peerlens.operators.metrics import compute_auc_metrics, union_with_key
from peerlens.runtime import MAX_CONCURRENT_JOBS, run_concurrently, create_small_df
from peerlens.schema import LABEL

log = logging.getLogger(__name__)

EARLY_STOPPING_ROUNDS = 50

Params = Mapping[str, float]


class ParamRange(NamedTuple):
    """Search range for a hyperparameter. Integer bounds produce integer values."""

    low: float
    high: float
    log_scale: bool = False

    def at(self, quantile: float) -> float:
        """Map a quantile in [0, 1) to a value in the range."""
        if isinstance(self.low, int):
            return self.low + math.floor(quantile * (self.high - self.low + 1))
        if self.log_scale:
            return self.low * (self.high / self.low) ** quantile
        return self.low + quantile * (self.high - self.low)


SearchSpace = Mapping[str, ParamRange]


@dataclass(frozen=True)
class Budget:
    """Search budget for a training run: the search space and trial count for each learner.

    ``patience`` is the number of trees without improvement that triggers early stopping.
    """

    spaces: Mapping[str, SearchSpace]
    trials: int
    patience: int = EARLY_STOPPING_ROUNDS

    def with_ranges(self, *learners: str, **ranges: ParamRange) -> "Budget":
        """Return a copy with ranges overridden for the given learners (all by default)."""
        overrides = {
            name: {**self.spaces[name], **ranges} for name in learners or self.spaces
        }
        return replace(self, spaces={**self.spaces, **overrides})

    def candidates(self, seed: int) -> dict[str, list[Params]]:
        candidates = {}
        for learner, space in self.spaces.items():
            rng = random.Random(f"{seed}:{learner}")
            candidates[learner] = [
                {
                    name: param_range.at(rng.random())
                    for name, param_range in space.items()
                }
                for _ in range(self.trials)
            ]
        return candidates


class Trial(NamedTuple):
    """A candidate and its fold scores. If a fit fails, its fold score and the mean are None."""

    learner: str
    number: int
    params: Params
    fold_scores: list[float | None]

    @property
    def mean_score(self) -> float | None:
        return None if None in self.fold_scores else fmean(self.fold_scores)


def plan_trials(candidates: Mapping[str, Sequence[Params]]) -> list[Trial]:
    return [
        Trial(learner, number, params, [])
        for learner, param_sets in candidates.items()
        for number, params in enumerate(param_sets, 1)
    ]


class SearchProgress:
    """Ledger-backed cache of fold scores for one search. ``shared`` params apply to every fit.

    Without a ledger, no scores are loaded or persisted.
    """

    def __init__(self, data: TrainingData, ledger: Ledger | None, **shared: float):
        self._ledger = ledger
        self._shared = {**shared, "seed": data.seed}
        self._known = {}
        if ledger:
            self._digest = data.digest()
            self._known = ledger.scores(self._digest)

    def score(self, trial: Trial, fold: int) -> float | None:
        return self._known.get(self._entry(trial, fold))

    def record(self, fits: Sequence[tuple[Trial, int, float]]) -> None:
        """Record completed fits, given as ``(trial, fold, score)`` tuples."""
        scores = {self._entry(trial, fold): score for trial, fold, score in fits}
        if self._ledger:
            rows = [(*entry, score, None) for entry, score in scores.items()]
            schema = f"{ENTRY_SCHEMA}, score double, error string"
            self._ledger.record(
                self._digest, create_small_df(self._ledger.spark, rows, schema)
            )
        self._known.update(scores)

    def _entry(self, trial: Trial, fold: int) -> Entry:
        return Entry.of(trial.learner, {**trial.params, **self._shared}, fold)


def run_trials(
    spark: SparkSession,
    candidates: Mapping[str, Sequence[Params]],
    predict: Callable[[Trial, int], DataFrame],
    n_folds: int,
    progress: SearchProgress | None = None,
    parallelism: int = MAX_CONCURRENT_JOBS,
) -> list[Trial]:
    """Score every candidate on every fold by average precision (0 if there are no positives).

    ``predict(trial, fold)`` returns ``score`` and ``label`` for the fold's held-out rows. Up to
    ``parallelism`` fits run concurrently, and each is reduced to its score as soon as it finishes.
    Fits recorded in ``progress`` are skipped. Failed fits are rerun, as the error may be transient.
    """

    def evaluate_fold(trial: Trial, fold: int) -> float | None:
        if progress and (cached_score := progress.score(trial, fold)) is not None:
            return cached_score
        try:
            predictions = predict(trial, fold).select("score", LABEL).persist()
            try:
                metrics = compute_auc_metrics(
                    union_with_key({fold: predictions})
                ).collect()
            finally:
                predictions.unpersist()
        except (PySparkException, Py4JJavaError):
            log.exception(
                "Skipping trial %d of %s: %s", trial.number, trial.learner, trial.params
            )
            return None
        score = math.fsum(row.auprc or 0.0 for row in metrics)
        if progress:
            progress.record([(trial, fold, score)])
        return score

    trials = plan_trials(candidates)
    jobs = (
        partial(evaluate_fold, trial, fold)
        for trial in trials
        for fold in range(n_folds)
    )
    results = batched(run_concurrently(spark, *jobs, at_once=parallelism), n_folds)
    return [
        trial._replace(fold_scores=list(scores))
        for trial, scores in zip(trials, results)
    ]


def select_best_trials(trials: Sequence[Trial]) -> dict[str, Trial]:
    """Return each learner's trial with the highest mean score. Ties go to the earliest trial."""
    best = {}
    for learner in dict.fromkeys(trial.learner for trial in trials):
        successful = [
            t for t in trials if t.learner == learner and t.mean_score is not None
        ]
        if not successful:
            raise RuntimeError(
                f"Every trial of {learner} failed; see the log or the ledger."
            )
        best[learner] = max(successful, key=lambda trial: trial.mean_score)
    return best


def get_best_params(trials: Sequence[Trial]) -> dict[str, Params]:
    return {
        learner: trial.params for learner, trial in select_best_trials(trials).items()
    }


def build_trials_table(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    best = select_best_trials(trials)
    return create_small_df(
        spark,
        [(*trial, trial.mean_score, trial is best[trial.learner]) for trial in trials],
        "learner string, trial int, params map<string, double>, "
        "fold_scores array<double>, mean_score double, is_best boolean",
    )
