"""Training and cross-validated tuning of three class-weighted gradient boosting learners.

The learners differ in categorical feature handling and early stopping:

* ``gbt_nominal`` splits on unordered category sets and stops early when validation average
  precision stops improving.
* ``gbt_ordinal`` treats category codes as ordinal values, subsamples rows and keeps all trees.
* ``gbt_target`` uses smoothed target encoding and is truncated at its best validation AUROC.
"""

import logging
from collections.abc import Mapping, Sequence, Set
from dataclasses import asdict, dataclass
from functools import partial
from itertools import batched, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col, concat, expr

from peerlens.functions.arithmetic import sigmoid
from peerlens.models.binning import EDGE_ROWS, BinnedTable
from peerlens.models.inputs import Encoder, TrainingData
from peerlens.models.ledger import ENTRY_SCHEMA, Entry, Ledger
from peerlens.models.search import (
    EARLY_STOPPING_ROUNDS,
    Budget,
    Params,
    ParamRange,
    Trial,
    select_best_trials,
    plan_trials,
)
from peerlens.models.shared_passes import grow_all
from peerlens.models.tree_growth import AUPRC, AUROC
from peerlens.models.tree_statistics import Fit, Settings
from peerlens.models.trees import (
    NODE_SCHEMA,
    Forest,
    sum_tree_outputs,
    deserialize_nodes,
)
from peerlens.operators.encoding import NO_FOLD, TargetEncoder, fit_target_encoding
from peerlens.operators.sampling import N_FOLDS
from peerlens.runtime import run_concurrently, new_scratch_path, create_small_df
from peerlens.schema import MEMBER_SCORES
from peerlens.sources.tables import read_table, write_table

log = logging.getLogger(__name__)

NOMINAL = "gbt_nominal"
ORDINAL = "gbt_ordinal"
TARGET = "gbt_target"

# Hyperparameter search spaces for a full run.
SPACES = {
    NOMINAL: {
        "n_trees": ParamRange(200, 1000),
        "max_leaves": ParamRange(15, 63),
        "learning_rate": ParamRange(0.01, 0.15, log_scale=True),
        "feature_share": ParamRange(0.5, 1.0),
        "l2": ParamRange(0.5, 5.0),
        "min_leaf_rows": ParamRange(100, 100),
    },
    ORDINAL: {
        "n_trees": ParamRange(200, 1000),
        "max_depth": ParamRange(3, 10),
        "learning_rate": ParamRange(0.01, 0.2, log_scale=True),
        "row_share": ParamRange(0.5, 1.0),
        "feature_share": ParamRange(0.5, 1.0),
        "l1": ParamRange(0.001, 10.0, log_scale=True),
        "l2": ParamRange(0.001, 10.0, log_scale=True),
        "min_leaf_weight": ParamRange(1, 20),
        "min_split_gain": ParamRange(0.0, 5.0),
    },
    TARGET: {
        "n_trees": ParamRange(200, 1000),
        "max_depth": ParamRange(4, 10),
        "learning_rate": ParamRange(0.01, 0.2, log_scale=True),
        "l2": ParamRange(1.0, 15.0),
        "max_bins": ParamRange(32, 255),
        "random_strength": ParamRange(0.0, 3.0),
        "bagging_temperature": ParamRange(0.0, 2.0),
    },
}

# Default hyperparameters for training without a search.
_BASE_PARAMS = {"n_trees": 200, "learning_rate": 0.03, "feature_share": 0.5, "l2": 5.0}
UNTUNED = {
    NOMINAL: {**_BASE_PARAMS, "n_trees": 1000, "max_leaves": 15, "min_leaf_rows": 100},
    ORDINAL: {**_BASE_PARAMS, "max_depth": 3, "row_share": 0.75, "min_leaf_weight": 10},
    TARGET: {
        **_BASE_PARAMS,
        "max_depth": 4,
        "max_bins": 64,
        "bagging_temperature": 1.0,
    },
}


@dataclass(frozen=True)
class BoostedModel:
    """A tree ensemble whose outputs sum to log-odds, with an optional target encoder."""

    learner: str
    forest: Forest
    encoder: Encoder
    rates: TargetEncoder | None = None

    @property
    def column(self) -> str:
        return f"{self.learner}_score"

    def score(self, rows: DataFrame, out_of_fold: bool = False) -> DataFrame:
        """Add the positive-class probability to encoded rows.

        With ``out_of_fold``, each training row's target encoding excludes its own ``fold``.
        """
        input_df = rows
        if self.rates:
            input_df = (
                self.rates.out_of_fold(rows) if out_of_fold else self.rates.unseen(rows)
            )
        log_odds = sum_tree_outputs(
            self.forest, _learner_feature_vector(self.learner, self.encoder)
        )
        return input_df.select(*rows.columns, sigmoid(log_odds).alias(self.column))

    def save(self, spark: SparkSession, path: str) -> None:
        nodes_df = spark.createDataFrame(self.forest.nodes, NODE_SCHEMA)
        write_table(nodes_df, f"{path}/trees")
        if self.rates:
            write_table(self.rates.table, f"{path}/rates")

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, learner: str, encoder: Encoder
    ) -> "BoostedModel":
        forest = Forest(
            read_table(spark, f"{path}/trees", f"{learner} model").toArrow()
        )
        if learner != TARGET:
            return cls(learner, forest, encoder)
        rates_df = read_table(spark, f"{path}/rates", f"{learner} model's label rates")
        return cls(
            learner, forest, encoder, TargetEncoder(rates_df, encoder.categorical)
        )


class FitResult(NamedTuple):
    """A fitted model with its training loss and validation AUC for each boosting round."""

    model: BoostedModel
    losses: list[float]
    areas: list[float | None]

    def learning_curve(self, spark: SparkSession) -> DataFrame:
        rounds = enumerate(zip(self.losses, self.areas), 1)
        best_round = len(self.model.forest.roots)
        return create_small_df(
            spark,
            [
                (round_no, *metrics, round_no == best_round)
                for round_no, metrics in rounds
            ],
            "round_no int, train_loss double, validation_area double, is_best boolean",
        )


class BoostingProblem:
    """Training data that is binned once and reused across fits. Test rows are excluded.

    ``gbt_target`` needs a separate target encoding for each held-out fold, or for ``NO_FOLD``.
    ``encoding_folds`` lists those folds, and their encodings are appended as extra columns.
    """

    def __init__(
        self,
        data: TrainingData,
        encoding_folds: Sequence[int] = (),
        bin_sample_size: int = EDGE_ROWS,
    ):
        encoder = data.encoder
        df = data.train.withColumn("inputs", col("features"))
        tasks = (
            partial(_fit_rate_encoder, data.other_folds(fold), encoder)
            for fold in encoding_folds
        )
        self._data = data
        self._rates = dict(
            zip(encoding_folds, run_concurrently(df.sparkSession, *tasks))
        )
        rate_cols = [f"{name}_rate" for name in encoder.categorical]
        for target_encoder in self._rates.values():
            extended_inputs = concat("inputs", array(*rate_cols))
            df = (
                target_encoder.out_of_fold(df)
                .withColumn("inputs", extended_inputs)
                .drop(*rate_cols)
            )
        n_features = len(encoder.names) + len(encoding_folds) * len(rate_cols)
        cat_indices = encoder.categorical_places
        self.table = BinnedTable.of(
            df, n_features, cat_indices, data.seed, bin_sample_size
        )
        cardinalities = dict(
            encoder.vocabulary.table.groupBy("feature").count().collect()
        )
        self._nominal = {
            idx: cardinalities.get(encoder.names[idx], 0) for idx in cat_indices
        }

    def plan(
        self,
        learner: str,
        params: Params,
        held_out_fold: int = NO_FOLD,
        patience: int | None = None,
    ) -> Fit:
        """Configure a fit. Without ``patience``, ``gbt_nominal`` uses all rows and all trees."""
        columns = list(range(len(self._data.encoder.names)))
        fit = Fit(Settings(**params), columns, {}, self._data.seed, held_out_fold)
        if learner == NOMINAL:
            eval_metric = None if patience is None else AUPRC
            return fit._replace(
                nominal=self._nominal, watch=eval_metric, patience=patience
            )
        if learner == TARGET:
            offset = len(columns) + list(self._rates).index(held_out_fold) * len(
                self._nominal
            )
            rate_indices = {
                idx: column for column, idx in enumerate(self._nominal, offset)
            }
            return fit._replace(
                columns=[rate_indices.get(c, c) for c in columns], watch=AUROC
            )
        return fit

    def fit(
        self, params: Mapping[str, Params], patience: int = EARLY_STOPPING_ROUNDS
    ) -> dict[str, FitResult]:
        """Train the learners in ``params`` concurrently."""
        learners, results = list(params), {}
        fits = [self.plan(name, params[name], patience=patience) for name in learners]
        for row in (
            row
            for results_df in grow_all(self.table, fits)
            for row in results_df.collect()
        ):
            name = learners[row.fit]
            if row.error:
                raise RuntimeError(f"The fit of {name} failed. {row.error}")
            target_encoder = self._rates[NO_FOLD] if name == TARGET else None
            model = BoostedModel(
                name,
                Forest(deserialize_nodes(row.trees)),
                self._data.encoder,
                target_encoder,
            )
            results[name] = FitResult(model, row.losses, row.areas)
        return results


def fit_learners(
    data: TrainingData,
    params: Mapping[str, Params],
    patience: int = EARLY_STOPPING_ROUNDS,
) -> dict[str, FitResult]:
    """Fit learners on the training split. Test rows are never used, even for early stopping."""
    return BoostingProblem(data, [NO_FOLD] if TARGET in params else []).fit(
        params, patience
    )


def fit_boosted(
    learner: str,
    data: TrainingData,
    params: Params,
    patience: int = EARLY_STOPPING_ROUNDS,
) -> BoostedModel:
    return fit_learners(data, {learner: params}, patience)[learner].model


class BoostedSearch:
    """Random hyperparameter search over the budget's learners, cross-validated on shared folds.

    Each fit trains all its trees and is scored by average precision on the held-out fold
    (``gbt_target`` at its best round). Scores are recorded in the ledger as fits complete, so a
    search with the same rows, folds and settings reuses them and runs only the missing fits.
    """

    def __init__(self, data: TrainingData, budget: Budget, ledger: Ledger):
        self._data = data
        self._ledger = ledger
        self._digest = data.digest()
        self._trials = plan_trials(budget.candidates(data.seed))
        self._cases = list(product(self._trials, range(N_FOLDS)))
        self.n_fits = len(self._cases)

    def finished(self) -> set[tuple[str, int, int]]:
        """Return the learner, trial number and fold of each fit already in the ledger."""
        cached_scores = self._ledger.scores(self._digest)
        completed = (
            case for case in self._cases if self._entry(*case) in cached_scores
        )
        return {(trial.learner, trial.number, fold) for trial, fold in completed}

    def advance(self, max_fits: int | None = None) -> None:
        """Run the pending fits, limited to the first ``max_fits`` if given."""
        cached_scores = self._ledger.scores(self._digest)
        cases = sorted(self._cases, key=lambda case: case[0].number)
        params_by_entry = {
            self._entry(trial, fold): trial.params for trial, fold in cases
        }
        pending = [entry for entry in params_by_entry if entry not in cached_scores][
            :max_fits
        ]
        log.info("Making %d of the search's %d fits", len(pending), self.n_fits)
        if not pending:
            return
        encoding_folds = sorted(
            {entry.fold for entry in pending if entry.learner == TARGET}
        )
        problem = BoostingProblem(self._data, encoding_folds)
        fits = [
            problem.plan(entry.learner, params_by_entry[entry], entry.fold)
            for entry in pending
        ]
        indexed_entries = [(idx, *entry) for idx, entry in enumerate(pending)]
        entries_df = broadcast(
            create_small_df(
                self._ledger.spark, indexed_entries, f"fit int, {ENTRY_SCHEMA}"
            )
        )
        for results_df in grow_all(problem.table, fits):
            self._ledger.record(self._digest, results_df.join(entries_df, "fit"))

    def trials(self) -> list[Trial]:
        """Complete the search and return its trials.

        A failed fit has no score, and its error is recorded in the ledger.
        """
        self.advance()
        cached_scores = self._ledger.scores(self._digest)
        trial_scores = batched(
            (cached_scores[self._entry(*case)] for case in self._cases), N_FOLDS
        )
        return [
            trial._replace(fold_scores=list(scores))
            for trial, scores in zip(self._trials, trial_scores)
        ]

    def _entry(self, trial: Trial, fold: int) -> Entry:
        settings = asdict(Settings(**trial.params)) | {"seed": self._data.seed}
        return Entry.of(trial.learner, settings, fold)


def search_boosted(
    data: TrainingData, budget: Budget, ledger: Ledger | None = None
) -> list[Trial]:
    """Run a :class:`BoostedSearch` and return its trials, creating a ledger if none is given."""
    spark = data.rows.sparkSession
    return BoostedSearch(
        data, budget, ledger or Ledger(spark, new_scratch_path(spark))
    ).trials()


def build_fits_table(
    spark: SparkSession, trials: Sequence[Trial], reused: Set[tuple[str, int, int]]
) -> DataFrame:
    """Return one row per search fit. ``tree_size`` is ``max_leaves`` if set, else ``max_depth``."""
    best_trials, rows = select_best_trials(trials), []
    member_names = {
        column.removesuffix("_score"): name for name, column in MEMBER_SCORES.items()
    }
    for trial, fold in product(trials, range(N_FOLDS)):
        learner, trial_no, params, scores = trial
        tree_size = params.get("max_leaves") or params["max_depth"]
        fit = (
            member_names[learner],
            trial_no,
            fold,
            params["n_trees"],
            tree_size,
            params["learning_rate"],
        )
        flags = trial is best_trials[learner], (learner, trial_no, fold) in reused
        rows.append((*fit, scores[fold], trial.mean_score, *flags))
    return create_small_df(
        spark,
        rows,
        "learner string, trial int, fold int, n_trees int, tree_size int, learning_rate double, "
        "fold_score double, mean_score double, is_best boolean, reused boolean",
    )


def _fit_rate_encoder(rows: DataFrame, encoder: Encoder) -> TargetEncoder:
    return TargetEncoder(
        fit_target_encoding(rows, encoder.categorical, N_FOLDS), encoder.categorical
    )


def _learner_feature_vector(learner: str, encoder: Encoder) -> Column:
    """Return a learner's feature vector. For ``gbt_target``, target encodings replace the codes."""
    if learner != TARGET:
        return col("features")
    elements = (
        f"`{name}_rate`" if name in encoder.categorical else f"features[{idx}]"
        for idx, name in enumerate(encoder.names)
    )
    return expr(f"array({', '.join(elements)})")
