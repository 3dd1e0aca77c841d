"""Model input preparation: one numeric vector per provider, with split and fold assignments."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col, count, when, xxhash64

from peerlens.operators.encoding import (
    build_category_vocabulary,
    vocabulary_lookup,
    with_category_codes,
)
from peerlens.operators.lookup import LookupTable
from peerlens.operators.sampling import (
    N_FOLDS,
    TEST_FRACTION,
    fold_column,
    held_back,
    split_column,
)
from peerlens.operators.scaling import as_array
from peerlens.runtime import checkpoint, run_concurrently
from peerlens.schema import KEY, LABEL, SEED
from peerlens.sources.tables import require_columns

VALIDATION_FRACTION = 0.2
MIN_ROWS_PER_TASK = 25_000
MAX_ROWS_PER_TASK = 400_000
# Partitions grow beyond MIN_ROWS_PER_TASK only after this partition count is reached.
AMPLE_PARTITIONS = 32


@dataclass(frozen=True)
class Encoder:
    """Feature encoder holding the ordered feature names, categorical columns and vocabulary."""

    names: Sequence[str]
    categorical: Sequence[str]
    vocabulary: LookupTable

    @classmethod
    def fit(cls, features: DataFrame) -> "Encoder":
        """Fit on all columns except the ID and label, treating string columns as categorical."""
        dtypes = dict(features.drop(KEY, LABEL).dtypes)
        categorical = [name for name, dtype in dtypes.items() if dtype == "string"]
        vocabulary = vocabulary_lookup(build_category_vocabulary(features, categorical))
        return cls(list(dtypes), categorical, vocabulary)

    def encode(
        self, features: DataFrame, passthrough_cols: Sequence[str] = (KEY, LABEL)
    ) -> DataFrame:
        """Return the passthrough columns, raw categorical columns and the ``features`` vector."""
        require_columns(
            features.columns, [*passthrough_cols, *self.names], "feature table"
        )
        features = features.select(*passthrough_cols, *self.names)
        encoded_df = with_category_codes(features, self.vocabulary, self.categorical)
        numeric_cols = [
            f"{name}_code" if name in self.categorical else name for name in self.names
        ]
        metadata = {"names": list(self.names), "categorical": list(self.categorical)}
        vector = as_array(numeric_cols).alias("features", metadata=metadata)
        return encoded_df.select(*passthrough_cols, *self.categorical, vector)

    @property
    def categorical_places(self) -> list[int]:
        return [self.names.index(name) for name in self.categorical]


@dataclass(frozen=True)
class TrainingData:
    """Encoded rows with split assignments, checkpointed once and shared by all learners.

    ``split`` is ``train`` or ``test``. Training rows also have a cross-validation ``fold`` and a
    ``held_back`` flag that marks the stratified validation set used for early stopping.
    """

    rows: DataFrame
    encoder: Encoder
    seed: int
    n_partitions: int

    @classmethod
    def prepare(cls, features: DataFrame, seed: int = SEED) -> "TrainingData":
        spark = features.sparkSession
        encoder, split, n_rows = run_concurrently(
            spark,
            lambda: Encoder.fit(features),
            lambda: split_column(features, TEST_FRACTION, seed),
            features.count,
        )
        train_df = features.filter(split == "train")
        fold, is_validation = run_concurrently(
            spark,
            lambda: fold_column(train_df, N_FOLDS, seed),
            lambda: held_back(train_df, VALIDATION_FRACTION, seed, "validation"),
        )
        is_train = col("split") == "train"
        encoded_df = (
            encoder.encode(features)
            .withColumn("split", split)
            .withColumn("fold", when(is_train, fold))
            .withColumn("held_back", is_train & is_validation)
        )
        n_partitions = max(
            min(n_rows // MIN_ROWS_PER_TASK + 1, AMPLE_PARTITIONS),
            n_rows // MAX_ROWS_PER_TASK + 1,
        )
        encoded_df = encoded_df.repartition(n_partitions, KEY).sortWithinPartitions(KEY)
        return cls(checkpoint(encoded_df), encoder, seed, n_partitions)

    @property
    def recipe(self) -> dict[str, int]:
        """Settings that reproduce a fit on the same rows. Partitioning is cluster-independent."""
        return {"seed": self.seed, "n_partitions": self.n_partitions}

    def digest(self) -> str:
        """Hash the training rows' features, labels and split assignments, ignoring row order."""
        row_hash = xxhash64(
            KEY, LABEL, "fold", "held_back", "features", *self.encoder.categorical
        )
        n_rows, checksum = self.train.select(count("*"), bit_xor(row_hash)).first()
        return f"{n_rows}-{(checksum or 0) % 2**64:016x}"

    @property
    def train(self) -> DataFrame:
        return self.rows.filter("split = 'train'")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter("split = 'test'")

    def fold(self, fold_no: int) -> DataFrame:
        return self.rows.filter(f"fold = {fold_no}")

    def other_folds(self, fold_no: int) -> DataFrame:
        return self.rows.filter(f"fold != {fold_no}")
