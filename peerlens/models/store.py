"""Versioned model storage. Each model set is committed as a unit with its vocabulary and parts."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from peerlens.models.inputs import Encoder
from peerlens.operators.encoding import vocabulary_lookup
from peerlens.sources import files
from peerlens.sources.tables import read_table, write_table
from peerlens.sources.versions import current_version, latest_version, new_version

_MANIFEST = "manifest.json"


@dataclass(frozen=True)
class ModelSet:
    """Snapshot of the models from one run, unaffected by later saves."""

    spark: SparkSession
    folder: str
    features: list[str]
    categorical: list[str]
    parts: list[str]
    recipe: Any

    def path(self, part: str) -> str:
        return f"{self.folder}/{part}"

    def has_table(self, part: str) -> bool:
        """Return whether a single-table part has been committed."""
        return current_version(self.spark, self.path(part)) is not None

    def encoder(self) -> Encoder:
        vocabulary = read_table(
            self.spark, self.path("vocabulary"), "category vocabulary"
        )
        return Encoder(self.features, self.categorical, vocabulary_lookup(vocabulary))


@dataclass(frozen=True)
class ModelStore:
    """A directory of model sets. Readers see the previous version until a save commits."""

    spark: SparkSession
    root: str

    @contextmanager
    def saving(
        self,
        encoder: Encoder,
        parts: Sequence[str],
        recipe: Any = None,
        resume: bool = False,
    ) -> Iterator[ModelSet]:
        """Yield a model set to write parts into, and commit it if the block exits without error.

        ``recipe`` describes the training inputs. With ``resume``, the most recently started
        version is reused if its recipe matches.
        """
        latest = self._read(latest_version(self.spark, self.root)) if resume else None
        resume_folder = latest.folder if latest and latest.recipe == recipe else None
        manifest = {
            "features": list(encoder.names),
            "categorical": list(encoder.categorical),
            "parts": list(parts),
            "recipe": recipe,
        }
        with new_version(self.spark, self.root, resume_folder) as folder:
            models = ModelSet(self.spark, folder, **manifest)
            if not resume_folder:
                write_table(encoder.vocabulary.table, models.path("vocabulary"))
                files.write_json(self.spark, models.path(_MANIFEST), manifest)
            yield models

    def current(self, *required_parts: str) -> ModelSet:
        """Return the latest committed model set, or raise one error listing all missing parts."""
        committed = current_version(self.spark, self.root)
        models = self._read(committed or latest_version(self.spark, self.root))
        missing = list(required_parts)
        if models:
            parts = dict.fromkeys([*required_parts, *models.parts])
            missing = [
                part
                for part in parts
                if not files.exists(self.spark, models.path(part))
            ]
        if missing or not (committed and models):
            details = ", ".join(missing) or "no save has finished"
            raise FileNotFoundError(f"Saved models not found in {self.root}: {details}")
        return models

    def _read(self, folder: str | None) -> ModelSet | None:
        manifest = folder and files.read_json(self.spark, f"{folder}/{_MANIFEST}")
        return ModelSet(self.spark, folder, **manifest) if manifest else None
