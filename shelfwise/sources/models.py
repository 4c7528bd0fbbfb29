"""Recommender model storage with versioning, retention and rollback.

Each model is a single factor table that includes its string ids. It is written to a numbered slot
that no retained version uses, and becomes active only when a new *release* file references that
slot. A job that fails before then leaves the previous release intact. An evicted version's files
are deleted if this run created their directory. Otherwise the next model reuses the slot, so the
store holds at most one table beyond the retained versions.
"""

from dataclasses import asdict, dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources.files import FileSystem, OwnedFolder
from shelfwise.sources.schemas import MODEL_FACTORS
from shelfwise.sources.tables import Table


class NoSuchVersionError(LookupError):
    """Raised when the requested version is not in the store."""


@dataclass(frozen=True)
class ModelVersion:
    """Metadata for a retained model: its version date, storage slot and training settings."""

    version: str
    slot: int
    settings: dict


class ModelStore:
    """Versioned storage for one named model, retaining the last ``keep`` published versions."""

    def __init__(self, spark: SparkSession, path: str, keep: int = 1):
        if keep < 1:
            raise ValueError(f"a store must keep at least one version, got {keep}")
        self.spark = spark
        self.path = path
        self.keep = keep
        self._files = FileSystem(spark, path)
        self._own_slots: dict[int, OwnedFolder] = {}

    def versions(self) -> list[ModelVersion]:
        """Return the retained versions, oldest first."""
        return self._latest_release()[0]

    def current(self) -> ModelVersion:
        """Return the active version."""
        current = self._latest_release()[1]
        if current is None:
            raise NoSuchVersionError(f"no model has been published at {self.path}")
        return current

    def factors(self, version: ModelVersion | None = None) -> DataFrame:
        """Return a version's (kind, id, ratings, factors) rows; defaults to the active version."""
        return self._slot((version or self.current()).slot).read()

    def all_factors(self) -> DataFrame:
        """Return the factors of all retained versions with ``model_version`` and ``is_current``."""
        current = self.current()
        factor_dfs = (
            self.factors(model).select(
                F.lit(date.fromisoformat(model.version)).alias("model_version"),
                "*",
                F.lit(model == current).alias("is_current"),
            )
            for model in self.versions()
        )
        return reduce(DataFrame.unionByName, factor_dfs)

    def publish(
        self, factors: DataFrame, version: date, settings: dict
    ) -> ModelVersion:
        """Store and activate a model, replacing any version with the same date."""
        retained = self.versions()
        free_slot = min(
            set(range(len(retained) + 1)) - {model.slot for model in retained}
        )
        table = self._slot(free_slot)
        if not table.exists():
            self._own_slots[free_slot] = OwnedFolder(self._files, table.path)
        table.overwrite(factors)

        new_model = ModelVersion(version.isoformat(), free_slot, settings)
        retained = [
            *(model for model in retained if model.version != new_model.version),
            new_model,
        ][-self.keep :]
        self._release(retained, new_model)
        for slot in self._own_slots.keys() - {model.slot for model in retained}:
            self._own_slots.pop(slot).remove()
        return new_model

    def roll_back(self) -> ModelVersion:
        """Reactivate the version before the current one."""
        retained = self.versions()
        current_index = retained.index(self.current())
        if current_index == 0:
            raise NoSuchVersionError(
                f"no version before {retained[0].version} is kept at {self.path}"
            )
        self._release(retained, retained[current_index - 1])
        return retained[current_index - 1]

    def _slot(self, slot: int) -> Table:
        return Table(self.spark, f"{self.path}/slots/{slot}", MODEL_FACTORS)

    def _latest_release(self) -> tuple[list[ModelVersion], ModelVersion | None]:
        release = self._files.last_entry(f"{self.path}/releases")
        if release is None:
            return [], None
        retained = [ModelVersion(**model) for model in release["kept"]]
        return retained, next(
            model for model in retained if model.version == release["current"]
        )

    def _release(self, retained: list[ModelVersion], current: ModelVersion) -> None:
        release = {
            "current": current.version,
            "kept": [asdict(model) for model in retained],
        }
        self._files.add_entry(f"{self.path}/releases", release)
