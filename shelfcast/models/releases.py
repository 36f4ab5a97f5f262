"""Versioned artifacts that training jobs publish for scoring jobs: models and series profiles.

All artifacts of a release are written to a new folder under ``releases`` and committed atomically,
so the previous release stays current if a job fails partway. Older releases are retained and can
be loaded by passing their folder directly.
"""

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models.linear import LinearModels
from shelfcast.models.trees import TreeModels
from shelfcast.session import run_in_parallel, create_small_df
from shelfcast.sources.folders import ManagedFolder, require_training_output
from shelfcast.sources.formats import publish_json, read_json
from shelfcast.sources.profiles import read_profiles
from shelfcast.sources.stored import CommitLog

_PERIOD_SCHEMA = "next_date date"

# Writes one release artifact to the given path.
PartWriter = Callable[[str], object]


def resolve_current_release(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest committed release, or ``folder`` if it has no commits."""
    commit = CommitLog(spark, f"{folder}/releases").latest()
    return f"{folder}/releases/{commit['name']}" if commit else str(folder)


def _publish(spark: SparkSession, folder: str, writers: dict[str, PartWriter]) -> None:
    release_dir = ManagedFolder(spark, "release", f"{folder}/releases")
    run_in_parallel(
        spark,
        *(
            partial(write, (release_dir / name).location)
            for name, write in writers.items()
        ),
    )
    CommitLog(spark, f"{folder}/releases").add({"name": release_dir.name})


@dataclass(frozen=True)
class TreeRelease:
    """Tree models, their profiles, and the day after the last sales date they cover."""

    models: TreeModels
    profiles: DataFrame
    next_date: dt.date

    def save(self, folder: str) -> None:
        spark = self.profiles.sparkSession
        period = create_small_df(spark, [(self.next_date,)], _PERIOD_SCHEMA)
        writers = {
            "models": self.models.save,
            "profiles": partial(publish_json, self.profiles),
            "period": partial(publish_json, period),
        }
        _publish(spark, folder, writers)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TreeRelease":
        """Load a release, raising an error if a model or the profiles are missing."""
        folder = resolve_current_release(spark, folder)
        for artifact_name in ("profiles", "period"):
            require_training_output(spark, f"{folder}/{artifact_name}")
        artifacts = run_in_parallel(
            spark,
            lambda: TreeModels.load(spark, f"{folder}/models"),
            lambda: read_profiles(spark, f"{folder}/profiles"),
            lambda: read_json(spark, f"{folder}/period", _PERIOD_SCHEMA)
            .first()
            .next_date,
        )
        return cls(*artifacts)


@dataclass(frozen=True)
class LinearRelease:
    """Linear models with their scaling factors, and the online profiles."""

    models: LinearModels
    profiles: DataFrame

    def save(self, folder: str, **extra_writers: PartWriter) -> None:
        spark = self.profiles.sparkSession
        writers = {
            "models": partial(self.models.save, spark),
            "profiles": partial(publish_json, self.profiles),
        }
        _publish(spark, folder, writers | extra_writers)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LinearRelease":
        """Load a release. Missing models raise an error; missing profiles are treated as empty."""
        folder = resolve_current_release(spark, folder)
        models = LinearModels.load(spark, f"{folder}/models")
        return cls(models, read_profiles(spark, f"{folder}/profiles"))
