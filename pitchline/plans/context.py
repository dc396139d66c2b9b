"""Run settings shared by the layered jobs: clock, run id, environment and storage."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

from pitchline.sources.sinks import ROOT_CONF, storage_root


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)


@dataclass
class RunContext:
    """Everything a job needs besides its input.

    ``now`` and ``run_id`` are injected so a rerun can reproduce a run exactly.
    ``environment`` decides whether a stale source is fatal (``prod`` only).
    ``namespace`` prefixes the catalog databases of the layers; ``root`` is the
    folder that holds Parquet outputs.
    """

    root: str
    now: datetime = field(default_factory=_now)
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    environment: str = "dev"
    namespace: str = "pitchline"
    mode: str = "full"
    today: date | None = None
    max_stale_hours: float = 168

    def database(self, layer: str) -> str:
        return f"{self.namespace}_{layer}"

    def table(self, layer: str, name: str) -> str:
        return f"{self.database(layer)}.{name}"

    def folder(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def as_of(self) -> date:
        return self.today or self.now.date()


def default_context(spark: SparkSession, **overrides) -> RunContext:
    return RunContext(root=storage_root(spark), **overrides)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    raise RuntimeError("spark.checkpoint.dir is not set")
