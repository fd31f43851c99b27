"""Publish versioned job outputs to one location, without overwriting or deleting anything.

Each run writes to a new folder ``<output>/run-<n>`` and commits by writing ``manifest.json`` there. The manifest
records the run's inputs and maps each output it owns to a folder, or to null if that output is withdrawn. The
latest manifest that lists an output determines its current version. An interrupted or failed run therefore changes
nothing, and a successful run replaces all of its outputs atomically. Different jobs may share a location.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope import __version__
from mailscope.sources import paths

log = logging.getLogger(__name__)

MANIFEST = "manifest.json"
INPUT_FILES = "input_files"

_PLAN = "plan.json"


class PublishedOutputs:
    """A snapshot of the outputs published at a location. Runs that start later do not affect it."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark, self.output = spark, output
        self._manifest_of = cache(
            lambda number: _read_json(spark, f"{output}/run-{number}/{MANIFEST}")
        )
        run_numbers = _list_run_numbers(spark, output)
        latest_published = next(filter(self._manifest_of, run_numbers), 0)
        self._numbers = [number for number in run_numbers if number <= latest_published]

    def manifest(self, name: str) -> dict:
        """Return the manifest of the latest run that published or withdrew an output. Raises if there is none."""
        for manifest in filter(None, map(self._manifest_of, self._numbers)):
            if name in manifest["outputs"]:
                return manifest
        raise FileNotFoundError(
            f"No complete run in {self.output} has published {name}."
        )

    def path(self, name: str) -> str | None:
        """Return the path of an output, or None if it was withdrawn."""
        folder = self.manifest(name)["outputs"][name]
        return folder and f"{self.output}/{folder}"

    def table(self, name: str) -> DataFrame:
        """Read an output as a Parquet table. Raises if it was withdrawn."""
        if not (path := self.path(name)):
            raise FileNotFoundError(
                f"Run {self.manifest(name)['run']} in {self.output} has withdrawn {name}."
            )
        return self.spark.read.parquet(path)

    def names(self) -> list[str]:
        """List every output that a completed run has published or withdrawn."""
        manifests = filter(None, map(self._manifest_of, self._numbers))
        return sorted({name for manifest in manifests for name in manifest["outputs"]})


class Run:
    """A run in progress. ``outputs`` maps each completed output to its folder, relative to the output location."""

    def __init__(self, output: str, number: int, names: Collection[str]) -> None:
        self.output = output
        self.number = number
        self.folder = f"{output}/run-{number}"
        self.outputs: dict[str, str | None] = dict.fromkeys(names)

    def has(self, *names: str) -> bool:
        """Return whether all of these outputs are complete, so that computing them can be skipped."""
        return all(self.outputs[name] for name in names)

    def path(self, name: str) -> str:
        """Return the path of a completed output."""
        return f"{self.output}/{self.outputs[name]}"

    def write(
        self,
        writer: Callable[[DataFrame, str, str], object],
        rows: DataFrame,
        name: str,
    ) -> str:
        """Call ``writer(rows, folder, name)`` unless that output is already complete, and return its path."""
        if not self.has(name):
            writer(rows, self.folder, name)
            self.outputs[name] = f"run-{self.number}/{name}"
        return self.path(name)


@contextmanager
def new_run(
    spark: SparkSession,
    output: str,
    job: str,
    names: Collection[str],
    inputs: DataFrame | None = None,
    **settings,
) -> Iterator[Run]:
    """Start a run and publish it if the block exits without an error. Unwritten outputs in ``names`` are withdrawn.

    Pass the :func:`list_files` result for everything the job reads as ``inputs``, and anything else that affects its
    results as ``settings``. If both match the immediately preceding runs, this run is a retry and reuses their
    completed outputs. Without ``inputs``, nothing is reused.
    """
    previous_runs = _list_run_numbers(spark, output)
    run = Run(output, max(previous_runs, default=0) + 1, names)
    # Either of these two writes fails if a concurrent job has claimed the same run number.
    digest = (
        None
        if inputs is None
        else _record_inputs(inputs, f"{run.folder}/{INPUT_FILES}")
    )
    plan = json.dumps(
        {"job": job, "version": __version__, "settings": settings, "inputs": digest},
        indent=2,
    )
    paths.write_text(spark, f"{run.folder}/{_PLAN}", plan)
    if digest:
        _reuse_completed_outputs(spark, run, previous_runs, json.loads(plan))
    yield run
    result = {
        "run": run.number,
        "published_at": datetime.now(timezone.utc).isoformat(),
        "outputs": run.outputs,
    }
    paths.write_text(
        spark,
        f"{run.folder}/{MANIFEST}",
        json.dumps(json.loads(plan) | result, indent=2),
    )


def list_files(spark: SparkSession, *locations: str) -> DataFrame:
    """List the current ``path``, ``length`` and ``modified_at`` of every data file under the given locations.

    Call this before reading, so that a file arriving in between makes the next run a new run rather than a retry.
    """
    files = spark.read.load(list(locations), "binaryFile", recursiveFileLookup=True)
    return files.select(
        "path", "length", F.col("modificationTime").alias("modified_at")
    )


def _record_inputs(inputs: DataFrame, path: str) -> dict:
    """Store the input file listing, which may have millions of entries, and return its digest."""
    inputs.coalesce(1).write.parquet(path)
    # An Observation on the write would make the session unserializable, and MLlib models capture it in their tasks.
    stored = inputs.sparkSession.read.schema(inputs.schema).parquet(path)
    digest = (
        F.sum(F.xxhash64(*inputs.columns).cast("decimal(20, 0)"))
        .cast("string")
        .alias("digest")
    )
    return (
        stored.agg(
            F.count("*").alias("n_files"), F.sum("length").alias("n_bytes"), digest
        )
        .first()
        .asDict()
    )


def _reuse_completed_outputs(
    spark: SparkSession, run: Run, previous_runs: list[int], plan: dict
) -> None:
    """Reuse completed outputs from the job's most recent runs, stopping at the first with a different ``plan``."""
    for number in previous_runs:
        previous_plan = _read_json(spark, f"{run.output}/run-{number}/{_PLAN}")
        if not previous_plan or previous_plan["job"] != plan["job"]:
            continue
        if previous_plan != plan:
            return
        manifest = _read_json(spark, f"{run.output}/run-{number}/{MANIFEST}")
        for name in run.outputs:
            folder = (
                manifest["outputs"].get(name) if manifest else f"run-{number}/{name}"
            )
            if (
                folder
                and not run.has(name)
                and paths.exists(spark, f"{run.output}/{folder}/_SUCCESS")
            ):
                log.info(
                    "Keeping %s/%s, which was made from the same input.",
                    run.output,
                    folder,
                )
                run.outputs[name] = folder
        if manifest:
            return


def _list_run_numbers(spark: SparkSession, output: str) -> list[int]:
    """Return the numbers of all runs started at a location, latest first."""
    matches = (
        re.fullmatch(r"run-([1-9][0-9]*)", name)
        for name in paths.list_names(spark, output)
    )
    return sorted((int(match[1]) for match in matches if match), reverse=True)


def _read_json(spark: SparkSession, path: str) -> dict | None:
    return (
        json.loads(paths.read_text(spark, path)) if paths.exists(spark, path) else None
    )
