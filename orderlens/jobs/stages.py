"""Orchestration of the four pipeline stages, from the CSV archive to the result tables."""

import json
import logging
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame

from orderlens.jobs import FACT_TABLE, anomaly, clean, forecast, ingest
from orderlens.operators.frames import create_local_df
from orderlens.settings import Settings
from orderlens.sources import files
from orderlens.sources.store import Store

log = logging.getLogger(__name__)

STAGES = ("ingest", "clean", "anomaly", "forecast")

_PROGRESS_SCHEMA = (
    "stage_no int, stage string, attempt int, input_rows bigint, seconds double"
)


class MissingArchiveError(ValueError):
    """Raised when a run starts at the ingest stage without an archive directory."""


def run_stages(
    store: Store,
    archive: str | None = None,
    settings: Settings = Settings(),
    start_at: str = STAGES[0],
    manifest: Sequence[ingest.ManifestEntry] = ingest.MANIFEST,
) -> DataFrame:
    """Run the stages from ``start_at`` onwards and return the run's progress; see :func:`read_progress`.

    Stages exchange data only through the store. A stage failure aborts the run and leaves the output
    of earlier stages in place. Only the ingest stage requires ``archive``.
    """
    start_index = STAGES.index(start_at)
    if start_index == 0 and archive is None:
        raise MissingArchiveError("The ingest stage needs an archive folder.")

    def run_stage(stage: str) -> int:
        """Run one stage and return its input row count."""
        if stage == "ingest":
            ingest.run(store, archive, manifest)
            return sum(
                store.row_count(entry.table)
                for entry in manifest
                if store.has(entry.table)
            )
        if stage == "clean":
            return clean.run(store, settings.clean)["joined_rows"]
        if stage == "anomaly":
            return anomaly.run(store, settings.anomaly)["item_count"]
        forecast.run(store, settings.forecast)
        return store.row_count(FACT_TABLE)

    state = _read_state(store)
    attempt = state["attempt"] + 1 if start_index else 1
    finished = [
        entry for entry in state["finished"] if entry["stage_no"] <= start_index
    ]
    _write_state(store, attempt, finished)
    for stage_no, stage in enumerate(STAGES[start_index:], start_index + 1):
        start_time = time.monotonic()
        input_rows = run_stage(stage)
        seconds = round(time.monotonic() - start_time, 1)
        finished.append(
            dict(
                stage_no=stage_no,
                stage=stage,
                attempt=attempt,
                input_rows=input_rows,
                seconds=seconds,
            )
        )
        _write_state(store, attempt, finished)
        log.info("Finished %s in %.1f s", stage, seconds)
    return read_progress(store)


def resume_stages(
    store: Store,
    archive: str | None = None,
    settings: Settings = Settings(),
    manifest: Sequence[ingest.ManifestEntry] = ingest.MANIFEST,
) -> DataFrame:
    """Resume an interrupted run from the stage that did not finish. A completed run is left unchanged."""
    next_index = max(
        (entry["stage_no"] for entry in _read_state(store)["finished"]), default=0
    )
    return (
        run_stages(store, archive, settings, STAGES[next_index], manifest)
        if next_index < len(STAGES)
        else read_progress(store)
    )


def read_progress(store: Store) -> DataFrame:
    """Return the latest run's finished stages, each with its successful ``attempt``, input row count and duration."""
    return create_local_df(
        store.spark,
        (entry.values() for entry in _read_state(store)["finished"]),
        _PROGRESS_SCHEMA,
    )


def _read_state(store: Store) -> dict:
    state_json = files.read_marker(store.spark, f"{store.root}/progress.json")
    return json.loads(state_json) if state_json else {"attempt": 0, "finished": []}


def _write_state(store: Store, attempt: int, finished: list[dict]) -> None:
    state_json = json.dumps({"attempt": attempt, "finished": finished})
    files.write_marker(store.spark, f"{store.root}/progress.json", state_json)
