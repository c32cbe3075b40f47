"""The standard pipeline for a single delivery: ingest, validate, load, admin."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from starhouse.errors import DeliveryRejectedError
from starhouse.quality import gate
from starhouse.sources.raw import LandedDelivery, RawZone
from starhouse.warehouse.load import load_delivery
from starhouse.warehouse.metrics import materialize_daily_metrics
from starhouse.warehouse.store import Warehouse

logger = logging.getLogger(__name__)

STAGES = ("ingest", "validate", "load", "admin")


@dataclass
class RunReport:
    """The status of each stage (``done``, ``skipped`` or ``refused``) and any rejection error."""

    stages: dict[str, str] = field(
        default_factory=lambda: dict.fromkeys(STAGES, "skipped")
    )
    refusal: DeliveryRejectedError | None = None


def run_delivery(
    ratings_csv: str | None,
    movies_csv: str | None,
    raw_source: RawZone | LandedDelivery,
    warehouse: Warehouse,
    *,
    only: str | None = None,
    skip_validate: bool = False,
    na_values: Sequence[str] = (),
) -> RunReport:
    """Run all stages in order, or the stage named by ``only``, which overrides ``skip_validate``.

    Stages share only persisted data, so each can run independently, and only ingest needs the CSV
    files. A rejection skips the remaining stages and is recorded in the report; any other error
    propagates. Missing required columns or keys reject a delivery even if validation is skipped.
    """
    if only is not None and only not in STAGES:
        raise ValueError(f"unknown stage {only!r}; choose from {', '.join(STAGES)}")
    if only in (None, "ingest") and not (ratings_csv and movies_csv):
        raise ValueError("the ingest needs a ratings file and a movies file")

    def validate() -> None:
        raw_source.require_columns()
        gate.enforce_quality_checks(raw_source.ratings(), raw_source.movies())

    def load() -> None:
        raw_source.require_columns()
        load_delivery(warehouse, raw_source.ratings(), raw_source.movies())

    stage_handlers: dict[str, Callable[[], object]] = {
        "ingest": lambda: raw_source.ingest(ratings_csv, movies_csv, na_values),
        "validate": validate,
        "load": load,
        "admin": lambda: materialize_daily_metrics(warehouse.create()),
    }
    enabled_stages = [
        stage for stage in STAGES if stage != "validate" or not skip_validate
    ]

    report = RunReport()
    for stage in [only] if only else enabled_stages:
        start_time = time.monotonic()
        try:
            stage_handlers[stage]()
        except DeliveryRejectedError as error:
            logger.warning("%s refused the delivery: %s", stage, error)
            report.stages[stage], report.refusal = "refused", error
            break
        logger.info("%s done in %.1f s", stage, time.monotonic() - start_time)
        report.stages[stage] = "done"
    return report
