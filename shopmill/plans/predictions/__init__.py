"""Models trained on the shop's data and evaluated on a holdout set."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Prediction:
    """A model's predictions and holdout `metrics`, which are None if the holdout set is empty."""

    rows: DataFrame
    metrics: dict[str, float | None]

    def __post_init__(self) -> None:
        log.info("Held-out quality: %s", self.metrics)
