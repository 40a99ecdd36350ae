"""The extract, transform, load (ETL) template shared by all staging jobs."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from typing import Generic, TypeVar

from pyspark.sql import DataFrame

from barflow.operators.bars import with_derived_columns

log = logging.getLogger(__name__)

Result = TypeVar("Result")


@dataclass(frozen=True)
class EtlJob(Generic[Result]):
    """An ETL job whose three steps can each be overridden with `dataclasses.replace`.

    `extract` and `transform` are lazy, so Spark executes the whole job as the single write in `load`.
    """

    name: str
    extract: Callable[[], DataFrame]
    load: Callable[[DataFrame], Result]
    transform: Callable[[DataFrame], DataFrame] = with_derived_columns

    def run(self, process_date: str | None = None) -> Result:
        """Run the steps and return the result of `load`.

        `process_date` (`yyyy-MM-dd`, today by default) only labels the run. It does not filter the data,
        because the API always returns a symbol's full series.
        """
        log.info("%s for %s", self.name, parse_process_date(process_date))
        return self.load(self.transform(self.extract()))


def parse_process_date(text: str | None) -> date:
    if text is None:
        return date.today()
    parsed_date = date.fromisoformat(text)
    if parsed_date.isoformat() != text:
        raise ValueError(
            f"the process date must be written as yyyy-MM-dd, not {text!r}"
        )
    return parsed_date
