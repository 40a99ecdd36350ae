"""The quote service's daily request quota, shared by all fetches and persisted across restarts."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql.functions import lit

from barflow.schemas import QUOTA_RESERVATIONS_SCHEMA
from barflow.sources.tables import AppendOnlyTable


def utc_today() -> date:
    return datetime.now(UTC).date()


@dataclass(frozen=True)
class DailyAllowance:
    """Allows `per_day` requests for each date returned by `today`, recording reservations in `bookings`.

    Quota is reserved before each batch (`wave`) of requests is sent. If the job stops mid-batch, the responses
    are lost, but the requests still count both at the service and here. Requests repeated by Spark task
    retries are not recorded, so leave one batch of headroom.
    """

    bookings: AppendOnlyTable
    per_day: int
    today: Callable[[], date] = utc_today

    def __post_init__(self):
        if self.per_day < 0:
            raise ValueError("an allowance cannot be negative")

    def spent(self, day: date) -> int:
        """Return the number of requests reserved on `day`.

        Each reservation's part name includes the day's running total, so only the catalog needs to be read.
        """
        return int(self.bookings.last_part(f"{day}@").partition("@")[2] or 0)

    def book(self, fetch_id: str, wave: int, n_requested: int) -> int:
        """Reserve up to `n_requested` requests from today's remaining quota and return the number granted."""
        day = self.today()
        n_used = self.spent(day)
        n_granted = max(0, min(n_requested, self.per_day - n_used))
        if n_granted:
            field_values = zip(
                QUOTA_RESERVATIONS_SCHEMA, (day, fetch_id, wave, n_granted)
            )
            columns = (
                lit(value).cast(field.dataType).alias(field.name)
                for field, value in field_values
            )
            reservation_df = self.bookings.spark.range(1, numPartitions=1).select(
                *columns
            )
            self.bookings.add(f"{day}@{n_used + n_granted:012d}", reservation_df)
        return n_granted
