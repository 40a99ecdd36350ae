"""Exceptions that stop a job and require operator attention."""


class BarflowError(Exception):
    """Base class for all errors raised explicitly by this library."""


class AllRequestsFailed(BarflowError):
    """None of a run's requests returned a usable series."""

    def __init__(self, failure_counts: dict[str, int]):
        self.n_requests = sum(failure_counts.values())
        super().__init__(f"all {self.n_requests} requests failed: {failure_counts}")


class RequestBudgetExhausted(BarflowError):
    """A fetch exhausted its request budget before completing."""


class ServiceUnavailable(BarflowError):
    """A fetch was paused because the service is down or is rejecting every request."""


class DatabaseError(BarflowError):
    """A SQL database was unreachable or failed to store the data written to it."""


class TableError(BarflowError):
    """A catalog table cannot be used for the requested operation."""
