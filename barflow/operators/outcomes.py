"""Response classification for retries. The status code alone is not enough: the API returns rate-limit notices with HTTP 200."""

from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from barflow.operators.responses import is_accepted, parse_responses
from barflow.sources.quotes import RATE_LIMIT_NOTE_PATTERN

ANSWERED = "answered"
REFUSED = "refused"
LIMITED = "limited"
FAILED = "failed"

# Non-retryable status codes: the request itself is invalid, as opposed to an API key problem or a transient error.
_REFUSAL_STATUS_CODES = (
    HTTPStatus.BAD_REQUEST,
    HTTPStatus.NOT_FOUND,
    HTTPStatus.GONE,
    HTTPStatus.REQUEST_URI_TOO_LONG,
)


def with_outcome(responses: DataFrame, series_key: str | None = None) -> DataFrame:
    """Add each response's `outcome`, based on its `status` and, if the JSON `series_key` is given, its `body`.

    - `answered`: the response has a usable series.
    - `limited`: the request was rate limited, signalled by status 429 or a body containing only a rate-limit notice.
    - `refused`: the API has no series for this symbol, or rejected the request. A retry would give the same result.
    - `failed`: anything else, such as no response, a server error, a gateway error page or a truncated body.

    Without a `series_key`, every status 200 is `answered` and nothing is `refused`.
    """
    status = col("status")
    is_ok = status == HTTPStatus.OK.value
    is_rate_limited = status == HTTPStatus.TOO_MANY_REQUESTS.value
    if series_key is None:
        return responses.withColumn(
            "outcome",
            when(is_ok, ANSWERED).when(is_rate_limited, LIMITED).otherwise(FAILED),
        )
    has_no_series = col("reason").isin("missing_series", "empty_series")
    outcome = (
        when(is_accepted(), ANSWERED)
        .when(
            is_rate_limited | (is_ok & col("body").rlike(RATE_LIMIT_NOTE_PATTERN)),
            LIMITED,
        )
        .when(
            has_no_series | status.isin([code.value for code in _REFUSAL_STATUS_CODES]),
            REFUSED,
        )
        .otherwise(FAILED)
    )
    return parse_responses(responses, series_key).select(
        *responses.columns, outcome.alias("outcome")
    )


def is_terminal_outcome() -> Column:
    return col("outcome").isin(ANSWERED, REFUSED)
