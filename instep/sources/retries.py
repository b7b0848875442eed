"""Retry rules for API failures, shared by recorded and live responses."""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column

OK = 200
NOT_FOUND = 404
TOO_MANY_REQUESTS = 429
SERVER_ERROR = 500


class Response(NamedTuple):
    """An API response. `http_status` is None after a network error."""

    http_status: int | None
    body: str | None = None


@dataclass(frozen=True)
class RetryPolicy:
    """Retries network errors, rate limits and server errors with exponential backoff."""

    max_attempts: int = 6
    first_wait_seconds: float = 0.5

    def attempts(self, request: Callable[[], Response]) -> Iterator[Response]:
        """Yield each attempt's response until one is non-retryable or `max_attempts` is reached."""
        for attempt in range(self.max_attempts):
            if attempt:
                time.sleep(self.first_wait_seconds * 2 ** (attempt - 1))
            try:
                response = Response(*request())
            except OSError:
                response = Response(None)
            yield response
            status = response.http_status
            if (
                status is not None
                and status != TOO_MANY_REQUESTS
                and status < SERVER_ERROR
            ):
                return


DEFAULT_RETRY_POLICY = RetryPolicy()


def is_final_status(status: Column) -> Column:
    """Return whether an HTTP status is non-retryable."""
    return status.isNotNull() & (status != TOO_MANY_REQUESTS) & (status < SERVER_ERROR)
