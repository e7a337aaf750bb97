"""A source that replays recorded responses, to rerun a crawl without calling the API."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, desc

from gleanery.operators.answers import HTTP_OK
from gleanery.operators.dedupe import deduplicate_by_key
from gleanery.operators.joins import lookup
from gleanery.sources.web import (
    PARAMS_COLUMN,
    Response,
    Endpoint,
    FetchPolicy,
    Request,
    Source,
)


class _NoOpEndpoint(Endpoint):
    """Returns success immediately, so the only delay comes from rate limiting."""

    def send(self, request: Request) -> Response:
        return Response(HTTP_OK, None)


class RecordedSource(Source):
    """Replays the latest recorded response matching each request's parameters.

    The recording is joined to the requests, so it can be of any size. Responses keep their
    recorded `response_id`; a request with no match looks like a timeout.

    Args:
        recording: fetch attempts with `response_id`, `status` and `body` columns.
        columns: a mapping from request parameter name to its column in the recording.
        normalize: a function applied to the join keys on both sides, to allow inexact matches.
    """

    def __init__(
        self,
        recording: DataFrame,
        columns: Mapping[str, str],
        normalize: Callable[[Column], Column] = lambda value: value,
    ):
        self._recording = recording
        self._columns = columns
        self._compare_as = normalize

    def answer(self, requests: DataFrame, policy: FetchPolicy) -> DataFrame:
        if policy.rate_limit:
            sent_df = _NoOpEndpoint().answer(requests, policy).drop("status", "body")
        else:
            sent_df = requests.withColumn("fetched_at", current_timestamp())

        schema = self._recording.schema
        recorded_keys, request_keys = {}, {}
        for name, column in self._columns.items():
            value = col(PARAMS_COLUMN)[name].cast(schema[column].dataType)
            recorded_keys[f"_{column}"] = self._compare_as(col(column))
            request_keys[f"_{column}"] = self._compare_as(value)
        join_keys = list(recorded_keys)
        latest_df = deduplicate_by_key(
            self._recording.withColumns(recorded_keys), join_keys, [desc("response_id")]
        )
        responses_df = latest_df.select(*join_keys, "response_id", "status", "body")
        return lookup(sent_df.withColumns(request_keys), responses_df, join_keys).drop(
            *join_keys
        )
