"""Parse the JSON bodies of raw API response pages using explicit schemas.

Every leaf field is read as a string, because the API returns counts both as strings and as numbers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import get_json_object

from reelscope.sources.tables import repartition_if_configured

CHANNEL_ITEM = """struct<
    id: string,
    snippet: struct<title: string>,
    statistics: struct<subscriberCount: string, viewCount: string, videoCount: string>,
    contentDetails: struct<relatedPlaylists: struct<uploads: string>>>"""

UPLOAD_ITEM = "struct<contentDetails: struct<videoId: string>>"

VIDEO_ITEM = """struct<
    id: string,
    snippet: struct<title: string, publishedAt: string, tags: array<string>>,
    statistics: struct<viewCount: string, likeCount: string, commentCount: string>,
    contentDetails: struct<duration: string>>"""

COMMENT_ITEM = """struct<
    id: string,
    snippet: struct<topLevelComment: struct<
        snippet: struct<textOriginal: string, likeCount: string, publishedAt: string>>>>"""

ID_ONLY_ITEM = "struct<id: string>"

# Error codes that cause the collector to retry the request.
RETRYABLE_ERROR_CODES = ("429", "500", "503")

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'misfit')"""


def _parse_body_sql(items_type: str) -> str:
    """Build SQL that parses `body` into a one-element array, or an empty one on invalid JSON or a schema mismatch.

    Spark's parser stops after the first JSON value and ignores trailing content. To detect this, the body is
    wrapped as the first entry of a two-entry map. The keys are derived from the body's hash, which the body cannot
    itself contain, so the map has exactly those keys only if the body is a single JSON value.
    """
    response_type = f"struct<error: string, nextPageToken: string, items: {items_type}>"
    body_key = "string(xxhash64(body))"
    sentinel_key = "xxhash64(body) || '-end'"
    wrapped_sql = f"""concat('{{"entries":{{"', {body_key}, '":', body, ',"', {sentinel_key}, '":null}}}}')"""
    parsed_sql = f"from_json({wrapped_sql}, 'entries map<string, {response_type}>, misfit string', {_STRICT_JSON_OPTIONS})"
    valid_sql = f"filter(array({parsed_sql}), it -> it.misfit IS NULL AND map_keys(it.entries) = array({body_key}, {sentinel_key}))"
    return f"transform({valid_sql}, it -> map_values(it.entries)[0])"


def _parse_response_sql(item_type: str) -> str:
    """Build SQL that parses a response, with a per-item fallback so one malformed item does not invalidate the page."""
    per_item_sql = f"""transform({_parse_body_sql("string")}, loose -> IF(loose IS NULL, NULL, named_struct(
        'error', loose.error,
        'nextPageToken', loose.nextPageToken,
        'items', transform(from_json(loose.items, 'array<string>'), item -> from_json(item, '{item_type}')))))"""
    return f"coalesce(get({_parse_body_sql(f'array<{item_type}>')}, 0), get({per_item_sql}, 0))"


def parse_pages(pages_df: DataFrame, item_type: str) -> DataFrame:
    """Parse `body` to add `readable`, `error` (raw JSON), `next_page_token` and `items`. Supports streaming input."""
    # Using a generator (explode) ensures the response is parsed once, however many downstream filters reference it.
    parsed_df = repartition_if_configured(pages_df, "page_id").selectExpr(
        "*", f"explode(array({_parse_response_sql(item_type)})) AS answer"
    )
    return parsed_df.selectExpr(
        *pages_df.columns,
        "answer IS NOT NULL AS readable",
        "answer.error",
        "answer.nextPageToken AS next_page_token",
        "answer.items",
    )


def error_code() -> Column:
    return get_json_object("error", "$.code")


def comments_disabled() -> Column:
    """Return a predicate for parsed pages whose error indicates that the video has comments disabled."""
    return (error_code() == "403") & (
        get_json_object("error", "$.errors[0].reason") == "commentsDisabled"
    )
