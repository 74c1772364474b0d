"""Parse server responses and classify the outcome seen by the client."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from formtide.functions.strict_json import with_json_fields

# Submission outcomes. These are also the notification keys in a translation bundle.
SUCCESS = "success"
ERROR = "error"
CONNECTION_ERROR = "connectionError"


def decode_responses(
    responses: DataFrame, status_col: str = "http_status", body_col: str = "body"
) -> DataFrame:
    """Add ``reply`` and ``outcome`` columns, parsing the response body only once.

    ``reply`` is a struct of ``parsed``, ``is_null``, ``result`` and ``error``. The last two hold
    the corresponding top-level JSON fields, if they are strings.
    """
    parsed_df = with_json_fields(responses, body_col, ["result", "error"], "reply")
    reply = struct(
        "reply.parsed", "reply.is_null", "reply.strings.result", "reply.strings.error"
    )
    decoded_df = parsed_df.withColumn("reply", reply)
    return decoded_df.withColumn(
        "outcome", classify_outcome(col(status_col), col("reply"))
    )


def classify_outcome(status: Column, reply: Column) -> Column:
    """Classify a decoded response as ``success``, ``error`` or ``connectionError``.

    Anything the page cannot read counts as a connection error: a missing response, a non-2xx
    status, a non-JSON body, or JSON null.
    """
    is_readable = status.between(200, 299) & reply.parsed & ~reply.is_null
    outcome = when(reply.result == SUCCESS, SUCCESS).otherwise(ERROR)
    return when(is_readable, outcome).otherwise(CONNECTION_ERROR)
