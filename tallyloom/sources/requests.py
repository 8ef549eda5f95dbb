"""Parse logged requests whose JSON ``body`` contains a CSV payload and optional chart specs.

Bodies are decoded in a single Arrow UDF because Spark's JSON functions limit string length,
reject duplicate keys and ignore trailing text. The CSV payloads are parsed in the JVM.
"""

import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, nullif
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyloom.functions.cells import strip
from tallyloom.operators.table_sets import NO_DATA, OK, TableSet
from tallyloom.session import ship_package
from tallyloom.sources.csv_documents import parse_documents, stage_table_set
from tallyloom.specs import SPEC_FIELDS

BAD_REQUEST = "bad_request"
BAD_CSV = "bad_csv"

_CHART_SPEC_SCHEMA = ", ".join(
    f"{name} {'array<string>' if name == 'y_cols' else 'string'}"
    for name in SPEC_FIELDS.values()
)
_JSON_TOKEN_PATTERN = re.compile(
    r'[\[\]{}]|(?:"(?:[^"\\]++|\\.?)*+"?|[^"\[\]{}]++)++', re.DOTALL
)
_MAX_DEPTH_PER_PARSE = 100
_DECODED_BODY_SCHEMA = f"csv string, charts array<struct<{_CHART_SPEC_SCHEMA}>>"


def deduplicate_requests(log: DataFrame, route: str | None = None) -> DataFrame:
    """Deduplicate by ``request_id``, optionally filtering to one route. Duplicates are also dropped before the shuffle."""
    return (log if route is None else log.where(col("route") == route)).dropDuplicates(
        ["request_id"]
    )


def load_requests(requests: DataFrame) -> TableSet:
    """Load each request from `deduplicate_requests` as a table with ``status``, ``received_at`` and ``charts``."""
    return stage_table_set(_parse_requests(requests))


def extract_payload_cells(requests: DataFrame) -> DataFrame:
    """Return one row per record and header position (the header is row 0), or one ``error`` row per bad request."""
    rows = _parse_requests(requests).withColumn(
        "error", nullif(col("facts.status"), lit(OK))
    )
    return rows.selectExpr(
        "table_id", "row_no", "error", "posexplode_outer(cells)"
    ).selectExpr(
        "table_id",
        "row_no",
        "coalesce(pos + 1, 0) AS col_pos",
        "nullif(col, '') AS cell",
        "error",
    )


def _parse_requests(requests: DataFrame) -> DataFrame:
    ship_package()
    body_schema = StructType.fromDDL(_DECODED_BODY_SCHEMA)

    def decode(bodies: pa.Array) -> pa.Array:
        return pa.array(
            map(_decode_body, bodies.to_pylist()), to_arrow_type(body_schema)
        )

    # Marked nondeterministic only to stop the optimizer from duplicating the UDF call.
    decoded = arrow_udf(decode, body_schema).asNondeterministic()(
        col("body").cast("binary")
    )
    documents = (
        requests.withColumn("body", decoded)
        .withColumn("text", strip(col("body.csv")))
        .selectExpr(
            "request_id AS table_id",
            "text",
            f"CASE WHEN text IS NULL THEN '{BAD_REQUEST}' WHEN text = '' THEN '{NO_DATA}' END AS status",
            "received_at",
            "body.charts",
        )
    )
    return parse_documents(documents, malformed=BAD_CSV)


def _decode_body(body: bytes | None) -> dict:
    """Extract ``csv`` and ``charts`` from a body. ``csv`` is empty if missing and null for a bad request."""
    try:
        parsed = _parse_json((body or b"").decode())
    except ValueError:
        return {}
    if not isinstance(parsed, dict):
        return {}
    charts = parsed.get("charts")
    return {
        "csv": _text(parsed.get("csv", "")),
        "charts": (
            [*map(_normalize_chart_spec, charts)] if isinstance(charts, list) else None
        ),
    }


def _parse_json(text: str) -> object:
    """Parse JSON of any depth. Past the recursion limit, deeply nested values are validated separately and read as null."""
    decode = json.JSONDecoder(
        parse_int=float, parse_constant=_reject_json_constant
    ).decode
    try:
        return decode(text)
    except RecursionError:
        tokens, bracket_stack = [], []
        for token in _JSON_TOKEN_PATTERN.findall(text):
            if token in ("[", "{"):
                bracket_stack.append(len(tokens))
            tokens.append(token)
            if token in ("]", "}") and bracket_stack:
                start = bracket_stack.pop()
                if bracket_stack and len(bracket_stack) % _MAX_DEPTH_PER_PARSE == 0:
                    decode("".join(tokens[start:]))
                    tokens[start:] = ["null"]
        if bracket_stack:
            raise ValueError("A bracket is left open.") from None
        return decode("".join(tokens))


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON.")


def _text(value: object) -> bytes | None:
    """Encode a JSON string as UTF-8, or return None for other types. Unpaired surrogates become question marks."""
    return value.encode(errors="replace") if isinstance(value, str) else None


def _normalize_chart_spec(value: object) -> dict:
    """Map a JSON chart spec to the stored field names. Fields of the wrong type are treated as missing."""
    spec = value if isinstance(value, dict) else {}
    measures = spec.get("y_cols")
    string_fields = {
        col_name: _text(spec.get(json_key))
        for json_key, col_name in SPEC_FIELDS.items()
    }
    return string_fields | {
        "y_cols": [*map(_text, measures)] if isinstance(measures, list) else None
    }
