"""Decoding of TOML, the only input format that Spark cannot read natively."""

import json
import math
import sys
import tomllib
from datetime import date, time

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

# Pickle this module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def toml_to_json(body: Column | str) -> Column:
    """Convert a TOML document to a JSON string, or null if it is not valid TOML."""
    return arrow_udf(_decode_batch, StringType())(body)


def _decode_batch(bodies: pa.Array) -> pa.Array:
    return pa.array(
        [None if body is None else _decode(body) for body in bodies.to_pylist()],
        pa.string(),
    )


def _decode(body: str) -> str | None:
    try:
        return json.dumps(_as_json_value(tomllib.loads(body)))
    except (ValueError, RecursionError):
        return None


def _as_json_value(value: object) -> object:
    """Recursively convert dates, times, infinities and NaN to strings, since JSON cannot represent them."""
    if isinstance(value, dict):
        return {key: _as_json_value(item) for key, item in value.items()}
    if isinstance(value, list):
        return [_as_json_value(item) for item in value]
    if isinstance(value, date | time):
        return value.isoformat()
    if isinstance(value, float) and not math.isfinite(value):
        return json.dumps(value)
    return value
