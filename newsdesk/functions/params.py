"""Lifting values out of the key/value ``event_params`` array.

A parameter is the first array entry whose key equals the name exactly. The
lookup is written with ``array_position`` over the array's key column and
``get`` at that index, which stays inside whole-stage code generation (a
lambda-based ``filter`` would not) and returns NULL for an absent key or an
empty array instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PARAMS = "event_params"


def _slot(key: str, slot: str, params: str = PARAMS) -> Column:
    position = F.array_position(F.col(f"{params}.key"), key)  # 1-based, 0 when absent
    return F.get(F.col(f"{params}.value.{slot}"), (position - 1).cast("int"))


def param_string(key: str, params: str = PARAMS) -> Column:
    """String slot of the first parameter named ``key``; NULL if absent."""
    return _slot(key, "string_value", params)


def param_int(key: str, params: str = PARAMS) -> Column:
    """Integer slot of the first parameter named ``key``; NULL if absent."""
    return _slot(key, "int_value", params)


def param_id(key: str, params: str = PARAMS) -> Column:
    """Integer slot as decimal text, else the string slot unchanged."""
    return F.coalesce(param_int(key, params).cast("string"), param_string(key, params))
