"""Expressions over arrays and maps that treat a null collection as an empty one."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    create_map,
    explode,
    lit,
    map_keys,
    map_zip_with,
    struct,
)


def array_or_empty(array: Column | str) -> Column:
    """Return the array, or an empty array if it is null."""
    return coalesce(array, F.array())


def present_elements(array: Column | str) -> Column:
    """Return the non-null elements of an array."""
    return array_compact(array_or_empty(array))


def keys(mapping: Column | str) -> Column:
    """Return the keys of a map."""
    return array_or_empty(map_keys(mapping))


def zip_maps(left: Column | str, right: Column | str) -> Column:
    """Full outer join two maps, mapping each key to a struct of its ``left`` and ``right`` values."""
    left, right = (coalesce(side, create_map()) for side in (left, right))
    return map_zip_with(
        left, right, lambda _, a, b: struct(a.alias("left"), b.alias("right"))
    )


def unpivot_values(**values: Column | str) -> Column:
    """Return a generator expression that unpivots the given columns into one (name, value) row each."""
    return explode(
        create_map(
            *(part for name, value in values.items() for part in (lit(name), value))
        )
    )
