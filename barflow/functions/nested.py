"""Column expressions for arrays and maps."""

import json
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_size,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`. Inside a lambda, Spark would re-evaluate every reference."""
    return transform(array(value), func)[0]


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build a constant array from a single JSON literal, regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def map_lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    """Look up `key` in a constant mapping, returning null if it is missing."""
    return try_element_at(
        from_json(lit(json.dumps(mapping)), "map<string, string>"), key
    )


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two arrays of doubles."""
    return aggregate(
        zip_with(left, right, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )


def last_entries(members: Column) -> Column:
    """Return a parsed JSON object's (key, value) entries, keeping the last occurrence of each key.

    Spark's JSON reader preserves duplicate keys. Objects without duplicates skip the deduplication sort.
    `members` is referenced several times, so wrap expensive expressions in `let`.
    """

    def deduplicate_keys(entries: Column) -> Column:
        indexed_keys = transform(
            entries,
            lambda entry, index: struct(
                entry["key"].alias("key"), index.alias("place")
            ),
        )
        last_occurrences = let(
            sort_array(indexed_keys),
            lambda sorted_keys: F.filter(
                sorted_keys,
                lambda entry, i: ~get(sorted_keys, i + 1)["key"].eqNullSafe(
                    entry["key"]
                ),
            ),
        )
        return transform(last_occurrences, lambda entry: entries[entry["place"]])

    has_duplicates = array_size(array_distinct(map_keys(members))) < size(members)
    return when(has_duplicates, let(map_entries(members), deduplicate_keys)).otherwise(
        map_entries(members)
    )
