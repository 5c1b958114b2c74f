"""Merge struct columns field by field, with later structs taking precedence as in a dictionary merge."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, when


class StructFieldGroup(NamedTuple):
    """Fields that share the same source structs. A row has all of them if ``present`` is true, and none otherwise."""

    present: Column
    values: dict[str, Column]


def get_field_groups(
    df: DataFrame, struct_cols: Sequence[str]
) -> list[StructFieldGroup]:
    """Group fields by their source structs, taking each value from the last non-null struct that defines it."""
    structs_by_field: dict[str, list[str]] = defaultdict(list)
    for struct_col in struct_cols:
        for name in df.schema[struct_col].dataType.names:
            structs_by_field[name].append(struct_col)

    groups: dict[tuple[str, ...], dict[str, Column]] = defaultdict(dict)
    for name, (first, *rest) in structs_by_field.items():
        value = col(first)[name]
        for struct_col in map(col, rest):
            value = when(struct_col.isNotNull(), struct_col[name]).otherwise(value)
        groups[first, *rest][name] = value
    return [
        StructFieldGroup(reduce(or_, map(isnotnull, structs)), values)
        for structs, values in groups.items()
    ]


def merge_struct_fields(df: DataFrame, struct_cols: Sequence[str]) -> dict[str, Column]:
    """Return all values from ``get_field_groups`` by field name. A field is null if no non-null struct defines it."""
    return {
        name: value
        for group in get_field_groups(df, struct_cols)
        for name, value in group.values.items()
    }
