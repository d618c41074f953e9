"""Reshape DataFrames from wide to long format."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct

from varve.functions.columns import alias_columns


def stack(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    label_col: str,
    groups: Mapping[str, Mapping[str, Column]],
) -> DataFrame:
    """Return a row per input row and group, with ``passthrough_cols``, the group name in ``label_col`` and its values.

    Like ``unpivot``, but a group may have several value columns. All groups must use the same column names.
    """
    structs = [
        struct(lit(group).alias(label_col), *alias_columns(values))
        for group, values in groups.items()
    ]
    return df.select(*passthrough_cols, inline(array(*structs)))
