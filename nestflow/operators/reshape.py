"""Nested reshaping: structs to columns, arrays to rows, and keyed child tables.

All of it is a lazy chain of ``select`` and ``explode`` steps built by walking the schema on the
driver; no data moves to the driver and nothing shuffles. Catalyst collapses the projections, so
each level costs one Generate node in the plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


class NameCollision(Exception):
    """Raised when flattening would give two columns the same name (compared ignoring case)."""


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _unique_names(names: Sequence[str], origins: dict[str, str], on_collision: str) -> list[str]:
    """The names, checked to differ ignoring case; ``number`` suffixes later repeats instead."""
    seen: dict[str, str] = {}
    result = []
    for name in names:
        key = name.lower()
        if key in seen:
            if on_collision == "raise":
                raise NameCollision(
                    f"flattening gives two columns named {name!r}: from {origins.get(seen[key], seen[key])!r} "
                    f"and {origins.get(name, name)!r}"
                )
            n = 2
            while f"{key}__{n}" in seen:
                n += 1
            name = f"{name}__{n}"
            key = name.lower()
        seen[key] = name
        result.append(name)
    return result


def expand_structs(
    df: DataFrame, sep: str = "_", only: Sequence[str] | None = None, on_collision: str = "raise"
) -> DataFrame:
    """Replace each top-level struct (or those in ``only``) in place by its fields, one level deep.

    Field ``b`` of struct ``a`` becomes ``a_b``; a NULL struct gives NULL in all of them. A struct
    without fields disappears. Other columns pass through.
    """
    # Columns are first made unique by position (toDF resolves no names), so that two columns
    # differing only in case can still be referenced one by one.
    df = df.toDF(*_unique_names(df.columns, {}, on_collision))
    columns: list[Column] = []
    names: list[str] = []
    origins: dict[str, str] = {}
    for field in df.schema.fields:
        if isinstance(field.dataType, StructType) and (only is None or field.name in only):
            for child in field.dataType.fields:
                name = f"{field.name}{sep}{child.name}"
                columns.append(F.col(_q(field.name)).getField(child.name).alias(name))
                names.append(name)
                origins[name] = f"{field.name}.{child.name}"
        else:
            columns.append(F.col(_q(field.name)))
            names.append(field.name)
            origins[field.name] = field.name
    unique = _unique_names(names, origins, on_collision)
    return df.select(*[c.alias(n) for c, n in zip(columns, unique)])


def explode_array(df: DataFrame, col: str, pos: str | None = None) -> DataFrame:
    """One row per element of ``col``, in place; a NULL or empty array keeps one row with NULL."""
    others = [F.col(_q(c)) for c in df.columns]
    index = df.columns.index(col)
    if pos is None:
        exploded = [F.explode_outer(F.col(_q(col))).alias(col)]
    else:
        exploded = [F.posexplode_outer(F.col(_q(col))).alias(pos, col)]
    return df.select(*others[:index], *exploded, *others[index + 1 :])


def _has_nested(df: DataFrame) -> bool:
    return any(isinstance(f.dataType, (StructType, ArrayType)) for f in df.schema.fields)


def _first_array(df: DataFrame) -> str | None:
    for f in df.schema.fields:
        if isinstance(f.dataType, ArrayType):
            return f.name
    return None


def flatten(
    df: DataFrame, mode: str = "full", sep: str = "_", max_steps: int = 1000, on_collision: str = "raise"
) -> DataFrame:
    """Flatten structs into columns and arrays into rows.

    ``full`` repeats until no struct or array is left: every pass expands all top-level structs one
    level, then explodes the leftmost array (sibling arrays therefore multiply rows). ``compat``
    stops as soon as a pass leaves no top-level array, even if structs remain. Maps pass through.
    Two columns whose names differ only in case raise ``NameCollision``; with
    ``on_collision='number'`` the later one gets a ``__2`` (``__3`` ...) suffix instead.
    """
    if mode not in ("full", "compat"):
        raise ValueError("mode is 'full' or 'compat'")
    for _ in range(max_steps):
        df = expand_structs(df, sep, on_collision=on_collision)
        array_col = _first_array(df)
        if array_col is None:
            if mode == "compat" or not _has_nested(df):
                return df
            continue
        df = explode_array(df, array_col)
        if mode == "compat":
            element = df.schema[array_col].dataType
            if isinstance(element, StructType):
                df = expand_structs(df, sep, only=[array_col], on_collision=on_collision)
    raise RuntimeError("flatten did not finish; the schema nests deeper than max_steps")


def child_table(
    df: DataFrame,
    parent_keys: Sequence[str | Column],
    array_col: str | Column,
    pos: str,
    columns: Sequence[Column] = (),
    element: str = "_element",
) -> DataFrame:
    """One row per element with its parent's keys and position; no row for a NULL or empty array.

    ``columns`` are expressions over the element column named ``element``; with none, the element
    itself is kept under that name.
    """
    array = F.col(array_col) if isinstance(array_col, str) else array_col
    # Each element takes its keys along, as exploding beside them would copy the whole parent into every row.
    keys = [F.col(k) if isinstance(k, str) else k for k in parent_keys]
    exploded = df.select(F.inline(F.transform(array, lambda x, i: F.struct(*keys, i.alias(pos), x.alias(element)))))
    if not columns:
        return exploded
    return exploded.select(*[c for c in exploded.columns if c != element], *columns)


def union_tagged(frames: Sequence[tuple[str, DataFrame]], tag_col: str) -> DataFrame:
    """Stack frames by column name with a tag column naming each one's origin; keeps duplicates."""
    tagged = [frame.withColumn(tag_col, F.lit(tag)) for tag, frame in frames]
    result = tagged[0]
    for frame in tagged[1:]:
        result = result.unionByName(frame, allowMissingColumns=True)
    return result
