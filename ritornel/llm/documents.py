"""Document keys, and helpers for joining per-document results back to the input rows.

The operators take a DataFrame with ``doc_id`` and ``text`` and share these rules:

- A document is identified by its id and text. Rows that share both are the same document: all are
  returned with the same result, and they are not treated as duplicates of each other.
- Documents are ordered by id, nulls last. Ties are broken by a hash of the text.
- Extra columns pass through unchanged, unless an output column has the same name and replaces one.
- Texts are never truncated, and an empty input gives an empty result with the usual schema.

Operators work on narrow DataFrames keyed by ``(doc, tag)``, the id and that hash, so texts are
shuffled only by the steps that need them.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

KEY = ["doc", "tag"]

_MAX_DOC_ID = 2**63 - 1


def key_columns(apart_by: Sequence[Column] = ()) -> list[Column]:
    """Return the non-null key expressions for ``doc`` and ``tag``.

    Rows of the same document get different tags if they differ in any ``apart_by`` column.
    """
    doc_id = col("doc_id").cast("long")
    tag = xxhash64(doc_id, "text", *map(xxhash64, apart_by))
    return [coalesce(doc_id, lit(_MAX_DOC_ID)), tag]


def select_with_key(
    docs: DataFrame, *columns: Column | str, apart_by: Sequence[Column] = ()
) -> DataFrame:
    """Select the document key and the given columns."""
    key_cols = (expr.alias(name) for name, expr in zip(KEY, key_columns(apart_by)))
    return docs.select(*key_cols, *columns)


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return coalesce("text", lit("")).cast("binary").alias("bytes")


def unused_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Prefix each base name with enough underscores to avoid collisions with ``df``'s columns."""
    max_underscores = max(len(name) - len(name.lstrip("_")) for name in df.columns)
    return ["_" * (max_underscores + 1) + base_name for base_name in base_names]


def add_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a top-level column."""
    (temp_col,) = unused_column_names(df, "fields")
    struct_df = df.withColumn(temp_col, struct_col)
    new_cols = {
        field: col(temp_col)[field]
        for field in struct_df.schema[temp_col].dataType.names
    }
    return struct_df.withColumns(new_cols).drop(temp_col)


def annotate(
    docs: DataFrame,
    results_df: DataFrame,
    build_struct: Callable[[Column], Column],
    apart_by: Sequence[Column] = (),
) -> DataFrame:
    """Left-join ``results_df`` and add the fields that ``build_struct`` derives from each result.

    ``results_df`` must have at most one row per key. Unmatched documents get a null result.
    """
    *join_keys, result_col = unused_column_names(docs, *KEY, "found")
    packed_df = results_df.select(*KEY, struct(*results_df.drop(*KEY).columns)).toDF(
        *join_keys, result_col
    )
    joined_df = docs.withColumns(dict(zip(join_keys, key_columns(apart_by)))).join(
        packed_df, join_keys, "left"
    )
    return add_struct_fields(joined_df, build_struct(col(result_col))).drop(
        *join_keys, result_col
    )


def apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame], **updates: Column
) -> DataFrame:
    """Apply ``transform`` and return its rows with exactly the columns of ``docs``.

    Columns other than ``doc_id``, ``text`` and ``source`` are temporarily renamed so the transform
    cannot overwrite them. ``updates`` computes new values for existing columns from its output.
    """
    visible_cols = ("doc_id", "text", "source")
    aliases = [
        name if name in visible_cols else f"_{i}" for i, name in enumerate(docs.columns)
    ]
    output_cols = (
        updates[field.name].cast(field.dataType) if field.name in updates else name
        for name, field in zip(aliases, docs.schema)
    )
    return transform(docs.toDF(*aliases)).select(*output_cols).toDF(*docs.columns)
