"""Parse artist credits from streaming services into composer and performer names."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    flatten,
    get,
    size,
    split,
    transform,
    when,
)

# Delimiters between artists in a joint credit. This also splits ensemble names containing " and ".
JOINT_CREDIT_SEPARATORS = ", | and |/"


def artist_names(artists: Column) -> Column:
    """Extract non-null names from an array of artist structs, in order; empty for null input."""
    return coalesce(array_compact(artists["name"]), array())


def split_credits(credit: Column) -> Column:
    """Split a joint credit such as ``A, B and C`` into untrimmed names; empty for null input."""
    return coalesce(split(credit, JOINT_CREDIT_SEPARATORS), array())


def expand_artists(names: Column) -> Column:
    """Split each name on ``/``, flatten, and drop exact duplicates, preserving order."""
    return array_distinct(flatten(transform(names, lambda name: split(name, "/"))))


def assign_roles(names: Column) -> tuple[Column, Column]:
    """Return ``(composer, performers)``. The first artist is the composer unless credited alone."""
    has_multiple_artists = size(names) > 1
    composer = when(has_multiple_artists, get(names, 0))
    performers = when(has_multiple_artists, F.slice(names, 2, size(names))).otherwise(
        names
    )
    return composer, performers
