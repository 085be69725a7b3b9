"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Iterable, Sequence
from os.path import commonprefix
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "\n\n",
    "one",
    "Two WORDS",
    "12 345 ... !!!",
    "no break or\x1cother\x85spaces",
    "nul\x00byte ÉCOLE é straße 漢字かな 🎻🎻",
    "a" * 3000,
    "la " * 700,
]

SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sé", "or", "Va", "ni", "ß", "do", "pe")


def generate_text(
    rng: Random, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate random words of one to four syllables, with occasional line breaks."""
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 10 + ["\n", "  "]) for word in words
    ).rstrip()


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    """Apply random single-character substitutions, insertions and deletions to the text."""
    for _ in range(num_edits):
        position = rng.randrange(len(text) + 1)
        inserted, num_deleted = rng.choice([("é", 1), ("x", 0), ("", 1)])
        text = text[:position] + inserted + text[position + num_deleted :]
    return text


def within_one_edit(left: str, right: str) -> bool:
    """Return whether the Levenshtein distance between two strings is at most one."""
    prefix_len = len(commonprefix([left, right]))
    return any(
        left[prefix_len + i :] == right[prefix_len + j :]
        for i, j in ((0, 1), (1, 0), (1, 1))
    )


def edit_distance(left: str, right: str) -> int:
    """Return the Levenshtein distance between two strings."""
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def generate_overlapping_texts(seed: int = 0) -> dict[int, str | None]:
    """Map random IDs to originals, exact and near duplicates, repeated excerpts and edge cases."""
    rng = Random(seed)
    originals = [generate_text(rng, rng.randint(5, 250)) for _ in range(30)]
    texts = [*originals, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *[originals[0]] * 25]
    for _ in range(60):
        original = rng.choice(originals)
        start = rng.randrange(len(original))
        excerpt = original[start : start + rng.randint(60, 220)]
        texts.append(apply_random_edits(rng, original, rng.randint(1, 12)))
        texts.append(
            generate_text(rng, 8)
            + excerpt
            + generate_text(rng, 20)
            + excerpt * rng.randint(0, 2)
        )
    return dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


def _to_arrow_table(rows: Iterable[Sequence]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame, filling missing trailing columns with nulls."""
    return spark.createDataFrame(_to_arrow_table(rows))


def write_documents(data_dir: Path, rows: Iterable[Sequence]) -> str:
    """Write the rows to ``documents.parquet`` in the directory and return the directory path."""
    pq.write_table(_to_arrow_table(rows), data_dir / "documents.parquet")
    return str(data_dir)


def read_texts(data_dir: str) -> dict[int, str | None]:
    """Read the directory's document texts into a dict keyed by ``doc_id``."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def collect_by_id(df: DataFrame) -> dict[int, Row]:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the IDs are unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}
