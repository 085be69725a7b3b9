"""Find all word pairs at edit distance 1 using an inverted index of variable-length grams.

Short grams have long posting lists, while a single edit invalidates many long grams. Gram length
therefore depends on frequency: the dictionary is a trie of all grams, pruned wherever a gram is
rare enough (Li, Wang and Yang, "VGRAM: improving performance of approximate queries on string
collections using variable-length grams", VLDB 2007). Each word is decomposed into the longest
dictionary gram at each position and added to posting lists keyed by word length, position and gram.

Whether a substring is a gram depends only on its own characters, so an edit affects only the grams
that overlap it. For each word, this bounds which and how many of its posting lists a match can be
missing from. Only the two shortest lists that no single edit can both affect are probed. The rest
are checked through a bit signature of each word's grams, and candidates missing from more lists
than either word's bound allows are pruned. The remaining candidates are verified by edit distance.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate
from math import inf
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from xxhash import xxh64_intdigest

from ritornel.llm.documents import add_struct_fields
from ritornel.llm.steps import shuffle_join, settle, repartition_for_explode
from ritornel.llm.tasks import apply_per_document
from ritornel.sources.scratch import release_materialized

MIN_GRAM, MAX_GRAM = 2, 8

# Cap the number of frequent grams because the dictionary is broadcast to every executor.
MAX_FREQUENT_GRAMS = 1 << 19

_RESULT_SCHEMA = (
    "signature BIGINT, bound INT, entries ARRAY<BIGINT>, probes ARRAY<BIGINT>"
)


class Gram(NamedTuple):
    """A substring of a word with its start and end offsets."""

    start: int
    end: int
    text: str


@dataclass(frozen=True)
class GramDictionary:
    """A pruned trie stored as its internal nodes: the grams with a frequency above ``threshold``.

    The dictionary affects only the number of candidates, not the resulting pairs. Posting lists
    are split into one block per ``block_size`` occurrences, so no task processes a long list alone.
    """

    frequent: Mapping[str, int]
    threshold: int
    block_size: int

    def decompose(self, word: str, size: int) -> list[Gram]:
        """Split ``word`` into grams for a comparison where the shorter word has length ``size``.

        Gram length is capped at half of ``size``, so any edit leaves at least one gram intact.
        """
        max_len = min(MAX_GRAM, size // 2)
        min_len, grams = min(MIN_GRAM, max_len), []
        for start in range(len(word) - min_len + 1):
            end = start + min_len
            while end < start + max_len and word[start:end] in self.frequent:
                end += 1
            if end <= len(word):
                grams.append(Gram(start, end, word[start:end]))
        return grams

    def describe(
        self, word: str, length_diff: int
    ) -> tuple[int, int, list[int], list[int]]:
        """Return a word's signature, mismatch bound, index block keys and probe block keys.

        If ``length_diff`` is 1, the word probes for words one character shorter and is not indexed.
        """
        size = len(word) - length_diff
        grams = self.decompose(word, size)
        word_hash = xxh64_intdigest(word)
        signature = sum({1 << xxh64_intdigest(gram.text) % 63 for gram in grams})
        index_blocks = (
            ()
            if length_diff
            else (self._blocks(size, gram.start, gram.text) for gram in grams)
        )
        # An edit after the first gram does not move it. Any other edit at most shifts the second.
        first, second = self._rarest_apart(grams, len(word))
        probes = [
            *self._blocks(size, first.start, first.text),
            *self._blocks(size, second.start - length_diff, second.text),
        ]
        entries = [blocks[word_hash % len(blocks)] for blocks in index_blocks]
        return signature, max_affected_grams(grams, len(word)), entries, probes

    def _blocks(self, size: int, start: int, text: str) -> range:
        base_key = xxh64_intdigest(text, seed=(size << 32) + start + 1) >> 2
        return range(
            base_key, base_key + self.frequent.get(text, 0) // self.block_size + 1
        )

    def _rarest_apart(self, grams: list[Gram], length: int) -> tuple[Gram, Gram]:
        """Return the two non-overlapping grams with the lowest total frequency, left to right."""
        counts = [self.frequent.get(gram.text, self.threshold) for gram in grams]
        by_start = {gram.start: (count, gram) for count, gram in zip(counts, grams)}
        right_to_left = (
            by_start.get(start, (inf, grams[0])) for start in range(length, -1, -1)
        )
        suffix_min = list(accumulate(right_to_left, min))[::-1]
        _, first = min(
            (count + suffix_min[gram.end][0], gram)
            for count, gram in zip(counts, grams)
        )
        return first, suffix_min[first.end][1]


def max_affected_grams(grams: list[Gram], length: int) -> int:
    """Return the maximum number of a word's grams that a single edit can affect."""
    deltas = [0] * (length + 1)
    for gram in grams:
        deltas[gram.start] += 1
        deltas[gram.end] -= 1
    return max(accumulate(deltas))


def build_gram_dictionary(
    words: DataFrame, threshold: int = 256, block_size: int = 1 << 15
) -> GramDictionary:
    """Count the grams of every distinct ``word`` and build a dictionary of the frequent ones.

    For large vocabularies, ``threshold`` is raised to stay within ``MAX_FREQUENT_GRAMS``.
    """
    (num_chars,) = words.agg(F.sum(F.length("word"))).first()
    max_occurrences = (num_chars or 0) * (MAX_GRAM - MIN_GRAM + 1)
    threshold = max(threshold, max_occurrences // MAX_FREQUENT_GRAMS)
    # Split once to stay linear on very long words: each substring call would scan from the start.
    letters = words.selectExpr("split(word, '') AS letters")
    frequent_grams = (
        letters.filter(F.size("letters") >= 2 * MIN_GRAM)
        .selectExpr("*", f"least(size(letters) div 2, {MAX_GRAM}) AS longest")
        .selectExpr("letters", f"explode(sequence({MIN_GRAM}, int(longest))) AS width")
        .selectExpr("*", "explode(sequence(1, size(letters) - width + 1)) AS start")
        .groupBy(expr("array_join(slice(letters, start, width), '')"))
        .count()
        .filter(col("count") > threshold)
    )
    return GramDictionary(dict(frequent_grams.collect()), threshold, block_size)


def find_one_edit_pairs(words: DataFrame, dictionary: GramDictionary) -> DataFrame:
    """Return each pair of distinct words at edit distance 1 once, as ``one`` and ``other``.

    Both are structs containing all columns of ``words``. Only ``word`` is used for matching.
    """
    spark = words.sparkSession
    broadcast_dict = spark.sparkContext.broadcast(dictionary)
    exploded = repartition_for_explode(words, "word").selectExpr(
        "struct(*) AS row",
        "xxhash64(word) AS id",
        "explode(sequence(0, least(length(word), 1))) AS surplus",
    )
    features_col = apply_per_document(
        spark,
        lambda *args: broadcast_dict.value.describe(*args),
        _RESULT_SCHEMA,
        "row.word",
        "surplus",
    )
    features = settle(add_struct_fields(exploded, features_col))
    probes = features.selectExpr(
        "explode(probes) AS block", "row AS one", "surplus", "signature", "bound"
    )
    # A long word has many index entries, so join words back only to the entries that are probed.
    entries = features.selectExpr("explode(entries) AS block", "id")
    probed_entries = shuffle_join(
        entries, probes.select("block").distinct(), "block", "semi"
    )
    indexed_words = features.filter("surplus = 0").selectExpr(
        "id", "row AS other", "signature AS other_signature", "bound AS other_bound"
    )
    pairs = settle(
        shuffle_join(
            probes,
            shuffle_join(probed_entries, indexed_words, "id").drop("id"),
            "block",
        )
        .filter("bit_count(signature & ~other_signature) <= bound")
        .filter("bit_count(other_signature & ~signature) <= other_bound")
        .filter("surplus = 1 OR one.word < other.word")
        .filter("levenshtein(one.word, other.word, 1) = 1")
        .select("one", "other")
        .distinct()
    )
    release_materialized(features)
    return pairs
