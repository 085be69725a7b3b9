"""Document-level quality rules and host-level quality filtering.

If most of a host's documents are low quality, its other documents are rejected too. A few failures
on a small host are weak evidence, so each host's failure rate is shrunk towards the corpus rate
using a beta prior estimated from the variance between hosts (empirical Bayes).
"""

from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    lower,
    nullif,
    regexp_replace,
    sqrt,
    try_parse_url,
    when,
)

from ritornel.llm.documents import (
    add_struct_fields,
    annotate,
    select_with_key,
    text_bytes,
)
from ritornel.llm.steps import settle
from ritornel.llm.tasks import apply_per_document
from ritornel.operators.joins import skew_join

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Characters that are common in markup and spam but rare in prose.
_SYMBOLS = b"#*$%&|<>"

# Bytes excluded when counting word characters: ASCII whitespace and UTF-8 continuation bytes.
_NON_WORD_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

# Spam and boilerplate heuristics. Failing one does not drop a document by itself, but counts
# against its host. The first two follow Rae et al., "Scaling language models", 2021.
HOST_RULES = {
    "symbol_heavy": "10 * n_symbols > n_words",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    "repeated_lines": "n_dup_lines >= 3",
}

# Bounds on the prior strength, in documents: at least that of a uniform prior, and always finite.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1e6


class BetaPrior(NamedTuple):
    """Beta prior on a host's failure rate: its mean and effective sample size in documents."""

    mean: float
    strength: float


def extract_domain(address: Column | str) -> Column:
    """Return a URL's lowercase host without ``www.``. Non-URL values are treated as host names."""
    host = coalesce(try_parse_url(address, lit("HOST")), address)
    return nullif(regexp_replace(lower(host), r"^www\.", ""), lit(""))


def add_quality_signals(
    docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50
) -> DataFrame:
    """Add the ``SIGNALS`` of each full text, and ``base_failed`` for short or repetitive texts.

    Words are split on ASCII whitespace; a null text has none. ``word_chars`` counts their code
    points, ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` counts words covered by a trigram that occurs more than once in the text.
    ``failed_rules`` lists which of the two base rules and the ``HOST_RULES`` the text fails.
    """
    schema = ", ".join(f"{name} long" for name in SIGNALS)
    signals = add_struct_fields(
        docs,
        apply_per_document(docs.sparkSession, _compute_signals, schema, text_bytes()),
    )
    is_short = col("n_words") < min_words
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    rules = {"short": is_short, "repetitive": is_repetitive}
    rules |= {name: expr(rule) for name, rule in HOST_RULES.items()}
    failed = array_compact(array(*(when(rule, name) for name, rule in rules.items())))
    return signals.withColumns(
        {"base_failed": is_short | is_repetitive, "failed_rules": failed}
    )


def fit_beta_prior(host_counts: DataFrame) -> BetaPrior:
    """Estimate the prior from per-host ``n_docs`` and ``n_failed`` by the method of moments.

    The strength is derived from the overdispersion between hosts (Kleinman, "Proportions with
    extraneous variance", 1973). If that cannot be estimated, the minimum strength is used.
    """
    num_hosts, num_docs, num_failed, sum_sq_docs, weighted_sq_rates = (
        host_counts.selectExpr(
            "count(*)",
            "sum(n_docs)",
            "sum(n_failed)",
            "sum(pow(n_docs, 2))",
            "sum(pow(n_failed, 2) / n_docs)",
        ).first()
    )
    if not num_hosts:
        return BetaPrior(0.0, _WEAKEST_PRIOR)
    mean = num_failed / num_docs
    scale = num_docs - sum_sq_docs / num_docs - (num_hosts - 1)
    if scale <= 0 or num_failed in (0, num_docs):
        return BetaPrior(mean, _WEAKEST_PRIOR)
    overdispersion = (weighted_sq_rates - num_failed * mean) / (mean * (1 - mean)) - (
        num_hosts - 1
    )
    strength = scale / overdispersion - 1 if overdispersion > 0 else _STRONGEST_PRIOR
    return BetaPrior(mean, min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR))


def evaluate_hosts(signals: DataFrame, max_failure_rate: float = 0.5) -> DataFrame:
    """Compute each host's document counts, smoothed failure rate and rejection flag.

    The input needs ``host`` and ``failed_rules`` columns. A host is rejected if its smoothed rate
    exceeds ``max_failure_rate`` and is more than two standard deviations above the corpus rate, so
    no host is rejected in a uniformly low-quality corpus. Rows with a null host are ignored.
    """
    host_counts = settle(
        signals.filter(isnotnull("host"))
        .groupBy("host")
        .agg(
            F.count("*").alias("n_docs"),
            expr("count_if(size(failed_rules) > 0) AS n_failed"),
        )
    )
    prior = fit_beta_prior(host_counts)
    posterior_strength = col("n_docs") + prior.strength
    rate = (col("n_failed") + prior.mean * prior.strength) / posterior_strength
    stddev = sqrt(rate * (1 - rate) / (posterior_strength + 1))
    is_rejected = (rate > max_failure_rate) & (rate - 2 * stddev > prior.mean)
    return host_counts.withColumns(
        {"host_failure_rate": rate, "host_rejected": is_rejected}
    )


def judge_documents(
    docs: DataFrame,
    address: Column | str = "source",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """Add the ``add_quality_signals`` columns, ``host``, the host's evaluation, and ``kept``.

    ``extract_domain`` derives the host from ``address``, a URL or a plain name. A document is kept
    unless it fails a base rule or its host is rejected. Documents without an address have a null
    ``host_failure_rate`` and are filtered on the base rules only. Duplicate rows count once
    towards their host. See ``documents`` for the handling of null ids and other columns.
    """
    host = extract_domain(address)
    texts = select_with_key(docs, host.alias("host"), "text", apart_by=[host])
    signals = settle(
        add_quality_signals(texts, min_words, max_repeat_percent)
        .drop("text")
        .distinct()
    )
    # Join host results to the narrow signals table to avoid shuffling texts on the skewed host key.
    host_results = evaluate_hosts(signals, max_failure_rate).drop("n_docs", "n_failed")
    doc_results = (
        skew_join(signals, host_results, "host", "left")
        .fillna({"host_rejected": False})
        .withColumn("kept", ~col("base_failed") & ~col("host_rejected"))
    )
    return annotate(docs, doc_results, lambda match: match, apart_by=[host])


def _compute_signals(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _NON_WORD_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeat_words(words),
    )


def _count_repeat_words(words: list[bytes]) -> int:
    first_seen = {}
    trigrams = zip(words, words[1:], words[2:])
    first_positions = np.fromiter(
        map(first_seen.setdefault, trigrams, count()), np.int64
    )
    if len(first_seen) == len(first_positions):
        return 0
    is_repeated = np.bincount(first_positions)[first_positions] > 1
    return int(np.count_nonzero(np.convolve(is_repeated, [True] * 3)))
