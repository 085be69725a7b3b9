"""Command-line interface: apply one corpus operator to a Parquet table and write the full result."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from ritornel.llm.byte_bpe import decode_documents, encode_documents, load_tokenizer
from ritornel.llm.language import fit_language_filter, identify_languages
from ritornel.llm.licenses import find_license_notices
from ritornel.llm.line_dedup import MIN_REWORDED_WORDS, remove_repeated_lines
from ritornel.llm.mixing import mix_sources, source_rates
from ritornel.llm.neighbours import build_index, search_index
from ritornel.llm.periodic_runs import collapse_periodic_runs
from ritornel.llm.personal_data import find_personal_data, redact
from ritornel.llm.quality import judge_documents
from ritornel.llm.simhash import drop_near_copies
from ritornel.llm.spelling import group_spelling_variants, word_occurrences
from ritornel.llm.substring_dedup import remove_repeated_words
from ritornel.llm.suffix_dedup import remove_repeated_bytes
from ritornel.session import build_session


def _run_line_dedup(docs: DataFrame, given: Namespace) -> DataFrame:
    return remove_repeated_lines(
        docs, given.max_edits, given.min_length, given.min_words or None
    )


def _run_language_id(docs: DataFrame, given: Namespace) -> DataFrame:
    labelled_df = (
        docs.sparkSession.read.parquet(given.labelled) if given.labelled else docs
    )
    return identify_languages(docs, fit_language_filter(labelled_df))


def _run_source_mixing(docs: DataFrame, given: Namespace) -> DataFrame:
    rates = source_rates(docs, given.weight and dict(given.weight), scale=given.scale)
    return mix_sources(docs, rates, given.seed)


def _tokens(rows: DataFrame, given: Namespace) -> DataFrame:
    transform = decode_documents if given.decode else encode_documents
    return transform(rows, load_tokenizer(rows.sparkSession, given.ranks))


def _run_neighbour_search(vectors: DataFrame, given: Namespace) -> DataFrame:
    queries_df = vectors.sparkSession.read.parquet(given.queries)
    return search_index(build_index(vectors), queries_df, given.k)


def _run_spelling_variants(docs: DataFrame) -> DataFrame:
    return group_spelling_variants(word_occurrences(docs))


def _parse_source_weight(text: str) -> tuple[str, float]:
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


def build_parser() -> ArgumentParser:
    """Build the parser. Each subcommand sets a ``step`` that takes the input and parsed args."""
    parser = ArgumentParser(
        "ritornel.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, summary: str, step: Callable[..., DataFrame]
    ) -> Callable[..., object]:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument("input", help="a Parquet table")
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(step=step)
        return subparser.add_argument

    for name, summary, operator in (
        ("quality", "judge documents and their hosts", judge_documents),
        (
            "near-copies",
            "keep one document of each group of near copies",
            drop_near_copies,
        ),
        (
            "repeated-words",
            "remove runs of 13 words from earlier texts",
            remove_repeated_words,
        ),
        (
            "repeated-bytes",
            "remove repeats of 100 bytes or more",
            remove_repeated_bytes,
        ),
        ("redact", "mask personal data", lambda docs: redact(find_personal_data(docs))),
        ("licenses", "find license notices, misspelt ones too", find_license_notices),
        (
            "spellings",
            "group rare spellings under common words",
            _run_spelling_variants,
        ),
        (
            "loops",
            "collapse words and passages that repeat back to back",
            collapse_periodic_runs,
        ),
    ):
        add_command(name, summary, lambda docs, _, operator=operator: operator(docs))

    add_option = add_command(
        "lines", "remove lines that repeat up to a few edits", _run_line_dedup
    )
    add_option(
        "--max-edits",
        type=int,
        default=1,
        help="the characters by which a repeat may differ",
    )
    add_option(
        "--min-length",
        type=int,
        default=1,
        help="shorter lines match only their exact copies",
    )
    min_words_help = "lines of this many words may also differ by a word; 0 for none"
    add_option("--min-words", type=int, default=MIN_REWORDED_WORDS, help=min_words_help)
    add_option = add_command(
        "languages", "predict each text's language", _run_language_id
    )
    add_option(
        "--labelled",
        help="learn from this table's text and lang instead of the input's",
    )
    add_option = add_command(
        "mix", "repeat and shuffle documents to weigh their sources", _run_source_mixing
    )
    add_option(
        "--weight", type=_parse_source_weight, action="append", metavar="SOURCE=WEIGHT"
    )
    add_option(
        "--scale",
        type=float,
        default=1,
        help="the size of the mix, as a multiple of the input",
    )
    add_option("--seed", type=int, default=0)
    add_option = add_command(
        "tokens", "encode texts as byte-level BPE ids, or decode them", _tokens
    )
    add_option("--ranks", required=True, help="the vocabulary's rank file")
    add_option("--decode", action="store_true")
    add_option = add_command(
        "neighbours", "find the nearest vectors", _run_neighbour_search
    )
    add_option(
        "--queries", required=True, help="a Parquet table of the vectors to search for"
    )
    add_option("-k", type=int, default=10, help="neighbours per query")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    input_df = build_session("ritornel corpus").read.parquet(args.input)
    args.step(input_df, args).write.parquet(args.output)
