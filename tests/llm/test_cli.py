"""Tests for the corpus CLI that chain each command's output into the next command."""

from random import Random

from ritornel.llm.cli import main
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import generate_text, write_documents


def test_commands_chain_through_parquet(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("ritornel.llm.cli.build_session", lambda name: spark)
    text = generate_text(Random(1), 60)
    # The email address is fake.
    rows = [(1, f"{text} ann@example.org", "kl", "a"), (2, text, "kl", "b")]
    table_path = f"{write_documents(tmp_path, rows)}/documents.parquet"
    for command in ("languages", "redact", "mix --weight a=1 --scale 9"):
        name, *options = command.split()
        main([name, table_path, table_path := str(tmp_path / name), *options])
    mixed_rows = collect_sorted_rows(
        spark.read.parquet(table_path), "doc_id", "lang_pred", "text"
    )
    assert set(mixed_rows) == {(1, "kl", f"{text} [redacted]")} and len(mixed_rows) > 5


def test_lines_loops_licenses_and_spellings_commands(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("ritornel.llm.cli.build_session", lambda name: spark)
    # The license notice and the typo are synthetic test data.
    line_template = "take the high road {} the low road home"
    rows = [
        (1, line_template.format("or")),
        (2, f"{line_template.format('as')}\n{'la ' * 9}MIT Licence"),
    ]
    rows += [(3, "fiddler " * 25 + "fidler " * 5)]
    table_path = f"{write_documents(tmp_path, rows)}/documents.parquet"
    main(["spellings", table_path, words_path := str(tmp_path / "words")])
    assert collect_sorted_rows(
        spark.read.parquet(words_path).dropna(), "word", "form"
    ) == [("fidler", "fiddler")]
    for name in ("lines", "loops", "licenses"):
        main([name, table_path, table_path := str(tmp_path / name)])
    second_doc_df = spark.read.parquet(table_path).filter("doc_id = 2")
    assert collect_sorted_rows(second_doc_df, "text", "licenses") == [
        ("la MIT Licence", ["mit"])
    ]
