"""Tests for resumable recipes and their CLI. All addresses and credentials are synthetic."""

import pytest

from tests.conftest import Stopped
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    generate_random_words,
    with_conflicting_columns,
)
from trayline.llm.cli import main
from trayline.llm.recipes import Step, run_recipe
from trayline.sources.store import Snapshot


def test_reruns_only_incomplete_or_changed_steps(
    spark, tmp_path, output, stop_at_commit
):
    path, calls = str(tmp_path / "documents"), []
    documents(spark, [(n, "text") for n in range(10)]).write.parquet(path)

    def filter_by_min_id(docs, least):
        calls.append(least)
        if calls == [2, 5]:
            stop_at_commit()
        return docs.filter(docs.doc_id >= least)

    def run(first_min, second_min):
        steps = [
            Step("first", filter_by_min_id, {"least": first_min}),
            Step("second", filter_by_min_id, {"least": second_min}),
        ]
        return run_recipe(spark, path, steps, output).read("second").count()

    with pytest.raises(Stopped):
        run(2, 5)
    assert run(2, 5) == run(2, 5) == 5 and calls == [2, 5, 5]
    assert run(2, 6) == 4 and calls[3:] == [6]
    assert run(7, 6) == 3 and calls[4:] == [7, 6]
    documents(spark, [(10, "late")]).write.mode("append").parquet(path)
    assert run(7, 6) == 4 and calls[6:] == [7, 6]


def test_cli_transforms_text_and_preserves_other_columns(
    spark, tmp_path, output, capsys
):
    path = str(tmp_path / "documents")
    passage = " ".join(generate_random_words(1, 8))
    texts = [
        f"Mail ann@example.org {passage}",
        f"{passage} token=s3cr3t99",
        "a b",
        "a  b",
        None,
    ]
    with_conflicting_columns(documents(spark, enumerate(texts))).write.parquet(path)
    options = [
        "--input",
        path,
        "--output",
        output,
        "--window-words",
        "8",
        "--shard-count",
        "2",
    ]
    assert (
        main([*options, "exact-dedup", "passages", "redact", "shard", "tokenize"]) == 0
    )
    assert "tokenize: 4 rows in " in capsys.readouterr().out

    result_df = spark.read.parquet(Snapshot(spark, output).path("tokenize"))
    rows = result_df.orderBy("doc_id").collect()
    assert [row.text for row in rows] == ["Mail [email] ", "[assign]", "a b", None]
    assert sorted(row.shard for row in rows) == [0, 0, 1, 1]
    assert all(row.round_trips for row in rows)
    assert_columns_preserved(result_df)


@pytest.mark.parametrize("steps", [["mix", "mix"], ["near-dedup", "--percent", "0"]])
def test_cli_rejects_invalid_recipes(spark, tmp_path, output, steps):
    assert (
        main(["--input", str(tmp_path / "documents"), "--output", output, *steps]) == 1
    )
