"""End-to-end tests that chain CLI commands, each reading the previous command's output."""

from itertools import count

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from forgepulse.llm.cli import main
from tests.compare import rows
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    prose,
    with_conflicting_columns,
    words_of,
)


@pytest.fixture
def run(spark, tmp_path):
    """Helper that runs a CLI command and returns its output directory."""
    output_dirs = (f"{tmp_path}/step{step}" for step in count())

    def run_command(command, input_path, *options):
        main([command, input_path, output_dir := next(output_dirs), *options])
        return output_dir

    return run_command


def test_chained_commands_apply_each_step_and_preserve_schema(
    spark, dataset, run, tmp_path
):
    # The email address is synthetic.
    texts = [
        prose(0),
        f"{prose(1)} Write to ann@example.org now.",
        "too short",
        prose(3),
        prose(0),
    ]
    texts += [
        f"{prose(5)}\nPosted on day 5.",
        f"{prose(6)} {prose(0)[:120]}\nPosted on day 6.",
    ]
    url = F.format_string("https://site%d.example/page", "doc_id")
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts).withColumn("url", url),
        "kept",
        "verdict",
        "spans",
    )
    (tmp_path / "rules.csv").write_text("host,path,verdict\nsite3.example,,block\n")

    path = f"{dataset(documents=docs_df)}/documents.parquet"
    for command, *options in (
        ("filter-urls", "--rules", f"{tmp_path}/rules.csv"),
        ("filter-quality",),
        ("dedup-near",),
        ("dedup-lines", "--min-documents", "2"),
        ("dedup-passages",),
        ("redact",),
        ("mix", "--weights", "web=1", "--budget", "2"),
    ):
        path = run(command, path, *options)
    mixed_df = spark.read.parquet(path)
    assert mixed_df.dtypes == docs_df.dtypes
    assert rows(mixed_df, "doc_id", "kept") == [
        (i, "theirs") for i in (0, 0, 1, 1, 5, 5, 6, 6)
    ]
    expected = [prose(0), f"{prose(1)} Write to [EMAIL] now.", prose(5), f"{prose(6)} "]
    actual = [
        (row.text, row.n_chars) for _, row in sorted(collect_by_id(mixed_df).items())
    ]
    assert actual == [(text, len(text)) for text in expected]

    sequences = spark.read.parquet(
        run("pack", path, "--lengths", "128=1", "256=1.9")
    ).collect()
    packed_words = [word for sequence in sequences for word in sequence.tokens]
    assert sorted(packed_words) == sorted(2 * words_of(" ".join(expected)))


def test_resampled_documents_are_packed_as_token_ids(spark, dataset, run, tmp_path):
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "a": 1, "b": 2}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(f"{tmp_path}/words.json")
    raw_df = make_documents_df(spark, ["x y " * 90, "a b " * 90])
    target_df = make_documents_df(spark, ["b a " * 500])
    data_dir = dataset(raw=raw_df, target=target_df)
    options = ("--target", f"{data_dir}/target.parquet", "--share", "0.5")
    resampled_path = run("resample", f"{data_dir}/raw.parquet", *options)
    packed_df = spark.read.parquet(
        run("pack", resampled_path, "--tokenizer", f"{tmp_path}/words.json")
    )
    assert packed_df.select("capacity", "doc_ids", "tokens").collect() == [
        (512, [1], [1, 2] * 90)
    ]


def test_saved_index_is_searchable_and_cannot_be_overwritten(spark, dataset, run):
    data_dir = dataset(embeddings=[(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [0.0, 1.0])])
    vectors_path = f"{data_dir}/embeddings.parquet"
    index_path = run("index", vectors_path)
    nearest_df = spark.read.parquet(
        run("search", vectors_path, "--index", index_path, "--nearest", "1")
    )
    assert rows(nearest_df, "query_id", "vec_id") == [(1, 2), (2, 1), (3, 2)]
    with pytest.raises(AnalysisException, match="already exists"):
        main(["index", vectors_path, index_path])
