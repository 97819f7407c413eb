"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve the schema of `docs` and pass extra columns through, regardless of their names.
Every stage processes texts without truncation and returns an empty result for empty input.
"""

from argparse import ArgumentParser
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from forgepulse.llm.frames import filter_preserving_schema, transform_text
from forgepulse.llm.line_templates import drop_recurring_lines
from forgepulse.llm.mixing import mix_documents
from forgepulse.llm.packing import assemble_sequences, pack_sequences
from forgepulse.llm.quality_rules import fit_line_model, judge_quality
from forgepulse.llm.queries import TRAINING_MIX, read_corpus_table
from forgepulse.llm.simhash import drop_near_duplicates
from forgepulse.session import build_session
from forgepulse.sources.folders import Folder
from forgepulse.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or mostly boilerplate.

    Only `text` is evaluated, so duplicate rows are kept or dropped together and nulls in other
    columns have no effect.
    """
    model = fit_line_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return filter_preserving_schema(docs, partial(judge_quality, model=model), "kept")


def strip_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove recurring lines from all but the first text containing them, and update `n_chars`.

    No rows are dropped: texts that become empty are deduplicated by the next stage. Null texts stay
    null, identical texts are counted once and transformed identically, and null ids sort last.
    """
    return transform_text(docs, partial(drop_recurring_lines, keep_first=True), "text")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (SimHash Hamming distance <= 2), keeping the smallest id per cluster.

    Texts that are null or have no words form one cluster. Duplicate rows are kept once, rows that
    share an id are each evaluated on their own text, and null ids sort last.
    """
    return drop_near_duplicates(docs, shingle=3, radius=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times so that its source meets its mixing target.

    A null source is treated as a separate source. Texts that are null or have no words are dropped,
    and duplicate rows get the same sampling decision.
    """
    return mix_documents(docs, TRAINING_MIX)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every copy of every document a position in a training sequence.

    Duplicate rows are numbered as copies. A text that is null or has no words yields an empty chunk
    that is not assigned to any sequence.
    """
    return pack_sequences(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", strip_recurring_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def build_training_set(
    spark: SparkSession, sf_dir: str, output: str
) -> dict[str, DataFrame]:
    """Like `run`, but write each stage's result and the assembled `sequences` under `output`.

    Returns the DataFrames keyed by folder name. Each folder is committed only once fully written,
    so a failed run can be resumed. Raises ValueError if `output` belongs to another dataset.
    """
    root = Folder(spark, output)
    dataset_location = Folder(spark, sf_dir).location
    if not root.exists("_dataset") and not root.children():
        root.create_text("_dataset", dataset_location)
    if not root.exists("_dataset") or root.read_text("_dataset") != dataset_location:
        raise ValueError(f"{output} holds something other than the results of {sf_dir}")

    def load_or_compute(name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        if not root.exists(name):
            staging_dir = root.claim("_draft-")
            try:
                compute().write.parquet(root.uri(staging_dir))
                root.rename(staging_dir, name)
            finally:
                root.discard_if_own(staging_dir)
        return spark.read.parquet(root.uri(name))

    docs = read_corpus_table(spark, sf_dir, "documents")
    results = {}
    for name, stage in STAGES:
        docs = results[name] = load_or_compute(
            name, partial(stage, spark, docs, sf_dir)
        )
    *_, mixed, plan = results.values()
    return results | {
        "sequences": load_or_compute(
            "sequences", partial(assemble_sequences, mixed, plan)
        )
    }


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "dataset", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="folder for the results: new, or that of an unfinished run"
    )
    args = parser.parse_args()
    session = build_session("corpus pipeline")
    for folder, result in build_training_set(
        session, args.dataset, args.output
    ).items():
        print(f"{folder}: {result.count():,} rows")
