"""Run a single corpus operator, reading and writing Parquet.

Commands that filter or transform documents preserve the input schema, so they can be chained.
"""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.frames import filter_preserving_schema, transform_text
from forgepulse.llm.importance import fit_log_ratios, resample
from forgepulse.llm.line_templates import drop_recurring_lines
from forgepulse.llm.mixing import MixConfig, mix_documents
from forgepulse.llm.neighbours import build_index, search_index
from forgepulse.llm.packing import (
    SEQUENCE_COSTS,
    assemble_sequences,
    pack_sequences,
    token_ids,
)
from forgepulse.llm.personal_data import find_personal_data
from forgepulse.llm.quality_rules import PRIOR_MODEL, fit_line_model, judge_quality
from forgepulse.llm.repeats import remove_repeats
from forgepulse.llm.simhash import drop_near_duplicates
from forgepulse.llm.url_rules import judge_urls
from forgepulse.session import build_session
from forgepulse.sources.scratch import materialize


def _filter_quality(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep the documents that are long enough, not repetitive, and mostly content."""
    model = PRIOR_MODEL
    if args.labels:
        model = fit_line_model(docs, docs.sparkSession.read.parquet(args.labels))
    annotate = partial(
        judge_quality, model=model, min_content_share=args.min_content_share
    )
    return filter_preserving_schema(docs, annotate, "kept")


def _resample(docs: DataFrame, args: Namespace) -> DataFrame:
    """Sample a fraction of the documents, favouring those that resemble the target corpus."""
    log_ratios = fit_log_ratios(docs, docs.sparkSession.read.parquet(args.target))
    annotate = partial(
        resample, log_ratios=log_ratios, share=args.share, seed=args.seed
    )
    return filter_preserving_schema(docs, annotate, "kept")


def _filter_urls(pages: DataFrame, args: Namespace) -> DataFrame:
    """Keep the rows whose URL is allowed by the rules."""
    rules = pages.sparkSession.read.csv(args.rules, header=True, mode="FAILFAST")
    annotate = partial(judge_urls, rules=rules.fillna("", "path"), default=args.default)
    return filter_preserving_schema(pages, annotate, "verdict = 'allow'")


def _redact(docs: DataFrame, args: Namespace) -> DataFrame:
    """Redact PII and credentials, replacing each match with its entity type."""
    return transform_text(docs, find_personal_data, "redacted")


def _dedup_lines(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop the lines whose template recurs across documents."""
    options = {"min_documents": args.min_documents, "keep_first": args.keep_first}
    return transform_text(docs, partial(drop_recurring_lines, **options), "text")


def _dedup_passages(docs: DataFrame, args: Namespace) -> DataFrame:
    """Deduplicate repeated passages, keeping the first occurrence of each."""
    return transform_text(
        docs, partial(remove_repeats, window=args.window), "kept_text"
    )


def _dedup_near(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    return drop_near_duplicates(docs, args.shingle, args.radius)


def _index(vectors: DataFrame, args: Namespace) -> DataFrame:
    """Build a graph-based vector index for the search command."""
    return build_index(vectors)


def _search(queries: DataFrame, args: Namespace) -> DataFrame:
    """Search the index for the nearest neighbours of each input vector."""
    return search_index(
        queries.sparkSession.read.parquet(args.index), queries, args.nearest
    )


def _mix(docs: DataFrame, args: Namespace) -> DataFrame:
    """Downsample or upsample each source to match its target weight."""
    return mix_documents(
        docs, MixConfig(dict(args.weights), args.budget, args.max_epochs, args.seed)
    )


def _pack(docs: DataFrame, args: Namespace) -> DataFrame:
    """Pack the documents into training sequences of words or token ids."""
    costs = dict(args.lengths or SEQUENCE_COSTS)
    if not args.tokenizer:
        return assemble_sequences(docs, pack_sequences(docs, costs))
    ids = token_ids(docs.sparkSession, args.tokenizer).alias("ids")
    docs = materialize(docs.select("doc_id", "text", ids), "token-ids")
    return assemble_sequences(
        docs, pack_sequences(docs, costs, F.size("ids")), F.col("ids")
    )


def _key_value_option(
    key_type: Callable[[str], object], metavar: str
) -> dict[str, object]:
    def parse_pair(text: str) -> tuple[object, float]:
        key, value = text.rsplit("=", 1)
        return key_type(key), float(value)

    return {"type": parse_pair, "nargs": "+", "metavar": metavar}


_OPTIONS = {
    "--labels": {"help": "Parquet with doc_id and quality, to train the line model on"},
    "--min-content-share": {"type": float, "default": 0.5},
    "--target": {
        "required": True,
        "help": "Parquet with the text that the result should resemble",
    },
    "--share": {
        "type": float,
        "required": True,
        "help": "of the documents to keep, from 0 to 1",
    },
    "--seed": {"type": int, "default": 0},
    "--rules": {"required": True, "help": "CSV with the header host,path,verdict"},
    "--default": {
        "choices": ("allow", "block"),
        "default": "allow",
        "help": "where no rule fits",
    },
    "--min-documents": {
        "type": int,
        "default": 10,
        "help": "that must have a template",
    },
    "--keep-first": {
        "action": "store_true",
        "help": "spare the first document with a template",
    },
    "--window": {"type": int, "default": 100, "help": "the shortest passage, in bytes"},
    "--shingle": {"type": int, "default": 3, "help": "words in a shingle"},
    "--radius": {
        "type": int,
        "default": 2,
        "help": "bits in which fingerprints may differ",
    },
    "--index": {"required": True, "help": "the output of the index command"},
    "--nearest": {"type": int, "default": 5, "help": "vectors to find for each query"},
    "--weights": _key_value_option(str, "SOURCE=WEIGHT")
    | {"required": True, "help": "other sources go"},
    "--budget": {
        "type": float,
        "default": 1.0,
        "help": "words to take for each word of input",
    },
    "--max-epochs": {
        "type": int,
        "default": 2,
        "help": "the most copies of a document",
    },
    "--lengths": _key_value_option(int, "LENGTH=COST")
    | {"help": "by default 512, 1024, 2048 and 4096"},
    "--tokenizer": {"help": "a JSON file of the tokenizers library"},
}

_COMMANDS: dict[str, tuple[Callable[[DataFrame, Namespace], DataFrame], str]] = {
    "filter-quality": (_filter_quality, "--labels --min-content-share"),
    "resample": (_resample, "--target --share --seed"),
    "filter-urls": (_filter_urls, "--rules --default"),
    "redact": (_redact, ""),
    "dedup-lines": (_dedup_lines, "--min-documents --keep-first"),
    "dedup-passages": (_dedup_passages, "--window"),
    "dedup-near": (_dedup_near, "--shingle --radius"),
    "index": (_index, ""),
    "search": (_search, "--index --nearest"),
    "mix": (_mix, "--weights --budget --max-epochs --seed"),
    "pack": (_pack, "--lengths --tokenizer"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in `argv`, which defaults to the command-line arguments."""
    parser = ArgumentParser(prog="python -m forgepulse.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("input", help="a Parquet file or folder")
        subparser.add_argument("output", help="a folder that does not exist yet")
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = build_session(f"corpus {args.command}")
    args.job(spark.read.parquet(args.input), args).write.parquet(args.output)
    input_count, output_count = (
        spark.read.parquet(path).count() for path in (args.input, args.output)
    )
    print(f"{args.command}: {input_count:,} rows in, {output_count:,} rows out")
