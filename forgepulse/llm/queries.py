"""Queries that run each corpus operator on a dataset directory with production parameters.

The directory contains the Parquet tables `documents` (doc_id, text, lang, source, n_chars),
`labels` (doc_id, quality, toxic), `embeddings` (vec_id, embedding) and `pages` (page_id, url).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.llm.anchors import BASE_KINDS
from forgepulse.llm.frames import labelled_sample
from forgepulse.llm.importance import fit_log_ratios, resample
from forgepulse.llm.line_templates import drop_recurring_lines
from forgepulse.llm.mixing import MixConfig, plan_mix
from forgepulse.llm.neighbours import build_index, search_index
from forgepulse.llm.packing import pack_sequences
from forgepulse.llm.personal_data import find_personal_data
from forgepulse.llm.quality_rules import fit_line_model, judge_quality
from forgepulse.llm.repeats import remove_repeats
from forgepulse.llm.simhash import near_duplicate_groups
from forgepulse.llm.url_rules import judge_urls
from forgepulse.sources.datasets import table_path

TRAINING_MIX = MixConfig(weights=(3, 1, 2), budget=1.5, max_epochs=2)

# URL filter rules as (host, path, verdict).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the dataset directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a line model on the labels and return each document's quality metrics and verdict."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_line_model(docs, read_corpus_table(spark, data_dir, "labels"))
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    verdict_columns = ["base_failed", "kept", "content_share"]
    return judge_quality(docs, model).select(
        "doc_id", *metric_columns, *verdict_columns
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plan for packing all documents into sequences of 512 to 4,096 words."""
    return pack_sequences(read_corpus_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return each document's removal counts and output hash."""
    deduplicated = remove_repeats(
        read_corpus_table(spark, data_dir, "documents"), window=100
    )
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SimHashes over three-word shingles and group documents within Hamming distance 2."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(docs, shingle=3, radius=2)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all vectors and find five nearest neighbours for each whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(vectors), vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    plan = plan_mix(read_corpus_table(spark, data_dir, "documents"), TRAINING_MIX)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans in each document, plus counts and a digest for the base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        items = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(items, ",")

    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(serialize_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def texts_without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template appears in at least ten distinct texts."""
    cleaned = drop_recurring_lines(read_corpus_table(spark, data_dir, "documents"))
    n_dropped = F.size("dropped_lines").cast("long").alias("n_dropped_lines")
    return cleaned.select("doc_id", n_dropped, "dropped_lines", "text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `URL_RULES` to allow or block each page. Pages that match no rule are allowed."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rule_array))
        .toDF("host", "path", "verdict")
    )
    verdicts = judge_urls(read_corpus_table(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def resampled_documents(
    spark: SparkSession, data_dir: str, max_target_documents: int = 50_000
) -> DataFrame:
    """Return each document's importance weight and whether importance resampling selects it.

    The raw model is fitted on all documents. The target model is fitted on at most
    `max_target_documents` labelled high quality and non-toxic. The sampling fraction is the
    fraction of quality labels that are positive, or 1 if there are no labels.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels")
    is_high_quality = F.col("quality") > 0
    target_ids = labels.filter(is_high_quality & (F.zeroifnull("toxic") == 0)).select(
        "doc_id"
    )
    log_ratios = fit_log_ratios(
        docs, labelled_sample(docs, target_ids, max_target_documents)
    )
    sample_fraction = labels.agg(
        F.coalesce(F.avg(is_high_quality.cast("int")), F.lit(1))
    ).first()[0]
    return resample(docs, log_ratios, sample_fraction).select(
        "doc_id", "log_weight", "key", "rank", "kept"
    )
