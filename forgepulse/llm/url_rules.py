"""URL filtering by host-suffix and path-prefix expressions, matched on hash prefixes."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.frames import left_join_lookup
from forgepulse.sources.scratch import materialize

_URL_PATTERN = "://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def judge_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Add the `host` and `path` of each `url`, its best matching `rule`, and the `verdict`.

    `rules` has `host`, `path` and `verdict` columns and may be of any size. A rule matches its host
    and all subdomains if the URL path starts with the rule's path. The longest rule takes precedence,
    then the longest host, then "block" over any other verdict. If no rule matches, `rule` is null and
    the verdict is `default`.

    Each distinct host and path pair is expanded into the cross product of its host suffixes and path
    prefixes, up to the maximum rule depth. These candidates are joined to the rules on the first
    `prefix_bytes` of their SHA-256, and matches are verified against the full digest.

    The host runs from the first "://" to "/", "?" or "#" and is lowercased (ASCII only). The path runs
    from there to "?" or "#". Both are empty if the URL is null or has no "://". Rules containing a
    null are ignored. All input rows are preserved, and the four output columns overwrite any existing
    columns of the same name.
    """
    compiled_rules = materialize(_compile_rules(rules, prefix_bytes), "url-rules")
    host, path = (
        F.coalesce(F.regexp_extract("url", _URL_PATTERN, idx), F.lit(""))
        for idx in (1, 2)
    )
    pages = pages.withColumns({"host": _lower_ascii(host), "path": path})

    candidates = _expand_url_candidates(
        pages.select("host", "path").distinct(), compiled_rules
    )
    digest = _digest("suffix", "prefix")
    key_matches = F.substring(digest, 1, prefix_bytes) == F.col("key")
    # Use startswith because an equality predicate would make the full digest part of the join key.
    matches = candidates.join(
        compiled_rules, key_matches & F.startswith(digest, "digest")
    )
    best_matches = matches.groupBy("host", "path").agg(
        F.max("precedence").alias("winner")
    )
    best_matches = best_matches.select("host", "path", "winner.rule", "winner.verdict")
    classified = left_join_lookup(
        pages, best_matches, host=F.col("host"), path=F.col("path")
    )
    return classified.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def _compile_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    rules = rules.select(
        _lower_ascii(F.col("host")).alias("host"), "path", "verdict"
    ).dropna()
    rule = F.concat("host", "path")
    precedence = F.struct(
        F.length(rule).alias("length"),
        F.length("host").alias("host_length"),
        (F.col("verdict") == "block").alias("blocks"),
        "verdict",
        rule.alias("rule"),
    )
    unique_rules = rules.groupBy("host", "path").agg(
        F.max(precedence).alias("precedence")
    )
    return unique_rules.select(
        F.substring(_digest("host", "path"), 1, prefix_bytes).alias("key"),
        _digest("host", "path").alias("digest"),
        "precedence",
        F.size(F.split("host", r"\.")).alias("labels"),
        (F.size(F.split("path", "/")) - 1).alias("slashes"),
        F.when(~F.col("path").endswith("/"), F.length("path")).alias("open_length"),
    )


def _expand_url_candidates(urls: DataFrame, compiled_rules: DataFrame) -> DataFrame:
    """Explode URLs into every host `suffix` and path `prefix` that could match a rule.

    Paths are truncated after a slash, and at the lengths of rule paths with no trailing slash.
    """
    stats = compiled_rules.agg(
        F.max("labels"), F.max("slashes"), F.collect_set("open_length")
    ).first()
    max_labels = stats[0] or 1
    max_slashes = stats[1] or 1
    prefix_lengths = stats[2]

    def build_affixes(
        column: str, delimiter: str, max_parts: int, direction: int
    ) -> Column:
        n_parts = F.least(
            F.regexp_count(column, F.lit(f"[{delimiter}]")) + 1, F.lit(max_parts)
        )
        take_parts = partial(
            F.call_function, "substring_index", F.col(column), F.lit(delimiter)
        )
        return F.transform(
            F.sequence(F.lit(1), n_parts), lambda count: take_parts(direction * count)
        )

    dirs = F.filter(
        build_affixes("path", "/", max_slashes, 1),
        lambda prefix: prefix != F.col("path"),
    )
    dirs = F.transform(dirs, lambda prefix: F.concat(prefix, F.lit("/")))
    lengths = F.lit(sorted(prefix_lengths)).cast("array<int>")
    prefixes = F.array_union(dirs, F.transform(lengths, lambda n: F.left("path", n)))
    urls = urls.withColumn(
        "suffix", F.explode(build_affixes("host", ".", max_labels, -1))
    )
    return urls.withColumn("prefix", F.explode(prefixes))


def _digest(host: str, path: str) -> Column:
    # A URL host never contains "?", so it is an unambiguous separator.
    return F.unhex(F.sha2(F.concat(host, F.lit("?"), path), 256))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, _UPPER, _UPPER.lower())
