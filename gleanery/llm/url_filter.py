"""URL filtering against allowlists and blocklists of any size, using equi-joins on hashes.

A rule is a host followed by a path prefix, such as `example.org/es/`. Each URL is expanded into
the candidate rules that could match it. A join on the first four bytes of their SHA-256 prunes
nearly all candidates against a small table. The remaining ones are verified on the full digest,
and the rule with the highest precedence is selected. Everything runs in Spark SQL.
"""

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    format_string,
    inline,
    left,
    length,
    lit,
    raise_error,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    translate,
    unhex,
    when,
)

from gleanery.llm.frames import unique_column_name, with_struct_fields
from gleanery.operators.joins import BatchKeys, measured_lookup
from gleanery.workspace import materialize_as_parquet

ALLOW, BLOCK = "allow", "block"
_PREFIX_BYTES = 4
_HOST_AND_PATH_PATTERN = r"://([^/?#]*+)([^?#]*+)"


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _parse_host_and_path(url: Column) -> Column:
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, n)
        for n in (1, 2)
    )
    return struct(_lower_ascii(host).alias("host"), path.alias("path"))


def _with_hash_prefix(df: DataFrame, value: Column) -> DataFrame:
    hashed = df.withColumn("digest", unhex(sha2(value, 256)))
    return hashed.withColumn("prefix", substring("digest", 1, _PREFIX_BYTES))


def create_rules_df(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Build a rules DataFrame for `apply_url_rules`. Read large rule lists from files instead."""
    rules, values = (
        lit([*items]).cast("array<string>") for items in (verdicts, verdicts.values())
    )
    return (
        spark.range(1).select(inline(arrays_zip(rules, values))).toDF("rule", "verdict")
    )


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Return the deduplicated rules with their hashes and a `decision` that sorts by precedence."""
    host = substring_index("rule", "/", 1)
    is_valid_verdict = col("verdict").isin(ALLOW, BLOCK)
    verdict_error = raise_error(
        format_string("rule %s is neither to allow nor to block", "rule")
    )
    normalized = (
        rules.select("rule", "verdict")
        .dropna()
        .select(
            concat(_lower_ascii(host), substr("rule", length(host) + 1)).alias("rule"),
            when(is_valid_verdict, col("verdict"))
            .otherwise(verdict_error)
            .alias("verdict"),
        )
    )
    deduplicated = normalized.groupBy("rule").agg(F.max("verdict").alias("verdict"))
    lengths = [length("rule").alias("length"), length(host).alias("host_length")]
    return _with_hash_prefix(deduplicated, col("rule")).select(
        "prefix",
        "digest",
        struct(*lengths, "rule", "verdict").alias("decision"),
        size(split(host, r"\.")).alias("labels"),
        (length("rule") - length(host)).alias("path_length"),
    )


def _expand_url_candidates(
    addresses: DataFrame, label_counts: list[int], path_lengths: list[int]
) -> DataFrame:
    """Hash every combination of host suffix and path prefix whose sizes occur in the rules."""
    host = col("address.host")
    path = col("address.path")

    def explode_sizes(sizes: list[int], max_size: Column) -> Column:
        return explode(
            F.filter(lit(sorted(sizes)).cast("array<int>"), lambda n: n <= max_size)
        )

    expanded = (
        addresses.withColumn("parts", split(host, r"\."))
        .withColumn("labels", explode_sizes(label_counts, size("parts")))
        .withColumn(
            "suffix", array_join(F.slice("parts", -col("labels"), "labels"), ".")
        )
        .withColumn("length", explode_sizes(path_lengths, length(path)))
    )
    hashed = _with_hash_prefix(expanded, concat("suffix", left(path, "length")))
    return hashed.select("address", "prefix", "digest")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default_verdict: str = ALLOW
) -> DataFrame:
    """Add the `host` and `path` of each row's `url`, the matching `rule`, and the `verdict`.

    `rules` has the columns `rule` and `verdict`. A rule matches its host and all subdomains when
    the URL path starts with the rule's path. The longest rule takes precedence, with ties broken
    by the longer host, and a rule listed with both verdicts blocks. If no rule matches, `rule` is
    null and `default_verdict` applies.

    The host runs from the first `://` up to `/`, `?` or `#`, with A-Z lowercased, and the path
    from there up to `?` or `#`. Both are empty if the URL is null or has no `://`. Rules with a
    null are ignored. No rows are dropped; existing columns with these four names are overwritten.
    """
    compiled = materialize_as_parquet(_compile_rules(rules))
    label_counts, path_lengths = compiled.agg(
        collect_set("labels"), collect_set("path_length")
    ).first()

    # Truncate to the longest host and path in any rule, so URLs sharing both are evaluated once.
    address = struct(
        substring_index("host", ".", -max(label_counts, default=0)).alias("host"),
        left("path", lit(max(path_lengths, default=0))).alias("path"),
    )
    parsed = with_struct_fields(pages, _parse_host_and_path(col("url")))
    candidates = _expand_url_candidates(
        parsed.select(address.alias("address")).distinct(), label_counts, path_lengths
    )
    prefix_matches = BatchKeys(compiled, ["prefix"]).matched(candidates)
    decisions = compiled.select("digest", "decision")
    digest_matches = measured_lookup(prefix_matches, decisions, ["digest"], "inner")
    best_matches = materialize_as_parquet(
        digest_matches.groupBy("address").agg(F.max("decision").alias("decision"))
    )

    keyed_pages = parsed.select(struct("*").alias("page"), address.alias("address"))
    verdict = coalesce("decision.verdict", lit(default_verdict)).alias("verdict")
    outcome_column = unique_column_name(parsed, "outcome")
    classified = measured_lookup(keyed_pages, best_matches, ["address"]).select(
        "page.*", struct("decision.rule", verdict).alias(outcome_column)
    )
    return with_struct_fields(classified, col(outcome_column)).drop(outcome_column)
