"""Allow or block URLs by host and path rules, using only built-in DataFrame functions.

To avoid a cross join of URLs and rules, each URL is expanded into the few lookup *expressions* (a host suffix followed
by a path prefix) that could match a rule. These are equi-joined to the rules on the first four bytes of their SHA-256
digests. The rare candidate matches are verified against the full digest, and the most specific rule takes precedence.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.operators.joins import fits_broadcast
from tiercast.runtime import materialise

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_RULES_TYPE = "array<struct<verdict: string, host: string, path: string>>"


class Rule(NamedTuple):
    """A verdict for URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


class _RuleShapes(NamedTuple):
    """The host label counts and path lengths found in the rules, used to limit the lookup expressions generated."""

    host_labels: list[int]
    folder_lengths: list[int]
    other_lengths: list[int]


def create_rules_df(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    """Create a DataFrame from a short list of rules. Prefer reading long lists from files."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    return spark.range(0, 1, numPartitions=1).select(F.inline(rows.cast(_RULES_TYPE)))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Assign each URL the verdict of its longest matching rule, or ``default`` if no rule matches.

    The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the end, with ASCII letters lowercased.
    The path continues up to ``?``, ``#`` or the end. Both are empty if the URL is null or has no ``://``, and an
    empty host matches no rule. ``rules`` has the columns of ``Rule`` and any number of rows. A null rule path is
    treated as empty, and rules without a host or verdict are ignored. Ties go to the longer host, then to ``block``.

    Returns ``id_col``, ``host``, ``path``, ``rule`` (the matched host and path, or null) and ``verdict`` for each
    input row; other columns are not read. IDs may be null, duplicate rows are preserved, and URLs are never
    truncated. If ``pages`` is empty the result is empty, and if ``rules`` is empty every verdict is ``default``.
    """
    rules = materialise(_hash_rules(rules))
    url_parts = (
        F.coalesce(F.regexp_extract(url_col, _HOST_AND_PATH_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    urls = pages.select(
        F.col(id_col).alias("id"),
        _lower(next(url_parts)).alias("host"),
        next(url_parts).alias("path"),
    )
    # Count and re-expand duplicate rows per input partition, so that a frequent row does not skew a single task.
    urls = urls.withColumn("origin", F.spark_partition_id())
    expressions = urls.select(
        "*",
        F.posexplode_outer(_lookup_expressions(_collect_rule_shapes(rules))).alias(
            "number", "expression"
        ),
    )
    candidates = expressions.withColumn(
        "prefix", _digest_prefix(F.sha2("expression", 256))
    ).join(_group_rules_by_prefix(rules), "prefix", "left")
    matching_rules = F.filter(
        "rules", lambda rule: rule.digest == F.sha2("expression", 256)
    )
    best_matches = candidates.groupBy("origin", "id", "host", "path").agg(
        F.max(
            F.array_max(matching_rules).withField("expression", F.col("expression"))
        ).alias("best"),
        F.count_if(F.coalesce("number", F.lit(0)) == 0).alias("copies"),
    )
    return best_matches.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    ).select(
        F.col("id").alias(id_col),
        "host",
        "path",
        F.col("best.expression").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def _lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _digest_prefix(digest: Column) -> Column:
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def _hash_rules(rules: DataFrame) -> DataFrame:
    host = _lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    digest = F.sha2(F.concat(host, path), 256)
    # A non-empty path must start at the expression's first slash, so that each expression identifies only one rule.
    is_valid = (
        (host != "") & ~host.contains("/") & ((path == "") | path.startswith("/"))
    )
    return rules.filter(is_valid & F.col("verdict").isNotNull()).select(
        _digest_prefix(digest).alias("prefix"),
        digest.alias("digest"),
        F.length(host).alias("host_length"),
        F.size(F.split(host, r"\.")).alias("host_labels"),
        F.length(path).alias("path_length"),
        path.endswith("/").alias("is_folder"),
        "verdict",
    )


def _group_rules_by_prefix(rules: DataFrame) -> DataFrame:
    """Group rules by digest prefix as structs that sort by precedence, with a broadcast hint if small enough.

    Larger rule sets use a shuffle join, where adaptive query execution handles the skew from popular hosts.
    """
    length = F.col("host_length") + F.col("path_length")
    is_block = F.col("verdict") == BLOCK
    rule = F.struct(
        length.alias("length"),
        "host_length",
        is_block.alias("blocks"),
        "verdict",
        "digest",
    )
    rules_by_prefix = rules.groupBy("prefix").agg(F.collect_set(rule).alias("rules"))
    return (
        F.broadcast(rules_by_prefix)
        if fits_broadcast(rules)
        else materialise(rules_by_prefix)
    )


def _collect_rule_shapes(rules: DataFrame) -> _RuleShapes:
    """Collect the distinct label counts and path lengths. Their number is bounded by the longest rule's length."""
    lengths = (
        F.collect_set(F.when(F.col("is_folder") == is_folder, F.col("path_length")))
        for is_folder in (True, False)
    )
    return _RuleShapes(*rules.agg(F.collect_set("host_labels"), *lengths).first())


def _lookup_expressions(shapes: _RuleShapes) -> Column:
    host_labels, folder_lengths, other_lengths = (
        F.lit(sorted(values)).cast("array<int>") for values in shapes
    )
    host, path = F.col("host"), F.col("path")
    label_counts = F.filter(
        host_labels, lambda count: count <= F.size(F.split(host, r"\."))
    )
    suffixes = F.transform(
        label_counts,
        lambda count: F.call_function("substring_index", host, F.lit("."), -count),
    )
    lengths = F.array_union(
        F.filter(folder_lengths, lambda length: F.substring(path, length, 1) == "/"),
        F.filter(other_lengths, lambda length: length <= F.length(path)),
    )
    prefixes = F.transform(lengths, lambda length: F.left(path, length))
    return F.flatten(
        F.transform(
            suffixes,
            lambda suffix: F.transform(
                prefixes, lambda prefix: F.concat(suffix, prefix)
            ),
        )
    )
