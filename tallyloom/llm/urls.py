"""Allow or block pages using rules on the URL's host and path.

Each URL is expanded into the lookup keys that a rule could match: a host suffix followed by a path
prefix. Keys are equi-joined to rules on the first four bytes of their SHA-256, and matches are
confirmed against the full digest. Only the shapes (host label count and path length) that occur in
the rules are expanded, so the work per URL does not grow with the number of rules.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    left,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    xxhash64,
)

from tallyloom.functions.columns import column, typed_literal
from tallyloom.llm.frames import unique_column_name
from tallyloom.operators.joins import lookup_join
from tallyloom.staging import stage

ALLOW, BLOCK = "allow", "block"
PREFIX_BYTES = 4

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame, rules: DataFrame, id_column: str = "page_id", default: str = ALLOW
) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, its best matching ``rule``, if any, and the ``verdict``.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends at the query or
    fragment. Both are empty for a null URL or one without ``://``. Every row is classified by its own
    URL, even if its id is null or duplicated.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if the
    URL's path starts with the rule's path (null matches any path). The longest rule takes precedence;
    ties go to a block rule, then to the longer host. If no rule matches, the verdict is ``default``.
    Rules with no host, an unknown verdict or a non-empty path without a leading slash are ignored.
    """
    rules = stage(_with_digest(_normalize_rules(rules)))
    url = coalesce("url", lit(""))
    parsed = pages.withColumns(
        {
            "host": _ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)),
            "path": regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
        }
    )
    # Include the id in the join key to avoid skew when many pages share a URL.
    page_key = struct(xxhash64(column(id_column)).alias("id"), "host", "path")
    lookup_keys = _with_digest(
        parsed.select(
            page_key.alias("page"), explode(_url_lookup_keys(rules)).alias("rule")
        )
    )
    candidates = lookup_join(
        lookup_keys.selectExpr("page", "prefix", "digest AS own"),
        rules,
        ["prefix"],
        col("page.id"),
    )
    precedence = struct(
        length("rule"), col("verdict") == BLOCK, "n_labels", "rule", "verdict"
    )
    key_col = unique_column_name(parsed, "page")
    match_col = unique_column_name(parsed, "winner")
    best_matches = (
        candidates.filter("own = digest")
        .groupBy(col("page").alias(key_col))
        .agg(F.max(precedence).alias(match_col))
    )
    return (
        parsed.join(best_matches, page_key == col(key_col), "left")
        .withColumns(
            {
                "rule": col(match_col)["rule"],
                "verdict": coalesce(col(match_col)["verdict"], lit(default)),
            }
        )
        .drop(key_col, match_col)
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    is_valid = (
        host.rlike(r"\A[^/]+\z")
        & path.rlike(r"\A(/|\z)")
        & col("verdict").isin(ALLOW, BLOCK)
    )
    return (
        rules.filter(is_valid)
        .select(
            concat(host, path).alias("rule"),
            "verdict",
            size(split(host, r"\.")).alias("n_labels"),
            length(path).alias("path_length"),
        )
        .distinct()
    )


def _url_lookup_keys(rules: DataFrame) -> Column:
    """Build a URL's lookup keys: its host suffix plus path prefix for each label count and path length in the rules."""
    shapes = [
        shape.asDict()
        for shape in rules.select("n_labels", "path_length").distinct().collect()
    ]

    def build_lookup_key(shape: Column) -> Column:
        suffix = call_function(
            "substring_index", col("host"), lit("."), -shape["n_labels"]
        )
        return concat(suffix, left("path", shape["path_length"]))

    return array_distinct(
        transform(
            typed_literal(shapes, "array<struct<n_labels int, path_length int>>"),
            build_lookup_key,
        )
    )


def _with_digest(df: DataFrame) -> DataFrame:
    hashed = df.withColumn("digest", unhex(sha2("rule", 256)))
    return hashed.withColumn("prefix", substring("digest", 1, PREFIX_BYTES))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
