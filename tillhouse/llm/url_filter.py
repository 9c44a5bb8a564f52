"""URL allowlist and blocklist matching by host and path, without joining pages to rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.arguments import require_positive
from tillhouse.llm.bloom_cascade import BloomCascade
from tillhouse.operators.frames import pushdown_barrier
from tillhouse.sources.scratch import written

VERDICTS = ("allow", "block")
# With this many rules, the first cascade level adds 4 MB to the query plan.
RULES_PER_CASCADE = 1_000_000

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`; empty if none."""
    return _ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, up to `?` or `#`; empty if the URL is null or has no `://`."""
    return _extract_url_part(url, 2)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    rules_per_cascade: int = RULES_PER_CASCADE,
) -> DataFrame:
    """Match each page's `url` and return its `page_id`, `host`, `path`, `rule` and `verdict`.

    `rules` has `host`, `path` and a `verdict` of "allow" or "block". A rule matches its host and
    all subdomains if its path is a prefix of the page's path. The longest match wins, with ties
    broken by the longer host and then in favour of "block". If no rule matches, `rule` is null and
    the verdict is `default`.

    Each page generates a few candidate rule keys. The keys of all pages form the universe of a
    Bloom filter cascade, which gives exact membership tests during the scan. Rule lists longer
    than `rules_per_cascade` are applied in multiple passes to keep the query plan size bounded.

    A null or malformed URL has an empty host and path. Duplicate pages and pages with a null id
    are preserved, and other columns are ignored. A rule with a null path matches every path; rules
    without a host or a valid verdict are ignored. Either table may be empty.
    """
    require_positive(rules_per_cascade=rules_per_cascade)
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}, got {default!r}")
    indexed_rules = written(_index_rules(rules))
    url = F.col("url")
    result = pages.select(
        "page_id",
        pushdown_barrier(url_host(url).alias("host"), url_path(url).alias("path")),
        F.lit(None).alias("best"),
    )
    num_batches = indexed_rules.count() // rules_per_cascade + 1
    for batch_id in range(num_batches):
        rule_batch = indexed_rules.filter(
            f"pmod(xxhash64(key), {num_batches}) = {batch_id}"
        )
        result = _with_best_rule(written(result) if batch_id else result, rule_batch)
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    return result.select("page_id", "host", "path", "best.rule", verdict)


def _index_rules(rules: DataFrame) -> DataFrame:
    """Return each valid rule's lookup `key` and the `shape` used to derive that key from a URL."""
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    verdict = F.col("verdict")
    shape = F.struct(
        F.size(F.split(host, r"\.")).alias("labels"),
        F.length(path).alias("depth"),
        verdict,
    )
    return rules.filter((host != "") & verdict.isin(*VERDICTS)).select(
        _rule_key(verdict, host, path).alias("key"), shape.alias("shape")
    )


def _with_best_rule(pages: DataFrame, indexed_rules: DataFrame) -> DataFrame:
    # The number of distinct shapes is bounded by the maximum rule length, regardless of rule count.
    shapes = indexed_rules.agg(F.to_json(F.collect_set("shape"))).first()[0]
    candidates = F.transform(
        F.from_json(
            F.lit(shapes), "array<struct<labels int, depth int, verdict string>>"
        ),
        _candidate_rule,
    )
    universe = pages.select(F.inline(candidates)).select("key")
    cascade = BloomCascade.of(indexed_rules, universe)
    matches = F.filter(candidates, lambda candidate: cascade.contains(candidate["key"]))
    best_match = F.greatest("best", F.array_max(matches)).alias("best")
    return pages.select("page_id", "host", "path", pushdown_barrier(best_match))


def _candidate_rule(shape: Column) -> Column:
    """Build the only rule of this shape that can match the page, with fields in precedence order."""
    host = F.call_function(
        "substring_index", F.col("host"), F.lit("."), -shape["labels"]
    )
    path = F.left("path", shape["depth"])
    return F.struct(
        (F.length(host) + F.length(path)).alias("length"),
        F.length(host).alias("host_length"),
        shape["verdict"].alias("verdict"),
        F.concat(host, path).alias("rule"),
        _rule_key(shape["verdict"], host, path).alias("key"),
    )


def _rule_key(verdict: Column, host: Column, path: Column) -> Column:
    # "#" is a safe separator because it never appears in a page's parsed host or path.
    return F.concat_ws("#", verdict, host, path)


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, group)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
