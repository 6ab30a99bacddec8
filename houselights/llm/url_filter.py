"""Classify URLs by explicit rules, falling back to a model of their host and path tokens.

Host names concatenate words, as in `cheapwatchoutlet`. They are segmented with a unigram model and
the Viterbi algorithm, and the tokens are scored with multinomial naive Bayes. Both models are kept
as DataFrames and applied by joins, so there is no limit on vocabulary size or host count. Each
distinct host and path is processed once, regardless of how many pages share it.
"""

from __future__ import annotations

import math
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from houselights.llm.corpus import attach, text_or_empty, unique_column_name
from houselights.operators.joins import skew_safe_join
from houselights.sources.scratch import materialize

MAX_WORD_LENGTH = 24

# Gambling, drug, adult and advertising keywords used to label hosts as blocked for training.
SEED_WORDS = tuple(
    "ads adult bets betting casino escort gambling jackpot payday pills poker porn spam viagra "
    "warez xxx".split()
)

# Words that are common in host names but not in prose.
HOST_WORDS = (
    "blog",
    "com",
    "edu",
    "gov",
    "info",
    "mail",
    "net",
    "org",
    "shop",
    "web",
    "www",
)

# Matches a prose word that is not inside a tag or part of an address or compound.
_PROSE_WORD_PATTERN = r"(?<![^\s>])[A-Za-z]++(?=[.,;:!?]?(?:[\s<]|$))"


@dataclass(frozen=True)
class UrlRule:
    """An `allow` or `block` rule matching a host (including its subdomains) and a path prefix."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """A naive Bayes model: a `prior` and a (`token`, `weight`) table, in log odds of blocking."""

    prior: float
    weights: DataFrame


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add the ASCII-lowercased `host` and the `path` of each `url`.

    The host runs from the first `://` to `/`, `?` or `#`, and the path continues to `?` or `#`.
    Both are empty if the URL is null or has no `://`.
    """
    url, pattern = text_or_empty("url"), r"://([^/?#]*)([^?#]*)"
    host, path = (F.regexp_extract(url, pattern, group) for group in (1, 2))
    return pages.withColumns({"host": _ascii_lower(host), "path": path})


def count_words(df: DataFrame, column: str) -> DataFrame:
    """Return `word` and `count` for the lowercased ASCII words in a column of prose or HTML."""
    matches = F.regexp_extract_all(text_or_empty(column), F.lit(_PROSE_WORD_PATTERN), 0)
    words = df.select(F.explode(matches).alias("word")).where(
        F.length("word") <= MAX_WORD_LENGTH
    )
    return materialize(words.groupBy(F.lower("word").alias("word")).count())


def segment_hosts(
    pages: DataFrame,
    word_counts: DataFrame,
    extra_words: Sequence[str] = HOST_WORDS + SEED_WORDS,
) -> DataFrame:
    """Return each distinct `host` with its most likely segmentation into `words`.

    Each of `extra_words` is assigned a frequency of 1 in 10,000, regardless of its count in prose.
    """
    hosts = with_host_and_path(pages).select("host").distinct()
    exploded_parts = F.posexplode(_extract_alpha_tokens("host")).alias("at", "name")
    host_parts = materialize(hosts.select("host", exploded_parts))
    max_length = F.least(F.lit(MAX_WORD_LENGTH), F.length("tail"))
    substrings = (
        host_parts.select("name")
        .distinct()
        .select(
            "name", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("start")
        )
        .select(
            F.xxhash64("name").alias("name_hash"),
            F.substring("name", F.col("start"), MAX_WORD_LENGTH).alias("tail"),
        )
        .select(
            "name_hash",
            "tail",
            F.explode(F.sequence(F.lit(1), max_length)).alias("size"),
        )
        .select("name_hash", F.left("tail", F.col("size")).alias("word"))
        .distinct()
    )
    vocab_matches = skew_safe_join(substrings, word_counts, "word", "inner").groupBy(
        "name_hash"
    )
    vocab_matches = vocab_matches.agg(
        F.map_from_entries(F.collect_list(F.struct("word", "count"))).alias("counts")
    )
    total = word_counts.agg(F.sum("count")).first()[0] or 1
    count_overrides = dict.fromkeys(extra_words, total // 10_000 + 1)

    @F.udf("array<string>")
    def segment_udf(name, counts):
        return viterbi_segment(name, (counts or {}) | count_overrides, total)

    host_parts = skew_safe_join(
        host_parts.withColumn("name_hash", F.xxhash64("name")),
        vocab_matches,
        "name_hash",
    )
    segments = F.sort_array(
        F.collect_list(F.struct("at", segment_udf("name", "counts").alias("words")))
    )
    return materialize(
        host_parts.groupBy("host").agg(F.flatten(segments["words"]).alias("words"))
    )


def viterbi_segment(name: str, counts: Mapping[str, int], total: int) -> list[str]:
    """Return the most likely segmentation of `name` under a unigram model, using Viterbi.

    An out-of-vocabulary word is less likely than any known word, by a factor of ten per letter. It
    is scored as at least three letters long, so it is not split just to extract a short known word.
    """
    costs, backpointers = [0.0], [0]
    for end in range(1, len(name) + 1):
        candidates = []
        for start in range(max(end - MAX_WORD_LENGTH, 0), end):
            count = counts.get(name[start:end]) or 0.1 ** max(end - start, 3)
            candidates.append((costs[start] + math.log((total + 1) / count), start))
        cost, start = min(candidates)
        costs.append(cost)
        backpointers.append(start)
    words, end = [], len(name)
    while end:
        words.append(name[backpointers[end] : end])
        end = backpointers[end]
    return words[::-1]


def label_by_seeds(
    pages: DataFrame, host_words: DataFrame, seed_words: Sequence[str] = SEED_WORDS
) -> DataFrame:
    """Return weak labels for unlabelled URLs: `url`, and `blocked` if its host has a seed word."""
    urls = skew_safe_join(
        with_host_and_path(pages).select("url", "host"), host_words, "host"
    )
    has_seed_word = F.arrays_overlap(
        "words", F.lit(list(seed_words)).cast("array<string>")
    )
    return urls.select("url", F.coalesce(has_seed_word, F.lit(False)).alias("blocked"))


def fit_url_model(
    examples: DataFrame, host_words: DataFrame, smoothing: float = 1.0
) -> UrlModel:
    """Fit naive Bayes on per-class token counts from `examples` (`url`, `blocked`).

    Null labels are ignored, and `host_words` must cover the examples' hosts. Smoothing is
    proportional to class size, so a rare token in the majority class is not evidence for the
    minority class, and an unseen token has no effect.
    """
    urls = with_host_and_path(examples.where(F.col("blocked").isNotNull()))
    count_exprs = [
        F.count_if("blocked").alias("block"),
        F.count_if(~F.col("blocked")).alias("allow"),
    ]
    sum_exprs = [
        F.zeroifnull(F.sum(label)).alias(label) for label in ("block", "allow")
    ]
    host_counts = materialize(urls.groupBy("host").agg(*count_exprs))
    tokens = _tokenize_hosts(host_counts, host_words).drop("host")
    tokens = tokens.union(
        _tokenize_paths(urls.groupBy("path").agg(*count_exprs)).drop("path")
    )
    token_counts = materialize(tokens.groupBy("token").agg(*sum_exprs))

    n_urls = host_counts.agg(*sum_exprs).first()
    n_tokens = token_counts.agg(*sum_exprs).first()
    block_count, allow_count = (
        F.col(label) * (sum(n_tokens) / max(n_tokens[label], 1)) + smoothing
        for label in ("block", "allow")
    )
    weights = token_counts.select(
        "token", F.log(block_count / allow_count).alias("weight")
    )
    return UrlModel(math.log((n_urls["block"] + 1) / (n_urls["allow"] + 1)), weights)


def classify_urls(
    pages: DataFrame,
    host_words: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
) -> DataFrame:
    """Add `host`, `path`, `host_words`, `block_probability`, `rule` and `verdict` to every page.

    The longest matching rule sets `verdict`, with ties broken by list order; `rule` holds its host
    and path. If no rule matches, `rule` is null and the page is blocked when the model probability
    exceeds 0.5. A URL with no tokens, including a null URL, is classified by the prior. Duplicate
    rows get the same result, and existing columns with an output column's name are overwritten.
    """
    urls = with_host_and_path(pages)
    host_score_column = unique_column_name(urls, "_host_odds")
    path_score_column = unique_column_name(urls, "_path_odds")
    hosts = _sum_token_weights(
        _tokenize_hosts(host_words.select("host"), host_words),
        model,
        "host",
        host_score_column,
    )
    hosts = host_words.withColumnRenamed("words", "host_words").join(
        hosts, "host", "left"
    )
    paths = _sum_token_weights(
        _tokenize_paths(urls.select("path").distinct()),
        model,
        "path",
        path_score_column,
    )
    urls = attach(
        attach(urls, F.col("host"), hosts, "host"), F.col("path"), paths, "path"
    )

    log_odds = (
        model.prior + F.zeroifnull(host_score_column) + F.zeroifnull(path_score_column)
    )
    rule = _longest_matching_rule(rules)
    output_columns = {
        "host_words": F.coalesce("host_words", F.array()),
        "block_probability": F.round(1 / (1 + F.exp(-log_odds)), 9),
        "rule": rule["name"],
        "verdict": F.coalesce(
            rule["verdict"], F.when(log_odds > 0, "block").otherwise("allow")
        ),
    }
    return urls.withColumns(output_columns).drop(host_score_column, path_score_column)


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the `name` and `verdict` of the longest matching rule, or null if none matches."""
    dotted_host = F.concat(F.lit("."), "host")
    cases = []
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        is_match = dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(
            rule.path
        )
        name = F.lit(rule.host + rule.path)
        verdict = F.lit(rule.verdict)
        cases.append(
            F.when(is_match, F.struct(name.alias("name"), verdict.alias("verdict")))
        )
    return F.coalesce(*cases, F.lit(None).cast("struct<name: string, verdict: string>"))


def _sum_token_weights(
    tokens: DataFrame, model: UrlModel, group_column: str, output_column: str
) -> DataFrame:
    weighted_tokens = skew_safe_join(tokens, model.weights, "token", "inner")
    return weighted_tokens.groupBy(group_column).agg(
        F.sum("weight").alias(output_column)
    )


def _tokenize_hosts(hosts: DataFrame, host_words: DataFrame) -> DataFrame:
    return (
        hosts.join(host_words, "host")
        .withColumn("token", F.explode("words"))
        .drop("words")
    )


def _tokenize_paths(paths: DataFrame) -> DataFrame:
    """Explode paths into alphabetic tokens, prefixed with `/` to distinguish from host tokens."""
    tokens = paths.withColumn("token", F.explode(_extract_alpha_tokens("path")))
    return tokens.withColumn("token", F.concat(F.lit("/"), "token"))


def _extract_alpha_tokens(column: str) -> Column:
    return F.regexp_extract_all(_ascii_lower(F.col(column)), F.lit("[a-z]+"), 0)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
