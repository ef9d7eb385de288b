"""URL filtering for web pages: explicit rules first, with a word-based classifier as fallback.

Host names concatenate words, as in ``bestcasinobonus``, so they are segmented using word
frequencies from the crawl itself. A multinomial naive Bayes classifier then scores the host and
path tokens.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import sigmoid
from tillwatch.llm.corpus import ascii_lower, repartition_if_small
from tillwatch.llm.scratch import store
from tillwatch.llm.segmentation import letter_runs, segment_names
from tillwatch.operators.lookup import Lookup, join_lookups
from tillwatch.sources.tables import create_small_dataframe

# Host name keywords that indicate adult, advertising, gambling, drug and piracy sites.
UNWANTED_WORDS = (
    "adult escort porn xxx ads adserver spam bets betting casino gambling jackpot poker slots "
    "pills viagra keygen torrent warez"
).split()

# Minimum relative frequency for unwanted words, so that segmentation finds them inside a name.
_UNWANTED_WORD_SHARE = 1e-5
_SMOOTHING = 2.0


class Rule(NamedTuple):
    """A ``verdict`` for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    def fits(self) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(f".{self.host}")
        return host_matches & F.col("path").startswith(self.path)


def count_page_words(pages: DataFrame) -> DataFrame:
    """Strip the tags from ``html`` and return each ``word`` with its ``count`` across all pages."""
    text = F.regexp_replace("html", "<[^<>]*+>", " ")
    words = repartition_if_small(pages.select("html")).select(
        F.explode(letter_runs(text)).alias("word")
    )
    return words.groupBy("word").count()


def filter_urls(
    pages: DataFrame,
    word_counts: DataFrame,
    rules: Sequence[Rule] = (),
    labels: DataFrame | None = None,
    unwanted_words: Sequence[str] = UNWANTED_WORDS,
) -> DataFrame:
    """Allow or block each page (``page_id``, ``url``).

    The classifier is trained on ``labels`` (``page_id``, ``blocked``). Without labels, it is trained
    on all pages, weakly labelled as blocked if the host contains one of the ``unwanted_words``, and
    so also learns the words that co-occur with them. Returns ``page_id``, ``host``, ``path``, the
    longest matching ``rule`` (first on ties), ``verdict``, ``block_probability`` and ``host_words``.

    A null URL, or one without '://', has an empty host and path. A URL without words is scored by
    the class prior. A probability of exactly 0.5 is allowed, and duplicate rows are deduplicated.
    """
    urls = _with_host_words(_split_urls(pages), word_counts, unwanted_words)
    if labels is None:
        blocklist = F.lit(list(unwanted_words)).cast("array<string>")
        examples = urls.withColumn("blocked", F.arrays_overlap("host_words", blocklist))
    else:
        page_labels = (
            labels.groupBy("page_id")
            .agg(F.bool_or("blocked").alias("blocked"))
            .dropna()
        )
        examples = urls.join(page_labels, "page_id")
    prior, weights = _fit_naive_bayes(examples)

    # Key tokens by a hash to avoid shuffling the full URL, which may be thousands of tokens long.
    join_keys = ["page_id", "hash"]
    hashed_urls = urls.withColumn("hash", F.xxhash64("host", "path"))
    tokens = hashed_urls.select(*join_keys, F.explode_outer(_tokens()).alias("token"))
    log_odds = prior + F.coalesce(F.sum("weight"), F.lit(0.0))
    weights_by_url = join_lookups(tokens, weights, spread_by="page_id").groupBy(
        *join_keys
    )
    scored = hashed_urls.join(
        weights_by_url.agg(sigmoid(log_odds).alias("block_probability")), join_keys
    )
    predicted_verdict = F.when(F.col("block_probability") > 0.5, "block").otherwise(
        "allow"
    )
    return scored.withColumn("fitting", _match_longest_rule(rules)).select(
        "page_id",
        "host",
        "path",
        "fitting.rule",
        F.coalesce("fitting.verdict", predicted_verdict).alias("verdict"),
        "block_probability",
        "host_words",
    )


def _split_urls(pages: DataFrame) -> DataFrame:
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    valid_pages = pages.where(F.col("page_id").isNotNull())
    return valid_pages.select(
        "page_id", ascii_lower(host).alias("host"), path.alias("path")
    )


def _with_host_words(
    urls: DataFrame, word_counts: DataFrame, unwanted_words: Sequence[str]
) -> DataFrame:
    """Deduplicate ``urls`` and add ``host_words``, segmenting each distinct name only once."""
    counts = store(word_counts.select("word", F.col("count").cast("bigint")))
    total = counts.agg(F.sum("count")).first()[0] or 0
    min_counts = [
        (word, int(total * _UNWANTED_WORD_SHARE) + 1) for word in unwanted_words
    ]
    vocabulary = counts.union(
        create_small_dataframe(urls.sparkSession, min_counts, dict(counts.dtypes))
    )

    keyed_urls = urls.withColumn("site", F.sha2("host", 224))
    exploded_names = F.posexplode(letter_runs(F.col("host"))).alias("at", "name")
    names = store(
        keyed_urls.select("site", "host").distinct().select("site", exploded_names)
    )
    name_lookup = Lookup(
        store(segment_names(names, vocabulary, total + len(min_counts))), "name"
    )
    ordered_words = F.array_join(
        F.sort_array(F.collect_list(F.struct("at", "words")))["words"], " "
    )
    words_by_site = join_lookups(names, name_lookup, spread_by="site").groupBy("site")
    site_lookup = Lookup(store(words_by_site.agg(ordered_words.alias("words"))), "site")
    return store(
        join_lookups(keyed_urls.distinct(), site_lookup, spread_by="page_id").select(
            *urls.columns,
            letter_runs(F.coalesce("words", F.lit(""))).alias("host_words"),
        )
    )


def _tokens() -> Column:
    return F.concat("host_words", letter_runs(F.col("path")))


def _fit_naive_bayes(examples: DataFrame) -> tuple[float, Lookup]:
    """Return the prior log odds of being blocked and each ``token``'s log-odds ``weight``.

    Smoothing is proportional to class size. Uniform smoothing would bias every rare word toward the
    minority class, even a word that never occurs in it. Tokens are counted once per page, so that a
    single very long URL cannot dominate a class.
    """
    class_counts = [
        F.count_if("blocked").alias("bad"),
        F.count_if(~F.col("blocked")).alias("good"),
    ]
    blocked_pages, allowed_pages = examples.agg(*class_counts).first()
    tokens = examples.select(
        "blocked", F.explode(F.array_distinct(_tokens())).alias("token")
    )
    counts = store(tokens.groupBy("token").agg(*class_counts))
    blocked_tokens, allowed_tokens = (
        total or 0 for total in counts.agg(F.sum("bad"), F.sum("good")).first()
    )
    smoothing = _SMOOTHING / max(blocked_tokens + allowed_tokens, 1)
    ratio = (F.col("bad") / max(blocked_tokens, 1) + smoothing) / (
        F.col("good") / max(allowed_tokens, 1) + smoothing
    )
    weights = counts.select("token", F.log(ratio).alias("weight"))
    return math.log((blocked_pages + 1) / (allowed_pages + 1)), Lookup(weights, "token")


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    def apply_rule(rule: Rule) -> Column:
        name = F.lit(rule.host + rule.path).alias("rule")
        return F.when(rule.fits(), F.struct(name, F.lit(rule.verdict).alias("verdict")))

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    no_match = F.lit(None).cast("struct<rule: string, verdict: string>")
    return F.coalesce(*map(apply_rule, longest_first), no_match)
