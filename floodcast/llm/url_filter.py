"""URL filters: rules first, then a naive Bayes score of the words in host and path.

Host names run words together. The most probable split under the word counts of the
page texts (found by the Viterbi algorithm) recovers them. A multinomial naive Bayes
model of host and path words is trained on the table's own URLs: those that name
something from a short list of unwanted topics are the examples to block.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodcast.llm.common import LOWER, UPPER, checkpointed

#: Words of hosts and paths that name unwanted topics: advertising, gambling, drugs, adult content and spam.
UNWANTED = (
    "ads", "adult", "adserver", "bet", "bets", "betting", "casino", "cheap", "clickbait", "dating", "escort", "gambling",
    "jackpot", "loans", "lottery", "malware", "phishing", "pills", "poker", "porn", "replica", "sex", "slots", "spam",
    "spyware", "torrent", "tracker", "viagra", "warez", "xxx",
)
#: Count with which each of them enters the dictionary for splitting names.
UNWANTED_COUNT = 1000
MAX_WORD = 24
LETTERS = r"(\p{L}+)"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule like ``example.net/en/`` that fits: its host or a subdomain, and the start of its path."""
    longest_first = sorted(rules, key=lambda r: (-len(r), r))
    fits = lambda r: F.concat(F.lit("."), host).endswith("." + r.partition("/")[0]) & path.startswith("/" + r.partition("/")[2])
    return F.coalesce(*(F.when(fits(r), F.lit(r)) for r in longest_first), F.lit(None).cast("string"))


def word_counts(html: DataFrame, html_col: str) -> DataFrame:
    """(word, count) over the text of all pages, tags left out, lower-cased."""
    text = F.lower(F.regexp_replace(html_col, r"<[^>]*>", " "))
    words = html.select(F.explode(F.regexp_extract_all(text, F.lit(LETTERS))).alias("word"))
    return words.filter(F.length("word") <= MAX_WORD).groupBy("word").count()


def split_name(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The most probable split of ``name`` into words; an unknown word loses a factor of ten per letter."""
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - MAX_WORD), end):
            count = counts.get(name[start:end])
            score = math.log(count / total) if count else math.log(10 / total) - (end - start) * math.log(10)
            options.append((best[start][0] + score, start))
        best.append(max(options))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def segment(names: DataFrame, counts: DataFrame) -> DataFrame:
    """(name, words): every distinct name split into words, by a join of its substrings with the counts."""

    @F.pandas_udf("array<string>")
    def substrings(found: pd.Series) -> pd.Series:
        return found.map(lambda n: sorted({n[i:j] for i in range(len(n)) for j in range(i + 1, min(len(n), i + MAX_WORD) + 1)}))

    total = max(1, counts.agg(F.sum("count")).first()[0] or 0)

    @F.pandas_udf("array<string>")
    def best(found: pd.Series, known: pd.Series) -> pd.Series:
        return pd.Series([split_name(n, {k["word"]: k["count"] for k in words}, total) for n, words in zip(found, known)])

    pairs = names.select("name", F.explode(substrings("name")).alias("word")).join(counts, "word", "left")
    known = pairs.groupBy("name").agg(F.collect_list(F.when(F.col("count") > 0, F.struct("word", "count"))).alias("known"))
    return known.select("name", best("name", "known").alias("words"))


def judge_urls(
    pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """(id, host, path, rule, score, verdict) of every page.

    ``rules`` maps host/path rules to ``allow`` or ``block``; the longest one that fits decides.
    Without one, a page is blocked if the score, the logarithm of the odds for blocking, is above 0.
    A null or empty URL has no words and gets the odds of the classes. Repeated rows are judged
    alike. The work is done once per distinct URL, and once per distinct name.
    """
    host, path = split_url(F.col(url_col))
    parsed = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    urls = checkpointed(parsed.groupBy("host", "path").agg(F.count("*").alias("pages")))
    names = urls.select("host").distinct().select("host", F.posexplode(F.regexp_extract_all("host", F.lit(LETTERS))).alias("at", "name"))
    listed = pages.sparkSession.createDataFrame([(w, UNWANTED_COUNT) for w in UNWANTED], "word string, count bigint")
    counts = checkpointed(word_counts(pages, html_col).unionByName(listed).groupBy("word").agg(F.sum("count").alias("count")))
    words = segment(names.select("name").distinct(), counts)
    in_order = F.sort_array(F.collect_list(F.struct("at", "words")))
    hosts = names.join(words, "name").groupBy("host").agg(F.flatten(in_order["words"]).alias("host_words"))
    # Numbers in a path are one token: which number it is says nothing about the page.
    in_path = F.regexp_extract_all(F.regexp_replace(F.lower("path"), r"\d+", "0"), F.lit(r"(\p{L}+|0)"))
    tokens = F.concat(F.coalesce("host_words", F.array().cast("array<string>")), in_path)
    examples = urls.join(hosts, "host", "left").withColumn("tokens", tokens)
    examples = checkpointed(
        examples.select("host", "path", "pages", "tokens", F.arrays_overlap("tokens", F.array(*map(F.lit, UNWANTED))).alias("bad"))
    )
    in_class = lambda bad: F.coalesce(F.sum(F.when(F.col("bad") == bad, F.col("pages"))), F.lit(0))
    each = examples.select("host", "path", "pages", "bad", F.explode("tokens").alias("token"))
    seen = checkpointed(each.groupBy("token").agg(in_class(True).alias("blocked"), in_class(False).alias("allowed")))
    blocked, allowed = examples.agg(in_class(True), in_class(False)).first()
    all_blocked, all_allowed, size = seen.agg(F.sum("blocked"), F.sum("allowed"), F.count("*")).first()
    prior = math.log((blocked + 1) / (allowed + 1))
    share = lambda count, total: F.log((F.col(count) + 1) / float((total or 0) + size + 1))
    odds = seen.select("token", (share("blocked", all_blocked) - share("allowed", all_allowed)).alias("odds"))
    scores = each.join(odds, "token").groupBy("host", "path").agg(F.sum("odds").alias("odds"))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    score = F.coalesce("odds", F.lit(0.0)) + prior
    by_rule = F.coalesce(*(F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()), F.lit(None).cast("string"))
    judged = parsed.join(scores, ["host", "path"], "left").withColumns({"rule": rule, "score": score})
    verdict = F.coalesce(by_rule, F.when(F.col("score") > 0, "block").otherwise("allow"))
    return judged.select(id_col, "host", "path", "rule", "score", verdict.alias("verdict"))
