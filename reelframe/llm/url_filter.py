"""URL filter: host and path rules, then a list of URLs behind a blocked Bloom filter.

A list of URLs is too large to hold against every page by a join alone. Its
Bloom filter is small, so it travels to the pages: each URL sets eight bits in
one block of 512, and a page whose bits are not all set is surely not listed.
The few pages left are joined with the list itself, which removes false hits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LANES = 8
URLS_PER_BLOCK = 32  # 16 bits for each URL
MOST_BLOCKS = 1 << 17  # 8 MB of bits; a longer list fills them more, and more pages go to the exact join

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\?[^#]*)?"


def url_host(url: str | Column) -> Column:
    """What stands between :// and the path, in lower case; empty for null and for a text that is no URL."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: str | Column) -> Column:
    """The path without query and fragment; empty for null and for a text that is no URL."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def canonical_url(url: str | Column) -> Column:
    """One text for the spellings of an address: without scheme, www., fragment, tracking fields and last slash."""
    query = F.regexp_replace(F.coalesce(F.regexp_extract(url, PARTS, 3), F.lit("")), r"(?<=[?&])(utm_[^&=]*|ref)(=[^&]*)?(&|$)", "")
    query = F.regexp_replace(query, "[?&]$", "")
    host = F.regexp_replace(url_host(url), r"^www\.|:(80|443)$", "")
    return F.concat(host, F.regexp_replace(url_path(url), "/$", ""), query)


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule, such as ``example.org/news``, and its verdict; null where none fits.

    A rule's host stands for itself and all its subdomains, and its path for
    every path that begins with it. Rules are a short list written by hand.
    """
    rule = verdict = None
    for text, said in sorted(rules, key=lambda rule: -len(rule[0])):
        name, slash, rest = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        rule = F.when(fits, text) if rule is None else rule.when(fits, text)
        verdict = F.when(fits, said) if verdict is None else verdict.when(fits, said)
    none = F.lit(None).cast("string")
    return (none, none) if rule is None else (rule, verdict)


def _bits(key: str) -> list[Column]:
    """The bit that a URL or other key sets in each of the eight lanes of its block."""
    drawn = F.xxhash64(F.lit("bits"), key)
    return [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(drawn, 6 * k).bitwiseAND(63).cast("int")) for k in range(LANES)]


def bloom_blocks(listed: DataFrame, blocks: int, key: str = "url") -> DataFrame:
    """The filter of a column: one row for each block with a bit set, with eight lanes of 64 bits."""
    marked = listed.select(F.pmod(F.xxhash64(key), F.lit(blocks)).alias("block"), *[b.alias(f"lane{k}") for k, b in enumerate(_bits(key))])
    return marked.groupBy("block").agg(*[F.bit_or(f"lane{k}").alias(f"lane{k}") for k in range(LANES)])


def sifted(rows: DataFrame, listed: DataFrame, key: str = "url") -> DataFrame:
    """Rows with the column ``maybe``: false where ``listed`` surely does not have the key, or it is null."""
    blocks = min(MOST_BLOCKS, listed.count() // URLS_PER_BLOCK + 1)
    filter_ = F.broadcast(bloom_blocks(listed, blocks, key))  # bounded by MOST_BLOCKS
    held = F.col(key).isNotNull()
    for k, bit in enumerate(_bits(key)):
        held = held & (F.col(f"lane{k}").bitwiseAND(bit) != 0)
    found = rows.withColumn("block", F.pmod(F.xxhash64(key), F.lit(blocks))).join(filter_, "block", "left")
    return found.withColumn("maybe", F.coalesce(held, F.lit(False))).drop("block", *[f"lane{k}" for k in range(LANES)])


def url_verdicts(pages: DataFrame, blocked_urls: DataFrame, rules: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Verdict on every page: its rule's, else block for a listed URL and allow for any other.

    ``rules`` are pairs of a rule and its verdict, allow or block.
    ``blocked_urls`` has the column url; spellings of one address count as one,
    and nulls list nothing. Returns one row per row of ``pages``: page_id, host,
    path, rule, verdict. A null url has an empty host and path and is allowed.
    """
    listed = blocked_urls.where("url IS NOT NULL").select(canonical_url("url").alias("url")).distinct()
    host, path = url_host("url"), url_path("url")
    rule, said = rule_for(F.col("host"), F.col("path"), rules)
    judged = (
        pages.select("page_id", "url", host.alias("host"), path.alias("path"))
        .withColumns({"rule": rule, "verdict": said})
        .withColumn("url", F.when(F.col("url").isNotNull() & F.col("verdict").isNull(), canonical_url("url")))
    )
    judged = sifted(judged, listed)
    columns = ["page_id", "host", "path", "rule"]
    clear = judged.where("NOT maybe").select(*columns, F.coalesce("verdict", F.lit("allow")).alias("verdict"))
    hits = judged.where("maybe").join(listed.withColumn("listed", F.lit(True)), "url", "left")
    return clear.unionAll(hits.select(*columns, F.when(F.col("listed"), "block").otherwise("allow").alias("verdict")))
