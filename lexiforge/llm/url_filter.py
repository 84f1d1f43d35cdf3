"""Judge page addresses by rules and by a list of blocked addresses.

A blocked Bloom filter of the list answers most pages at once: a fixed-size
table with one row of eight 64-bit words for each block, so that it can be
sent to every task however long the list is. Only pages that the filter lets
through take part in the exact join with the list, which removes the filter's
false positives.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Blocks in the filter. 65,536 rows of 72 bytes make 4.7 MB; at 2 million addresses about one page in 100 passes falsely.
BLOCKS = 1 << 16

_WORDS = range(8)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, where the path starts as given."""

    verdict: str
    host: str
    path: str


def host(url: Column) -> Column:
    """From the first :// up to /, ?, # or the end, with A-Z lower-cased; empty without ://."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def path(url: Column) -> Column:
    """What follows the host up to ?, # or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def canonical(url: Column) -> Column:
    """One form for addresses that lead to one page.

    Scheme, a leading www. or m., the fragment, tracking parameters (utm_...,
    ref) and closing slashes don't count. Null for text without ://.
    """
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    wanted = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(r"^(utm_\w*|ref)(=|$)")))
    whole = F.concat(F.regexp_replace(host(url), r"^(www|m)\.", ""), F.regexp_replace(path(url), "/+$", ""), F.lit("?"), F.array_join(wanted, "&"))
    return F.when(F.instr(url, "://") > 0, whole)


def _block(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BLOCKS)).cast("int")


def _bit(key: str, word: int) -> Column:
    """The one bit that a key sets in a word of its block."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(key, F.lit(word)), F.lit(64)).cast("int"))


def bloom_blocks(listed: DataFrame, key: str) -> DataFrame:
    """The filter: one row for each block that has a key, BLOCKS rows at most."""
    return listed.groupBy(_block(key).alias("block")).agg(*[F.bit_or(_bit(key, w)).alias(f"word_{w}") for w in _WORDS])


def judge(pages: DataFrame, listed: DataFrame, rules: list[Rule], id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Host, path, deciding rule and verdict of each page.

    Of the rules that fit a page the longest wins. Without a fitting rule a
    page is blocked if its canonical address is that of an address in listed
    (its first column), else allowed. Rules are a short list in the code or
    settings of a job; the list of addresses can have any length.

    Null addresses and text without :// have an empty host and path and are
    allowed. Every input row gives one output row, repeated rows too. Only the
    id column is carried along.
    """
    url = pages[url_column].cast("string")
    pages = pages.select(pages[id_column].alias("id"), host(url).alias("host"), path(url).alias("path"), canonical(url).alias("key"))
    name, rule_verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        name, rule_verdict = F.when(fits, rule.host + rule.path).otherwise(name), F.when(fits, rule.verdict).otherwise(rule_verdict)
    pages = pages.withColumns({"rule": name, "verdict": rule_verdict})

    address = listed[listed.columns[0]].cast("string")
    listed = listed.select(canonical(address).alias("listed")).where("listed is not null").distinct()
    blocks = bloom_blocks(listed, "listed")
    open_key = F.when(F.col("verdict").isNull(), F.col("key"))
    probed = pages.withColumn("key", open_key).join(F.broadcast(blocks), _block("key") == F.col("block"), "left")
    hit = F.col("block").isNotNull() & F.col("key").isNotNull()
    for w in _WORDS:
        hit &= F.col(f"word_{w}").bitwiseAND(_bit("key", w)) != 0
    probed = probed.withColumn("hit", F.coalesce(hit, F.lit(False))).select("id", "host", "path", "rule", "verdict", "key", "hit")
    clear = probed.where(~F.col("hit")).withColumn("verdict", F.coalesce("verdict", F.lit("allow")))
    checked = probed.where("hit").join(listed, F.col("key") == F.col("listed"), "left")
    checked = checked.withColumn("verdict", F.when(F.col("listed").isNotNull(), "block").otherwise("allow"))
    columns = [F.col("id").alias(id_column), "host", "path", "rule", "verdict"]
    return clear.select(*columns).unionAll(checked.select(*columns))
