"""URL filter: site rules first, then a list of unwanted URLs behind a blocked Bloom filter.

The filter is an array of 64-bit blocks. A listed URL sets four bits of one
block, so a lookup reads one array element. A URL whose bits are not all set is
certainly not listed and is answered where it stands; only possible hits go on
to a join with the list itself, which removes the false positives. Everything
is a DataFrame expression.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_URL = 16
MAX_BLOCKS = 1 << 21
SALTS = 16


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, from a path prefix on."""

    verdict: str
    host: str
    path: str


SITE_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def url_host(url: Column) -> Column:
    """Host after the first ``://``, with A-Z in lower case; empty if there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Path between the host and the query or fragment; empty if there is none."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def canonical(host: Column, path: Column) -> Column:
    """One spelling for the addresses of a page: without scheme, ``www.``, query, fragment and final slash."""
    return F.concat(F.regexp_replace(host, r"^www\.", ""), F.regexp_replace(path, "/+$", ""))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict); null if none does."""
    longest_first = sorted(rules, key=lambda r: -len(r.host + r.path))
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                   F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in longest_first]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _bits(key: Column) -> Column:
    """Four bits of a 64-bit word, chosen by a second hash."""
    code = F.xxhash64(key, F.lit("bits"))
    bit = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(code, 6 * k).bitwiseAND(F.lit(63)).cast("int")) for k in range(4)]
    return bit[0].bitwiseOR(bit[1]).bitwiseOR(bit[2]).bitwiseOR(bit[3])


def bloom_filter(keys: DataFrame, key: str) -> tuple[DataFrame, int]:
    """A one-row table with the filter's blocks, and their number.

    The number follows the list's length up to ``MAX_BLOCKS`` (16 MiB, for eight
    million keys), since every task gets the filter; with a longer list more
    keys pass that are not listed, about one in eight with thirty million.
    """
    blocks = min(MAX_BLOCKS, max(1, keys.count() * BITS_PER_URL // 64))
    words = keys.groupBy(_block(F.col(key), blocks).alias("block")).agg(F.bit_or(_bits(F.col(key))).alias("word"))
    every = keys.sparkSession.range(blocks).select(F.col("id").cast("int").alias("block"))
    filled = every.join(words, "block", "left").select("block", F.coalesce("word", F.lit(0)).alias("word"))
    ordered = F.sort_array(F.collect_list(F.struct("block", "word")))
    return filled.agg(F.transform(ordered, lambda x: x["word"]).alias("words")), blocks


def probably_in(key: Column, words: DataFrame, blocks: int) -> Column:
    """Whether the filter that ``bloom_filter`` made passes ``key``; it passes every listed one."""
    bits = _bits(key)
    return F.get(words.scalar(), _block(key, blocks)).bitwiseAND(bits) == bits


def filter_urls(pages: DataFrame, listed: DataFrame, rules: tuple[Rule, ...] = SITE_RULES) -> DataFrame:
    """Judge the url of every row of ``pages`` (page_id, url).

    The longest fitting rule decides. Without one, a URL is blocked if its
    canonical form is that of a URL in ``listed.url``, else allowed. A URL that is
    null or has no ``://`` has an empty host and path, fits no rule and is
    allowed. Repeated rows are judged one by one.

    Returns page_id, host, path, rule, verdict, listed.
    """
    url = F.col("url")
    unwanted = (listed.select(canonical(url_host(url), url_path(url)).alias("unwanted")).where("unwanted != ''").distinct())
    passes = probably_in(F.col("key"), *bloom_filter(unwanted, "unwanted"))
    parsed = (pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"))
              .withColumn("key", canonical(F.col("host"), F.col("path"))))
    probed = parsed.withColumn("maybe", passes)
    # A URL may fill a large part of the table: its rows are dealt over several copies of its list entry.
    salted = unwanted.select("unwanted", F.explode(F.array(*[F.lit(k) for k in range(SALTS)])).alias("copy"))
    hits = (probed.where("maybe").withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(SALTS)).cast("int"))
            .join(salted, (F.col("key") == F.col("unwanted")) & (F.col("salt") == F.col("copy")), "left")
            .withColumn("listed", F.col("unwanted").isNotNull()))
    judged = (probed.where("NOT maybe").withColumn("listed", F.lit(False)).select("page_id", "host", "path", "listed")
              .unionByName(hits.select("page_id", "host", "path", "listed")))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    return judged.withColumn("ruled", rule).select(
        "page_id", "host", "path", F.col("ruled.rule").alias("rule"),
        F.coalesce("ruled.verdict", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"), "listed")
