"""Judge URLs by host and path rules and by a list of canonical URLs behind a Bloom filter."""

from __future__ import annotations

import string
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (host, start of the path, verdict)
Rule = tuple[str, str, str]
#: A filter block is this many 64-bit words; a URL sets one bit in each.
WORDS = 4


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and everything else as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end; empty if there is none."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """Host and path without ``www.`` or ``m.``, a port, and a last ``/``, ``index.html`` or ``.html``.

    Scheme, query and fragment don't count. Null for a URL without a host.
    """
    host = F.regexp_replace(host_of(url), r"^(?:www|m)\.|:[0-9]*$", "")
    path = F.regexp_replace(path_of(url), r"(?:/index)?\.html?$|/+$", "")
    return F.when(host != "", F.concat(host, path))


def rule_for(host: Column, path: Column, rules: Iterable[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does.

    A rule fits its host and all subdomains, for paths that start with the rule's. Of two
    rules of one length the first one listed wins.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for name, start, verdict in sorted(reversed(list(rules)), key=lambda rule: len(rule[0] + rule[1])):
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(start))
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _bits(url: Column) -> list[Column]:
    """The bit that a URL sets in each word of its block."""
    hashed = F.xxhash64(url, F.lit("bits"))
    places = (F.shiftright(hashed, 6 * k).bitwiseAND(F.lit(63)).cast("int") for k in range(WORDS))
    return [F.call_function("shiftleft", F.lit(1).cast("long"), place) for place in places]


def bloom_filter(listed: DataFrame, blocks: int) -> DataFrame:
    """The blocked Bloom filter of the column ``listed_url``: ``block`` and its words, at most ``blocks`` rows."""
    words = [F.bit_or(bit).alias(f"word{k}") for k, bit in enumerate(_bits(F.col("listed_url")))]
    return listed.groupBy(_block(F.col("listed_url"), blocks).alias("block")).agg(*words)


def _block(url: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(blocks)).cast("int")


def judge_urls(
    pages: DataFrame, rules: Iterable[Rule], listed: DataFrame, blocks: int = 65_536, id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """One row per row of ``pages``: its id, ``host``, ``path``, ``rule`` and ``verdict``.

    The longest rule that fits decides. Without one, a URL is blocked if its canonical form is
    in ``listed`` (one column of canonical URLs; nulls and repeats do no harm). The filter has
    at most ``blocks`` rows of 40 bytes however long the list is, so it is broadcast; only
    URLs that may be listed go on to the exact join, which removes false positives. A longer
    list costs more of these, never a wrong verdict. Null URLs and those without ``://`` have
    an empty host and path and are allowed.
    """
    url = F.col(url_col)
    rows = pages.select(F.col(id_col).alias("page_id"), host_of(url).alias("host"), path_of(url).alias("path"), canonical_url(url).alias("canonical"))
    rows = rows.withColumn("found", rule_for(F.col("host"), F.col("path"), list(rules)))
    listed = listed.toDF("listed_url").where("listed_url is not null").distinct()
    filled = F.broadcast(bloom_filter(listed, blocks))
    tested = rows.withColumn("at", F.when(F.col("found").isNull(), _block(F.col("canonical"), blocks))).join(filled, F.col("at") == F.col("block"), "left")
    passes = reduce(Column.__and__, (F.col(f"word{k}").bitwiseAND(bit) != 0 for k, bit in enumerate(_bits(F.col("canonical")))))
    tested = tested.withColumn("possible", F.coalesce(passes, F.lit(False)))
    rest = tested.where("not possible").withColumn("listed_url", F.lit(None).cast("string"))
    possible = tested.where("possible").join(listed, F.col("canonical") == F.col("listed_url"), "left")
    verdict = F.coalesce("found.verdict", F.when(F.col("listed_url").isNotNull(), "block").otherwise("allow"))
    return rest.unionByName(possible).select("page_id", "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"))
