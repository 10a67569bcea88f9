"""URL filter: host rules first, then a ratio of two character language models.

URLs that a rule allows or blocks are the examples. Two Markov models of their characters,
one per verdict, use the longest context that was seen and fall back to shorter ones
(Witten-Bell smoothing). A URL without a rule is blocked when its average log-likelihood
ratio is below a threshold calibrated on allowed hosts that the models have not seen.
Everything is a DataFrame expression; URLs are never shuffled, only what is summed from them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from melodex.plans.storage import cut_lineage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Characters are written as digits of base 32: letters, four signs, any decimal digit, and
#: 0 for the start and for all other characters. So there are at most 32 ** (CONTEXT + 1)
#: strings to count, whatever the input.
_SYMBOLS = LOWER + "./-?" + "0123456789"
_DIGITS = "123456789abcdefghijklmnopqrstu" + "v" * 10
CONTEXT = 3


@dataclass(frozen=True)
class Rule:
    """``allow`` or ``block`` for a host, its subdomains, and the paths that begin with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        own = (host == self.host) | host.endswith("." + self.host)
        return own & path.startswith(self.path)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url)))


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _grams(url: Column) -> Column:
    """The numbers of all strings of CONTEXT + 1 characters of a URL without its scheme."""
    text = F.translate(F.coalesce(_after_scheme(url), url, F.lit("")), UPPER, LOWER)
    odd = "[^" + LOWER + r"./\-?0-9]"
    coded = F.concat(F.lit("0" * CONTEXT), F.translate(F.regexp_replace(text, odd, "_"), _SYMBOLS + "_", _DIGITS + "0"))
    # A look ahead finds strings that overlap, in one pass however long the URL is.
    found = F.regexp_extract_all(coded, F.lit(f"(?=(.{{{CONTEXT + 1}}}))"), F.lit(1))
    return F.transform(found, lambda gram: F.conv(gram, 32, 10).cast("int"))


def _ratios(counts: DataFrame) -> DataFrame:
    """``gram`` and ``ratio``: log P(last | context) among allowed less that among blocked URLs.

    ``counts`` has ``gram``, ``allow`` and ``block``. A shorter string is numbered by its last
    digits, so each order is summed from the longest one.
    """
    sides = ("allow", "block")
    known = None
    for order in range(CONTEXT + 1):
        short = F.col("gram") % F.lit(32 ** (order + 1))
        seen = counts.groupBy(short.alias("_gram")).agg(*[F.sum(s).alias(s) for s in sides])
        context = F.shiftright("_gram", 5)
        totals = seen.groupBy(context.alias("_context")).agg(
            *[F.sum(s).alias(f"_{s}_total") for s in sides],
            *[F.count_if(F.col(s) > 0).alias(f"_{s}_kinds") for s in sides],
        )
        seen = seen.join(totals, context == F.col("_context"))
        if known is None:
            shorter = {s: F.lit(1 / 32) for s in sides}
        else:
            seen = seen.join(known, F.col("_gram") % F.lit(32**order) == F.col("_tail"))
            shorter = {s: F.col(f"_{s}_shorter") for s in sides}
        smooth = {
            s: (F.col(s) + F.greatest(f"_{s}_kinds", F.lit(1)) * shorter[s])
            / (F.col(f"_{s}_total") + F.greatest(f"_{s}_kinds", F.lit(1)))
            for s in sides
        }
        known = seen.select(F.col("_gram").alias("_tail"), *[smooth[s].alias(f"_{s}_shorter") for s in sides])
    ratio = F.log("_allow_shorter") - F.log("_block_shorter")
    return known.select(F.col("_tail").alias("gram"), ratio.alias("ratio"))


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    key: str = "page_id",
    url: str = "url",
    max_false_blocks: float = 0.01,
) -> DataFrame:
    """Per page: ``key``, ``host``, ``path``, ``rule``, ``verdict`` and the models' ``score`` (high: allow).

    The longest rule that fits decides; ``rule`` is null where none does. ``rules`` become one
    expression and should be at most some hundreds. The threshold is 0, or lower if more
    than ``max_false_blocks`` of the allowed URLs on held-out hosts would be blocked. Without
    allowed or without blocked examples every score is 0 and pages without a rule are
    allowed. Null and odd URLs are judged like others; each input row gives one row.
    """
    host, path = host_of(F.col(url)), path_of(F.col(url))
    longest = sorted(rules, key=lambda r: -len(r.text))
    none = F.lit(None).cast("string")
    parsed = pages.select(F.col(key).alias("_key"), F.col(url).alias("_url"), host.alias("host"), path.alias("path"))
    fit = [F.when(r.fits(F.col("host"), F.col("path")), F.lit(i)) for i, r in enumerate(longest)]
    parsed = parsed.withColumn("_rule", F.coalesce(*fit, F.lit(None).cast("int")))
    named = F.array(*[F.lit(r.text) for r in longest], none)
    ruled = F.array(*[F.lit(r.verdict) for r in longest], none)
    parsed = parsed.select(
        "*", F.get(named, F.col("_rule")).alias("rule"), F.get(ruled, F.col("_rule")).alias("_ruled")
    ).withColumn("_held_out", F.crc32(F.col("host").cast("binary")) % 5 == 0)
    grams = parsed.select("*", F.posexplode_outer(_grams(F.col("_url"))).alias("_at", "gram"))
    example = [F.count_if((F.col("_ruled") == s) & ~F.col("_held_out")).alias(s) for s in ("allow", "block")]
    counts = cut_lineage(grams.where(F.col("gram").isNotNull()).groupBy("gram").agg(*example))
    both = counts.agg(F.sum("allow") * F.sum("block")).first()[0]
    ratios = _ratios(counts) if both else counts.select("gram", F.lit(0.0).alias("ratio"))

    # The id keeps equal rows apart; a URL's strings all lie in one partition.
    own = ["_row", *parsed.columns]
    scored = cut_lineage(
        parsed.withColumn("_row", F.monotonically_increasing_id())
        .select("*", F.explode_outer(_grams(F.col("_url"))).alias("gram"))
        .join(F.broadcast(ratios), "gram", "left")
        .groupBy(*own)
        .agg(F.coalesce(F.avg("ratio"), F.lit(0.0)).alias("score"))
        .drop("_row", "_url")
    )
    unseen = scored.where((F.col("_ruled") == "allow") & F.col("_held_out"))
    low = unseen.agg(F.percentile(F.round("score", 3), F.lit(max_false_blocks))).first()[0]
    threshold = min(0.0, low) if low is not None else 0.0
    modelled = F.when(F.col("score") < threshold, F.lit("block")).otherwise(F.lit("allow"))
    return scored.select(
        F.col("_key").alias(key), "host", "path", "rule", F.coalesce("_ruled", modelled).alias("verdict"), "score"
    )
