"""Filtering URLs by many pattern rules.

Each rule is a regular expression with literal tokens that any URL it fits must contain. The rule is
indexed by the rarest of them, counted over the URLs at hand. The tokens of a URL fetch its
candidate rules from that index, and only those run their expressions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlayers.llm.columns import lower_ascii

TOKEN_GAP = "[^0-9A-Za-z]+"


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is searched in host + path. Every URL that it fits has all ``tokens``, each
    between characters other than ASCII letters and digits. The longest ``name`` wins; ``named``
    rules are reported."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    named: bool = True


def place_rule(verdict: str, place: str) -> UrlRule:
    """A rule for a host, its subdomains and the start of the path, written like ``a.com/en/``."""
    host, slash, path = place.partition("/")
    literal = "".join(re.escape(c) if c in r"\.[]{}()*+?^$|" else c for c in host.lower() + slash + path)
    tokens = re.split(TOKEN_GAP, host.lower() + slash + path)
    # The path may go on where the rule ends: a token cut off there is no whole token.
    return UrlRule(place, verdict, rf"^([^/]*\.)?{literal}", tuple(t for t in tokens[:-1] if t))


def topic_rule(verdict: str, *words: str) -> UrlRule:
    """A rule for hosts that have these words next to each other, like ``cheap-pills`` or ``casino``."""
    name = "-".join(words)
    return UrlRule(name, verdict, rf"^([^/]*[.-])?{name}([.:-]|/|$)", words, False)


#: What hosts of unwanted topics are called; two words count only next to each other.
BLOCKED = {
    "adult": """adult bdsm camgirl camgirls camsex erotic erotica escort escorts fetish hentai hookup hookups milf nsfw nude nudes
        onlyfans porn porno pornos pornstar sexcam sexcams sexchat sexshop sexy striptease webcams-sex xxx cam-girls free-sex
        hot-girls live-cams live-sex sex-cam sex-cams sex-chat sex-shop sex-tube sex-video sex-videos""",
    "spam": """linkfarm linkfarms spam spammer spammers article-spinner backlink-farm buy-backlinks buy-followers buy-likes
        cheap-backlinks content-farm content-farms earn-fast easy-money essay-writers fast-cash free-followers free-giftcards
        free-iphone get-rich link-farm link-farms make-money miracle-cure payday-loan payday-loans replica-bags replica-watches
        seo-backlinks work-from-home""",
    "advertising and tracking": """ads adserver adservers adservice adsrv adtech adtrack adtracker adtracking adclick adnetwork
        banners clickbank clicktrack clicktracker doubleclick popads popunder popunders popups retargeting trackers webbeacon
        ad-click ad-clicks ad-network ad-server ad-servers ad-tech ad-track ad-tracker ad-tracking affiliate-links
        click-track click-tracker click-tracking pixel-track pixel-tracking pop-ads pop-under track-click track-clicks
        tracking-pixel user-tracking web-beacon""",
    "gambling": """baccarat bets betting blackjack bookie bookies bookmaker bookmakers casino casinos gamble gambling jackpot
        jackpots poker roulette slotmachine slots sportsbook sportsbooks bet-now bet-online free-bet free-bets free-spins
        lucky-spin online-bet slot-machine slot-machines sports-bet win-lotto""",
    "pharmacy": """cialis kamagra levitra pills tramadol viagra xanax buy-drugs buy-meds buy-pills buy-steroids canadian-pharmacy
        cheap-drugs cheap-meds cheap-pharmacy cheap-pills diet-pills discount-meds discount-pharmacy no-prescription
        online-pharmacy weight-loss-pills""",
}
#: Longer names that hold a word of the above and mean something else.
ALLOWED = """adult-care adult-education adult-learning adult-literacy adult-school adult-social-care anti-spam block-ads
    gambling-addiction gambling-commission gambling-help no-ads no-spam porn-addiction problem-gambling responsible-gambling
    spam-blocker spam-filter spam-filters stop-ads stop-gambling stop-spam young-adult"""
TOPICS = tuple(tuple(name.split("-")) for names in BLOCKED.values() for name in names.split())
EXCEPTIONS = tuple(tuple(name.split("-")) for name in ALLOWED.split())


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], url_col: str = "url", default: str = "allow") -> DataFrame:
    """Every row of ``pages`` as ``row`` (all its columns), ``host``, ``path``, ``rule``, ``verdict``.

    Named rules come before others, then the longest name wins, then the first in code point order.
    Without a fitting rule, ``rule`` is null and the verdict is ``default``. A null URL, or one
    without ``://``, has an empty host and path and fits no rule. Repeated rows stay.
    """
    url = F.col(f"`{url_col}`").cast("string")
    places = pages.select(host_of(url).alias("host"), path_of(url).alias("path")).distinct()
    place = F.concat("host", "path")
    tokens = places.select("host", "path", F.explode(F.array_distinct(F.split(place, TOKEN_GAP))).alias("token"))
    spark = pages.sparkSession
    table = spark.range(1).select(F.inline(F.array(*(F.struct(
        F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict"), F.lit(r.pattern).alias("pattern"),
        F.lit(r.named).alias("named"), F.array(*map(F.lit, r.tokens)).alias("tokens")) for r in rules))))
    own = table.select("name", "verdict", "pattern", "named", F.explode("tokens").alias("token"))
    often = tokens.join(own.select("token").distinct(), "token").groupBy("token").agg(F.count("*").alias("n"))
    index = (own.join(often, "token", "left").groupBy("name", "verdict", "pattern", "named")
             .agg(F.min_by("token", F.struct(F.coalesce("n", F.lit(0)), "token")).alias("token")))
    fitting = tokens.join(index, "token").where(F.expr("concat(host, path) RLIKE pattern"))
    best = fitting.groupBy("host", "path").agg(F.min_by(
        F.struct("name", "verdict", "named"),
        F.struct(~F.col("named"), -F.length("name"), "name")).alias("best"))
    return (pages.select(F.struct("*").alias("row"), host_of(url).alias("host"), path_of(url).alias("path"))
            .join(best, ["host", "path"], "left")
            .select("row", "host", "path", F.when(F.col("best.named"), F.col("best.name")).alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
