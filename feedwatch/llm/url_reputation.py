"""URL filter by rules and by the reputation of hosts.

Rules decide the pages that they fit. All other pages are judged by their host:
the share of bad pages among the labelled ones, shrunk by beta-binomial priors.
A host's prior comes from its registered domain, the domain's from its suffix
and the suffix's from all pages. How strongly a level pulls is estimated from how
much its members differ. A host is blocked only if even the lower bound of its
share is far above the share of all pages, so a few bad pages on an unknown host
block nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwatch.llm.tables import spare, stored
from feedwatch.llm.texts import WORD, word_count

#: Suffixes of two labels under which domains are registered.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br", "com.cn", "com.mx", "com.tr", "gov.uk", "org.uk")
#: Words that sites of spam, gambling, adult content, drugs and advertising have in their addresses and texts.
SPAM_TERMS = (
    "ad", "ads", "adult", "bet", "bets", "betting", "bingo", "blackjack", "camgirls", "casino", "casinos", "cialis", "clickbait", "escort", "escorts",
    "gambling", "hentai", "jackpot", "jackpots", "malware", "payday", "phishing", "pills", "poker", "popunder", "porn", "porno", "replica", "replicas",
    "roulette", "sex", "slots", "spam", "sportsbook", "viagra", "warez", "xxx",
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``site`` is a host, with its subdomains, and the start of a path: ``example.com/de/``."""

    verdict: str
    site: str


def with_host(pages: DataFrame) -> DataFrame:
    """Add ``host`` and ``path``; both are empty for a url that is null or has no ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return pages.withColumn("host", F.translate(part(1), UPPER, LOWER)).withColumn("path", part(2))


def _rule(rules: Sequence[Rule]) -> tuple[Column, Column]:
    """Site and verdict of the longest rule that fits."""
    site, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.site)):
        host, slash, path = rule.site.partition("/")
        fits = (F.endswith(F.concat(F.lit("."), "host"), F.lit(f".{host}"))) & F.startswith("path", F.lit(slash + path))
        site, verdict = F.when(fits, rule.site).otherwise(site), F.when(fits, rule.verdict).otherwise(verdict)
    return site, verdict


def page_outcomes(pages: DataFrame) -> DataFrame:
    """Label pages by ``url`` and ``html``: add ``bad``, null if neither tells anything.

    A page is bad if its url has one of ``SPAM_TERMS`` as a whole word, or more
    than one in 50 words of its text are such terms. It is also bad if more than
    a fifth of its words have no letter or end in a run of symbols; usual signs
    of tables and menus.
    """
    term = rf"(?i)(?<![\p{{L}}\p{{N}}])(?:{'|'.join(SPAM_TERMS)})(?![\p{{L}}\p{{N}}])"
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    visible, words = spare(pages, "visible"), spare(pages, "words")
    counted = pages.withColumn(visible, text).withColumn(words, word_count(F.col(visible)))
    odd = F.regexp_count(visible, F.lit(r"(?<![^\x20\x09-\x0D])([^\p{L}\x20\x09-\x0D]+|" + WORD + r"[^\p{L}\p{N}\x20\x09-\x0D]{2})(?![^\x20\x09-\x0D])"))
    return counted.withColumn("bad", F.when(F.col("url").rlike(term), True).when(F.col(words) > 0, (odd > F.col(words) / 5) | (F.regexp_count(visible, F.lit(term)) > F.col(words) / 50))).drop(visible, words)


def _strength(units: DataFrame) -> float:
    """Pages that a prior counts for, from the spread of the shares of ``units`` (``n``, ``bad``) by analysis of variance."""
    row = units.agg(
        F.count("*").alias("k"), F.sum("n").alias("n"), F.sum("bad").alias("bad"),
        F.sum(F.col("bad") * F.col("bad") / F.col("n")).alias("within"), F.sum(F.col("n") * F.col("n")).alias("squares"),
    ).first()
    if row["k"] < 2 or row["n"] <= row["k"]:
        return 1.0
    k, n, bad = row["k"], row["n"], row["bad"]
    between = (row["within"] - bad * bad / n) / (k - 1)
    inside = (bad - row["within"]) / (n - k)
    typical = (n - row["squares"] / n) / (k - 1)
    alike = (between - inside) / max(between + (typical - 1) * inside, 1e-12)
    return min(max((1 - alike) / max(alike, 1e-6), 1.0), 1000.0)


def host_reputation(outcomes: DataFrame, bound: float = 1.645) -> DataFrame:
    """Shrunk share of bad pages per host.

    ``outcomes`` has ``host`` and ``bad`` (null: not labelled). Returns ``host``,
    ``share``, ``at_least``, the lower bound of the share at ``bound`` standard
    deviations, and ``overall``, the share of all pages, for every host.
    """
    label = F.col("bad").isNotNull().cast("long")
    hosts = outcomes.groupBy("host").agg(F.sum(label).alias("n"), F.sum(F.coalesce(F.col("bad").cast("long"), F.lit(0))).alias("bad"))
    last_two = F.substring_index("host", ".", -2)
    hosts = hosts.withColumn("suffix", F.when(last_two.isin(*TWO_LABEL_SUFFIXES), last_two).otherwise(F.substring_index("host", ".", -1)))
    labels = F.size(F.split("suffix", r"\."))
    hosts = hosts.withColumn("domain", F.array_join(F.slice(F.reverse(F.split("host", r"\.")), 1, labels + 1), "."))
    hosts = stored(hosts, "hosts")  # read several times below; the pages are read once
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    everything = suffixes.agg(F.sum("n"), F.sum("bad")).first()
    prior = F.lit(((everything[1] or 0) + 0.5) / ((everything[0] or 0) + 1))
    weights = [_strength(level.filter("n > 0")) for level in (suffixes, domains, hosts)]

    def of_others(upper: str, lower: str, prior: Column, weight: float) -> Column:
        """Share of bad pages in the upper level without the lower one's own, shrunk to ``prior``."""
        n, bad = F.col(f"{upper}_n") - F.col(f"{lower}_n"), F.col(f"{upper}_bad") - F.col(f"{lower}_bad")
        return (bad + prior * weight) / (n + weight)

    levels = {"suffix": suffixes, "domain": domains, "host": hosts}
    suffixes, domains, hosts = (df.withColumnsRenamed({"n": f"{name}_n", "bad": f"{name}_bad"}) for name, df in levels.items())
    domains = domains.join(suffixes, "suffix").withColumn("of_suffix", of_others("suffix", "domain", prior, weights[0]))
    hosts = hosts.join(domains, ["suffix", "domain"]).withColumn("of_domain", of_others("domain", "host", F.col("of_suffix"), weights[1]))
    hosts = hosts.withColumn("n", F.col("host_n")).withColumn("share", (F.col("host_bad") + F.col("of_domain") * weights[2]) / (F.col("n") + weights[2]))
    spread = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("n") + weights[2] + 1))
    return hosts.select("host", "share", F.greatest(F.lit(0.0), F.col("share") - bound * spread).alias("at_least"), prior.alias("overall"))


def judged(pages: DataFrame, rules: Sequence[Rule], odds: float = 4.0) -> DataFrame:
    """Allow or block every page.

    ``pages`` has ``url`` and ``bad``, the labelled outcome or null. Adds
    ``host``, ``path``, ``rule`` (the site of the longest rule that fits, or
    null) and ``verdict``. Without a rule, a page is blocked if the odds that a
    page of its host is bad are above ``odds`` times those of all pages, even at
    the lower bound. Pages without a host count as one host.
    """
    pages = with_host(pages)
    known, blocked = spare(pages, "known"), spare(pages, "blocked")
    share, overall = F.col("at_least"), F.col("overall")
    high = share * (1 - overall) > odds * overall * (1 - share)
    reputation = host_reputation(pages).select(F.col("host").alias(known), high.alias(blocked))
    site, verdict = _rule(rules)
    own = F.when(F.col(blocked), "block").otherwise("allow")
    return (
        pages.join(reputation, F.col("host") == F.col(known), "left")
        .withColumn("rule", site)
        .withColumn("verdict", F.coalesce(verdict, own))
        .drop(known, blocked)
    )
