"""Judge URLs by host rules and by pattern rules indexed by their rarest token.

A pattern rule names the literal tokens that every URL it matches must hold.
It is filed under the one that is rarest in the URLs at hand. A URL's own
tokens fetch the few rules filed under them, and only those run their regular
expressions, so the cost of a URL does not grow with the number of such rules.
The few rules that imply no whole token run on every URL.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbusql.sources.tables import read_table


@dataclass(frozen=True)
class PatternRule:
    """``pattern`` is searched in the lower-cased URL; ``tokens`` are whole runs of letters and digits that every match implies, if any."""

    pattern: str
    tokens: tuple[str, ...]
    verdict: str = "block"


#: Host and path prefix to verdict; a host's subdomains follow it, the longest fitting rule wins.
HOST_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

#: Gambling, pharmacy, advertising and spam hosts, and pages without prose. The first that matches decides.
PATTERN_RULES = (
    PatternRule(r"://[^/]*\bcasino\b", ("casino",)),
    PatternRule(r"://[^/]*\bpoker\b", ("poker",)),
    PatternRule(r"://[^/]*\bfree-bets?\b", ("free",)),
    PatternRule(r"://[^/]*\b(?:online|sports)-betting\b", ("betting",)),
    PatternRule(r"://[^/]*\bcheap-(?:pills|meds|watches)\b", ("cheap",)),
    PatternRule(r"://[^/]*\bonline-pharmacy\b", ("online", "pharmacy")),
    PatternRule(r"://[^/]*\bpayday-loans?\b", ("payday",)),
    PatternRule(r"://[^/]*\bads-track(?:er|ing)?\b", ("ads",)),
    PatternRule(r"://ad\.", ("ad",)),
    PatternRule(r"://ads\.", ("ads",)),
    PatternRule(r"://ads?\d+\.", ()),
    PatternRule(r"://[^/]*\bspam-farm\b", ("spam", "farm")),
    PatternRule(r"://[^/]*\blink-farm\b", ("link", "farm")),
    PatternRule(r"://[^/]+/(?:.*/)?wp-login\.php", ("wp", "login")),
    PatternRule(r"://[^/]+/(?:.*/)?shopping-cart(?:/|$)", ("shopping", "cart")),
)

_TOKEN = "[a-z0-9]+"
VERDICT = "rule string, verdict string, pattern string"


def index_rules(rules: Sequence[PatternRule], counts: Mapping[str, int]) -> dict[str, list[int]]:
    """Rule numbers by the token of theirs that ``counts`` has least often; those without tokens are under the empty one."""
    index = defaultdict(list)
    for i, rule in enumerate(rules):
        index[min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default="")].append(i)
    return dict(index)


def index_hosts(rules: Iterable[str]) -> dict[str, list[str]]:
    """Host rules by their domain, the longest first."""
    index = defaultdict(list)
    for rule in sorted(rules, key=len, reverse=True):
        index[rule.partition("/")[0]].append(rule)
    return dict(index)


def host_rule(host: str, path: str, index: Mapping[str, Sequence[str]]) -> str | None:
    """The longest rule for this host or a parent domain whose path the URL's path starts with.

    Only rules of the host's own domains are looked at; of equally long ones, the narrower domain's wins.
    """
    labels = host.split(".")
    domains = (".".join(labels[i:]) for i in range(len(labels)))
    fits = (next((r for r in index.get(d, ()) if path.startswith(r[len(d) :])), None) for d in domains)
    return max(filter(None, fits), key=len, default=None)


def judge_urls(pages: DataFrame, host_rules: Mapping[str, str] = HOST_RULES, pattern_rules: Sequence[PatternRule] = PATTERN_RULES) -> DataFrame:
    """``page_id, url, host, path``, the host ``rule`` or null, ``verdict`` and the ``pattern`` that decided, if one did.

    A null URL or one without ``://`` has empty host and path. What no rule
    matches is allowed. Both rule sets travel to every task, so they should
    stay within some ten thousand entries.
    """
    url = F.col("url")
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.coalesce(F.regexp_extract(rest, r"^[^/?#]*", 0), F.lit(""))
    path = F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))
    tokens = sorted({t for rule in pattern_rules for t in rule.tokens})
    # At most one row for each token of a rule.
    seen = pages.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower(url), F.lit(f"({_TOKEN})")))).alias("token"))
    counts = {r["token"]: r["count"] for r in seen.filter(F.col("token").isin(tokens)).groupBy("token").count().collect()}
    index, hosts_index = index_rules(pattern_rules, counts), index_hosts(host_rules)

    @F.pandas_udf(VERDICT)
    def judge(urls: pd.Series, hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        compiled, token = [re.compile(r.pattern) for r in pattern_rules], re.compile(_TOKEN)
        out = []
        for u, h, p in zip(urls, hosts, paths, strict=True):
            if rule := host_rule(h, p, hosts_index):
                out.append((rule, host_rules[rule], None))
                continue
            lower = (u or "").lower()
            candidates = sorted({i for t in {"", *token.findall(lower)} for i in index.get(t, ())})
            hit = next((i for i in candidates if compiled[i].search(lower)), None)
            out.append((None, "allow", None) if hit is None else (None, pattern_rules[hit].verdict, pattern_rules[hit].pattern))
        return pd.DataFrame(out, columns=["rule", "verdict", "pattern"])

    # Only A to Z change case: other letters of a host keep theirs.
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    split = pages.select("page_id", "url", F.translate(host, upper, lower).alias("host"), path.alias("path"))
    return split.withColumn("judged", judge("url", "host", "path")).select("page_id", "url", "host", "path", "judged.*")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return judge_urls(read_table(spark, root, "pages").select("page_id", "url")).drop("url")
