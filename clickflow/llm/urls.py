"""URL filters: many pattern rules, of which each URL tries only a few.

A rule is a regular expression together with literal tokens (runs of letters and digits)
that every URL it fits must hold. Rules are filed under their rarest token, as counted over
the URLs at hand. A URL's own tokens then fetch its candidate rules, and only those run.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = "[A-Za-z0-9]+"
ASCII_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


@dataclass(frozen=True)
class Rule:
    """``pattern`` is searched in host and path, joined; of several rules that fit, the highest ``rank`` decides."""

    name: str | None
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int


def site_rule(site: str, verdict: str) -> Rule:
    """A rule for a host with all its subdomains and paths that begin alike, such as ``example.org/es/``.

    Of several site rules that fit a URL the longest decides, and any of them comes before word rules.
    """
    host, _, path = site.partition("/")
    # The last token of the path may go on in the URL, so only closed ones count.
    tokens = re.findall(TOKEN, host) + re.findall(f"(?<![A-Za-z0-9]){TOKEN}(?=[^A-Za-z0-9])", path)
    return Rule(site, verdict, rf"^(?:[^/]*\.)?{re.escape(host)}/{re.escape(path)}", tuple(tokens), 1 + len(site))


def word_rule(word: str, verdict: str = "block") -> Rule:
    """A rule for hosts with ``word`` as a whole part between dots or hyphens."""
    return Rule(None, verdict, rf"^(?:[^/]*[.-])?{re.escape(word)}(?:[.-]|/|$)", tuple(re.findall(TOKEN, word)), 0)


def filter_rule(line: str) -> Rule:
    """A rule from a line of a filter list, such as ``||ads.example^*/banner`` or ``@@||example.org/help|``.

    ``*`` stands for any text, ``^`` for a separator or the end, ``|`` for the start or end and ``||`` for the start of a host or of
    one of its parents. ``@@`` allows what other lines block. A line between slashes is a regular expression. Rules see host and path,
    not scheme and query, and tell capital letters in paths from small ones. Site rules come before them. Lines with
    options or page elements raise an error.
    """
    verdict, rank, body = ("allow", 1, line[2:]) if line.startswith("@@") else ("block", 0, line)
    if len(body) > 2 and body[0] == body[-1] == "/":
        return Rule(line, verdict, body[1:-1], (), rank)
    if re.search(r"\$|#[@?]?#", body) or not body.strip("*|"):
        raise ValueError(f"not a rule for host and path: {line!r}")
    start = re.match(r"\|{0,2}", body)[0]
    body = re.sub("^https?://", "", body[len(start) :])
    end = "|" if body.endswith("|") else ""
    body = body.removesuffix("|")
    parts = {"*": ".*", "^": r"(?:[^A-Za-z0-9_.%-]|$)"}
    pattern = "".join(parts.get(c) or re.escape(c) for c in body)
    # Where a pattern is open, at its ends or at a star, the URL's token may be longer than the rule's.
    closed = ("|" if start else "*") + body + (end or "*")
    tokens = re.findall(f"(?<![A-Za-z0-9*]){TOKEN}(?![A-Za-z0-9*])", closed)
    return Rule(line, verdict, {"": "", "|": "^", "||": r"^(?:[^/]*\.)?"}[start] + pattern + ("$" if end else ""), tuple(tokens), rank)


def filter_rules(lines: Iterable[str]) -> list[Rule]:
    """The rules of a filter list; empty lines, comments (``!``) and the title in brackets are none."""
    return [filter_rule(x) for x in map(str.strip, lines) if x and x[0] not in "!["]


#: Words in host names that point to spam, gambling, adult or pirated content.
WORD_RULES = tuple(map(word_rule, (
    "adult", "bet", "betting", "casino", "escort", "gambling", "jackpot", "keygen", "malware", "phishing", "poker", "porn", "sex",
    "slots", "spam", "torrent", "viagra", "warez", "xxx")))


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty for null and for text without ``://``."""
    rest = (url or "").partition("://")[2]
    place = re.split(r"[?#]", rest, maxsplit=1)[0]
    host, slash, path = place.partition("/")
    return host.translate(ASCII_LOWER), slash + path


#: Only rules that a worker tries are compiled there.
_compiled = cache(re.compile)


class RuleIndex:
    """Rules filed under their rarest token; rules without a token are tried on every URL."""

    def __init__(self, rules: Iterable[Rule], counts: dict[str, int]) -> None:
        self.rules = sorted(rules, key=lambda r: (-r.rank, r.verdict != "block", r.name or "", r.pattern))
        self.by_token: dict[str, list[int]] = defaultdict(list)
        for i, rule in enumerate(self.rules):
            self.by_token[min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default="")].append(i)

    def judge(self, host: str, path: str, default: str = "allow") -> tuple[str | None, str]:
        """Name of the deciding rule, if it has one, and the verdict; block wins between rules of equal rank, then the first name."""
        place, best = host + path, len(self.rules)
        for token in {"", *re.findall(TOKEN, place)}:
            for i in self.by_token.get(token, ()):
                if i >= best:
                    break
                if _compiled(self.rules[i].pattern).search(place):
                    best = i
        return (self.rules[best].name, self.rules[best].verdict) if best < len(self.rules) else (None, default)


def judge_urls(pages: DataFrame, rules: Iterable[Rule], id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """Rows (page_id, host, path, rule, verdict) for every URL, repeated ones too.

    ``rule`` is the name of the deciding rule: a site or a line of a filter list; word rules have none. A null URL or one without ``://`` has an
    empty host and path and gets the default verdict, as does a URL that no rule fits. An empty
    table gives no rows.
    """
    rules = tuple(rules)
    wanted = pages.sparkSession.createDataFrame([(t,) for t in sorted({t for r in rules for t in r.tokens})], "token string")
    found = pages.select(F.explode(F.array_distinct(F.regexp_extract_all(F.col(url_col), F.lit(f"({TOKEN})"), 1))).alias("token"))
    # The rules are in memory here, so their tokens are few enough to send around and to count.
    counts = {r["token"]: r["count"] for r in found.join(F.broadcast(wanted), "token").groupBy("token").count().collect()}
    index = RuleIndex(rules, counts)

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def judged(urls: pd.Series) -> pd.DataFrame:
        places = [split_url(u) for u in urls]
        return pd.DataFrame([(*p, *index.judge(*p, default)) for p in places], columns=["host", "path", "rule", "verdict"])

    return pages.select(F.col(id_col).alias("page_id"), judged(F.col(url_col)).alias("j")).select("page_id", "j.*")
