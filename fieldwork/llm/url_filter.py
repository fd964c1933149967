"""URL filtering by host rules and a weighted vocabulary of telling terms."""

from __future__ import annotations

from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from fieldwork.llm.spans import add_from_text

# One of these in a URL is enough to reject it.
STRICT_TERMS = [
    "adult", "bdsm", "bestiality", "camgirl", "camgirls", "cialis", "escort", "escorts", "fetish", "hardcore", "hentai", "incest",
    "malware", "milf", "nsfw", "phishing", "porn", "porno", "pornhub", "ransomware", "redtube", "sexcam", "spam", "spamfarm", "viagra",
    "warez", "xhamster", "xnxx", "xvideos", "xxx", "youporn",
]
# These have harmless uses; only several different ones reject a URL.
SOFT_TERMS = [
    "ads", "bet", "bets", "betting", "bonus", "buy", "casino", "cheap", "crack", "dating", "discount", "download", "farm", "free",
    "gambling", "girls", "hot", "jackpot", "keygen", "loan", "loans", "lottery", "nude", "payday", "pharmacy", "pills", "poker", "prize",
    "serial", "sex", "sexy", "slots", "torrent", "track", "tracker", "win", "winner",
]


class Rule(NamedTuple):
    """Allow or block a host with its subdomains, for paths that begin with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def split_url(url: str) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a URL; both are empty if it has no ``://``."""
    _, mark, rest = url.partition("://")
    if not mark:
        return "", ""
    end = min((i for i in map(rest.find, "/?#") if i >= 0), default=len(rest))
    host, rest = rest[:end], rest[end:]
    end = min((i for i in map(rest.find, "?#") if i >= 0), default=len(rest))
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), rest[:end]


def longest_rule(rules: dict[str, list[Rule]], host: str, path: str) -> Rule | None:
    """The longest rule that fits; ``rules`` are grouped by their host."""
    best = None
    while host:
        for rule in rules.get(host, ()):
            if path.startswith(rule.path) and (best is None or len(rule.name) > len(best.name)):
                best = rule
        host = host.partition(".")[2]
    return best


def term_automaton(strict: list[str], soft: list[str]) -> ahocorasick.Automaton:
    """An Aho-Corasick automaton over both vocabularies; a term in both is strict."""
    automaton = ahocorasick.Automaton()
    for terms, is_strict in ((soft, False), (strict, True)):
        for term in terms:
            automaton.add_word(term.lower(), (term.lower(), is_strict))
    automaton.make_automaton()
    return automaton


def count_terms(automaton: ahocorasick.Automaton, url: str) -> tuple[int, int]:
    """Numbers of different strict and soft terms that stand in a URL as whole words.

    A term counts only where no letter or digit touches it, so ``sussex`` has no soft term.
    """
    url = url.lower()
    found = set()
    if len(automaton):
        for end, (term, is_strict) in automaton.iter(url):
            start = end + 1 - len(term)
            if not (start and url[start - 1].isalnum()) and not url[end + 1 : end + 2].isalnum():
                found.add((term, is_strict))
    strict = sum(is_strict for _, is_strict in found)
    return strict, len(found) - strict


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url", strict: list[str] = STRICT_TERMS, soft: list[str] = SOFT_TERMS, soft_limit: int = 2, keep: list[str] | None = None) -> DataFrame:
    """Add host, path, rule, verdict, n_strict and n_soft to every row.

    The longest rule that fits decides. Without one, a URL is blocked if it holds a strict
    term or at least ``soft_limit`` different soft terms. A null or empty URL, or one
    without ``://``, has an empty host and path, fits no rule and is judged by its terms.
    Columns of the added names are replaced.
    """
    by_host: dict[str, list[Rule]] = {}
    for rule in rules:
        by_host.setdefault(rule.host, []).append(rule)

    def make():
        automaton = term_automaton(strict, soft)

        def judge(text: str) -> tuple:
            host, path = split_url(text)
            rule = longest_rule(by_host, host, path)
            n_strict, n_soft = count_terms(automaton, text)
            by_terms = "block" if n_strict or n_soft >= soft_limit else "allow"
            return host, path, rule and rule.name, rule.verdict if rule else by_terms, n_strict, n_soft

        def derive(texts: list[str]) -> list[pa.Array]:
            columns = zip(*map(judge, texts)) if texts else [()] * 6
            return [pa.array(c, t) for c, t in zip(columns, [pa.string()] * 4 + [pa.int32()] * 2)]

        return derive

    return add_from_text(pages, url, "host string, path string, rule string, verdict string, n_strict int, n_soft int", make, keep)
