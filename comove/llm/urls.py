"""URL filters: pattern rules found through their rarest literal token.

A large block list cannot run every rule on every url.  Each rule is filed
under one literal token that any matching url must contain: the one that the
fewest urls of the table contain.  A url's own tokens then fetch the few
candidate rules, and only these run their regular expressions.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.llm.corpus import read

# Rules travel to every executor, so their total length is bounded.
MAX_RULE_CHARS = 64 << 20

_TOKEN = re.compile(r"[a-z0-9]+")

# Places: a host with its subdomains, and the start of the path.
PLACES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)

# Patterns for urls that no place rule covers: words that mark junk sites and pages without prose.
# ``*`` stands for any characters, ``^`` for a separator or the end, ``@@`` marks an exception.
PATTERNS = (
    "^pills^", "^viagra^", "^casino^", "^poker^", "^porn^", "^xxx^", "^adult^", "^bets^", "^ads^", "^spam^",
    "^torrent^", "^warez^",
    "^login^", "^signup^", "^cart^", "^checkout^",
    "@@^wiki^",
)


@dataclass(frozen=True)
class Rule:
    """One rule; of the fitting rules the highest ``rank`` wins, then the greater name."""

    name: str
    verdict: str
    regex: str
    tokens: tuple[str, ...]
    rank: tuple[int, int]
    is_place: bool


def _ascii_lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def place_rule(verdict: str, place: str) -> Rule:
    """A rule such as ``example.org/en/``: host and subdomains, then a path prefix, longest first."""
    host, slash, path = place.partition("/")
    # The last token of the path may go on in the url, so it cannot be looked up.
    whole = host + re.sub(r"[A-Za-z0-9]+\Z", "", slash + path)
    regex = rf"(?:[^/?#]*\.)?{re.escape(host)}\n{re.escape(slash + path)}"
    return Rule(place, verdict, regex, tuple(_TOKEN.findall(_ascii_lower(whole))), (1, len(place)), True)


def pattern_rule(pattern: str, separator: str = "[^a-z0-9%]") -> Rule:
    """A rule in wildcard form; exceptions (``@@``) outrank blocks.

    ``||`` at the start ties it to a host and its subdomains, ``|`` to the
    start or the end of the url, which is host and path without a scheme.
    """
    allow = pattern.startswith("@@")
    body = re.sub(r"\A\|https?://", "|", _ascii_lower(pattern[2:] if allow else pattern))
    text, start, end = body, "(?s:.*?)", ""
    if text.startswith("||"):
        text, start = text[2:], r"(?:[^/]*\.)?"
    elif text.startswith("|"):
        text, start = text[1:], ""
    if text.endswith("|"):
        text, end = text[:-1], r"\Z"
    regex = "".join({"*": ".*", "^": rf"(?:{separator}|^|\Z)"}.get(c, re.escape(c)) for c in text)
    # Only tokens with a fixed character on both sides are whole tokens of every matching url.
    tokens = re.findall(r"(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])", body)
    return Rule(pattern, "allow" if allow else "block", start + regex + end, tuple(tokens), (0, int(allow)), False)


def filter_list_rule(line: str) -> Rule | None:
    """The rule in a line of a filter list as ad blockers use them, or None if it judges no whole pages.

    Such are comments, headers, rules that hide parts of a page (``##``), rules
    whose options after ``$`` do not name ``document`` or ``all``, and regular
    expressions.
    """
    pattern, dollar, options = line.strip().partition("$")
    other = not pattern or pattern[0] in "![" or re.search("#[@?$%]*#", line) or re.fullmatch("(@@)?/.*/", pattern)
    if other or (dollar and not {"document", "all"} & set(options.split(","))):
        return None
    return pattern_rule(pattern, separator="[^a-z0-9_.%-]")


def read_filter_list(spark: SparkSession, path: str) -> list[Rule]:
    """The rules of one or more text files with a filter list, for use beside those of ``compile_rules``."""
    lines = spark.read.text(path).distinct()
    _check_length(lines.agg(F.sum(F.char_length("value"))).first()[0] or 0)
    found = (filter_list_rule(r.value) for r in lines.orderBy("value").collect())
    return [rule for rule in found if rule]


def _check_length(chars: int) -> None:
    if chars > MAX_RULE_CHARS:
        raise ValueError(f"rules of {chars} characters exceed {MAX_RULE_CHARS}; apply them in several lists")


def compile_rules(places: Iterable[tuple[str, str]] = PLACES, patterns: Iterable[str] = PATTERNS) -> list[Rule]:
    rules = [place_rule(*p) for p in places] + [pattern_rule(p) for p in patterns]
    _check_length(sum(len(r.regex) for r in rules))
    return rules


class RuleIndex:
    """Rules by their rarest token; rules without a token are tried on every url."""

    def __init__(self, rules: Sequence[Rule], token_counts: Mapping[str, int]):
        self.by_token: dict[str, list[tuple[Rule, re.Pattern]]] = defaultdict(list)
        for rule in rules:
            rarest = min(rule.tokens, key=lambda t: (token_counts.get(t, 0), -len(t), t), default="")
            self.by_token[rarest].append((rule, re.compile(rule.regex, re.S)))

    def judge(self, host: str, path: str) -> tuple[str | None, str, str | None]:
        """Name of the winning place rule, verdict, and the winning pattern."""
        # Place rules read host and path apart; a newline cannot be mistaken for either's end.
        url = f"{host}\n{path}"
        lower = _ascii_lower(host + path)
        fits = [rule for token in {"", *_TOKEN.findall(lower)} for rule, regex in self.by_token.get(token, ())
                if regex.match(url if rule.is_place else lower)]
        if not fits:
            return None, "allow", None
        best = max(fits, key=lambda r: (r.rank, r.name))
        return (best.name, best.verdict, None) if best.is_place else (None, best.verdict, best.name)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lowered."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def token_counts(urls: DataFrame, rules: Sequence[Rule]) -> dict[str, int]:
    """In how many urls (columns host, path) each token of the rules occurs.

    The result has at most one row per token of the rules.
    """
    wanted = sorted({t for r in rules for t in r.tokens})
    found = F.regexp_extract_all(F.lower(F.concat_ws("\n", "host", "path")), F.lit("([a-z0-9]+)"), 1)
    kept = F.array_intersect(found, F.split(F.lit(",".join(wanted)), ","))
    return {r[0]: r[1] for r in urls.select(F.explode(kept).alias("t")).groupBy("t").count().collect()}


def judge_urls(pages: DataFrame, rules: Sequence[Rule], key: str = "page_id", url: str = "url") -> DataFrame:
    """Return key, host, path, rule, verdict and pattern for every row of ``pages``.

    The longest fitting place rule decides; without one the patterns do, and
    a url that nothing fits is allowed.  A null url or one without ``://`` has
    an empty host and path and is allowed.  Rows repeat as they do in
    ``pages``; its other columns are not read.
    """
    urls = pages.select(F.col(key), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    index = RuleIndex(rules, token_counts(urls, rules))

    @F.pandas_udf("rule string, verdict string, pattern string")
    def judged(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([index.judge(h, p) for h, p in zip(host, path)], columns=["rule", "verdict", "pattern"])

    return urls.withColumn("_judged", judged("host", "path")).select(key, "host", "path", "_judged.*")


def judge_pages(spark: SparkSession, data_dir: str, filter_list: str | None = None) -> DataFrame:
    """Judge the url of every crawled page, also by the filter list at a path if one is given."""
    rules = compile_rules() + (read_filter_list(spark, filter_list) if filter_list else [])
    return judge_urls(read(spark, data_dir, "pages"), rules)
