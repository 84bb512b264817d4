"""Judge web addresses by host rules and by a weighted vocabulary of terms.

A rule allows or blocks a host with all its subdomains, under a path prefix;
the longest rule that fits decides.  Where no rule fits, an Aho-Corasick
automaton finds all vocabulary terms of the address in one scan.  Only terms
that stand alone count, between characters that aren't letters or digits.
One strict term blocks the address, and so do several different soft ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.text_arrays import with_fields

#: (verdict, rule); a rule is a host, then a path that starts with its first slash.
HOST_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
#: One of these is enough to block an address.
STRICT_TERMS = ("porn", "porno", "xxx", "hardcore", "camgirls", "spam-farm", "link-farm", "warez", "keygen", "malware", "phishing", "escorts")
#: Several of these together block an address; each alone is common on decent sites.
SOFT_TERMS = (
    "adult", "nude", "sexy", "sex", "webcam", "dating", "casino", "poker", "betting", "jackpot", "slots", "viagra",
    "pills", "pharmacy", "crack", "torrent", "cheap", "replica", "free", "bonus", "payday", "loans", "click", "spam",
)


def judge_urls(
    pages: DataFrame,
    column: str = "url",
    rules: Sequence[tuple[str, str]] = HOST_RULES,
    strict: Sequence[str] = STRICT_TERMS,
    soft: Sequence[str] = SOFT_TERMS,
    soft_limit: int = 2,
) -> DataFrame:
    """``pages`` with host, path, rule, verdict, and the numbers of strict and of different soft terms.

    A null address, or one without ``://``, has an empty host and path, so no
    rule fits it; its terms still count.  Each row is judged by itself: repeated
    rows stay.  Columns of ``pages`` that have a new column's name are replaced.
    """
    by_host: dict[str, list[tuple[str, str, str]]] = {}
    for verdict, rule in rules:
        host, slash, path = rule.partition("/")
        by_host.setdefault(host, []).append((slash + path, rule, verdict))
    for found in by_host.values():
        found.sort(key=lambda x: -len(x[0]))
    terms = {term: False for term in soft} | {term: True for term in strict}

    def fitting(host: str, path: str) -> tuple[str, str] | None:
        labels, best = host.split("."), None
        for i in range(len(labels)):
            for prefix, rule, verdict in by_host.get(".".join(labels[i:]), ()):
                if path.startswith(prefix) and (best is None or len(rule) > len(best[0])):
                    best = rule, verdict
        return best

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for term, is_strict in terms.items():
            automaton.add_word(term, (term, is_strict))
        automaton.make_automaton()

        def hits(url: str) -> tuple[int, int]:
            found = set()
            for end, (term, is_strict) in automaton.iter(url):
                before = url[end - len(term)] if end >= len(term) else " "
                if not before.isalnum() and not url[end + 1 : end + 2].isalnum():
                    found.add((term, is_strict))
            hard = sum(is_strict for _, is_strict in found)
            return hard, len(found) - hard

        for batch in batches:
            rows = []
            for url, host, path in zip(*(batch.column(name).to_pylist() for name in (column, "host", "path"))):
                hard, mild = hits((url or "").lower()) if terms else (0, 0)
                rule = fitting(host, path)
                own = "block" if hard or mild >= soft_limit else "allow"
                rows.append((*(rule or (None, own)), hard, mild))
            new = zip(names, kinds, zip(*rows) if rows else [()] * 4)
            out = {name: batch.column(name) for name in batch.schema.names if name not in names}
            yield pa.RecordBatch.from_pydict(out | {name: pa.array(list(values), kind) for name, kind, values in new})

    names, kinds = ("rule", "verdict", "n_strict", "n_soft"), (pa.string(), pa.string(), pa.int32(), pa.int32())
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(column, parts, i), F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    split = pages.drop(*names).withColumns({"host": F.translate(part(1), upper, lower), "path": part(2)})
    return split.mapInArrow(judged, with_fields(split.schema, set(), "rule string, verdict string, n_strict int, n_soft int"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, fitting rule and verdict."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")).select(
        "page_id", "host", "path", "rule", "verdict", "n_strict", "n_soft"
    )
