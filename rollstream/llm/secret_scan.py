"""Scan of texts for secrets through a trigram index.

The index of a block of texts tells which of them can match a rule at all; the
rule's expression then runs on those alone.  A rule without a mandatory
trigram, such as a run of hexadecimal digits, runs on every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollstream.llm.tables import documents
from rollstream.llm.trigrams import TrigramIndex, flags, trigram_query
from rollstream.llm.wordpiece import blocks


@dataclass(frozen=True)
class Rule:
    """An expression whose group ``group`` must have ``least`` characters to count.

    Matches are taken from the left without overlap before short ones are dropped.
    """

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


#: Reported first at equal positions, in this order.
BASE_RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)

#: Formats with a fixed prefix that the base rules miss or cut short.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("url_login", r"://[^\s/:@]+:[^\s/:@]+@"),
)


def matches(rule: Rule, compiled: re.Pattern, text: str) -> list[tuple[int, int]]:
    return [m.span() for m in compiled.finditer(text) if m.end(rule.group) - m.start(rule.group) >= rule.least]


def scan(texts: list[str], rules: tuple[Rule, ...]) -> list[list[tuple[int, int, str, int]]]:
    """(start, rule number, kind, end) of every secret in each text, in that order."""
    queries = [trigram_query(r.pattern) for r in rules]
    compiled = [re.compile(r.pattern, re.ASCII) for r in rules]
    wanted = flags(queries)
    found: list[list] = []
    for block in blocks([t.encode() for t in texts]):
        offset = len(found)
        found.extend([] for _ in block)
        index = TrigramIndex(block, wanted)
        for number, (rule, query, expression) in enumerate(zip(rules, queries, compiled)):
            for i in index.candidates(query):
                spans = matches(rule, expression, texts[offset + i])
                found[offset + i] += [(start, number, rule.kind, end) for start, end in spans]
    return [sorted(spans) for spans in found]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """doc_id and ``secrets``, an array of (kind, start, end) per document.

    Positions count code points and the end is exclusive.  Every document has
    a row; null and empty texts have no secrets.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hits = scan([t or "" for t in batch["text"]], rules)
            rows = [[{"kind": k, "start": s, "end": e} for s, _, k, e in spans] for spans in hits]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "secrets": rows})

    schema = "doc_id bigint, secrets array<struct<kind: string, start: bigint, end: bigint>>"
    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInPandas(run, schema)


def found_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in all stored documents.

    Returns doc_id; n_assign, n_access and n_hex; base_sha256, the digest of
    those three kinds' spans as ``kind:start:end`` joined by commas; and spans,
    the same list with all kinds.
    """
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    secrets = F.col("secrets")
    base = F.filter(secrets, lambda s: s["kind"].isin(*[r.kind for r in BASE_RULES]))
    count = lambda kind: F.size(F.filter(secrets, lambda s: s["kind"] == kind)).cast("bigint")
    return find_secrets(documents(spark, base_dir)).select(
        "doc_id",
        *[count(r.kind).alias(f"n_{r.kind}") for r in BASE_RULES],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(secrets).alias("spans"),
    )
