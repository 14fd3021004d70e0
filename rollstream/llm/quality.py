"""Quality rules whose cutoffs limit how many good documents they reject.

A rule rejects a document when one of its signals is above a cutoff.  The
cutoffs come from labelled documents: with the stated confidence no language
loses more good documents than ``QualityRisk.false_rejections`` to all its
cutoffs together.

Cutoffs are lowered one step at a time, and an exact binomial test on the good
labelled documents decides whether a step may be taken.  Only low-quality
documents decide which steps are tried and in which order.  They say nothing
about the good ones, so all steps up to the first that fails can share one
error probability (fixed-sequence testing).  A language without enough labels
gets no cutoff.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollstream.llm.tables import beside, documents, saved
from rollstream.llm.words import BLANKS, let, words

#: Signals in thousandths: symbols per word character, exclamation marks per
#: word, repeated lines per line with a word, repeated words per word.
SIGNALS = {
    "symbols": "1000 * n_symbols / greatest(word_chars, 1)",
    "shouts": "1000 * n_shouts / greatest(n_words, 1)",
    "lines": "1000 * n_dup_lines / greatest(n_lines, 1)",
    "repeats": "1000 * n_repeat_words / greatest(n_words, 1)",
}


@dataclass(frozen=True)
class QualityRisk:
    """What the rules may do; a language not listed belongs to the stratum ``other``."""

    false_rejections: float = 0.01
    error: float = 0.05
    languages: tuple[str, ...] = ("de", "en", "es", "fr")
    cutoffs: tuple[int, ...] = (5, 10, 20, 30, 50, 75, 100, 150, 200, 300, 500)
    #: The part of ``error`` kept for going on with another signal after a failed step.
    second_tries: float = 0.1


def repeated_words(found: Column, width: int = 5) -> Column:
    """Words of the array ``found`` lying in a ``width``-word window that occurs twice or more.

    Windows are compared by a 64-bit hash.  Only texts with a repeated window
    are sorted, so the cost is linear for most and n log n for the rest.
    """

    def covered(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def again(rows: Column) -> Column:
            same = lambda row, j: F.coalesce(F.get(rows, j)["h"] == row["h"], F.lit(False))
            twice = F.filter(rows, lambda row, j: same(row, j - 1) | same(row, j + 1))
            starts = F.sort_array(F.transform(twice, lambda row: row["i"]))
            none = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
            add = lambda acc, s: F.struct(
                (acc["n"] + s + width - F.greatest(acc["end"], s)).alias("n"), (s + width).alias("end")
            )
            return F.aggregate(starts, none, add, lambda acc: acc["n"])

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(ranked, again))

    ahead = lambda i: [F.get(found, i + k) for k in range(1, width)]
    hashes = F.transform(found, lambda w, i: F.xxhash64(w, *ahead(i)))
    whole = F.slice(hashes, F.lit(1), F.size(found) - (width - 1))
    return F.when(F.size(found) < width, 0).otherwise(let(whole, covered)).cast("bigint")


def text_signals(text: Column) -> Column:
    """A struct of counts over the whole text; all 0 for null."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    # The characters counted take one byte each, so the text shrinks by one byte per match.
    count = lambda rest: (F.octet_length(text) - F.octet_length(rest)).cast("bigint")
    return let(
        F.struct(words(text).alias("words"), lines.alias("lines")),
        lambda t: F.struct(
            F.size(t["words"]).cast("bigint").alias("n_words"),
            F.char_length(F.array_join(t["words"], "")).cast("bigint").alias("word_chars"),
            count(F.regexp_replace(text, "[#*$%&|<>]+", "")).alias("n_symbols"),
            count(F.replace(text, F.lit("!"), F.lit(""))).alias("n_shouts"),
            (F.size(t["lines"]) - F.size(F.array_distinct(t["lines"]))).cast("bigint").alias("n_dup_lines"),
            F.size(t["lines"]).cast("bigint").alias("n_lines"),
            let(t["words"], lambda found: repeated_words(found)).alias("n_repeat_words"),
        ),
    )


def text_counts(text: Column) -> Column:
    """``text_signals`` as columns.

    They come out of a one-row generator: filters on them stay above it, so
    each text is read once, not once for every use of a count.
    """
    return F.inline(F.array(text_signals(text)))


def base_failed() -> Column:
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def stratum(lang: Column, risk: QualityRisk) -> Column:
    return F.when(lang.isin(*risk.languages), lang).otherwise("other")


def at_most(k: int, n: int, p: float) -> float:
    """Exact P(X <= k) for X ~ Binomial(n, p) if k is below n * p, otherwise 1."""
    if k >= n * p:
        return 1.0
    ways = math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    term = total = 1.0
    for i in range(k, 0, -1):
        term *= i * (1 - p) / ((n - i + 1) * p)
        total += term
        if term < 1e-17 * total:
            break
    return total * math.exp(ways + k * math.log(p) + (n - k) * math.log1p(-p))


#: Labelled documents by how many cutoffs each of their signals is above.
Cells = Counter[tuple[int, ...]]


def lowered(good: Cells, bad: Cells, risk: QualityRisk, first: float, later: float) -> tuple[dict[str, int], bool]:
    """The cutoffs of one language by signal, and whether every step passed.

    The signal that is above a cutoff in most low-quality documents comes first.
    Its cutoff goes down from the highest; steps that reject no further
    low-quality document are left out.  After a failed step the next signal
    follows.  Steps before any failure are tested at ``first``.  A failure can
    come at any step, so those after it share ``later`` between all steps at
    which it could have come.
    """
    cutoffs, n = sorted(risk.cutoffs), good.total()

    def above(cells: Cells, rule: tuple[int, ...]) -> int:
        return sum(count for at, count in cells.items() if any(a > r for a, r in zip(at, rule)))

    rule, caught, failures, level = (len(cutoffs),) * len(SIGNALS), 0, 0, first
    for s in sorted(range(len(SIGNALS)), key=lambda s: -sum(count for at, count in bad.items() if at[s])):
        for step in reversed(range(len(cutoffs))):
            tried = (*rule[:s], step, *rule[s + 1 :])
            more = above(bad, tried)
            if more == caught:
                continue
            if at_most(above(good, tried), n, risk.false_rejections) > level:
                failures += 1
                level = later / (2 * len(SIGNALS) * len(cutoffs)) ** failures
                break
            rule, caught = tried, more
    return {name: cutoffs[r] for name, r in zip(SIGNALS, rule) if r < len(cutoffs)}, not failures


def language_cutoffs(good: dict[str, Cells], bad: dict[str, Cells], risk: QualityRisk) -> dict[str, dict[str, int]]:
    """The cutoffs of each stratum.

    The strata share the error probability.  One that passes every step leaves
    its part to the others (Holm's method), and one with too few good documents
    for any test takes none.
    """
    most = (1 - risk.second_tries) * risk.error
    able = [s for s in sorted(good) if at_most(0, good[s].total(), risk.false_rejections) <= most]
    found, open_ = {}, len(able)
    while able:
        later = risk.second_tries * risk.error / len(able)
        found = {s: lowered(good[s], bad[s], risk, most / open_, later) for s in able}
        left = max(1, sum(not passed for _, passed in found.values()))
        if left == open_:
            break
        open_ = left
    return {s: cutoffs for s, (cutoffs, _) in found.items()}


def certified_cutoffs(labelled: DataFrame, risk: QualityRisk = QualityRisk()) -> dict[str, dict[str, int]]:
    """The cutoffs of each stratum by signal, from rows of stratum, quality and signals.

    The documents are counted by how many cutoffs each signal is above.  The
    number of counts read is limited by ``QualityRisk`` and not by the corpus.
    """
    levels = [sum(((F.col(s) > c).cast("int") for c in risk.cutoffs), F.lit(0)).alias(s) for s in SIGNALS]
    counts = labelled.filter("quality in (0, 1)").select("stratum", "quality", *levels)
    cells = {0: defaultdict(Counter), 1: defaultdict(Counter)}
    for row in counts.groupBy("stratum", "quality", *SIGNALS).count().collect():
        cells[row["quality"]][row["stratum"]][tuple(row[s] for s in SIGNALS)] = row["count"]
    return language_cutoffs(cells[1], cells[0], risk)


def rejected(cutoffs: dict[str, dict[str, int]]) -> Column:
    """Whether a row of stratum and signals is above a cutoff of its stratum."""
    verdict = F.lit(False)
    for name, signals in cutoffs.items():
        for signal, cutoff in signals.items():
            verdict = verdict | ((F.col("stratum") == name) & (F.col(signal) > cutoff))
    return verdict


def with_signals(docs: DataFrame, risk: QualityRisk) -> DataFrame:
    """doc_id, stratum, the counts and the signals of every document."""
    counted = docs.select("doc_id", stratum(F.col("lang"), risk).alias("stratum"), text_signals(F.col("text")).alias("__s"))
    flat = counted.select("doc_id", "stratum", "__s.*")
    return flat.select("*", *[F.expr(value).alias(name) for name, value in SIGNALS.items()])


def judge_documents(docs: DataFrame, labels: DataFrame, risk: QualityRisk = QualityRisk()) -> DataFrame:
    """Counts and verdict for every document.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (under 10 words, or over a fifth of them in repeated windows),
    kept, and the stratum.  Null and empty texts have no words and fail.
    ``labels`` has doc_id and quality (1 good, 0 low, null ignored).
    """
    measured = saved(with_signals(docs, risk), "quality")
    labelled = measured.filter(~base_failed()).join(labels.select("doc_id", "quality"), "doc_id")
    verdict = rejected(certified_cutoffs(labelled, risk))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed().alias("base_failed"), (~base_failed() & ~verdict).alias("kept"), "stratum",
    )


def judged_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality verdict on every stored document, with cutoffs from the stored labels."""
    return judge_documents(documents(spark, base_dir), spark.read.parquet(f"{base_dir}/labels.parquet"))


def good_documents(docs: DataFrame, labels: DataFrame, risk: QualityRisk = QualityRisk()) -> DataFrame:
    """``docs`` without those that the rules reject, all columns unchanged.

    Each row is judged where it is, so rows with equal or null ids are safe
    and no text is shuffled; the counts are made once for the labelled rows
    and once for the verdict.
    """
    ids = labels.select(F.col("doc_id").alias("__id"), "quality")
    known = docs.select("doc_id", "lang", "text").join(beside(ids), F.col("doc_id") == F.col("__id"))
    measured = known.select(
        "quality", stratum(F.col("lang"), risk).alias("stratum"), text_counts(F.col("text"))
    )
    labelled = measured.filter(~base_failed()).select("quality", "stratum", *[F.expr(v).alias(s) for s, v in SIGNALS.items()])
    verdict = rejected(certified_cutoffs(labelled, risk))
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("__row"),
        stratum(F.col("lang"), risk).alias("stratum"),
        text_counts(F.col("text")),
    )
    judged = rows.select("__row", "stratum", base_failed().alias("__failed"), *[F.expr(v).alias(s) for s, v in SIGNALS.items()])
    return judged.filter(~F.col("__failed") & ~verdict).select("__row.*")
