"""Document quality by weak supervision.

Simple rules each vote that a text is good or bad, or abstain. How often the
rules agree over the whole corpus tells how accurate each one is:
expectation-maximisation estimates, without labels, how each rule votes on good
and on bad texts. A text stays if its votes make it more likely good than bad,
so one odd measure alone doesn't remove it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitals.llm.columns import as_row, let, words_of
from vitals.llm.tables import stored

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_measures(text: Column, window: int = 8) -> Column:
    """A struct of counts over one text; a null text counts as empty.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words inside a run of ``window`` words that the text
    has more than once), ``n_upper`` (capital letters) and
    ``n_marks`` (characters other than letters, digits and white space).
    """
    text = F.coalesce(text, F.lit(""))

    def measure(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        counts = {
            "n_words": F.size(words),
            "word_chars": F.char_length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
            "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
            "n_repeat_words": _repeated_words(words, window),
            "n_upper": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_marks": F.char_length(F.regexp_replace(text, r"[\p{L}\p{N}\s]+", "")),
        }
        return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))

    return let(words_of(text), measure)


def _joined(runs: Column, step: int) -> Column:
    """Each hash joined with the one ``step`` places on."""
    return let(runs, lambda r: F.transform(r, lambda x, i: F.xxhash64(x, F.get(r, i + step))))


def _repeated_words(words: Column, window: int) -> Column:
    """Words covered by windows that occur twice or more. ``window`` is a power of two.

    The hash of a run of words joins those of its two halves, so it takes a
    few steps per word. Runs cut off by the end of the text are shorter, and
    therefore equal no other run.
    """
    runs, step = words, 1
    while step < window:
        runs, step = _joined(runs, step), step * 2

    def covered(found: Column) -> Column:
        placed = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(placed, lambda s: F.transform(s, lambda x, i: F.when((x.h == F.get(s, i - 1).h) | (x.h == F.get(s, i + 1).h), x.i)))
        start = F.struct(F.lit(-window).alias("last"), F.lit(0).cast("long").alias("words"))
        step = lambda a, i: F.struct(i.alias("last"), (a.words + F.least(F.lit(window), i - a.last)).alias("words"))
        return F.aggregate(F.array_sort(F.array_compact(again)), start, step, lambda a: a.words)

    return let(runs, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(F.lit(0).cast("long")))


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with its measures in one added struct column, ``_quality``."""
    return docs.withColumn("_quality", text_measures(F.col("text").cast("string")))


def _vote(bad: Column, good: Column | None = None) -> Column:
    return F.when(bad, -1).when(F.lit(False) if good is None else good, 1).otherwise(0)


def rule_votes() -> dict[str, Column]:
    """The rules: -1 votes bad, 1 votes good, 0 abstains. A text without words gets no vote."""
    q = F.col("_quality")
    words = F.greatest(q.n_words, F.lit(1))
    share = lambda part: F.coalesce(part, F.lit(0)) / words
    votes = {
        "symbols": _vote(share(q.n_symbols) > 0.1),
        "marks": _vote(share(q.n_marks) > 0.5, share(q.n_marks).between(0.03, 0.35)),
        "repeated_runs": _vote(share(q.n_repeat_words) > 0.2),
        "capitals": _vote(q.n_upper > 0.3 * q.word_chars),
        "word_length": _vote((q.word_chars < 2 * words) | (q.word_chars > 15 * words)),
        "repeated_lines": _vote(q.n_dup_lines * 20 > words),
    }
    return {name: F.when(q.n_words > 0, vote).otherwise(0) for name, vote in votes.items()}


def fit_votes(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50, good_share: float = 0.8) -> tuple[float, list[dict[int, float]]]:
    """How votes speak for a good text, from how often each pattern of votes occurs.

    Expectation-maximisation with votes independent given the class, from rules
    that start as right four times in five. Returns the log-odds of a good text
    and, for each rule, the log-odds that each of its votes adds. A rule's bad
    vote never speaks for a text, nor its good vote or its silence against one.
    """
    n_rules = len(patterns[0][0]) if patterns else 0
    base, weights = math.log(good_share / (1 - good_share)), [{-1: -math.log(4), 0: 0.0, 1: math.log(4)} for _ in range(n_rules)]
    total = sum(n for _, n in patterns)
    for _ in range(rounds if total else 0):
        good = [n / (1 + math.exp(-max(-500.0, min(500.0, base + sum(w[v] for w, v in zip(weights, votes)))))) for votes, n in patterns]
        all_good = sum(good)
        base = math.log((all_good + 1) / (total - all_good + 1))
        for i, w in enumerate(weights):
            for v in w:
                of_good = sum(g for (votes, _), g in zip(patterns, good) if votes[i] == v)
                of_bad = sum(n - g for (votes, n), g in zip(patterns, good) if votes[i] == v)
                odds = math.log((of_good + 1) / (all_good + 3)) - math.log((of_bad + 1) / (total - all_good + 3))
                w[v] = min(odds, 0.0) if v < 0 else max(odds, 0.0)
    return base, weights


def good_odds(measures: DataFrame) -> Column:
    """The log-odds that a text is good, given its votes, with the rules' weights estimated on ``measures``.

    The votes of all texts are counted by pattern. There are at most three to
    the power of the number of rules, and those counts are all that the
    estimate needs.
    """
    votes = rule_votes()
    patterns = measures.select(*(v.alias(name) for name, v in votes.items())).groupBy(*votes).count().collect()
    base, weights = fit_votes([(tuple(r[:-1]), r[-1]) for r in sorted(patterns)])
    odds = F.lit(base)
    for vote, w in zip(votes.values(), weights):
        odds += F.when(vote < 0, w[-1]).when(vote > 0, w[1]).otherwise(w[0])
    return odds


def base_failed() -> Column:
    """Texts too short or too repetitive to use, whatever the rules say."""
    q = F.col("_quality")
    return (q.n_words < 20) | (100 * q.n_repeat_words > 30 * q.n_words)


def quality_report(docs: DataFrame) -> DataFrame:
    """Per document its measures and whether it should stay.

    Returns one row per row of ``docs``: ``doc_id``, the counts that
    ``text_measures`` describes, ``base_failed`` (too short or too repetitive),
    ``kept`` (the basic limits hold and the votes make a good text likelier) and
    ``probability`` (of a good text). A null or empty text fails. Repeated rows
    count each time, other columns are left out, and an empty table stays empty.
    Each text is read once; votes and verdicts come from the stored counts.
    """
    measures = stored(measured(docs.select("doc_id", "text")).select("doc_id", "_quality"), "quality")
    odds = good_odds(measures)
    return measures.select(
        "doc_id",
        *(F.col("_quality")[name].alias(name) for name in MEASURES),
        base_failed().alias("base_failed"),
        (~base_failed() & (odds >= 0)).alias("kept"),
        (1 / (1 + F.exp(-odds))).alias("probability"),
    )


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose texts ``quality_report`` would keep, with their columns unchanged.

    Texts are measured again instead of joined to their verdicts, so the rows
    need no shuffle and no key.
    """
    odds = good_odds(measured(docs.select("text")))
    return measured(docs.select(as_row(docs), "text")).where(~base_failed() & (odds >= 0)).select("row.*")
