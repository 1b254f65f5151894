"""Filter out low-quality documents with a short-circuiting cascade of rules, using only Spark expressions.

Evaluation stops at the first rule that rejects a document, so rule order affects the cost of the job but
never which documents are kept. Each rule's runtime and rejections are profiled on a sample. The cascade
then greedily orders the rules by how many of the remaining documents they reject per unit of time.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoodreach.llm.corpus import WORD_PATTERN, select_id_and_text, let, text_or_empty

PHRASE_WORDS = 8
SAMPLE_DOCUMENTS = 1000

Metrics = Mapping[str, Column]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams of length ``PHRASE_WORDS`` that occur more than once."""
    starts = F.sequence(F.lit(0), F.size(words) - PHRASE_WORDS)

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(PHRASE_WORDS)]

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram["text"] == F.get(sorted_ngrams, i - 1)["text"]) | (
                ngram["text"] == F.get(sorted_ngrams, i + 1)["text"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        increments = F.transform(
            duplicate_starts,
            lambda start, i: F.least(
                F.lit(PHRASE_WORDS), start - F.get(duplicate_starts, i - 1)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    # If all hashes are distinct then so are the n-grams, which lets most documents skip the sort.
    n_hashes = F.size(
        F.array_distinct(
            F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
        )
    )
    ngrams = F.transform(
        starts,
        lambda start: F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        ),
    )
    return (
        F.when(F.size(words) <= PHRASE_WORDS, 0)
        .when(n_hashes > F.size(words) - PHRASE_WORDS, 0)
        .otherwise(
            let(let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words)
        )
    )


def _build_metrics(text: Column, words: Column) -> Metrics:
    """Build the text metrics available to rules. A metric is evaluated only when a rule that uses it is reached."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    return {
        "text": text,
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_letterless_words": F.size(
            F.filter(words, lambda word: ~word.rlike(r"\p{L}"))
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_dup_lines": let(
            lines,
            lambda all_lines: F.size(all_lines) - F.size(F.array_distinct(all_lines)),
        ),
        "n_bullet_lines": F.size(
            F.filter(
                lines, lambda line: F.left(F.ltrim(line), F.lit(1)).isin("-", "*", "•")
            )
        ),
        "n_ellipsis_lines": F.size(
            F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
        ),
    }


@dataclass(frozen=True)
class Rule:
    """A named predicate on a document's metrics. The document is rejected when the predicate is true."""

    name: str
    rejects: Callable[[Metrics], Column]


def max_percent_rule(
    name: str, numerator: str, denominator: str, max_percent: float
) -> Rule:
    """Build a rule that rejects a document whose ``numerator`` metric exceeds ``max_percent`` of its ``denominator`` metric."""
    return Rule(
        name,
        lambda metrics: metrics[numerator].cast("bigint") * 100
        > metrics[denominator].cast("bigint") * max_percent,
    )


# Minimum quality requirements that apply to any corpus.
BASE_RULES = (
    Rule("too_few_words", lambda metrics: metrics["n_words"] < 20),
    max_percent_rule("repeated_phrases", "n_repeat_words", "n_words", 30),
)

# Based on Rae et al., "Scaling Language Models", 2021, appendix A, excluding the English-specific rules.
RULES = (
    *BASE_RULES,
    Rule(
        "short_words", lambda metrics: metrics["word_chars"] < 3.0 * metrics["n_words"]
    ),
    Rule(
        "long_words", lambda metrics: metrics["word_chars"] > 10.0 * metrics["n_words"]
    ),
    max_percent_rule("symbols", "n_symbols", "n_words", 10),
    max_percent_rule("shouting", "n_capitals", "word_chars", 30),
    max_percent_rule("few_letters", "n_letterless_words", "n_words", 30),
    max_percent_rule("repeated_lines", "n_dup_lines", "n_lines", 50),
    max_percent_rule("bullet_list", "n_bullet_lines", "n_lines", 90),
    max_percent_rule("cut_off_lines", "n_ellipsis_lines", "n_lines", 30),
)


def fails_any(rules: Sequence[Rule], metrics: Metrics | DataFrame) -> Column:
    return reduce(or_, (rule.rejects(metrics) for rule in rules), F.lit(False))


def _evaluate_with_metrics(
    report: Sequence[str], func: Callable[[Metrics], Column]
) -> Column:
    """Apply ``func`` to the row's metrics, computing those named in ``report`` once up front."""

    def evaluate(words: Column) -> Column:
        metrics = _build_metrics(text_or_empty(), words)
        if not report:
            return func(metrics)
        precomputed = F.struct(
            *[metrics[name].cast("bigint").alias(name) for name in report]
        )
        return let(
            precomputed,
            lambda values: func({**metrics, **{name: values[name] for name in report}}),
        )

    return let(F.regexp_extract_all(text_or_empty(), F.lit(WORD_PATTERN), 0), evaluate)


@dataclass(frozen=True)
class RuleProfile:
    """Runtime and rejection statistics for a set of rules, measured on a sample.

    ``nanoseconds`` holds each rule's total runtime. ``outcomes`` counts documents by the set of
    indices of the rules that rejected them.
    """

    rules: Sequence[Rule]
    nanoseconds: Sequence[int]
    outcomes: Mapping[frozenset[int], int]

    def cascade(self) -> list[Rule]:
        """Order the rules greedily by most rejections per unit cost, counting only documents that pass the earlier rules."""
        pending, remaining_outcomes, ordered_rules = (
            list(range(len(self.rules))),
            self.outcomes,
            [],
        )

        def score_rule(rule_index: int) -> tuple[float, int]:
            cost = max(self.nanoseconds[rule_index], 1)
            return (
                sum(
                    n
                    for failed_rules, n in remaining_outcomes.items()
                    if rule_index in failed_rules
                )
                / cost,
                -cost,
            )

        while pending:
            best_index = max(pending, key=score_rule)
            pending.remove(best_index)
            ordered_rules.append(self.rules[best_index])
            remaining_outcomes = {
                failed_rules: n
                for failed_rules, n in remaining_outcomes.items()
                if best_index not in failed_rules
            }
        return ordered_rules


def profile_rules(
    documents: DataFrame,
    rules: Sequence[Rule],
    sample_size: int = SAMPLE_DOCUMENTS,
    report: Sequence[str] = (),
) -> RuleProfile:
    """Run every rule on about ``sample_size`` documents, timing each rule on the executors."""

    def time_rules(metrics: Metrics) -> Column:
        def now(name: str) -> Column:
            return (
                F.reflect(F.lit("java.lang.System"), F.lit("nanoTime"))
                .cast("bigint")
                .alias(name)
            )

        return F.array(
            *[
                F.struct(
                    now("began"), rule.rejects(metrics).alias("rejects"), now("ended")
                )
                for rule in rules
            ]
        )

    if not rules:
        return RuleProfile(rules, [], {})
    sample = select_id_and_text(documents).sample(
        min(1.0, sample_size / max(documents.count(), 1)), seed=0
    )
    durations = [
        F.expr(f"sum(trials[{i}].ended - trials[{i}].began)") for i in range(len(rules))
    ]
    outcomes = (
        sample.select(_evaluate_with_metrics(report, time_rules).alias("trials"))
        .groupBy(F.col("trials.rejects").alias("verdicts"))
        .agg(F.count("*").alias("documents"), F.array(*durations).alias("nanoseconds"))
        .collect()
    )
    return RuleProfile(
        rules,
        [sum(row.nanoseconds[i] for row in outcomes) for i in range(len(rules))],
        {
            frozenset(
                i for i, rejected in enumerate(row.verdicts) if rejected
            ): row.documents
            for row in outcomes
        },
    )


def _first_failed_rule(cascade: Sequence[Rule], metrics: Metrics) -> Column:
    return F.coalesce(
        *[F.when(rule.rejects(metrics), rule.name) for rule in cascade],
        F.lit(None).cast("string"),
    )


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_size: int = SAMPLE_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, the metrics named in ``report``, ``rejected_by`` and ``kept`` for every row.

    ``rejected_by`` is the first failed rule, or null. When several rules fail, it depends on the profiled
    rule order; ``kept`` does not. Each row is evaluated on its text alone, so null and duplicate
    ids have no effect. A null or empty text has no words and is rejected.
    """
    cascade = profile_rules(documents, rules, sample_size, report).cascade()

    def build_result(metrics: Metrics) -> Column:
        report_columns = [metrics[name].alias(name) for name in report]
        return F.array(
            F.struct(
                *report_columns,
                _first_failed_rule(cascade, metrics).alias("rejected_by"),
            )
        )

    results = select_id_and_text(documents).select(
        "doc_id", F.inline(_evaluate_with_metrics(report, build_result))
    )
    return results.withColumn("kept", F.col("rejected_by").isNull())


def drop_low_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    sample_size: int = SAMPLE_DOCUMENTS,
) -> DataFrame:
    """Return the rows that no rule rejects, preserving all columns. The filter requires no shuffle."""
    cascade = profile_rules(documents, rules, sample_size).cascade()
    return documents.filter(
        _evaluate_with_metrics(
            (), lambda metrics: _first_failed_rule(cascade, metrics).isNull()
        )
    )
