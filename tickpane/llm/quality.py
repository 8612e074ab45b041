"""Quality filtering by weak supervision (Dawid and Skene, 1979; Ratner et al., 2016).

Each rule labels a document good or bad, or abstains. Rule accuracies are estimated from the agreement between
rules, without ground-truth labels. The votes are then combined into a probability, so a single failed rule
does not reject a document that the other rules label good.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GOOD, ABSTAIN, BAD = 1, 0, -1
# Limits the vote patterns collected to the driver during fitting to 3 ** 12.
MAX_RULES = 12
# Prior accuracy of each rule, and the weight of that prior as a pseudo-count of documents.
PRESUMED_ACCURACY, PRESUMED_VOTES = 0.8, 10


@dataclass(frozen=True)
class Rule:
    """A labelling function defined by two SQL conditions on text statistics. ``bad`` takes precedence over ``good``."""

    name: str
    bad: str
    good: str = "false"

    def vote(self) -> Column:
        """Return a column of ``BAD``, ``GOOD`` or, if neither condition is true, ``ABSTAIN``."""
        return (
            F.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


# Only rules that detect natural prose vote GOOD, since the absence of one kind of defect says nothing about the
# others. These votes also require a minimum amount of non-repeated text.
_ENOUGH_WORDS_CONDITION = "n_words - 2 * n_repeat_words >= 20"
PROSE_RULES = (
    Rule("word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule("symbols", "n_symbols >= 0.1 * n_words"),
    Rule("capitals", "n_upper_words >= 0.3 * n_words"),
    Rule("letter_words", "n_letter_words <= 0.8 * n_words"),
    Rule("top_word", "n_top_word >= 0.2 * n_words"),
    Rule("repeated_phrases", "n_repeat_words >= 0.4 * n_words"),
    Rule("repeated_lines", "n_dup_lines >= 0.3 * n_lines"),
    Rule(
        "punctuation",
        bad="n_punctuation NOT BETWEEN 0.02 * n_words AND 0.5 * n_words",
        good=f"{_ENOUGH_WORDS_CONDITION} AND n_punctuation BETWEEN 0.05 * n_words AND 0.35 * n_words",
    ),
    Rule(
        "function_words",
        bad="n_short_words NOT BETWEEN 0.1 * n_words AND 0.8 * n_words",
        good=f"{_ENOUGH_WORDS_CONDITION} AND n_short_words BETWEEN 0.15 * n_words AND 0.65 * n_words",
    ),
    Rule(
        "variety",
        bad="n_distinct_words <= pow(n_words, 0.65)",
        good=f"{_ENOUGH_WORDS_CONDITION} AND n_distinct_words BETWEEN pow(n_words, 0.8) AND pow(n_words, 0.98)",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability that a document is good, and each rule's accuracy when it does not abstain."""

    rules: tuple[Rule, ...]
    prior: float
    accuracies: tuple[float, ...]

    def probability(self) -> Column:
        """Return the posterior probability that a document is good, given its text statistics."""
        weighted_votes = (
            rule.vote() * float(_logit(accuracy))
            for rule, accuracy in zip(self.rules, self.accuracies)
        )
        return 1 / (1 + F.exp(-sum(weighted_votes, F.lit(float(_logit(self.prior))))))


def fit_label_model(
    doc_stats: DataFrame, rules: Sequence[Rule] = PROSE_RULES
) -> LabelModel:
    """Estimate rule accuracies from their votes on all documents. Falls back to the priors for empty input.

    ``doc_stats`` must have the columns the rules use; see :func:`tickpane.llm.text_statistics.with_text_statistics`.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"between 1 and {MAX_RULES} rules are needed")
    pattern_counts = (
        doc_stats.groupBy(*(rule.vote().alias(rule.name) for rule in rules))
        .count()
        .toArrow()
    )
    *votes, counts = (column.to_numpy() for column in pattern_counts.columns)
    prior, accuracies = estimate_accuracies(np.column_stack(votes), counts)
    return LabelModel(tuple(rules), prior, tuple(accuracies.tolist()))


def score_quality(
    doc_stats: DataFrame, model: LabelModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``quality`` (the probability of being good), ``failed_rules`` and ``kept`` (``quality >= threshold``)."""
    failed_rules = F.array(
        *(F.when(rule.vote() == BAD, rule.name) for rule in model.rules)
    )
    scored = doc_stats.withColumns(
        {"quality": model.probability(), "failed_rules": F.array_compact(failed_rules)}
    )
    return scored.withColumn("kept", F.col("quality") >= threshold)


def estimate_accuracies(
    votes: np.ndarray,
    counts: np.ndarray,
    max_iterations: int = 500,
    tolerance: float = 1e-9,
) -> tuple[float, np.ndarray]:
    """Run expectation-maximisation over vote patterns and their counts. Return the class prior and rule accuracies."""
    good_votes = (votes == GOOD).astype(float)
    bad_votes = (votes == BAD).astype(float)
    n_votes = counts @ (good_votes + bad_votes)
    prior = 0.5
    accuracies = np.full(votes.shape[1], PRESUMED_ACCURACY)
    for _ in range(max_iterations):
        expected_good = counts / (
            1 + np.exp(-_logit(prior) - votes @ _logit(accuracies))
        )
        n_correct = expected_good @ good_votes + (counts - expected_good) @ bad_votes
        prev_accuracies = accuracies
        prior = (expected_good.sum() + PRESUMED_VOTES / 2) / (
            counts.sum() + PRESUMED_VOTES
        )
        # Clamp at 0.5 so that a worse-than-chance rule is ignored rather than inverted.
        accuracies = np.maximum(
            (n_correct + PRESUMED_ACCURACY * PRESUMED_VOTES)
            / (n_votes + PRESUMED_VOTES),
            0.5,
        )
        if np.abs(accuracies - prev_accuracies).max() < tolerance:
            break
    return float(prior), accuracies


def _logit(probability: float | np.ndarray) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)
