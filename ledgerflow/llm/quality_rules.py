"""Quality rules learned as a decision list and applied as one Spark conditional expression.

Sequential covering: grow a conjunction of thresholds that picks out
low-quality documents, prune it on held-back rows, set the covered rows aside
and start again. Only Spark aggregates touch the rows; the driver sees
histograms of a fixed size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.columns import id_and_text, staged
from ledgerflow.llm.learning import training_sample
from ledgerflow.llm.text_statistics import add_counts

#: A text below this many words, or with over half its words in repeated windows, is rejected at once.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Labelled documents of either quality that `keep_good` learns from.
SAMPLE_PER_LABEL = 20_000


@dataclass(frozen=True)
class Condition:
    """One threshold on one feature."""

    feature: str
    above: bool
    threshold: float

    def holds(self, values: Column) -> Column:
        value = values[self.feature]
        return value > F.lit(self.threshold) if self.above else value <= F.lit(self.threshold)


@dataclass(frozen=True)
class DecisionList:
    """Ordered conjunctions; a document that meets any of them is rejected."""

    rules: tuple[tuple[Condition, ...], ...]

    def keeps(self, values: Column) -> Column:
        """The list as one ``CASE WHEN ... THEN false ... ELSE true`` over a struct of features."""
        verdict = None
        for rule in self.rules:
            met = _all_hold(rule, values)
            verdict = F.when(met, False) if verdict is None else verdict.when(met, False)
        return F.lit(True) if verdict is None else verdict.otherwise(True)


def _all_hold(rule: tuple[Condition, ...], values: Column) -> Column:
    met = F.lit(True)
    for condition in rule:
        met = met & condition.holds(values)
    return met


def features(counts: Column) -> Column:
    """Length-free shares for the rules, from a struct made by `add_counts`."""
    words = F.greatest(counts["n_words"], F.lit(1)).cast("double")
    chars = F.greatest(counts["word_chars"], F.lit(1)).cast("double")
    return F.struct(
        (counts["word_chars"] / words).alias("word_length"),
        (counts["n_symbols"] / chars).alias("symbol_share"),
        (counts["n_dup_lines"] / words).alias("dup_line_share"),
        (counts["n_repeat_words"] / words).alias("repeat_share"),
        (counts["n_upper"] / chars).alias("upper_share"),
        (counts["n_marks"] / words).alias("mark_share"),
    )


def fails_base(counts: Column) -> Column:
    """Whether the fixed limits on length and repetition already reject a text."""
    return (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )


def learn(
    examples: DataFrame,
    max_rules: int = 8,
    max_conditions: int = 4,
    cuts: int = 40,
    min_precision: float = 0.97,
    min_cover: int = 5,
) -> DecisionList:
    """Learn a decision list from columns `values` (struct of doubles), `low` (boolean) and `doc_id`.

    Two thirds of the rows grow rules, the rest prune and accept them: a rule
    stays only if at least `min_precision` of what it covers there is low
    quality. No rows, or none of low quality, give an empty list.
    """
    examples = staged(examples.select("doc_id", "values", "low"), "examples")
    names = examples.schema["values"].dataType.fieldNames()
    shares = [i / cuts for i in range(1, cuts)]
    found = examples.agg(
        *[F.percentile_approx(F.when(F.col("low"), F.col("values")[n]), shares, 1000).alias(f"low_{n}") for n in names],
        *[F.percentile_approx(F.col("values")[n], shares, 1000).alias(f"all_{n}") for n in names],
    ).first()
    thresholds = {n: sorted({*(found[f"low_{n}"] or []), *(found[f"all_{n}"] or [])}) for n in names}

    # A row keeps, for each feature, how many thresholds lie below its value.
    bins = [
        F.struct(F.lit(n).alias("feature"), _bin(F.col("values")[n], thresholds[n]).alias("bin")) for n in names
    ]
    prune = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    rows = staged(examples.select("values", "low", prune.alias("prune"), F.array(*bins).alias("bins")), "rules")

    rules: list[tuple[Condition, ...]] = []
    while len(rules) < max_rules:
        left = rows.where(DecisionList(tuple(rules)).keeps(F.col("values")))
        rule = _grow(left.where(~F.col("prune")), thresholds, max_conditions)
        rule = _prune(left.where("prune"), rule, min_precision, min_cover)
        if not rule:
            break
        rules.append(rule)
    return DecisionList(tuple(rules))


def _bin(value: Column, thresholds: list[float]) -> Column:
    return F.size(F.filter(F.array(*map(F.lit, thresholds)).cast("array<double>"), lambda cut: cut < value))


def _grow(rows: DataFrame, thresholds: dict[str, list[float]], max_conditions: int) -> tuple[Condition, ...]:
    """Add the threshold with the largest information gain until nothing good is covered."""
    rule: tuple[Condition, ...] = ()
    while len(rule) < max_conditions:
        table = (
            rows.where(_all_hold(rule, F.col("values")))
            .select("low", F.explode("bins").alias("b"))
            .groupBy("b.feature", "b.bin")
            .agg(F.count_if("low").alias("low"), F.count_if(~F.col("low")).alias("good"))
            .collect()
        )
        best = _best_threshold(table, thresholds)
        if best is None or best in rule:
            break
        rule = (*rule, best)
    return rule


def _best_threshold(table: list, thresholds: dict[str, list[float]]) -> Condition | None:
    best, best_gain = None, 1e-9
    for feature, cuts in thresholds.items():
        own = sorted((r["bin"], r["low"], r["good"]) for r in table if r["feature"] == feature)
        low, good = sum(r[1] for r in own), sum(r[2] for r in own)
        if not low or not good:
            return None
        before = math.log2(low / (low + good))
        for k, cut in enumerate(cuts):
            low_under = sum(r[1] for r in own if r[0] <= k)
            good_under = sum(r[2] for r in own if r[0] <= k)
            for above, p, n in ((True, low - low_under, good - good_under), (False, low_under, good_under)):
                gain = p * (math.log2(p / (p + n)) - before) if p else 0.0
                # On equal gain, the cut that rejects less.
                if gain > best_gain or above and best and best.feature == feature and best.above and gain == best_gain:
                    best, best_gain = Condition(feature, above, cut), gain
    return best


def _prune(rows: DataFrame, rule: tuple[Condition, ...], min_precision: float, min_cover: int) -> tuple[Condition, ...]:
    """The beginning of the rule that is worth most on held-back rows; empty if none is precise enough."""
    if not rule:
        return ()
    sums = []
    for k in range(1, len(rule) + 1):
        met = _all_hold(rule[:k], F.col("values"))
        sums += [F.count_if(met & F.col("low")), F.count_if(met & ~F.col("low"))]
    counts = rows.agg(*sums).first()
    best: tuple[float, int] = (0.0, 0)
    for k in range(1, len(rule) + 1):
        low, good = counts[2 * k - 2], counts[2 * k - 1]
        if low >= min_cover and low / (low + good) >= min_precision:
            best = max(best, (low - good / (1 - min_precision + 1e-9) * 0.5, k))
    return rule[: best[1]]


def _marks(labels: DataFrame) -> DataFrame:
    """Rows (doc_id, low); a document with several labels counts as low if any is 0."""
    marks = labels.where("quality is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    return marks.agg((F.min("quality") == 0).alias("low"))


def labelled(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Join rows of (doc_id, values) with their quality label."""
    return scored.join(_marks(labels), "doc_id").select("doc_id", "values", "low")


def judge(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count, learn and decide: one row (doc_id, counts, base_failed, kept) per document.

    `labels` holds doc_id and quality (0 is low). A null text counts as empty and
    fails the base limits, as does any text under 50 words. Repeated rows are
    each judged. Without labels the base limits decide alone.
    """
    counted = staged(
        add_counts(id_and_text(docs, id_col, text_col), "text").select("doc_id", "counts"), "text-counts"
    )
    rules = _learn_from(counted, labels)
    failed = fails_base(F.col("counts"))
    return counted.select(
        "doc_id", "counts", failed.alias("base_failed"), (~failed & rules.keeps(features(F.col("counts")))).alias("kept")
    )


def keep_good(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", per_label: int = SAMPLE_PER_LABEL
) -> DataFrame:
    """The documents that pass, with all their columns unchanged.

    The rules are learned from at most about `per_label` documents of either quality, whose ids are few enough to
    be sent to every task. The verdict is an expression over each row, so texts are never shuffled. Null and empty texts
    go, as they fail the base limits; repeated rows stay or go together.
    """
    sample = staged(training_sample(_marks(labels), "low", per_label), "sample-ids")
    examples = id_and_text(docs, id_col, text_col).join(sample, "doc_id", "left_semi")
    counted = add_counts(examples, "text").select("doc_id", "counts")
    rules = _learn_from(counted, labels)
    row = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    judged = add_counts(row, "text").where(
        ~fails_base(F.col("counts")) & rules.keeps(features(F.col("counts")))
    )
    return judged.select("row.*")


def _learn_from(counted: DataFrame, labels: DataFrame) -> DecisionList:
    """Rules for what the base limits let through."""
    passed = counted.where(~fails_base(F.col("counts")))
    return learn(labelled(passed.select("doc_id", features(F.col("counts")).alias("values")), labels))
