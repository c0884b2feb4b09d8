"""Data-quality rules given as a table: checked, compiled to column expressions and applied together.

A rule asks one thing of one column:

* ``not_null``: a value is present;
* ``above``, ``at_most``: a finite amount above, or not above, a bound;
* ``one_of``: the text is in a list;
* ``unique``: no other message has the same text.

A NULL value fails every kind. Rules that can't be run are reported as invalid and hold nothing back.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = {
    "not_null": T.DataType,
    "above": T.FractionalType,
    "at_most": T.FractionalType,
    "one_of": T.StringType,
    "unique": T.StringType,
}

#: Rules whose failures share one integer.
WORD_BITS = 63


@dataclass(frozen=True)
class Rule:
    """One row of a rule table."""

    rule_id: int
    kind: str
    column_name: str
    bound: float | None = None
    allowed: Sequence[str | None] | None = None
    blocking: bool | None = None

    def is_valid(self, schema: T.StructType) -> bool:
        """Whether the rule can be run on columns of this schema."""
        types = {f.name: f.dataType for f in schema.fields}
        if self.kind not in KINDS or not isinstance(types.get(self.column_name), KINDS[self.kind]):
            return False
        if self.kind in ("above", "at_most"):
            return self.bound is not None and not math.isnan(self.bound)
        return self.kind != "one_of" or self.allowed is not None

    def fails(self) -> Column:
        """Whether a row breaks the rule; never NULL. `unique` looks at the mark that `mark_repeats` adds."""
        value = F.col(self.column_name)
        if self.kind == "not_null":
            return value.isNull()
        if self.kind == "unique":
            return value.isNull() | F.col(_mark(self.column_name)).isNotNull()
        if self.kind == "one_of":
            holds = value.isin(sorted({a for a in self.allowed if a is not None})) if self.allowed else F.lit(False)
        else:
            finite = F.abs(value) < float("inf")  # Spark orders NaN above infinity
            holds = finite & (value > self.bound if self.kind == "above" else value <= self.bound)
        return ~F.coalesce(holds, F.lit(False))


def _mark(column: str) -> str:
    return f"__repeated_{column}"


def read_rules(table: DataFrame) -> list[Rule]:
    """The rules of a table, by id. A rule set is configuration, so it fits the driver however large the data."""
    rows = table.select("rule_id", "kind", "column_name", "bound", "allowed", "blocking").collect()
    return sorted((Rule(*row) for row in rows), key=lambda rule: rule.rule_id)


def repeated_values(df: DataFrame, column: str, message_col: str = "message_id") -> DataFrame:
    """The values of `column` that occur in several messages.

    They are found by a grouping that folds copies before the shuffle, and written once to the checkpoint folder.
    """
    values = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias(_mark(column)))
    spread = values.agg(F.min(message_col).alias("lo"), F.max(message_col).alias("hi"))
    return spread.where("lo < hi").select(_mark(column)).checkpoint()


def mark_repeats(df: DataFrame, repeated: Mapping[str, DataFrame]) -> DataFrame:
    """Add a mark to rows whose value in a column is among its `repeated` ones. Adaptive execution splits hot values."""
    for column, values in repeated.items():
        df = df.join(values, F.col(column) == F.col(_mark(column)), "left")
    return df


@dataclass(frozen=True)
class CheckedRows:
    """A table with its rules applied. All results come from the same expressions over each row."""

    rules: tuple[Rule, ...]
    invalid: tuple[Rule, ...]
    table: DataFrame
    repeated: Mapping[str, DataFrame]

    @property
    def rows(self) -> DataFrame:
        """The table with the marks that `unique` rules look at."""
        return mark_repeats(self.table, self.repeated)

    def _blocked(self) -> Column:
        blocked = F.lit(False)
        for rule in self.rules:
            if rule.blocking:
                blocked = blocked | rule.fails()
        return blocked

    def _bits(self, word: int, unique: bool) -> Column:
        """One bit for each failed rule among the `word`-th few, of those that are `unique` rules or of the others."""
        bits = F.lit(0).cast("long")
        for k, rule in enumerate(self.rules[word * WORD_BITS : (word + 1) * WORD_BITS]):
            if (rule.kind == "unique") == unique:
                bits = bits.bitwiseOR(F.when(rule.fails(), F.lit(1 << k).cast("long")).otherwise(F.lit(0).cast("long")))
        return bits

    def passed(self) -> DataFrame:
        """Rows that no blocking rule holds back."""
        return self.rows.where(~self._blocked()).select(*self.table.columns)

    def quarantined(self) -> DataFrame:
        """Rows that fail a blocking rule, with `failed_rules`: the ids of all rules they fail."""
        failed = F.array_compact(F.array(*[F.when(r.fails(), F.lit(r.rule_id).cast("long")) for r in self.rules]))
        return self.rows.where(self._blocked()).select(*self.table.columns, failed.cast("array<long>").alias("failed_rules"))

    def report(self, id_col: str = "transaction_id") -> DataFrame:
        """One row per rule: rule_id, status (invalid, failed or passed), failed_rows and failed_ids.

        The failed rules of a row are held as bits of a few integers, which take the place of its other columns. Rows are
        counted per combination of failed rules and, in the same pass, gathered per id; both are folded before the shuffle.
        """
        words = [f"__failed_{i}" for i in range(0, len(self.rules), WORD_BITS)]
        at_once = self.table.select(
            *sorted({id_col, *self.repeated}), *[self._bits(i, unique=False).alias(w) for i, w in enumerate(words)]
        )
        judged = mark_repeats(at_once, self.repeated).select(
            F.col(id_col).alias("__id"), *[F.col(w).bitwiseOR(self._bits(i, unique=True)).alias(w) for i, w in enumerate(words)]
        )
        groups = judged.groupingSets([["__id"], words], "__id", *words).agg(
            (F.grouping("__id") == 0).alias("__is_id"), F.count("*").alias("__rows"), *[F.bit_or(w).alias(f"{w}_any") for w in words]
        )
        names = [f"__rule_{i}" for i in range(len(self.rules))]
        fails = [F.col(f"{words[i // WORD_BITS]}_any").bitwiseAND(F.lit(1 << i % WORD_BITS)) != 0 for i in range(len(names))]
        totals = groups.agg(
            F.lit(1),
            *[F.coalesce(F.sum(F.when(~F.col("__is_id") & f, F.col("__rows"))), F.lit(0)).alias(n) for f, n in zip(fails, names, strict=True)],
            *[F.count_if(F.col("__is_id") & F.col("__id").isNotNull() & f).alias(f"{n}_ids") for f, n in zip(fails, names, strict=True)],
        )

        def line(rule: Rule, status: Column, rows: Column, ids: Column) -> Column:
            return F.struct(
                F.lit(rule.rule_id).cast("long").alias("rule_id"),
                status.alias("status"),
                rows.cast("long").alias("failed_rows"),
                ids.cast("long").alias("failed_ids"),
            )

        lines = [
            line(r, F.when(F.col(n) > 0, "failed").otherwise("passed"), F.col(n), F.col(f"{n}_ids"))
            for r, n in zip(self.rules, names, strict=True)
        ]
        lines += [line(r, F.lit("invalid"), F.lit(None), F.lit(None)) for r in self.invalid]
        empty = "array<struct<rule_id: long, status: string, failed_rows: long, failed_ids: long>>"
        return totals.select(F.inline(F.array(*lines) if lines else F.array().cast(empty)))


def check_rules(df: DataFrame, rules: Sequence[Rule]) -> CheckedRows:
    """Apply a rule set to a table. Each rule is judged on its own, on all rows."""
    valid = tuple(r for r in rules if r.is_valid(df.schema))
    repeated = {c: repeated_values(df, c) for c in sorted({r.column_name for r in valid if r.kind == "unique"})}
    return CheckedRows(valid, tuple(r for r in rules if r not in valid), df, repeated)
