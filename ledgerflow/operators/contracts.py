"""Schema contract: hold a table to its declared columns and types, and its rows to the required ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.schemas import REQUIRED_BRONZE_COLUMNS


def _required(required) -> list[str]:
    if isinstance(required, T.StructType):
        return [f.name for f in required.fields if not f.nullable]
    return list(required)


def check_required(df: DataFrame, required: Sequence[str] | T.StructType = REQUIRED_BRONZE_COLUMNS) -> DataFrame:
    """Add `violations` (the required columns that are NULL, in declared order,
    empty when none) and `accepted` (no violations). One row per input row.
    `required` is a list of column names or a declared schema, whose
    non-nullable fields are the required ones.

    Values are not otherwise judged: zero or NaN amounts, odd case and white
    space are the quality rules' concern, not the schema's.
    """
    violations = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in _required(required)]))
    return df.withColumn("violations", violations).withColumn("accepted", F.size("violations") == 0)


def check_columns(df: DataFrame, declared: T.StructType) -> None:
    """Raise ValueError naming every declared column that `df` lacks or holds as another type. Extra columns are fine."""
    present = {f.name: f.dataType for f in df.schema.fields}
    wrong = [
        f"{f.name} is {present[f.name].simpleString() if f.name in present else 'missing'}, declared {f.dataType.simpleString()}"
        for f in declared.fields
        if present.get(f.name) != f.dataType
    ]
    if wrong:
        raise ValueError("columns differ from the declared schema: " + "; ".join(wrong))


def enforce_schema(
    df: DataFrame, required: Sequence[str] | T.StructType = REQUIRED_BRONZE_COLUMNS
) -> tuple[DataFrame, DataFrame]:
    """Route rows: (accepted rows, rejected rows with their `violations`).

    Against a declared schema, column names and types are checked first.
    """
    if isinstance(required, T.StructType):
        check_columns(df, required)
    checked = check_required(df, required)
    accepted = checked.filter(F.col("accepted")).drop("violations", "accepted")
    rejected = checked.filter(~F.col("accepted")).drop("accepted")
    return accepted, rejected


# Words of the declaration for the types it uses; FLOAT and INTEGER have 64 bits.
_TYPE_WORDS = {"string": "STRING", "double": "FLOAT", "bigint": "INTEGER", "timestamp": "TIMESTAMP"}


def _type_word(field: T.StructField | None) -> str | None:
    return _TYPE_WORDS.get(field.dataType.simpleString(), "OTHER") if field else None


def audit_columns(df: DataFrame, declared: T.StructType, table_name: str) -> DataFrame:
    """Hold a table as stored to its declared columns: one row per column that is declared or stored.

    Columns: table_name, column_name, declared_type, stored_type, null_rows, finding. The finding is the
    first that applies of missing, undeclared, wrong_type, nulls (in a required column) and ok. Names
    compare exactly, their order is free. `df` must be read without imposing a schema. All NULLs are
    counted in one pass.
    """
    stored = {f.name: (i, f) for i, f in enumerate(df.schema.fields)}
    wanted = {f.name: f for f in declared.fields}
    # By position, since Spark does not tell apart names that differ in case only.
    numbered = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    counts = numbered.agg(F.count(F.lit(1)).alias("rows"), *[F.count(c).alias(c) for c in numbered.columns])
    found = []
    for name in [*wanted, *(n for n in stored if n not in wanted)]:
        field, (position, held) = wanted.get(name), stored.get(name, (None, None))
        nulls = F.lit(None).cast("long") if held is None else F.col("rows") - F.col(f"c{position}")
        if held is None:
            finding = F.lit("missing")
        elif field is None:
            finding = F.lit("undeclared")
        elif field.dataType != held.dataType:
            finding = F.lit("wrong_type")
        else:
            finding = F.when((nulls > 0) & F.lit(not field.nullable), "nulls").otherwise("ok")
        texts = {"table_name": table_name, "column_name": name, "declared_type": _type_word(field), "stored_type": _type_word(held)}
        found.append(
            F.struct(*[F.lit(v).cast("string").alias(k) for k, v in texts.items()], nulls.alias("null_rows"), finding.alias("finding"))
        )
    return counts.select(F.inline(F.array(*found)))
