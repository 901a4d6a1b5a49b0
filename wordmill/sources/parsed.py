"""Valid rows and quarantined rows of one parse."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Parsed:
    """The rows of a parse; ``reason`` is null for valid rows and says why others are rejected."""

    rows: DataFrame
    valid_columns: list[str]
    rejected_columns: list[str]

    @property
    def valid(self) -> DataFrame:
        return self.rows.where(F.col("reason").isNull()).select(*self.valid_columns)

    @property
    def rejected(self) -> DataFrame:
        return self.rows.where(F.col("reason").isNotNull()).select(*self.rejected_columns, "reason")

    def stored(self, path: str) -> Parsed:
        """Parse once into the new folder ``path`` and go on from there; column ``outcome`` is valid or rejected.

        Columns that only rejected rows need, such as the raw line, are stored for those alone.
        """
        rejected = F.col("reason").isNotNull()
        only = [F.when(rejected, F.col(c)).alias(c) for c in self.rejected_columns if c not in self.valid_columns]
        outcome = F.when(rejected, "rejected").otherwise("valid").alias("outcome")
        rows = self.rows.select(*self.valid_columns, *only, "reason", outcome)
        rows.write.partitionBy("outcome").parquet(path)
        return replace(self, rows=rows.sparkSession.read.schema(rows.schema).parquet(path))


def evaluate_once(df: DataFrame) -> DataFrame:
    """The same rows, passed through a generator.

    Filters on the result cannot be pushed below a generator, so the optimizer cannot
    substitute the expressions that computed these columns into a later filter, where
    they would be evaluated a second time and without common-subexpression sharing.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))


def split_by_reason(df: DataFrame, reason: Column, valid_cols: list[Column], rejected_cols: list[str]) -> Parsed:
    """Split ``df`` on a reason expression that is null for valid rows.

    The parse and the reason are evaluated once per row; both sides filter the result.
    """
    tagged = evaluate_once(df.withColumn("reason", reason))
    valid_names = tagged.select(*valid_cols).columns
    rows = tagged.select(*valid_cols, *(c for c in rejected_cols if c not in valid_names), "reason")
    return Parsed(rows, valid_names, rejected_cols)


def first_failure(*checks: tuple[Column, str]) -> Column:
    """The message of the first failing check, or null when every check passes."""
    out = None
    for ok, message in checks:
        cond = F.coalesce(~ok, F.lit(True))
        out = F.when(cond, F.lit(message)) if out is None else out.when(cond, F.lit(message))
    return out.otherwise(F.lit(None).cast("string"))
