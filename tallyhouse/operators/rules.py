"""Declarative row-level data quality rules. They are stateless, so they also work on streams."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, expr, when


@dataclass(frozen=True)
class ValidationRule:
    """A named rule and the SQL predicate that detects a violation. A null result passes."""

    name: str
    broken_when: str

    def is_broken(self) -> Column:
        """Return a non-null boolean column that is true for rows violating this rule."""
        return expr(f"({self.broken_when}) IS TRUE")


def apply_rules(df: DataFrame, rules: Sequence[ValidationRule]) -> DataFrame:
    """Add `is_valid` and `rejection_reasons` (violated rules in order, empty for valid rows)."""
    any_violation_sql = " OR ".join(f"({rule.broken_when})" for rule in rules)
    violations = array(*(when(rule.is_broken(), rule.name) for rule in rules))
    return df.withColumns(
        {
            "is_valid": expr(f"({any_violation_sql}) IS NOT TRUE"),
            "rejection_reasons": array_compact(violations),
        }
    )
