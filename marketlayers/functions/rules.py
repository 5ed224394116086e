"""Named row rules: turn boolean conditions into a sorted list of the names that hold."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def failed_rules(rules: dict[str, Column]) -> Column:
    """``array<string>`` of the rule names whose condition is true, in ascending order.

    A NULL condition counts as not failed, so callers state NULL handling inside each rule.
    """
    names = sorted(rules)
    tagged = F.array(*[F.when(F.coalesce(rules[n], F.lit(False)), F.lit(n)) for n in names])
    return F.filter(tagged, lambda x: x.isNotNull())


def listed_rules(rules: list[tuple[str, Column]]) -> Column:
    """Like :func:`failed_rules` but keeps the given order instead of sorting the names."""
    tagged = F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in rules])
    return F.filter(tagged, lambda x: x.isNotNull())
