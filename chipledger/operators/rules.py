"""Column-level validation rules, checked for a whole table in one pass without a shuffle."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chipledger.functions.dates import today_sql
from chipledger.functions.text import normalize_sql, plain_value


@dataclass(frozen=True)
class Rule:
    """A named constraint on one column.

    `fails` is a SQL condition that may use `{value}` and `{today}`. As in a check constraint, a
    value passes when the condition evaluates to null.
    """

    name: str
    column: str
    fails: str
    on_update: bool = True

    def broken_sql(self, as_of: date | None) -> str:
        """Return the SQL violation condition for `as_of`, or the session's current date if None."""
        return (
            f"({self.fails.format(value=f'`{self.column}`', today=today_sql(as_of))})"
        )

    def breach_sql(self) -> str:
        """Return SQL for a violation struct of `rule`, `column_name` and `bad_value` as strings."""
        return (
            f"struct('{self.name}' AS rule, '{self.column}' AS column_name,"
            f" CAST(`{self.column}` AS string) AS bad_value)"
        )


def not_null(column: str) -> Rule:
    """Require a non-null value; empty strings are allowed."""
    return Rule("not_null", column, "{value} IS NULL")


def max_length(column: str, limit: int) -> Rule:
    """Require a string of at most `limit` code points, including spaces."""
    return Rule("max_length", column, f"length({{value}}) > {limit}")


def flag(column: str) -> Rule:
    """Require a value of 0 or 1."""
    return Rule("flag", column, "{value} NOT IN (0, 1)")


def unsigned(column: str) -> Rule:
    """Require a non-negative number."""
    return Rule("unsigned", column, "{value} < 0")


def one_of(column: str, words: Sequence[str]) -> Rule:
    """Require one of `words`, ignoring case, accents and trailing spaces."""
    allowed = ", ".join(repr(plain_value(word)) for word in words)
    return Rule("enum", column, f"{normalize_sql('{value}')} NOT IN ({allowed})")


def not_future(column: str, on_update: bool = True) -> Rule:
    """Require a date no later than today."""
    return Rule("not_future", column, "{value} > {today}", on_update)


def violates_any_rule(rules: Sequence[Rule], as_of: date | None = None) -> Column:
    """Return whether a row violates at least one of the rules; never null."""
    conditions = [rule.broken_sql(as_of) for rule in rules]
    return F.expr(f"({' OR '.join([*conditions, 'false'])}) IS TRUE")


def first_violated_rule(rules: Sequence[Rule], as_of: date | None = None) -> Column:
    """Return the name of the first rule that a row violates, or null if the row is valid."""
    cases = " ".join(
        f"WHEN {rule.broken_sql(as_of)} THEN '{rule.name}'" for rule in rules
    )
    return F.expr(f"CASE {cases} END" if rules else "CAST(NULL AS string)")


def breaches(rules: Sequence[Rule], as_of: date | None = None) -> Column:
    """Return an array with one violation struct for each rule that a row violates."""
    cases = (
        f"CASE WHEN {rule.broken_sql(as_of)} THEN {rule.breach_sql()} END"
        for rule in rules
    )
    return F.expr(f"array_compact(array({', '.join(cases)}))")


def find_violations(
    rows: DataFrame,
    rules: Sequence[Rule],
    keys: Sequence[str],
    as_of: date | None = None,
) -> DataFrame:
    """Return `keys`, `rule`, `column_name` and `bad_value` for each row and violated rule."""
    return rows.where(violates_any_rule(rules, as_of)).select(
        *keys, F.inline(breaches(rules, as_of))
    )


def as_violations(
    rows: DataFrame, rule: str, column: str, keys: Sequence[str]
) -> DataFrame:
    """Format rows known to violate a rule, such as a cross-row one, as `find_violations` does."""
    return find_violations(rows, [Rule(rule, column, "true")], keys)
