"""Pricing with formulas stored as data.

The deals table gives each marketing source a commission formula (text). For
every priced row the formula of its source applies, or else the ``Default``
formula. Rules have no dates: the current deals price all of history.

Spark-side design: the rule of each source is chosen with a grouped
aggregate and joined onto the priced rows as a small integer formula id; all
formulas are evaluated by one ``CASE`` over that id, one branch per *distinct*
formula text, inside generated code. Only the distinct formula texts reach the
driver (one small collect), and each is checked by the allowed-formula
patterns before Spark's expression parser sees it, so no unchecked text is
ever parsed.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.formulas import (
    FORMULA_VARIABLES,
    formula_text_is_allowed,
    formula_text_names,
)
from ledgerline.operators.lookups import broadcast_if_small

DEFAULT_KEY = "Default"


class RuleError(ValueError):
    """The deals table cannot price the rows (no Default rule)."""


def choose_rules(deals: DataFrame) -> DataFrame:
    """One rule per deals key: the formula sorting first by binary text.

    A NULL formula sorts before any text, so a key holding one has a NULL
    rule. Keys are compared exactly; ``Default`` is a key like any other here.
    """
    return deals.groupBy("marketing_source").agg(first_formula().alias("formula"))


def first_formula() -> Column:
    """Aggregate: the formula that sorts first, NULL before any text."""
    return F.when(F.count("calc_formula") < F.count(F.lit(1)), F.lit(None).cast("string")).otherwise(F.min("calc_formula"))


@dataclass(frozen=True)
class RuleBook:
    """The chosen rule of every deals key, ready to join and evaluate.

    ``keyed`` maps each non-Default key to a formula id (NULL for a NULL
    formula); ``formulas[i]`` is the text of id ``i``.
    """

    keyed: DataFrame
    formulas: tuple[str, ...]
    has_default: bool
    default_formula: str | None

    def usable_ids(self, variables: tuple[str, ...]) -> list[int]:
        """Ids of allowed formulas naming only the given measures."""
        missing = [v for v in FORMULA_VARIABLES if v not in variables]
        return [i for i, text in enumerate(self.formulas)
                if formula_text_is_allowed(text) and not any(formula_text_names(text, v) for v in missing)]

    @property
    def default_id(self) -> int | None:
        if self.default_formula is None:
            return None
        return self.formulas.index(self.default_formula)


def rule_book(deals: DataFrame, bound: int | None = None) -> RuleBook:
    """Choose the rule of every key of ``deals`` (``marketing_source``, ``calc_formula``).

    ``bound`` is an upper bound on the deals rows (for the broadcast decision).
    """
    spark = deals.sparkSession
    rules = choose_rules(deals)
    rows = (rules.select("formula", (F.col("marketing_source") == DEFAULT_KEY).alias("is_default"))
            .distinct().collect())
    formulas = tuple(sorted({r["formula"] for r in rows if r["formula"] is not None}))
    defaults = [r["formula"] for r in rows if r["is_default"]]
    ids = spark.createDataFrame([(text, i) for i, text in enumerate(formulas)],
                                "formula string, _rule_id int")
    keyed = (rules.where(F.col("marketing_source") != DEFAULT_KEY)
             .join(F.broadcast(ids), "formula", "left")
             .select(F.col("marketing_source").alias("_rule_key"), "_rule_id"))
    return RuleBook(broadcast_if_small(keyed, bound), formulas, bool(defaults),
                    defaults[0] if defaults else None)


def formula_case(rule_id: Column, formulas: tuple[str, ...], ids: list[int],
                 operands: dict[str, str]) -> Column:
    """One CASE over ``rule_id`` with a branch per formula id in ``ids`` (bigint values).

    ``operands`` maps each measure name to the column holding it as bigint;
    the formulas must have passed the allowed-formula check.
    """
    value: Column | None = None
    for i in ids:
        # Literals are 64-bit too, else a product of two of them could overflow.
        bound = re.sub(r"[a-z_]+|[0-9]+", lambda m: operands.get(m.group(0), f"{m.group(0)}L"), formulas[i])
        branch = F.expr(bound).cast("bigint")
        value = F.when(rule_id == i, branch) if value is None else value.when(rule_id == i, branch)
    return F.lit(None).cast("bigint") if value is None else value


def apply_rules(frame: DataFrame, book: RuleBook,
                variables: tuple[str, ...] = ("raw_earnings", "clicks", "signups"),
                source: str = "marketing_source", strict: bool = True,
                value_column: str = "formula_value") -> DataFrame:
    """Add the unguarded formula value of each row's rule as ``value_column`` (bigint).

    Operands are the row's ``variables`` in 64-bit integer arithmetic (an
    overflow fails rather than wraps); a NULL operand makes the value NULL.

    With ``strict`` the job fails when the deals have no Default row, or when
    a row's chosen formula is NULL, not allowed, or names a measure that is
    not among ``variables``. Without it such rows get a NULL value and a
    false ``rule_usable`` column tells them apart from NULL operands.
    """
    if not book.has_default:
        if strict:
            raise RuleError("the deals table has no Default rule")
        return frame.withColumns({value_column: F.lit(None).cast("bigint"),
                                  "rule_usable": F.lit(False)})
    usable = book.usable_ids(variables)
    default_id = book.default_id
    priced = frame.join(book.keyed, frame[source] == book.keyed["_rule_key"], "left")
    matched = F.col("_rule_key").isNotNull()
    rule_id = F.when(matched, F.col("_rule_id")).otherwise(F.lit(default_id).cast("int"))
    return _evaluate(priced, rule_id, book.formulas, usable, variables, source, strict, value_column).drop("_rule_key", "_rule_id")


def apply_dated_rules(frame: DataFrame, deals: DataFrame, variables: tuple[str, ...], bound: int | None = None,
                      value_column: str = "formula_value") -> DataFrame:
    """:func:`apply_rules` where each row's ``deals_id`` names the deals load that prices it.

    ``deals`` (file_id, marketing_source, calc_formula) holds the rows of all
    loads. A row whose load has no Default rule fails like one without a usable rule.
    """
    chosen = deals.groupBy(F.col("file_id").alias("_load"), F.col("marketing_source").alias("_rule_key")).agg(first_formula().alias("formula"))
    formulas = tuple(sorted(r[0] for r in chosen.select("formula").where("formula is not null").distinct().collect()))
    ids = deals.sparkSession.createDataFrame([(text, i) for i, text in enumerate(formulas)], "formula string, _rule_id int")
    rules = chosen.join(F.broadcast(ids), "formula", "left").select("_load", "_rule_key", "_rule_id")
    keyed = broadcast_if_small(rules.where(F.col("_rule_key") != DEFAULT_KEY), bound)
    defaults = broadcast_if_small(rules.where(F.col("_rule_key") == DEFAULT_KEY).select(
        F.col("_load").alias("_default_load"), F.col("_rule_id").alias("_default_id")), bound)
    priced = (frame.join(keyed, (frame["deals_id"] == keyed["_load"]) & (frame["marketing_source"] == keyed["_rule_key"]), "left")
              .join(defaults, F.col("deals_id") == F.col("_default_load"), "left"))
    own = F.when(F.col("_rule_key").isNotNull(), F.col("_rule_id")).otherwise(F.col("_default_id"))
    rule_id = F.when(F.col("_default_load").isNotNull(), own)
    usable = RuleBook(keyed, formulas, True, None).usable_ids(variables)
    return _evaluate(priced, rule_id, formulas, usable, variables, "marketing_source", True, value_column).drop(
        "_load", "_rule_key", "_rule_id", "_default_load", "_default_id")


def _evaluate(priced: DataFrame, rule_id: Column, formulas: tuple[str, ...], usable: list[int], variables: tuple[str, ...],
              source: str, strict: bool, value_column: str) -> DataFrame:
    """Add the value of the formula with number ``rule_id``; see :func:`apply_rules`."""
    rule_ok = F.coalesce(rule_id.isin(usable), F.lit(False)) if usable else F.lit(False)
    operands = {name: f"_rule_operand_{name}" for name in variables}
    priced = priced.withColumns({alias: F.col(name).cast("bigint") for name, alias in operands.items()})
    value = formula_case(rule_id, formulas, usable, operands)
    if strict:
        message = F.concat(F.lit("no usable commission formula for marketing source "),
                           F.coalesce(F.col(source), F.lit("NULL")))
        value = F.when(rule_ok, value).otherwise(F.raise_error(message).cast("bigint"))
    else:
        priced = priced.withColumn("rule_usable", rule_ok)
        value = F.when(F.col("rule_usable"), value)
    return priced.withColumn(value_column, value).drop(*operands.values())
