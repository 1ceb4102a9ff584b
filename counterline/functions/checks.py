"""Field checks and text-to-number rules for submitted forms.

Rules the store applies to typed fields:

* a required field must be non-blank after trimming outer whitespace;
* an email is three non-empty runs without whitespace or ``@``, joined by
  ``@`` and then by a ``.`` after the ``@``;
* a phone holds only digits, whitespace, ``-``, ``+`` and ``$``;
* a number is non-negative when it parses below zero; text that is not a
  number passes that check.

Patterns are anchored with ``\\A``/``\\z`` because ``$`` would also match
before a final line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from counterline.functions.text import is_blank

# Email: local part, @, domain, ., top level; no whitespace or @ inside.
EMAIL_PATTERN = r"\A[^\s@]+@[^\s@]+\.[^\s@]+\z"
# Phone: digits, whitespace, hyphen, plus and dollar sign only.
PHONE_PATTERN = r"\A[0-9\s\-+$]+\z"
# Money typed with at most two decimals; integers; any plain decimal number.
MONEY_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
NUMBER_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def trimmed(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"\A\s+|\s+\z", "")


def parse_money(col: str) -> Column:
    """DECIMAL(18,2) from text with at most two decimals; NULL otherwise."""
    t = trimmed(col)
    return F.when(t.rlike(MONEY_PATTERN), t.try_cast("decimal(18,2)"))


def parse_integer(col: str) -> Column:
    """BIGINT from integer text; NULL for blanks, fractions, words."""
    t = trimmed(col)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def is_negative_number(col: str) -> Column:
    t = trimmed(col)
    return F.coalesce(t.rlike(NUMBER_PATTERN) & (t.try_cast("double") < 0), F.lit(False))


def valid_email(col: str) -> Column:
    return F.coalesce(F.col(col).rlike(EMAIL_PATTERN), F.lit(False))


def valid_phone(col: str) -> Column:
    return F.coalesce(F.col(col).rlike(PHONE_PATTERN), F.lit(False))


def failures(*checks: tuple[Column, str]) -> Column:
    """Array of the labels whose condition holds, in the given order."""
    return F.array_compact(F.array(*(F.when(cond, F.lit(label)) for cond, label in checks)))


# Rule kinds for ``rule_failures``; each names the check that fails.
RULES = {
    "required": lambda c: is_blank(c),
    "email": lambda c: ~is_blank(c) & ~valid_email(c),
    "phone": lambda c: ~is_blank(c) & ~valid_phone(c),
    "negative": lambda c: is_negative_number(c),
}


def rule_failures(rules: list[tuple[str, str]]) -> Column:
    """``FIELD:check`` labels of every (field, rule) that fails, in rule order.
    Rules: ``required`` (non-blank after trimming), ``email`` and ``phone``
    (format, only when non-blank) and ``negative`` (a number below zero)."""
    label = {"email": "format", "phone": "format"}
    return failures(*((RULES[kind](field), f"{field}:{label.get(kind, kind)}")
                      for field, kind in rules))


__all__ = ["is_blank", "trimmed", "parse_money", "parse_integer", "is_negative_number",
           "valid_email", "valid_phone", "failures", "rule_failures", "RULES"]
