"""Column expressions for names, cabins and party size.

All of these compile to native Catalyst expressions (regex, substring,
arithmetic), so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Title tokens recognised in a passenger name, dot included.
KNOWN_TITLES = ["Mr.", "Mrs.", "Miss.", "Master.", "Dr.", "Rev."]

# Honorific rewrite rules, in the order they are tried; only the first rule
# with a match anywhere in the name rewrites, and it rewrites every match.
TITLE_RULES = [
    (["Mme.", "Ms.", "Countess.", "Lady."], "Mrs."),
    (["Mlle."], "Miss."),
    (["Don.", "Major.", "Sir.", "Col.", "Capt."], "Mr."),
]

# Default title for names without a known token, as the ``indexed`` and the
# ``dense`` feature presets spell it.
DEFAULT_TITLE = "No-Title"
DEFAULT_TITLE_DOTTED = "No-Title."

# Deck for passengers without a cabin.
DEFAULT_DECK = "No-cabin"


def alternation(tokens: list[str]) -> str:
    """A regex matching any of the literal tokens."""
    return "|".join(re.escape(t) for t in tokens)


def to_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_titles(name: Column | str, rules=None) -> Column:
    """Apply the first matching rewrite rule; other text is unchanged."""
    name = to_col(name)
    rules = TITLE_RULES if rules is None else rules
    expr = None
    for tokens, target in rules:
        pattern = alternation(tokens)
        cond = name.rlike(pattern)
        rewritten = F.regexp_replace(name, pattern, target.replace("\\", "\\\\").replace("$", "\\$"))
        expr = F.when(cond, rewritten) if expr is None else expr.when(cond, rewritten)
    return name if expr is None else expr.otherwise(name)


def title_pattern(titles: list[str] | None = None) -> str:
    return "(" + alternation(KNOWN_TITLES if titles is None else titles) + ")"


def extract_title(
    name: Column | str,
    default: str = DEFAULT_TITLE,
    titles: list[str] | None = None,
    rules=False,
) -> Column:
    """Leftmost known title token in the name, else ``default`` (also for NULL)."""
    name = to_col(name)
    if rules:
        name = normalize_titles(name, None if rules is True else rules)
    found = F.regexp_extract(name, title_pattern(titles), 1)
    return F.when(found.isNull() | (found == ""), F.lit(default)).otherwise(found)


def has_known_title(name: Column | str, titles: list[str] | None = None) -> Column:
    return to_col(name).rlike(alternation(KNOWN_TITLES if titles is None else titles))


def deck(cabin: Column | str, default: str = DEFAULT_DECK) -> Column:
    """First character of the cabin code as stored, or ``default`` when missing."""
    cabin = to_col(cabin)
    return F.when(cabin.isNull(), F.lit(default)).otherwise(F.substring(cabin, 1, 1))


def threshold_flag(cols: list[Column | str], threshold: int = 1, null_as_zero: bool = True) -> Column:
    """1 when the sum of the columns reaches ``threshold``, else 0."""
    parts = [to_col(c) for c in cols]
    if null_as_zero:
        parts = [F.coalesce(p, F.lit(0)) for p in parts]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return (total >= F.lit(threshold)).cast("int")


def accompanied(sib_sp: Column | str = "sib_sp", par_ch: Column | str = "par_ch") -> Column:
    """Whether a passenger travels with any sibling, spouse, parent or child."""
    return threshold_flag([sib_sp, par_ch], 1)
