"""Ordered rules for classifying skills into categories.

The rules drive two classifications. The *overview* classifies every skill in its sanitized form.
The *detail* view covers only short skills without stop words, collapses their spaces first and
recognizes a few extra spellings, so the two may categorize the same skill differently.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postingmill import schemas
from postingmill.functions.skills import (
    STOP_WORDS,
    contains_when_sanitized,
    has_stop_word,
    is_short_phrase,
)

OTHER = "Other"


@dataclass(frozen=True)
class Rule:
    """A rule that assigns ``category`` to skills containing ``term`` as a substring."""

    term: str
    category: str
    detail_only: bool = False


# The built-in categories and their terms, in order of precedence.
_DEFAULT_TERMS = {
    "Programming": ("python", "pandas", "numpy", "sklearn"),
    "Databases": ("sql", "postgres", "mysql", "snowflake"),
    "BI and viz": ("tableau", "power bi", "powerbi", "excel"),
    "Cloud": ("aws", "azure", "gcp"),
    "Data platform": ("spark", "airflow", "kubernetes", "docker", "hadoop"),
    "ML and AI": ("nlp", "machine learning", "deep learning"),
}
_DETAIL_ONLY_TERMS = ("powerbi",)

DEFAULT_RULES = tuple(
    Rule(term, category, term in _DETAIL_ONLY_TERMS)
    for category, terms in _DEFAULT_TERMS.items()
    for term in terms
)


@dataclass(frozen=True)
class Taxonomy:
    """Rules in order of precedence. The first match wins; unmatched skills get ``OTHER``."""

    rules: tuple[Rule, ...] = DEFAULT_RULES
    stop_words: tuple[str, ...] = STOP_WORDS

    @classmethod
    def from_table(cls, rules_df: DataFrame) -> "Taxonomy":
        """Collect a ``skill_rules`` config table; each rule is inlined into the query plan."""
        rows = sorted(rules_df.collect(), key=lambda row: row.rule_no)
        return cls(tuple(Rule(row.term, row.category, row.detail_only) for row in rows))

    @property
    def categories(self) -> list[str]:
        """All category names, including ``OTHER``."""
        return list(dict.fromkeys([*(rule.category for rule in self.rules), OTHER]))

    def descriptions(self, spark: SparkSession) -> DataFrame:
        """Build a ``skill_categories`` table that describes each category by its terms."""
        terms_by_category = {category: [] for category in self.categories}
        for rule in self.rules:
            terms_by_category[rule.category].append(rule.term)
        rows = [
            (name, ", ".join(terms) or "everything else")
            for name, terms in terms_by_category.items()
        ]
        return spark.createDataFrame(rows, schemas.SKILL_CATEGORIES)

    def overview_category(self, skill: Column) -> Column:
        """Return the overview category of a stored skill, or ``OTHER`` for null."""
        return self._name(self.overview_index(skill))

    def overview_index(self, skill: Column) -> Column:
        """Return the index of the skill's overview category in ``categories``."""
        rules = (rule for rule in self.rules if not rule.detail_only)
        return self._first_match(rules, partial(contains_when_sanitized, skill))

    def category_set(self, index: Column) -> Column:
        """Aggregate category indexes into a bitset stored as an array of longs."""
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), index % 64)
        word_indexes = range(math.ceil(len(self.categories) / 64))
        word_masks = (
            F.when(F.shiftright(index, 6) == i, mask).otherwise(0) for i in word_indexes
        )
        return F.array(*map(F.bit_or, word_masks))

    def categories_in(self, bitset: Column) -> Column:
        """Decode a ``category_set`` bitset into category names."""
        return F.filter(
            F.lit(self.categories),
            lambda _, index: F.bit_get(bitset[F.shiftright(index, 6)], index % 64) == 1,
        )

    def in_detail(self, cleaned_skill: Column) -> Column:
        """Check whether a cleaned skill belongs in the detail view: short, with no stop words."""
        return is_short_phrase(cleaned_skill) & ~has_stop_word(
            cleaned_skill, self.stop_words
        )

    def detail_category(self, cleaned_skill: Column) -> Column:
        """Classify a cleaned skill using all rules, including detail-only ones."""
        return self._name(self._first_match(self.rules, cleaned_skill.contains))

    def _first_match(
        self, rules: Iterable[Rule], predicate: Callable[[str], Column]
    ) -> Column:
        category_to_index = {
            category: index for index, category in enumerate(self.categories)
        }
        case_expr = F.when(F.lit(False), category_to_index[OTHER])
        for rule in rules:
            case_expr = case_expr.when(
                predicate(rule.term), category_to_index[rule.category]
            )
        return case_expr.otherwise(category_to_index[OTHER])

    def _name(self, index: Column) -> Column:
        return F.get(F.lit(self.categories), index)
