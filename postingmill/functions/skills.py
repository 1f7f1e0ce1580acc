"""Extract skills from a posting's qualifications and prepare them for reports.

A skill is an entire qualification bullet, not a single word.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from postingmill.functions.json_values import string_value
from postingmill.functions.text import strip_white_space

# Placeholder stored for postings with no skills, so that every job has a skill row.
NO_SKILLS_PLACEHOLDER = "nan"

# Characters allowed in reported skill text. They are listed individually because Java's regex
# engine matches a class of single characters several times faster than a class of ranges.
SKILL_ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789+#./-"

# Postings rarely list more skills than this.
TYPICAL_SKILL_COUNT = 12

MAX_PHRASE_WORDS = 4

# Words that mark a bullet as a hiring condition or a soft skill.
STOP_WORDS = (
    "clearance",
    "drug",
    "background",
    "screen",
    "communication",
    "writing",
    "years",
    "degree",
)


def extract_qualifications(highlights: Column) -> Column:
    """Extract the qualifications variant from a posting's highlights variant."""
    return F.try_variant_get(highlights, "$.Qualifications", "variant")


def normalize_skill(bullet: Column) -> Column:
    """Trim and lowercase a bullet for storage."""
    return F.lower(strip_white_space(bullet))


def _non_blank_skills(bullets: Column) -> Column:
    return F.filter(F.transform(bullets, normalize_skill), lambda skill: skill != "")


def skills_from_list(qualifications: Column) -> Column:
    """Extract skills from the string elements of a JSON array; return null for other types."""
    return _non_blank_skills(
        F.transform(qualifications.try_cast("array<variant>"), string_value)
    )


def skills_from_text(qualifications: Column) -> Column:
    """Split a JSON string into skills on every hyphen; return null for other types."""
    return _non_blank_skills(F.split(string_value(qualifications), "-"))


def extract_skills(qualifications: Column) -> Column:
    """Return sorted, distinct skills from qualifications of any JSON type; never null."""
    skills = F.coalesce(
        skills_from_list(qualifications), skills_from_text(qualifications), F.array()
    )
    return F.sort_array(F.array_distinct(skills))


def is_real_skill(skill: Column) -> Column:
    """Check that a stored skill is not null, empty or the placeholder."""
    return ~skill.isin("", NO_SKILLS_PLACEHOLDER)


def sanitize_skill(skill: Column) -> Column:
    """Replace each character outside ``SKILL_ALPHABET``, including uppercase, with a space."""
    return F.regexp_replace(skill, f"[^ {SKILL_ALPHABET}]", " ")


def contains_when_sanitized(skill: Column, term: str) -> Column:
    """Check whether the sanitized skill contains a term, skipping sanitization where possible.

    Sanitization only replaces characters with spaces, so a term's words occur at the same
    positions in the stored and sanitized text.
    """
    if re.fullmatch(f"[{SKILL_ALPHABET}]+", term):
        return skill.contains(term)
    return skill.contains(term.split(" ")[0]) & sanitize_skill(skill).contains(term)


def clean_skill(skill: Column) -> Column:
    """Sanitize a skill, collapse repeated spaces and trim it."""
    return F.trim(F.regexp_replace(skill, f"[^{SKILL_ALPHABET}]+", " "))


def is_short_phrase(cleaned_skill: Column) -> Column:
    """Check whether a cleaned skill has 2 to 50 characters and at most four words."""
    leading_words = F.substring_index(cleaned_skill, " ", MAX_PHRASE_WORDS)
    return F.length(cleaned_skill).between(2, 50) & (leading_words == cleaned_skill)


def has_stop_word(
    cleaned_skill: Column, stop_words: Sequence[str] = STOP_WORDS
) -> Column:
    """Check whether a cleaned skill contains any stop word as a substring."""
    condition = F.lit(False)
    for word in stop_words:
        condition = condition | cleaned_skill.contains(word)
    return condition


def posting_weight(skill_count: Column) -> Column:
    """Return a posting's skill co-occurrence weight, discounting long lists as a weaker signal."""
    return F.least(F.lit(1.0), TYPICAL_SKILL_COUNT / skill_count)
