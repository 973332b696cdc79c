"""Read the sentences of the activity log, such as ``created entry for 2x rice``."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import normalize_text


def first_word(sentence: Column) -> Column:
    """Return the text before the first space, or ``''`` if the sentence has no space or starts with one."""
    return F.substring(sentence, F.lit(1), F.instr(sentence, " ") - 1)


def has_verb(*verbs: str) -> Column:
    """Check whether ``activity`` starts with one of the verbs followed by a space."""
    return first_word(F.col("activity")).isin(*verbs)


def stated_subject(sentence: Column) -> Column:
    """Return the normalized text after the word ``for``, or null if that word is absent."""
    start = F.instr(sentence, " for ")
    return F.when(start > 0, normalize_text(F.substr(sentence, start + len(" for "))))


def subject(sentence: Column) -> Column:
    """Extract the sentence's subject, normalized for matching against an expense's items.

    Skips past the first ``for`` and one more character. For compatibility with existing tables, ``for``
    also matches inside a word, and the subject starts at the fourth character if there is no match.
    """
    return normalize_text(F.substr(sentence, F.instr(sentence, "for") + 4))


@dataclass(frozen=True)
class ActivityVerbs:
    """Case-sensitive leading verbs that classify an activity as a visit, creation or modification."""

    visit: tuple[str, ...] = ("opened", "logged")
    create: tuple[str, ...] = ("created",)
    modification: tuple[str, ...] = ("updated", "deleted")

    def is_visit(self) -> Column:
        return has_verb(*self.visit)

    def is_creation(self) -> Column:
        return has_verb(*self.create)

    def is_modification(self) -> Column:
        return has_verb(*self.modification)

    def counts(self) -> list[Column]:
        """Return aggregates for the total activity count and the count of each activity type."""
        return [
            F.count("*").alias("activity_count"),
            F.count_if(self.is_creation()).alias("create_count"),
            F.count_if(self.is_visit()).alias("visit_count"),
            F.count_if(self.is_modification()).alias("modification_count"),
        ]


APP_VERBS = ActivityVerbs()
