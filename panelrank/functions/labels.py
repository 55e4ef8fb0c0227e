"""Relevance labels and probability column names for search result outcomes."""

from dataclasses import dataclass

# Relevance gains for ignored, clicked and booked results.
GRADES = (0, 1, 5)
OUTCOMES = ("nothing", "click", "booking")
PROBABILITIES = tuple(f"{outcome}_prob" for outcome in OUTCOMES)


@dataclass(frozen=True)
class LabelRule:
    """Mapping from click and booking flags to a label: `booked` for a booking, 1 for a click, otherwise 0."""

    booked: int = 5
    needs_click: bool = False

    def of(
        self, click_col: str = "click_bool", booking_col: str = "booking_bool"
    ) -> str:
        """Return the SQL expression for the label."""
        is_booked = f"{booking_col} = 1" + (
            f" AND {click_col} = 1" if self.needs_click else ""
        )
        return f"CASE WHEN {is_booked} THEN {self.booked} WHEN {click_col} = 1 THEN 1 ELSE 0 END"


GRADED = LabelRule()
ORDINAL = LabelRule(booked=2)
STRICT = LabelRule(needs_click=True)


def class_index(label: str) -> str:
    """Convert a graded or ordinal label to the class index (0, 1 or 2) that classifiers expect."""
    return f"least({label}, 2)"
