"""Vocabularies and metric rules shared by all operators.

The programme measures the same engagement metrics under three rule sets: the layered models
(``MODEL``), a standalone SQL-style report (``ADHOC``) and the behavioural-signals analysis
(``NOTEBOOK``). They differ in how aliases are compared, which aliases count as engagement, and
whether intent is windowed. Operators take a :class:`Rules` value instead of hard-coding one.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

# Funnel stages 1-6, in rank order; stage 0 is "no engagement".
STAGES = ("email_sent", "email_clicked", "logged_in", "subtopic_read", "start_review", "intent")
NO_ENGAGEMENT = "no_engagement"

# The anchor event that opens a cohort, and the five engagement aliases (stages 2-6).
ANCHOR_ALIAS = "email_sent"
ENGAGEMENT_ALIASES = STAGES[1:]

# Aliases counted by the timing analysis: engagement without intent.
TIMING_ALIASES = ("email_clicked", "logged_in", "subtopic_read", "start_review")

# Display labels for stages 0-6 used by the signals analysis.
STAGE_DISPLAY_LABELS = (
    "No engagement",
    "Email sent",
    "Clicked email",
    "Logged in",
    "Read content",
    "Started review",
    "Showed intent",
)

# Mortgage outcomes accepted by the data checks.
STATES = ("open", "switched", "redeemed")

# Event categories assigned at staging.
CATEGORY_COMMUNICATION = "communication"
CATEGORY_ENGAGEMENT = "engagement"
CATEGORY_UNKNOWN = "unknown"

# Reports treat this day as "today".
DEFAULT_AS_OF = _dt.date(2026, 6, 12)

# Inclusive month window after the first email (month 1 is the email's own calendar month).
DEFAULT_WINDOW = (1, 3)


@dataclass(frozen=True)
class Rules:
    """One definition of the engagement metrics.

    lowercase_aliases: compare aliases after lower-casing (the standalone report does).
    engagement_aliases: aliases that count as monthly engagement; ``None`` means any non-null
        alias other than the anchor.
    windowed_intent: ``had_intent`` looks only at months 1-3 when true, at any time otherwise.
    window: inclusive range of month indexes that count.
    """

    name: str
    lowercase_aliases: bool
    engagement_aliases: tuple[str, ...] | None
    windowed_intent: bool
    window: tuple[int, int] = DEFAULT_WINDOW


# The layered models (staging to marts).
MODEL = Rules("model", lowercase_aliases=False, engagement_aliases=ENGAGEMENT_ALIASES, windowed_intent=True)
# The standalone lender-by-cohort report.
ADHOC = Rules("adhoc", lowercase_aliases=True, engagement_aliases=None, windowed_intent=True)
# The behavioural-signals analysis; its engagement set drives the timing flags.
NOTEBOOK = Rules("notebook", lowercase_aliases=False, engagement_aliases=TIMING_ALIASES, windowed_intent=False)
