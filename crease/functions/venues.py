"""Canonical ground names and pitch classes.

The tables are data, passed as arguments with these defaults. Matching is
exact (case, blanks, punctuation), except for the St George rule, which
ignores case. Spellings not listed pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Venue aliases: canonical name -> the stored spellings that map to it.
VENUE_ALIASES = {
    "Rajiv Gandhi International Stadium": [
        "Rajiv Gandhi International Stadium, Uppal, Hyderabad",
        "Rajiv Gandhi International Stadium, Uppal"],
    "MA Chidambaram Stadium": [
        "MA Chidambaram Stadium, Chepauk, Chennai",
        "MA Chidambaram Stadium, Chepauk"],
    "M. Chinnaswamy Stadium": [
        "M Chinnaswamy Stadium, Bengaluru",
        "M Chinnaswamy Stadium"],
    "Eden Gardens": [
        "Eden Gardens, Kolkata",
        "Eden Gardens"],
    "Arun Jaitley Stadium": [
        "Arun Jaitley Stadium, Delhi",
        "Feroz Shah Kotla",
        "Arun Jaitley Stadium"],
    "Punjab Cricket Association IS Bindra Stadium": [
        "Punjab Cricket Association IS Bindra Stadium, Mohali",
        "Punjab Cricket Association IS Bindra Stadium, Mohali, Chandigarh",
        "Punjab Cricket Association Stadium, Mohali"],
    "Wankhede Stadium": ["Wankhede Stadium, Mumbai"],
    "Dr DY Patil Sports Academy": ["Dr DY Patil Sports Academy, Mumbai"],
    "Brabourne Stadium": ["Brabourne Stadium, Mumbai"],
    "Himachal Pradesh Cricket Association Stadium": [
        "Himachal Pradesh Cricket Association Stadium, Dharamsala"],
    "Shaheed Veer Narayan Singh International Stadium": [
        "Shaheed Veer Narayan Singh International Stadium, Raipur"],
    "Maharashtra Cricket Association Stadium": [
        "Maharashtra Cricket Association Stadium, Pune"],
}

# After the aliases, any venue containing this text (case ignored) becomes this name.
ST_GEORGE_PATTERN = "%St George%"
ST_GEORGE_NAME = "St Georges Park"

# Venues whose pitches favour batting.
BATTING_FRIENDLY = [
    "Holkar Cricket Stadium, Indore",
    "M. Chinnaswamy Stadium, Bengaluru",
    "Rajiv Gandhi International Cricket Stadium, Dehradun",
    "Wankhede Stadium, Mumbai",
    "Punjab Cricket Association IS Bindra Stadium, Mohali",
    "Maharashtra Cricket Association Stadium, Pune",
    "Dr DY Patil Sports Academy, Mumbai",
    "Dr. Y.S. Rajasekhara Reddy ACA-VDCA Cricket Stadium, Visakhapatnam",
    "Sharjah Cricket Stadium",
    "New Wanderers Stadium, Johannesburg",
    "SuperSport Park, Centurion",
    "Brabourne Stadium, Mumbai",
]

# Venues whose pitches favour bowling.
BOWLING_FRIENDLY = [
    "MA Chidambaram Stadium, Chennai",
    "Arun Jaitley Stadium, Delhi",
    "Green Park, Kanpur",
    "Himachal Pradesh Cricket Association Stadium, Dharamsala",
    "JSCA International Stadium Complex, Ranchi",
    "Dubai International Cricket Stadium",
    "St Georges Park, Gqeberha",
    "Kingsmead, Durban",
]

PITCH_CLASSES = {"Batting-friendly": BATTING_FRIENDLY, "Bowling-friendly": BOWLING_FRIENDLY}
DEFAULT_PITCH = "Balanced"


def alias_venue(column, aliases: dict | None = None) -> Column:
    """Map listed spellings to their canonical name; others pass through."""
    c = F.col(column) if isinstance(column, str) else column
    aliases = VENUE_ALIASES if aliases is None else aliases
    expr = None
    for name, spellings in aliases.items():
        cond = c.isin(*spellings)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return c if expr is None else expr.otherwise(c)


def rewrite_venue(column, pattern: str = ST_GEORGE_PATTERN, name: str = ST_GEORGE_NAME) -> Column:
    """Replace every venue matching a LIKE pattern (case ignored) with one name."""
    c = F.col(column) if isinstance(column, str) else column
    return F.when(F.lower(c).like(pattern.lower()), F.lit(name)).otherwise(c)


def canonical_venue(column="venue", aliases: dict | None = None,
                    pattern: str = ST_GEORGE_PATTERN, name: str = ST_GEORGE_NAME) -> Column:
    """The canonical ground name: aliases first, then the pattern rule. NULL stays NULL."""
    return rewrite_venue(alias_venue(column, aliases), pattern, name)


def pitch_nature(column="venue", classes: dict | None = None,
                 default: str = DEFAULT_PITCH) -> Column:
    """The pitch class of a canonical venue; unlisted venues and NULL get ``default``."""
    c = F.col(column) if isinstance(column, str) else column
    classes = PITCH_CLASSES if classes is None else classes
    expr = None
    for label, venues in classes.items():
        cond = c.isin(*venues)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))
