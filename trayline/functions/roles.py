"""Mapping from job titles to application roles."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from trayline.functions.columns import ColumnOrName, first_matching_label

# Role -> job title substrings that map to it. The first matching role takes precedence.
ROLE_TITLES = {
    "Cafeteria Manager": ("Cafeteria Manager", "Cafeteria Assistant Manager"),
    "Support Cafeteria Manager": ("Regional Manager",),
    "Agent": ("Special Diet Manager",),
}
DEFAULT_ROLE = "No Access"
PERMANENT_ROLE = "Agent"
ROLE_NAMES = (*ROLE_TITLES, DEFAULT_ROLE)


def role_from_title(job_title: ColumnOrName) -> Column:
    """Map a job title to a role, ignoring case. Unknown or null titles get ``DEFAULT_ROLE``."""
    title = F.lower(job_title)
    rules = {
        role: reduce(or_, (title.contains(phrase.lower()) for phrase in phrases))
        for role, phrases in ROLE_TITLES.items()
    }
    return first_matching_label(rules, DEFAULT_ROLE)


def is_permanent_role(role_name: ColumnOrName) -> Column:
    """Check for ``PERMANENT_ROLE``, ignoring case. A title change never revokes this role."""
    return F.lower(role_name) == PERMANENT_ROLE.lower()
