"""School name expressions. A campus has two sites, and a school is one site of one campus."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trayline.functions.columns import ColumnOrName, first_matching_label
from trayline.functions.text import replace_suffix, collapse_spaces

# Menu item prefixes and grades used to attribute a sale to a site.
SITE_MENU_PREFIXES = {"Academy": "AC", "College Preparatory": "CP"}
SITE_GRADES = {
    "Academy": ("K", "1", "2", "3", "4", "5"),
    "College Preparatory": ("6", "7", "8", "9", "10", "11", "12"),
}
UNKNOWN_SITE = "Unknown"


def school_name(campus: ColumnOrName = "campus", site: ColumnOrName = "site") -> Column:
    """Concatenate campus and site with a space, returning null if either is null."""
    return F.concat(campus, F.lit(" "), site)


def campus_of(name: ColumnOrName) -> Column:
    """Extract the campus from a school name by stripping the site suffix."""
    return F.regexp_replace(name, rf" ({'|'.join([*SITE_GRADES, UNKNOWN_SITE])})\z", "")


def site_from_menu_item(menu_item: ColumnOrName) -> Column:
    """Derive the site from the prefix of a menu item's description, ignoring case."""
    description = F.lower(menu_item)
    rules = {
        site: description.startswith(prefix.lower())
        for site, prefix in SITE_MENU_PREFIXES.items()
    }
    return first_matching_label(rules, UNKNOWN_SITE)


def site_from_grade(grade: ColumnOrName) -> Column:
    """Map a grade to its site. Grades are compared as strings: ``k`` matches, ``01`` does not."""
    rules = {site: F.upper(grade).isin(*grades) for site, grades in SITE_GRADES.items()}
    return first_matching_label(rules, UNKNOWN_SITE)


def normalize_spelling(name: ColumnOrName) -> Column:
    """Normalize a name's case and spacing so that neither counts as a typo."""
    return F.lower(collapse_spaces(name))


def school_key(name: ColumnOrName) -> Column:
    """Build a join key by normalizing the name and expanding ``&`` and ``College Prep``."""
    normalized_name = F.replace(normalize_spelling(name), F.lit("&"), F.lit("and"))
    return replace_suffix(normalized_name, " college prep", " college preparatory")
