"""Column-level helpers; each returns a built-in Spark expression."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from canopy.schemas import FOLDER_MIME, MISSING_NAME, ROOT_ID_PATTERN, ROOT_NAME

# Name fragments that mark a file as sensitive in the exposure report.
SENSITIVE_KEYWORDS = ("secret", "pass", "credential", "creds", "login", "key")

# Grant types that expose a file beyond named people.
WIDE_GRANT_TYPES = ("anyone", "domain")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_owner_email(owners_json: Column | str) -> Column:
    """``emailAddress`` of the first element of an ``owners`` JSON array.

    NULL when the JSON is NULL, not an array, empty, or its first element has
    no string address.
    """
    return F.get_json_object(_col(owners_json), "$[0].emailAddress")


def is_folder(mime_type: Column | str) -> Column:
    return F.coalesce(_col(mime_type) == F.lit(FOLDER_MIME), F.lit(False))


def wide_grant(perm_type: Column | str) -> Column:
    return _col(perm_type).isin(*WIDE_GRANT_TYPES)


def placeholder_name(parent_id: Column | str) -> Column:
    """'root' for drive-root ids (case-sensitive LIKE), else 'missing'."""
    return F.when(_col(parent_id).like(ROOT_ID_PATTERN), F.lit(ROOT_NAME)).otherwise(F.lit(MISSING_NAME))


def name_matches_any(name: Column | str, keywords: Iterable[str]) -> Column:
    """True when lower(name) contains lower(k) for some keyword k.

    Comparison is by code point, without Unicode normalisation; a NULL name
    never matches.
    """
    lowered = F.lower(_col(name))
    cond = None
    for k in keywords:
        term = lowered.contains(F.lit(k.lower()))
        cond = term if cond is None else (cond | term)
    if cond is None:
        return F.lit(False)
    return F.coalesce(cond, F.lit(False))


def join_ids(path: Column | str) -> Column:
    """Dot-joined text of a path of ids, root first."""
    return F.array_join(_col(path), ".")


def label_from_names(names: Column | str) -> Column:
    """Names joined with ' > ', skipping NULLs; NULL when every name is NULL.

    An empty name is kept as an empty segment.
    """
    names = _col(names)
    return F.when(F.size(F.array_compact(names)) > 0, F.array_join(names, " > "))


def email_domain(address: Column | str) -> Column:
    """Lower-cased text after the last '@' of an address."""
    return F.lower(F.substring_index(_col(address), "@", -1))
