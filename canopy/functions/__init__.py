"""Column expressions shared by the operators."""

from canopy.functions.columns import (
    SENSITIVE_KEYWORDS,
    WIDE_GRANT_TYPES,
    email_domain,
    first_owner_email,
    is_folder,
    join_ids,
    label_from_names,
    name_matches_any,
    placeholder_name,
    wide_grant,
)

__all__ = [
    "SENSITIVE_KEYWORDS", "WIDE_GRANT_TYPES", "email_domain", "first_owner_email",
    "is_folder", "join_ids", "label_from_names", "name_matches_any",
    "placeholder_name", "wide_grant",
]
