"""Names, keys and column layouts of the catalog.

The catalog has four stored tables (``files``, ``user_files``,
``permissions``, ``parents``) and two derived ones (paths and labels).  Item
JSON uses camelCase keys; each catalog column is the snake_case form of its
key, except that a grant's ``type`` becomes ``perm_type``.
"""

from __future__ import annotations

FOLDER_MIME = "application/vnd.google-apps.folder"

# A dangling parent id matching this LIKE pattern is a drive root; any other
# dangling parent is a folder the crawl never listed.
ROOT_ID_PATTERN = "0A%Uk9PVA"
ROOT_NAME = "root"
MISSING_NAME = "missing"

# Key of one fetched page, and the ingest order of one item.
PAGE_KEY = ["run_seq", "user_seq", "page_seq"]
ORD_COLS = ["run_seq", "user_seq", "page_seq", "item_pos"]

# Item keys stored in ``files``, grouped by how they are decoded.
FILE_STRING_KEYS = [
    ("id", "id"), ("name", "name"), ("mimeType", "mime_type"),
    ("description", "description"), ("trashedTime", "trashed_time"),
    ("webContentLink", "web_content_link"), ("webViewLink", "web_view_link"),
    ("createdTime", "created_time"), ("modifiedTime", "modified_time"),
    ("driveId", "drive_id"), ("folderColorRgb", "folder_color_rgb"),
    ("originalFilename", "original_filename"),
    ("fullFileExtension", "full_file_extension"),
    ("fileExtension", "file_extension"), ("md5Checksum", "md5_checksum"),
    ("headRevisionId", "head_revision_id"),
]
FILE_BOOLEAN_KEYS = [
    ("trashed", "trashed"), ("starred", "starred"),
    ("explicitlyTrashed", "explicitly_trashed"), ("shared", "shared"),
    ("viewersCanCopyContent", "viewers_can_copy_content"),
    ("copyRequiresWriterPermission", "copy_requires_writer_permission"),
    ("writersCanShare", "writers_can_share"),
    ("hasAugmentedPermissions", "has_augmented_permissions"),
    ("isAppAuthorized", "is_app_authorized"),
]
FILE_JSON_KEYS = [
    ("trashingUser", "trashing_user"), ("properties", "properties"),
    ("owners", "owners"), ("lastModifyingUser", "last_modifying_user"),
    ("imageMediaMetadata", "image_media_metadata"),
    ("videoMediaMetadata", "video_media_metadata"),
]
# Declared by the catalog but never filled from the listing.
FILE_UNFILLED = [("version", "int"), ("size", "bigint"), ("quota_bytes_used", "bigint")]

USER_STRING_KEYS = [
    ("viewedByMeTime", "viewed_by_me_time"),
    ("modifiedByMeTime", "modified_by_me_time"),
    ("sharedWithMeTime", "shared_with_me_time"),
]
USER_BOOLEAN_KEYS = [("viewedByMe", "viewed_by_me")]
USER_JSON_KEYS = [("sharingUser", "sharing_user"), ("capabilities", "capabilities")]

# Every key whose value must be a JSON boolean (or null) for an item to decode.
TYPED_BOOLEAN_KEYS = [k for k, _ in FILE_BOOLEAN_KEYS + USER_BOOLEAN_KEYS]

GRANT_STRING_KEYS = [
    ("id", "id"), ("type", "perm_type"), ("emailAddress", "email_address"),
    ("domain", "domain"), ("role", "role"), ("displayName", "display_name"),
    ("expirationTime", "expiration_time"),
]
GRANT_BOOLEAN_KEYS = [("allowFileDiscovery", "allow_file_discovery"), ("deleted", "deleted")]

# Column order of the stored tables.
FILES_COLUMNS = [
    "id", "name", "mime_type", "description", "trashed", "starred",
    "explicitly_trashed", "trashing_user", "trashed_time", "properties",
    "web_content_link", "web_view_link", "version", "created_time",
    "modified_time", "owners", "drive_id", "last_modifying_user", "shared",
    "viewers_can_copy_content", "copy_requires_writer_permission",
    "writers_can_share", "has_augmented_permissions", "folder_color_rgb",
    "original_filename", "full_file_extension", "file_extension",
    "md5_checksum", "size", "quota_bytes_used", "head_revision_id",
    "image_media_metadata", "video_media_metadata", "is_app_authorized",
]
USER_FILES_COLUMNS = [
    "id", "user_email", "viewed_by_me", "viewed_by_me_time", "modified_by_me",
    "modified_by_me_time", "shared_with_me_time", "sharing_user", "capabilities",
]
PERMISSIONS_COLUMNS = [
    "file_id", "id", "perm_type", "email_address", "domain", "role",
    "deleted", "allow_file_discovery", "display_name", "expiration_time",
]
PARENTS_COLUMNS = ["file_id", "parent_id"]

# Keys of the stored tables (first write wins per key).
FILES_KEY = ["id"]
USER_FILES_KEY = ["id", "user_email"]
PERMISSIONS_KEY = ["file_id", "id"]
PARENTS_KEY = ["file_id", "parent_id"]

# Names of the stored tables as written by this library, and the names the
# saved crawl catalog uses for the same tables.
STORED_NAMES = {
    "files": "drive_files",
    "permissions": "file_grants",
    "parents": "file_parents",
    "user_files": "user_file_views",
}

# Declared maximum lengths of catalog columns, in characters.
MAX_LENGTHS = {
    "perm_type": 6,
    "role": 13,
    "id": 255,
    "mime_type": 255,
    "email_address": 255,
    "domain": 255,
}
