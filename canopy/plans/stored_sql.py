"""Expected-result SQL (DuckDB dialect) for the stored-catalog questions.

Each constant states, as plain SQL over the stored tables registered as
views (``drive_files``, ``file_grants``, ``file_parents``,
``user_file_views``), what the DataFrame job of the same name in
``canopy.plans.stored`` returns.  The tests run both and compare rows.
The hierarchy is written as a recursive CTE with the same rule as the
level loop: a walk never revisits a node.
"""

HIERARCHY_CTE = """
WITH RECURSIVE
stored AS (
  SELECT id, any_value(name) AS name, any_value(mime_type) AS mime_type,
         any_value(trashed) AS trashed, any_value(owners) AS owners,
         any_value(web_view_link) AS web_view_link, any_value(created_time) AS created_time,
         any_value(modified_time) AS modified_time, any_value(drive_id) AS drive_id
  FROM drive_files GROUP BY id
),
edges AS (
  SELECT DISTINCT file_id, parent_id FROM file_parents
  WHERE file_id IN (SELECT id FROM stored)
),
nodes AS (
  SELECT id, name, mime_type, trashed, false AS is_placeholder FROM stored
  UNION ALL
  SELECT DISTINCT parent_id, CASE WHEN parent_id LIKE '0A%Uk9PVA' THEN 'root' ELSE 'missing' END,
         NULL, NULL, true
  FROM file_parents WHERE parent_id NOT IN (SELECT id FROM stored)
),
roots AS (SELECT * FROM nodes WHERE id NOT IN (SELECT file_id FROM edges)),
walk(file_id, path, names) AS (
  SELECT id, [id], [name] FROM roots
  UNION ALL
  SELECT e.file_id, list_append(w.path, e.file_id), list_append(w.names, n.name)
  FROM walk w JOIN edges e ON e.parent_id = w.file_id JOIN nodes n ON n.id = e.file_id
  WHERE NOT list_contains(w.path, e.file_id)
),
labels AS (
  SELECT array_to_string(path, '.') AS path_text, file_id AS id,
         CASE WHEN len(list_filter(names, lambda x: x IS NOT NULL)) > 0
              THEN list_aggregate(names, 'string_agg', ' > ') END AS label
  FROM walk
),
prefixes AS (
  SELECT array_to_string(list_slice(path, 1, k), '.') AS ancestor_path, path[k] AS ancestor_id,
         array_to_string(path, '.') AS path_text, file_id, k, len(path) AS depth
  FROM walk, generate_series(1, len(path)) t(k)
)
"""

FILE_PATHS_SQL = HIERARCHY_CTE + """
SELECT file_id, path, CAST(len(path) AS BIGINT) AS depth FROM walk
"""

PATH_LABELS_SQL = HIERARCHY_CTE + "SELECT path_text, id, label FROM labels"

ANCESTOR_PAIRS_SQL = HIERARCHY_CTE + """
SELECT ancestor_path, ancestor_id, path_text, file_id FROM prefixes
"""

DESCENDANTS_OF_DRIVE_ROOT_SQL = HIERARCHY_CTE + """
SELECT ancestor_path, ancestor_id, path_text, file_id FROM prefixes
WHERE ancestor_id IN ('0AqZr7TtVb31Uk9PVA')
"""

SUBTREE_SIZES_SQL = HIERARCHY_CTE + """
SELECT p.ancestor_path AS path_text, p.ancestor_id AS id, CAST(count(*) AS BIGINT) AS children_count
FROM prefixes p JOIN stored s ON s.id = p.ancestor_id
WHERE s.mime_type = 'application/vnd.google-apps.folder'
GROUP BY p.ancestor_path, p.ancestor_id
"""

LARGEST_FOLDERS_SQL = HIERARCHY_CTE + """
, sizes AS (
  SELECT p.ancestor_id AS id, count(*) AS children_count
  FROM prefixes p JOIN stored s ON s.id = p.ancestor_id
  WHERE s.mime_type = 'application/vnd.google-apps.folder'
  GROUP BY p.ancestor_path, p.ancestor_id
)
SELECT s.name, s.id, l.label AS file_path, s.web_view_link,
       json_extract_string(s.owners, '$[0].emailAddress') AS owner,
       CAST(z.children_count AS BIGINT) AS children_count, s.created_time, s.modified_time
FROM sizes z JOIN stored s ON s.id = z.id JOIN labels l ON l.id = z.id
ORDER BY children_count DESC, s.id, file_path
"""

NODE_DEPTHS_SQL = HIERARCHY_CTE + """
SELECT file_id AS id, CAST(count(*) AS BIGINT) AS paths, CAST(min(len(path)) AS BIGINT) AS min_depth,
       CAST(max(len(path)) AS BIGINT) AS max_depth, CAST(count(DISTINCT path[1]) AS BIGINT) AS roots
FROM walk GROUP BY file_id
"""

UNREACHABLE_NODES_SQL = HIERARCHY_CTE + """
SELECT s.id, s.name,
       CAST((SELECT count(DISTINCT parent_id) FROM file_parents p WHERE p.file_id = s.id) AS BIGINT) AS parents
FROM stored s WHERE s.id NOT IN (SELECT file_id FROM walk)
"""

EXPOSED_SENSITIVE_FILES_SQL = HIERARCHY_CTE + """
, grants AS (SELECT DISTINCT file_id, id, perm_type, domain FROM file_grants)
SELECT s.id, g.perm_type, g.domain, s.web_view_link, s.created_time, s.modified_time,
       json_extract_string(s.owners, '$[0].emailAddress') AS owner, l.label
FROM stored s JOIN grants g ON g.file_id = s.id JOIN labels l ON l.id = s.id
WHERE g.perm_type IN ('anyone', 'domain')
  AND (lower(s.name) LIKE '%secret%' OR lower(s.name) LIKE '%pass%'
       OR lower(s.name) LIKE '%credential%' OR lower(s.name) LIKE '%creds%'
       OR lower(s.name) LIKE '%login%' OR lower(s.name) LIKE '%key%')
"""

LABEL_NAME_SEARCH_SQL = HIERARCHY_CTE + """
SELECT path_text, id, label FROM labels WHERE contains(lower(label), 'budget')
"""

DANGLING_PARENTS_SQL = """
SELECT parent_id, CASE WHEN parent_id LIKE '0A%Uk9PVA' THEN 'root' ELSE 'missing' END AS kind,
       CAST(count(DISTINCT file_id) AS BIGINT) AS children
FROM file_parents WHERE parent_id NOT IN (SELECT id FROM drive_files)
GROUP BY parent_id
"""

HIERARCHY_NODES_SQL = HIERARCHY_CTE + """
SELECT id, name, mime_type, is_placeholder FROM nodes
"""

ROOT_NODES_SQL = HIERARCHY_CTE + "SELECT id, name, is_placeholder FROM roots"

OWNER_FILE_COUNTS_SQL = """
SELECT email_address, CAST(count(*) AS BIGINT) AS count
FROM (SELECT DISTINCT file_id, id, email_address FROM file_grants WHERE role = 'owner')
GROUP BY email_address
"""

GRANT_TYPE_SUMMARY_SQL = """
SELECT perm_type, role, CAST(count(*) AS BIGINT) AS grants, CAST(count(DISTINCT file_id) AS BIGINT) AS files,
       CAST(count(*) FILTER (WHERE deleted) AS BIGINT) AS deleted
FROM (SELECT DISTINCT perm_type, role, file_id, id, deleted FROM file_grants)
GROUP BY perm_type, role
"""

MULTI_PARENT_FILES_SQL = """
SELECT file_id AS id, CAST(count(*) AS BIGINT) AS parents, list_sort(list(parent_id)) AS parent_ids
FROM (SELECT DISTINCT file_id, parent_id FROM file_parents WHERE file_id IN (SELECT id FROM drive_files))
GROUP BY file_id HAVING count(*) >= 2
"""

ORPHAN_GRANTS_SQL = """
SELECT 'file_grants' AS table_name, file_id, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT * FROM file_grants) WHERE file_id NOT IN (SELECT id FROM drive_files) GROUP BY file_id
UNION ALL
SELECT 'file_parents', file_id, CAST(count(*) AS BIGINT)
FROM (SELECT DISTINCT * FROM file_parents) WHERE file_id NOT IN (SELECT id FROM drive_files) GROUP BY file_id
UNION ALL
SELECT 'user_file_views', id, CAST(count(*) AS BIGINT)
FROM (SELECT DISTINCT * FROM user_file_views) WHERE id NOT IN (SELECT id FROM drive_files) GROUP BY id
"""

FILES_WITHOUT_OWNER_SQL = """
SELECT DISTINCT id, name, mime_type FROM drive_files
WHERE json_extract_string(owners, '$[0].emailAddress') IS NULL
  AND id NOT IN (SELECT file_id FROM file_grants WHERE role = 'owner' AND email_address IS NOT NULL)
"""

USER_ACCESS_SUMMARY_SQL = """
WITH v AS (SELECT DISTINCT id, user_email, viewed_by_me, shared_with_me_time FROM user_file_views
           WHERE id IN (SELECT id FROM drive_files)),
     x AS (SELECT DISTINCT file_id FROM file_grants WHERE perm_type IN ('anyone', 'domain'))
SELECT user_email, CAST(count(DISTINCT id) AS BIGINT) AS files,
       CAST(count(DISTINCT id) FILTER (WHERE viewed_by_me) AS BIGINT) AS viewed,
       CAST(count(DISTINCT id) FILTER (WHERE shared_with_me_time IS NOT NULL) AS BIGINT) AS shared_with_me,
       CAST(count(DISTINCT id) FILTER (WHERE id IN (SELECT file_id FROM x)) AS BIGINT) AS exposed
FROM v GROUP BY user_email
"""

SHARED_DRIVE_INVENTORY_SQL = """
WITH f AS (SELECT DISTINCT id, drive_id, mime_type, json_extract_string(owners, '$[0].emailAddress') AS owner
           FROM drive_files WHERE drive_id IS NOT NULL),
     x AS (SELECT DISTINCT file_id FROM file_grants WHERE perm_type IN ('anyone', 'domain'))
SELECT drive_id, CAST(count(DISTINCT id) AS BIGINT) AS files,
       CAST(count(DISTINCT id) FILTER (WHERE mime_type = 'application/vnd.google-apps.folder') AS BIGINT) AS folders,
       CAST(count(DISTINCT id) FILTER (WHERE id IN (SELECT file_id FROM x)) AS BIGINT) AS exposed,
       CAST(count(DISTINCT owner) AS BIGINT) AS owners
FROM f GROUP BY drive_id
"""

TRASHED_BUT_SHARED_FILES_SQL = """
SELECT DISTINCT f.id, g.id AS grant_id, g.perm_type, g.domain, f.trashed_time,
       json_extract_string(f.owners, '$[0].emailAddress') AS owner
FROM drive_files f JOIN file_grants g ON g.file_id = f.id
WHERE f.trashed AND g.perm_type IN ('anyone', 'domain') AND g.deleted IS NOT TRUE
"""

STALE_PUBLIC_FILES_SQL = """
SELECT DISTINCT f.id, f.name, f.modified_time, json_extract_string(f.owners, '$[0].emailAddress') AS owner
FROM drive_files f
WHERE try_cast(f.modified_time AS TIMESTAMPTZ) < TIMESTAMPTZ '2024-01-01 00:00:00+00'
  AND f.id IN (SELECT file_id FROM file_grants WHERE perm_type = 'anyone' AND deleted IS NOT TRUE)
"""

EXTERNAL_DOMAIN_SHARES_SQL = """
WITH f AS (SELECT DISTINCT id, json_extract_string(owners, '$[0].emailAddress') AS owner FROM drive_files)
SELECT DISTINCT g.file_id, g.id, g.email_address, g.role, f.owner, g.deleted
FROM file_grants g JOIN f ON f.id = g.file_id
WHERE f.owner IS NOT NULL AND g.perm_type IN ('user', 'group') AND g.email_address IS NOT NULL
  AND lower(regexp_extract(g.email_address, '[^@]*$')) <> lower(regexp_extract(f.owner, '[^@]*$'))
"""

_ACCESS_CTE = HIERARCHY_CTE + """
, live AS (
  SELECT DISTINCT file_id, perm_type, coalesce(lower(email_address), lower(domain)) AS grantee
  FROM file_grants WHERE deleted IS NOT TRUE
),
given AS (
  SELECT file_id, perm_type, grantee, file_id AS giver FROM live WHERE file_id IN (SELECT id FROM stored)
  UNION
  SELECT p.file_id, l.perm_type, l.grantee, p.ancestor_id FROM prefixes p JOIN live l ON l.file_id = p.ancestor_id
  WHERE p.k < p.depth AND p.file_id IN (SELECT id FROM stored)
)
"""

EFFECTIVE_ACCESS_SQL = _ACCESS_CTE + """
SELECT file_id, perm_type, grantee, bool_or(giver = file_id) AS direct,
       count(*) FILTER (WHERE giver <> file_id) AS inherited_from
FROM given GROUP BY file_id, perm_type, grantee
"""

OWNER_DEPARTURE_IMPACT_SQL = _ACCESS_CTE + """
, owned AS (
  SELECT id, lower(json_extract_string(owners, '$[0].emailAddress')) AS owner FROM stored
  WHERE json_extract_string(owners, '$[0].emailAddress') IS NOT NULL
),
shared AS (
  SELECT DISTINCT o.id FROM owned o JOIN given g ON g.file_id = o.id WHERE g.grantee IS DISTINCT FROM o.owner
),
below AS (
  SELECT a.owner, count(DISTINCT p.file_id) AS n
  FROM prefixes p JOIN owned a ON a.id = p.ancestor_id JOIN owned f ON f.id = p.file_id
  WHERE p.k < p.depth AND a.owner <> f.owner GROUP BY a.owner
)
SELECT o.owner, count(*) AS files, count(*) FILTER (WHERE o.id NOT IN (SELECT id FROM shared)) AS sole_access,
       coalesce(any_value(b.n), 0) AS others_below
FROM owned o LEFT JOIN below b ON b.owner = o.owner GROUP BY o.owner
"""
