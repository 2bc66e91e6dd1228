"""canopy: audit cloud file-store metadata with Spark.

The library turns saved file listings (one JSON page per fetch, many users,
several crawl runs) into a normalised catalog of files, per-user views,
grants and parent links; rebuilds the multi-parent folder hierarchy as
root-to-node paths; and answers audit questions over both: the largest
folders, owners, sensitively named files shared widely, crawl health and
catalog integrity.

Everything is DataFrame code: the hierarchy is a level-by-level join loop,
first-copy-wins is a partial ``min_by`` aggregate, and JSON decoding uses
Spark's built-in VARIANT functions, so no step leaves the JVM.
"""

__version__ = "0.1.0"
