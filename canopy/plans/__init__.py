"""Ready-to-run jobs over a folder of tables, one function per question.

Each function takes a session and the folder that holds the crawl tables
(``listing_pages``, ``resume_tokens``) and the stored catalog
(``drive_files``, ``file_grants``, ``file_parents``, ``user_file_views``) as
Parquet, and returns a DataFrame.  Jobs that persist tables write under the
session's shared checkpoint folder unless given a target.
"""
