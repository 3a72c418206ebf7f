"""Preparation of training text: quality, safety, de-duplication, scoring, tokens and archives.

Nothing else in the library imports this package.  Its operators take a
DataFrame and return one; its queries take ``(spark, base_dir)``.
"""
