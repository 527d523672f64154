"""Text operators for preparing a training corpus from documents and web pages.

Each module holds one operator that adds columns to the table it is given; a
column that is already there under the same name is replaced, and all other
columns pass through.  ``queries`` applies them to a folder of tables.
"""
