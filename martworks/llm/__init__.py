"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface over DataFrames and a
``run_*`` function that applies it to a folder of tables.  Nothing outside this
package imports it.
"""
