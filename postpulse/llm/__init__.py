"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions from DataFrames to DataFrames, and the
thin query that applies it to the tables of a data folder. Nothing else in the
package imports this subpackage.
"""
