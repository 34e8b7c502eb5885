"""Operators of a training-data pipeline over crawled text: personal data,
duplicates, quality, tokens, mixtures, shards, vector search and page text.

Every operator reads only the columns it needs, so further columns of its
input never clash with its own. Nothing else in the library imports this
package.
"""
