"""Keyword analytics on Spark.

Counts chosen keywords in every document of a large text corpus, finds each
document's dominant keyword and its keyword ordering, and reports how many
documents share each winner or each ordering.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so the
whole report is one lazy plan that Catalyst optimizes and Spark distributes.

Subpackages
-----------
functions  column expressions: tokenizers, matchers, keyword-list rules
sources    readers and writers: the document store, text directories,
           saved stage text
operators  counting, ranking, statistics, clustering, topic models
plans      end-to-end jobs over the store tables (one function per report)
streaming  Structured Streaming versions of the counting jobs
"""

from lexitally.functions.keywords import DEFAULT_KEYWORDS

__all__ = ["DEFAULT_KEYWORDS"]
