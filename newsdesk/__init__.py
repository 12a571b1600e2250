"""Editorial and audience analytics on Spark.

Nested clickstream events become daily content and video facts with
mergeable distinct-count sketches; marts built from them answer a newsroom's
questions. See ``newsdesk.jobs`` for the ready-to-run jobs.
"""

__version__ = "0.1.0"
