"""keyflux: keyed line-feed analytics on Spark.

Parse raw ``[id, key]`` lines into typed records, route them into named branches,
count keys in tumbling windows with their key chains, merge labelled results,
keep processing-latency metrics and write and audit text sinks, on tables and
on streams. See the README for the package layout.
"""
