"""Customer activity analytics on Apache Spark.

Transforms raw events into standard activity streams, maps anonymous devices to customers through
identity stitching, and uses temporal joins to analyze behavior before and after an activity.
"""
