"""Graph algorithms implemented as iterative joins and aggregations on an edge list (``src``, ``dst``).

Each iteration is checkpointed to the cluster's shared storage. This truncates the query plan and limits
recomputation after an executor failure to part of one iteration. A node's neighbours are always
aggregated rather than collected, so there is no limit on node degree.
"""
