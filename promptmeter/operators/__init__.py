"""DataFrame transformations.

By convention, an `entries` argument holds log entries parsed by `routing.parse_entries`, `routed` is the output of
`routing.route_by_method`, and `calls` is the output of `attribution.model_calls`.
"""
