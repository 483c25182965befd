"""DataFrame operators: decoding, configuration lookups, the trip scan, trip results, reports."""
