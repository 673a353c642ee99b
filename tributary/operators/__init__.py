"""DataFrame transformations: decoding with rejection reasons, latest row per
key, dimension lookups, layout mapping, rule routing, bounded batches and
arrival-order running values."""
