"""DataFrame-to-DataFrame transformations. None of them modifies a stored table.

Skew-aware operators eagerly profile their key distribution when called, in one lightweight pass.
"""
