"""Pieces shared by the DuckDB statements that restate the jobs' results.

DuckDB upper-cases by simple one-to-one case mapping, while Spark follows the
full Unicode rules. The characters whose full upper case is longer are
rewritten first, so both give the same keys.
"""

# Unconditional one-to-many upper-case mappings of Latin letters and ligatures
# (Unicode SpecialCasing): sharp s, n preceded by apostrophe, and the ligatures
# ff, fi, fl, ffi, ffl, long s t, s t.
FULL_UPPER_MAPPINGS = [
    ("ß", "SS"), ("ŉ", "ʼN"),
    ("ﬀ", "FF"), ("ﬁ", "FI"), ("ﬂ", "FL"), ("ﬃ", "FFI"), ("ﬄ", "FFL"), ("ﬅ", "ST"), ("ﬆ", "ST"),
]


def full_upper(expr: str) -> str:
    """DuckDB expression upper-casing ``expr`` by full Unicode rules."""
    for src, dst in FULL_UPPER_MAPPINGS:
        expr = f"replace({expr}, '{src}', '{dst}')"
    return f"upper({expr})"


# The hashtag key of a token: the token without its '#', upper-cased.
HASHTAG_KEY = full_upper("substr(token, 2)")
